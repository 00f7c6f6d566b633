"""Thirteen sample packets with hand-calculated expected statistics and rule states."""

from tests.building import MILLISECOND, with_setting_ids, packet

A, B, C = "10.0.0.1", "10.0.0.2", "10.0.0.3"

SETTINGS = with_setting_ids(
    (None, 1, 100.0, 5), (None, 2, 500.0, 5), (B, 1, None, 2), (B, 2, 300.0, None)
)

PACKETS = [
    packet(ts_ms * MILLISECOND, host, wire_len, ip_version)
    for ts_ms, host, ip_version, wire_len in [
        (100, A, 4, 100),
        (200, B, 4, 400),
        (300, C, 4, 600),
        (400, "fe80::1", 6, 1500),
        (900, A, 4, 101),
        (1000, A, 4, 299),
        (3200, B, 4, 60),
        (5500, A, 4, 60),
        (6500, A, 4, 60),
        (7500, A, 4, 60),
        (9999, B, 4, 60),
        (10000, A, 4, 900),
        (60300, C, 4, 600),
    ]
]

EXPECTED_STATISTICS = [
    ("10000", A, 680, 680 / 6),
    ("10000", B, 520, 520 / 3),
    ("10000", C, 600, 600.0),
    ("20000", A, 900, 900.0),
    ("70000", C, 600, 600.0),
]

STATE_COLUMNS = "host_ip limit_type tick_ms win_bytes win_packets fact_value breached changed".split()
EXPECTED_STATES = [
    (A, 1, 1000, 201, 2, 100, False, False),  # 100.5 is rounded down
    (A, 1, 2000, 500, 3, 166, True, True),
    (A, 1, 6000, 560, 4, 140, True, False),
    (A, 1, 7000, 419, 3, 139, True, False),
    (A, 1, 8000, 180, 3, 60, False, True),
    (A, 1, 11000, 1080, 4, 270, True, True),
    (A, 2, 1000, 201, 2, 201, False, False),
    (
        A,
        2,
        2000,
        500,
        3,
        500,
        False,
        False,
    ),  # a value equal to the limit is not a breach
    (
        A,
        2,
        6000,
        560,
        4,
        560,
        True,
        True,
    ),  # the window includes a tick exactly one period old
    (A, 2, 7000, 419, 3, 419, False, True),
    (A, 2, 8000, 180, 3, 180, False, False),
    (A, 2, 11000, 1080, 4, 1080, True, True),
    (B, 1, 1000, 400, 1, 400, True, True),  # default limit
    (B, 1, 4000, 60, 1, 60, False, True),  # host-specific period
    (B, 1, 10000, 60, 1, 60, False, False),
    (B, 2, 1000, 400, 1, 400, True, True),  # host-specific limit
    (B, 2, 4000, 460, 2, 460, True, False),  # default period
    (B, 2, 10000, 60, 1, 60, False, True),
    (C, 1, 1000, 600, 1, 600, True, True),
    (C, 1, 61000, 600, 1, 600, True, False),  # inactivity does not end a breach
    (C, 2, 1000, 600, 1, 600, True, True),
    (C, 2, 61000, 600, 1, 600, True, False),
]

CHANGE_COLUMNS = ["host_ip", "limit_type", "tick_ms", "fact_value", "breached"]
EXPECTED_CHANGES = [(*state[:3], *state[5:7]) for state in EXPECTED_STATES if state[7]]
EXPECTED_ALERTS = [change for change in EXPECTED_CHANGES if change[4]]
