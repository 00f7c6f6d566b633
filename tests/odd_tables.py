"""Small tables that are crowded with boundaries and dirt. Everything in them is made up for the tests.

The traffic lies on both sides of the epoch, so that negative times, a midnight and the start of
every kind of window are all close by. One host has a third of the rows.
"""

import json
import random
from pathlib import Path

from tests.building import (
    DAY,
    HOUR,
    SECOND,
    make_alert_message,
    capture,
    frame,
    with_setting_ids,
    write_tables,
)
from wiretally.sources.tables import SCHEMAS

SKEWED_HOST = "10.0.0.1"
VALID_HOSTS = [
    SKEWED_HOST,
    "10.0.0.2",
    "10.0.1.2",
    "10.9.0.1",
    "0.0.0.0",
    "255.255.255.255",
    "192.0.2.7",
]
MALFORMED_HOSTS = ["", " ", " 10.0.0.1", "10.0.0.01", "10.0.0.256", "10.0.0", "١.٢.٣.٤"]
MALFORMED_HOSTS += ["a b, c=d", "null", 'ü"\\\n']
LIMITS = [None, -1.0, 0.0, 0.0005, 100.5, 700.0, 700.0, 2000.0, 2000.0, 1e7, 5.25e9]
PERIODS = [None, -5, 0, 1, 2, 5, 59, 600, 31_536_000, 10**14]
TYPES = [1, 1, 1, 2, 2, 2, 0, 3, None]

DEFAULT_LINES = [
    '{"limitType": 1, "value": 6e2, "period": 5}',
    '{"hostIp": null, "limitType": 2, "value": 600, "period": -5, "note": "größer, }"}',
]
VALID_LINES = [
    '\t{"period": 9223372036854775807, "hostIp": "", "limitType": 2} ',
    '{"hostIp": "a\\"b\\u00e9", "limitType": -2147483648, "value": -0.5, "extra": {"value": [1, "x"]}}',
    '{"hostIp": "null", "limitType": 1, "VALUE": "x", "period": 0}',
    '{"hostIp": "10.0.0.9"}',
    "{}",
]
INVALID_LINES = [
    "null",
    "7",
    '"text"',
    "[]",
    '[{"hostIp": "a"}]',
    '{"hostIp": "a"',
    '{"hostIp": "a"}}',
    '{"hostIp": "a"},',
    '{"hostIp": "a"} x',
    '{"hostIp": "a"}{"hostIp": "b"}',
    '{"hostIp": "a"}, "setting": {"hostIp": "b"}',
    '{"hostIp": "a",}',
    "{'hostIp': 'a'}",
    '{hostIp: "a"}',
    '{"hostIp": 7}',
    '{"hostIp": true}',
    '{"hostIp": ["a"]}',
    '{"hostIp": {}}',
    '{"hostIp": "a", "limitType": "1"}',
    '{"hostIp": "a", "limitType": ""}',
    '{"hostIp": "a", "limitType": 1.0}',
    '{"hostIp": "a", "limitType": 2147483648}',
    '{"hostIp": "a", "value": "7"}',
    '{"hostIp": "a", "value": "NaN"}',
    '{"hostIp": "a", "value": NaN}',
    '{"hostIp": "a", "value": true}',
    '{"hostIp": "a", "value": 007}',
    '{"hostIp": "a", "period": 1e2}',
    '{"hostIp": "a", "period": 9223372036854775808}',
    '{"hostIp": "a", "period": [5]}',
    "// a comment",
]


def _random_timestamp(rng: random.Random) -> int:
    base_ts = rng.choice(
        [
            -DAY,
            -7 * HOUR,
            -900 * SECOND,
            0,
            0,
            0,
            60 * SECOND,
            600 * SECOND,
            6 * HOUR,
            DAY,
        ]
    )
    return (
        base_ts
        + rng.randint(-12, 12) * SECOND
        + rng.choice([0, 0, 1, 99_999, 100_000, 999_999])
    )


def _random_host(
    rng: random.Random, hosts: list[str] = VALID_HOSTS + MALFORMED_HOSTS
) -> str:
    return SKEWED_HOST if rng.random() < 1 / 3 else rng.choice(hosts)


def _random_length(rng: random.Random) -> int:
    return rng.choices(
        [-1, 0, 64, 65, 700, 701, 1518, 1519, 3_000_000_000], [2, 3, *[15] * 6, 1]
    )[0]


def _inject_nulls(rng: random.Random, row: tuple) -> tuple:
    return tuple(None if rng.random() < 0.02 else value for value in row)


def _inject_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_frame(rng: random.Random) -> bytes:
    host = _random_host(rng, VALID_HOSTS)
    sender = f"198.51.100.{VALID_HOSTS.index(host) // 2 * 8 + rng.randrange(6)}"
    vlan_tags = rng.choices([0x8100, 0x88A8], k=rng.choice([0, 0, 0, 1, 2, 7]))
    full_frame = (
        frame(host, sender, vlan_tags, rng.choice([0x0800] * 8 + [0x0806, 0x86DD]))
        + b"\xff"
    )
    return full_frame[: rng.choice([None] * 8 + [0, 13, -1, -2])]


def packets(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        ts = _random_timestamp(rng)
        delay = rng.choice(
            [-SECOND, 0, 0, 0, SECOND, 60 * SECOND, 60 * SECOND + 1, 7 * HOUR]
        )
        record = (
            ts,
            _random_host(rng),
            rng.choice([4] * 20 + [6]),
            _random_length(rng),
        )
        rows.append(
            (
                *_inject_nulls(rng, record),
                rng.choice(["eth0", "eth0", "eth1", ""]),
                ts + delay,
            )
        )
    return _inject_duplicates(rng, rows)


def frames(rng: random.Random) -> list[tuple]:
    rows = [
        _inject_nulls(
            rng, (_random_timestamp(rng), _random_length(rng), _random_frame(rng))
        )
        for _ in range(900)
    ]
    return _inject_duplicates(rng, rows)


def capture_files(rng: random.Random) -> list[tuple]:
    def generate_records(count: int) -> list[tuple]:
        return [
            (
                _random_timestamp(rng) % (2**32 * SECOND),
                abs(_random_length(rng)),
                _random_frame(rng),
            )
            for _ in range(count)
        ]

    valid_files = [
        capture(generate_records(60), byte_order, nanoseconds)
        for byte_order in "<>"
        for nanoseconds in (False, True)
    ]
    truncated_files = [valid_files[0][:size] for size in (0, 3, 23, 24, 30, 40, -1)]
    invalid_files = [
        capture(generate_records(3), link_type=101),
        b"\x0a\x0d\x0d\x0a" + valid_files[1],
        valid_files[2] + b"\xff" * 16,
    ]
    contents = [*valid_files, *truncated_files, *invalid_files, valid_files[3], b""]
    return [
        (50 - 3 * index, "eth0", 0, content) for index, content in enumerate(contents)
    ]


def packet_lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        "",
        ",",
        ",5",
        "a,",
        "a,-5",
        "a,+5",
        "a, 5",
        "a,5 ",
        "a,5\n",
        "a,٥",
        "a,5,6",
        "a,12345678901",
    ]
    lines = (
        edge_cases
        + [f"{_random_host(rng)},{_random_length(rng):04d}" for _ in range(300)]
        + ["a,9999999999"]
    )
    return _inject_duplicates(rng, [(_random_timestamp(rng), line) for line in lines])


def _random_rule(rng: random.Random) -> tuple:
    return _random_host(rng), rng.choice(TYPES), rng.choice(LIMITS), rng.choice(PERIODS)


def host_settings(rng: random.Random) -> list[tuple]:
    fixed_rules = [
        (None, 1, 700.0, 2),
        (None, 2, 2000.0, 5),
        (SKEWED_HOST, 1, 750.5, 1),
        ("10.7.7.7", 2, 1.0, 1),
    ]
    rows = with_setting_ids(*(_random_rule(rng) for _ in range(50)), *fixed_rules)
    rng.shuffle(rows)
    return rows


def settings_changes(rng: random.Random) -> list[tuple]:
    rows = [
        (
            change_id,
            _random_timestamp(rng),
            *_inject_nulls(rng, _random_rule(rng)),
            rng.random() < 0.25,
        )
        for change_id in range(-20, 150)
    ]
    same_timestamp_rows = [
        (200 + i, 0, SKEWED_HOST, 2, 900.0 * i, i, i == 1) for i in range(3)
    ]
    return _inject_duplicates(rng, rows + same_timestamp_rows)


def settings_files(rng: random.Random) -> list[tuple]:
    def generate_host_line() -> str:
        return json.dumps(
            dict(zip(("hostIp", "limitType", "value", "period"), _random_rule(rng)))
        )

    incomplete_lines = ['{"limitType": 1, "value": 1}', '{"limitType": 1, "period": 1}']
    files = [
        [],
        [" \t"],
        DEFAULT_LINES[:1],
        DEFAULT_LINES * 2,
        incomplete_lines,
        [incomplete_lines[0], DEFAULT_LINES[1]],
    ]
    files += [[*DEFAULT_LINES, "", line] for line in VALID_LINES + INVALID_LINES]
    files += [
        [*(generate_host_line() for _ in range(30)), *DEFAULT_LINES, ""]
        for _ in range(4)
    ]
    return [
        (file_id, 0, rng.choice(["\n", "\r\n"]).join(lines))
        for file_id, lines in enumerate(files)
    ]


def stats_history(rng: random.Random) -> list[tuple]:
    rows = [
        (timestamp_str, SKEWED_HOST, 100, 50.0)
        for timestamp_str in ("", "-5", "1e3", " 5", "5\n", "٥", "1" * 14, "0")
    ]
    speeds = (0.0, -50.0, 200.0, 200.1, 1e-10, 1e-11, float("inf"), float("nan"))
    rows += [("5000", "10.0.0.2", 100, speed) for speed in speeds]
    for _ in range(1200):
        total_bytes = rng.choice(
            [60, 61, 1500, 90_000] * 6 + [0, 2**31 - 1, -(2**31), -7]
        )
        timestamp_str = rng.choice(["{}", "{}", "{:013d}"]).format(
            (_random_timestamp(rng) + 2 * DAY) // 1000
        )
        host = _random_host(rng, ["10.8.8.8", *VALID_HOSTS[:4], *MALFORMED_HOSTS])
        rows.append(
            _inject_nulls(
                rng,
                (
                    timestamp_str,
                    host,
                    total_bytes,
                    total_bytes / rng.choice([1, 3, 7, 10**6]),
                ),
            )
        )
    return _inject_duplicates(rng, rows)


def alert_messages(rng: random.Random) -> list[tuple]:
    labels = ["LimitExceeded", "ThresholdExceeded"] * 3 + ["LimitNorm", "ThresholdNorm"]
    corruptions = [
        str.lower,
        lambda text: text[:-2],
        "{} ".format,
        "{}\n".format,
        lambda _: None,
    ]
    rows = []
    for index in range(400):
        tick_ms = rng.choice(
            [-1, 0, 300_000, 2 * DAY // 1000, 2 * DAY // 1000 + 300_000]
        )
        tick_ms += rng.choice([0, 0, -1, 1000])
        text = make_alert_message(
            _random_host(rng), tick_ms, rng.choice(labels), rng.randint(-5, 5), index
        )
        message = rng.choice(corruptions)(text) if rng.random() < 0.1 else text
        rows.append(
            (
                index // 3,
                index % 3,
                tick_ms * 1000 + rng.choice([-1, 0, 0, 2500]),
                message,
            )
        )
    return _inject_duplicates(rng, rows)


def generate_table_rows(name: str, seed: int = 1) -> list[tuple]:
    """Generate a table's rows by calling the function of the same name with a seeded RNG."""
    return globals()[name](random.Random(f"{name}{seed}"))


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, **overrides: list[tuple]
) -> str:
    return write_tables(
        output_dir,
        **{name: generate_table_rows(name, seed) for name in SCHEMAS} | overrides,
    )
