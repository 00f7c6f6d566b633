"""The parts of an Ethernet frame that metering needs, as built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    length,
    lit,
    regexp_extract,
    shiftright,
    substring,
    when,
)

from wiretally.functions.addresses import ADDRESS_BITS, format_address

# EtherType values: IPv4, and the 802.1Q and 802.1ad VLAN tags.
IPV4_TYPE = "0800"
TAG_TYPES = ("8100", "88A8")

# The IP protocols whose headers begin with two ports: TCP and UDP.
PORT_PROTOCOLS = (6, 17)
NO_PORT = -1

_MAC_ADDRESSES_BYTES = 12
_TAG_BYTES = 4
_TYPE_BYTES = 2
_IP_HEADER_BYTES = 20
_MAX_IP_HEADER_BYTES = 60
_FRAGMENT_OFFSET = 6
_PROTOCOL_OFFSET = 9
_PORT_BYTES = 2
_ADDRESSES_OFFSET = 12
_SIGNED_DECIMAL = -10

# The possessive quantifier makes Java match in a loop instead of recursing once per tag.
_ETHERTYPE_PREFIX_PATTERN = (
    rf"\A.{{{2 * _MAC_ADDRESSES_BYTES}}}(?:(?:{'|'.join(TAG_TYPES)})....)*+"
)


def _ethertype_offset(frame: Column) -> Column:
    """How many bytes precede the EtherType. Only frames with stacked tags pay for a regex."""
    tags = [bytes.fromhex(tag) for tag in TAG_TYPES]
    untagged = _MAC_ADDRESSES_BYTES
    tagged_once = _MAC_ADDRESSES_BYTES + _TAG_BYTES
    return (
        when(~substring(frame, untagged + 1, _TYPE_BYTES).isin(tags), untagged)
        .when(~substring(frame, tagged_once + 1, _TYPE_BYTES).isin(tags), tagged_once)
        .otherwise(
            shiftright(
                length(regexp_extract(F.hex(frame), _ETHERTYPE_PREFIX_PATTERN, 0)), 1
            )
        )
    )


def network_header(frame: Column) -> Column:
    """The EtherType behind any VLAN tags, with up to 20 bytes of what follows it."""
    return substring(
        frame, _ethertype_offset(frame) + 1, _TYPE_BYTES + _IP_HEADER_BYTES
    )


def ipv4_addresses(header: Column) -> Column:
    """Both addresses of a `network_header` as one 64-bit number; null unless it is IPv4 and whole."""
    is_whole = length(header) == _TYPE_BYTES + _IP_HEADER_BYTES
    is_ipv4 = substring(header, 1, _TYPE_BYTES) == lit(bytes.fromhex(IPV4_TYPE))
    both = F.hex(substring(header, _TYPE_BYTES + _ADDRESSES_OFFSET + 1, 8))
    return when(is_whole & is_ipv4, conv(both, 16, _SIGNED_DECIMAL).cast("bigint"))


def source_address(addresses: Column) -> Column:
    """The source among `ipv4_addresses`, as a dotted quad."""
    return format_address(shiftright(addresses, ADDRESS_BITS))


def destination_address(addresses: Column) -> Column:
    """The destination among `ipv4_addresses`, as a dotted quad."""
    return format_address(addresses)


def _read_unsigned(octets: Column, offset: Column | int, size: int) -> Column:
    return conv(F.hex(substring(octets, offset + 1, size)), 16, 10).try_cast("int")


def extract_ip_and_ports(frame: Column) -> Column:
    """An IPv4 frame from its IP header on, as far as ports can reach."""
    return substring(
        frame,
        _ethertype_offset(frame) + _TYPE_BYTES + 1,
        _MAX_IP_HEADER_BYTES + 2 * _PORT_BYTES,
    )


def protocol(packet: Column) -> Column:
    """The protocol number in `ip_and_ports`."""
    return _read_unsigned(packet, _PROTOCOL_OFFSET, 1)


def extract_ports(packet: Column) -> list[Column]:
    """The sender's and the destination's port in `ip_and_ports`.

    Both are `NO_PORT` unless it is the first fragment of a TCP or UDP packet and both were captured.
    """
    header_bytes = _read_unsigned(packet, 0, 1).bitwiseAND(0x0F) * 4
    has_ports = (
        protocol(packet).isin(*PORT_PROTOCOLS)
        & (_read_unsigned(packet, _FRAGMENT_OFFSET, 2).bitwiseAND(0x1FFF) == 0)
        & header_bytes.between(_IP_HEADER_BYTES, length(packet) - 2 * _PORT_BYTES)
    )
    numbers = (
        _read_unsigned(packet, header_bytes + skip, _PORT_BYTES)
        for skip in (0, _PORT_BYTES)
    )
    return [when(has_ports, number).otherwise(NO_PORT) for number in numbers]
