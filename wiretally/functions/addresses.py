"""Column expressions for parsing, formatting and masking IPv4 addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    get,
    lit,
    shiftleft,
    shiftright,
    split,
    when,
)

ADDRESS_BITS = 32

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DOTTED_QUAD = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def parse_address(address: Column) -> Column:
    """Parse a dotted quad into an integer. Invalid input, including padding or leading zeros, yields null."""
    octets = split(address, r"\.")
    address_int = sum(
        shiftleft(get(octets, index).try_cast("bigint"), shift)
        for index, shift in enumerate(_OCTET_SHIFTS)
    )
    return when(address.rlike(_DOTTED_QUAD), address_int)


def format_address(address_int: Column) -> Column:
    """Format the lowest 32 bits of an integer as a dotted quad."""
    octets = (shiftright(address_int, shift).bitwiseAND(255) for shift in _OCTET_SHIFTS)
    return when(address_int.isNotNull(), concat_ws(".", *octets))


def network_address(address_int: Column, prefix_length: Column) -> Column:
    """Return the network address for the given prefix length by clearing the host bits."""
    host_bits = lit(ADDRESS_BITS) - prefix_length
    return call_function(
        "shiftleft", call_function("shiftright", address_int, host_bits), host_bits
    )


def format_prefix(network: Column, prefix_length: Column) -> Column:
    """Format a prefix in CIDR notation, e.g. `10.3.6.0/23`."""
    return concat_ws("/", format_address(network), prefix_length)
