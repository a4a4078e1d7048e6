"""Strict IP address parsing. Rejects ports, brackets, lists and octets with leading zeros."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    when,
)

from logtally.functions.text import is_full_match

IPV4_BITS = 32

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_CIDR = rf"{_IPV4}/(?:3[0-2]|[12]?[0-9])"

_IPV6_GROUPS = 8
_HEXTET = "[0-9A-Fa-f]{1,4}"
_IPV6_FULL = rf"{_HEXTET}(?::{_HEXTET}){{7}}"
_IPV6_COMPRESSED = (
    rf"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?::(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
)


def ipv4_to_long(address: Column) -> Column:
    """Convert an IPv4 address to a long, returning null for any other input."""
    ip_long = lit(0)
    for position in range(1, 5):
        octet = substring_index(substring_index(address, ".", position), ".", -1)
        ip_long = ip_long * 256 + octet.try_cast("long")
    return when(is_full_match(address, _IPV4), ip_long)


def cidr_prefix_length(cidr: Column) -> Column:
    """Return the prefix length of an IPv4 CIDR such as '10.52.224.0/22', or null if malformed."""
    return when(
        is_full_match(cidr, _CIDR), substring_index(cidr, "/", -1).try_cast("int")
    )


def network_prefix_bits(ip_long: Column, prefix_length: Column) -> Column:
    """Return the network prefix (the first `prefix_length` bits) of a numeric IPv4 address."""
    return call_function("shiftright", ip_long, IPV4_BITS - prefix_length)


def mask_ip_address(address: Column) -> Column:
    """Mask an address to its /24 (IPv4) or /48 (IPv6) network, or return 'invalid'."""
    hextet_count = regexp_count(address, lit(_HEXTET))
    is_ipv6 = is_full_match(address, _IPV6_FULL) | (
        is_full_match(address, _IPV6_COMPRESSED) & (hextet_count < _IPV6_GROUPS)
    )
    zero_hextets = concat(lit(":"), repeat(lit("0:"), _IPV6_GROUPS - hextet_count))
    expanded = btrim(replace(lower(address), lit("::"), zero_hextets), lit(":"))
    ipv6_network = regexp_replace(substring_index(expanded, ":", 3), r"\b0+(?=\w)", "")
    ipv4_network = substring_index(address, ".", 3)
    return (
        when(is_full_match(address, _IPV4), concat(ipv4_network, lit(".0/24")))
        .when(is_ipv6, concat(ipv6_network, lit("::/48")))
        .otherwise("invalid")
    )
