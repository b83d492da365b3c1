"""Addresses and address ranges as text of bits, so that a range holds an address if its bits begin it.

The text starts with ``4`` or ``6`` for the family and has one more character per bit: 10.0.0.0/8 is ``400001010``. All
expressions are built-in, for IPv4 and IPv6. Text that is no valid address gives null, such as IPv4 with leading zeros or
IPv6 with a zone suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"{OCTET}(?:\.{OCTET}){{3}}"


def _digits(text: Column, base: int, to: int, width: int) -> Column:
    return F.lpad(F.conv(text, base, to), width, "0")


def _ipv4_bits(text: Column) -> Column:
    return F.array_join(F.transform(F.split(text, r"\."), lambda octet: _digits(octet, 10, 2, 8)), "")


def address_bits(address: Column | str) -> Column:
    """An address's family and bits."""
    v = F.lower(F.col(address) if isinstance(address, str) else address)
    # An IPv4 address may stand for the last two groups of an IPv6 address.
    dotted = F.regexp_extract(v, rf":({IPV4})$", 1)
    last = F.conv(_ipv4_bits(dotted), 2, 16)
    last = F.lpad(last, 8, "0")
    v6 = F.when(dotted != "", F.concat(F.regexp_replace(v, r"[^:]*$", ""), F.substring(last, 1, 4), F.lit(":"), F.substring(last, 5, 4))).otherwise(v)
    halves = F.transform(F.split(v6, "::"), lambda h: F.when(h == "", F.array().cast("array<string>")).otherwise(F.split(h, ":")))
    given = F.flatten(halves)
    missing = F.lit(8) - F.size(given)
    valid = F.forall(given, lambda g: g.rlike("^[0-9a-fA-F]{1,4}$")) & (
        ((F.size(halves) == 1) & (missing == 0)) | ((F.size(halves) == 2) & (missing > 0)))
    groups = F.concat(F.get(halves, F.lit(0)), F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))),
                      F.coalesce(F.get(halves, F.lit(1)), F.array().cast("array<string>")))
    v6_bits = F.array_join(F.transform(groups, lambda g: _digits(g, 16, 2, 16)), "")
    return F.when(v.rlike(f"^{IPV4}$"), F.concat(F.lit("4"), _ipv4_bits(v))).when(
        v.contains(":") & valid, F.concat(F.lit("6"), v6_bits))


def network_bits(network: Column | str) -> Column:
    """The family and leading bits of a range such as ``10.0.0.0/8``; an address alone is a range of one."""
    v = F.col(network) if isinstance(network, str) else network
    bits = address_bits(F.substring_index(v, "/", 1))
    length = F.regexp_extract(v, r"^[^/]*/(\d{1,3})$", 1).try_cast("int")
    return F.when(~v.contains("/"), bits).when(length < F.length(bits), F.substring(bits, F.lit(1), length + 1))


def network_text(bits: Column | str) -> Column:
    """A range as first address, '/' and prefix length; IPv6 in its shortest form, lower case."""
    b = F.col(bits) if isinstance(bits, str) else bits
    is_v4 = b.startswith("4")
    full = F.rpad(F.substr(b, F.lit(2)), 128, "0")
    v4 = F.concat_ws(".", *[F.conv(F.substring(full, 1 + 8 * i, 8), 2, 10) for i in range(4)])
    v6 = F.lower(F.concat_ws(":", *[F.conv(F.substring(full, 1 + 16 * i, 16), 2, 16) for i in range(8)]))
    # The longest run of two or more zero groups, and of equal ones the first, becomes '::'.
    shortest = v6
    for zeros in range(2, 9):
        run = rf"^(.*?)(?:^|:)0(?::0){{{zeros - 1}}}(?:$|:)(.*)$"
        shortest = F.when(v6.rlike(run), F.regexp_replace(v6, run, "$1::$2")).otherwise(shortest)
    return F.concat(F.when(is_v4, v4).otherwise(shortest), F.lit("/"), (F.length(b) - 1).cast("string"))
