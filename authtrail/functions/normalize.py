"""Column expressions that put names, addresses and logon IDs into one canonical form.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of account names: space, tab, CR and LF.
EDGE_SPACE = " \t\r\n"
# Placeholders Windows writes where a value is absent.
EMPTY_MARKERS = ("-", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def account(c: Column | str) -> Column:
    """Edge white space removed, lower-cased; '-' and '' become null. No other folding."""
    v = F.lower(F.btrim(_col(c), F.lit(EDGE_SPACE)))
    return F.when(~v.isin(*EMPTY_MARKERS), v)


def host(c: Column | str) -> Column:
    """Host names compare trimmed and lower-cased."""
    v = F.lower(F.btrim(_col(c), F.lit(EDGE_SPACE)))
    return F.when(v != "", v)


def address(c: Column | str) -> Column:
    """Source address with an IPv4-mapped '::ffff:' prefix removed; '-' and '' become null."""
    v = _col(c)
    v = F.when(v.startswith("::ffff:"), F.substr(v, F.lit(8))).otherwise(v)
    return F.when(~v.isin(*EMPTY_MARKERS), v)


def logon_id(c: Column | str) -> Column:
    """Logon IDs compared as hexadecimal numbers: lower-case '0x' without leading zeros.

    Kept as text because IDs above 2**63 do not fit a signed long. Values that are not
    hexadecimal are kept trimmed and lower-cased; '-' and '' become null.
    """
    v = F.lower(F.btrim(_col(c), F.lit(EDGE_SPACE)))
    digits = F.regexp_replace(F.substr(v, F.lit(3)), "^0+", "")
    canonical = F.concat(F.lit("0x"), F.when(digits == "", F.lit("0")).otherwise(digits))
    return (F.when(v.isin(*EMPTY_MARKERS), F.lit(None).cast("string"))
            .when(v.rlike("^0x[0-9a-f]+$"), canonical)
            .otherwise(v))
