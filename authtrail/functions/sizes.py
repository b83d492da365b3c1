"""Human-readable file sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of the base-1024 size ladder, smallest first.
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB"]


def _two_decimals(size: Column, divisor: int) -> Column:
    """size / divisor with two decimals, rounded half to even, in exact integer arithmetic."""
    n = size * F.lit(100)
    d = F.lit(divisor).cast("bigint")
    remainder = F.pmod(n, d)
    exact = F.lit(1).cast("decimal(38,0)")
    quotient = ((n - remainder).cast("decimal(38,0)") / (d * exact)).cast("bigint")
    rounded = (F.when(remainder * 2 > d, quotient + 1)
               .when((remainder * 2 == d) & (F.pmod(quotient, F.lit(2)) == 1), quotient + 1)
               .otherwise(quotient))
    units = F.pmod(rounded, F.lit(100))
    whole = ((rounded - units).cast("decimal(38,0)") / F.lit(100).cast("decimal(38,0)")).cast("bigint")
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(units.cast("string"), 2, "0"))


def format_size(size_bytes: Column | str) -> Column:
    """Bytes in base 1024 with two decimals, e.g. 1152 gives '1.12 KB'.

    Divides while the value is at least 1024, up to TB; the two decimals come from the
    exact quotient rounded half to even.
    """
    b = (F.col(size_bytes) if isinstance(size_bytes, str) else size_bytes).cast("bigint")
    out = None
    for power in range(len(SIZE_UNITS) - 1, -1, -1):
        text = F.concat(_two_decimals(b, 1024 ** power), F.lit(" " + SIZE_UNITS[power]))
        cond = b >= F.lit(1024 ** power) if power > 0 else F.lit(True)
        out = F.when(cond, text) if out is None else out.when(cond, text)
    return F.when(b.isNotNull(), out)
