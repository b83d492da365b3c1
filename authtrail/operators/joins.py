"""Join helpers: bucketed range joins.

Spark has no native range join; an equi-join on a time bucket plus a ``between``
filter keeps the join hash- or sort-merge-based and stops hot keys from pairing every
row with every other row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Joins with dimension tables (zones, allow-lists, baselines, case hosts) carry no
# broadcast hint. Spark broadcasts a side only when its estimated size is under
# spark.sql.autoBroadcastJoinThreshold, and adaptive execution re-checks the measured
# size at run time; a larger side is joined by shuffle instead. A table that grows with
# the fleet therefore never gets broadcast unchecked.


def bucket_of(us: Column, width_us: int) -> Column:
    from authtrail.functions.timefmt import floor_div

    return floor_div(us, width_us)


def buckets_covering(lo_us: Column, hi_us: Column, width_us: int) -> Column:
    """Every bucket number that the closed interval [lo, hi] touches, as an array."""
    return F.sequence(bucket_of(lo_us, width_us), bucket_of(hi_us, width_us))
