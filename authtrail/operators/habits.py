"""Logons at times of day at which the account hardly ever logs on.

The clock is a circle: a logon's neighbours are all logons of its account within ``window`` minutes of its time of day, on
whatever date. They are counted from a histogram of minutes, which has at most 1,440 rows per account however busy
it is. Minutes that lie wholly within reach already rule out most logons; only for the rest are the two minutes at
the edges counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions import timefmt

DAY_MINUTES = 1440
MINUTE_US = 60 * timefmt.US_PER_SECOND


def unusual_hours(events: DataFrame, min_logons: int = 50, window: int = 60, max_percent: int = 2) -> DataFrame:
    """Successful logons (4624) with at most ``max_percent`` of their account's logons near their time of day.

    ``events`` are prepared events. Accounts with fewer than ``min_logons`` logons are not judged. Adds ``similar``, the
    logons near that time, itself included, and ``total``.
    """
    if not 0 < window < DAY_MINUTES // 2:
        raise ValueError("window must be under twelve hours")
    time = timefmt.utc_time_of_day_us("ts")
    logons = (events.where((F.col("event_code") == 4624) & F.col("account").isNotNull())
              .select("account", "ts", "host", "src_ip", "record_id", timefmt.floor_div(time, MINUTE_US).cast("int").alias("minute"),
                      (time % MINUTE_US).alias("offset")))
    minutes = logons.groupBy("account", "minute").agg(F.count("*").alias("n"))
    totals = minutes.groupBy("account").agg(F.sum("n").alias("total")).where(F.col("total") >= min_logons)

    # The day before and after continue the circle.
    near = Window.partitionBy("account").orderBy("at").rangeBetween(1 - window, window - 1)
    around = F.explode(F.array(*[F.col("minute") + F.lit(d * DAY_MINUTES) for d in (-1, 0, 1)]))
    quiet = (minutes.join(totals, "account").withColumn("at", around).withColumn("inner", F.sum("n").over(near))
             .where((F.col("at") == F.col("minute")) & (F.col("inner") * 100 <= F.col("total") * max_percent))
             .select("account", "minute", "inner", "total"))
    times = logons.join(quiet, ["account", "minute"]).select("account", "minute", "offset", "inner", "total").distinct()

    # In the minute ``window`` before, later offsets are in reach; in the one after, earlier ones.
    edges = F.inline(F.array(*[F.struct(((F.col("minute") + F.lit(shift)) % DAY_MINUTES).alias("edge"), F.lit(later).alias("later"))
                               for shift, later in ((DAY_MINUTES - window, True), (window, False))]))
    asked = times.select("account", "minute", "offset", edges).withColumn("n", F.lit(0).cast("long"))
    counted = (logons.withColumnRenamed("minute", "edge").join(asked.select("account", "edge").distinct(), ["account", "edge"], "left_semi")
               .groupBy("account", "edge", "offset").agg(F.count("*").alias("n")))
    from_start = Window.partitionBy("account", "edge").orderBy("offset").rangeBetween(Window.unboundedPreceding, 0)
    from_end = Window.partitionBy("account", "edge").orderBy(F.desc("offset")).rangeBetween(Window.unboundedPreceding, 0)
    outer = (asked.unionByName(counted, allowMissingColumns=True)
             .withColumn("reach", F.when(F.col("later"), F.sum("n").over(from_end)).otherwise(F.sum("n").over(from_start)))
             .where(F.col("minute").isNotNull()).groupBy("account", "minute", "offset").agg(F.sum("reach").alias("outer")))
    found = (times.join(outer, ["account", "minute", "offset"]).withColumn("similar", F.col("inner") + F.col("outer"))
             .where(F.col("similar") * 100 <= F.col("total") * max_percent))
    return logons.join(found, ["account", "minute", "offset"]).select(
        F.lit("unusual_hours").alias("rule"), F.lit("Medium").alias("severity"), "ts", "host", "account", "src_ip", "record_id",
        "similar", "total")
