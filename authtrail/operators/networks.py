"""Events by address range: an address plan in which the most specific range applies, and ranges that attacks come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.functions.networks import address_bits, network_text

# Prefix lengths that a range to block may have, by family.
BLOCKABLE = {"4": range(8, 33), "6": range(16, 129)}


def narrowest_ranges(addresses: DataFrame, plan: DataFrame) -> DataFrame:
    """(bits, range): for each distinct address, the longest range of the plan that holds it.

    Both tables have a column ``bits``. Each address is cut to the prefix lengths that the plan uses (161 at most), and the
    cut addresses meet the ranges in an equi-join.
    """
    ranges = plan.select(F.col("bits").alias("range")).where(F.col("range").isNotNull()).distinct()
    lengths = [r[0] for r in ranges.select(F.length("range")).distinct().collect()]
    cuts = F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda n: n <= F.length("bits"))
    return (addresses.select("bits").distinct()
            .withColumn("range", F.explode(F.transform(cuts, lambda n: F.substring(F.col("bits"), F.lit(1), n))))
            .join(ranges, "range").groupBy("bits").agg(F.max(F.struct(F.length("range").alias("n"), "range")).alias("found"))
            .select("bits", "found.range"))


def _by_address(events: DataFrame) -> DataFrame:
    """Logons and failures per valid address and account."""
    failed = F.col("event_code") == 4625
    return (events.groupBy("src_ip", "account").agg(F.count_if(~failed).alias("logons"), F.count_if(failed).alias("failures"))
            .withColumn("bits", address_bits("src_ip")).where(F.col("bits").isNotNull()))


def access_by_network(events: DataFrame, plan: DataFrame) -> DataFrame:
    """Per range of the plan: logons, failures, and distinct addresses and accounts, each event in one range.

    ``events`` are prepared events; logons are 4624 and 4778, failures 4625. ``plan`` has the ranges as ``bits``.
    """
    counts = _by_address(events.where(F.col("event_code").isin(4624, 4625, 4778)))
    return _per_range(counts, narrowest_ranges(counts, plan)).select("network", "logons", "failures", "addresses", "accounts")


def attacking_networks(events: DataFrame, percent: int = 1) -> DataFrame:
    """The narrowest ranges that each draw ``percent`` of all failed logons, those of narrower listed ranges left out."""
    counts = _by_address(events.where(F.col("event_code") == 4625))
    total = counts.agg(F.sum("failures")).first()[0] or 0
    lengths = F.when(F.col("bits").startswith("4"), F.sequence(F.lit(BLOCKABLE["4"][0] + 1), F.lit(BLOCKABLE["4"][-1] + 1))).otherwise(
        F.sequence(F.lit(BLOCKABLE["6"][0] + 1), F.lit(BLOCKABLE["6"][-1] + 1)))
    # At most 100 / percent ranges of each length reach the share, whatever the number of addresses.
    large = (counts.groupBy("bits").agg(F.sum("failures").alias("failures"))
             .select("failures", F.explode(F.transform(lengths, lambda n: F.substring(F.col("bits"), F.lit(1), n))).alias("range"))
             .groupBy("range").agg(F.sum("failures").alias("failures")).where(F.col("failures") * 100 >= total * percent).collect())
    claimed: dict[str, int] = {}
    listed = []
    for row in sorted(large, key=lambda r: -len(r["range"])):
        own = row["failures"] - claimed.get(row["range"], 0)
        if own * 100 >= total * percent:
            listed.append((row["range"],))
            for n in range(1, len(row["range"])):
                claimed[row["range"][:n]] = claimed.get(row["range"][:n], 0) + own
    plan = events.sparkSession.createDataFrame(listed, "bits string")
    return _per_range(counts, narrowest_ranges(counts, plan)).select("network", "failures", "addresses", "accounts")


def _per_range(counts: DataFrame, ranges: DataFrame) -> DataFrame:
    return (counts.join(ranges, "bits").groupBy("range")
            .agg(F.sum("logons").alias("logons"), F.sum("failures").alias("failures"),
                 F.count_distinct("bits").alias("addresses"), F.count_distinct("account").alias("accounts"))
            .withColumn("network", network_text("range")))
