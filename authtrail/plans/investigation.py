"""Jobs that follow accounts and addresses across the fleet: (spark, root) in, one report out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.functions import normalize
from authtrail.functions.networks import address_bits, network_bits
from authtrail.operators import groups, habits, identities, intrusion, networks, presence, rules
from authtrail.session import fresh_dir
from authtrail.sources.scratch import stash
from authtrail.sources.tables import Tables

# Ranges that every address plan should know, and the ranges drawn around each known address, by family.
GENERAL_RANGES = ["0.0.0.0/0", "10.0.0.0/8", "127.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16",
                  "::/0", "::1/128", "fc00::/7", "fe80::/10"]
RANGES_AROUND = {"4": [16, 24, 28], "6": [48, 64]}


def _prepared(spark: SparkSession, root: str, codes: list[int], subject: bool = False) -> DataFrame:
    return rules.prepare_events(Tables(spark, root).auth_events, codes, subject)


def attack_paths(spark: SparkSession, root: str) -> DataFrame:
    """Per host: the earliest moment a guessed or handed-over account could have brought an intruder there."""
    events = stash(_prepared(spark, root, [4625, *intrusion.INTRUSION_CODES], subject=True), "intrusion-events")
    return intrusion.attack_paths(events, rules.brute_force(events, 5, 300, by="account"))


def address_plan(spark: SparkSession, known: DataFrame) -> DataFrame:
    """The general ranges and those around each known address, as bits."""
    general = spark.createDataFrame([(r,) for r in GENERAL_RANGES], "network string").select(network_bits("network").alias("bits"))
    own = known.select(address_bits(normalize.address("src_ip")).alias("bits")).where(F.col("bits").isNotNull()).distinct()
    lengths = F.when(F.col("bits").startswith("4"), F.array(*map(F.lit, RANGES_AROUND["4"]))).otherwise(F.array(*map(F.lit, RANGES_AROUND["6"])))
    around = own.select(F.explode(F.transform(lengths, lambda n: F.substring(F.col("bits"), F.lit(1), n + 1))).alias("bits"))
    return general.unionByName(around).distinct()


def access_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Logons and failures per range of the address plan, each event in the narrowest range that holds its source."""
    plan = address_plan(spark, Tables(spark, root).known)
    return networks.access_by_network(_prepared(spark, root, [4624, 4625, 4778]), plan)


def attacking_networks(spark: SparkSession, root: str) -> DataFrame:
    """The narrowest address ranges that each draw at least 1% of all failed logons."""
    return networks.attacking_networks(stash(_prepared(spark, root, [4625]), "failed-logons"), percent=1)


def unusual_hours(spark: SparkSession, root: str) -> DataFrame:
    """Successful logons at a time of day when that account hardly ever logs on."""
    return habits.unusual_hours(stash(_prepared(spark, root, [4624]), "logons"), min_logons=50, window=60, max_percent=2)


def session_presence(spark: SparkSession, root: str) -> DataFrame:
    """How long someone was really at work in each interactive session."""
    return presence.session_presence(Tables(spark, root).auth_events)


def simultaneous_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which an account was in interactive use on several hosts at once."""
    return presence.simultaneous_sessions(Tables(spark, root).auth_events)


def group_additions(spark: SparkSession, root: str) -> DataFrame:
    """Who put which account into which group, when it was created and when it next logged on."""
    return groups.group_additions(Tables(spark, root).auth_events)


def new_identities_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Stores one summary per day, then estimates each day's accounts and addresses that no earlier day had."""
    summaries = fresh_dir(spark, "daily-summaries")
    identities.add_summaries(rules.prepare_events(Tables(spark, root).auth_events, subject=False), summaries)
    return identities.new_identities(identities.read_summaries(spark, summaries))
