"""How far an intruder could have got: a search over accounts and hosts in which every step follows in time.

An attacked account is held from its first finding on. When a held account uses explicit credentials (4648), the account
used is held from then on. Each round hands the accounts that were held anew, or earlier than known, along their
4648 events; it ends when nothing changes. One round costs a join of those accounts with the handovers, so the
number of jobs is the length of the longest trail, not the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.sources.scratch import stash

HANDOVER, ENTRIES = 4648, [4624, 4778]
INTRUSION_CODES = [HANDOVER, *ENTRIES]


def held_accounts(handovers: DataFrame, attacked: DataFrame) -> DataFrame:
    """(account, since, path): every account within reach, from when, and the accounts it was reached through.

    ``handovers`` has (subject, account, ts); ``attacked`` has (account, ts) and may repeat accounts. Events at the
    moment an account is first held count. Null accounts are skipped.
    """
    steps = stash(handovers.where(F.col("subject").isNotNull() & F.col("account").isNotNull() & (F.col("subject") != F.col("account")))
                  .select(F.col("subject").alias("giver"), "account", "ts").distinct(), "handovers")
    held = stash(attacked.where(F.col("account").isNotNull()).groupBy("account").agg(F.min("ts").alias("since"))
                 .withColumn("path", F.array("account")).withColumn("changed", F.lit(True)), "held-accounts")
    while not held.where("changed").isEmpty():
        giver = held.where("changed").select(F.col("account").alias("giver"), F.col("since").alias("from"), "path")
        reached = (steps.join(giver, "giver").where(F.col("ts") >= F.col("from")).groupBy("account")
                   .agg(F.min(F.struct("ts", "path")).alias("new")))
        earlier = F.col("new").isNotNull() & (F.col("since").isNull() | (F.col("new.ts") < F.col("since")))
        held = stash(held.drop("changed").join(reached, "account", "full_outer").select(
            "account", F.when(earlier, F.col("new.ts")).otherwise(F.col("since")).alias("since"),
            F.when(earlier, F.concat("new.path", F.array("account"))).otherwise(F.col("path")).alias("path"),
            earlier.alias("changed")), "held-accounts")
    return held.drop("changed")


def attack_paths(events: DataFrame, attacked: DataFrame) -> DataFrame:
    """Per host within reach: the earliest logon there by a held account, that account, and how it was reached.

    ``events`` are prepared events with the acting account as ``subject``; ``attacked`` has (account, ts).
    """
    held = held_accounts(events.where(F.col("event_code") == HANDOVER), attacked)
    entries = events.where(F.col("event_code").isin(*ENTRIES)).select("host", "account", "ts")
    first = (entries.join(held, "account").where(F.col("ts") >= F.col("since"))
             .groupBy("host").agg(F.min(F.struct("ts", "account", "path")).alias("first")))
    return first.select("host", F.col("first.ts").alias("reached_ts"), "first.account", "first.path")
