"""Tables decoded from flattened registry values: accounts, system facts, cached logons.

Binary fields are read with column expressions (``substring``, ``hex``, ``conv``), so
decoding runs inside whole-stage codegen and a truncated value yields nulls, not errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions import normalize
from authtrail.operators import events as ev

SAM_USER_PATTERN = r"^SAM\\Domains\\Account\\Users\\([0-9A-Fa-f]{8})$"
SAM_NAME_PATTERN = r"^SAM\\Domains\\Account\\Users\\Names\\(.+)$"

# Offsets of the SAM account record ``F`` (little-endian): last login, flags, counters.
F_LAST_LOGIN, F_FLAGS, F_BAD_PASSWORDS, F_LOGONS = 8, 56, 64, 66
FLAG_DISABLED, FLAG_LOCKED = 0x1, 0x400

ACCOUNT_COLUMNS = ["host", "acquisition", "rid", "account", "disabled", "locked", "last_login",
                   "bad_password_count", "logon_count"]


def _good(values: DataFrame, hive: str) -> DataFrame:
    return values.where((F.col("hive") == hive) & F.col("error").isNull())


CONTROL_SET_PATTERN = r"^ControlSet(\d{3})\\(.*)$"
COMPUTER_NAME_KEY = r"Control\ComputerName\ComputerName"
TIME_ZONE_KEY = r"Control\TimeZoneInformation"
WINDOWS_KEY = r"Control\Windows"


CACHE_SLOT_PATTERN = r"^NL\$([1-9]|10)$"


def acquisition_pairs(values: DataFrame) -> DataFrame:
    """Each acquisition of a host with the host's previous one in text order."""
    acqs = values.select("host", "acquisition").distinct()
    prev = F.lag("acquisition").over(Window.partitionBy("host").orderBy("acquisition"))
    return (acqs.withColumn("old_acquisition", prev)
                .where(F.col("old_acquisition").isNotNull())
                .select("host", "old_acquisition", F.col("acquisition").alias("new_acquisition")))


def compare_acquisitions(values: DataFrame) -> DataFrame:
    """Registry values added, removed or changed between consecutive acquisitions of a host."""
    good = values.where(F.col("error").isNull())
    pairs = acquisition_pairs(good)
    key = ["host", "old_acquisition", "new_acquisition", "hive", "key_path", "value_name"]
    new = (good.join(pairs.withColumnRenamed("new_acquisition", "acquisition"), ["host", "acquisition"])
               .select("host", "old_acquisition", F.col("acquisition").alias("new_acquisition"), "hive",
                       "key_path", "value_name", F.col("value_type").alias("_new_type"),
                       F.col("data").alias("_new_data"), F.lit(True).alias("_in_new")))
    old = (good.join(pairs.withColumnRenamed("old_acquisition", "acquisition"), ["host", "acquisition"])
               .select("host", F.col("acquisition").alias("old_acquisition"), "new_acquisition", "hive",
                       "key_path", "value_name", F.col("value_type").alias("_old_type"),
                       F.col("data").alias("_old_data"), F.lit(True).alias("_in_old")))
    both = new.join(old, key, "full_outer")
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
               .when(F.col("_in_new").isNull(), F.lit("removed"))
               .when(~F.col("_new_type").eqNullSafe(F.col("_old_type"))
                     | ~F.col("_new_data").eqNullSafe(F.col("_old_data")), F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
                .select("host", "old_acquisition", "new_acquisition", "hive", "key_path", "value_name", "change"))
