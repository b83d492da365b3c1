"""Parsing Security-log record XML into typed authentication events.

``from_xml`` with a fixed schema parses on the executors in the JVM; a malformed record
lands in the corrupt-record column instead of failing the job, which is how bad rows
are set aside for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authtrail.functions import normalize
from authtrail.sources.tables import EVENT_COLUMNS

_S = T.StringType()
CORRUPT = "_corrupt"

# The parts of an Event element the parser reads; everything else is skipped.
EVENT_XML_SCHEMA = T.StructType([
    T.StructField("System", T.StructType([
        T.StructField("EventID", _S),
        T.StructField("EventRecordID", _S),
        T.StructField("Channel", _S),
        T.StructField("Computer", _S),
        T.StructField("TimeCreated", T.StructType([T.StructField("_SystemTime", _S)])),
    ])),
    T.StructField("EventData", T.StructType([
        T.StructField("Data", T.ArrayType(T.StructType([
            T.StructField("_Name", _S), T.StructField("_VALUE", _S)]))),
    ])),
    T.StructField(CORRUPT, _S),
])

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "false"}

# The whole text must be one Event element. A declaration and comments may precede it, comments may
# follow it. The atomic groups stop at the first closing tag, so nothing can hide behind a second one.
COMMENTS = r"(?:\s*+<!--(?>.*?-->))*+\s*+"
EVENT_ROOT = (r"(?s)^\s*+(?:<\?xml(?>.*?\?>))?" + COMMENTS + r"<Event(?=[\s>/])(?>.*?</Event\s*>)" + COMMENTS + "$")

# Payload fields that feed the typed columns, by event ID.
TARGET_USER_FIELD = {4672: "SubjectUserName", 4778: "AccountName", 4779: "AccountName"}
MEMBER_EVENTS = [4728, 4732]
LOGON_ID_FIELD = {**{c: "TargetLogonId" for c in (4624, 4634, 4647, 4800, 4801)},
                  4672: "SubjectLogonId", 4778: "LogonID", 4779: "LogonID"}
ADDRESS_FIELD = {4624: "IpAddress", 4625: "IpAddress", 4648: "IpAddress",
                 4778: "ClientAddress", 4779: "ClientAddress"}
LOGON_TYPE_EVENTS = [4624, 4625, 4634]
TARGET_DOMAIN_FIELD = {4672: "SubjectDomainName", 4778: "AccountDomain", 4779: "AccountDomain"}
WITHOUT_DOMAIN = [4798]


def _first_wins(entries: Column) -> Column:
    """Drop entries with a null name and every repeat of a name after its first."""
    named = F.filter(entries, lambda e: e["_Name"].isNotNull())
    return F.filter(named, lambda e, i: ~F.exists(F.slice(named, 1, i), lambda p: p["_Name"] == e["_Name"]))


def _by_code(code: Column, fields: dict[int, str], data: Column) -> Column:
    out = None
    for event_id, name in sorted(fields.items()):
        value = F.try_element_at(data, F.lit(name))
        out = F.when(code == event_id, value) if out is None else out.when(code == event_id, value)
    return out


def parse_raw(raw: DataFrame) -> DataFrame:
    """Every raw record with its parsed columns and ``_ok``: whether it parsed.

    The parse sits in a one-element ``explode`` so that filters on its result cannot be
    pushed beneath it, which would inline and repeat ``from_xml`` once per reference.
    """
    parsed = raw.withColumn(
        "_x", F.explode(F.array(F.from_xml(F.col("xml"), EVENT_XML_SCHEMA, XML_OPTIONS))))
    readable = F.col("error").isNull() & F.col("xml").isNotNull() & F.col("xml").rlike(EVENT_ROOT)
    return _event_columns(parsed, readable)


def _event_columns(parsed: DataFrame, readable: Column) -> DataFrame:
    """Add the event's columns, taken from its parsed element ``_x``, and ``_ok``."""
    entries = _first_wins(F.col("_x.EventData.Data"))
    data = F.map_from_entries(F.transform(entries, lambda e: F.struct(
        e["_Name"].alias("key"), F.coalesce(e["_VALUE"], F.lit("")).alias("value"))))
    code = F.col("_x.System.EventID").try_cast("int")
    record_id = F.col("_x.System.EventRecordID").try_cast("bigint")
    ts = F.try_to_timestamp(F.col("_x.System.TimeCreated._SystemTime"))
    ok = (readable & F.col(f"_x.{CORRUPT}").isNull() & code.isNotNull() & record_id.isNotNull() & ts.isNotNull())
    return (parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
                  .withColumn("event_data", F.when(F.col("_ok"), data))
                  .withColumn("event_code", code)
                  .withColumn("record_id", record_id)
                  .withColumn("ts", ts)
                  .withColumn("channel", F.col("_x.System.Channel")))


def typed_events(parsed: DataFrame) -> DataFrame:
    """Typed, normalised event columns from parsed records that passed."""
    code = F.col("event_code")
    data = F.col("event_data")
    member = F.try_element_at(data, F.lit("MemberName"))
    member_or_sid = F.when(member.isNull() | (F.btrim(member, F.lit(normalize.EDGE_SPACE)) == "-"),
                           F.try_element_at(data, F.lit("MemberSid"))).otherwise(member)
    target = (F.when(code.isin(*MEMBER_EVENTS), member_or_sid)
               .otherwise(F.coalesce(_by_code(code, TARGET_USER_FIELD, data),
                                     F.when(~code.isin(*TARGET_USER_FIELD), F.try_element_at(data, F.lit("TargetUserName"))))))
    domain = F.when(code.isin(*TARGET_DOMAIN_FIELD), _by_code(code, TARGET_DOMAIN_FIELD, data)).when(
        ~code.isin(*WITHOUT_DOMAIN), F.try_element_at(data, F.lit("TargetDomainName")))
    logon_type = F.when(code.isin(*LOGON_TYPE_EVENTS), F.try_element_at(data, F.lit("LogonType")).try_cast("int"))
    return parsed.where("_ok").select(
        "record_id", "ts", "host", "acquisition", "event_code", "channel",
        normalize.account(target).alias("target_user"),
        normalize.account(F.try_element_at(data, F.lit("SubjectUserName"))).alias("subject_user"),
        normalize.logon_id(_by_code(code, LOGON_ID_FIELD, data)).alias("logon_id"),
        logon_type.alias("logon_type"),
        normalize.address(_by_code(code, ADDRESS_FIELD, data)).alias("src_ip"),
        domain.alias("target_domain"),
        "event_data",
    ).select(*EVENT_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Records that did not parse, with the reason and the decoder's message."""
    decoder = F.col("error").isNotNull()
    return parsed.where(~F.col("_ok")).select(
        "host", "acquisition", "path",
        F.when(decoder, F.lit("decoder")).otherwise(F.lit("parse")).alias("reason"),
        F.when(decoder, F.col("error")).alias("detail"))


def parse_events(raw: DataFrame) -> DataFrame:
    """Typed events from raw records; unparsable rows are left out (see :func:`split_errors`)."""
    return typed_events(parse_raw(raw))


RECORD_TAG = "<Event"


def exported_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records (host, acquisition, path, xml, error) from exported XML files, with many Event elements each.

    The files lie in ``<folder>/host=<host>/acquisition=<acquisition>``, which gives those two columns. A record runs from
    its start tag to the next one or to the root's end tag, so a damaged record never takes the one after it along.

    Files are read in blocks. Text is cut wherever a tag begins like the record's, and the pieces of a record are put together
    again: records are numbered within their block, and a small count per block says where its numbers start.
    """
    places = [T.StructField(name, _S) for name in ("value", "host", "acquisition")]
    block = ["path", "start"]
    pieces = (spark.read.schema(T.StructType(places)).option("lineSep", RECORD_TAG).text(folder)
              .select("value", "host", "acquisition", F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"))
              .withColumn("begins", F.col("value").rlike(r"^[\s>]").cast("long")))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.groupBy(*block).agg(F.sum("begins").alias("n")).select(*block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = F.sum("begins").over(Window.partitionBy(*block).orderBy("at"))
    records = (pieces.withColumn("own", own).join(offsets, block).withColumn("number", F.col("own") + F.col("earlier"))
               .where(F.col("number") > 0).groupBy("host", "acquisition", "path", "number")
               .agg(F.array_sort(F.collect_list(F.struct("start", "at", "value"))).alias("pieces")))
    text = F.concat(F.lit(RECORD_TAG), F.array_join(F.col("pieces")["value"], RECORD_TAG))
    text = F.btrim(F.regexp_replace(text, r"(?s)</Events.*$", ""), F.lit(normalize.EDGE_SPACE))
    return records.select("host", "acquisition", "path", text.alias("xml"), F.lit(None).cast("string").alias("error"))


def read_exported_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events from exported XML files; see :func:`exported_records`. Damaged records are left out."""
    return parse_events(exported_records(spark, folder))


def exported_errors(spark: SparkSession, folder: str) -> DataFrame:
    """(host, acquisition, xml): the records of exported XML files that cannot be read."""
    return parse_raw(exported_records(spark, folder)).where(~F.col("_ok")).select("host", "acquisition", "xml")


def split_errors(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good events, quarantined records) from one parse of the raw records."""
    parsed = parse_raw(raw)
    return typed_events(parsed), quarantined(parsed)
