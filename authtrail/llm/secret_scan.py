"""Find credentials in texts and tell live-looking ones from widely copied examples.

Patterns give candidates; the corpus then says what they are. Each candidate's value is counted
over the distinct owners (sources) that hold it. A value that several unrelated owners share is a documentation
example or a placeholder. One that stays with an owner looks live, in however many texts the owner pastes it.

Besides assignments, access keys and long hexadecimal strings, opaque strings are candidates. They
are too common to report on looks alone, so they count only while they are owner-specific.

Counting starts inside each task and goes by (value, owner) first, so a value copied into a third of
all documents does not gather in one place. The join back spreads such values over
``SPREAD`` keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.llm.columns import unused_names
from authtrail.sources.scratch import stash

EITHER_CASE = re.IGNORECASE | re.ASCII
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", EITHER_CASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")
MIXED = re.compile(r"(?=.*[0-9].*[0-9].*[0-9])(?=.*[a-z])(?=.*[A-Z])")
KINDS = ("assign", "access", "hex", "opaque")
BASE_KINDS = KINDS[:3]
SPREAD = 64
REDACTED = "[secret]"
FOUND = "array<struct<start:long,kind:int,end:long,value_start:long,value:long>>"


def find_spans(text: str) -> list[tuple[int, int, int, int, str]]:
    """(start, kind, end, start of the value, value), sorted; positions are code points."""
    out = [(m.start(), 0, m.end(), m.start(2), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        out += [(m.start(), kind, m.end(), m.start(), m[0]) for m in pattern.finditer(text)]
    opaque = [(m.start(), 3, m.end(), m.start(), m[0]) for m in OPAQUE.finditer(text) if MIXED.match(m[0])]
    out += [o for o in opaque if not any(o[0] < b[2] and b[0] < o[2] for b in out)]
    return sorted(out)


def scan_secrets(docs: DataFrame, owner: str = "source", max_owners: int = 2) -> DataFrame:
    """(doc_id, text_hash, spans) per distinct doc_id and text.

    ``spans`` holds (start, kind, end, value_start, live), sorted. ``live`` is false for values that more than
    ``max_owners`` owners share. Null texts have no spans; a null owner is an owner like others.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(owner).cast("string").alias("owner"), "text")
    found = stash(rows.mapInArrow(_scan, f"doc_id {id_type}, text_hash long, owner string, spans {FOUND}"),
                  "secret-candidates")
    held = (found.select("doc_id", "text_hash", "owner", F.explode_outer("spans").alias("at"))
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SPREAD)).cast("int")))
    shared = (held.where("at is not null").select(F.col("at.value").alias("value"), "owner").distinct()
              .groupBy("value").agg(F.count("*").alias("owners")).where(F.col("owners") > max_owners)
              .select("value", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("value_part")))
    judged = held.join(shared, (F.col("at.value") == F.col("value")) & (F.col("part") == F.col("value_part")), "left")
    live = F.col("value").isNull()
    span = F.when(F.col("at").isNotNull() & ((F.col("at.kind") < len(BASE_KINDS)) | live), F.struct(
        "at.start", "at.kind", "at.end", "at.value_start", live.alias("live")))
    return judged.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def redact_secrets(docs: DataFrame, owner: str = "source", max_owners: int = 2) -> DataFrame:
    """``docs`` with every live-looking value replaced by ``[secret]``; examples and all other text stay.

    A column n_chars, if present, is brought up to date for changed texts.
    """
    own_id, text_hash, spans = unused_names(docs, "_id", "_hash", "_spans")
    live = scan_secrets(docs, owner, max_owners).select(
        F.col("doc_id").alias(own_id), F.col("text_hash").alias(text_hash),
        F.filter("spans", lambda s: s["live"]).alias(spans)).where(F.size(spans) > 0)
    joined = docs.join(live, F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64("text") == F.col(text_hash)), "left")
    # From the last value to the first, so that earlier positions stay valid; of values with one end the longest first.
    # A value that runs into one already blanked out joins it: only the text before that one is left to remove.
    last_first = F.reverse(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["end"].alias("end"), (s["end"] - s["value_start"]).alias("length"), s["value_start"].alias("value_start")))))
    clean = F.aggregate(last_first, F.struct(F.col("text").alias("text"), F.lit(1 << 30).alias("from")), lambda acc, s: F.when(
        (s["end"] <= acc["from"]) | (s["value_start"] < acc["from"]), F.struct(
            F.concat(F.left(acc["text"], s["value_start"].cast("int")),
                     F.when(s["end"] <= acc["from"], F.lit(REDACTED)).otherwise(F.lit("")),
                     F.substring(acc["text"], F.least(s["end"].cast("int"), acc["from"]) + 1, F.length(acc["text"]))).alias("text"),
            s["value_start"].cast("int").alias("from"))).otherwise(acc), lambda acc: acc["text"])
    changed = F.col(spans).isNotNull()
    out = joined.withColumn("text", F.when(changed, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ("start", "kind", "end", "value_start", "value")
    kind = pa.list_(pa.struct([pa.field(f, pa.int32() if f == "kind" else pa.int64()) for f in fields]))
    for batch in batches:
        spans = [[dict(zip(fields, (*s[:4], xxhash.xxh64_intdigest(s[4].encode()) - (1 << 63)))) for s in find_spans(t.as_py() or "")]
                 for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, kind)],
                                         names=["doc_id", "text_hash", "owner", "spans"])
