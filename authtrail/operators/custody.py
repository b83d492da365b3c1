"""A tamper-evident custody record: every file's entry is sealed together with the entry before it.

An entry's digest covers the previous digest, so changing, removing, inserting or moving an entry changes all digests from
there on. A chain is sequential by nature; hosts are independent, and file contents are hashed before the chain is built, so
one host's chain reads a few short strings per file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAIN_SCHEMA = "host string, position long, acquisition string, path string, content_sha256 string, entry_sha256 string"


def custody_chain(artifacts: DataFrame) -> DataFrame:
    """One entry per collected file, in order of acquisition and path within its host; position counts from 1."""
    parts = int(artifacts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = artifacts.select("host", "acquisition", "path", F.sha2("content", 256).alias("content_sha256"), F.concat_ws(
        "\n", F.sha2("content", 256), F.col("length").cast("string"), F.date_format("acquired_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        "acquisition", "path").alias("entry"))
    return (rows.repartition(parts, "host").sortWithinPartitions("host", "acquisition", "path", "entry")
            .mapInArrow(_seal, CHAIN_SCHEMA))


def _seal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    host, position, digest = None, 0, ""
    for batch in batches:
        positions, digests = [], []
        for name, entry in zip(batch.column("host").to_pylist(), batch.column("entry").to_pylist()):
            if name != host:
                host, position, digest = name, 0, hashlib.sha256(name.encode()).hexdigest()
            position += 1
            digest = hashlib.sha256(f"{digest}\n{entry}".encode()).hexdigest()
            positions.append(position)
            digests.append(digest)
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(positions, pa.int64()), *(batch.column(c) for c in ("acquisition", "path", "content_sha256")),
             pa.array(digests, pa.string())], names=["host", "position", "acquisition", "path", "content_sha256", "entry_sha256"])


def broken_chains(stored: DataFrame, artifacts: DataFrame) -> DataFrame:
    """(host, position, path): each host's first stored entry that the files no longer bear out, or that is missing.

    Entries that the files add at the end of a chain are no break.
    """
    now = custody_chain(artifacts).select("host", "position", F.col("path").alias("path_now"), F.col("entry_sha256").alias("now"))
    ends = stored.groupBy("host").agg(F.max("position").alias("last"))
    both = stored.select("host", "position", "path", "entry_sha256").join(now, ["host", "position"], "full_outer").join(ends, "host")
    broken = both.where((F.col("position") <= F.col("last")) & ~F.col("entry_sha256").eqNullSafe(F.col("now")))
    return broken.groupBy("host").agg(F.min(F.struct("position", F.coalesce("path", "path_now").alias("path"))).alias("first")).select(
        "host", "first.position", "first.path")
