"""Count the tokens of each document in flat token files that have no index.

A token file is a plain run of little-endian token ids, of 16 or 32 bits, in which an end-of-document id closes
each document. Its blocks are read in parallel. Each task searches its block for the closing
id with numpy and reports where documents end. A prefix scan over one small row per block then gives each
block its place and the last end before it, which stitches the documents that cross block borders, however many
blocks they span. The documents themselves stay with their blocks.

Files are listed by Spark and read through Arrow's file systems, so any store that both reach works.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtrail.sources.scratch import stash

BLOCK_TOKENS = 4 << 20


def token_blocks(spark: SparkSession, path: str, block_tokens: int = BLOCK_TOKENS, token_bytes: int = 2) -> DataFrame:
    """(path, block, start, length): the byte ranges of all token files below ``path``; nothing is read yet."""
    size = block_tokens * token_bytes
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    last = F.floor((F.greatest("length", F.lit(1)) - 1) / size)
    return (files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .select("path", "block", (F.col("block") * size).alias("start"),
                    F.least(F.lit(size), F.col("length") - F.col("block") * size).cast("long").alias("length")))


def count_tokens(blocks: DataFrame, end_id: int, token_bytes: int = 2) -> DataFrame:
    """(path, position, n_tokens) per document, numbered from 0 in its file; the closing id is not counted.

    Tokens after the last closing id are a last, unclosed document. Two closing ids in a row enclose an empty one.
    Bytes at the end of a file that make no whole token are ignored. An empty table gives an empty result.
    """
    schema = "path string, block long, n_tokens long, ends array<long>"
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stash(blocks.repartition(parts, "path", "block").mapInArrow(
        lambda batches: _search(batches, end_id, np.dtype(f"<u{token_bytes}")), schema), "token-blocks")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path").orderBy("block")
    length = F.size("ends")
    # Positions within the file: where the block starts, and the last document end before it.
    placed = (found.select("path", "block", "n_tokens", length.alias("n_ends"), F.try_element_at("ends", F.lit(-1)).alias("last_end"))
              .withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
              .withColumn("first", F.coalesce(F.sum("n_ends").over(before), F.lit(0)))
              .withColumn("stop", F.col("offset") + F.col("last_end"))
              .withColumn("open_from", F.coalesce(F.max("stop").over(before) + 1, F.lit(0)))
              .withColumn("is_last", F.lead("block").over(whole).isNull())
              .join(found.select("path", "block", "ends"), ["path", "block"]))
    file_end = F.col("offset") + F.col("n_tokens")
    unclosed = F.col("is_last") & (F.coalesce(F.col("stop") + 1, F.col("open_from")) < file_end)
    ends = F.transform("ends", lambda e: e + F.col("offset"))
    ends = F.when(unclosed, F.concat(ends, F.array(file_end))).otherwise(ends)
    lengths = placed.withColumn("stops", ends).select("path", "first", F.posexplode(F.transform(
        "stops", lambda e, i: F.when(i == 0, e - F.col("open_from")).otherwise(e - F.get("stops", i - 1) - 1))))
    return lengths.select("path", (F.col("first") + F.col("pos")).alias("position"), F.col("col").alias("n_tokens"))


def _search(batches: Iterator[pa.RecordBatch], end_id: int, token: np.dtype) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as source:
                data = source.read_at(row["length"], row["start"])
            tokens = np.frombuffer(data, dtype=token, count=len(data) // token.itemsize)
            ends = np.flatnonzero(tokens == end_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["path"]]), pa.array([row["block"]], pa.int64()), pa.array([len(tokens)], pa.int64()),
                 pa.array([ends], pa.list_(pa.int64()))], names=["path", "block", "n_tokens", "ends"])
