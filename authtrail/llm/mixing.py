"""Mix sources to target weights with capped water-filling.

Each source should supply words in proportion to its weight, but no source may be repeated
more than ``max_epochs`` times. Sources that would exceed that are held at their cap, and what
they leave over is shared by weight among the rest, until none is above.

The level at which this settles is found in one pass. Sorted by cap / weight, the sources
held at their cap come first, so running totals of caps and weights give, for each source, the
level that would apply if all before it were capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.llm.columns import unused_names
from authtrail.sources.scratch import stash

WORD = r"[^\x20\x09-\x0D]+"
SLICE_DOCS = 1000
MAX_BROADCAST_SOURCES = 100_000


def count_words(text: Column) -> Column:
    """Runs of characters other than space, tab and line ends; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.0, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    The sources share ``share`` times the sum of all sizes. When even all caps together
    are less than that, every source is at its cap. A source without a positive weight gets 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weighed = (sizes.withColumn("_cap", cap.cast("double")).withColumn("_weight", F.col("weight").cast("double"))
               .withColumn("_goal", F.sum("source_size").over(everything) * F.lit(float(share))))
    active = weighed.where("_weight > 0")
    levels = (active
              .withColumn("_level", (F.col("_goal") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                          / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
              # The first source that stays below its cap sets the level for all after it.
              .withColumn("_level", F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level")))
                          .over(everything))
              .withColumn("target", F.least(F.col("_cap"), F.coalesce(F.col("_level") * F.col("_weight"),
                                                                       F.col("_cap")))))
    rest = weighed.where("_weight <= 0 or _weight is null").withColumn("target", F.lit(0.0))
    return levels.select(*sizes.columns, "target").unionByName(rest.select(*sizes.columns, "target"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.0, max_epochs: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with size, source_size, target and taken, all in words.

    ``weights`` has (source, weight); without it all sources weigh the same. A source whose target
    is 1.7 times its size gives every document once, and a seeded sample of documents that holds
    0.7 of its words a second time. The last document drawn is taken in part, so each slice of
    a source meets its share to the word. The draw depends only on the seed and the rows.

    Null texts and texts without words take 0. A null source is a source of its own. Columns of
    ``docs`` with the added names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken").withColumn("size", count_words(F.col("text")))
    name, slices, draw, slice_no, epochs = unused_names(docs, "_source", "_slices", "_draw", "_slice", "_epochs")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1))
    else:
        named = weights.groupBy(F.col("source").alias("_name")).agg(F.max("weight").alias("weight"))
        sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("_name")), "left").drop("_name")
    targets = stash(source_targets(sizes, share, max_epochs), "source-targets").select(
        F.col("source").alias(name), "source_size", "target", F.ceil(F.col("_docs") / SLICE_DOCS).alias(slices))
    if targets.count() <= MAX_BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    planned = (docs.join(targets, F.col("source").eqNullSafe(F.col(name)))
               .withColumn(draw, F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")))
               .withColumn(slice_no, F.pmod(F.xxhash64(draw), F.col(slices)))
               .withColumn(epochs, F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(F.lit(0.0))))
    slice_rows = Window.partitionBy(name, slice_no)
    before = slice_rows.orderBy(draw, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    part = F.round((F.col(epochs) - F.floor(epochs)) * F.sum("size").over(slice_rows)).cast("long") \
        - F.coalesce(F.sum("size").over(before), F.lit(0))
    return (planned.withColumn("taken", F.floor(epochs) * F.col("size")
                               + F.greatest(F.lit(0), F.least(F.col("size"), part)))
            .select(*docs.columns, "source_size", "target", "taken"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per copy, numbered from 1 in ``copy``. Texts are always whole.

    A document that :func:`mix_sources` takes in part gives one more copy if at least half of it is taken, which
    brings its slice of the source nearer to the target than leaving it out.
    """
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    kept = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken", "copy")]
    taken = mixed.where((F.col("taken") > 0) & (copies > 0))
    return taken.select(*kept, F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
