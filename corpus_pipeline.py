"""Turn raw documents into a training mix, in five stages.

Each stage takes all that the one before kept. ``run`` writes every stage's result as Parquet to the
cluster's shared folder and reads it back, so a lost executor never costs more than one stage. A stage's own
intermediate tables are dropped once its result is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.llm.decontamination import drop_contaminated
from authtrail.llm.mixing import mix_sources, repeat_documents
from authtrail.llm.queries import TOXIC_SCORE, cycle_weights, read_table
from authtrail.llm.secret_scan import redact_secrets
from authtrail.llm.simhash_dedup import drop_near_duplicates
from authtrail.llm.toxicity import fit_toxicity, score_toxicity
from authtrail.sources.scratch import dropping_scratch, stash


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones scores below the toxicity threshold."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where(F.col("score") < TOXIC_SCORE).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials blanked out."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: one row per copy of a document, 1.5 times the words, no source above two epochs."""
    return repeat_documents(mix_sources(docs, cycle_weights(docs), share=1.5, max_epochs=2.0, seed=17))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies), ("benchmark leaks", drop_benchmark_leaks),
          ("secrets", hide_secrets), ("source mix", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with dropping_scratch(spark):
            docs = stash(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}", keep=True)
    return docs
