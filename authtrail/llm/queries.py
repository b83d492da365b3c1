"""Corpus jobs with production parameters; each reads its tables from a folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtrail.llm.chat_format import ChatTemplate, format_conversations, read_turns, trained_text
from authtrail.llm.collocations import collocations
from authtrail.llm.decontamination import find_contamination
from authtrail.llm.mixing import mix_sources
from authtrail.llm.quality_rules import apply_quality_rules
from authtrail.llm.secret_scan import BASE_KINDS, KINDS, scan_secrets
from authtrail.llm.simhash_dedup import near_duplicate_groups
from authtrail.llm.source_divergence import source_divergence
from authtrail.llm.substring_dedup import remove_repeated_passages
from authtrail.llm.suffix_dedup import remove_repeated_bytes
from authtrail.llm.token_counts import count_tokens, token_blocks
from authtrail.llm.toxicity import fit_toxicity, score_toxicity
from authtrail.llm.url_filter import judge_urls

TOXIC_SCORE = 0.3

# (host, path, verdict) of the production URL rules
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeats of an earlier 20-word passage, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, 20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    docs = read_table(spark, root, "documents")
    return near_duplicate_groups(docs, shingle_words=3, max_bits=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def cycle_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """(source, weight): the weights in turn, over the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    return docs.select("source").distinct().withColumn(
        "weight", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words a mix of 1.5 times the corpus takes, with no source above two epochs."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, cycle_weights(docs), share=1.5, max_epochs=2.0, seed=17).select(
        "doc_id", "size", "source_size", "target", "taken")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation: digests of its turns and of its trained text, both read back from the formatted output."""
    written = format_conversations(turns, template).select(
        "conv_id", "valid", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"), trained_text(F.col("segments"), template).alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return written.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars", F.col("valid").alias("valid_order"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words lie inside a ten-word window of a benchmark item, and of which items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its URL's host and path, the longest rule that fits, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def apply_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: text statistics, the base rules, and the verdict of cutoffs certified per language."""
    judged = apply_quality_rules(read_table(spark, root, "documents"), read_table(spark, root, "labels"), stratum="lang")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: credentials by kind, their spans, and how many look live rather than copied examples."""
    found = scan_secrets(read_table(spark, root, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(i: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *[count(i).alias(f"n_{name}") for i, name in enumerate(BASE_KINDS)],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: a toxicity score and label; a quarter of the documents is held out of learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeats of an earlier 100-byte passage, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, 100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per language and source: how far it differs from each other source, and the 200 terms that set it apart."""
    return source_divergence(read_table(spark, root, "documents"), min_docs=3, top_terms=200)


def find_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Per language: the 2,000 phrases whose words most clearly belong together."""
    return collocations(read_table(spark, root, "documents"), min_count=30)


def document_token_counts(spark: SparkSession, folder: str, positions: DataFrame, end_id: int) -> DataFrame:
    """(doc_id, n_tokens) for the token files in ``folder``; ``positions`` has (doc_id, file, position)."""
    counts = count_tokens(token_blocks(spark, folder), end_id).withColumn("file", F.substring_index("path", "/", -1))
    # A few bytes per document, but as many rows as documents: never broadcast.
    return positions.hint("merge").join(counts, ["file", "position"]).select("doc_id", "n_tokens")
