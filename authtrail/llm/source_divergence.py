"""Audit how far the sources of a corpus differ in the words they use, per language.

Each source gives every kept term a share ``p``, smoothed so that it is never zero. Two sources differ by the sum of
(p - q)^2 / q over all kept terms, and a source stands out from its language by the terms with the largest such values.

Most terms occur in few sources, so the sum over all terms is not taken pair by pair. It starts from the value of a
term that neither source has, times the number of terms, and is then corrected:

* for terms that one of the two sources has, from each source's histogram of counts;
* for terms that both have, from a frequent-pattern tree. A term is a path of its nonzero counts, ordered by source.
  Equal paths are one with a multiplicity, and paths with the same beginning share its nodes, so each pair of a node
  and one of its ancestors is corrected once for all terms below. Spark sorts the paths, which lays the tree out depth
  first; each task reads its stretch of it, and no tree is held in memory. A node that two tasks share is
  corrected in parts.

Shares are integers in billionths and all sums are exact. Null texts, languages and sources count as empty strings. A
(language, source) without kept terms still takes part; an empty table gives an empty result; repeated rows each count.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.llm.spans import lower_ascii, marked_spans, span_texts
from authtrail.llm.words import mix, span_hashes, text_blocks
from authtrail.sources.scratch import stash

BLOCK_BYTES = 12 << 20
# Node-ancestor combinations that a task corrects at once.
CHUNK = 1 << 20

IN_TERM = np.zeros(256, dtype=bool)
IN_TERM[128:] = IN_TERM[65:91] = IN_TERM[97:123] = True


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank), ranked by value within each source and part.

    ``part`` is ``pair`` for a source's difference from each other source of its language, and ``term`` for the
    ``top_terms`` terms that it uses more than its language does. Terms in fewer than ``min_docs`` documents of a
    language are left out.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = stash(_kept_terms(texts, min_docs), "corpus-terms")
    groups = stash(_groups(texts, terms), "corpus-groups")
    uses = stash(
        terms.select("lang", "term", F.aggregate("uses", F.lit(0).cast("long"), lambda t, u: t + u["n"]).alias("all"),
                     F.inline("uses").alias("source", "n"))
        .join(groups, ["lang", "source"])
        .select("lang", "source", "term", _share("n", "group_words").alias("p"), _share("all", "lang_words").alias("q"),
                F.col("unused")), "corpus-term-uses")

    standing_out = uses.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                              _difference("p", "q").cast("long").alias("value"))
    ranked = _rank(standing_out).where(F.col("rank") <= top_terms)
    return _rank(_pairs(groups, uses)).unionByName(ranked)


def _kept_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, uses): the terms in enough documents, with each source's count."""
    binary = texts.withColumn("text", F.col("text").cast("binary"))
    return (binary.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
            .where(F.col("docs") >= min_docs).select("lang", "term", "uses"))


def _groups(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Per (lang, source): words of kept terms there and in the language, kept terms, and an unused term's share."""
    per_source = (terms.select("lang", F.inline("uses").alias("source", "n"))
                  .groupBy("lang", "source").agg(F.sum("n").alias("group_words")))
    per_lang = per_source.groupBy("lang").agg(F.sum("group_words").alias("lang_words"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    return (texts.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left")
            .join(per_lang, "lang", "left").join(kept, "lang", "left").na.fill(0)
            .withColumn("unused", F.when(F.col("terms") > 0, _share(F.lit(0), "group_words"))))


def _share(count: str | Column, words: str) -> Column:
    """A term's smoothed share of a group's words in billionths, from 1 up."""
    count = (F.col(count) if isinstance(count, str) else count).cast("decimal(28, 0)")
    scaled = (count + 1) * F.lit(1_000_000_000).cast("decimal(10, 0)")
    total = F.col(words).cast("decimal(28, 0)") + F.col("terms")
    return F.call_function("div", scaled, F.nullif(total, F.lit(0).cast("decimal(28, 0)"))) + 1


def _difference(p: str | Column, q: str | Column) -> Column:
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q).cast("decimal(38, 0)")


def _pairs(groups: DataFrame, uses: DataFrame) -> DataFrame:
    """(lang, source, part, item, value) for each source and each other one of its language."""
    one = groups.select("lang", "source", "terms", F.col("unused").alias("p0"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("q0"))
    neither = one.join(other, "lang").where("source != item").select(
        "lang", "source", "item", F.when(F.col("terms") > 0, _difference("p0", "q0") * F.col("terms")).otherwise(0).alias("value"))

    counts = uses.groupBy("lang", "source", "p", F.col("unused").alias("p0")).agg(F.count("*").alias("times"))
    one_only = counts.join(other, "lang").where("source != item").select("lang", F.inline(F.array(
        _entry("source", "item", (_difference("p", "q0") - _difference("p0", "q0")) * F.col("times")),
        _entry("item", "source", (_difference("q0", "p") - _difference("q0", "p0")) * F.col("times")))))

    paths = stash(uses.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "unused"))).alias("path"))
                  .where(F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("times")), "corpus-term-paths")
    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = (paths.repartitionByRange(parts, "lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(_correct_shared_terms, "lang string, source string, item string, value long"))

    exact = [d.withColumn("value", F.col("value").cast("decimal(38, 0)")) for d in (neither, one_only, both)]
    return (exact[0].unionByName(exact[1]).unionByName(exact[2]).groupBy("lang", "source", "item")
            .agg(F.sum("value").cast("long").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def _entry(source: str, item: str, value: Column) -> Column:
    return F.struct(F.col(source).alias("source"), F.col(item).alias("item"), value.alias("value"))


def _rank(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of texts: how often each term occurs in each language and source, and in how many texts."""
    for batch in batches:
        langs, sources = batch.column("lang"), batch.column("source")
        codes = [c.dictionary_encode() for c in (langs, sources)]
        seeds = [np.array([xxhash.xxh64_intdigest(x, seed) for x in c.dictionary.to_pylist()], dtype=np.uint64)[c.indices.to_numpy()]
                 for seed, c in enumerate(codes)]
        group = mix(seeds[0]) ^ seeds[1] if len(batch) else np.zeros(0, np.uint64)
        for first, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
            data = lower_ascii(data)
            starts, ends = marked_spans(IN_TERM[data], offsets)
            text = first + np.searchsorted(offsets, starts, "right") - 1
            hashes = mix(span_hashes(data, starts, ends) ^ group[text])
            order = np.argsort(hashes, kind="stable")  # keeps the occurrences of one text together
            hashes, text = hashes[order], text[order]
            new_term = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
            new_text = new_term | np.append(True, text[1:] != text[:-1])[:len(hashes)]
            heads = np.flatnonzero(new_term)
            at = order[heads]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(text[heads])), sources.take(pa.array(text[heads])), span_texts(data, starts[at], ends[at]),
                 pa.array(np.diff(heads, append=len(hashes)), pa.int64()),
                 pa.array(np.diff(np.cumsum(new_text)[heads] - 1, append=new_text.sum()), pa.int64())],
                names=["lang", "source", "term", "n", "docs"])


def _correct_shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node and ancestor: what terms that both sources have add beyond the other two parts.

    Rows are sorted paths with multiplicities. A path's nodes from where it leaves the path before it are new; the others
    are shared with that path.
    """
    for batch in batches:
        if not len(batch):
            continue
        lang, paths = batch.column("lang").dictionary_encode(), batch.column("path")
        times = batch.column("times").to_numpy()
        edges = paths.offsets.to_numpy().astype(np.int64)
        edges, steps = edges - edges[0], paths.flatten()
        names = steps.field("source").dictionary_encode()
        source = names.indices.to_numpy().astype(np.int64)
        p, unused = steps.field("p").to_numpy(), steps.field("unused").to_numpy()
        length = np.diff(edges)
        row = np.repeat(np.arange(len(length)), length)
        depth = np.arange(len(row)) - edges[row]

        lang_code = lang.indices.to_numpy().astype(np.int64)
        above = np.maximum(row - 1, 0)
        same = (row > 0) & (depth < length[above]) & (lang_code[row] == lang_code[above])
        at = np.where(same, edges[above] + depth, 0)
        same &= (source == source[at]) & (p == p[at])
        leaves = np.minimum.reduceat(np.where(same, length[row], depth), edges[:-1])
        is_new = depth >= leaves[row]

        by_depth = np.argsort(depth, kind="stable")
        node = by_depth[is_new[by_depth]]
        weight = np.add.reduceat(times[row[by_depth]], np.flatnonzero(is_new[by_depth]))
        node, weight = node[depth[node] > 0], weight[depth[node] > 0]
        cuts = np.cumsum(depth[node]) // CHUNK
        for chunk in np.split(np.arange(len(node)), np.flatnonzero(np.diff(cuts)) + 1):
            if not len(chunk):
                continue
            reach = depth[node[chunk]]
            low = np.repeat(node[chunk], reach)
            ends = np.cumsum(reach)
            high = np.repeat(edges[row[node[chunk]]] - (ends - reach), reach) + np.arange(ends[-1])
            key = (lang_code[row[low]] * len(names.dictionary) + source[low]) * len(names.dictionary) + source[high]
            pairs, which = np.unique(key, return_inverse=True)
            groups, ancestor = np.divmod(pairs, len(names.dictionary))
            groups, own = np.divmod(groups, len(names.dictionary))
            for a, b, left, right in ((low, high, own, ancestor), (high, low, ancestor, own)):
                value = _squares(p[a], p[b]) - _squares(p[a], unused[b]) - _squares(unused[a], p[b]) + _squares(unused[a], unused[b])
                total = np.zeros(len(pairs), dtype=np.int64)
                np.add.at(total, which, value * np.repeat(weight[chunk], reach))
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(groups)), names.dictionary.take(pa.array(left)),
                     names.dictionary.take(pa.array(right)), pa.array(total)], names=["lang", "source", "item", "value"])


def _squares(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
