"""Score texts for toxicity with a learned lexicon, misspellings included.

The lexicon comes from labelled documents: word beginnings that are far more common in toxic texts.
Those beginnings match exactly. The complete words that start with them, inflected forms included, are
kept as a trie. To catch misspellings, a Levenshtein automaton (one edit) runs on the trie
together with the word. Their combined states are worked out once and remembered, so a new
word costs a few dictionary lookups and most words are dropped after two or three letters.

Each match is weighed in its context: quotation marks are paired in order, and matches inside a pair count apart from
direct ones, so a text that reports abuse can be told from one that contains it. How much direct,
misspelled and quoted matches count is fitted on the same labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authtrail.sources.scratch import stash

QUOTES = frozenset('"\u201c\u201d\u201e\u00ab\u00bb')
TOKEN = re.compile(rf"""[^\W_]+|[{''.join(sorted(QUOTES))}]""")
# A quotation mark without a partner within so many tokens opens nothing.
QUOTED_TOKENS = 40
MAX_TERM = 12
# Shorter words have too many neighbours one edit away to be taken for misspellings.
MIN_MISSPELLED = 4
MIN_TOXIC_TEXTS, MIN_RATE = 3, 12
REMEMBERED_WORDS = 300_000
FEATURES = 4
# What a match is worth before any label is seen: bias, direct, misspelled, quoted.
PRIOR = np.array([-3.0, 2.0, 1.0, 0.3])
PENALTY = np.array([0.01, 0.05, 1.0, 1.0])


@dataclass(frozen=True)
class ToxicityModel:
    """terms: word beginnings with their weights; whole: complete words that start with one; weights: of the features.

    Words with fewer than ``min_letters`` letters are not looked up.
    """

    terms: dict[str, float]
    whole: frozenset[str]
    weights: tuple[float, ...] = tuple(PRIOR)
    min_letters: int = 4


class Matcher:
    """Looks words up in the lexicon, exactly and within one edit."""

    def __init__(self, model: ToxicityModel):
        self.terms, self.min_letters = model.terms, model.min_letters
        self.trie: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in sorted(model.whole):
            node = 0
            for char in term:
                if char not in self.trie[node]:
                    self.trie[node][char] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][char]
            self.ends[node] = term
        self.start = self._close({(0, 0)})
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.known: dict[str, tuple[float, bool] | None] = {}

    def _close(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached by leaving out a letter of the term."""
        return frozenset(states | {(child, 1) for node, edits in states if not edits for child in self.trie[node].values()})

    def _step(self, states: frozenset, char: str) -> frozenset:
        key = (states, char)
        if key not in self.moves:
            out = set()
            for node, edits in states:
                for letter, child in self.trie[node].items():
                    if letter == char:
                        out.add((child, edits))
                    elif not edits:
                        out.add((child, 1))
                if not edits:
                    out.add((node, 1))
            self.moves[key] = self._close(out)
        return self.moves[key]

    def misspelled(self, word: str) -> set[str]:
        """The complete toxic words one edit away from ``word``."""
        states = self.start
        for char in word:
            states = self._step(states, char)
            if not states:
                return set()
        return {self.ends[node] for node, _ in states if node in self.ends}

    def weight(self, word: str) -> float | None:
        """The highest weight of a term that ``word`` starts with."""
        return max((self.terms[word[:n]] for n in range(self.min_letters, min(len(word), MAX_TERM) + 1) if word[:n] in self.terms),
                   default=None)

    def find(self, word: str) -> tuple[float, bool] | None:
        """(weight, exact) of the best match, or None."""
        if word in self.known:
            return self.known[word]
        weight = self.weight(word)
        found = None if weight is None else (weight, True)
        if found is None and len(word) >= max(self.min_letters, MIN_MISSPELLED) and (meant := self.misspelled(word)):
            found = (max(map(self.weight, meant)), False)
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        self.known[word] = found
        return found

    def features(self, text: str) -> list[float]:
        """A constant, then the damped total weight of direct, misspelled and quoted matches."""
        tokens = TOKEN.findall(text.lower())
        totals = [0.0, 0.0, 0.0]
        find = self.find
        known = self.known
        quoted = None
        for at, token in enumerate(tokens):
            match = known[token] if token in known else find(token)
            if match is None:
                continue
            if quoted is None:
                quoted = quotations(tokens)
            weight, exact = match
            totals[2 if any(start < at < end for start, end in quoted) else 0 if exact else 1] += weight
        return [1.0, *map(math.log1p, totals)]


def quotations(tokens: list[str]) -> list[tuple[int, int]]:
    """Positions of each pair of quotation marks. A mark whose partner would be too far away stands alone."""
    out, opened = [], None
    for at, token in enumerate(tokens):
        if token in QUOTES:
            if opened is not None and at - opened <= QUOTED_TOKENS:
                out.append((opened, at))
                opened = None
            else:
                opened = at
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, min_letters: int = 4) -> ToxicityModel:
    """Learn lexicon and weights from labelled texts: at most ``max_rows``, chosen by a hash of doc_id.

    ``labels`` has (doc_id, toxic). Terms have at least ``min_letters`` letters; lower it for languages with short terms
    of abuse. Their number is not limited. Without toxic examples the model scores every text low.
    """
    chosen = stash(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows), "toxicity-labels")
    sample = stash(docs.join(F.broadcast(chosen), "doc_id").select("toxic", F.coalesce("text", F.lit("")).alias("text"))
                   .distinct(), "toxicity-sample")
    classes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    if not toxic:
        return ToxicityModel({}, frozenset())
    words = stash(sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))
                                .alias("word")).where(F.length("word") >= min_letters)
                  .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")), "toxicity-words")
    terms = _toxic_beginnings(words, toxic, clean, min_letters)
    chosen_terms = _choose_terms(terms)
    model = ToxicityModel(chosen_terms, _toxic_words(chosen_terms, words, toxic, clean), min_letters=min_letters)
    model = _drop_ambiguous(model, words, clean, toxic)
    rows = sample.mapInArrow(lambda batches: _feature_rows(batches, model), "toxic int, features array<double>").collect()
    weights = _fit_weights(np.array([r.features for r in rows]), np.array([r.toxic for r in rows]))
    return replace(model, weights=weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` with ``score``, from 0 to 1; null and empty texts get the model's base score.

    A column ``score`` of ``docs`` is replaced.
    """
    kept = docs.drop("score")
    names = kept.columns
    schema = T.StructType([*kept.schema.fields]).add("score", "double")
    return kept.mapInArrow(lambda batches: _score_rows(batches, model, names), schema)


def _rate(toxic: int, clean: int) -> Column:
    """How much more common something is in toxic texts than in clean ones."""
    return (F.col("bad") + 0.5) / (F.col("good") + 0.5) * ((clean + 1) / (toxic + 1))


def _toxic_beginnings(words: DataFrame, toxic: int, clean: int, min_letters: int) -> list:
    """Word beginnings with (bad, good, rate) that chance does not explain.

    The evidence is the Chernoff bound on how likely so many of a beginning's uses would fall on
    toxic texts if it had nothing to do with them, set against the number of beginnings tried.
    """
    lengths = F.sequence(F.lit(min_letters), F.least(F.length("word"), F.lit(MAX_TERM)))
    tried = (words.withColumn("n", F.explode(lengths)).groupBy(F.left("word", F.col("n")).alias("term"))
             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where(F.col("bad") >= MIN_TOXIC_TEXTS))
    tried = stash(tried, "toxicity-terms")
    base = toxic / (toxic + clean + 1)
    share = F.col("bad") / (F.col("bad") + F.col("good"))
    rest = F.when(F.col("good") == 0, F.lit(0.0)).otherwise(F.col("good") * F.log((1 - share) / F.lit(1 - base)))
    evidence = F.col("bad") * F.log(share / F.lit(base)) + rest
    return (tried.withColumn("rate", _rate(toxic, clean)).where((F.col("rate") >= MIN_RATE) & (evidence >= math.log(20 * max(1, tried.count()))))
            .collect())


def _choose_terms(rows: list) -> dict[str, float]:
    """Shortest beginnings that are toxic, each lengthened while it keeps nearly all its matches."""
    by_term = {r.term: r for r in rows}
    children: dict[str, list[str]] = {}
    for term in by_term:
        children.setdefault(term[:-1], []).append(term)
    terms = {}
    for term in sorted(t for t in by_term if t[:-1] not in by_term):
        while longer := [c for c in children.get(term, []) if by_term[c].bad >= 0.97 * by_term[term].bad]:
            term = longer[0]
        terms[term] = min(8.0, math.log(by_term[term].rate))
    return terms


def _toxic_words(terms: dict[str, float], words: DataFrame, toxic: int, clean: int) -> frozenset[str]:
    """Complete words that start with a term and whose own uses are toxic, inflected forms included."""
    rows = words.where((F.col("bad") >= MIN_TOXIC_TEXTS) & (_rate(toxic, clean) >= MIN_RATE)).select("word").collect()
    return frozenset(r.word for r in rows if any(r.word[:n] in terms for n in range(1, MAX_TERM + 1)))


def _drop_ambiguous(model: ToxicityModel, words: DataFrame, clean: int, toxic: int) -> ToxicityModel:
    """Stop looking for misspellings of toxic words that ordinary words resemble."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model)
        for batch in batches:
            found = [[] if (m := matcher.find(w)) is None or m[1] else sorted(matcher.misspelled(w)) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column("bad"), batch.column("good")],
                                             names=["terms", "bad", "good"])

    rows = words.mapInArrow(near, "terms array<string>, bad long, good long").select(
        F.explode("terms").alias("term"), "bad", "good").groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()
    common = {r.term for r in rows if r.good and (r.bad + 0.5) / (r.good + 0.5) * (clean + 1) / (toxic + 1) < MIN_RATE}
    return replace(model, whole=model.whole - common)


def _fit_weights(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression drawn towards PRIOR, so that features no label speaks for keep a sensible weight."""
    w = PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + PENALTY * (w - PRIOR)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(PENALTY)
        w = w - np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return tuple(np.append(w[0], np.maximum(w[1:], 0.0)))


def _feature_rows(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    matcher = Matcher(model)
    for batch in batches:
        found = [matcher.features(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(found, pa.list_(pa.float64()))],
                                         names=["toxic", "features"])


def _score_rows(batches: Iterator[pa.RecordBatch], model: ToxicityModel, names: list[str]) -> Iterator[pa.RecordBatch]:
    matcher, weights = Matcher(model), np.array(model.weights)
    for batch in batches:
        x = np.array([matcher.features(t.as_py() or "") for t in batch.column(names.index("text"))]).reshape(-1, FEATURES)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))],
                                         names=[*names, "score"])
