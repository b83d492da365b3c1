"""The corpus jobs, column by column, against direct Python versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from authtrail.llm import queries
from authtrail.llm.chat_format import ChatTemplate
from authtrail.llm.toxicity import Matcher, ToxicityModel

DOCS = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
KEYS = ["password = 'tr0ub4dor.x'", "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "TOKEN:abc", "api_key=ZZ+/9.9=", "Ab1" * 9, "hex abcdef0123"]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = ["Aa", "bee", "cé", "Éd", "e#", "<f>", "g.", "h,", "漢字", "i\x00", "j\xa0j"]
    out = {}
    for i in range(90):
        words = [rng.choice(vocabulary[:3 + i % 9]) if rng.random() < 0.97 else rng.choice(KEYS) for _ in range(rng.randrange(120))]
        out[i] = "".join(w + rng.choice([" ", " ", "  ", "\t", "\n", "\n\n"]) for w in words)
    for i in range(90, 120):  # copies with a change here and there
        out[i] = out[i - 60].replace("bee", "bee" if i % 2 else "cow", 1)
    return out | {120: None, 121: "", 122: " \n", 123: "x" * 250}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, texts):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", "é", None][i % 4]) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [(1, texts[40][:200]), (2, "aa BEE"), (3, None), (4, ""), (10, texts[41][50:300])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_text_statistics_and_base_rules(spark, tables, texts):
    expected = {}
    for i, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for j in range(8)}
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                       len(again), len(words) < 20 or 100 * len(again) > 30 * len(words))
    out = queries.apply_quality(spark, tables)
    assert rows(out, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert out.where("base_failed and kept").count() == 0


def test_benchmark_leaks(spark, tables, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    items = {r.item_id: words(r.text) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()}
    expected = {}
    for i, text in texts.items():
        own, hit, leaked = words(text), set(), set()
        for item, theirs in items.items():
            size = min(10, len(theirs))
            windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    leaked.add(str(item))
        expected[i] = (len(own), len(hit), len(leaked), sha(",".join(sorted(leaked))), bool(hit))
    assert any(e[4] for e in expected.values())
    out = queries.find_benchmark_leaks(spark, tables)
    assert rows(out, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_secrets(spark, tables, texts):
    patterns = [(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
                 r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6), (r"(AKIA[A-Z0-9]+)", 20), (r"([0-9a-f]+)", 24)]
    expected = {}
    for i, text in texts.items():
        found = [[(m.start(), k, m.end()) for m in re.finditer(p, text or "") if len(m[1]) >= least] for k, (p, least) in enumerate(patterns)]
        spans = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(sum(found, [])))
        expected[i] = (*map(len, found), sha(spans))
    assert all(sum(e[k] for e in expected.values()) for k in range(3))
    assert rows(queries.find_secrets(spark, tables), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_fingerprints_and_groups(spark, tables, texts):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(lowered(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    expected = {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert rows(queries.group_near_duplicates(spark, tables), "doc_id", "fingerprint", "component_id") == expected


def test_mix(spark, tables, texts):
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    source = {i: ["a", "b", "é", None][i % 4] for i in texts}
    total, weight = Counter(), {"a": 5, "b": 2, "é": 1, None: 5}
    for i, n in sizes.items():
        total[source[i]] += n
    left, open_, target = 1.5 * sum(sizes.values()), set(weight), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * total[s]} or open_
        for s in full:
            target[s] = min(2.0 * total[s], level * weight[s])
            left -= target[s]
        open_ = open_ - full
    out = rows(queries.mix_documents(spark, tables), "doc_id", "size", "source_size", "target", "taken")
    assert {i: (r[0], r[1]) for i, r in out.items()} == {i: (sizes[i], total[source[i]]) for i in texts}
    taken = Counter()
    for i, r in out.items():
        assert r[2] == pytest.approx(target[source[i]]) and 0 <= r[3] <= 2 * r[0]
        taken[source[i]] += r[3]
    assert all(abs(taken[s] - target[s]) <= 1 for s in weight)
    assert out == rows(queries.mix_documents(spark, tables), "doc_id", "size", "source_size", "target", "taken")


def test_repeated_words_are_removed(spark, tables, texts):
    seen, expected = {}, {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = {k + j for k in range(len(words) - 19) if seen.setdefault(tuple(words[k:k + 20]), (i, k)) != (i, k) for j in range(20)}
        expected[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert rows(queries.remove_repeated_text(spark, tables), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_bytes_are_removed(spark, tables, texts):
    seen, expected = {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = {k + j for k in range(len(data) - 99) if seen.setdefault(data[k:k + 100], (i, k)) != (i, k) for j in range(100)}
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), sha(bytes(b for k, b in enumerate(data) if k not in gone)))
    assert expected[123][1] > 0 and sum(e[1] > 0 for e in expected.values()) > 20
    assert rows(queries.remove_repeated_strings(spark, tables), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_sources_are_audited_exactly(spark, tables, texts):
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for i, text in texts.items():
        lang, source = ["en", "de", ""][i % 3], ["a", "b", "é", ""][i % 4]
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        groups.add((lang, source))
    expected = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        own = {s: shares(counts[lang, s]) for g, s in groups if g == lang}
        every = shares(sum((counts[lang, s] for s in own), Counter()))
        for s in own:
            pairs = [(o, sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept)) for o in own if o != s]
            terms = [(t, (own[s][t] - every[t]) ** 2 // every[t]) for t in kept if counts[lang, s][t] and own[s][t] > every[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                expected |= {(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(items[:200])}
    assert {tuple(r) for r in queries.audit_sources(spark, tables).collect()} == expected


def test_phrases_are_ranked_exactly(spark, tables, texts):
    counts, total = defaultdict(Counter), Counter()
    for i, text in texts.items():
        lang = ["en", "de", "und"][i % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(zip(*(words[k:] for k in range(size))))
    expected = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= 30}
        ranked = []
        for phrase, a in frequent.items():
            if any(100 * n >= 80 * a for p, n in frequent.items() if len(p) > len(phrase)
                   and any(p[k:k + len(phrase)] == phrase for k in range(len(p) - len(phrase) + 1))):
                continue
            score, cut = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        expected += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked))]
    assert len(expected) > 20
    assert sorted(map(tuple, queries.find_collocations(spark, tables).collect())) == sorted(expected)


def test_url_rules(spark, tmp_path):
    rng = random.Random(3)
    hosts = ["com", "example.com", "www.example.com", "a.WWW.example.com", "badexample.com", "x.net", "net", ""]
    urls = [f"{rng.choice(['http', ''])}{rng.choice(['://', '://', ':'])}{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/es/1', '/en', '?/en/', '#/fr/', '/fr/?a'])}"
            for _ in range(300)]
    spark.createDataFrame([(i, u) for i, u in enumerate([None, *urls])], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    out = rows(queries.filter_urls(spark, str(tmp_path)), "page_id", "host", "path", "rule", "verdict")
    for i, url in enumerate([None, *urls]):
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
        host = lowered(host)
        fits = [r for r in queries.URL_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (r[0].count("."), len(r[1])), default=None)
        assert out[i][:3] == (host, path, best and best[0] + best[1]), url
        assert best is None or out[i][3] == best[2]


@pytest.mark.parametrize("seed", range(3))
def test_misspellings_are_those_at_one_edit(seed):
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("abc") for _ in range(rng.randrange(4, 8)))

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            last, row[0] = row[0], i + 1
            for j, y in enumerate(b):
                last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
        return row[-1]

    toxic = {word() for _ in range(6)}
    matcher = Matcher(ToxicityModel(dict.fromkeys(toxic, 1.0), frozenset(toxic)))
    for w in {word() for _ in range(300)}:
        assert matcher.misspelled(w) == {t for t in toxic if edits(w, t) <= 1}, w


def test_conversation_digests(spark):
    rng = random.Random(8)
    template = ChatTemplate()
    marks = ["\\", "<", ">", "</turn>", "### Assistant:", template.close, "a", "\n", "é", ""]
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice([None, "".join(rng.choice(marks) for _ in range(9))])) for c in range(40) for t in range(c % 5 + 1)]
    out = queries.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    expected = {}
    for c in range(40):
        own = [(role, text or "") for conv, _, role, text in turns if conv == c]
        trained = "".join(text for role, text in own if role == "assistant")
        expected[c] = (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)), len(trained), sha(trained))
    assert rows(out, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256") == expected


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    for job in (queries.remove_repeated_strings, queries.audit_sources, queries.find_collocations):
        assert job(spark, str(tmp_path)).count() == 0
