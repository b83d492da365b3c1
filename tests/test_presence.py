"""Presence in sessions, simultaneous sessions, new identities, custody chains and tampering. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from authtrail.operators import custody, groups, identities, presence, rules, tampering
from authtrail.sources.tables import ARTIFACTS
from builders import BASE, at, event, events_df


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_time_away_counts_once(spark, seed):
    rng = random.Random(seed)
    rows, expected = [], []
    for s in range(12):
        start, end = s * 100, s * 100 + 90
        key = dict(host=f"h{s % 2}", logon_id=f"0x{s % 3:X}")
        rows += [event(1000 * s, at(start), 4624, target_user="A", logon_type=[2, 10, 3][s % 3], **key), event(1000 * s + 999, at(end), 4634, **key)]
        changes = sorted((rng.randrange(start, end + 1), i + 1, rng.choice([4800, 4801, 4778, 4779])) for i in range(rng.randrange(9)))
        changes = [(t, i + 1, code) for i, (t, _, code) in enumerate(changes)]
        rows += [event(1000 * s + i, at(t), code, target_user="other", **key) for t, i, code in changes]
        locked = gone = False
        away, last = 0, start
        for t, _, code in [*changes, (end, 0, 0)]:
            away += (t - last) * (locked or gone)
            last = t
            locked = {4800: True, 4801: False}.get(code, locked)
            gone = {4779: True, 4778: False}.get(code, gone)
        if s % 3 != 2:
            expected.append((key["host"], at(start).timestamp(), away * 10**6, (90 - away) * 10**6))
    out = presence.session_presence(events_df(spark, rows, 3)).collect()
    assert sorted((r.host, r.logon_ts.timestamp(), r.away_us, r.active_us) for r in out) == sorted(expected)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_periods_on_several_hosts(spark, seed):
    rng = random.Random(seed)
    hours, sessions, rows = 72, [], []
    for i in range(16):
        start = rng.randrange(hours - 1)
        end = min(hours, start + rng.choice([0, 1, 2, 5, 30]))
        account, host, ip = rng.choice("ab"), f"h{rng.randrange(4)}", rng.choice(["10.0.0.1", "10.0.0.2", None])
        sessions.append((account, host, ip, start, end))
        rows += [event(2 * i, at(3600 * start), 4624, target_user=account, host=host, logon_id=hex(i), logon_type=2, src_ip=ip),
                 event(2 * i + 1, at(3600 * end), 4634, target_user=account, host=host, logon_id=hex(i))]
    expected = set()
    for account in "ab":
        def open_at(hour, what=1):
            return {s[what] for s in sessions if s[0] == account and s[3] <= hour < s[4]}

        busy = [h for h in range(hours) if len(open_at(h)) >= 2]
        for first in (h for h in busy if h - 1 not in busy):
            last = next(h for h in range(first, hours + 1) if h not in busy)
            sets = [set().union(*(open_at(h, what) for h in range(first, last))) - {None} for what in (1, 2)]
            expected.add((account, at(3600 * first).timestamp(), at(3600 * last).timestamp(), *(tuple(sorted(s)) for s in sets)))
    out = presence.simultaneous_sessions(events_df(spark, rows, 3)).collect()
    assert {(r.account, r.from_ts.timestamp(), r.to_ts.timestamp(), tuple(r.hosts), tuple(r.sources)) for r in out} == expected


def test_next_point_is_found_across_slices(spark):
    rng = random.Random(1)
    asked = [(rng.choice("ab"), rng.randrange(-50, 50)) for _ in range(40)]
    points = [(rng.choice("abc"), rng.randrange(-50, 50)) for _ in range(25)]
    out = groups.first_at_or_after(*[spark.createDataFrame(x, "key string, t long") for x in (asked, points)], slice_size=7).collect()
    assert {(r.key, r.t): r.found for r in out} == {(k, t): min((p for q, p in points if q == k and p >= t), default=None) for k, t in asked}
    assert len(out) == len(set(asked))


def test_new_identities_from_stored_summaries(spark, tmp_path):
    rng = random.Random(5)
    rows = [event(i, BASE + timedelta(days=rng.randrange(6)), 4624, target_user=f"user{rng.randrange(100 + 50 * (i % 7))}",
                  src_ip=None if i % 3 else f"10.0.0.{rng.randrange(99)}") for i in range(1500)]
    rows.append(event(9999, BASE + timedelta(days=9), 4624, target_user="-"))
    events = rules.prepare_events(events_df(spark, rows), subject=False)
    for part in (0, 1, 2):  # events of one day may arrive in several parts
        identities.add_summaries(events.where(F.col("record_id") % 3 == part), str(tmp_path / "days"))
    out = identities.new_identities(identities.read_summaries(spark, str(tmp_path / "days"))).orderBy("day").collect()
    seen = set(), set()
    for r in out:
        day = [e for e in rows if e["ts"].date() == r.day]
        found = [{e[c] for e in day} - {None, "-"} for c in ("target_user", "src_ip")]
        assert list(r)[1:] == [len(found[0]), len(found[0] - seen[0]), len(found[1]), len(found[1] - seen[1])]  # exact for small sets
        seen = tuple(a | b for a, b in zip(seen, found))
    assert len(out) == len({e["ts"].date() for e in rows})


def artifact_rows(spark, files):
    known = {"acquired_at": BASE.replace(tzinfo=None, microsecond=120), "modified_at": BASE, "kind": None}
    rows = [{**known, "host": h, "acquisition": a, "path": p, "name": p, "length": len(c), "content": bytearray(c)} for h, a, p, c in files]
    return spark.createDataFrame([tuple(r[c] for c in ARTIFACTS.fieldNames()) for r in rows], ARTIFACTS)


def test_custody_chain_shows_where_it_was_broken(spark):
    files = [(h, a, f"/{n}", f"{h}{a}{n}".encode()) for h in ("h1", "h2", "hé") for a in ("1", "2") for n in ("b", "a", "Z")]
    stored = custody.custody_chain(artifact_rows(spark, files))
    chain = {(r.host, r.position): r for r in stored.collect()}
    digest = hashlib.sha256("hé".encode()).hexdigest()
    for i, (_, a, p, c) in enumerate(sorted(f for f in files if f[0] == "hé")):
        text = "\n".join([digest, hashlib.sha256(c).hexdigest(), str(len(c)), "2026-09-10T10:00:00.000120", a, p])
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert (chain["hé", i + 1].path, chain["hé", i + 1].entry_sha256) == (p, digest)

    def broken(changed):
        return {r.host: (r.position, r.path) for r in custody.broken_chains(stored, artifact_rows(spark, changed)).collect()}

    assert broken(files) == broken([*files, ("h1", "3", "/new", b"x")]) == {}
    assert broken([f for f in files if f[:3] != ("h1", "1", "/b")]) == {"h1": (3, "/b")}
    assert broken([(h, a, p, b"!" if (h, a, p) == ("h2", "2", "/Z") else c) for h, a, p, c in files]) == {"h2": (4, "/Z")}
    assert broken([*files, ("hé", "1", "/0", b"")]) == {"hé": (1, "/Z")}
    assert broken([f for f in files if f[:2] != ("h1", "2")]) == {"h1": (4, "/Z")}


def test_acquisitions_that_disagree(spark):
    old = [event(i, at(i), 4624, target_user=f"u{i}", acquisition="1", event_data={"a": "1", "b": "2"}) for i in range(10)]
    new = [event(i, at(i), 4624, target_user="x" if i == 7 else f"u{i}", acquisition="2", event_data={"b": "2", "a": "1"}) for i in range(4, 14) if i != 6]
    new.append(event(70, at(7.5), 4624, acquisition="2"))
    report, differences = tampering.acquisition_consistency(events_df(spark, [*old, *old[:6], *new]))
    row, = report.collect()
    assert (row.same, row.changed, row.removed, row.inserted) == (4, 1, 1, 1)
    assert {(r.record_id, r.outcome) for r in differences.collect()} == {(7, "changed"), (6, "removed"), (70, "inserted")}
    apart, _ = tampering.acquisition_consistency(events_df(spark, [*old[:3], *new[4:]]))
    assert [tuple(r)[4:] for r in apart.collect()] == [(None, None, 0, 0, 0, 0)]
