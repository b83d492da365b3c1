"""Streams equal batch: over many micro-batches, with late rows and a restart from the checkpoint."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from authtrail.operators import events as ev
from authtrail.operators import rules
from authtrail.sources.tables import Tables, table_path
from authtrail.streaming import jobs
from authtrail.streaming.session_state import EarliestCopy, SessionPairs
from builders import at, event, events_df
from oracle import canonical

PIECES = 6


@pytest.fixture(scope="module")
def arrivals(root):
    """The event table cut into files in arrival order, in two halves for a restart."""
    table = pq.read_table(table_path(root, "auth_events"))
    folder = tempfile.mkdtemp(prefix="arrivals-", dir=os.environ.get("TMPDIR", "/tmp"))
    step = -(-table.num_rows // PIECES)
    files = []
    for i in range(PIECES):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


def run_in_two_halves(arrivals, run):
    """Run on the first half of the files, then restart on all of them from the checkpoint."""
    source = tempfile.mkdtemp(prefix="source-", dir=os.environ.get("TMPDIR", "/tmp"))
    work = tempfile.mkdtemp(prefix="work-", dir=os.environ.get("TMPDIR", "/tmp"))
    for path in arrivals[:PIECES // 2]:
        shutil.copy2(path, source)
    run(source, work)
    for path in arrivals[PIECES // 2:]:
        shutil.copy2(path, source)
    return run(source, work)


def rows_of(df, cols):
    return canonical(tuple(r) for r in df.select(*cols).collect())


def test_ingest_dedup_keeps_each_event_once(spark, root, arrivals):
    out = run_in_two_halves(arrivals, lambda s, w: jobs.ingest_dedup(spark, s, w, max_files=1))
    batch = ev.merge_acquisitions(Tables(spark, root).auth_events)
    cols = ["host", "channel", "record_id", "ts", "event_code", "target_user", "logon_id", "src_ip"]
    assert rows_of(out, cols) == rows_of(batch, cols)


def test_hourly_stats_equal_batch(spark, root, arrivals):
    from authtrail.operators import stats
    out = run_in_two_halves(arrivals, lambda s, w: jobs.hourly_stats(spark, s, w, max_files=2))
    batch = stats.stats_by_hour(Tables(spark, root).auth_events)
    cols = ["hour", "event_code", "events"]
    assert rows_of(out, cols) == rows_of(batch, cols)


def test_weekly_stats_of_a_zone_equal_batch(spark, root, arrivals):
    from authtrail.operators import stats
    out = run_in_two_halves(arrivals, lambda s, w: jobs.running_stats(spark, s, w, "week", "Europe/Berlin", max_files=3))
    batch = stats.stats_by_time(Tables(spark, root).auth_events, "week", "Europe/Berlin")
    assert rows_of(out, batch.columns) == rows_of(batch, batch.columns)


@pytest.mark.parametrize("spec, rule", [
    (jobs.BRUTE_FORCE, lambda e: rules.brute_force(e)),
    (jobs.MASS_ACCOUNT_CHANGE, lambda e: rules.mass_account_change(e)),
    (jobs.REPEATED_UNLOCK, lambda e: rules.repeated_unlock(e)),
])
def test_burst_streams_equal_batch(spark, root, arrivals, spec, rule):
    out = run_in_two_halves(arrivals, lambda s, w: jobs.stream_bursts(spark, s, w, spec, max_files=1))
    batch = rule(rules.prepare_events(Tables(spark, root).auth_events))
    assert rows_of(out, rules.FINDING_COLUMNS) == rows_of(batch, rules.FINDING_COLUMNS)


class CountedState:
    """State variables in memory that count the calls made to them."""

    def __init__(self):
        self.values, self.calls = {}, 0

    def getValueState(self, name, schema):
        return self

    def getMapState(self, name, key_schema, schema):
        return self

    def get(self):
        self.calls += 1
        return self.values.get(None)

    def exists(self):
        return self.get() is not None

    def update(self, value):
        self.updateValue(None, value)

    def getValue(self, key):
        self.calls += 1
        return self.values[key]

    def updateValue(self, key, value):
        self.calls += 1
        self.values[key] = value


def test_neighbouring_events_share_their_calls_to_the_state_store():
    copies = [Row(record_id=i, us=i, acquisition="a", event_code=4634 if i % 2 else 4624, logon_id=hex(0x50000 + i // 2),
                  account="x", logon_type=3, src_ip=None) for i in range(200)]
    calls = 0
    for processor, key in (EarliestCopy(), ("h", "Security", 0)), (SessionPairs(), ("h", "0x5*")):
        processor.init(state := CountedState())
        copies = list(processor.handleInputRows(key, iter(copies), None))
        calls += state.calls
    assert [r.status for r in copies].count("closed") == 100
    assert calls <= 6


def test_rdp_first_seen_stream_equals_batch(spark, root, arrivals):
    known = Tables(spark, root).known
    out = run_in_two_halves(arrivals, lambda s, w: jobs.stream_rdp_new_source(spark, s, w, known, max_files=1))
    batch = rules.rdp_new_source(rules.prepare_events(Tables(spark, root).auth_events), known)
    assert rows_of(out, rules.FINDING_COLUMNS) == rows_of(batch, rules.FINDING_COLUMNS)


def test_alert_feed_emits_each_alert_once(spark, root, arrivals):
    privileged = Tables(spark, root).privileged
    out = run_in_two_halves(arrivals, lambda s, w: jobs.stream_alert_feed(spark, s, w, privileged, max_files=2))
    base = rules.prepare_events(Tables(spark, root).auth_events)
    parts = [rules.after_hours(base), rules.privilege_escalation(base, privileged), rules.lateral_movement(base),
             rules.account_lockout(base), rules.new_account(base)]
    batch = parts[0]
    for p in parts[1:]:
        batch = batch.unionByName(p)
    assert rows_of(out, rules.FINDING_COLUMNS) == rows_of(batch, rules.FINDING_COLUMNS)


def test_burst_split_across_batches_in_reverse_order(spark):
    folder = tempfile.mkdtemp(prefix="late-", dir=os.environ.get("TMPDIR", "/tmp"))
    work = tempfile.mkdtemp(prefix="work-", dir=os.environ.get("TMPDIR", "/tmp"))
    rows = [event(i + 1, at(i * 70), 4625, target_user="victim") for i in range(5)]
    for n, chunk in enumerate([rows[3:], rows[1:3], rows[:1]]):
        path = os.path.join(folder, f"batch-{n}")
        events_df(spark, chunk).coalesce(1).write.parquet(path)
    out = jobs.stream_bursts(spark, folder + "/batch-*", work, jobs.BRUTE_FORCE, max_files=1)
    assert [(r.record_id, r.event_count) for r in out.collect()] == [(5, 5)]
