"""Sessions over arriving logons and logoffs, with the events of neighbouring logon IDs in keyed streaming state.

Two stateful steps:

* :class:`EarliestCopy` holds, per event, the copy from the earliest acquisition. When an earlier one arrives late and
  says something else, it withdraws the old copy and passes on the new one.
* :class:`SessionPairs` holds each host's events per logon ID and period. New rows re-pair only the stretch they can
  change: from the last logon before their period to the first logon after it. No batch reads any other history, however
  late its rows are, and the logon ID that all of a host's services share is read a few days at a time.

Each read or write of state is a call from Python to the state store, which takes longer than pairing the events. So a state
entry holds a block of ``RECORDS`` record numbers, or the logon IDs that differ only in their last four digits. Hosts hand out
both in ascending order, so the events of a block also arrive together. Low logon IDs are reused all the time and have an entry of their own per day.

Every event of a re-paired stretch gives one output row, so the newest row of an event replaces all earlier ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from authtrail.functions import catalogue, normalize, timefmt

FIELDS = ["event_code", "logon_id", "account", "logon_type", "src_ip"]
CHANGE_SCHEMA = ("host string, channel string, record_id long, us long, event_code int, logon_id string, account string, "
                 "logon_type int, src_ip string, added boolean")
SESSION_FIELDS = ("account string, logon_type int, src_ip string, logon_us long, logoff_us long, logoff_code int, "
                  "logoff_account string, status string")
PAIR_SCHEMA = f"host string, channel string, record_id long, us long, logon_id string, {SESSION_FIELDS}"
CHANGE = Row(*(c.split()[0] for c in CHANGE_SCHEMA.split(", ")))
PAIR = Row(*(c.split()[0] for c in PAIR_SCHEMA.split(", ")))
# The status of logoffs that close or follow another session, and of withdrawn events.
NO_SESSION = "none"
RECORDS = 256
# Ends the names of groups that hold a range of logon IDs, whose events are few enough for longer periods.
RANGE = "*"
RANGE_PERIOD_US = 32 * timefmt.US_PER_DAY
TEXT = T.StructType([T.StructField("value", T.StringType())])


class EarliestCopy(StatefulProcessor):
    """Per event of a block of record numbers: the earliest acquisition's copy, as changes to what was passed on before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.copies = handle.getValueState("copies", TEXT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        host, channel, _ = key
        stored = self.copies.get()
        before = {(record_id, us): copy for record_id, us, *copy in json.loads(stored[0])} if stored else {}
        now = dict(before)
        for r in rows:
            place, copy = (r.record_id, r.us), [r.acquisition, *(r[f] for f in FIELDS)]
            if place not in now or _age(copy) < _age(now[place]):
                now[place] = copy
        changed = [place for place, copy in now.items() if before.get(place) is not copy]
        if changed:
            self.copies.update((json.dumps([[*place, *copy] for place, copy in now.items()]),))
        for place in changed:
            old, new = before.get(place), now[place]
            if old is None or old[1:] != new[1:]:
                if old is not None:
                    yield CHANGE(host, channel, *place, *old[1:], False)
                yield CHANGE(host, channel, *place, *new[1:], True)

    def close(self) -> None:
        pass


def _age(copy: list) -> tuple[bool, str]:
    """Orders copies by acquisition, unnamed ones last."""
    return copy[0] is None, copy[0] or ""


class SessionPairs(StatefulProcessor):
    """Per host and logon ID: each logon with the first logoff before the next logon."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.periods = handle.getMapState("periods", T.StructType([T.StructField("period", T.LongType())]), TEXT)
        # Per logon ID: which periods have events, and whether a logon is among them.
        self.index = handle.getValueState("index", TEXT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        host, group = key
        width = RANGE_PERIOD_US if group.endswith(RANGE) else timefmt.US_PER_DAY
        stored = self.index.get()
        index = {name: {int(n): has for n, has in has_logon.items()} for name, has_logon in json.loads(stored[0]).items()} if stored else {}
        written = {number for has_logon in index.values() for number in has_logon}
        loaded: dict[int, dict[str, list]] = {}

        def period(number: int) -> dict[str, list]:
            if number not in loaded:
                loaded[number] = json.loads(self.periods.getValue((number,))[0]) if number in written else {}
            return loaded[number]

        touched, withdrawn = set(), set()
        for r in sorted(rows, key=lambda r: r.added):  # withdraw first
            name, number = r.logon_id or "", r.us // width
            event = [r.us, r.record_id, r.channel, r.event_code, r.account, r.logon_type, r.src_ip]
            events = period(number).setdefault(name, [])
            touched.add((name, number))
            if r.added:
                events.append(event)
                withdrawn.discard((name, *event[:3]))
            else:
                events.remove(event)
                withdrawn.add((name, *event[:3]))
        for name, number in touched:
            events = period(number)[name]
            events.sort(key=lambda e: e[:3])
            index.setdefault(name, {})[number] = any(e[3] == catalogue.LOGON for e in events)
        for number in {number for _, number in touched}:
            self.periods.updateValue((number,), (json.dumps(period(number)),))
        self.index.update((json.dumps(index),))

        out = {place: [None] * 7 + [NO_SESSION] for place in withdrawn}
        for name, number in touched:
            has_logon = index[name]
            first = max((n for n, has in has_logon.items() if has and n < number), default=min(has_logon))
            last = min((n for n, has in has_logon.items() if has and n > number), default=max(has_logon))
            events = [e for n in sorted(has_logon) if first <= n <= last for e in period(n)[name]]
            # The last period's first logon begins sessions that the new rows cannot change.
            end = next((i for i, e in enumerate(events) if e[3] == catalogue.LOGON and e[0] // width > number), len(events))
            paired = pair_events(events[:end], whole_start=first == min(has_logon))
            out |= {(name, *place): session for place, session in paired.items()}
        for (name, us, record_id, channel), session in out.items():
            yield PAIR(host, channel, record_id, us, name or None, *session)

    def close(self) -> None:
        pass


def pair_events(events: list[list], whole_start: bool) -> dict[tuple, list]:
    """What each event of one logon ID stands for: the session it begins, or none.

    Events are (us, record ID, channel, code, account, logon type, source), in order. Without ``whole_start`` events came before,
    and logoffs ahead of the first logon given here are left out.
    """
    out, seen_logon = {}, False
    for i, (us, record_id, channel, code, account, logon_type, src_ip) in enumerate(events):
        place = us, record_id, channel
        if code == catalogue.LOGON:
            seen_logon = True
            off = events[i + 1] if i + 1 < len(events) and events[i + 1][3] != catalogue.LOGON else None
            end = [off[0], off[3], off[4], "closed"] if off else [None, None, None, "no_logoff"]
            out[place] = [account, logon_type, src_ip, us, *end]
        elif seen_logon:
            out[place] = [None] * 7 + [NO_SESSION]
        elif whole_start:
            out[place] = [account, None, None, None, us, code, account, "no_logon"]
    return out


def session_changes(events: DataFrame) -> DataFrame:
    """A stream of session rows from a stream of logons and logoffs; an event's newest row counts."""
    copies = events.select(
        "host", "channel", "record_id", F.unix_micros("ts").alias("us"), "acquisition", "event_code",
        normalize.logon_id("logon_id").alias("logon_id"), normalize.account("target_user").alias("account"), "logon_type",
        normalize.address("src_ip").alias("src_ip"))
    block = F.floor(F.col("record_id") / RECORDS)
    changes = copies.withColumn("block", block).groupBy("host", "channel", "block").transformWithState(
        EarliestCopy(), CHANGE_SCHEMA, "Append", "None")
    return (changes.withColumn("group", _group()).groupBy("host", "group")
            .transformWithState(SessionPairs(), PAIR_SCHEMA, "Append", "None"))


def _group() -> Column:
    """The range of logon IDs that an event belongs to. An event without a logon ID cannot be paired and has a group of its own."""
    logon_id = F.col("logon_id")
    own = F.coalesce(logon_id, F.concat_ws("|", F.lit(""), "channel", "record_id", "us"))
    return F.when(logon_id.rlike("^0x[0-9a-f]{5,}$"), F.concat(F.regexp_replace(logon_id, "....$", ""), F.lit(RANGE))).otherwise(own)
