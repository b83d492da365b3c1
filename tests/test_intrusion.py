"""Attack paths, address ranges and unusual hours against direct searches. All events are made up for the tests."""

from __future__ import annotations

import ipaddress
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from authtrail.functions.networks import address_bits, network_bits, network_text
from authtrail.operators import habits, intrusion, networks, rules
from builders import at, event, events_df


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_attack_paths_are_the_earliest(spark, seed):
    rng = random.Random(seed)
    names = [f"user{i}" for i in range(12)] + [None]
    rows = [event(i, at(rng.randrange(40)), rng.choice([4648, 4648, 4624, 4778]), host=f"h{rng.randrange(8)}",
                  target_user=rng.choice(names), subject_user=rng.choice(names)) for i in range(60)]
    attacked = [("user0", at(5)), ("user0", at(9)), ("user1", at(20)), (None, at(0))]
    events = rules.prepare_events(events_df(spark, rows, 3))
    out = intrusion.attack_paths(events, spark.createDataFrame(attacked, "account string, ts timestamp")).collect()

    since = {"user0": at(5), "user1": at(20)}
    for _ in names:
        for r in rows:
            giver, taker = r["subject_user"], r["target_user"]
            if r["event_code"] == 4648 and taker and giver in since and r["ts"] >= since[giver]:
                since[taker] = min(since.get(taker, r["ts"]), r["ts"])
    expected = {}
    for r in rows:
        if r["event_code"] in (4624, 4778) and r["target_user"] in since and r["ts"] >= since[r["target_user"]]:
            expected[r["host"]] = min(expected.get(r["host"], (r["ts"], "~")), (r["ts"], r["target_user"]))
    assert {r.host: (r.reached_ts.timestamp(), r.account) for r in out} == {h: (t.timestamp(), a) for h, (t, a) in expected.items()}
    for r in out:
        moment = {"user0": at(5), "user1": at(20)}[r.path[0]]
        assert r.path[-1] == r.account
        for giver, taker in zip(r.path, r.path[1:]):
            moment = min(e["ts"] for e in rows if e["event_code"] == 4648 and e["ts"] >= moment
                         and (e["subject_user"], e["target_user"]) == (giver, taker))
        assert moment.timestamp() <= r.reached_ts.timestamp()


ADDRESSES = ["10.1.2.3", "0.0.0.0", "255.255.255.255", "01.2.3.4", "1.2.3", "1.2.3.256", "::", "::1", "1::", "FE80::1%eth0", "fe80::1%1",
             "2001:DB8:0:0:1:0:0:1", "2001:db8::1:0:0:1", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8::", "1::2::3", ":::", "12345::",
             "::1.2.3.4", "64:ff9b::192.0.2.33", "::1.2.3", "1:0:0:4:0:0:0:8", "0:0:3:0:0:6:7:8", "1:0:3:4:5:6:7:8", "", "-", "host", None]


def parsed(text):
    try:
        return None if "%" in text else ipaddress.ip_address(text)
    except (ValueError, TypeError):
        return None


def test_addresses_read_as_in_the_standard_library(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "a string").withColumn("bits", address_bits("a"))
    for r in df.withColumn("text", network_text("bits")).collect():
        ip = parsed(r.a)
        assert r.bits == (ip and f"{ip.version}{int(ip):0{ip.max_prefixlen}b}"), r.a
        assert r.text == (ip and f"{ip}/{ip.max_prefixlen}"), r.a


def random_addresses(rng, n):
    return ([str(ipaddress.IPv4Address(rng.choice([10 << 24, 203 << 24]) + rng.randrange(2048))) for _ in range(n)]
            + [str(ipaddress.IPv6Address((0x20010db8 << 96) + (rng.randrange(3) << 64) + rng.randrange(99))) for _ in range(n // 2)] + ["-", "x"])


def test_the_most_specific_range_applies(spark):
    rng = random.Random(4)
    plan = ["0.0.0.0/0", "10.0.0.0/8", "10.0.4.0/22", "10.0.5.0/24", "10.0.5.16/28", "10.0.5.17", "2001:db8::/32", "2001:db8:0:1::/64", "bad/9", "1.2.3.4/33"]
    rows = [event(i, at(i), rng.choice([4624, 4625, 4778]), target_user=f"u{i % 7}" if i % 9 else "-", src_ip=a)
            for i, a in enumerate(random_addresses(rng, 300))]
    ranges = spark.createDataFrame([(p,) for p in plan], "n string").select(network_bits("n").alias("bits"))
    out = networks.access_by_network(rules.prepare_events(events_df(spark, rows), subject=False), ranges)
    nets = [ipaddress.ip_network(p) for p in plan[:-2]]
    expected = defaultdict(lambda: [0, 0, set(), set()])
    for r in rows:
        if ip := parsed(r["src_ip"]):
            row = expected[str(max((n for n in nets if ip in n), key=lambda n: n.prefixlen))]
            row[r["event_code"] == 4625] += 1
            row[2].add(ip)
            row[3].update({r["target_user"]} - {"-"})
    assert {tuple(r) for r in out.collect()} == {(n, a, b, len(c), len(d)) for n, (a, b, c, d) in expected.items()}


def test_known_sources_may_be_ranges(spark):
    rng = random.Random(6)
    listed = [("a", "10.0.4.0/22"), ("A ", "203.0.0.9"), ("b", "2001:db8:0:1::/64"), ("b", "10.0.0.0/33"), ("a", None), (None, "10.0.0.0/8")]
    rows = [event(i, at(i), 4778, target_user=rng.choice("ab"), src_ip=a) for i, a in enumerate(random_addresses(rng, 200))]
    out = rules.rdp_new_source(rules.prepare_events(events_df(spark, rows), subject=False), spark.createDataFrame(listed, "account string, src_ip string"))

    def is_known(account, address):
        nets = [ipaddress.ip_network(n) for who, n in (("a", "10.0.4.0/22"), ("a", "203.0.0.9"), ("b", "2001:db8:0:1::/64")) if who == account]
        return any(parsed(address) in n for n in nets if parsed(address))

    expected = {(r["target_user"], r["src_ip"]) for r in rows if r["src_ip"] != "-" and not is_known(r["target_user"], r["src_ip"])}
    assert {(r.account, r.src_ip) for r in out.collect()} == expected


@pytest.mark.parametrize("percent", [1, 7, 30])
def test_attacking_networks_are_the_narrowest(spark, percent):
    rows = [event(i, at(i), 4625, target_user=f"u{i % 5}", src_ip=a) for i, a in enumerate(random_addresses(random.Random(percent), 400))]
    out = networks.attacking_networks(rules.prepare_events(events_df(spark, rows), subject=False), percent)
    left = [ip for r in rows if (ip := parsed(r["src_ip"]))]
    total, expected = len(left), {}
    for length in range(128, 7, -1):
        for version, shortest, longest in ((4, 8, 32), (6, 16, 128)):
            if shortest <= length <= longest:
                in_range = Counter(ipaddress.ip_network((ip, length), strict=False) for ip in left if ip.version == version)
                for net, n in in_range.items():
                    if n * 100 >= total * percent:
                        expected[str(net)] = (n, len({ip for ip in left if ip in net}))
                        left = [ip for ip in left if ip not in net]
    assert {r.network: (r.failures, r.addresses) for r in out.collect()} == expected


def test_night_workers_are_judged_by_their_own_hours(spark):
    night = [event(i, at(i * 86_400 + 13 * 3600 + i * 7), 4624, target_user="Night") for i in range(100)]  # around 23:00
    day = [event(1000, at(86_400 * 3), 4624, target_user="night", src_ip="10.0.0.1")]  # 10:00
    few = [event(2000 + i, at(i * 3600), 4624, target_user="few") for i in range(49)]
    events = rules.prepare_events(events_df(spark, night + day + few), subject=False)
    assert [(r.record_id, r.similar, r.total, r.src_ip) for r in habits.unusual_hours(events).collect()] == [(1000, 1, 101, "10.0.0.1")]


@pytest.mark.parametrize("shift", [0, 5])
def test_exactly_one_hour_still_counts(spark, shift):
    rng = random.Random(7)
    seconds = [rng.choice([0, 3600, 3601, 7200, 82_800, 86_399]) + rng.choice([0, 43_200]) * (rng.random() < 0.05) for _ in range(150)]
    rows = [event(i, at(86_400 * i + s + 14 * 3600 + shift * 3600, micros=i % 2), 4624, target_user="a") for i, s in enumerate(seconds)]
    out = habits.unusual_hours(rules.prepare_events(events_df(spark, rows), subject=False), max_percent=20).collect()
    day = 86_400_000_000
    times = [s % 86_400 * 1_000_000 + i % 2 for i, s in enumerate(seconds)]
    near = [sum(min(abs(a - b), day - abs(a - b)) <= 3_600_000_000 for b in times) for a in times]
    assert {r.record_id: r.similar for r in out} == {i: n for i, n in enumerate(near) if n * 100 <= 150 * 20}


def test_no_events_give_no_rows(spark):
    events = rules.prepare_events(events_df(spark, []))
    none = spark.createDataFrame([], "account string, ts timestamp")
    assert intrusion.attack_paths(events, none).count() == 0
    assert networks.attacking_networks(events).count() == 0
    assert networks.access_by_network(events, none.select(F.col("account").alias("bits"))).count() == 0
    assert habits.unusual_hours(events).count() == 0
