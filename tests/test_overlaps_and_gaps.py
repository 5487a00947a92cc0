"""Overlap pairs, occupancy groups and reading gaps against brute force."""

import datetime as dt
import itertools
import random

from chargeflow.operators import changes
from chargeflow.operators import overlap as O
from chargeflow.operators import telemetry as T
from chargeflow.schemas import SESSION_SCHEMA


def random_sessions(seed=3, n=120):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = rnd.randrange(0, 20000)
        rows.append((rnd.randrange(0, 300), rnd.choice([1, 2, 3, None]), None, None, None, start, start + rnd.randrange(-50, 5000)))
    rows += [rows[0], (None, 1, None, None, None, 10, 20), (7, 1, None, None, None, None, 30), (8, 1, None, None, None, 5, 5)]
    return rows


def candidates(rows):
    return {(r[0], r[1], r[5], r[6]) for r in rows if None not in (r[0], r[1], r[5], r[6]) and r[5] <= r[6]}


def test_overlapping_pairs_brute_force(spark):
    rows = random_sessions()
    cands = candidates(rows)
    want = set()
    for a, b in itertools.permutations(cands, 2):
        if a[1] == b[1] and a[0] < b[0] and max(a[2], b[2]) <= min(a[3], b[3]):
            want.add((a[1], a[0], b[0], max(a[2], b[2]), min(a[3], b[3])))
    df = spark.createDataFrame(rows, SESSION_SCHEMA)
    for width in (1000, 3600, 50):
        got = [tuple(r) for r in O.overlapping_sessions(df, bucket_seconds=width).collect()]
        assert len(got) == len(set(got)) == len(want)
        assert set(got) == want


def test_overlap_groups_brute_force(spark):
    rows = random_sessions(seed=11)
    cands = sorted(candidates(rows))
    parent = list(range(len(cands)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(cands)), 2):
        a, b = cands[i], cands[j]
        if a[1] == b[1] and max(a[2], b[2]) <= min(a[3], b[3]):
            parent[find(i)] = find(j)
    groups = {}
    for i, c in enumerate(cands):
        groups.setdefault(find(i), []).append(c)
    want = set()
    for members in groups.values():
        stats = (min(m[0] for m in members), min(m[2] for m in members), max(m[3] for m in members), len({m[0] for m in members}))
        want |= {m + stats for m in members}
    df = spark.createDataFrame(rows, SESSION_SCHEMA)
    for chunk in (86400, 700):
        got = {tuple(r) for r in O.overlap_groups(df, chunk_seconds=chunk).collect()}
        assert got == want


def test_reading_gaps_brute_force(spark, monkeypatch):
    monkeypatch.setattr(changes, "LONG_SERIES", 50)  # so that series are split
    rnd = random.Random(5)
    reports = [(i, rnd.choice([1, 2]), [], rnd.randrange(0, 50000), None) for i in range(300)]
    df = spark.createDataFrame(reports, "id long, charger_id long, charger_phases array<struct<id:long,temperature:long,ac_current_rms:long,ac_voltage_rms:long>>, charger_timestamp long, server_timestamp timestamp")
    want = set()
    for charger in (1, 2):
        seq = sorted((r[3], r[0]) for r in reports if r[1] == charger)
        for (t0, i0), (t1, i1) in zip(seq, seq[1:]):
            if t1 - t0 > 300:
                want.add((charger, t0, t1, t1 - t0, i0, i1))
    for width in (None, 100, 3600):
        got = {tuple(r) for r in T.reading_gaps(df, 300, bucket_seconds=width).collect()}
        assert got == want


def test_daily_occupancy_brute_force(spark):
    rows = random_sessions(seed=17, n=80)
    rows = [(r[0], r[1], r[2], r[3], r[4], r[5] * 9 if r[5] is not None else None, r[6] * 9 if r[6] is not None else None) for r in rows]
    cands = candidates(rows)
    want = {}
    for charger in {c[1] for c in cands}:
        spans = sorted((c[2], c[3]) for c in cands if c[1] == charger)
        merged = []
        for s, e in spans:
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e)
            else:
                merged.append([s, e])
        for s, e in merged:
            for day in range(s // 86400, e // 86400 + 1):
                lo, hi = max(s, day * 86400), min(e, day * 86400 + 86400)
                key = (charger, day)
                secs, groups = want.get(key, (0, 0))
                want[key] = (secs + max(hi - lo, 0), groups + 1)
    df = spark.createDataFrame(rows, SESSION_SCHEMA)
    got = {}
    for r in O.charger_occupancy_by_day(df).collect():
        day = (r.day - dt.date(1970, 1, 1)).days
        got[(r.charger_id, day)] = (r.occupied_seconds, r.n_groups)
        assert abs(r.occupancy - r.occupied_seconds / 86400) < 1e-12
    assert got == want
