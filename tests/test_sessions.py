"""Sessionization against a sequential brute force, for chunk sizes from tiny to huge."""

from __future__ import annotations

import random

import pytest

from userprism.operators.sessions import SESSION_START, assign_sessions, session_summaries


def _brute(events, gap):
    starts = {}
    by_key = {}
    for k, ts in events:
        by_key.setdefault(k, []).append(ts)
    for k, times in by_key.items():
        times.sort()
        start = None
        prev = None
        for t in times:
            if prev is None or t - prev > gap:
                start = t
            starts.setdefault((k, t), set()).add(start)
            prev = t
    return starts


@pytest.mark.parametrize("chunk", [7, 100, 1000, 10**9])
def test_sessions_match_sequential_scan(spark, chunk):
    rng = random.Random(chunk)
    gap = 30
    events = []
    for user in range(12):
        t = rng.randint(0, 500)
        for _ in range(rng.randint(1, 80)):
            t += rng.choice([0, 1, 5, 29, 30, 30, 31, 200, 1000])
            events.append((f"u{user % 5}", t) if user < 10 else ("hot", t))
    df = spark.createDataFrame(events, "k string, ts long")
    got = assign_sessions(df, ["k"], "ts", gap, chunk_ms=chunk).collect()
    want = _brute(events, gap)
    assert len(got) == len(events)
    for r in got:
        assert want[(r.k, r.ts)] == {r[SESSION_START]}


@pytest.mark.parametrize("chunk", [7, 100, 10**9])
def test_session_summaries_match_sequential_scan(spark, chunk):
    rng = random.Random(chunk + 1)
    gap = 30
    events = []
    for user in range(12):
        t = rng.randint(0, 500)
        for _ in range(rng.randint(1, 80)):
            t += rng.choice([0, 1, 5, 29, 30, 30, 31, 200, 1000])
            item = rng.choice(["a", "b", "c", None])
            events.append((f"u{user % 5}" if user < 10 else "hot", t, item))
    df = spark.createDataFrame(events, "k string, ts long, item string")
    got = {(r.k, r[SESSION_START]): (r.session_end_ms, r.events, r.distinct_items)
           for r in session_summaries(df, ["k"], "ts", "item", gap, chunk_ms=chunk).collect()}
    starts = _brute([(k, t) for k, t, _ in events], gap)
    want = {}
    for k, t, item in events:
        (start,) = starts[(k, t)]
        end, n, items = want.get((k, start), (t, 0, set()))
        want[(k, start)] = (max(end, t), n + 1, items | ({item} if item else set()))
    assert got == {k: (e, n, len(i)) for k, (e, n, i) in want.items()}


def test_sessions_across_midnight(spark):
    day, gap = 86_400_000, 1_800_000
    times = {"on": [day - gap, day, day + gap], "apart": [day - gap - 1, day], "whole": [day + gap, day + gap + 5]}
    df = spark.createDataFrame([(k, t, "a") for k, ts in times.items() for t in ts], "k string, ts long, item string")
    got = sorted(tuple(r) for r in session_summaries(df, ["k"], "ts", "item", gap).collect())
    assert got == [
        ("apart", day - gap - 1, day - gap - 1, 1, 1), ("apart", day, day, 1, 1),
        ("on", day - gap, day + gap, 3, 1), ("whole", day + gap, day + gap + 5, 2, 1),
    ]
