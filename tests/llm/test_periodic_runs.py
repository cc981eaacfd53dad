"""Periodic runs against a search through all periods. All texts are made up for the tests."""

import random

import numpy as np

from supplycast.llm import periodic_runs


def all_runs(words):
    """Every maximal stretch of each period, kept if it is long enough and has no smaller period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        while start < len(same):
            end = same.index(False, start)
            length, stretch = end - start + period, words[start:end + period]
            if length >= max(6, 4 * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = [rng.randrange(3) for _ in range(rng.randrange(50))]
    for _ in range(rng.randrange(4)):
        part, at = [rng.randrange(5) for _ in range(rng.randint(1, 9))], rng.randint(0, len(words))
        words[at:at] = (part * 9)[:rng.randint(1, 9 * len(part))]
    return words


def test_runs_equal_a_search_through_all_periods():
    rng = random.Random(5)
    for _ in range(2000):
        words = repetitive(rng)
        assert periodic_runs.find_runs(np.array(words, np.int64)) == all_runs(words)


def test_documents_keep_their_rows_and_collapse(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "SLICE_BYTES", 300)  # several slices a batch
    rng = random.Random(6)
    bodies = [None, "", " \t\n ", "no run here", "a a a a a a", "x " + "é b\t" * 4 + "z", "漢字 " * 30_000, "nb sp " * 7]
    bodies += [" ".join(map("w{}".format, repetitive(rng))) for _ in range(60)]
    rows = [(i // 2 or None, body, "own") for i, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, collapsed string")
    got = periodic_runs.periodic_runs(frame)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    found = got.collect()
    assert [(r.doc_id, r.text) for r in found] == [row[:2] for row in rows]
    for r in found:
        words = [w for w in (r.text or "").encode().split()]
        expected = all_runs(words) if len(words) < 9999 else [(0, len(words), 1)]
        assert [tuple(x) for x in r.runs] == expected
        again = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in again)
    assert periodic_runs.periodic_runs(frame.limit(0)).count() == 0
