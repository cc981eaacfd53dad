"""Stretches of text that repeat themselves: the same few words four times in a row or more.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are identical) that no
neighbouring word extends. It is found by its seeds. For periods over k/2 and up to k, any
k words of the run stand in it again exactly one period later, so an index of k-grams and the
next occurrence of each gram in its document give the run's lag. Each pair so found is extended
word by word to both sides, along the diagonal of its lag; a table of the furthest word that each
lag has covered keeps a run from being extended again from its other seeds.

The gram length doubles from pass to pass. A longer period's run holds each of its k-grams three
times, so grams seen less often are dropped before the next pass, and little but periodic text is
left after the first few. All texts of a batch slice go through the passes together. Each text is
taken whole, however long it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.llm.common import slices, text

LEAST_WORDS = 6
LEAST_PERIODS = 4
SLICE_BYTES = 4_000_000
FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def split_words(bodies: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and where each text's words begin (and the last ones end)."""
    lists = pc.ascii_split_whitespace(bodies)
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
    return words.filter(real), before[np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]]


def _dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys numbered from 0, how often each number occurs, and the order that sorts them, places ascending."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(new) - 1
    return names, np.diff(np.r_[np.flatnonzero(new), len(keys)]), order


def _reach(words: np.ndarray, i: int, lag: int, step: int) -> int:
    """How many words in a row from ``i``, going by ``step``, equal the word ``lag`` places on."""
    done, block = 0, 16
    while True:
        at = i + step * np.arange(done, done + block)
        at = at[(at >= 0) & (at + lag < len(words))]
        same = words[at] == words[at + lag]
        if not same.all():
            return done + int(same.argmin())
        done += len(at)
        if len(at) < block:
            return done
        block *= 4


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in order; equal numbers are equal words of one text."""
    found, covered = [], {}
    if len(words) < LEAST_WORDS:
        return found
    names, counts, order = _dense(words)
    at, k = np.arange(len(words)), 1  # the grams' places, ascending, and their length
    while len(at):
        # next occurrence of each gram; of seeds in a row on one diagonal, only the first
        here, there = at[order[:-1]], at[order[1:]]
        seed = (names[order[:-1]] == names[order[1:]]) & (there - here <= k) & (2 * (there - here) > k)
        here, lags = here[seed], (there - here)[seed]
        by_lag = np.lexsort((here, lags))
        here, lags = here[by_lag], lags[by_lag]
        first = np.r_[True, (np.diff(here) != 1) | (np.diff(lags) != 0)][:len(here)]
        for i, lag in zip(here[first].tolist(), lags[first].tolist()):
            if i < covered.get(lag, 0):
                continue
            start = i - _reach(words, i - 1, lag, -1)
            end = i + _reach(words, i, lag, 1) + lag
            covered[lag] = end - lag
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                found.append((start, end - start, lag))
        # longer grams, from two neighbouring ones that both occur three times
        often = counts[names] >= 3
        at, names = at[often], names[often]
        follows = np.searchsorted(at, at + k)
        both = np.flatnonzero(follows < len(at))
        both = both[at[follows[both]] == at[both] + k]
        at, keys, k = at[both], names[both] * len(words) + names[follows[both]], 2 * k
        if len(at):
            names, counts, order = _dense(keys)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _found(bodies: pa.Array) -> pa.StructArray:
    """Runs and collapsed text of each body."""
    words, bounds = split_words(bodies)
    owner = np.repeat(np.arange(len(bodies)), np.diff(bounds))
    encoded = words.dictionary_encode()
    runs = np.array(find_runs(owner * (len(encoded.dictionary) + 1) + encoded.indices.to_numpy()), np.int64).reshape(-1, 3)
    start, length, period = runs.T
    again = np.zeros(len(words) + 1, np.int64)  # how many runs hold the word after their first period
    np.add.at(again, start + period, 1)
    np.add.at(again, start + length, -1)
    kept = np.cumsum(again[:-1]) == 0
    ends = np.r_[0, np.cumsum(kept)][bounds].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(ends, words.filter(pa.array(kept))), " ")
    structs = pa.StructArray.from_arrays([pa.array(start - bounds[owner[start]]), pa.array(length), pa.array(period)],
                                         ["start", "length", "period"])
    per_text = pa.ListArray.from_arrays(np.searchsorted(start, bounds).astype(np.int32), structs)
    return pa.StructArray.from_arrays([per_text, collapsed], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``runs`` of every text and the text ``collapsed`` to one period of each run.

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists ``start``,
    ``length`` and ``period`` in words, by start, then period; a run has at least four periods
    and six words. ``collapsed`` joins by one space the words that lie in no run after its first
    period. Null counts as the empty text, which has no runs and collapses to the empty text.
    Rows stay as they are, also with equal or missing ids; columns named ``runs`` and
    ``collapsed`` are replaced.
    """
    @F.arrow_udf(FOUND)
    def found(bodies: pa.Array) -> pa.Array:
        return pa.chunked_array([_found(part) for part in slices(bodies, SLICE_BYTES)]).combine_chunks()

    columns = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(*columns, found(text()).alias("runs")).select(*columns, "runs.runs", "runs.collapsed")
