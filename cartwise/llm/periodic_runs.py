"""Stretches of text that loop: the same words over and over with a fixed period.

A run repeats its period at least four times, so each of its words occurs at
least four times in it.  Words that occur more rarely within their segment of
the text can't belong to a run and split the segment.  The smaller segments are
counted again, until none splits any more; ordinary prose is gone by then.

The segments that are left are scanned lag by lag.  A run with period q holds
four places in a row that are multiples of q, all with the same word, so a look
at every q-th word finds it, and the work for all lags together is about the
segment's length times its logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import hash_words, slices

REPEATS = 4  # periods in a run at least
LEAST = 6  # words in a run at least

Run = tuple[int, int, int]  # start, length, period


def _segments(codes: np.ndarray, own: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of words that may hold runs; ``own`` says which text each word belongs to."""
    at = np.arange(len(codes))
    while len(at):
        _, key, count = np.unique(own * len(codes) + codes[at], return_inverse=True, return_counts=True)
        left = np.flatnonzero(count[key] >= REPEATS)
        cut = np.flatnonzero((np.diff(at[left]) > 1) | (np.diff(own[left]) > 0)) + 1
        size = np.diff(np.concatenate([[0], cut, [len(left)]])) if len(left) else np.zeros(0, np.int64)
        long = np.repeat(size >= LEAST, size)
        own = np.repeat(np.arange(len(size)), size)[long]
        if long.sum() == len(at):
            break
        at = at[left[long]]
    if not len(at):
        return []
    edge = np.flatnonzero(np.diff(own)) + 1
    return list(zip(at[np.concatenate([[0], edge])].tolist(), (at[np.concatenate([edge - 1, [len(at) - 1]])] + 1).tolist()))


def _agree(words: np.ndarray, lag: int, at: int, step: int) -> int:
    """Number of places from ``at`` on, in direction ``step``, whose word equals the one ``lag`` later."""
    n, block = 0, 32
    while True:
        low, high = (at + n, min(at + n + block, len(words) - lag)) if step > 0 else (max(at - n - block + 1, 0), at - n + 1)
        if low >= high:
            return n
        differ = np.flatnonzero(words[low:high] != words[low + lag : high + lag])
        if len(differ):
            return n + int(differ[0] if step > 0 else high - 1 - low - differ[-1])
        n, block = n + high - low, 2 * block


def _scan(words: np.ndarray) -> list[Run]:
    """All runs of one segment."""
    found: list[Run] = []
    known: set[tuple[int, int]] = set()
    run_end, run_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)  # of a run found at each word
    for lag in range(1, len(words) // REPEATS + 1):
        every = words[::lag]
        same = every[1:] == every[:-1]
        at = lag * np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if not len(at):
            continue
        # Within a run whose period divides the lag there is nothing new.
        at = at[(run_end[at] <= at + 3 * lag) | (lag % run_period[at] > 0)]
        for ahead in (1, lag // 2, lag + lag // 3):
            at = at[words[at + ahead] == words[at + ahead + lag]]
        end = 0
        for i in at.tolist():
            if i + 3 * lag < end:
                continue
            start = i + 1 - _agree(words, lag, i, -1)
            end = i + _agree(words, lag, i, 1) + lag
            if end - start >= max(LEAST, REPEATS * lag) and (start, end) not in known:  # else a smaller period is known
                known.add((start, end))
                found.append((start, end - start, lag))
                run_end[start:end], run_period[start:end] = end, lag
    return found


def find_runs(codes: np.ndarray, first: np.ndarray) -> list[list[Run]]:
    """Runs of several texts, given their words as small integers and where each text begins."""
    found: list[list[Run]] = [[] for _ in first[1:]]
    for start, end in _segments(codes, np.repeat(np.arange(len(first) - 1), np.diff(first))):
        text = int(np.searchsorted(first, start, "right")) - 1
        found[text] += [(int(start - first[text]) + s, length, period) for s, length, period in _scan(codes[start:end])]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashed = hash_words(part.column("text"))
            runs = find_runs(np.unique(hashed.hashes, return_inverse=True)[1], hashed.first)
            texts = []
            for i, text in enumerate(part.column("text").to_pylist()):
                words = (text or "").encode().split()
                if any(words[s : s + n - p] != words[s + p : s + n] for s, n, p in runs[i]):  # two words share a hash
                    runs[i] = find_runs(np.unique(np.array(words, object), return_inverse=True)[1], np.array([0, len(words)]))[0]
                if runs[i]:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs[i]:
                        kept[start + period : start + length] = False
                    words = [words[k] for k in np.flatnonzero(kept).tolist()]
                texts.append(b" ".join(words).decode())
            flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
            ends = np.concatenate([[0], np.cumsum([len(own) for own in runs])]).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(ends, structs), pa.array(texts, pa.string())], ["id", "runs", "text"]
            )


def collapse_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's periodic runs, and its text with each run cut down to one period.

    Words are what white space (space and the ASCII controls tab to carriage
    return) separates, taken from the whole text and compared as they are.  A
    run is a longest possible stretch whose words recur after ``period`` places,
    its smallest period, and that holds at least four periods and six words.

    Returns one row per input row: the id column; ``runs``, each with its
    ``start`` (word number from 0), ``length`` and ``period`` in words, ordered by
    start and period; and ``text``, all words but those that follow a run's first
    period within it, joined by one space.  A null, empty or blank text has no
    runs and gives an empty text.  Documents are independent, so nothing is
    shuffled.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _collapse, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, text string"
    ).withColumnRenamed("id", id_column)
