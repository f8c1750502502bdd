"""Removal of passages that occur more than once in a corpus.

Every document is cut into non-overlapping reference blocks of half a window.
Any repeated window holds one whole block of its document, and that block
recurs as some rolling run of words at the other place.  So the blocks are
indexed, every rolling run of the corpus probes them, and only windows around
a block that was hit elsewhere are followed up: their full hashes are compared
across the corpus, and overlapping repeated windows join into maximal exact
repeats, whose words are removed.

Nothing is exchanged per word.  Documents are dealt into chunks of bounded
size; a chunk sends each distinct hash once to the bucket that owns its range,
as packed arrays, and gets one bit per hash back.  However often a passage
recurs, it costs one entry per chunk.  Buckets to which a chunk has nothing to
send get no row, so there are never more rows than hashes, however large the
corpus is.  Probes travel as 32 bits (with the
bucket's range, a false hit has a chance of about one in ten thousand at any
corpus size, and only causes a needless follow-up); windows are compared by 64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import Words, hash_words, slices

CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 64 << 20


def _owner(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket that owns each hash; it rises with the hash."""
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def _deal(buckets: int, kind: type, *arrays: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """Buckets that own any hash of the sorted ``arrays``, and each array's share for them."""
    owners = [_owner(hashes, buckets) for hashes in arrays]
    some = np.unique(np.concatenate(owners))
    cuts = [zip(np.searchsorted(own, some).tolist(), np.searchsorted(own, some, "right").tolist()) for own in owners]
    return some, [[hashes[a:b].astype(kind).tobytes() for a, b in cut] for hashes, cut in zip(arrays, cuts)]


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, sorted; and the same with those found repeatedly listed twice."""
    hashes, count = np.unique(hashes, return_counts=True)
    return hashes, np.repeat(hashes, np.minimum(count, 2))


def _members(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _pack(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def _unpack(answers: pa.Table, name: str, hashes: np.ndarray, buckets: int) -> np.ndarray:
    """One flag per distinct hash from the bits that the buckets returned in their order."""
    given = answers.filter(pc.greater(pc.binary_length(answers.column(name)), 0)).sort_by("bucket").column(name).to_pylist()
    sizes = np.unique(_owner(hashes, buckets), return_counts=True)[1].tolist()
    bits = [np.unpackbits(np.frombuffer(a, np.uint8), count=n) for a, n in zip(given, sizes, strict=True)]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def _blocks(words: Words, window: int) -> np.ndarray:
    """First words of the reference blocks of documents that hold at least one window."""
    size = (window + 1) // 2
    at = words.starts(size)
    long_enough = np.repeat(np.diff(words.first) >= window, np.diff(words.first))
    return at[(words.place(at) % size == 0) & long_enough[at]]


def _parts(docs: pa.Table, window: int) -> Iterator[tuple[pa.Table, Words, np.ndarray, np.ndarray]]:
    """A chunk in slices: rows, words, first words of the blocks and the blocks' hashes."""
    for part in slices(docs, "text"):
        words = hash_words(part.column("text").combine_chunks())
        at = _blocks(words, window)
        yield part, words, at, words.ngrams(at, (window + 1) // 2)


def _around_hits(words: Words, blocks: np.ndarray, hit: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows whose first whole block was hit."""
    size = (window + 1) // 2
    flags = np.zeros(len(words.hashes) + size, bool)
    flags[blocks[hit]] = True
    at = words.starts(window)
    return at[flags[at + (-words.place(at)) % size]]


def _probe(docs: pa.Table, window: int, buckets: int) -> pa.Table:
    """What a chunk asks each bucket: its rolling runs, and its blocks to look up."""
    chunk, runs, blocks = docs.column("chunk")[0].as_py(), [], []
    for _, words, _, hashes in _parts(docs, window):
        blocks.append(hashes)
        at = words.starts((window + 1) // 2)
        long_enough = np.repeat(np.diff(words.first) >= window, np.diff(words.first))
        runs.append(words.ngrams(at[long_enough[at]], (window + 1) // 2))
    asked, (_, sent) = np.unique(np.concatenate(blocks)), _distinct(np.concatenate(runs))
    some, (sent, asked) = _deal(buckets, np.uint32, sent, asked)
    return pa.table({
        "bucket": pa.array(some), "chunk": pa.array([chunk] * len(some), pa.int64()),
        "sent": pa.array(sent, pa.binary()), "asked": pa.array(asked, pa.binary()),
    })


def _repeated(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return np.unique(values[1:][values[1:] == values[:-1]])


def _answer_blocks(asked: pa.Table) -> pa.Table:
    """Per chunk, one bit for each block: does its run of words occur at another place?"""
    read = lambda name: [np.frombuffer(x, np.uint32) for x in asked.column(name).to_pylist()]
    found = _repeated(read("sent"))
    return asked.select(["chunk", "bucket"]).append_column("hit", pa.array([_pack(_members(x, found)) for x in read("asked")], pa.binary()))


def _hits(parts: list, answers: pa.Table, buckets: int) -> list[np.ndarray]:
    """For each slice, which of its blocks were hit."""
    asked = np.unique(np.concatenate([hashes for *_, hashes in parts]))
    found = asked[_unpack(answers, "hit", asked, buckets)]
    return [_members(hashes, found) for *_, hashes in parts]


def _extend(docs: pa.Table, answers: pa.Table, window: int, buckets: int) -> pa.Table:
    """The windows around hit blocks, for comparison across the corpus."""
    parts = list(_parts(docs, window))
    hashes = [words.ngrams(_around_hits(words, at, hit, window), window) for (_, words, at, _), hit in zip(parts, _hits(parts, answers, buckets))]
    _, sent = _distinct(np.concatenate(hashes))
    some, (sent,) = _deal(buckets, np.uint64, sent)
    none = lambda n: pa.array([b""] * n, pa.binary())
    return pa.concat_tables([
        answers.select(["bucket", "chunk", "hit"]).append_column("sent", none(answers.num_rows)),
        pa.table({
            "bucket": pa.array(some), "chunk": pa.array([docs.column("chunk")[0].as_py()] * len(some), pa.int64()),
            "hit": none(len(some)), "sent": pa.array(sent, pa.binary()),
        }),
    ])


def _answer_windows(asked: pa.Table) -> pa.Table:
    sent = [np.frombuffer(x, np.uint64) for x in asked.column("sent").to_pylist()]
    found = _repeated(sent)
    return asked.select(["chunk", "bucket", "hit"]).append_column("repeated", pa.array([_pack(_members(np.unique(x), found)) for x in sent], pa.binary()))


def _cut(docs: pa.Table, answers: pa.Table, window: int, buckets: int) -> pa.Table:
    """Drop every word that a repeated window covers."""
    parts = list(_parts(docs, window))
    starts = [_around_hits(words, at, hit, window) for (_, words, at, _), hit in zip(parts, _hits(parts, answers, buckets))]
    hashes = [words.ngrams(at, window) for (_, words, _, _), at in zip(parts, starts)]
    distinct = np.unique(np.concatenate(hashes))
    found = distinct[_unpack(answers, "repeated", distinct, buckets)]
    out = []
    for (rows, words, _, _), at, h in zip(parts, starts, hashes):
        at = at[_members(h, found)]
        depth = np.zeros(len(words.hashes) + 1, np.int32)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + window, -1)
        keep = np.cumsum(depth[:-1]) == 0
        kept, total = [], np.concatenate([[0], np.cumsum(keep)])
        raw, first = words.data.tobytes(), words.first
        for i in range(rows.num_rows):
            a, b = int(first[i]), int(first[i + 1])
            # bytes.split() cuts at exactly the white space that ends a word.
            own = raw[words.start[a] : words.end[b - 1]].split() if b > a else []
            n = total[b] - total[a]
            kept.append(b" ".join(own if n == b - a else [w for w, k in zip(own, keep[a:b].tolist()) if k] if n else []))
        out.append(pa.table({
            "id": rows.column("id"),
            "text": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(np.diff(first), pa.int64()),
            "n_removed": pa.array(np.diff(first) - (total[first[1:]] - total[first[:-1]]), pa.int64()),
        }))
    return pa.concat_tables(out)


def cut_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 35,
    chunk_bytes: int = CHUNK_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Each document without the words that lie in a window which also starts elsewhere.

    A window is ``window`` consecutive words of one document, compared word by
    word as they stand; "elsewhere" includes the same document.  All windows
    are judged on the input, so every copy of a passage goes.

    Returns one row per input row: the id column, ``text`` (kept words joined
    by one space), ``n_words`` and ``n_removed``.  A null or empty text has no
    words and stays as an empty text.  Ids may be null or repeated: every row
    counts as a document of its own.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    chunks, buckets = total // chunk_bytes + 1, int(total // bucket_bytes + 1)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)))
    by_chunk = rows.groupBy("chunk")

    hits = (
        by_chunk.applyInArrow(lambda t: _probe(t, window, buckets), "bucket long, chunk long, sent binary, asked binary")
        .groupBy("bucket").applyInArrow(_answer_blocks, "chunk long, bucket long, hit binary")
    )
    repeats = (
        by_chunk.cogroup(hits.groupBy("chunk"))
        .applyInArrow(lambda d, a: _extend(d, a, window, buckets), "bucket long, chunk long, hit binary, sent binary")
        .groupBy("bucket").applyInArrow(_answer_windows, "chunk long, bucket long, hit binary, repeated binary")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    return (
        by_chunk.cogroup(repeats.groupBy("chunk"))
        .applyInArrow(lambda d, a: _cut(d, a, window, buckets), f"id {id_type}, text string, n_words long, n_removed long")
        .withColumnRenamed("id", id_column)
    )
