"""Groups of documents that share most of their word shingles.

b-bit MinHash: every document keeps the low bits of its minima, packed into a
few machine words.  Bands of whole minima propose which documents may belong
together; the packed bits then estimate the similarity of two documents by
counting equal cells, corrected for cells that agree by chance; and pairs that
pass are confirmed on their full shingle sets.

Documents with equal sets are one class from the start, so copies cost no
comparison.  Classes that share a band, directly or through others, form a
cluster, and each cluster's texts meet in one task.  There a search from class
to class looks only at classes not reached yet, so a large group of similar
texts is joined up without visiting all its pairs.  A cluster above a size
limit is cut into blocks and every two blocks meet in a task of their own,
which is exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.stored import stored
from cartwise.llm.words import BASE, Words, hash_words, mix, slices

SHINGLE = 5
BANDS, ROWS = 32, 5  # a pair at 0.8 shares no band with a chance of about 1 in 300,000
BITS = 2
MARGIN = 0.2  # five standard deviations of the estimate at 0.8
CLUSTER_SHINGLES = 4_000_000

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, one after another, and where each document's begin.

    A document with fewer than ``n`` words has its whole sequence as its one shingle.
    """
    count = np.diff(words.first)
    short = words.first[:-1][(count > 0) & (count < n)]
    at = words.starts(n)
    hashes = np.empty(len(words.hashes), np.uint64)
    hashes[at] = words.ngrams(at, n)
    for a, k in zip(short, count[(count > 0) & (count < n)]):
        hashes[a] = words.ngrams(np.array([a]), int(k))[0]
    size = np.where(count < n, np.minimum(count, 1), count - n + 1)
    sets = [np.unique(hashes[a : a + k]) for a, k in zip(words.first[:-1].tolist(), size.tolist())]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), first


def _sketch(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Per document: size and digest of its shingle set, its band keys and its packed low bits."""
    for batch in batches:
        for part in slices(batch, "text"):
            sets, first = _shingles(hash_words(part.column("text"), lower=True), n)
            size = np.diff(first)
            some = np.flatnonzero(size)
            starts = first[:-1][some]
            keys = np.zeros((len(some), BANDS), np.uint64)
            cells = np.zeros((len(some), len(_SEEDS)), np.uint8)
            for i, seed in enumerate(_SEEDS if len(some) else []):
                least = np.minimum.reduceat((sets * seed) >> np.uint64(32), starts)
                cells[:, i] = least & np.uint64(2**BITS - 1)
                band = keys[:, i // ROWS]
                band[:] = mix(band * np.uint64(BASE) + least + np.uint64(i))
            packed = np.packbits(np.unpackbits(cells[:, :, None], axis=2, bitorder="little", count=BITS).reshape(len(some), BITS * len(_SEEDS)), axis=1)
            sums = [np.add.reduceat(mix(sets ^ np.uint64(salt)), starts) if len(some) else starts for salt in (1, 2)]
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, np.int32), keys.view(np.int64).ravel())
            spread = lambda values: pa.array(values).take(pa.array(np.where(size > 0, np.cumsum(size > 0) - 1, -1), mask=size == 0))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(size, pa.int64()), *(spread(s.view(np.int64)) for s in sums),
                 spread(bands), spread(pa.array([row.tobytes() for row in packed], pa.binary()))],
                ["id", "n_shingles", "digest_a", "digest_b", "bands", "bits"],
            )


def _similar(bits: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one signature to others from the number of equal cells."""
    differ = bits[others] ^ bits[one]
    differ = (differ | (differ >> np.uint8(1))) & np.uint8(0x55)
    equal = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / (BANDS * ROWS)
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def _join_up(members: pa.Table, n: int, percent: int) -> pa.Table:
    """Link the members of one cluster: each gets the smallest id that it reaches here."""
    members = members.sort_by("id")
    ids = members.column("id").to_numpy()
    bits = np.frombuffer(b"".join(members.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
    parts = [_shingles(hash_words(p.column("text").combine_chunks(), lower=True), n) for p in slices(members, "text")]
    size = np.concatenate([np.diff(first) for _, first in parts])
    first = np.concatenate([[0], np.cumsum(size)])
    distinct, sets = np.unique(np.concatenate([s for s, _ in parts]), return_inverse=True)
    mine = np.zeros(len(distinct), bool)
    head, open_ = np.full(len(ids), -1), np.arange(len(ids))
    for seed in range(len(ids)):
        if head[seed] >= 0:
            continue
        head[seed], queue = seed, [seed]
        open_ = open_[head[open_] < 0]
        while queue and len(open_):
            one = queue.pop()
            near = open_[100 * np.minimum(size[open_], size[one]) >= percent * np.maximum(size[open_], size[one])]
            near = near[_similar(bits, one, near) >= percent / 100 - MARGIN]
            if not len(near):
                continue
            own = sets[first[one] : first[one + 1]]
            mine[own] = True
            ends = np.cumsum(size[near])
            places = np.arange(ends[-1]) + np.repeat(first[near] - (ends - size[near]), size[near])
            both = np.add.reduceat(mine[sets[places]].astype(np.int64), ends - size[near])
            mine[own] = False
            found = near[100 * both >= percent * (size[near] + size[one] - both)]
            head[found] = seed
            queue.extend(found.tolist())
            open_ = open_[head[open_] < 0]
    return pa.table({"a": pa.array(ids), "b": pa.array(ids[head])})


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 80,
    shingle: int = SHINGLE,
    cluster_shingles: int = CLUSTER_SHINGLES,
) -> DataFrame:
    """The group of every document, linking those whose shingle sets overlap by ``percent`` or more.

    Words are compared with A-Z in lower case.  A document's set holds its
    distinct runs of ``shingle`` words, or its whole sequence if it is shorter.
    Two documents are linked when the intersection of their sets makes up at
    least ``percent`` per cent of the union; groups are what links connect.

    Ids must be integers.  Returns one row per input row: the id column,
    ``n_shingles``, ``component_id`` (smallest id in the group) and ``kept``
    (the row has that id).  A null or empty text has no shingles and forms a
    group of its own.  A row without an id is not compared: its component is
    null and it is kept.  Rows that repeat an id are compared each by its own text
    and share their group.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketch = stored(rows.mapInArrow(
        lambda batches: _sketch(batches, shingle),
        "id long, n_shingles long, digest_a long, digest_b long, bands array<long>, bits binary",
    ))
    digest = ["digest_a", "digest_b", "n_shingles"]
    full = sketch.filter("n_shingles > 0 and id is not null")
    classes = stored(full.groupBy(*digest).agg(F.min("id").alias("id")))

    keys = full.join(classes.select("id", *digest), ["id", *digest], "left_semi")
    keys = keys.select("id", F.explode("bands").alias("band"))
    heads = keys.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    clusters = connected_components(keys.join(heads, "band").select(F.col("id").alias("a"), "b"))

    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    members = members.join(full.dropDuplicates(["id", *digest]).select("id", "n_shingles", "bits"), "id")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / F.lit(cluster_shingles)).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = (
        members.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .select("id", "bits", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    links = (
        members.join(rows, "id").groupBy("cluster", "low", "high")
        .applyInArrow(lambda t: _join_up(t, shingle, percent), "a long, b long")
    )
    groups = connected_components(links).toDF("id", "component")

    named = classes.join(groups, "id", "left").select(*digest, F.coalesce("component", "id").alias("component"))
    return sketch.join(named, digest, "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )
