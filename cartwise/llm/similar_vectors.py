"""Groups of embedding vectors that point in nearly the same direction.

Random hyperplanes cut the space: the side of each plane on which a vector lies
gives one bit.  In each of several tables, vectors that agree on all bits of the
table share a bucket, and all pairs in a bucket are compared by their exact
cosine.  The number of bits grows with the number of vectors, so buckets stay
small, and the number of tables follows from the bits: a pair at the limit itself
shares no bucket with a chance of one in ten thousand, a closer pair more rarely.

Equal vectors are one class from the start and are only counted.  A bucket above
a size limit is cut into blocks, and every two blocks meet on their own.  Linked
pairs never leave the task that finds them: it returns how many new links each
vector has, and which vectors they connect.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.stored import stored

SIMILAR = 0.93
BUCKET_ROWS = 256  # classes in a bucket on average, if vectors were spread evenly
LEAST_BITS = 8
MISSED = 0.0001
BLOCK_ROWS = 2048

RUN = ["label", "size", "table", "bucket", "low", "high"]


def tables_for(bits: int, similar: float) -> int:
    """Tables needed so that a pair with cosine ``similar`` meets in one of them."""
    agree = (1 - math.acos(similar) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


@lru_cache(maxsize=4)
def _planes(size: int, number: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, number))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every vector as bytes of doubles with a digest, both null if it can't be compared."""
    for batch in batches:
        column = batch.column("vector")
        sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            at = pa.array(np.flatnonzero(sizes == size))
            data: list[bytes | None] = [None] * len(at)
            if size:
                values = column.take(at).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size) + 0.0
                for i in np.flatnonzero(np.isfinite(values).all(axis=1) & values.any(axis=1)).tolist():
                    data[i] = values[i].tobytes()
            digests = [None if d is None else hashlib.sha256(d).digest() for d in data]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("label").take(at), pa.array(digests, pa.binary()), pa.array(data, pa.binary())],
                ["id", "label", "digest", "vector"],
            )


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1; scaling by the largest value first avoids overflow."""
    found = np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(len(vectors), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.sqrt((found * found).sum(axis=1, keepdims=True))


def _hash(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Each vector's bucket in every table."""
    weights = np.uint64(1) << np.arange(bits, dtype=np.uint64)
    for batch in batches:
        sizes = pc.binary_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            sides = _matrix(rows.column("vector")) @ _planes(size // 8, bits * tables) > 0
            buckets = (sides.reshape(-1, tables, bits) * weights).sum(axis=2, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("digest"), rows.column("label"), pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, np.int32), buckets.ravel())],
                ["digest", "label", "buckets"],
            )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each bucket or pair of blocks, from rows sorted by ``RUN``."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        if not rows.num_rows:
            continue
        keys = rows.select(RUN).combine_chunks()
        new = np.zeros(rows.num_rows - 1, bool)
        for key in RUN:
            values = keys.column(key).chunk(0)
            new |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield rows.slice(a, b - a)
        held = rows.slice(cuts[-1]).combine_chunks()
    if held is not None:
        yield held


def _link(rows: pa.Table, similar: float) -> pa.Table | None:
    """New links of the vectors in one bucket, or between two of its blocks."""
    if rows.num_rows < 2:
        return None
    table, low, high = (rows.column(c)[0].as_py() for c in ("table", "low", "high"))
    vectors = _matrix(rows.column("vector").combine_chunks())
    linked = vectors @ vectors.T >= similar
    np.fill_diagonal(linked, False)
    if low != high:
        own = rows.column("own").to_numpy()
        linked &= own[:, None] != own
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    linked, rows = linked[np.ix_(some, some)], rows.take(pa.array(some))

    buckets = rows.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(some), -1)
    new = linked.copy()
    for earlier in range(table):  # a pair counts in the first table where it meets
        new &= buckets[:, earlier, None] != buckets[:, earlier]
    links = new @ rows.column("copies").to_numpy()

    ids = rows.column("id").to_numpy()
    head, open_ = ids.copy(), np.ones(len(ids), bool)
    for seed in np.argsort(ids, kind="stable").tolist():
        front = np.array([seed]) if open_[seed] else np.zeros(0, np.int64)
        open_[seed] = False
        while len(front):
            head[front] = ids[seed]
            front = np.flatnonzero(linked[front].any(axis=0) & open_)
            open_[front] = False
    return pa.table({"digest": rows.column("digest"), "label": rows.column("label"), "links": pa.array(links), "a": pa.array(ids), "b": pa.array(head)})


def _compare(batches: Iterator[pa.RecordBatch], similar: float) -> Iterator[pa.RecordBatch]:
    for rows in _runs(batches):
        found = _link(rows, similar)
        if found is not None:
            yield from found.combine_chunks().to_batches()


def similar_vector_groups(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    similar: float = SIMILAR,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The group of every vector, linking those of one label whose cosine is ``similar`` or more.

    Ids must be integers.  Returns one row per input row: the id column,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest id in the
    group that links connect) and ``kept`` (the row has that id).

    A vector links with nothing if it has no label, is null, empty or zero, or
    holds a null or a number that isn't finite; vectors of different length don't
    link either.  Rows that repeat an id are compared each on its own but share
    their group.  A row without an id isn't compared: its component is null and
    it is kept.
    """
    given = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    rows = stored(given.mapInArrow(_read, "id long, label string, digest binary, vector binary"))
    comparable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("digest").isNotNull()
    same = ["label", "digest"]
    classes = stored(
        rows.filter(comparable).groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )

    bits = max(LEAST_BITS, math.ceil(math.log2(max(classes.count(), 1) / BUCKET_ROWS)))
    tables = tables_for(bits, similar)
    hashed = stored(classes.select("digest", "label", "vector").mapInArrow(
        lambda batches: _hash(batches, bits, tables), "digest binary, label string, buckets array<long>"
    ))
    size = F.octet_length("vector").alias("size")
    dealt = classes.join(hashed, same).select("*", size, F.posexplode("buckets").alias("table", "bucket"))
    key = ["label", "size", "table", "bucket"]
    large = dealt.groupBy(*key).count().filter(F.col("count") > block_rows)
    large = large.select(*key, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    dealt = (
        dealt.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    )
    found = stored(
        dealt.select(*RUN, "own", "id", "digest", "copies", "vector", "buckets").repartition(*RUN).sortWithinPartitions(*RUN)
        .mapInArrow(lambda batches: _compare(batches, similar), "digest binary, label string, links long, a long, b long")
    )
    groups = connected_components(found.select("a", "b")).toDF("id", "component")
    links = found.groupBy(*same).agg(F.sum("links").alias("links"))
    named = (
        classes.drop("vector").join(links, same, "left").join(groups, "id", "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    compared = rows.filter(comparable).select("id", *same).join(named, same).select("id", "links", "component")
    alone = rows.filter(~comparable).select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return compared.union(alone).select(
        F.col("id").alias(id_column),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )
