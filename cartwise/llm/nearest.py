"""Approximate nearest neighbours by cross-polytope hashing.

Each of several tables turns all vectors by its own pseudo-random rotation,
three rounds of random signs and a fast Hadamard transform, and puts a vector
into the cell of the signed axis nearest to it.  A query looks into the cells
whose axes lie nearest to it, and the vectors found there are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.stored import stored

TABLES = 8
CELL_ROWS = 200  # rows that a cell should hold on average
BLOCK_ROWS = 20_000  # a fuller cell is split over several tasks
SAMPLE_QUERIES = 256
RECALL = 0.96  # of the sample; the number of cells to probe follows from it


def _rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, vectors.shape[1]))
    for sign in signs:
        vectors = vectors * sign
        half = 1
        while half < vectors.shape[1]:
            pair = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(vectors.shape)
            half *= 2
        vectors = vectors / np.sqrt(vectors.shape[1])
    return vectors


@dataclass(frozen=True)
class Hashing:
    """How vectors become cells.

    Nearness is the inner product, which for vectors of any length equals the
    angle after each vector is scaled by the greatest length and one coordinate
    is added that makes it a unit vector.  Tables with many rows combine two
    rotations, the second over as many axes as the number of cells asks for.
    """

    size: int  # coordinates of the given vectors
    longest: float
    axes: tuple[int, int]

    @staticmethod
    def for_table(rows: int, size: int, longest: float) -> "Hashing":
        most = 1 << size.bit_length()  # room for the added coordinate
        wanted = 1 << max(0, (rows // (2 * CELL_ROWS)).bit_length() - 1)
        return Hashing(size, longest, (min(wanted, most), min(wanted // most // 2, most)))

    @property
    def cells(self) -> int:
        return 2 * self.axes[0] * max(1, 2 * self.axes[1])

    def nearness(self, vectors: np.ndarray, table: int, stored_side: bool) -> np.ndarray:
        """Nearness of every vector to every cell of a table."""
        unit = np.zeros((len(vectors), 1 << self.size.bit_length()))
        unit[:, : self.size] = vectors / self.longest
        if stored_side:
            unit[:, self.size] = np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1)))
        total = None
        for part, axes in enumerate(self.axes):
            if axes:
                turned = _rotate(unit, 2 * table + part)[:, :axes]
                signed = np.concatenate([turned, -turned], axis=1)
                total = signed if total is None else (total[:, :, None] + signed[:, None, :]).reshape(len(unit), -1)
        return total


def _read(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)


def _exact_top(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest rows: place of the query, places of the rows, scores.

    A matrix product finds who can be among them; their scores are then summed
    in one fixed order, so equal vectors score equally wherever they are met.
    """
    for at in range(0, len(queries), 256):
        rough = queries[at : at + 256] @ vectors.T
        rough[query_ids[at : at + 256, None] == ids[None, :]] = -np.inf
        least = np.partition(rough, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        slack = 1e-9 * (1 + np.abs(rough, where=np.isfinite(rough), out=np.zeros_like(rough)).max(axis=1))
        for i in range(len(rough)):
            near = np.flatnonzero((rough[i] >= least[i] - slack[i]) & np.isfinite(rough[i]))
            score = (vectors[near] * queries[at + i]).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            yield at + i, near[best], score[best]


def _sample_neighbours(batches: Iterator[pa.RecordBatch], queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = batch.column("id").to_numpy(), _read(batch.column("vector"), queries.shape[1])
        for q, rows, score in _exact_top(queries, query_ids, ids, vectors, k):
            yield pa.RecordBatch.from_arrays([pa.array([q] * len(rows), pa.int32()), batch.column("id").take(pa.array(rows)), pa.array(score), batch.column("vector").take(pa.array(rows))], ["query", "id", "score", "vector"])


def _probes_needed(hashing: Hashing, vectors: DataFrame, queries: DataFrame, k: int, tables: int) -> int:
    """Cells to probe per table so that a sample of queries finds enough of its true neighbours."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).collect()
    if not sample:
        return 1
    ids, asked = np.array([r["id"] for r in sample]), np.array([np.frombuffer(r["vector"], "<f8") for r in sample])
    near = vectors.mapInArrow(lambda b: _sample_neighbours(b, asked, ids, k), "query int, id long, score double, vector binary")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    near = near.withColumn("place", place).filter(F.col("place") <= k).select("query", "vector").collect()
    if not near:
        return 1
    found, of = np.array([np.frombuffer(r["vector"], "<f8") for r in near]), np.array([r["query"] for r in near])
    rank = np.full(len(near), hashing.cells)
    for table in range(tables):
        cell = hashing.nearness(found, table, True).argmax(axis=1)
        theirs = hashing.nearness(asked, table, False)[of]
        rank = np.minimum(rank, (theirs > theirs[np.arange(len(of)), cell][:, None]).sum(axis=1) + 1)
    return int(np.sort(rank)[int(np.ceil(RECALL * len(rank))) - 1])


def _cells(batches: Iterator[pa.RecordBatch], hashing: Hashing, tables: int, probes: int, stored_side: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            vectors = _read(rows.column("vector"), hashing.size)
            for table in range(tables):
                near = hashing.nearness(vectors, table, stored_side)
                best = np.argpartition(-near, probes - 1, axis=1)[:, :probes].ravel() if probes < near.shape[1] else np.tile(np.arange(near.shape[1]), len(near))
                of = np.repeat(np.arange(len(near)), probes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(best * tables + table, pa.int64()), pa.array(best == near.argmax(axis=1)[of]),
                    *(rows.column(c).take(pa.array(of)) for c in ("id", "vector")),
                ], ["cell", "nearest", "id", "vector"])


def _rank_cell(stored_rows: pa.Table, queries: pa.Table, size: int, k: int) -> pa.Table:
    """The ``k`` nearest rows of a cell for each of its queries, without those below the query's ``least``."""
    out = [pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
    if stored_rows.num_rows and queries.num_rows:
        ids, asked = stored_rows.column("id").to_numpy(), queries.column("id").to_numpy()
        read = lambda t: _read(t.column("vector"), size)
        least = queries.column("least").to_numpy()
        for q, rows, score in _exact_top(read(queries), asked, ids, read(stored_rows), k):
            rows, score = rows[score >= least[q]], score[score >= least[q]]
            out.append(pa.table({"query_id": pa.array([asked[q]] * len(rows), pa.int64()), "id": pa.array(ids[rows]), "score": pa.array(score)}))
    return pa.concat_tables(out)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Callable[[Column], Column],
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tables: int = TABLES,
) -> DataFrame:
    """The ``k`` rows nearest to each query row by inner product, the query's own row left out.

    ``is_query`` turns the id column into a condition.  Every row is indexed.
    How many cells a query probes is set from a sample of at most
    ``SAMPLE_QUERIES`` queries compared with all rows, so that they find the
    share ``RECALL`` of their true neighbours.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``, the
    exact inner product in double precision; ties go to the smaller id.  Rows
    take no part if their id is null or their vector is null, zero, of another
    length than most vectors, or holds a null or non-finite component.

    Rows that share a query's id count as that query's own row.

    Of equal vectors only the ``k + 1`` with the smallest ids can be in any
    result, so the rest is not indexed; a cell that is still very full is split
    over several tasks, each of which every query of the cell visits.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    doubles = F.col(vector_column).cast(T.ArrayType(T.DoubleType()))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), doubles.alias("v")).filter(F.col("id").isNotNull() & usable)
    usual = rows.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("rows"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).alias("longest")
    ).orderBy(F.desc("rows"), "size").first()
    size, count, longest = (usual["size"], usual["rows"], usual["longest"]) if usual else (1, 0, 1.0)
    rows = stored(rows.filter(F.size("v") == size).mapInArrow(_as_bytes, "id long, vector binary"))
    queries = rows.filter(is_query(F.col("id")))

    hashing = Hashing.for_table(count, size, longest)
    probes = _probes_needed(hashing, rows, queries, k, tables)
    tables = 1 if probes == hashing.cells else tables
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = rows.withColumn("copy", copy).filter(F.col("copy") <= k + 1).select("id", "vector")

    kind = "cell long, nearest boolean, id long, vector binary"
    indexed = indexed.mapInArrow(lambda b: _cells(b, hashing, tables, 1, True), kind).select("cell", "id", "vector")
    blocks = indexed.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("blocks"))
    indexed = indexed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    indexed = indexed.select("cell", "block", "id", "vector").groupBy("cell", "block")
    asked = queries.mapInArrow(lambda b: _cells(b, hashing, tables, probes, False), kind)
    asked = asked.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def ranked(queries: DataFrame) -> DataFrame:
        queries = queries.select("cell", "block", "id", "vector", "least").groupBy("cell", "block")
        return indexed.cogroup(queries).applyInArrow(lambda a, b: _rank_cell(a, b, size, k), "query_id long, id long, score double")

    # The nearest cell of each table comes first; what it yields sets a limit
    # below which the other cells need not report anything.
    first = _best(ranked(asked.filter("nearest").withColumn("least", F.lit(float("-inf")))), k)
    limits = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("limit"))
    others = asked.filter("not nearest").join(limits, "id", "left").withColumn("least", F.coalesce("limit", F.lit(float("-inf"))))
    found = _best(first.drop("rank").union(ranked(others)), k)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    """Rank each query's finds; one met in several tables has the same score each time, and so one rank."""
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).dropDuplicates(["query_id", "rank"])


def _as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("v")
        ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        raw = lists.flatten().to_numpy(zero_copy_only=False).astype("<f8").tobytes()
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([raw[8 * a : 8 * b] for a, b in zip(ends, ends[1:])], pa.binary())], ["id", "vector"])
