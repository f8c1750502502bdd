"""Groups of similar vectors against all pairs; the vectors are random."""

import numpy as np
import pytest

from cartwise.llm.similar_vectors import similar_vector_groups, tables_for

SCHEMA = "vec_id long, embedding array<float>, label int, id string, digest int, bucket int"


def table(spark, vectors, labels, ids=None):
    """Vectors with further columns whose names clash with the operator's own."""
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], l, "x", None, 1) for i, v, l in zip(ids, vectors, labels)]
    return spark.createDataFrame(rows, SCHEMA)


def drawn(seed, size=24):
    """Single vectors, pairs around the limit, one large group with copies, and a chain of neighbours."""
    rng = np.random.default_rng(seed)
    single = rng.standard_normal((150, size))
    near = single[:80] + 0.25 * rng.standard_normal((80, size))
    hub = rng.standard_normal(size) + 0.15 * rng.standard_normal((120, size))
    angles = np.arange(30) * 0.3
    chain = np.zeros((30, size))
    chain[:, 0], chain[:, 1] = np.cos(angles), np.sin(angles)
    found = np.concatenate([single, near, hub, hub[:40], chain, chain[:3]]).astype(np.float32)
    return found[rng.permutation(len(found))]


def expected(vectors, labels, similar):
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= similar) & (labels[:, None] == labels)
    head = np.arange(len(x))
    for _ in x:
        new = np.where(linked, head, len(x)).min(axis=1)
        if (new == head).all():
            break
        head = new
    return {i: (int(linked[i].sum()) - 1, int(head[i]), bool(head[i] == i)) for i in range(len(x))}


@pytest.mark.parametrize("block_rows", [2048, 10])  # whole buckets, and buckets cut into blocks
def test_groups_equal_all_pairs(spark, block_rows):
    vectors = drawn(1)
    labels = np.random.default_rng(2).integers(0, 2, len(vectors))
    got = similar_vector_groups(table(spark, vectors, labels.tolist()), block_rows=block_rows).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == expected(vectors, labels, 0.93)


def test_tables_for_more_bits():
    agree = 1 - np.arccos(0.93) / np.pi
    assert all((1 - agree**bits) ** tables_for(bits, 0.93) <= 0.0001 for bits in range(8, 30))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 2], [1, 2], None, [], [0, 0], [1, None], [nan, 1], [inf, 1], [1, 2, 0], [2, 4], [1, 2], [1, 2], [3e38, 3e38], [1e-30, 1e-30]]
    labels = [1, 1, 1, 1, 1, 1, 1, 1, 1, 1, None, 1, 1, 1]
    ids = [*range(11), None, 12, 13]
    got = {r.vec_id: tuple(r)[1:] for r in similar_vector_groups(table(spark, vectors, labels, ids)).collect()}
    linked = {0: (2, 0, True), 1: (2, 0, False), 9: (2, 0, False), 12: (4, 0, False), 13: (4, 0, False)}
    cosine = 3 / 10**0.5
    assert cosine > 0.93  # [1, 2] and [1, 1]
    linked = {i: (4, 0, i == 0) for i in linked}
    assert got == {i: (0, i, True) for i in ids if i is not None} | linked | {None: (0, None, True)}
    assert similar_vector_groups(table(spark, [], [])).count() == 0
