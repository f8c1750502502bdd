"""Mixing, packing, neighbour search and the whole pipeline."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartwise.llm.mixing import mix_sources
from cartwise.llm.nearest import nearest_neighbours
from cartwise.llm.packing import _best_fit, pack, pack_pieces, token_pieces
from cartwise.llm.queries import TOKENIZER, token_piece_lengths
from tests.llm import rows


def targets(sizes, weights, most=3):
    """Share all words by weight, cap, and reshare the excess until nothing is above its cap."""
    got, free, rest = {}, set(sizes), float(sum(sizes.values()))
    while True:
        level = rest / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > most * sizes[s]}
        if not over:
            return got | {s: weights[s] * level for s in free}
        got |= {s: most * sizes[s] for s in over}
        rest -= sum(most * sizes[s] for s in over)
        free -= over


def test_sources_reach_their_targets(spark):
    lengths = {"a": [3, 4, 1], "b": [50] * 40, "c": [7] * 30, "d": [2, 2], "é": [100] * 9, None: [5, 0]}
    docs = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate((s, n) for s, sizes in lengths.items() for n in sizes)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string")
    sizes = {s: sum(n) for s, n in lengths.items()}
    want = targets(sizes, dict(zip(lengths, (5, 2, 1, 5, 2, 1))))
    got = mix_sources(docs, slice_rows=10).collect()
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size and len(r.positions) == -(-r.taken // r.size) if r.size else not r.positions
        assert all(0 <= p <= 1 for p in r.positions) and r.positions == sorted(r.positions)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    starts = [r.positions[0] for r in got if r.positions]
    assert starts == sorted(starts)
    assert got == mix_sources(docs.repartition(5), slice_rows=10).collect()


def test_mix_of_odd_rows(spark):
    assert mix_sources(rows.odd(spark)).count() == 10
    assert mix_sources(rows.empty(spark)).count() == 0


def test_pieces_rebuild_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    texts = [" ".join(rows.words(i, 30 * i)) for i in range(12)] + [None, "", "A\x1cb, C.. d\x85e J̌ x.,", "<|endoftext|> <|ENDOFTEXT|>", "ΣΑΣ, don't I'LL", "İ. İ, Iİx."]
    got = defaultdict(bytes)
    for r in sorted(token_pieces(rows.table(spark, texts), path, length=50).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert len(got[r.doc_id]) == 4 * r.start and 0 < len(r.ids) <= 200
        got[r.doc_id] += r.ids
    for i, found in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert np.frombuffer(got[i], "<u4").tolist() == found.ids + [1]


def test_sequences_have_no_gaps(spark):
    pieces = spark.createDataFrame([(i, 0, 1 + i * 37 % 100) for i in range(900)], "doc_id long, piece int, length long")
    sequences = defaultdict(list)
    for r in pack_pieces(pieces, size=100, group_pieces=300).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 100
    assert sum(map(len, sequences.values())) == 900


def test_few_sequences_hold_all_pieces():
    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(1, 40))]
        bins = pack(lengths, 100)
        assert sorted(p for own in bins for p in own) == list(range(len(lengths)))
        assert all(0 < sum(lengths[p] for p in own) <= 100 for own in bins)
        assert len(bins) <= -(-sum(lengths) // 100) + 1


def test_exchanges_empty_a_sequence_that_best_fit_needs():
    lengths = [57, 52, 33, 20, 15, 15]
    assert len(_best_fit(lengths, 100)) == 3
    assert len(pack(lengths, 100)) == 2


def test_packing_odd_rows(spark):
    assert pack_pieces(token_piece_lengths(rows.odd(spark))).select("doc_id").count() >= 10
    assert pack_pieces(token_piece_lengths(rows.empty(spark))).count() == 0


def brute(vectors, k):
    ids = sorted(vectors)
    every = np.array([vectors[i] for i in ids])
    return {q: [ids[j] for j in np.lexsort((ids, -(every * vectors[q]).sum(axis=1))) if ids[j] != q][:k] for q in ids if q % 20 == 0}


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(3000, 20)) * rng.uniform(0.5, 2, (3000, 1)))}
    vectors |= {i: vectors[20] for i in range(3000, 3300)}  # one vector that many rows share
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(table, lambda i: i % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
        assert r["rank"] == len(got[r.query_id]) and r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    want = brute(vectors, 20)
    assert all(len(got[q]) == 20 for q in want)
    assert sum(len(set(got[q]) & set(near)) for q, near in want.items()) >= 0.9 * 20 * len(want)


def test_few_and_odd_vectors(spark):
    table = spark.createDataFrame(
        [(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, [0.5, 0.5], 1), (20, None, 1), (40, [0.0, 0.0], 1), (60, [1.0, None], 1),
         (80, [float("nan"), 1.0], 1), (100, [float("inf"), 1.0], 1), (120, [1.0], 1), (None, [1.0, 1.0], 1), (3, [-1.0, 0.0], 1)],
        "vec_id long, embedding array<float>, id int",
    )
    got = nearest_neighbours(table, lambda i: i % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 3, -1.0)]
    assert nearest_neighbours(table.limit(0), lambda i: i % 20 == 0).count() == 0


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = rows.words(1, 200)
    changed = lambda step: " ".join("new" if i % step == 20 else word for i, word in enumerate(words))
    docs = rows.table(spark, [" ".join(words), changed(50), changed(33)])  # 81 and 73 per cent of the first one's shingles
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_reruns_of_a_mix_agree_on_repeated_ids(spark):
    docs = spark.createDataFrame([(i % 5, " ".join(rows.words(i, 1 + i % 9)), "a" if i % 3 else "b") for i in range(60)], "doc_id long, text string, source string")
    mix = lambda df: sorted((r.doc_id, r.size, r.taken, r.positions) for r in mix_sources(df).collect())
    assert mix(docs) == mix(docs.orderBy(F.desc("text")).repartition(7))


def test_sequences_follow_the_curriculum(spark, monkeypatch):
    """Copies of a document are due at different times and end up in different sequences."""
    monkeypatch.setattr(corpus_pipeline, "RANGE_PIECES", 60)
    docs = rows.table(spark, [" ".join(rows.words(i, 300)) for i in range(400)]).withColumn("source", F.when(F.col("doc_id") < 80, "a").otherwise("b"))
    mixed = corpus_pipeline.stored(corpus_pipeline.mix_to_weights(spark, docs, ""))
    due = {(r.doc_id, p) for r in mix_sources(docs).collect() for p in r.positions[: round(r.taken / r.size)]}
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert len(packed) == len(due) and len({doc for doc, _ in due}) < len(due)
    assert len({(r.doc_id, r.sequence_id) for r in packed}) == len(packed)
    places = defaultdict(list)
    for doc, position in sorted(due):
        places[doc].append(position)
    rank = defaultdict(list)
    for r in sorted(packed, key=lambda r: r.sequence_id):
        rank[r.doc_id].append(r.sequence_id >> 32)
    at = [(position, group) for doc in places for position, group in zip(places[doc], rank[doc])]
    assert np.corrcoef(np.argsort(np.argsort([p for p, _ in at])), [g for _, g in at])[0, 1] > 0.98


def test_pipeline_stages(spark):
    docs = rows.odd(spark).unionByName(rows.table(spark, [" ".join(rows.words(i, 40 + i)) for i in range(30)], first=100).withColumn("lang", F.lit("en")))
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.schema.names == docs.schema.names, name
        docs = corpus_pipeline.stored(after)
        sizes.append(docs.count())
    assert sizes[:3] == [36, 33, 33]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.count() >= docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows.empty(spark), "").count() == 0
