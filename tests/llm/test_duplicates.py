"""Exact duplicates, near-duplicates and repeated passages against brute force."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwise.llm import components
from cartwise.llm.components import connected_components
from cartwise.llm.exact_duplicates import exact_duplicate_groups
from cartwise.llm.near_duplicates import near_duplicate_groups
from cartwise.llm.repeated_passages import _probe, cut_repeated_passages
from cartwise.llm.stored import stored
from tests.llm import rows


def test_exact_groups_match_normalised_texts(spark):
    base = " ".join(rows.words(1, 3000))  # long enough to need several levels
    texts = ["b", base, base + "x", base.replace(" ", "  "), "b", base[:64], base[:64] + " ", base[:576], base[:576], None, "", "a b", "a\tb", "é", "é"]
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicate_groups(rows.table(spark, texts)).collect()}
    for i, text in enumerate(normal):
        same = [j for j, other in enumerate(normal) if other == text]
        assert got[i] == (same[0], len(same), i == same[0], hashlib.sha256(text.encode()).hexdigest())


def test_exact_groups_keep_one_of_repeated_rows(spark):
    got = exact_duplicate_groups(rows.odd(spark)).collect()
    assert len(got) == 10
    assert Counter((r.keep_id, r.kept) for r in got if r.group_size == 4) == {(1, True): 1, (1, False): 3}
    assert Counter(r.kept for r in got if r.keep_id == 3) == {True: 1, False: 1}  # null and empty text
    assert exact_duplicate_groups(rows.empty(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_chains_in_order_take_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df: written.append(0) or stored(df))
    chain = spark.range(1, 1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(chain).agg(F.count("*"), F.max("component")).first()
    assert tuple(got) == (1000, 1)
    assert len(written) <= 2 + 2 * 12  # two tables a round


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def similar_texts():
    """A hub and texts near it that are less like each other, copies, short texts and unrelated ones."""
    hub = rows.words(3, 200)
    texts = [" ".join(rows.words(100 + i, 80)) for i in range(10)]
    for i in range(30):
        changed = list(hub)
        for place in (7 * i % 200, (7 * i + 90) % 200)[: 1 + i % 2]:
            changed[place] = f"new{i}"
        texts.append(" ".join(changed))
    texts.append(" ".join("far" if i % 50 == 20 else word for i, word in enumerate(hub)))  # shares 81 per cent with the hub
    return texts + [" ".join(hub), " ".join(hub).upper(), " ".join(hub[:150]), "one two", "One  TWO", "one", "", None, "É b", "é b"]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups_are_exact(spark, percent):
    texts = similar_texts()
    sets = [shingles(t) for t in texts]
    head = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    head[i] = min(head[i], head[j])
    for limit in (4_000_000, 500):  # whole clusters, and clusters cut into blocks
        got = {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(rows.table(spark, texts), percent=percent, cluster_shingles=limit).collect()}
        assert got == {i: (len(s), head[i], head[i] == i) for i, s in enumerate(sets)}


def test_repeated_ids_lose_no_link(spark):
    a, b = rows.words(1, 60), rows.words(2, 60)
    texts = [(1, a), (2, a + ["x"]), (9, a + ["z"]), (9, b), (5, b + ["y"]), (6, rows.words(3, 60))]
    for order in (texts, texts[::-1]):
        docs = spark.createDataFrame([(i, " ".join(w)) for i, w in order], "doc_id long, text string")
        got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
        assert got == {(1, 1), (2, 1), (9, 1), (5, 1), (6, 6)}


def test_near_duplicates_of_odd_rows(spark):
    got = near_duplicate_groups(rows.odd(spark)).collect()
    assert len(got) == 10
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {
        (1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (5, 5, True), (6, 6, True), (7, 7, True), (None, None, True)
    }
    assert near_duplicate_groups(rows.empty(spark)).count() == 0


def cut(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return out


def test_repeated_passages_match_brute_force(spark):
    passage = rows.words(5, 50)
    texts = [" ".join(rows.words(200 + i, i) + passage[i % 9 : 34 + i % 17] + rows.words(300 + i, 40)) for i in range(40)]
    texts += [" ".join(passage[:34]), " ".join(passage[:35]), " ".join(["same"] * 80), "\n".join(passage), texts[3], None, "", "ü " * 36, " ".join(passage).upper()]
    # Small chunks and buckets spread even these few rows over many exchanges.
    got = {r.doc_id: tuple(r)[1:] for r in cut_repeated_passages(rows.table(spark, texts), chunk_bytes=2000, bucket_bytes=5000).collect()}
    assert [got[i] for i in range(len(texts))] == cut(texts, 35)
    # More buckets than a chunk has hashes, as in a very large corpus.
    got = {r.doc_id: tuple(r)[1:] for r in cut_repeated_passages(rows.table(spark, texts), chunk_bytes=9000, bucket_bytes=5).collect()}
    assert [got[i] for i in range(len(texts))] == cut(texts, 35)


def test_exchanged_rows_grow_with_the_text():
    """However many buckets a larger corpus has, a chunk sends no more rows than it has hashes."""
    docs = pa.table({"chunk": [0] * 20, "text": [" ".join(rows.words(i, 100)) for i in range(20)]})
    sent = {buckets: _probe(docs, 35, buckets).num_rows for buckets in (10, 10**3, 10**5, 10**7)}
    assert sent[10] == 10 and sent[10**7] <= 20 * (100 - 17) and sent[10**7] < 1.05 * sent[10**5]


def test_repeated_passages_of_odd_rows(spark):
    got = cut_repeated_passages(rows.odd(spark)).collect()
    assert len(got) == 10
    assert sorted((r.n_words, r.n_removed) for r in got) == [(0, 0)] * 3 + [(2, 0), (3, 0)] + [(60, 60)] * 4 + [(40_000, 0)]
    assert cut_repeated_passages(rows.empty(spark)).count() == 0
