"""Periodic runs against a search of every stretch and period; the texts are made up."""

import random

import numpy as np

from cartwise.llm.periodic_runs import collapse_periodic_runs, find_runs
from tests.llm import rows


def expected(words):
    """Every maximal stretch with at least four of its smallest periods and six words."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looped(rng):
    """Words in which stretches repeat, some with one word changed."""
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices("abcde", k=rng.randint(1, 7))
        words += unit * rng.randint(1, 7) + unit[: rng.randint(0, len(unit))] + rng.choices("abxyz", k=rng.randint(0, 3))
    if words and rng.random() < 0.3:
        words[rng.randrange(len(words))] = "q"
    return words


def test_runs_equal_brute_force():
    rng = random.Random(4)
    texts = [looped(rng) for _ in range(1500)] + [rng.choices("ab", k=80) for _ in range(300)]
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    codes = np.unique([w for t in texts for w in t], return_inverse=True)[1]
    got = find_runs(codes, first)
    assert sum(map(len, got)) > 1000
    for text, runs in zip(texts, got):
        assert runs == expected(text), text


def test_text_keeps_one_period(spark):
    prose, menu = rows.words(5, 300), rows.words(6, 40)
    text = " \n".join(prose[:150] + menu * 5 + menu[:7] + prose[150:])
    got = collapse_periodic_runs(rows.table(spark, [text, "no " * 10 + "yes"])).orderBy("doc_id").collect()
    assert [tuple(r) for r in got[0].runs] == [(150, 207, 40)]
    assert got[0].text == " ".join(prose[:150] + menu + prose[150:])
    assert [tuple(r) for r in got[1].runs] == [(0, 10, 1)] and got[1].text == "no yes"


def test_odd_texts(spark):
    got = collapse_periodic_runs(rows.odd(spark)).collect()
    assert len(got) == 10 and not any(r.runs for r in got)
    assert collapse_periodic_runs(rows.empty(spark)).count() == 0
    long = collapse_periodic_runs(rows.table(spark, ["word " * 1_000_000])).first()
    assert [tuple(r) for r in long.runs] == [(0, 1_000_000, 1)] and long.text == "word"
