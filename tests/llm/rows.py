"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, id string, size string, group int, row int"

# Made-up words; each test text is drawn from them.
WORDS = [a + b for a in "ba de fi go lu mi no pa re su ta vo".split() for b in "ken lor mar nis pot rud sal tev".split()]


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, texts, first: int = 0):
    """Documents with the given texts; the columns after ``source`` only try out clashing names."""
    rows = [(first + i, text, None, None, "x", None, i, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd(spark):
    """Null in every column, empty and blank texts, ties, repeated rows, and one very long text."""
    copy = " ".join(words(1, 60))
    rows = [
        (1, copy, "en", "a", None, None, None, None), (2, copy.replace(" ", "\n\t "), "en", "a", None, None, None, None),
        (2, copy.replace(" ", "\n\t "), "en", "a", None, None, None, None), (3, None, None, None, "x", "y", 1, 2),
        (4, "", "en", "a", "x", "y", 1, 2), (5, " \n ", None, "b", "x", "y", 1, 2), (None, "lone words here", "en", "b", "x", "y", 1, 2),
        (None, copy, None, None, None, None, None, None), (6, " ".join(words(2, 40_000)), "en", "b", "x", "y", 1, 2), (7, "12 34!", "en", "b", "x", "y", 1, 2),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
