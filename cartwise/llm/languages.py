"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent runs of one to three letters,
most frequent first.  A document gets a profile of its own, and the distance
to a language is how far its n-grams lie out of place in the language's list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"
LEAST_SCORE = 0.1


class _Letters:
    """For every code point: itself if it is a letter, else 0."""

    table: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.table is None:
            cls.table = np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.int64, 0x110000)
        return cls.table


def _ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's n-grams and how often each occurs, most frequent first, then by code.

    Case is ignored, and anything between letters counts as one gap.
    """
    code = _Letters.get()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    code = np.concatenate([[0], code, [0]])
    code = code[np.concatenate([[True], (code[1:] > 0) | (code[:-1] > 0)])]
    if len(code) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    two = (code[:-1] << 21) | code[1:]
    codes, count = np.unique(np.concatenate([code[code > 0], two, (two[:-1] << 21) | code[2:]]), return_counts=True)
    order = np.argsort(-count, kind="stable")
    return codes[order], count[order]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            codes, count = _ngrams(text)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(count)], ["lang", "code", "n"])


def language_profiles(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    sample: int = SAMPLE_PER_LANGUAGE,
    profile: int = PROFILE,
) -> dict[str, list[int]]:
    """Learn a profile for every language that labels at least one row with letters.

    Learns from about ``sample`` rows per language, or all if there are fewer,
    chosen by a hash of the id.  Rows with a null label are ignored.  Only the profiles come to the
    driver: ``profile`` numbers for each language.
    """
    rows = labelled.select(
        F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"), F.xxhash64(id_column).alias("draw")
    ).filter("lang is not null")
    # One row per language, like the result; texts stay where they are read.
    shares = F.broadcast(rows.groupBy("lang").agg((F.lit(sample) / F.count("*")).alias("share")))
    chosen = rows.join(shares, "lang").filter(F.col("draw") / 2.0**64 + 0.5 <= F.col("share")).select("lang", "text")
    counts = chosen.mapInArrow(_count, "lang string, code long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).withColumn("rank", rank).filter(F.col("rank") <= profile)
    found = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "code"))).alias("codes"))
    return {row["lang"]: [code for _, code in row["codes"]] for row in found.orderBy("lang").collect()}


def _identify(batches: Iterator[pa.RecordBatch], profiles: dict[str, list[int]], size: int) -> Iterator[pa.RecordBatch]:
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.array, profiles.values())]).astype(np.int64))
    # Rank of every known n-gram in every language; the last column is for unknown ones.
    ranks = np.full((len(profiles), len(known) + 1), -1, np.int64)
    for i, codes in enumerate(profiles.values()):
        ranks[i, np.searchsorted(known, codes)] = np.arange(len(codes))
    names = list(profiles)
    for batch in batches:
        found, scores = [], []
        for text in batch.column("text").to_pylist():
            codes = _ngrams(text)[0][:size]
            if not len(codes) or not names:
                found.append(UNDETERMINED)
                scores.append(0.0)
                continue
            at = np.searchsorted(known, codes)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != codes)] = len(known)
            theirs = ranks[:, at]
            distance = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(codes)))).mean(axis=1) / size
            best = int(distance.argmin())
            found.append(names[best])
            scores.append(min(max(1 - float(distance[best]), 0.0), 1.0))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])


def keep_identified(docs: DataFrame, profiles: dict[str, list[int]], text_column: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """Only the rows whose text is in a language that a profile describes; all columns are kept.

    Rows go if their text is null, has no letters, or scores below ``least``
    for every language.  Without any profile there is nothing to judge by, and
    only texts without letters go.
    """
    column = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(0), batch.column(column)], ["id", "text"])
            for found in _identify(iter([texts]), profiles, PROFILE):
                if profiles:
                    good = pc.greater_equal(found.column("score"), max(least, 1e-9))
                else:
                    good = pa.array([len(_ngrams(text)[0]) > 0 for text in texts.column("text").to_pylist()], pa.bool_())
                yield batch.filter(good)

    return docs.mapInArrow(keep, docs.schema)


def identify_languages(
    docs: DataFrame, profiles: dict[str, list[int]], id_column: str = "doc_id", text_column: str = "text", profile: int = PROFILE
) -> DataFrame:
    """Language of every whole text: the id column, ``lang_pred`` and ``score``, one row per input row.

    ``score`` is 1 for n-grams in exactly the language's order and 0 for none in
    common.  Of equally near languages the first by name is taken.  A text that
    is null or has no letters is ``und`` with score 0, as is every text when no
    profile could be learned.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _identify(batches, profiles, profile), f"id {kind}, lang_pred string, score double"
    ).withColumnRenamed("id", id_column)
