"""Personal data in texts, found by strict formats and by boosted trees.

Strict formats give the base spans: e-mail addresses, IP addresses, payment
cards and phone numbers in international form.  Generators with high recall
propose further spans that merely look alike, such as a phone number without
its plus sign.  Gradient-boosted trees judge a proposal by its format and by
what stands before it, and a threshold calibrated on held-out proposals picks
those that are added.

The trees are fitted once, on the proposals of all documents, and turned into
one SQL expression, so documents are searched, judged and reported row by row
inside Spark, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")

# A search for these finds the leftmost matches that do not overlap.  Possessive
# repeats and the conditions on what stands before a match only spare the engine
# attempts that can't succeed, so time stays linear on very long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = (
    r"(?:(?<![^\s@<>])|\G)[^\s@<>]++@[^\s@<>]++",
    r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,3}+[0-9]){6,}+",
)
BYTE = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"

PRECISION = 0.98
TREES, DEPTH = 10, 4
BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it as often as ``body`` likes."""
    return F.transform(F.array(value), body)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _running(sizes: Column) -> Column:
    """Sum of all earlier entries for each entry, in blocks, so that long arrays stay cheap."""
    block = lambda own, b, n: F.slice(own, b * BLOCK + 1, n)
    return _let(sizes, lambda own: _let(
        F.aggregate(
            F.sequence(F.lit(0), F.floor(F.size(own) / BLOCK).cast("int")), F.array(F.lit(0)),
            lambda done, b: F.concat(done, F.array(F.element_at(done, -1) + _sum(block(own, b, F.lit(BLOCK))))),
        ),
        lambda before: F.transform(own, lambda _, i: _let(
            F.floor(i / BLOCK).cast("int"), lambda b: F.get(before, b) + _sum(block(own, b, i % BLOCK))
        )),
    ))


def _find(text: Column, pattern: str) -> Column:
    """All matches as structs of start, end, value and the 20 characters before; positions count characters.

    Splitting at the pattern gives what lies between the matches, and the
    lengths of both add up to the positions.
    """
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())
    place = lambda own: F.zip_with(own, _running(F.transform(own, lambda p: F.length(p["gap"]) + F.length(p["value"]))), lambda p, at: F.struct(
        (at + F.length(p["gap"])).alias("start"), (at + F.length(p["gap"]) + F.length(p["value"])).alias("end"),
        p["value"].alias("value"), F.right(p["gap"], F.lit(20)).alias("before"),
    ))
    return F.when(F.regexp_like(text, F.lit(pattern)), _let(pairs, place)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return _sum(F.transform(each, lambda d: F.when(d > 9, d - 9).otherwise(d))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(BYTE))
    if kind == "card":
        return _let(_digits(value), lambda d: F.length(d).between(14, 19) & _luhn(d))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _base_spans(text: Column) -> Column:
    """Spans of strict format as structs of start, kind's place in ``KINDS`` and end."""
    return F.concat(*(
        F.transform(
            F.filter(_find(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"])),
            lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("kind"), m["end"].alias("end")),
        )
        for i, kind in enumerate(KINDS)
    ))


def _features(proposal: Column) -> Column:
    """Format and context of a proposal as numbers; a plus sign and check digits are left out on purpose."""
    value, before = F.ltrim(proposal["value"], F.lit("+")), proposal["before"]
    count = lambda chars, of=value: F.length(of) - F.length(F.translate(of, chars, ""))
    numbers = [
        F.length(value), count("0123456789"), count("."), count("-"), count(" "), count("()"), count("@"),
        F.size(F.split(value, "[^0-9]+")), F.instr(value, " "), F.instr(value, "."), count("0123456789", before),
        before.rlike(r"\w$").cast("int"), before.rlike(r"[=:\"'/#]\s*$").cast("int"), before.rlike(r"\s$").cast("int"),
    ]
    return F.array(*(n.cast("double") for n in numbers))


def _kind(value: Column) -> Column:
    return (
        F.when(value.contains("@"), 0).when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1)
        .when(F.length(_digits(value)) >= 14, 2).otherwise(3)
    )


def _tree(lines: list[str], features: Column) -> Column:
    """Turn a printed regression tree into a nested CASE expression, consuming its lines."""
    line = lines.pop(0)
    if "Predict" in line:
        return F.lit(float(line.split(":")[1]))
    number, limit = re.search(r"feature (\d+) <= ([^)]+)\)", line).groups()
    below = _tree(lines, features)
    lines.pop(0)  # the matching Else
    return F.when(features[int(number)] <= float(limit), below).otherwise(_tree(lines, features))


class Judge:
    """Scores proposals from 0 to 1; with ``threshold`` above 1 it adds none."""

    def __init__(self, trees: list[tuple[float, str]], threshold: float):
        self.trees, self.threshold = trees, threshold

    def score(self, features: Column) -> Column:
        if not self.trees:
            return F.lit(0.0)
        margin = sum(F.lit(weight) * _tree(text.strip().split("\n")[1:], features) for weight, text in self.trees)
        return 1 / (1 + F.exp(-2 * margin))


def fit_judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", precision: float = PRECISION) -> Judge:
    """Fit the trees on the proposals of all documents.

    A proposal counts as personal data if it is a base span as well.  Half of
    the documents, chosen by a hash of their id, fit the trees; on the other half
    the threshold is set to the lowest score from which at least ``precision`` of
    the proposals are right.  Without both right and wrong proposals there is
    nothing to learn, and the judge adds no spans.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    halves = docs.select(F.pmod(F.xxhash64(id_column), F.lit(2)).alias("half"), text.alias("text"))
    found = halves.select("half", _base_spans(F.col("text")).alias("base"), F.concat(*(_find(F.col("text"), p) for p in PROPOSALS)).alias("proposals"))
    rows = stored(found.select("half", "base", F.explode("proposals").alias("p")).select(
        "half", _features(F.col("p")).alias("values"),
        F.exists("base", lambda b: (b["start"] == F.col("p.start")) & (b["end"] == F.col("p.end"))).cast("double").alias("label"),
    ))
    fitting, held = rows.filter("half = 0"), rows.filter("half = 1")
    if fitting.select("label").distinct().count() < 2:
        return Judge([], 2.0)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(fitting.select(array_to_vector("values").alias("features"), "label"))
    judge = Judge([(w, t.toDebugString) for w, t in zip(model.treeWeights, model.trees)], 2.0)
    score = F.floor(judge.score(F.col("values")) * 100) / 100
    right = total = 0
    for row in held.groupBy(score.alias("score")).agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect():
        right, total = right + row["right"], total + row["n"]
        if right >= precision * total:
            judge.threshold = row["score"]
    return judge


def _added_spans(text: Column, base: Column, judge: Judge) -> Column:
    """Proposals that the judge accepts and that touch no base span; of overlapping ones the first stays."""
    scored = F.filter(
        F.concat(*(_find(text, p) for p in PROPOSALS)),
        lambda p: ~F.exists(base, lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"]))
        & (_let(_features(p), judge.score) >= judge.threshold),
    )
    spans = F.array_sort(F.transform(scored, lambda p: F.struct(p["start"].alias("start"), _kind(p["value"]).alias("kind"), p["end"].alias("end"))))
    return _let(spans, lambda own: F.filter(own, lambda s, i: (i == 0) | (F.get(own, i - 1)["end"] <= s["start"])))


def find_personal_data(docs: DataFrame, judge: Judge, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All spans of personal data in every whole text, one row per input row.

    Returns the id column and two arrays of (start, kind, end), sorted: ``base``
    holds the spans of strict format and ``added`` those that the judge adds.
    ``kind`` is the place in ``KINDS``; positions count characters, end
    exclusive.  Spans of different kinds may overlap in ``base``.  A null or
    empty text has none.
    """
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = rows.select(id_column, "text", F.array_sort(_base_spans(F.col("text"))).alias("base"))
    added = _added_spans(F.col("text"), F.col("base"), judge) if judge.trees else F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return rows.select(id_column, "base", added.alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
