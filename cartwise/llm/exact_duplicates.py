"""Groups of documents with equal texts, found by distributed radix partitioning.

All texts start in one group.  Each level splits every open group by the next
digit, the following run of bytes, most significant first.  A group of one
document, or one whose texts have ended, is final; the rest go one level
deeper.  Bytes themselves are the grouping keys, so equality rests on no
digest.  Digits grow eightfold from level to level: short ones separate most
documents cheaply, long ones reach the end of any text within ten levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.stored import stored

FIRST_DIGIT = 64
GROWTH = 8
LEVELS = 10  # together longer than the longest string Spark can hold

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _width(level: int) -> int:
    return FIRST_DIGIT * GROWTH**level


def exact_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document, the first document with the same text.

    Texts are equal when identical after each run of white space (space, tab
    to carriage return) becomes one space; a null text counts as empty.  Of
    equal texts the row with the smallest id stays, a null id coming last;
    among rows that repeat that id, exactly one stays.

    Returns one row per input row: the id column, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (lowercase hex, of the normalised text).  Other
    columns are ignored.

    Every digit is written once to the shared folder, by level, so a level
    reads only its own bytes and only groups still open are compared.  Equal
    keys are combined before each shuffle, and joins against the groups leave a
    group of very many copies to adaptive skew handling.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_column).cast("string"), F.lit("")), WHITE_SPACE, " ")
    rows = docs.select(F.col(id_column).alias("id"), text.cast("binary").alias("bytes")).select(
        F.monotonically_increasing_id().alias("row"), "id", F.sha2("bytes", 256).alias("sha"), "bytes"
    )
    start = lambda level: 1 + sum(map(_width, range(level)))
    digits = F.array(*(F.substring("bytes", start(k), min(_width(k), 2**31 - 1)) for k in range(LEVELS)))
    digits = F.filter(digits, lambda digit, k: (k == 0) | (F.octet_length(digit) > 0))
    digits = stored(rows.select("row", "id", "sha", F.posexplode(digits).alias("level", "digit")), "level")

    open_ = digits.filter("level = 0").select("row", "id", "sha", F.lit(0).cast("long").alias("group"), "digit")
    final = []
    for level in range(LEVELS):
        if level:
            own = digits.filter(F.col("level") == level).select("row", "digit")
            open_ = open_.join(own, "row", "left").withColumn("digit", F.coalesce("digit", F.lit(b"")))
        first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first")
        groups = open_.groupBy("group", "digit").agg(first, F.count("*").alias("size"))
        split = stored(open_.join(groups, ["group", "digit"]).select(
            "row", "id", "sha", "first", "size",
            ((F.col("size") == 1) | (F.octet_length("digit") < _width(level))).alias("done"),
        ))
        final.append(split.filter("done"))
        open_ = split.filter("not done").select("row", "id", "sha", F.col("first.row").alias("group"))
        if open_.isEmpty():
            break
    return reduce(DataFrame.union, final).select(
        F.col("id").alias(id_column),
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
