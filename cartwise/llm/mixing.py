"""Mixing sources to target weights over the course of a training run.

Every source has a weight that changes linearly from the start of training to
its end.  The integral of that schedule is the source's share of all words; a
source too small for its share stops at a number of repeats and the rest of
the share goes to the others.  A document's words then lie at a known place in
its source's cumulative demand, and inverting the demand gives the moment of
training at which they are due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]++"

# Weight at the start and at the end of training, for sources taken in turn.
# The means are 5, 2 and 1: heavy sources fade while light ones grow.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MAX_REPEATS = 3
SLICE_ROWS = 50_000


def source_targets(sources: DataFrame, schedules=SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix takes from each source.

    ``sources`` has one row per ``source`` (null allowed) with its
    ``source_size``.  Sources in code point order, null last, take the
    schedules in turn.  All targets together make up all words, in proportion
    to the schedules' integrals, but none exceeds ``max_repeats`` times its
    source; what is cut off goes to the others by weight.

    A source is capped exactly when the level of the others, words per unit of
    weight, rises above its own limit, so running sums over the sources in
    order of that limit give the final level without iterating.
    """
    number = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(schedules)))
    schedule = F.array(*(F.array(F.lit(float(a)), F.lit(float(b))) for a, b in schedules))[number]
    cap = F.col("source_size") * max_repeats
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = lambda name: F.sum(name).over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    all_sources = Window.partitionBy()
    rest = lambda total, name: F.sum(total).over(all_sources) - F.coalesce(earlier(name), F.lit(0))
    return (
        sources.withColumn("schedule", schedule)
        .select("source", "source_size", F.col("schedule")[0].alias("from"), F.col("schedule")[1].alias("to"),
                cap.alias("cap"), ((F.col("schedule")[0] + F.col("schedule")[1]) / 2).alias("weight"))
        .withColumn("level", rest("source_size", "cap") / rest("weight", "weight"))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(all_sources)))
        .drop("cap", "weight", "level")
    )


def _due(part, start, end):
    """Moment, from 0 to 1, at which ``part`` of a linear schedule's integral is reached."""
    return (start + end) * part / (start + F.sqrt(start * start + (end * end - start * start) * part))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    schedules=SCHEDULES,
    max_repeats: int = MAX_REPEATS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Choose what the mix takes from each document and when training reaches it.

    Within a source, documents follow in an order given by a hash of their id;
    rows that share an id follow their size and text.
    The mix goes through that order as often as the target asks and cuts the
    last document at the target, so the words taken from a source add up to
    its target rounded to whole words.

    Returns one row per input row, sorted by first training position: the id
    column, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``positions``, the moment from 0 to 1
    at which each copy is due.  A null or empty text has size 0 and is never
    taken; a null source is a source of its own.

    Running sums are taken per slice of a source and joined to the totals of
    the slices before, so one very large source is spread over many tasks.
    """
    sized = stored(docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_column)).alias("place"),
        F.xxhash64(F.col(text_column)).alias("digest"),
    ))
    slices = sized.count() // slice_rows + 1
    sized = sized.withColumn("slice", F.pmod("place", F.lit(slices)))
    totals = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("slice")
    totals = totals.select("source", "slice", (F.sum("words").over(up_to) - F.col("words")).alias("before"))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), schedules, max_repeats)
    offsets = totals.alias("t").join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", *(f"s.{c}" for c in sources.columns if c != "source"))

    within = Window.partitionBy("source", "slice").orderBy("place", "id", "size", "digest").rowsBetween(Window.unboundedPreceding, 0)
    rows = sized.withColumn("within", F.sum("size").over(within) - F.col("size"))
    rows = rows.alias("r").join(offsets.alias("o"), F.col("r.source").eqNullSafe(F.col("o.source")) & (F.col("r.slice") == F.col("o.slice")))
    rows = rows.select("r.id", "r.source", "size", "source_size", "target", "from", "to", (F.col("before") + F.col("within")).alias("start"))

    starts = [F.col("start") + F.col("source_size") * k for k in range(max_repeats)]
    words = [F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - s)) for s in starts]
    positions = F.array(*(F.when(w > 0, _due(F.least(s / F.col("target"), F.lit(1.0)), F.col("from"), F.col("to"))) for s, w in zip(starts, words)))
    return rows.select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target",
        sum(words[1:], words[0]).alias("taken"), F.array_compact(positions).alias("positions"),
    ).orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), id_column)
