"""Training dialogues from the point of view of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 512
START, END = "<|im_start|>", "<|im_end|>\n"


def _head(speaker: Column, own: Column) -> Column:
    """Header of a turn: the system keeps its role, others than ``own`` are named users."""
    return (
        F.when(speaker == "system", F.lit(f"{START}system\n"))
        .when(speaker == own, F.lit(f"{START}assistant\n"))
        .otherwise(F.concat(F.lit(f"{START}user name="), speaker, F.lit("\n")))
    )


def _escaped(text: Column) -> Column:
    """Text in which no marker can end a turn or begin one."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def _in_parts(rows: DataFrame, part_turns: int) -> DataFrame:
    """Turns with their part and place: numbered turns by number, the others dealt by hash."""
    numbered = rows.filter("turn is not null").select(
        "conversation", F.floor(F.col("turn") / part_turns).alias("part"), "turn", "speaker", "text", F.lit(1).cast("long").alias("copy")
    )
    loose = rows.filter("turn is null").groupBy("conversation", "turn", "speaker", "text").agg(F.count("*").alias("copies"))
    parts = loose.groupBy("conversation").agg(F.ceil(F.sum("copies") / F.lit(part_turns)).alias("parts"))
    loose = loose.join(parts, "conversation").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    part = -1 - F.pmod(F.xxhash64("speaker", "text", "copy"), F.col("parts"))
    return numbered.union(loose.select("conversation", part.alias("part"), "turn", "speaker", "text", "copy"))


def rotate_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render each dialogue once for every participant, with that speaker as the assistant.

    Everyone who speaks in a dialogue is a participant, except ``system``.  In a
    participant's version their turns carry the role ``assistant`` and all
    others appear as users under their own names.  Only the assistant's words
    are trained on, with the marker that ends the turn.

    Turns follow their number, then speaker and text; exactly repeated turns
    with a number count once, those without one as often as they occur.  A turn
    without a speaker is spoken by ``unknown``, and one without text is empty.
    Turn markers within texts and names lose their bars.  Rows without a
    conversation are left out, and a dialogue of system turns alone has no
    version.

    Returns one row per conversation, ``speaker`` and ``part``: ``n_turns``,
    ``text`` and ``trained``, the start and end of each stretch to train on in
    characters (end exclusive).  A part covers at most ``part_turns`` turn
    numbers, so no row grows with the length of a dialogue; parts below 0 hold
    about as many turns without a number.  Every part opens with the dialogue's
    first system turn.
    """
    name = F.trim(F.regexp_replace(_escaped(F.col(speaker_column).cast("string")), r"\s+", " "))
    rows = turns.select(
        F.col(conversation_column).alias("conversation"), F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.nullif(name, F.lit("")), F.lit("unknown")).alias("speaker"),
        _escaped(F.coalesce(F.col(text_column).cast("string"), F.lit(""))).alias("text"),
    ).filter("conversation is not null")
    people = rows.filter("speaker <> 'system'").select("conversation", F.col("speaker").alias("own")).distinct()

    placed = _in_parts(rows, part_turns)
    turn = F.struct("turn", "speaker", "text", "copy")
    first = F.struct(F.col("turn").isNull().alias("loose"), turn.alias("turn"), "part")
    opening = placed.filter("speaker = 'system'").groupBy("conversation").agg(F.min(first).alias("opening"))
    parts = placed.groupBy("conversation", "part").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    parts = parts.join(opening, "conversation", "left").select(
        "conversation", "part", F.size("turns").alias("n_turns"),
        F.when(
            F.col("opening.part") != F.col("part"), F.concat(F.array("opening.turn"), "turns")
        ).otherwise(F.col("turns")).alias("turns"),
    )
    return parts.join(people, "conversation").withColumn(
        # Each turn as its header and what its speaker says, marker included.
        "said", F.transform("turns", lambda t: F.struct(
            _head(t["speaker"], F.col("own")).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"), (t["speaker"] == F.col("own")).alias("mine"),
        ))
    ).select(
        F.col("conversation").alias(conversation_column),
        F.col("own").alias("speaker"),
        "part",
        "n_turns",
        F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate(
            "said",
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
            lambda done, t: F.struct(
                (done["at"] + F.length(t["head"]) + F.length(t["body"])).alias("at"),
                F.when(t["mine"], F.concat(done["spans"], F.array(F.struct(
                    (done["at"] + F.length(t["head"])).alias("start"),
                    (done["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end"),
                )))).otherwise(done["spans"]).alias("spans"),
            ),
            lambda done: done["spans"],
        ).alias("trained"),
    )
