"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.exact_duplicates import exact_duplicate_groups
from cartwise.llm.languages import keep_identified, language_profiles
from cartwise.llm.mixing import mix_sources
from cartwise.llm.near_duplicates import near_duplicate_groups
from cartwise.llm.packing import pack_pieces
from cartwise.llm.queries import token_piece_lengths
from cartwise.llm.stored import stored
from cartwise.sources.tables import table_path

# Names for columns that exist only within a stage, unlike any in the documents.
ROW, COPIES, DUE = "row_of_stage", "copies_in_stage", "due_in_stage"
# Pieces packed together: few, so that sequences keep to the training order.
RANGE_PIECES = 2_000


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no known language; the labelled ones teach the languages."""
    return keep_identified(docs, language_profiles(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with equal text, the one with the smallest id.

    Rows are told apart by their place in the table, so of rows that repeat an
    id one stays too, and rows without an id take part.
    """
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW)
    copies = exact_duplicate_groups(rows.select(order.alias("id"), "text"), "id").filter("not kept")
    return rows.join(copies.select(F.col(f"id.{ROW}").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose word shingles overlap by 80 per cent or more."""
    others = near_duplicate_groups(docs).filter("not kept")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target weight, in training order.

    The mix counts words; here a document comes as often as the words taken
    from it make up whole copies, to the nearest.  Documents without words are
    never taken.  Each copy stands where training reaches it, so the rows and the
    files that they are written to are in that order.
    """
    whole = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = mix_sources(docs).filter("taken > 0").groupBy(F.col("doc_id").alias(ROW)).agg(
        F.max_by(F.slice("positions", F.lit(1), whole), whole).alias(COPIES)
    )
    chosen = docs.join(copies, docs["doc_id"].eqNullSafe(copies[ROW]))
    return chosen.withColumn(DUE, F.explode(COPIES)).orderBy(DUE, "doc_id").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 4,096 tokens that follow their order.

    Only documents close to each other share a sequence, so sequences keep to the
    curriculum, and copies that are due at different times stay apart.
    """
    due = F.monotonically_increasing_id().cast("string")
    if docs.inputFiles():  # tasks don't read files in order
        due = F.concat("_metadata.file_name", F.lpad(F.col("_metadata.row_index").cast("string"), 12, "0"))
    pieces = token_piece_lengths(docs.select(F.struct("doc_id", due.alias("due")).alias(ROW), "text"), ROW)
    pieces = pieces.select(F.col(f"{ROW}.doc_id").alias("doc_id"), F.col(f"{ROW}.due").alias(DUE), *pieces.columns[1:])
    return pack_pieces(pieces, group_pieces=RANGE_PIECES, order_column=DUE).drop(DUE)


STAGES = [
    ("language", identify_language),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage reads what the one before has written."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
