"""Corpus operators applied to whole tables: each takes the session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import chat, exact_duplicates, languages, main_text, mixing, near_duplicates, nearest, packing, personal_data, repeated_passages
from cartwise.llm.similar_vectors import similar_vector_groups
from cartwise.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the first one with the same text and the size of their group."""
    return exact_duplicates.exact_duplicate_groups(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document.

    A quarter of the documents, drawn by a checksum of their id, is held out
    from learning, so accuracy can be measured on it.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = languages.language_profiles(docs.filter(~held_out))
    found = languages.identify_languages(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page, with its length in characters."""
    found = main_text.extract_main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix at the target source weights takes, and when."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removal of passages that occur elsewhere, as counts and a digest."""
    cut = repeated_passages.cut_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, linked at an overlap of 85 per cent or more."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), percent=85)


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its participants."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def token_piece_lengths(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Token pieces of ``docs`` by length and checksum.

    The tokenizer is the word vocabulary in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), id_column)
    return pieces.select(
        id_column, "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_pieces(token_piece_lengths(_table(spark, folder, "documents")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by strict format, and all spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_judge(docs))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)),
        F.sha2(personal_data.span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    found = nearest.nearest_neighbours(_table(spark, folder, "embeddings"), lambda vec_id: vec_id % 20 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group of similar vectors of every embedding, linked within its label."""
    return similar_vector_groups(_table(spark, folder, "embeddings"))
