"""Turns a table of documents into packed training sequences.

Each stage takes all that the one before kept and is written as Parquet before the next one starts:
documents that fail the quality rules go, one of each group of near-duplicates stays, long repeated strings are
cut, secrets are masked, and what is left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.fertility import base_failed, in_band, text_measures
from claimscope.llm.jobs import OTHER_BAND, PROSE_BANDS, table, tokenizer
from claimscope.llm.packing import pack_documents
from claimscope.llm.passages import remove_repeats, remaining_text
from claimscope.llm.secret_scan import mask_secrets
from claimscope.llm.simhash import keep_first_of_groups
from claimscope.llm.text import spare
from claimscope.sources.tables import materialize, new_run_dir


def keep_good_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and keep to the tokenizer bands of their language."""
    measures = spare(docs, "_measures")
    measured = docs.withColumn(measures, text_measures(spark, F.col("text"), tokenizer("piece_bpe_32k.model")))
    good = ~base_failed(F.col(measures)) & in_band(F.col(measures), F.col("lang"), PROSE_BANDS, OTHER_BAND)
    return measured.where(good).drop(measures)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return keep_first_of_groups(docs).select(docs.columns)


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Counts the characters of changed texts anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the strings of 200 bytes that the remaining documents repeat; emptied documents stay."""
    cut = remove_repeats(docs)
    return with_text(cut.withColumn("text", remaining_text(F.col("text"), F.col("kept_bytes"), F.col("removed"))), docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with passwords, keys and tokens masked."""
    return with_text(docs.withColumn("text", mask_secrets(F.col("text"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of tokenised documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_prose),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
