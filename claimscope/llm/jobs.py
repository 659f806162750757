"""The operators applied to whole tables: one job each, taking (spark, data_dir) and returning a row per document, page, query or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.bpe import bpe_round_trip
from claimscope.llm.contamination import find_test_passages, hit_words
from claimscope.llm.fertility import Band, base_failed, in_band, text_measures
from claimscope.llm.neighbours import nearest_neighbours
from claimscope.llm.packing import pack_documents
from claimscope.llm.passages import remove_repeats
from claimscope.llm.secret_scan import secret_spans
from claimscope.llm.sharding import assign_shards
from claimscope.llm.simhash import near_duplicate_components
from claimscope.llm.toxicity import fit_toxicity, toxicity
from claimscope.llm.url_filter import UrlRule, judge_urls

#: Per language: characters per token from and to, byte share up to, bits of entropy from.
PROSE_BANDS = {
    "en": Band(1.92, 8.0, 0.05, 5.55), "de": Band(1.95, 8.0, 0.05, 5.5),
    "fr": Band(1.79, 8.0, 0.05, 5.55), "es": Band(1.76, 8.0, 0.05, 5.45),
}
#: Languages that the vocabulary hardly knows are spelled out in part.
OTHER_BAND = Band(0.3, 8.0, 0.9, 4.0)

SITE_RULES = (
    UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow"),
)
SHARDS = 16
HELD_OUT_FOLDS = 5


def tokenizer(name: str) -> str:
    """A file of the folder of published vocabularies that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the base rules and the tokenizer bands of their language keep, with all measures."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", text_measures(spark, F.col("text"), tokenizer("piece_bpe_32k.model")).alias("m"))
    failed = base_failed(F.col("m"))
    return docs.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", failed.alias("base_failed"),
                       (~failed & in_band(F.col("m"), F.col("lang"), PROSE_BANDS, OTHER_BAND)).alias("kept"),
                       "m.chars_per_token", "m.byte_share", "m.token_entropy")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for each document, and its shard if one more were added."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from labels outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    model = fit_toxicity(docs.where(~held_out(F.col("doc_id"))), labels=labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text decoded from them."""
    encoded = table(spark, data_dir, "documents").select("doc_id", bpe_round_trip(spark, F.col("text"), tokenizer("word_bpe_49k.json")).alias("e"))
    return encoded.select("doc_id", F.size("e.ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("e.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("e.decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the site rules or else by the patterns of unwanted sites."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "pattern")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per kind in each document, with the places of all."""
    found = table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies among training sequences of 2048 tokens."""
    packed = pack_documents(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    found = near_duplicate_components(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the long strings that the corpus repeats."""
    cut = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    length = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", length.alias("n_bytes"), (length - F.octet_length("kept_bytes")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items word for word, how many words, and the longest match."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_test_passages(docs, table(spark, data_dir, "benchmark")).select("doc_id", "found", hit_words(F.col("found")).alias("n_hit"))
    items = F.array_join(F.array_sort("found.items"), ",")
    return found.select("doc_id", "found.n_words", "n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.col("found.longest.words").alias("longest_match"), F.col("found.longest.start").alias("longest_start"))
