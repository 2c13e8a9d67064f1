"""Named queries: each applies one operator to its whole table and derives a compact result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.alignment import align_tokens
from vitrine.llm.byte_bpe import round_trip
from vitrine.llm.language import identify_language, learn_profiles
from vitrine.llm.lattice import similar_vectors
from vitrine.llm.licenses import license_notices
from vitrine.llm.main_text import main_text
from vitrine.llm.minhash import near_duplicates
from vitrine.llm.mixing import mix_sources, word_count
from vitrine.llm.neighbours import nearest_neighbours
from vitrine.llm.passages import remove_repeated_passages
from vitrine.llm.repeats import remove_repeated_strings
from vitrine.llm.secret_scan import ACCESS_KEY, ASSIGNED, HEX_KEY, find_secrets
from vitrine.llm.tables import read_table, settle

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def rank_file(folder: str | None = None) -> str:
    """The byte-level BPE rank file in the tokenizer folder (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def piece_file(folder: str | None = None) -> str:
    """The sentencepiece model in the tokenizer folder (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds, a digest of their
    spans, and all spans as kind:start:end."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", find_secrets("text").alias("found"))

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    basic = F.filter("found", lambda s: s["kind"].isin(ASSIGNED, ACCESS_KEY, HEX_KEY))
    return found.select("doc_id", of(ASSIGNED).alias("n_assign"), of(ACCESS_KEY).alias("n_access"),
                        of(HEX_KEY).alias("n_hex"), F.sha2(listed(basic), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the places of the fixed phrases."""
    found = (read_table(spark, tables_dir, "documents")
             .select("doc_id", license_notices("text").alias("found"))
             .select("doc_id", F.col("found.words").cast("bigint").alias("n_words"), "found.notices"))
    phrases = F.filter("notices", lambda n: n["phrase"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    return found.select("doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
                        F.array_min(phrases["first_word"]).cast("bigint").alias("first_word"),
                        F.array_max(phrases["first_word"]).cast("bigint").alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"))


def is_held_out() -> Column:
    """Whether a document is kept out of learning: a quarter of all, by checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(~is_held_out()))
    return (docs.select("doc_id", is_held_out().alias("held_out"),
                        identify_language("text", profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digest of every document's byte-level BPE ids, and the digest of
    the bytes they decode to."""
    encoded = (read_table(spark, tables_dir, "documents")
               .select("doc_id", round_trip("text", rank_file()).alias("r")).select("doc_id", "r.*"))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    return (read_table(spark, tables_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter a mix of the sources by target weight."""
    sizes = settle(read_table(spark, tables_dir, "documents")
                   .select("doc_id", "source", word_count("text").alias("size")))
    return (mix_sources(sizes, size=F.col("size"))
            .select("row.doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken")))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document; one document of each is kept."""
    return (near_duplicates(read_table(spark, tables_dir, "documents"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by Euclidean distance."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, is_query=F.col("vec_id") % 100 == 0)


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every vector among those of its label; one of each is kept."""
    return (similar_vectors(read_table(spark, tables_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that a document of smaller id already has."""
    return (remove_repeated_passages(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, scored by the documents
    that hold the same pairs."""
    return align_tokens(read_table(spark, tables_dir, "documents"), rank_file(), piece_file())


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without any 200-byte string that is also found elsewhere."""
    return (remove_repeated_strings(read_table(spark, tables_dir, "documents"), keep_first=False)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
