"""From raw documents to training tokens, in five stages.

Every stage takes (spark, docs, sf_dir) and returns what it keeps; ``run`` writes that as
Parquet under the session's checkpoint folder and hands the reread table to the next
stage, so a lost executor never reaches back past one stage. All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.byte_bpe import round_trip
from vitrine.llm.language import UNKNOWN, identify_language, learn_profiles
from vitrine.llm.minhash import near_duplicates
from vitrine.llm.mixing import mix_sources
from vitrine.llm.queries import rank_file
from vitrine.llm.secret_scan import without_secrets
from vitrine.llm.tables import read_table, settle, temporary_tables, use_small_batches


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no recognisable language (null, or no letters).

    The profiles come from the documents' own labels; without any label there is nothing
    to go by and every document stays.
    """
    use_small_batches(spark)
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    # Few texts are rejected. Only texts go to Python, not whole rows.
    rejected = settle(docs.select(F.xxhash64("text").alias("key"), identify_language("text", profiles).alias("found"))
                      .where(F.col("found.lang") == UNKNOWN).select("key").distinct())
    return docs.join(rejected, F.xxhash64("text") == rejected["key"], "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest id; one
    without an id only if none of them has any.

    A document is an id with a text: unlike texts under one id all stay, and of rows equal in
    both one does. Rows without an id and without words are no copies of each other.
    """
    use_small_batches(spark)
    row_key = F.xxhash64("doc_id", F.lit("|"), "text")
    keyed = docs.select("doc_id", "text", row_key.alias("row_key"))
    rows = keyed.groupBy("row_key", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    found = settle(near_duplicates(keyed, doc_id="row_key").distinct().withColumnRenamed("doc_id", "row_key"))
    no_id = F.col("doc_id").isNull()
    firsts = settle(found.join(rows, "row_key").groupBy("component_id")
                    .agg(F.min(F.struct(no_id.alias("no_id"), "doc_id", "row_key",
                                        ((F.col("n") > 1) & ~(no_id & (F.col("n_shingles") == 0))).alias("repeated")))
                         .alias("first")).select("first.row_key", "first.repeated"))
    whole = docs.select(F.struct("*").alias("row"), row_key.alias("row_key"))  # columns may have any name
    once = whole.join(firsts.where("not repeated"), "row_key", "left_semi")
    repeated = whole.join(firsts.where("repeated"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.unionByName(repeated).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential in the texts by the name of its kind; no document is lost."""
    use_small_batches(spark)
    masked = docs.withColumn("text", without_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("row.*")


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text."""
    use_small_batches(spark)
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", "lang", "source", text.alias("text"), round_trip(text, rank_file()).alias("r"))
    return encoded.select("doc_id", "lang", "source", F.col("r.ids").alias("token_ids"),
                          F.size("r.ids").cast("bigint").alias("n_tokens"),
                          (F.col("r.decoded") == F.col("text").cast("binary")).alias("is_lossless"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_to_target_weights),
    ("tokens", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table of ``sf_dir``.

    Once a stage's result is written, its intermediate tables and its input, if an earlier
    stage made it, are deleted.
    """
    docs, written = read_table(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        with temporary_tables(spark) as made:
            docs = settle(stage(spark, docs, sf_dir))
            result = made.pop()
            made += written
        written = [result]
    return docs
