"""Queries that apply each operator, with its production settings, to a full table in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, crc32, lit, sha2, struct

from metropanel.llm.boilerplate import remove_boilerplate_lines
from metropanel.llm.chat import format_conversations
from metropanel.llm.columns import utf8_bytes
from metropanel.llm.contamination import with_contamination
from metropanel.llm.language import fit_language_profiles, with_language
from metropanel.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality_score,
)
from metropanel.llm.quality_rules import apply_quality_rules
from metropanel.llm.sharding import stored_size, with_shards
from metropanel.llm.simhash import find_near_duplicate_groups
from metropanel.llm.tokens import Vocabulary, read_vocabulary, with_round_trip
from metropanel.llm.urls import ALLOW, BLOCK, apply_url_rules
from metropanel.scratch import materialize
from metropanel.sources.tables import read_table

# Host, path and verdict of each URL rule.
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 16


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with 25% of the documents held out."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    profiles = fit_language_profiles(documents.where(~col("held_out")))
    return with_language(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and which of the ``URL_RULES`` matched."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules_array).toDF("host", "path", "verdict")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using a classifier fitted with 20% of the labels held out."""
    scored = with_quality_score(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the quality rules for its language and source."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return with_round_trip(
        read_table(spark, data_dir, "documents"), default_vocabulary(spark)
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each document. Duplicate documents count as one source."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    flagged = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "containment", "item_ids"
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations for training, dropping duplicates and prefixes of longer conversations."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to positions in 16 shards of roughly equal byte size."""
    documents = read_table(spark, data_dir, "documents")
    document_sizes = documents.select(
        "doc_id",
        stored_size().alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    sharded = with_shards(
        materialize(document_sizes), SHARDS, col("size"), ["doc_id", "text_crc32"]
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        *document_sizes.columns, strategy, "shard", "slot", grown_shard, "byte_offset"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``, excluding the 20% holdout."""
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(0, of=5))
    return fit_quality_model(
        read_table(spark, data_dir, "documents").where(~_in_fold(0, of=5)), labels
    )


def default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load ``RANK_FILE`` from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). A path without a URI scheme is local."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}.")
    base_uri = (
        tokenizer_dir
        if ":/" in tokenizer_dir
        else f"file:{os.path.abspath(tokenizer_dir)}"
    )
    return read_vocabulary(spark, f"{base_uri}/{RANK_FILE}")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in ``fold``, using the CRC32 of its id modulo ``of``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
