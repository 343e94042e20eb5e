"""Convert raw documents to token ids in five stages, each consuming the full output of the previous one.

Each stage takes the session, the current documents and the data directory, which also contains ``labels`` and
``benchmark``. Every stage except the last returns exactly ``COLUMNS``. All stages handle nulls, duplicate rows and
empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from metropanel.llm.boilerplate import remove_boilerplate_lines
from metropanel.llm.contamination import (
    get_protected_lines,
    add_item_remnants,
    with_contamination,
)
from metropanel.llm.quality_classifier import with_quality_score
from metropanel.llm.queries import default_vocabulary, quality_model
from metropanel.llm.simhash import drop_near_duplicates
from metropanel.llm.tokens import with_round_trip
from metropanel.scratch import materialize
from metropanel.session import build_session
from metropanel.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    scored_df = with_quality_score(docs.select(*COLUMNS), quality_model(spark, sf_dir))
    return scored_df.where(col("predicted") == 1).select(*COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified text. Documents with no removed lines, including null and empty ones, are
    unchanged. Lines that decontamination needs to detect a benchmark item are preserved.
    """
    protected_lines = get_protected_lines(read_table(spark, sf_dir, "benchmark"))
    cleaned_df = remove_boilerplate_lines(docs.select(*COLUMNS), spared=protected_lines)
    is_modified = col("n_removed_lines") > 0
    updated_df = cleaned_df.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    )
    return updated_df.where(~is_modified | col("text").rlike(r"\S")).select(*COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per group. Texts without words form one group."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or its remnant after line dedup. Texts without words are kept."""
    flagged_df = with_contamination(
        docs.select(*COLUMNS), add_item_remnants(read_table(spark, sf_dir, "benchmark"))
    )
    return flagged_df.where(~col("contaminated")).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether they decode to the original. Null is encoded as empty."""
    encoded_df = with_round_trip(docs.select(*COLUMNS), default_vocabulary(spark))
    is_lossless = col("decoded_text") == coalesce("text", lit(""))
    return encoded_df.withColumn("round_trip", is_lossless).drop("text", "decoded_text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
