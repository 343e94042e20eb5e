"""Remove boilerplate lines that appear on many different sites.

Raw line frequency is a weak signal, since a single site can repeat its own text any number of times. Boilerplate
is instead identified by the number of distinct sites containing a line. Each task builds a HyperLogLog sketch of
the sites per line hash, and the aggregation merges them, so even the most common line costs a kilobyte per task.
Exact counts are computed only for lines whose estimate is too close to the threshold. No Python runs on executors.

A document duplicated across many sites is not boilerplate. Lines that reach the threshold are therefore counted
again, with each duplicate attributed to the site of its original.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from metropanel.llm.columns import document_key, temp_column_name, join_document_results
from metropanel.operators.skew import join_lookup
from metropanel.scratch import materialize

# An estimate is trusted if it is more than this many standard errors, plus one site, away from the threshold.
SKETCH_MARGIN_STD_ERRORS = 6
# Long words are rare, so texts that share most of their longest words are near-duplicates.
SIGNATURE_WORDS = 32
NEAR_DUPLICATE_MIN_WORDS = 24


def remove_boilerplate_lines(
    documents: DataFrame,
    least_sites: int = 5,
    sketch_bits: int = 10,
    id_column: str = "doc_id",
    text: str = "text",
    site: str = "source",
    spared: DataFrame | None = None,
) -> DataFrame:
    """Return every row with the lines found on at least ``least_sites`` sites removed from its text.

    Adds ``n_lines`` (the original line count) and ``n_removed_lines``. Lines are split on line feeds and compared
    after trimming ASCII whitespace; retained lines are unchanged. Blank lines and those in the ``line`` column of
    the ``spared`` allowlist are never removed.

    Exact duplicates count only toward the site of the first copy. The same applies to near-duplicates of the first
    document containing a line: those sharing at least ``NEAR_DUPLICATE_MIN_WORDS`` of its ``SIGNATURE_WORDS`` longest
    words. "First" means the smallest ID with a non-null site, with null IDs sorted last. Duplicates therefore keep
    their own content and lose only the lines that reach the threshold because of other documents.

    Null text stays null and has zero lines. Documents with a null site do not add to site counts but are still
    cleaned. Duplicate rows are preserved, and all other columns pass through. Texts are shuffled at most once.
    """
    occurrences = materialize(_get_line_occurrences(documents, id_column, text, site))
    candidate_lines = materialize(
        find_boilerplate_lines(occurrences, least_sites, sketch_bits)
    )
    candidate_occurrences = materialize(
        join_lookup(occurrences.drop("site"), candidate_lines, ["line"], "left_semi")
    )
    attributed = materialize(
        _attribute_lines_to_sites(
            candidate_occurrences,
            _deduplicate_documents(documents, id_column, text, site),
        )
    )
    boilerplate_lines = find_boilerplate_lines(attributed, least_sites, sketch_bits)
    if spared is not None:
        boilerplate_lines = boilerplate_lines.join(
            _hash_lines(spared.select("line")).distinct(), "line", "left_anti"
        )
    matches = join_lookup(
        candidate_occurrences, materialize(boilerplate_lines), ["line"], "left_semi"
    )
    positions_column = temp_column_name()
    lines_column = temp_column_name()
    removals = materialize(
        matches.groupBy("document").agg(collect_set("place").alias(positions_column))
    )

    joined = join_document_results(documents, removals, id_column, text).withColumn(
        lines_column, split(text, "\n")
    )
    retained_positions = array_except(
        sequence(lit(0), size(lines_column) - 1), positions_column
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: get(lines_column, position)),
        "\n",
    )
    cleaned = joined.withColumns(
        {
            text: when(col(positions_column).isNull(), col(text)).otherwise(
                cleaned_text
            ),
            "n_lines": coalesce(array_size(lines_column), lit(0)).cast("long"),
            "n_removed_lines": coalesce(array_size(positions_column), lit(0)).cast(
                "long"
            ),
        }
    )
    return cleaned.drop(positions_column, lines_column)


def find_boilerplate_lines(
    occurrences: DataFrame, least_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return each ``line`` that appears on at least ``least_sites`` distinct sites.

    ``occurrences`` should be materialized and have ``line`` and ``site`` columns. Each sketch has
    ``2 ** sketch_bits`` registers; fewer registers make it smaller but leave more lines to be counted exactly.
    """
    error_margin = 1 + least_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / 2 ** (
        sketch_bits / 2
    )
    line_sites = occurrences.select("line", "site").dropna()
    estimate = col("estimate")
    sketches = line_sites.groupBy("line").agg(
        hll_sketch_agg("site", sketch_bits).alias("sites")
    )
    approx_counts = sketches.select(
        "line", hll_sketch_estimate("sites").alias("estimate")
    )
    candidates = materialize(
        approx_counts.where(estimate >= least_sites - error_margin)
    )

    is_above_margin = estimate > least_sites + error_margin
    borderline = join_lookup(
        occurrences,
        candidates.where(~is_above_margin).select("line"),
        ["line"],
        "left_semi",
    )
    exact_counts = borderline.groupBy("line").agg(count_distinct("site").alias("sites"))
    return (
        candidates.where(is_above_margin)
        .select("line")
        .union(exact_counts.where(col("sites") >= least_sites).select("line"))
    )


def _attribute_lines_to_sites(
    occurrences: DataFrame, unique_documents: DataFrame
) -> DataFrame:
    """Return the attributed ``site`` for each ``line`` in each of the ``unique_documents``.

    Near-duplicates of the first document containing a line are attributed to that document's site.
    """
    document_lines = materialize(
        occurrences.select("document", "line")
        .distinct()
        .join(unique_documents, "document")
    )
    first_per_line = materialize(
        document_lines.groupBy("line").agg(F.min("original").alias("first"))
    )
    current_doc = col("original")
    first_doc = col("first")
    is_near_duplicate = (
        size(array_intersect(current_doc["words"], first_doc["words"]))
        >= NEAR_DUPLICATE_MIN_WORDS
    )
    site = when(is_near_duplicate, first_doc["site"]).otherwise(current_doc["site"])
    return join_lookup(document_lines, first_per_line, ["line"]).select(
        "line", xxhash64(site).alias("site")
    )


def _deduplicate_documents(
    documents: DataFrame, id_column: str, text: str, site: str
) -> DataFrame:
    """Return the first ``document`` per distinct text, with its site and word hashes in a struct that sorts by ID."""
    metadata = struct(
        col(id_column).isNull().alias("lacks_id"),
        col(id_column).alias("id"),
        col(site).cast("string").alias("site"),
        unhex(md5(text)).alias("text"),
        _longest_word_hashes(text).alias("words"),
        document_key(id_column, text).alias("document"),
    )
    candidates = documents.where(col(site).isNotNull() & col(text).isNotNull()).select(
        metadata.alias("copy")
    )
    deduplicated = candidates.groupBy("copy.text").agg(F.min("copy").alias("original"))
    return deduplicated.select(
        "original.document", col("original").dropFields("document").alias("original")
    )


def _longest_word_hashes(text: str) -> Column:
    """Return hashes of the text's longest distinct words by byte length, breaking ties in descending word order."""
    words = array_distinct(regexp_extract_all(text, lit(r"\S+"), 0))
    words_with_size = transform(
        words, lambda word: struct(octet_length(word).alias("size"), word.alias("word"))
    )
    return transform(
        F.slice(sort_array(words_with_size, asc=False), 1, SIGNATURE_WORDS),
        lambda entry: F.hash(entry["word"]),
    )


def _get_line_occurrences(
    documents: DataFrame, id_column: str, text: str, site: str
) -> DataFrame:
    """Return one row per non-blank line with its document key, site hash, position and line hash."""
    keyed = documents.select(
        document_key(id_column, text).alias("document"),
        col(site).cast("string").alias("site"),
        col(text).alias("text"),
    )
    # Hash the site name because sketches ignore the empty string, which is a valid site here.
    with_site_hash = keyed.withColumn(
        "site", when(col("site").isNotNull(), xxhash64("site"))
    )
    lines = with_site_hash.select(
        "document", "site", posexplode(split("text", "\n")).alias("place", "line")
    )
    return _hash_lines(lines)


def _hash_lines(lines: DataFrame) -> DataFrame:
    """Trim each ``line``, drop blank ones and replace the rest with a 128-bit hash. Collision risk is negligible."""
    trimmed = lines.withColumn("line", btrim("line", lit(string.whitespace))).where(
        col("line") != ""
    )
    return trimmed.withColumn("line", unhex(md5("line")))
