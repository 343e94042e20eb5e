"""Tests for boilerplate line removal, validated against exact distinct site counts."""

from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sequence,
    xxhash64,
)

from metropanel.llm import queries, queries_sql
from metropanel.llm.boilerplate import find_boilerplate_lines, remove_boilerplate_lines
from metropanel.scratch import materialize
from tests.builders import sort_rows, collect_sorted
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    with_extra_columns,
    make_documents,
    make_near_duplicate,
    make_numbered_documents,
    make_prose,
)


def test_removes_lines_meeting_distinct_site_threshold():
    cases = [
        (1, "menu\nown one\n\n  menu\r\nrare", "a", "own one\n\nrare", 5, 2),
        (2, "rare\nmenu\n", "b", "rare\n", 3, 1),
        (3, "menu", "", "", 1, 1),
        (4, "rare\n\tmenu\nMenu\n\n", None, "rare\nMenu\n\n", 5, 1),
        *[(5, "rare\nrare\n \nmenu", "a", "rare\nrare\n ", 4, 1)] * 3,
        (5, "menu\nother text", "a", "other text", 2, 1),
        (None, "menu\né", "a", "é", 2, 1),
        (6, None, "c", None, 0, 0),
        (7, "", "d", "", 1, 0),
    ]
    docs_df = make_documents(
        (doc_id, text, None, site) for doc_id, text, site, *_ in cases
    )
    cleaned_df = remove_boilerplate_lines(with_extra_columns(docs_df), least_sites=3)
    expected = sort_rows((case[0], *case[3:]) for case in cases)
    assert (
        collect_sorted(cleaned_df, "doc_id", "text", "n_lines", "n_removed_lines")
        == expected
    )
    assert_extra_columns_preserved(cleaned_df, "n_lines")


def test_default_threshold_is_five_sites():
    bodies = [f"own {i}" + "\non four sites" * (i < 4) for i in range(5)]
    docs_df = make_documents(
        (i, f"{body}\non five sites", "xa", f"site {i}")
        for i, body in enumerate(bodies)
    )
    assert collect_sorted(
        remove_boilerplate_lines(docs_df), "doc_id", "text"
    ) == sort_rows(enumerate(bodies))


def test_removes_only_shared_footer_from_exact_and_near_duplicates(
    spark, tmp_path, large_data_plans
):
    bodies = (
        [make_prose(0)] * 12
        + [make_near_duplicate(make_prose(0), seed) for seed in range(20)]
        + ["Short one."] * 12
    )
    bodies += [make_prose(seed) for seed in range(1, 13)]
    rows = [
        (i, f"{body}\nfooter", "xa", f"site {i}" if i else None)
        for i, body in enumerate(bodies)
    ]
    make_documents(rows).toPandas().to_parquet(tmp_path / "documents.parquet")
    cleaned_df = queries.texts_without_boilerplate(spark, str(tmp_path))
    assert collect_sorted(cleaned_df, "doc_id", "text") == sort_rows(enumerate(bodies))
    assert_matches_sql(cleaned_df, str(tmp_path), queries_sql.TEXTS_WITHOUT_BOILERPLATE)


def test_exact_counts_correct_hll_estimation_errors(spark, large_data_plans):
    # Line n appears on n distinct sites, twice per site.
    lines_df = spark.range(1, 500).select(
        col("id").alias("line"), explode(sequence(lit(1), 2 * col("id")))
    )
    occurrences_df = materialize(
        lines_df.select(
            "line", xxhash64("line", col("col") % col("line")).alias("site")
        )
    )
    estimates_df = occurrences_df.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", 7)).alias("sites")
    )
    assert not estimates_df.where(
        (col("sites") >= 200) != (col("line") >= 200)
    ).isEmpty()
    assert collect_sorted(
        find_boilerplate_lines(occurrences_df, 200, sketch_bits=7)
    ) == [(line,) for line in range(200, 500)]


def test_handles_long_document_and_empty_input(large_data_plans):
    unique_lines = [f"line {i}" for i in range(100_000)]
    docs_df = make_documents(
        [(1, "\nmenu\n".join(unique_lines), None, "a"), (2, "menu", None, "b")]
    )
    assert collect_sorted(
        remove_boilerplate_lines(docs_df, least_sites=2), "doc_id", "text"
    ) == [(1, "\n".join(unique_lines)), (2, "")]
    assert collect_sorted(remove_boilerplate_lines(make_numbered_documents([]))) == []


def test_query_matches_reference_sql(spark, medium_data):
    cleaned_df = queries.texts_without_boilerplate(spark, medium_data)
    assert_matches_sql(cleaned_df, medium_data, queries_sql.TEXTS_WITHOUT_BOILERPLATE)
    assert not cleaned_df.where("n_removed_lines > 0").isEmpty()
