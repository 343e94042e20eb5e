"""Tests for benchmark contamination detection, validated against brute-force containment of every item in every document."""

import random
import re
import string

import pytest

from metropanel.llm import contamination, queries
from metropanel.llm.contamination import add_item_remnants, with_contamination
from tests.builders import make_df, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_extra_columns,
    make_documents,
    make_numbered_documents,
    make_prose,
)

RESULT_COLUMNS = ("doc_id", "contaminated", "n_items", "containment", "item_ids")


def items(rows):
    return make_df("item_id long, text string", rows)


def shingles(text):
    words = re.findall(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+",
        (text or "").casefold(),
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(docs, benchmark_items, threshold=0.8):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in benchmark_items if shingles(text)
    ]
    rows = []
    for doc_id, text in docs:
        doc_shingles = shingles(text)
        matches = {
            item_id: containment
            for item_id, item_shingles in shingled_items
            if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
            >= threshold
        }
        rows.append(
            (
                doc_id,
                bool(matches),
                len(matches),
                max(matches.values(), default=0.0),
                sorted(matches),
            )
        )
    return sort_rows(rows)


@pytest.mark.parametrize(("threshold", "filter_words"), [(0.8, 1 << 21), (0.5, 2)])
def test_no_false_negatives_or_positives_near_threshold(
    threshold, filter_words, monkeypatch, large_data_plans
):
    monkeypatch.setattr(contamination, "MOST_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    instruction = "Answer the following question with one word. "
    sizes = (5, 6, 9, 14, 20, 21, 36, 37, 54, 104, 300)
    benchmark_items = list(
        enumerate(
            prefix + make_prose(size + len(prefix), size)
            for size in sizes
            for prefix in ("", instruction)
        )
    )
    texts = []
    for _, text in benchmark_items:
        words = text.split()
        for containment in (0.3, 0.49, 0.5, 0.79, 0.8, 0.81, 1):
            n_words = round(containment * (len(words) - 4)) + 4
            start = rng.randint(0, len(words) - n_words)
            texts.append(
                " ".join(
                    [
                        make_prose(len(texts) + 1000),
                        *words[start : start + n_words],
                        "x",
                        instruction,
                    ]
                )
            )
        texts.append(
            " ".join(
                [
                    *words[len(words) // 2 :],
                    make_prose(7, 900),
                    *words[: len(words) // 2],
                ]
            )
        )
    expected = brute_force(enumerate(texts), benchmark_items, threshold)
    assert (
        collect_sorted(
            with_contamination(
                make_numbered_documents(texts), items(benchmark_items), threshold
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )
    assert any(row[3] == threshold for row in expected)


def test_handles_edge_case_rows_and_item_at_end_of_long_document():
    question = "Which river, if any, runs through the ÉCOLE's old town?"
    benchmark_items = [
        (1, question),
        (1, question),
        (2, question.upper()),
        (3, "yes"),
        (4, None),
        (5, "?!"),
    ]
    reformatted_question = "which river if any\nruns through the école s old town"
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                f"{make_prose(1, 200_000)} {reformatted_question}",
                "Yes.",
                "yes and no",
            ]
        ),
        *[(None, question)] * 2,
    ]
    result_df = with_contamination(
        with_extra_columns(make_documents(rows)),
        with_extra_columns(items(benchmark_items)),
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == brute_force(
        rows, benchmark_items
    )
    assert collect_sorted(result_df.where("contaminated"), "doc_id", "n_items") == [
        (None, 2),
        (None, 2),
        (8, 2),
        (9, 1),
    ]
    assert_extra_columns_preserved(result_df, "contaminated", "item_ids")


def test_remnant_matches_item_with_middle_lines_removed():
    first = make_prose(1, 9)
    middle = make_prose(2, 60)
    last = make_prose(3, 7)
    benchmark_df = items(
        [
            (1, f"{first}\n{middle}\n{last}"),
            (2, f"Question:\n{make_prose(4)}\nAnswer:"),
            (3, None),
        ]
    )
    docs_df = make_numbered_documents(
        [
            f"{make_prose(5)} {first}\n{last} {make_prose(6)}",
            "Question: Answer:",
            f"{first}\n{middle}\n{last}",
        ]
    )
    assert collect_sorted(
        with_contamination(docs_df, benchmark_df).where("contaminated"), "doc_id"
    ) == [(2,)]
    result_df = with_contamination(
        docs_df, add_item_remnants(with_extra_columns(benchmark_df))
    )
    assert collect_sorted(result_df, "doc_id", "item_ids") == [
        (0, [1]),
        (1, []),
        (2, [1]),
    ]


def test_detects_contamination_from_item_with_null_id():
    result_df = with_contamination(
        make_numbered_documents([make_prose(1)]), items([(None, make_prose(1))])
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == [(0, True, 0, 1.0, [])]


def test_handles_empty_inputs():
    assert collect_sorted(
        with_contamination(make_numbered_documents([make_prose(1)]), items([])),
        *RESULT_COLUMNS,
    ) == [(0, False, 0, 0.0, [])]
    assert (
        collect_sorted(
            with_contamination(make_numbered_documents([]), items([(1, make_prose(1))]))
        )
        == []
    )


def test_query_matches_brute_force(spark, medium_data):
    docs = collect_sorted(
        spark.read.parquet(f"{medium_data}/documents.parquet"), "doc_id", "text"
    )
    expected = brute_force(
        docs, collect_sorted(spark.read.parquet(f"{medium_data}/benchmark.parquet"))
    )
    assert (
        collect_sorted(queries.benchmark_contamination(spark, medium_data)) == expected
    )
    assert any(row[1] for row in expected)
