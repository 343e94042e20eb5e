"""Test base quality metrics against a reference implementation, and robust estimates on known distributions."""

import random
import re

import numpy as np
import pytest

from metropanel.llm import queries
from metropanel.llm.gaussians import Ellipsoid
from metropanel.llm.quality_rules import apply_quality_rules
from metropanel.llm.robust_covariance import (
    ConcentrationStep,
    chi_squared_quantile,
    compute_robust_estimates,
)
from tests.builders import make_df, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    make_documents,
    make_corrupted_text,
    make_numbered_documents,
    make_prose,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    ngrams = [words[i : i + 5] for i in range(len(words) - 4)]
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    duplicate_line_count = sum(
        bool(WORD_PATTERN.search(line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        base_failed,
    )


def test_base_metrics_match_reference_and_determine_verdict_for_small_corpus():
    rng = random.Random(1)
    distinct_words = [f"w{i}" for i in range(40)]
    boundary_texts = [
        " ".join([*"abcde", *distinct_words[:size], *"abcde"]) for size in (39, 40)
    ]
    random_texts = [
        "".join(rng.choices(["a ", "a ", "é\n", "#\t", "\r\n"], k=rng.randint(1, 60)))
        for _ in range(30)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, *random_texts]),
        *[(None, make_prose(1), None, None)] * 2,
    ]
    expected = [
        (
            row[0],
            *reference_quality_metrics(row[1]),
            not reference_quality_metrics(row[1])[-1],
            None,
        )
        for row in rows
    ]
    assert collect_sorted(
        apply_quality_rules(with_extra_columns(make_documents(rows)))
    ) == sort_rows(expected)


def test_handles_long_text_and_empty_input():
    result_df = apply_quality_rules(
        make_numbered_documents(["a b c d e <\n" * 100_000])
    )
    assert collect_sorted(result_df) == [
        (0, 600_000, 600_000, 100_000, 99_999, 600_000, True, False, None)
    ]
    assert collect_sorted(apply_quality_rules(make_numbered_documents([]))) == []


def test_chi_squared_quantiles_approximate_tabulated_values():
    assert [
        chi_squared_quantile(probability, 8) for probability in (0.5, 0.975)
    ] == pytest.approx([7.344, 17.535], rel=0.01)


def test_robust_estimates_ignore_outlier_cluster_and_converge_on_full_data(
    large_data_plans,
):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, 0], [0, 0, 9]])
    clean = rng.multivariate_normal([1, 2, 3], covariance, 5000)
    contaminated = np.vstack([clean[:3500], rng.normal([8, -6, 3], 0.5, (1500, 3))])
    populations = {
        "clean": clean,
        "tainted": contaminated,
        "copies": np.zeros((900, 3)),
    }
    rows = [
        (name, point)
        for name, points in populations.items()
        for point in points.tolist()
    ]
    concentration_step = ConcentrationStep((1e-3,) * 3, 0.6)
    estimates_df = compute_robust_estimates(
        make_df("population string, point array<double>", rows), concentration_step, 10
    )
    estimates = {
        name: Ellipsoid(*estimate) for name, estimate in estimates_df.collect()
    }

    assert estimates.keys() == {"clean", "tainted"}
    assert estimates["clean"].log_determinant == pytest.approx(
        np.linalg.slogdet(covariance)[1], abs=0.2
    )
    distances = estimates["tainted"].squared_distances(contaminated)
    assert distances[3500:].min() > 3 * distances[:3500].max()
    assert estimates["tainted"].center == pytest.approx([1, 2, 3], abs=0.25)
    assert estimates["tainted"].center == pytest.approx(
        contaminated[distances.argsort()[:3000]].mean(axis=0), abs=0.03
    )


def test_detects_outliers_within_each_peer_group(large_data_plans):
    def make_table_text(seed):
        return " | ".join(make_prose(seed, 60 + seed % 90).split())

    inliers = [(make_prose(seed, 50 + seed), "xa", "news") for seed in range(200)]
    inliers += [(make_table_text(seed), "xa", None) for seed in range(70)]
    inliers += [(make_prose(500), "xa", "tiny"), (make_prose(501), None, None)]
    outliers = [
        (make_table_text(600), "xa", "news"),
        (make_prose(601), "xa", None),
        (make_table_text(602), "xa", "tiny"),
    ]
    outliers += [
        (make_corrupted_text(1), "xb", "tiny"),
        *[(make_corrupted_text(2), "xa", "news")] * 1500,
    ]
    verdicts_df = apply_quality_rules(
        make_documents((doc_id, *row) for doc_id, row in enumerate(inliers + outliers))
    )
    assert collect_sorted(verdicts_df, "doc_id", "kept") == [
        (doc_id, doc_id < len(inliers)) for doc_id in range(len(inliers + outliers))
    ]


def test_verdicts_agree_with_quality_labels(spark, medium_data):
    verdicts_df = queries.quality_verdicts(spark, medium_data).where("NOT base_failed")
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.98
