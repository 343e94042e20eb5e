"""Tests for the QDA quality classifier, using a NumPy reference and held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from metropanel.llm import queries
from metropanel.llm.quality_classifier import (
    MIN_VARIANCE,
    fit_quality_model,
    with_quality_score,
)
from metropanel.llm.statistics import text_counts, stabilize_variance
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_extra_columns,
    make_corrupted_text,
    make_numbered_documents,
    get_executed_plan,
    make_prose,
)

TEXTS = [make_prose(seed, 20 + 7 * seed) for seed in range(40)] + [
    make_corrupted_text(seed) for seed in range(21)
]
QUALITY_LABELS = [1] * 40 + [0] * 21


def make_labels(rows):
    return make_df("doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def model():
    return fit_quality_model(
        make_numbered_documents(TEXTS), make_labels(enumerate(QUALITY_LABELS))
    )


def test_scores_match_reference_posterior():
    # Uninformative labels keep the scores from saturating at 0 or 1, which would hide differences.
    labels = np.arange(40) % 3 % 2
    documents_df = make_numbered_documents(TEXTS[:40])
    counts_df = documents_df.withColumn("counts", text_counts("text"))
    features = np.array(
        collect_sorted(
            counts_df.select("doc_id", *stabilize_variance(col("counts")).values())
        )
    )[:, 1:]
    class_samples = [features[labels == label] for label in (0, 1)]
    pooled_covariance = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_samples
    ) / len(features)

    def unnormalized_posterior(samples):
        blended_covariance = (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_covariance
        )
        covariance = 0.8 * blended_covariance + np.diag(
            0.2 * np.diag(blended_covariance) + MIN_VARIANCE
        )
        centered = features - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return (
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    bad_weight, good_weight = map(unnormalized_posterior, class_samples)
    fitted_model = fit_quality_model(
        documents_df,
        make_labels(enumerate(labels.tolist())),
        pooling=0.3,
        shrinkage=0.2,
    )
    _, scores, predicted = np.array(
        collect_sorted(
            with_quality_score(documents_df, fitted_model),
            "doc_id",
            "score",
            "predicted",
        )
    ).T
    np.testing.assert_allclose(
        scores, good_weight / (good_weight + bad_weight), rtol=1e-6
    )
    np.testing.assert_array_equal(predicted, scores >= 0.3)
    assert 0 < predicted.sum() < len(predicted)


def test_classifies_unseen_prose_and_corrupted_text_without_shuffle(model):
    scored_df = with_quality_score(
        make_numbered_documents(
            [
                make_prose(100),
                make_prose(101, 40),
                make_corrupted_text(100),
                make_corrupted_text(101),
                make_corrupted_text(102),
            ]
        ),
        model,
    )
    assert [
        predicted for _, predicted in collect_sorted(scored_df, "doc_id", "predicted")
    ] == [1, 1, 0, 0, 0]
    plan = get_executed_plan(scored_df.where("predicted = 1"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_scores_edge_case_texts_and_treats_null_as_empty(model):
    scored_df = with_quality_score(
        with_extra_columns(
            make_numbered_documents(
                [*EDGE_CASE_TEXTS, "#" * 2_000_000, "go " * 300_000]
            )
        ),
        model,
    )
    scores = [score for _, score in collect_sorted(scored_df, "doc_id", "score")]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert_extra_columns_preserved(scored_df, "score", "predicted")


def test_fit_ignores_invalid_and_duplicate_labels_with_either_join_strategy(
    model, large_data_plans
):
    dirty_labels_df = make_labels(
        [
            *enumerate(QUALITY_LABELS),
            *enumerate(QUALITY_LABELS),
            (None, 1),
            (3, None),
            (4, 7),
            (999, 0),
        ]
    )
    refitted_model = fit_quality_model(
        with_extra_columns(make_numbered_documents([*TEXTS, "unlabelled"])),
        with_extra_columns(dirty_labels_df),
    )
    assert refitted_model.prior_log_odds == model.prior_log_odds
    assert refitted_model.bad.whitening == pytest.approx(model.bad.whitening, abs=1e-6)


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (0, 1)], 0.5)]
)
def test_score_equals_prior_for_uninformative_labels(known, score):
    documents_df = make_numbered_documents(TEXTS[:2])
    scored_df = with_quality_score(
        documents_df, fit_quality_model(documents_df, make_labels(known))
    )
    assert collect_sorted(scored_df, "score") == [(pytest.approx(score),)] * 2


def test_empty_input_returns_no_rows():
    assert (
        with_quality_score(
            make_numbered_documents([]),
            fit_quality_model(make_numbered_documents([]), make_labels([(1, 1)])),
        ).collect()
        == []
    )


def test_predicts_held_out_labels_for_both_classes(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, medium_data)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    acceptance_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[0] < 0.1 and acceptance_rates[1] > 0.95
