"""Tests for language identification, using a pure-Python reference implementation and held-out documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, count

from metropanel.llm import language, queries
from metropanel.llm.language import fit_language_profiles, with_language
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_extra_columns_preserved,
    with_extra_columns,
    make_documents,
    make_numbered_documents,
    make_prose,
)

PROFILE_SIZE = 40
TRAINING_ROWS = [
    (seed, make_prose(seed, 60, lang), lang) for seed in range(3) for lang in SYLLABLES
]


def top_ngrams(texts):
    counts = Counter()
    for text in texts:
        words = "".join(
            character if character.isalpha() else " " for character in text.lower()
        ).split()
        padded = f" {' '.join(words)} " if words else ""
        counts.update(
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


def nearest(text):
    doc_profile = top_ngrams([text or ""])
    if not doc_profile:
        return "und", 0.0
    profiles = {
        lang: top_ngrams(text for _, text, label in TRAINING_ROWS if label == lang)
        for lang in SYLLABLES
    }
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else PROFILE_SIZE
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (PROFILE_SIZE * len(doc_profile)))


@pytest.fixture(scope="module")
def profiles():
    invalid_rows = [
        (7, make_prose(7, 500), None),
        (8, None, "xa"),
        (None, "123", "digits"),
    ]
    return fit_language_profiles(
        with_extra_columns(make_documents(TRAINING_ROWS + invalid_rows)), PROFILE_SIZE
    )


def test_predictions_match_reference_out_of_place_distance(profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_prose(9, n_words, lang) for lang in SYLLABLES for n_words in (2, 80)),
    ]
    predictions_df = with_language(
        with_extra_columns(make_numbered_documents(texts)), profiles
    )
    assert collect_sorted(predictions_df, "doc_id", "lang_pred", "score") == [
        (doc_id, *nearest(text)) for doc_id, text in enumerate(texts)
    ]
    assert_extra_columns_preserved(predictions_df, "lang_pred", "score")


def test_classifies_long_text_without_truncation_and_preserves_duplicate_rows(profiles):
    text = make_prose(1, 20_000, "xa") + make_prose(2, 200_000, "xc")
    assert collect_sorted(
        with_language(make_documents([(None, text)] * 2), profiles), "lang_pred"
    ) == [("xc",), ("xc",)]


def test_profiles_are_independent_of_batching_and_partitioning(
    profiles, monkeypatch, configure
):
    monkeypatch.setattr(language, "MOST_HELD_COUNTS", 150)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert (
        fit_language_profiles(
            make_documents(TRAINING_ROWS).repartition(2), PROFILE_SIZE
        )
        == profiles
    )


def test_breaks_ties_by_language_name():
    tied_df = make_documents([(1, "same words", "zz"), (2, "same words", "aa")])
    assert (
        collect_sorted(
            with_language(tied_df, fit_language_profiles(tied_df)), "lang_pred", "score"
        )
        == [("aa", 1.0)] * 2
    )


def test_predicts_undetermined_without_training_data(profiles):
    assert collect_sorted(
        with_language(
            make_numbered_documents(["words"]),
            fit_language_profiles(make_numbered_documents([])),
        ),
        "lang_pred",
    ) == [("und",)]
    assert with_language(make_numbered_documents([]), profiles).collect() == []


def test_accuracy_on_held_out_documents(spark, medium_data):
    labeled_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    test_df = (
        queries.document_languages(spark, medium_data)
        .where("held_out")
        .join(labeled_df, "doc_id")
    )
    test_count, accuracy = test_df.agg(
        count("*"), avg((col("lang_pred") == col("lang")).cast("int"))
    ).first()
    assert 0.2 < test_count / labeled_df.count() < 0.3
    assert accuracy > 0.97
