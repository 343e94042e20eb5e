"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters in descending frequency. A document is assigned
the language whose profile is nearest to its own by out-of-place distance: the sum, over the document's n-grams, of
the absolute rank difference between the two profiles.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from metropanel.llm.columns import (
    limit_batch_bytes,
    map_values,
    utf8_bytes,
    with_struct_fields,
)

UNDETERMINED = "und"
# Three code points fit in one 64-bit integer, so n-grams can be encoded without hashing.
CODE_POINT_BITS = 21
# A task flushes its buffered counts once they exceed this many rows, which bounds memory use.
MOST_HELD_COUNTS = 500_000
# Profiles are serialized with every task. A column with more distinct values than this cannot hold language codes.
MAX_LANGUAGES = 10_000

COUNTS_SCHEMA = pa.schema(
    {"language": pa.string(), "ngram": pa.int64(), "count": pa.int64()}
)


class NgramCounter:
    """Counts character n-grams after lowercasing the text and collapsing each run of non-letters to one space."""

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ascending order and their counts. A text without letters has no n-grams."""
        code_points = np.frombuffer(
            f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
        )
        is_letter = self._is_letter.take(code_points)
        keep_mask = is_letter | np.concatenate(([True], is_letter[:-1]))
        normalized = np.where(is_letter, code_points, ord(" "))[keep_mask].astype(
            np.int64
        )
        bigrams = normalized[:-1] << CODE_POINT_BITS | normalized[1:]
        trigrams = bigrams[:-1] << CODE_POINT_BITS | normalized[2:]
        return np.unique(
            np.concatenate((code_points[is_letter], bigrams, trigrams)),
            return_counts=True,
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's ``size`` most frequent n-grams in rank order."""

    ngrams: dict[str, list[int]]
    size: int

    @cached_property
    def _entries(self) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The sorted languages, and parallel arrays of n-gram, language index and rank, sorted by n-gram."""
        languages = sorted(self.ngrams)
        profiles = [self.ngrams[language] for language in languages]
        entries = sorted(
            (ngram, index, rank)
            for index, profile in enumerate(profiles)
            for rank, ngram in enumerate(profile)
        )
        return languages, *map(np.array, zip(*entries))

    def nearest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score, defined as 1 - distance / maximum possible distance.

        An n-gram missing from a language gets the maximum penalty of ``size``, so only shared ones reduce the distance.
        """
        if not len(ngrams) or not self.ngrams:
            return UNDETERMINED, 0.0
        languages, known_ngrams, language_indices, ranks = self._entries
        top_indices = np.argsort(-counts, kind="stable")[: self.size]
        document_ranks = top_indices.argsort()
        profile = ngrams[np.sort(top_indices)]
        match_ends = np.searchsorted(known_ngrams, profile, "right")
        match_counts = match_ends - np.searchsorted(known_ngrams, profile, "left")
        match_indices = np.repeat(
            match_ends - match_counts.cumsum(), match_counts
        ) + np.arange(match_counts.sum())
        rank_diffs = np.abs(
            ranks[match_indices] - np.repeat(document_ranks, match_counts)
        )
        similarities = np.bincount(
            language_indices[match_indices], self.size - rank_diffs, len(languages)
        )
        return languages[similarities.argmax()], similarities.max() / (
            self.size * len(profile)
        )


def fit_language_profiles(
    documents: DataFrame, size: int = 1000, text: str = "text", language: str = "lang"
) -> LanguageProfiles:
    """Count the n-grams of all labelled documents and keep the ``size`` most frequent per language.

    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew. Frequency ties are broken
    by length (shorter first), then by code point. Duplicate rows are all counted; texts without letters add nothing.
    """
    limit_batch_bytes(documents.sparkSession)
    labelled = documents.select(
        col(language).cast("string").alias("language"), utf8_bytes(text).alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_by_language, "language string, ngram long, count long"
    )
    totals = partial_counts.groupBy("language", "ngram").agg(
        F.sum("count").alias("count")
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "ngram")
    )
    top_ngrams = totals.withColumn("rank", rank).where(col("rank") <= size)
    profiles = top_ngrams.groupBy("language").agg(
        sort_array(collect_list(struct("rank", "ngram")))["ngram"]
    )
    ngrams_by_language = dict(profiles.orderBy("language").take(MAX_LANGUAGES + 1))
    if len(ngrams_by_language) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language} has over {MAX_LANGUAGES} values, so it cannot hold languages."
        )
    return LanguageProfiles(ngrams_by_language, size)


def with_language(
    documents: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 (no shared n-grams) to 1 (identical ranks), without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as does every text if ``profiles`` is empty.
    Ties are broken by language name.
    """
    count_ngrams = NgramCounter()
    result_ddl = "struct<lang_pred: string, score: double>"
    return with_struct_fields(
        documents,
        map_values(
            lambda value: profiles.nearest(*count_ngrams(value)),
            utf8_bytes(text),
            result_ddl,
        ),
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count_ngrams = NgramCounter()
    buffer = []
    buffered_rows = 0
    for batch in batches:
        ngrams, counts = zip(*(count_ngrams(text.as_py()) for text in batch["text"]))
        row_indices = np.repeat(
            np.arange(len(batch)), [len(row_ngrams) for row_ngrams in ngrams]
        )
        languages = batch["language"].dictionary_encode().take(row_indices)
        buffer.append(
            _sum_counts(
                pa.table(
                    [languages, np.concatenate(ngrams), np.concatenate(counts)],
                    COUNTS_SCHEMA.names,
                )
            )
        )
        buffered_rows += len(buffer[-1])
        if buffered_rows > MOST_HELD_COUNTS:
            yield from _sum_counts(pa.concat_tables(buffer)).to_batches()
            buffer, buffered_rows = [], 0
    if buffer:
        yield from _sum_counts(pa.concat_tables(buffer)).to_batches()


def _sum_counts(counts: pa.Table) -> pa.Table:
    totals = counts.group_by(["language", "ngram"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return (
        totals.select(["language", "ngram", "count_sum"])
        .rename_columns(COUNTS_SCHEMA.names)
        .cast(COUNTS_SCHEMA)
    )
