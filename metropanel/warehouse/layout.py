"""Table partitioning and partition pruning, so that reads and writes touch only the relevant directories."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

# Directories are named by hash because raw values may be null, empty, very long or high-cardinality.
NUM_SEGMENTS = 16
MAX_BUCKETS = 1 << 16


class Part(NamedTuple):
    """A partition: a Parquet directory for one ``segment`` (any, if None) and one ``bucket`` out of ``buckets``.

    Bucket counts are powers of two, so partitions written at different table sizes nest within each other.
    """

    path: str
    segment: int | None = None
    bucket: int = 0
    buckets: int = 1

    @property
    def place(self) -> tuple[int | None, int, int]:
        return self.segment, self.bucket, self.buckets


class Layout(NamedTuple):
    """A partitioning scheme: ``segment_by`` is a low-cardinality filter column; ``bucket_by`` is high-cardinality."""

    segment_by: str | None = None
    bucket_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [name for name in self if name]

    def segment(self) -> Column:
        return _hash_bucket(self.segment_by, NUM_SEGMENTS)

    def bucket(self, num_buckets: int) -> Column:
        return _hash_bucket(self.bucket_by, num_buckets)

    def parts_near(self, parts: Sequence[Part], df: DataFrame) -> list[Part]:
        """Prune ``parts`` to those that may contain rows matching ``df`` on the layout columns present in ``df``.

        The data collected to the driver is bounded by the number of segments and buckets.
        """
        pruning_layout = Layout(
            *(name if name in df.columns else None for name in self)
        )
        bucket_counts = {part.buckets for part in parts}
        prune_segments = (
            pruning_layout.segment_by and len({part.segment for part in parts}) > 1
        )
        prune_buckets = pruning_layout.bucket_by and max(bucket_counts, default=1) > 1
        if not (prune_segments or prune_buckets):
            return list(parts)
        hashes = (
            df.select(
                pruning_layout.segment(), pruning_layout.bucket(max(bucket_counts))
            )
            .distinct()
            .collect()
        )
        matching_keys = {
            (seg, bucket % n, n)
            for segment, bucket in hashes
            for seg in (segment, None)
            for n in bucket_counts
        }
        ignored_fields = ({} if prune_segments else {"segment": None}) | (
            {} if prune_buckets else {"bucket": 0}
        )
        return [
            part
            for part in parts
            if part._replace(**ignored_fields).place in matching_keys
        ]


def _hash_bucket(column: str | None, num_buckets: int) -> Column:
    """Return a column's hash bucket, casting to string so that all integer types hash the same."""
    return (
        pmod(xxhash64(col(column).cast("string")), lit(num_buckets))
        if column
        else lit(0)
    )
