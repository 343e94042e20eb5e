"""Skew-tolerant deduplication of streaming rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. For streams in update mode.

    Streaming ``dropDuplicates`` sends all duplicates of a key to one task, whereas partial aggregation reduces
    them to one row per task before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, even
    on replay, so a key is new as long as it has been seen with only one timestamp.
    """
    agg_exprs = (first(name).alias(name) for name in df.columns if name not in key)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    seen_df = (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*key)
        .agg(*agg_exprs, is_new.alias("_is_new"))
    )
    return seen_df.where("_is_new").select(*df.columns)
