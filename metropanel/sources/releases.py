"""Read and validate the wide monthly home value and rent releases: one row per region, one column per month.

Every function here returns or takes a release in packed form: the five region columns, then the arrays
``months`` and ``cells``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_compact,
    array_max,
    array_min,
    col,
    count,
    get,
    lit,
    size,
    transform,
    when,
)

from metropanel.functions.parsing import finite
from metropanel.operators.reshape import pack_months
from metropanel.operators.skew import filter_by_values
from metropanel.sources.csv_files import read_csv, stream_csv
from metropanel.sources.tables import read_table

ENCODING = "UTF-8"
# The leading columns of a release, matched by position regardless of their header names.
REGION_TYPES = {
    "region_id": "bigint",
    "size_rank": "int",
    "region_name": "string",
    "region_type": "string",
    "state_name": "string",
}
REGION_COLUMNS = tuple(REGION_TYPES)


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """Read a release from CSV files. A month header that is not a date raises ``ValueError``."""
    return _pack_csv_release(read_csv(spark, path, ENCODING, _column_types))


def stream_release(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the CSV files of one release as they arrive."""
    return _pack_csv_release(
        stream_csv(spark, path, ENCODING, _column_types, files_per_batch)
    )


def read_release_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a release stored as a table in a data directory."""
    return pack_release(read_table(spark, data_dir, name))


def pack_release(wide_df: DataFrame) -> DataFrame:
    """Convert a wide DataFrame to packed form."""
    renamed_df = wide_df.toDF(*REGION_COLUMNS, *wide_df.columns[len(REGION_COLUMNS) :])
    return pack_months(renamed_df, REGION_COLUMNS)


def get_accepted_regions(release_df: DataFrame) -> DataFrame:
    """Return one row per region with an unambiguous name, which is the only join key to the roster.

    Names are matched exactly, and rows with the same region ID are treated as duplicates.
    """
    return (
        _aggregate_by_name(release_df).where(~col("shared")).select(*release_df.columns)
    )


def find_ambiguous_names(release_df: DataFrame) -> DataFrame:
    """Return one arbitrary row for each name shared by multiple region IDs."""
    return _aggregate_by_name(release_df).where("shared").select(*release_df.columns)


def get_rejected_regions(release_df: DataFrame) -> DataFrame:
    """Return rows with a missing or ambiguous name, with ``reason`` set to ``no_name`` or ``shared_name``."""
    ambiguous_df = filter_by_values(
        release_df, "region_name", find_ambiguous_names(release_df)
    )
    missing_name_df = release_df.where(~_has_name()).withColumn(
        "reason", lit("no_name")
    )
    return missing_name_df.unionByName(
        ambiguous_df.withColumn("reason", lit("shared_name"))
    )


def profile_release(release_df: DataFrame) -> DataFrame:
    """Profile each region: row count (``copies``), total and non-null months, non-null date range and last value."""
    non_null_indices = array_compact(
        transform("cells", lambda cell, index: when(cell.isNotNull(), index))
    )
    first_index = array_min("filled")
    last_index = array_max("filled")
    profiles_df = release_df.withColumn("filled", non_null_indices).select(
        *REGION_COLUMNS,
        size("cells").alias("months"),
        size("filled").alias("filled_months"),
        get("months", first_index).alias("first_date"),
        get("months", last_index).alias("last_date"),
        get("cells", last_index).alias("last_value"),
    )
    counts_df = profiles_df.groupBy(*profiles_df.columns).agg(
        count("*").alias("copies")
    )
    return counts_df.select(
        *REGION_COLUMNS, "copies", *profiles_df.columns[len(REGION_COLUMNS) :]
    )


def _has_name() -> Column:
    return col("region_name").isNotNull() & (col("region_name") != "")


def _aggregate_by_name(release_df: DataFrame) -> DataFrame:
    """Return one row per region name, flagging names shared by multiple region IDs.

    Uses ``groupBy`` rather than a window, so partial aggregation reduces skewed names before the shuffle.
    """
    agg_exprs = (
        any_value(name).alias(name)
        for name in release_df.columns
        if name != "region_name"
    )
    is_shared = ~F.min("region_id").eqNullSafe(F.max("region_id"))
    return (
        release_df.where(_has_name())
        .groupBy("region_name")
        .agg(is_shared.alias("shared"), *agg_exprs)
    )


def _column_types(header: Sequence[str]) -> list[str]:
    if len(header) < len(REGION_TYPES):
        raise ValueError(
            f"A release starts with {len(REGION_TYPES)} region columns, but the header is {header}."
        )
    return [*REGION_TYPES.values(), *["double"] * (len(header) - len(REGION_TYPES))]


def _pack_csv_release(wide_df: DataFrame) -> DataFrame:
    """Pack a CSV release, replacing any parsed NaN or infinite values with null."""
    return pack_release(wide_df).withColumn("cells", transform("cells", finite))
