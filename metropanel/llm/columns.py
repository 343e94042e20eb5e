"""Helpers for applying Arrow UDFs to text columns and adding the results to DataFrames with any schema."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def utf8_bytes(text: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text).cast("string"), lit("")).cast("binary")


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB of text, or a single document if it is larger.

    Spark's default batch size suits narrow rows. An existing session setting is preserved, and results do not
    depend on the batch size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_batches(
    func: Callable[[pa.Array], pa.Array], column: Column, result_ddl: str
) -> Column:
    """Apply a function to a column, one Arrow batch at a time. Each task has its own copy of the function."""
    limit_batch_bytes(SparkSession.active())

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return func(batch)

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it in filters.
    return arrow_udf(apply_to_batch, result_ddl).asNondeterministic()(column)


def map_values(
    func: Callable, column: Column, result_ddl: str, converter: Callable | None = None
) -> Column:
    """Apply a function to each value of a column. If given, ``converter`` builds its argument from an Arrow scalar."""
    result_type = to_arrow_type(DataType.fromDDL(result_ddl))

    def apply_to_values(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(converter(scalar) if converter else scalar.as_py())
                for scalar in batch
            ],
            result_type,
        )

    return map_batches(apply_to_values, column, result_ddl)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column with the same name."""
    temp_name = temp_column_name()
    with_struct = df.withColumn(temp_name, struct_column)
    return with_struct.withColumns(
        {
            field: col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def document_key(id_column: str, text: str) -> Column:
    """Build a non-null 128-bit join key from id and text. Including the id keeps duplicate texts from causing skew."""
    return struct(
        xxhash64(id_column).alias("id"), xxhash64(utf8_bytes(text)).alias("text")
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, id_column: str, text: str
) -> DataFrame:
    """Left-join ``results``, which must have at most one row per ``document`` key. Unmatched documents get nulls.

    Materialized results have a known size, so Spark can broadcast small ones and avoid shuffling the text.
    """
    key_name = temp_column_name()
    result_name = temp_column_name()
    lookup = results.select(
        col("document").alias(key_name),
        struct(*results.drop("document").columns).alias(result_name),
    )
    joined = documents.withColumn(key_name, document_key(id_column, text)).join(
        lookup, key_name, "left"
    )
    return with_struct_fields(joined, col(result_name)).drop(key_name, result_name)
