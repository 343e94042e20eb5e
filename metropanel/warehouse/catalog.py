"""Register the star schema in the Spark catalog so that analysts can query its tables by name in SQL."""

import re
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from metropanel.files import HadoopFileSystem
from metropanel.warehouse.schema import STAR_SCHEMA, TableSpec
from metropanel.warehouse.store import Warehouse

KEY_PROPERTY = "primary_key"
BUCKETS_PROPERTY = "metro_buckets"
BUCKET_COLUMN = "metro_id"


def register_tables(
    warehouse: Warehouse, database: str, buckets: int | None = None
) -> None:
    """Register the six tables with their comments and keys, pointing each at the warehouse's current data.

    Catalog tables are snapshots as of this call and are meant for reading only. Call again after a load to
    refresh them; no data is lost. If ``buckets`` is set, tables keyed by metro are first rewritten into that
    many buckets, so the shuffle by metro happens once instead of in every report and training run.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a database name.")
    spark = warehouse.spark
    warehouse.create()
    database_path = _absolute_path(spark, f"{warehouse.location}/_catalog")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(database_path)}"
    )
    for spec in STAR_SCHEMA:
        _register_table(
            warehouse,
            spec,
            f"{database}.{spec.name}",
            buckets if BUCKET_COLUMN in spec.key else None,
        )


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per registered column with its catalog metadata, table row count and null count."""
    return reduce(
        DataFrame.unionByName,
        (_describe_table(spark, database, spec.name) for spec in STAR_SCHEMA),
    )


def _register_table(
    warehouse: Warehouse, spec: TableSpec, name: str, buckets: int | None
) -> None:
    spark = warehouse.spark
    table = warehouse.table(spec.name)
    requested_buckets = str(buckets or "no")
    is_registered = spark.catalog.tableExists(name)
    # Spark trusts the catalog's bucket spec, so files bucketed differently would produce incorrect joins.
    if (
        is_registered
        and (registered_buckets := _get_table_property(spark, name, BUCKETS_PROPERTY))
        != requested_buckets
    ):
        raise ValueError(
            f"{name} was declared with {registered_buckets} buckets. Keep to that, or use another database."
        )
    folder = (
        table.rearrange(partial(_write_buckets, name, buckets))
        if buckets
        else table.compact()
    )
    location_clause = f"LOCATION {_sql_literal(_absolute_path(spark, folder))}"
    if is_registered:
        spark.sql(f"ALTER TABLE {name} SET {location_clause}")
        return
    columns_ddl = ", ".join(
        f"{field.name} {field.data_type} COMMENT {_sql_literal(field.comment)}"
        for field in spec.fields
    )
    bucket_clause = (
        f"CLUSTERED BY ({BUCKET_COLUMN}) INTO {buckets} BUCKETS" if buckets else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet OPTIONS (recursiveFileLookup true) {bucket_clause} "
        f"COMMENT {_sql_literal(spec.comment)} {location_clause} "
        f"TBLPROPERTIES ({KEY_PROPERTY} = {_sql_literal(','.join(spec.key))}, {BUCKETS_PROPERTY} = {_sql_literal(requested_buckets)})"
    )


def _write_buckets(name: str, buckets: int, rows: DataFrame, folder: str) -> None:
    """Write bucketed files through a temporary external table.

    Spark only supports bucketed writes to catalog tables. Dropping an external table leaves its files in place.
    """
    spark = rows.sparkSession
    temp_table = f"{name}_{uuid.uuid4().hex}"
    writer = (
        rows.repartition(buckets, BUCKET_COLUMN)
        .write.bucketBy(buckets, BUCKET_COLUMN)
        .sortBy(BUCKET_COLUMN)
    )
    writer.saveAsTable(temp_table, "parquet", path=_absolute_path(spark, folder))
    spark.sql(f"DROP TABLE {temp_table}")


def _describe_table(spark: SparkSession, database: str, table_name: str) -> DataFrame:
    df = spark.table(f"{database}.{table_name}")
    key_columns = _get_table_property(
        spark, f"{database}.{table_name}", KEY_PROPERTY
    ).split(",")
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            lit(name in key_columns).alias("in_key"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(
        lit(table_name).alias("table_name"), inline("columns")
    )


def _get_table_property(spark: SparkSession, table_name: str, name: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {table_name} ({name})").first()["value"]


def _absolute_path(spark: SparkSession, path: str) -> str:
    return HadoopFileSystem(spark, path).absolute(path)


def _sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
