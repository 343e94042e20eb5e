"""Read tables from a data directory.

A data directory stores each table either as ``<name>.parquet`` or as a warehouse table ``<name>``, so reports
run the same way on an exported snapshot and on a live warehouse. Passing ``catalog:<database>`` instead of a
directory reads the tables registered in Spark's catalog, which lets reports take advantage of bucketing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metropanel.files import HadoopFileSystem
from metropanel.scratch import new_scratch_path
from metropanel.sources.feeds import FEEDS
from metropanel.warehouse import Warehouse
from metropanel.warehouse.layout import Part
from metropanel.warehouse.schema import STAR_SCHEMA, TableSpec

CATALOG_PREFIX = "catalog:"

_DECLARED_SCHEMAS = {table.name: table.ddl for table in (*STAR_SCHEMA, *FEEDS)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Only the wide releases, whose columns vary, need schema inference."""
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
    path = _snapshot_path(spark, data_dir, name)
    ddl = _DECLARED_SCHEMAS.get(name)
    if path:
        return (spark.read.schema(ddl) if ddl else spark.read).parquet(path)
    df = Warehouse(spark, data_dir).table(name).read()
    return df.select(*StructType.fromDDL(ddl).names) if ddl else df


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = ()
) -> Warehouse:
    """Create a warehouse in the shared scratch directory with shallow clones of tables from ``data_dir``.

    No rows are copied, and jobs run against the sandbox cannot modify the source tables.
    """
    if specs and data_dir.startswith(CATALOG_PREFIX):
        raise ValueError(
            "A trial starts from a warehouse or a folder of Parquet tables, not from the catalog."
        )
    sandbox = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for spec in specs:
        if path := _snapshot_path(spark, data_dir, spec.name):
            sandbox.table(spec.name).start_from(
                StructType.fromDDL(spec.ddl), [Part(path)]
            )
        elif (source_table := Warehouse(spark, data_dir).table(spec.name)).exists():
            sandbox.table(spec.name).start_from(
                source_table.version().schema, source_table.parts()
            )
        else:
            raise FileNotFoundError(f"There is no table {spec.name} in {data_dir}.")
    return sandbox


def _snapshot_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    path = f"{data_dir}/{name}.parquet"
    return path if HadoopFileSystem(spark, path).exists(path) else None
