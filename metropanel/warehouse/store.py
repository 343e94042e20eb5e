"""Read and write the star schema tables, enforcing their constraints."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metropanel.files import HadoopFileSystem
from metropanel.operators.joins import null_safe_join
from metropanel.operators.merge import merge_rows
from metropanel.operators.sizing import spread_by
from metropanel.scratch import materialize, staged
from metropanel.warehouse.layout import Layout
from metropanel.warehouse.schema import STAR_SCHEMA, TableSpec
from metropanel.warehouse.table import Table, empty_dataframe
from metropanel.warehouse.validation import validate

log = logging.getLogger(__name__)

# Warehouse subdirectories for rejected rows and for streaming checkpoints and intermediate tables.
QUARANTINE_DIR = "quarantine"
STREAMS_DIR = "_streams"

_LAYOUTS = {spec.name: spec.layout for spec in STAR_SCHEMA}


class LoadReport(NamedTuple):
    """The result of a conditional load. ``action`` is ``written``, ``skipped``, or ``empty`` if nothing was forecast."""

    table: str
    action: str
    rows_before: int
    rows_after: int


class Warehouse:
    """The tables and quarantined rows stored under one root directory.

    Writes are validated and then committed atomically, so a rejected or interrupted write leaves
    the table unchanged.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def table(self, name: str, layout: Layout = Layout()) -> Table:
        """Return a table without constraint checks. ``layout`` applies only to new tables outside the star schema."""
        return Table(self.spark, f"{self.location}/{name}", _LAYOUTS.get(name, layout))

    def create(self, specs: Sequence[TableSpec] = STAR_SCHEMA) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        for spec in specs:
            self.table(spec.name).create(StructType.fromDDL(spec.ddl))

    def read(self, spec: TableSpec, near: DataFrame | None = None) -> DataFrame:
        """Read the spec's columns, pruning partitions by ``near`` if given. A missing table reads as empty."""
        table = self.table(spec.name)
        if not table.exists():
            return empty_dataframe(self.spark, StructType.fromDDL(spec.ddl))
        return table.read(near).select(*spec.columns)

    def check(self, spec: TableSpec, df: DataFrame) -> None:
        """Raise ``ConstraintViolation`` for nulls in required columns, duplicate keys or metros not in the roster."""
        validate(spec, df, self.read(spec.parent) if spec.parent else None)

    def skip_if_loaded(self, spec: TableSpec) -> LoadReport | None:
        """Return a ``skipped`` report if the table has rows, so that a job can exit before expensive work."""
        row_count = self.table(spec.name).count()
        if not row_count:
            return None
        log.info("Skipped %s, which holds %d rows", spec.name, row_count)
        return LoadReport(spec.name, "skipped", row_count, row_count)

    def load_if_empty(self, spec: TableSpec, df: DataFrame) -> LoadReport:
        """Load ``df`` only if the table is missing or empty."""
        if skip_report := self.skip_if_loaded(spec):
            return skip_report
        # Repartition segmented tables first, because each task sorts all its rows by segment before writing.
        output_df = (
            spread_by(spec.conform(df), spec.key[:1])
            if spec.layout.segment_by
            else spec.conform(df)
        )
        rows_written = (
            self.table(spec.name).replace(output_df, partial(self.check, spec)).count()
        )
        log.info("Loaded %d rows into %s", rows_written, spec.name)
        return LoadReport(spec.name, "written", 0, rows_written)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows atomically, matching columns by name. Fails if a key or unique value already exists."""

        def validate_against_existing(new_df: DataFrame) -> None:
            conflicts_df = self.read(spec, new_df).join(
                new_df.select(*spec.key).distinct(), list(spec.key), "left_semi"
            )
            for name in spec.unique:
                conflicts_df = conflicts_df.unionByName(
                    self.read(spec).join(new_df.select(name), name, "left_semi")
                ).distinct()
            self.check(spec, new_df.unionByName(conflicts_df))

        self.table(spec.name).append(spec.conform(df), validate_against_existing)

    def merge(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Upsert rows by key, rewriting only the affected partitions.

        Existing rows were validated on write, so only the incoming rows need validation. Returns a lazily
        evaluated DataFrame of the whole table with each row's ``action``.
        """
        df = materialize(spec.conform(df))
        self.check(spec, df)
        self.create([spec])
        snapshot_df = self.read(spec)
        self.table(spec.name).rewrite(
            df, lambda existing_df: merge_rows(existing_df, df, spec.key).drop("action")
        )
        log.info("Merged a release into %s", spec.name)
        return merge_rows(snapshot_df, df, spec.key).select(*spec.columns, "action")

    def quarantine(self, source: str, rejected_df: DataFrame) -> None:
        """Append a source's rejected rows, each with its ``reason``, to its quarantine table.

        Rows are deduplicated, so redeliveries and job reruns are idempotent. Deduplication reads only the
        partitions that may contain the rejected rows, and avoids shuffling them when ``rejected_df`` is small.
        """
        table = self.table(
            f"{QUARANTINE_DIR}/{source}", Layout(bucket_by=rejected_df.columns[0])
        )
        if not table.version().parts:
            table.append(rejected_df.distinct())
            return
        with staged(rejected_df.distinct(), self.spark) as distinct_df:
            existing_df = null_safe_join(
                table.read(distinct_df), distinct_df, distinct_df.columns, "left_semi"
            )
            table.append(distinct_df.subtract(existing_df.select(*distinct_df.columns)))

    def quarantined(self, source: str) -> DataFrame:
        """Return the quarantined rows for a source."""
        return self.table(f"{QUARANTINE_DIR}/{source}").read()

    def unused_folders(self) -> list[str]:
        """List unreferenced directories for a retention policy to clean up. The library never deletes them."""
        fs = HadoopFileSystem(self.spark, self.location)
        prefixes = ("", f"{QUARANTINE_DIR}/", f"{STREAMS_DIR}/")
        table_names = (
            prefix + name
            for prefix in prefixes
            for name in fs.names(f"{self.location}/{prefix}")
        )
        return [
            folder
            for name in table_names
            for folder in self.table(name).unused_folders()
        ]
