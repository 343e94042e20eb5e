"""A versioned Parquet table with atomic commits.

Spark's built-in overwrite and append leave a mix of old and new files when interrupted, and its Parquet
tables do not support ``MERGE``. Here each write is staged in a new directory and becomes visible only once
a commit record lists its partitions. Updates are copy-on-write per partition, so reads are always plain
scans and in-flight readers keep their snapshot. A table supports one writer at a time; a concurrent writer
that started from the same version fails instead of overwriting the first commit.
"""

import math
import operator
from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, pmod, rank, row_number
from pyspark.sql.types import StructField, StructType

from metropanel.files import HadoopFileSystem, ManagedDirectory
from metropanel.operators.joins import null_safe_join
from metropanel.operators.sizing import (
    estimate_input_bytes,
    estimate_shuffle_partitions,
)
from metropanel.scratch import staged, write_and_read
from metropanel.warehouse.layout import MAX_BUCKETS, Layout, Part
from metropanel.warehouse.log import RecordLog

WRITE_PREFIX = "rows"
PART_COLUMN = "_part"
# Target bucket size. Buckets are split once they reach twice this size.
BUCKET_BYTES = 128 << 20
SLICES_PER_PART = 32
# An append compacts the affected partitions once a bucket has more than this many, to limit small files.
MOST_APPENDS = 16

# Validation callback that receives the staged rows and raises to abort the write.
Check = Callable[[DataFrame], None]


class Version(NamedTuple):
    number: int
    schema: StructType
    layout: Layout
    parts: list[Part]

    def followed_by(self, schema: StructType, parts: list[Part]) -> "Version":
        return Version(self.number + 1, schema, self.layout, parts)


class Table:
    """The table stored at ``location``. ``layout`` applies only if the table does not exist yet."""

    def __init__(self, spark: SparkSession, location: str, layout: Layout = Layout()):
        self.spark = spark
        self.location = location
        self._layout = layout
        self._files = HadoopFileSystem(spark, location)
        self._versions = RecordLog(self._files, f"{location}/_versions")

    def version(self) -> Version:
        """Return the current version, numbered 0 if the table does not exist."""
        number, record = self._versions.latest()
        if record is None:
            return Version(0, StructType(), self._layout, [])
        parts = [Part(*part) for part in record["parts"]]
        return Version(
            number,
            StructType.fromJson(record["schema"]),
            Layout(*record["layout"]),
            parts,
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.version().parts else 0

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current version with its merged schema. Older rows have nulls in columns added later.

        If ``near`` is given, scan only the partitions that may contain rows matching it on the layout columns.
        """
        current = self.version()
        if not current.number:
            raise FileNotFoundError(f"There is no table at {self.location}.")
        parts = (
            current.parts
            if near is None
            else current.layout.parts_near(current.parts, near)
        )
        return self._scan(current._replace(parts=parts))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.start_from(schema, [])

    def start_from(self, schema: StructType, parts: Sequence[Part]) -> None:
        """Create the table as a shallow clone of existing Parquet files, which are never copied or modified."""
        shared_parts = [
            part._replace(
                path=HadoopFileSystem(self.spark, part.path).absolute(part.path)
            )
            for part in parts
        ]
        self._commit(Version(1, schema, self._layout, shared_parts))

    def parts(self) -> list[Part]:
        """Return the current partitions with their full paths."""
        return [part._replace(path=self._path(part)) for part in self.version().parts]

    def replace(self, rows: DataFrame, check: Check | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return them as stored."""
        staged_version = self._stage(self.version(), rows, check=check)
        self._commit(staged_version)
        return self._scan(staged_version)

    def append(self, rows: DataFrame, check: Check | None = None) -> DataFrame:
        """Append ``rows`` and return them as stored."""
        current = self.version()
        schema = _merge_schemas(current.schema, rows.schema)
        staged_version = self._stage(current, rows, check=check)
        appended_df = self._scan(staged_version)
        if staged_version.parts or not current.number:
            self._commit(
                current.followed_by(schema, current.parts + staged_version.parts)
            )
        parts_per_bucket = Counter(part.place for part in current.parts)
        if any(
            parts_per_bucket[part.place] >= MOST_APPENDS
            for part in staged_version.parts
        ):
            self.rewrite(appended_df, lambda df: df.hint("rebalance"))
        return appended_df

    def rewrite(
        self, near: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the partitions matching ``near`` with ``transform(read(near))``, leaving the others untouched."""
        current = self.version()
        affected_parts = current.layout.parts_near(current.parts, near)
        transformed_df = transform(self._scan(current._replace(parts=affected_parts)))
        schema = _merge_schemas(current.schema, transformed_df.schema)
        staged_version = self._stage(
            current,
            transformed_df,
            max((part.buckets for part in affected_parts), default=1),
        )
        self._commit(
            current.followed_by(
                schema,
                sorted(set(current.parts) - set(affected_parts)) + staged_version.parts,
            )
        )

    def upsert(
        self, rows: DataFrame, key: Sequence[str], clear: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows that match on ``key`` using null-safe equality.

        Existing rows whose key is in ``clear`` are also deleted, even without a replacement. The changes are
        staged first so that Spark knows their size and can avoid shuffling existing rows for a small update.
        """
        self._create_for(rows, key)
        flagged_df = rows.withColumn("_stays", lit(True))
        if clear is not None:
            flagged_df = flagged_df.unionByName(
                clear.select(*key), allowMissingColumns=True
            )
        with staged(flagged_df, self.spark) as changes_df:
            keys_df = changes_df.select(*key)
            new_df = changes_df.where("_stays").drop("_stays")
            if not keys_df.isEmpty():
                self.rewrite(
                    keys_df,
                    lambda df: null_safe_join(
                        df, keys_df, key, "left_anti"
                    ).unionByName(new_df, True),
                )

    def keep_greatest(
        self, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        """Upsert the greatest row per key by the ``order`` columns (nulls lowest) if it outranks the existing row.

        An existing row whose ``order`` columns are all null is always replaced. ``rows`` should already be stored
        or staged. It is shuffled once with the affected partitions, so that each task writes a slice of one
        bucket. If no incoming row is accepted, no new version is committed.
        """
        self._create_for(rows, key)
        if rows.isEmpty():
            return
        current = self.version()
        layout = current.layout
        schema = _merge_schemas(current.schema, rows.schema)
        affected_parts = layout.parts_near(current.parts, rows)
        existing_df = self._scan(current._replace(schema=schema, parts=affected_parts))
        buckets = max((part.buckets for part in affected_parts), default=1)
        bucket_keys = {(part.bucket, part.buckets) for part in affected_parts}
        num_affected_buckets = min(
            buckets,
            sum(buckets // bucket_count for _, bucket_count in bucket_keys) or 1,
        )
        size_ratio = estimate_input_bytes(existing_df, rows) // (
            BUCKET_BYTES * num_affected_buckets
        )
        if layout.bucket_by and size_ratio >= 2:
            new_bucket_count = min(buckets << size_ratio.bit_length(), MAX_BUCKETS)
            buckets, num_affected_buckets = (
                new_bucket_count,
                num_affected_buckets * new_bucket_count // buckets,
            )
        num_partitions = estimate_shuffle_partitions(existing_df, rows)
        num_slices = math.ceil(
            (num_partitions or self.spark.sparkContext.defaultParallelism)
            / num_affected_buckets
        )
        slice_id = layout.bucket(buckets) * num_slices + pmod(
            F.hash(*(layout.columns or key)), lit(num_slices)
        )

        is_incoming = col("_offered")
        combined_df = existing_df.withColumn("_offered", lit(False)).unionByName(
            rows.withColumn("_offered", lit(True)), True
        )
        combined_df = combined_df.withColumn("_slice", slice_id.cast("int"))
        repartitioned_df = (
            combined_df.repartitionById(num_affected_buckets * num_slices, "_slice")
            if num_partitions
            else combined_df.repartition("_slice")
        )
        order_is_null = reduce(operator.and_, (col(name).isNull() for name in order))
        window = Window.partitionBy("_slice", *key).orderBy(
            *map(desc, order), is_incoming != order_is_null
        )
        # Existing rows with the same key that tie in the ordering are kept or dropped together.
        should_keep = (row_number().over(window) == 1) | (
            ~is_incoming & (rank().over(window) == 1)
        )
        merged_df = repartitioned_df.withColumn("_stays", should_keep).where("_stays")
        observation = Observation()
        observed_df = merged_df.observe(
            observation, count_if(is_incoming).alias("taken")
        ).select(*schema.names)
        folder, staged_version = self._stage_once(
            current, observed_df, buckets, gathered=True
        )
        if not observation.get["taken"]:
            folder.discard()
            return
        self._commit(
            current.followed_by(
                schema,
                sorted(set(current.parts) - set(affected_parts)) + staged_version.parts,
            )
        )

    def compact(self) -> str:
        """Compact the table into a single directory that any Parquet reader can use, and return its path."""
        parts = self.version().parts
        if len(parts) == 1:
            return self._path(parts[0])
        folder = f"{self.location}/{_get_write_dir(parts[-1]) if parts else 'empty'}"
        if not parts:
            self._files.make_folder(folder)
        elif {part.path for part in self.parts()} != {
            f"{folder}/{name}" for name in self._part_names(folder)
        }:
            self.replace(self.read())
            return self.compact()
        return folder

    def rearrange(self, write_fn: Callable[[DataFrame, str], None]) -> str:
        """Compact the table like :meth:`compact`, using ``write_fn`` to write the new directory in a custom layout."""
        current = self.version()
        folder = ManagedDirectory(self.spark, self.location, WRITE_PREFIX)
        write_fn(self._scan(current), folder.path)
        self._commit(current.followed_by(current.schema, [Part(folder.name)]))
        return folder.path

    def unused_folders(self) -> list[str]:
        """List directories from old versions and aborted writes. Safe to delete once no job is reading or writing."""
        parts = self.version().parts
        active_paths = {part.path for part in parts}
        active_write_dirs = set(map(_get_write_dir, parts))
        unused_paths = []
        for write_dir in (
            name
            for name in self._files.names(self.location)
            if name.startswith(f"{WRITE_PREFIX}-")
        ):
            part_paths = (
                f"{write_dir}/{name}"
                for name in self._part_names(f"{self.location}/{write_dir}")
            )
            unused_paths += (
                [path for path in part_paths if path not in active_paths]
                if write_dir in active_write_dirs
                else [write_dir]
            )
        return [f"{self.location}/{path}" for path in unused_paths]

    def _create_for(self, rows: DataFrame, key: Sequence[str]) -> None:
        if missing_columns := set(self.version().layout.columns) - set(key):
            raise ValueError(
                f"A key of {self.location} must include {sorted(missing_columns)}, which place its rows."
            )
        self.create(_merge_schemas(self.version().schema, rows.schema))

    def _stage(
        self,
        current: Version,
        rows: DataFrame,
        buckets: int = 1,
        check: Check | None = None,
    ) -> Version:
        """Stage ``rows`` in a new directory, splitting oversized buckets, and return a version with only those rows."""
        folder, staged_version = self._stage_once(current, rows, buckets, check)
        if staged_version.parts:
            size_ratio = folder.size() // (
                BUCKET_BYTES * len({part.bucket for part in staged_version.parts})
            )
            if not current.layout.bucket_by or size_ratio < 2 or buckets == MAX_BUCKETS:
                return staged_version
            new_bucket_count = min(buckets << size_ratio.bit_length(), MAX_BUCKETS)
            _, staged_version = self._stage_once(
                current, self._scan(staged_version), new_bucket_count
            )
        folder.discard()
        return staged_version

    def _stage_once(
        self,
        current: Version,
        rows: DataFrame,
        buckets: int,
        check: Check | None = None,
        gathered: bool = False,
    ) -> tuple[ManagedDirectory, Version]:
        folder = ManagedDirectory(self.spark, self.location, WRITE_PREFIX)
        try:
            staged_version = current.followed_by(
                rows.schema,
                self._write(rows, folder, current.layout, buckets, gathered),
            )
            if check:
                check(self._scan(staged_version))
        except Exception:
            folder.discard()
            raise
        return folder, staged_version

    def _write(
        self,
        rows: DataFrame,
        folder: ManagedDirectory,
        layout: Layout,
        buckets: int,
        gathered: bool,
    ) -> list[Part]:
        """Write ``rows`` by partition. ``gathered`` skips the shuffle for rows already partitioned by bucket."""
        if not layout.columns:
            return (
                []
                if write_and_read(self.spark, rows, folder.path).isEmpty()
                else [Part(folder.name)]
            )
        keyed_df = rows.withColumn(
            PART_COLUMN, layout.segment() * buckets + layout.bucket(buckets)
        )
        output_df = (
            _repartition_by_part(keyed_df, layout)
            if buckets > 1 and not gathered
            else keyed_df
        )
        output_df.write.partitionBy(PART_COLUMN).parquet(folder.path)
        part_keys = {
            name: divmod(int(name.partition("=")[2]), buckets)
            for name in self._part_names(folder.path)
        }
        return [
            Part(
                f"{folder.name}/{name}",
                segment if layout.segment_by else None,
                bucket,
                buckets,
            )
            for name, (segment, bucket) in part_keys.items()
        ]

    def _scan(self, version: Version) -> DataFrame:
        """Union one scan per segment, each with a segment predicate so Spark can prune scans that a filter excludes."""
        scans = []
        for segment in dict.fromkeys(part.segment for part in version.parts):
            paths = (
                self._path(part) for part in version.parts if part.segment == segment
            )
            df = self.spark.read.schema(version.schema).parquet(*paths)
            scans.append(
                df if segment is None else df.where(version.layout.segment() == segment)
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, version.schema)
        )

    def _part_names(self, folder: str) -> list[str]:
        return [
            name
            for name in self._files.names(folder)
            if name.startswith(f"{PART_COLUMN}=")
        ]

    def _path(self, part: Part) -> str:
        """Resolve a partition's path. Owned paths are relative so the table can be moved; shared ones are full URIs."""
        return part.path if ":" in part.path else f"{self.location}/{part.path}"

    def _commit(self, version: Version) -> None:
        record = {
            "schema": version.schema.jsonValue(),
            "layout": version.layout,
            "parts": version.parts,
        }
        self._versions.write(version.number, record)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).where(lit(False))


def _repartition_by_part(df: DataFrame, layout: Layout) -> DataFrame:
    """Repartition to colocate the rows of each output partition.

    Segmented tables have many rows and compress so well in a shuffle that size-based rebalancing leaves each task
    millions of rows to sort. Their partitions are salted with a hash of the first column instead.
    """
    if layout.segment_by and (num_partitions := estimate_shuffle_partitions(df)):
        return df.repartition(
            num_partitions,
            PART_COLUMN,
            pmod(F.hash(df.columns[0]), lit(SLICES_PER_PART)),
        )
    return df.hint("rebalance", PART_COLUMN)


def _get_write_dir(part: Part) -> str:
    return part.path.partition("/")[0]


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raises ``TypeError`` if a column's type differs."""
    column_types = {field.name: field.dataType for field in existing}
    for field in incoming:
        expected_type = column_types.setdefault(
            field.name, field.dataType
        ).simpleString()
        if expected_type != field.dataType.simpleString():
            raise TypeError(
                f"Column {field.name} is stored as {expected_type}, not {field.dataType.simpleString()}."
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )
