"""Readers for CSV files whose schema is derived from the header row."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace

from metropanel.sources.feeds import file_stream_options

# RFC 4180 quoting. A malformed row, or a header that differs from the first file's, fails the job.
STRICT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}

# Whether quoted fields contain line breaks: "true" or "false". If unset, an extra scan detects this per file.
LINE_BREAKS_SETTING = "spark.metropanel.csv.lineBreaks"

ColumnTypes = Callable[[Sequence[str]], Sequence[str]]


def read_csv(
    spark: SparkSession, path: str, encoding: str, column_types: ColumnTypes
) -> DataFrame:
    """Read CSV files, deriving column types from the header instead of inferring them from the data.

    A large file is split across tasks unless it contains a multiline field, which makes that file unsplittable.
    """
    schema = _schema_from_header(spark, path, encoding, column_types)

    def read(multiline: bool | str) -> DataFrame:
        return spark.read.options(
            **STRICT_CSV_OPTIONS, encoding=encoding, multiLine=multiline
        ).csv(path, schema)

    if multiline_setting := spark.conf.get(LINE_BREAKS_SETTING, None):
        return read(multiline_setting)
    file_path = col("_metadata.file_path")
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    # This collects at most the paths that Spark has just listed. Filtering on them prunes entire files.
    multiline_files = (
        spark.read.text(path)
        .where(quote_count.bitwiseAND(1) == 1)
        .select(file_path)
        .distinct()
        .collect()
    )
    if not multiline_files:
        return read(False)
    has_line_breaks = file_path.isin([name for (name,) in multiline_files])
    return read(False).where(~has_line_breaks).union(read(True).where(has_line_breaks))


def stream_csv(
    spark: SparkSession,
    path: str,
    encoding: str,
    column_types: ColumnTypes,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream CSV files as they arrive. At least one file must already exist to provide the header.

    Future files cannot be inspected, so files are split only if ``LINE_BREAKS_SETTING`` is set to "false".
    """
    options = {
        **STRICT_CSV_OPTIONS,
        **file_stream_options(files_per_batch),
        "encoding": encoding,
    }
    reader = spark.readStream.options(
        **options, multiLine=spark.conf.get(LINE_BREAKS_SETTING, "true")
    )
    return reader.csv(path, _schema_from_header(spark, path, encoding, column_types))


def _schema_from_header(
    spark: SparkSession, path: str, encoding: str, column_types: ColumnTypes
) -> str:
    header = (
        spark.read.options(**STRICT_CSV_OPTIONS, encoding=encoding).csv(path).columns
    )
    escaped = (name.replace("`", "``") for name in header)
    return ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in zip(escaped, column_types(header), strict=True)
    )
