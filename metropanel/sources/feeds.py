"""Batch and streaming readers for the three fixed-schema file feeds."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def file_stream_options(files_per_batch: int | None) -> dict:
    """Return options for a streaming file source.

    Raises ``maxFileAge``, because by default Spark skips late files more than a week older than the newest file.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


class Feed(NamedTuple):
    """An input feed's name, schema and default file format. JSON files hold one record per line."""

    name: str
    ddl: str
    file_format: str

    def read(
        self, spark: SparkSession, path: str, file_format: str | None = None
    ) -> DataFrame:
        """Read all rows under ``path``. A file that does not match the schema fails the job."""
        return spark.read.load(
            path, file_format or self.file_format, self.ddl, mode="FAILFAST"
        )

    def stream(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        file_format: str | None = None,
    ) -> DataFrame:
        """Stream existing and newly arriving files under ``path``."""
        options = file_stream_options(files_per_batch)
        return spark.readStream.load(
            path, file_format or self.file_format, self.ddl, mode="FAILFAST", **options
        )


RESPONSES = Feed(
    "series_responses",
    "response_id bigint, series_id string, fetched_at timestamp_ntz, body string",
    "json",
)
OBSERVATIONS = Feed(
    "series_observations",
    "series_id string, fetched_at timestamp_ntz, date string, value string",
    "parquet",
)
UPDATES = Feed(
    "home_value_updates",
    "update_id bigint, metro_id bigint, date date, home_type string, zhvi_value double, "
    "published_at timestamp_ntz, received_at timestamp_ntz",
    "parquet",
)
FEEDS = (RESPONSES, OBSERVATIONS, UPDATES)
