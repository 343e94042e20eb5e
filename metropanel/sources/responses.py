"""Read and parse economic data service responses, each a JSON document containing a full series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from metropanel.operators.merge import get_latest_per_key
from metropanel.sources.feeds import RESPONSES

RESPONSE_ORDER = ("fetched_at", "response_id")
OBSERVATION_SCHEMA = "struct<date: string, value: string>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_responses(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read responses stored one per row or, with the ``documents`` format, one per file.

    Document files are named after their series, like ``MORTGAGE30US.json`` or ``MORTGAGE30US.2025-06.json``,
    and their modification time is used as ``fetched_at``.
    """
    if file_format != "documents":
        return RESPONSES.read(spark, path, file_format)
    epoch_offset = (
        col("_metadata.file_modification_time")
        .cast("decimal(18,6)")
        .cast("interval second")
    )
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("response_id"),
        substring_index("_metadata.file_name", ".", 1).alias("series_id"),
        (lit("1970-01-01").cast("timestamp_ntz") + epoch_offset).alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each body, adding ``observations`` (with string fields) and a ``status``.

    The status is ``unreadable`` (not a JSON object), ``no_observations`` (no such array), ``empty`` or
    ``ok``. The last two are valid; for the others ``observations`` is null.
    """
    typed_df = _with_column_evaluated_once(
        responses_df,
        "_typed",
        _parse_json_object(col("body"), f"array<{OBSERVATION_SCHEMA}>"),
    )
    # Reparse only the failed bodies as variant, to distinguish malformed JSON from a schema mismatch.
    variant_df = _with_column_evaluated_once(
        typed_df,
        "_loose",
        when(col("_typed").isNull(), _parse_json_object(col("body"), "variant")),
    )
    elements = try_variant_get("_loose.observations", "$", "array<variant>")
    fallback_observations = transform(
        elements,
        lambda element: struct(
            *(
                try_variant_get(element, f"$.{name}", "string").alias(name)
                for name in ("date", "value")
            )
        ),
    )
    observations = col("observations")
    status = (
        when(col("_typed").isNull() & col("_loose").isNull(), "unreadable")
        .when(observations.isNull(), "no_observations")
        .when(size(observations) == 0, "empty")
        .otherwise("ok")
    )
    parsed_df = variant_df.withColumn(
        "observations", coalesce("_typed.observations", fallback_observations)
    )
    return parsed_df.select(
        *responses_df.columns, "observations", status.alias("status")
    )


def get_valid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses that have an observations array, dropping ``body`` and ``status``."""
    return parsed_df.where(col("observations").isNotNull()).drop("body", "status")


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return invalid responses in their raw form, with their status as the ``reason``."""
    return (
        parsed_df.where(col("observations").isNull())
        .drop("observations")
        .withColumnRenamed("status", "reason")
    )


def clear_parsed_bodies(parsed_df: DataFrame) -> DataFrame:
    """Null out successfully parsed bodies before staging, since they account for most of the data size."""
    return parsed_df.withColumn("body", when(col("observations").isNull(), col("body")))


def drop_superseded_responses(parsed_df: DataFrame) -> DataFrame:
    """Keep the latest valid response per series and deduplicate invalid responses.

    Ties on fetch time are broken by the highest response ID.
    """
    keyed_df = clear_parsed_bodies(parsed_df).withColumn(
        "_apart", when(isnull("observations"), col("response_id"))
    )
    return get_latest_per_key(keyed_df, ["series_id", "_apart"], RESPONSE_ORDER).drop(
        "_apart"
    )


def flatten(
    responses_df: DataFrame,
    id_columns: Sequence[str] = ("response_id", "series_id", "fetched_at"),
) -> DataFrame:
    """Explode to one row per observation: ``id_columns``, a 1-based ``ordinal``, and string ``date`` and ``value``."""
    exploded_df = responses_df.select(
        *id_columns, posexplode("observations").alias("place", "element")
    )
    return exploded_df.select(
        *id_columns,
        (col("place") + 1).alias("ordinal"),
        "element.date",
        "element.value",
    )


def _parse_json_object(body: Column, observations_type: str) -> Column:
    """Parse the body into a struct with ``observations``; null unless it is a single object matching the schema.

    ``from_json`` ignores content after the first value, so the body is wrapped in an array between two sentinels.
    These hold a hash of the body, so it cannot forge them, and keep their positions only if it is a single value.
    """
    schema = f"documents array<struct<observations: {observations_type}, seal: string>>, failure string"
    body_hash = xxhash64(body).cast("string")
    sentinel = to_json(struct(body_hash.alias("seal")))
    envelope = concat(
        lit('{"documents":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        envelope,
        schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "failure"},
    )

    def unwrap(result: Column) -> Column:
        documents = result["documents"]
        sentinels_match = (get(documents, 0)["seal"] == body_hash) & (
            get(documents, 2)["seal"] == body_hash
        )
        return when(
            result["failure"].isNull() & sentinels_match & (size(documents) == 3),
            get(documents, 1),
        )

    return get(transform(array(parsed), unwrap), 0)


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, so predicate pushdown does not duplicate its expression."""
    return df.withColumn(name, explode(array(expr)))
