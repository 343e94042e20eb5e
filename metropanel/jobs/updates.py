"""Incremental home value updates between releases. Input is unvalidated and may be late, duplicated or corrected.

Keys must match exactly: case, spaces and the day of the month are significant, and an empty string is not null.
Updates can be heavily skewed toward one metro or key, so they are aggregated per key or salted before any join.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from metropanel.operators.constraints import (
    find_incomplete_rows,
    has_any_null,
    find_orphan_keys,
    find_duplicate_keys,
)
from metropanel.operators.merge import get_latest_per_key
from metropanel.operators.skew import join_distinct, filter_by_values
from metropanel.scratch import materialize, staged
from metropanel.session import run_concurrently
from metropanel.sources.feeds import UPDATES
from metropanel.warehouse import Warehouse
from metropanel.warehouse.schema import HOME_VALUES, ROSTER

log = logging.getLogger(__name__)

KEY = list(HOME_VALUES.key)
# Columns that order updates by recency. A stored row keeps both values from the last update applied to it, even
# if a release has since revised its home value.
PRECEDENCE_COLUMNS = {"published_at": "timestamp_ntz", "update_id": "bigint"}

Audit = Callable[[Warehouse, DataFrame], DataFrame]


def get_rejected_updates(updates: DataFrame, roster: DataFrame) -> DataFrame:
    """Return invalid updates with a ``reason`` of ``missing_key`` or ``unknown_metro``."""
    incomplete = updates.where(has_any_null(KEY)).withColumn(
        "reason", lit("missing_key")
    )
    unmatched = filter_by_values(
        updates.where(~has_any_null(KEY)),
        "metro_id",
        find_orphan_keys(updates, roster, "metro_id"),
    )
    return incomplete.unionByName(unmatched.withColumn("reason", lit("unknown_metro")))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-null key, even if it retracts the value. Supports streaming input."""
    complete = updates.where(~has_any_null(KEY)).select(
        *HOME_VALUES.columns, *PRECEDENCE_COLUMNS
    )
    return get_latest_per_key(complete, KEY, list(PRECEDENCE_COLUMNS))


def get_latest_valid_updates(updates: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the latest update per key for metros on the roster. Supports streaming input."""
    return get_latest_updates(updates).join(
        roster.select("metro_id"), "metro_id", "left_semi"
    )


def with_precedence_columns(home_values: DataFrame) -> DataFrame:
    """Add any missing ``PRECEDENCE_COLUMNS`` as nulls. The table does not have them until its first update."""
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in PRECEDENCE_COLUMNS.items()
        if name not in home_values.columns
    }
    return home_values.withColumns(missing_columns).select(
        *HOME_VALUES.columns, *PRECEDENCE_COLUMNS
    )


def get_home_values_with_lineage(
    warehouse: Warehouse, near: DataFrame | None = None
) -> DataFrame:
    """Return stored home values with their last update's ``published_at`` and ``update_id``, null if never updated."""
    table = warehouse.table(HOME_VALUES.name)
    return with_precedence_columns(
        table.read(near) if table.exists() else warehouse.read(HOME_VALUES)
    )


def get_applied_updates(
    warehouse: Warehouse, near: DataFrame | None = None
) -> DataFrame:
    """Return the stored home values that have had an update applied."""
    updated = get_home_values_with_lineage(warehouse, near).dropna(
        "all", subset=list(PRECEDENCE_COLUMNS)
    )
    return updated.select(*HOME_VALUES.columns, "update_id", "published_at")


def merge_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert the latest valid update for each key, and quarantine invalid updates.

    An update is applied only if it is newer than the last one applied to its key. Streaming ingestion also uses
    this function, so updates can arrive by batch or stream, in any order, before or after a refresh.
    """
    roster = warehouse.read(ROSTER)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.quarantine(
                UPDATES.name, get_rejected_updates(updates, roster)
            ),
            lambda: _upsert_newer(warehouse, get_latest_valid_updates(updates, roster)),
        ],
    )


def append_new_values(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Append the first update for each new key and quarantine the rest. Existing rows are never overwritten.

    Returns every distinct update with the first ``outcome`` that applies: ``missing_key``,
    ``unknown_metro``, ``already_stored``, ``duplicate_key`` or ``appended``.
    """
    key_status = (
        updates.where(~has_any_null(KEY))
        .groupBy(*KEY)
        .agg(F.min("update_id").alias("first_id"))
        .join(
            warehouse.read(HOME_VALUES).select(*KEY, lit(True).alias("stored")),
            KEY,
            "left",
        )
        .join(warehouse.read(ROSTER), "metro_id", "left_semi")
    )
    outcome = (
        when(has_any_null(KEY), "missing_key")
        .when(col("first_id").isNull(), "unknown_metro")
        .when(col("stored"), "already_stored")
        .when(col("update_id") > col("first_id"), "duplicate_key")
        .otherwise("appended")
    )
    classified = materialize(
        join_distinct(updates, key_status, KEY, "left").select(
            *updates.columns, outcome.alias("outcome")
        )
    )
    is_new = col("outcome") == "appended"
    warehouse.quarantine(
        UPDATES.name, classified.where(~is_new).withColumnRenamed("outcome", "reason")
    )
    warehouse.append(HOME_VALUES, classified.where(is_new))
    return classified


def audit_and_append(
    warehouse: Warehouse, updates: DataFrame, audit: Audit
) -> DataFrame:
    """Append the updates unchanged, or write nothing if ``audit`` finds violations. Returns the violations.

    Even if the audit passes, the table's other constraints are enforced and may raise ``ConstraintViolation``.
    """
    violations = materialize(audit(warehouse, updates))
    if violations.isEmpty():
        warehouse.append(HOME_VALUES, updates)
    else:
        log.warning("Refused the updates: %s has findings", audit.__name__)
    return violations


def clashing_keys(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Return the keys an append would duplicate. ``distinct_values`` separates harmless duplicates from conflicts."""
    incoming = HOME_VALUES.conform(updates).withColumn("is_stored", lit(False))
    # Stored keys are unique, so only those that also appear in the updates can be duplicated.
    existing = warehouse.read(HOME_VALUES).join(
        incoming.select(*KEY).distinct(), KEY, "left_semi"
    )
    return find_duplicate_keys(
        existing.withColumn("is_stored", lit(True)).unionByName(incoming),
        KEY,
        count_if("is_stored").alias("stored_rows"),
        count_if(~col("is_stored")).alias("incoming_rows"),
        count_distinct("zhvi_value").alias("distinct_values"),
    ).drop("copies")


def incomplete_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Return updates with nulls in required columns, with their ``missing_columns`` and row count (``copies``)."""
    incomplete = find_incomplete_rows(updates, HOME_VALUES.required)
    return incomplete.groupBy("update_id", "missing_columns").agg(
        count("*").alias("copies")
    )


def unknown_metros(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Return metro IDs referenced by updates but missing from the roster, with details for tracing the updates."""
    return find_orphan_keys(
        updates,
        warehouse.read(ROSTER),
        "metro_id",
        count_distinct("update_id").alias("updates"),
        F.min("update_id").alias("first_update_id"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _upsert_newer(warehouse: Warehouse, latest_updates: DataFrame) -> None:
    with staged(latest_updates) as staged_updates:
        warehouse.table(HOME_VALUES.name).keep_greatest(
            staged_updates, KEY, list(PRECEDENCE_COLUMNS)
        )
