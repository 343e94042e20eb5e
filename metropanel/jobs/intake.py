"""Shared ingestion steps for wide-format monthly releases."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from metropanel.operators.reshape import unpivot_months
from metropanel.scratch import staged
from metropanel.sources.releases import (
    get_accepted_regions,
    read_release,
    get_rejected_regions,
)
from metropanel.warehouse import Warehouse


@contextmanager
def accepted_release(
    warehouse: Warehouse, release_path: str, source: str
) -> Iterator[DataFrame]:
    """Parse a release's CSV files once, quarantine rejected rows under ``source``, and yield the accepted rows."""
    with staged(read_release(warehouse.spark, release_path)) as release:
        warehouse.quarantine(source, get_rejected_regions(release))
        yield get_accepted_regions(release)


def unpivot_roster_regions(
    regions: DataFrame, roster: DataFrame, value_column: str
) -> DataFrame:
    """Join regions to the roster by exact name and unpivot the months to ``metro_id``, ``date`` and ``value_column``.

    The join runs before the unpivot, while there is still only one row per region.
    """
    matched = regions.join(roster.select("metro_id", "region_name"), "region_name")
    return unpivot_months(matched, ["metro_id"], value_column)
