"""Cleaned tables covering all economic series, not just the two in the macro table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from metropanel.functions.parsing import strict_date, strict_number
from metropanel.scratch import staged
from metropanel.sources import responses
from metropanel.sources.feeds import OBSERVATIONS, RESPONSES
from metropanel.sources.observations import (
    get_latest_observations,
    find_malformed_dates,
)
from metropanel.warehouse import Warehouse

LATEST_TABLE = "latest_observations"
FLATTENED_TABLE = "response_observations"


def store_latest_observations(
    warehouse: Warehouse, raw_observations: DataFrame
) -> DataFrame:
    """Store the most recently fetched value for each series and date, and quarantine rows with malformed dates."""
    warehouse.quarantine(OBSERVATIONS.name, find_malformed_dates(raw_observations))
    return warehouse.table(LATEST_TABLE).replace(
        get_latest_observations(raw_observations)
    )


def store_response_observations(
    warehouse: Warehouse, raw_responses: DataFrame
) -> DataFrame:
    """Store one typed row per observation in the valid responses, and quarantine invalid responses.

    Responses are deduplicated by ``response_id``. Observations are not filtered: malformed dates or values become null.
    """
    with staged(
        responses.clear_parsed_bodies(responses.parse_responses(raw_responses))
    ) as parsed:
        warehouse.quarantine(RESPONSES.name, responses.get_rejected_responses(parsed))
        flattened = responses.flatten(
            responses.get_valid_responses(parsed).dropDuplicates(["response_id"])
        )
        typed = flattened.withColumns(
            {"date": strict_date(col("date")), "value": strict_number(col("value"))}
        )
        return warehouse.table(FLATTENED_TABLE).replace(typed)
