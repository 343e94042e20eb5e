"""Start streaming queries and await their termination."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from metropanel.warehouse.store import STREAMS_DIR, Warehouse


def start(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows and batch ID to ``process_batch``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped; otherwise it
    terminates after processing all available data. A batch may be replayed after a restart. The checkpoint
    is stored inside the warehouse, under ``name``, because it is only valid together with those tables.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.location}/{STREAMS_DIR}/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
