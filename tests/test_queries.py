"""Built-in queries expressible in SQL must match their reference SQL on generated and edge-case data."""

import importlib
import math

import pytest
from pyspark.sql import DataFrameWriter
from metropanel.plans import markets, markets_sql
from tests.compare import run_sql

# Physical operators that do not scale to large tables.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def inspected_writes():
    """Check the plan of every Parquet write, since a job often returns only a scan of its own output."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


def test_approx_change_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    changes_by_group = {
        (row["home_type"], row["date"]): row["changes"]
        for row in run_sql(data_dir, markets_sql.SORTED_CHANGES).to_pylist()
    }
    estimates = markets.approx_change_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(changes_by_group)
    for row in estimates:
        changes = changes_by_group[row.home_type, row.date]
        assert row.changes == len(changes)
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = max(1, math.floor((quantile - 0.01) * len(changes)))
            max_rank = min(
                len(changes), math.ceil((quantile + 0.01) * len(changes) + 1)
            )
            assert changes[min_rank - 1] <= estimate <= changes[max_rank - 1]
