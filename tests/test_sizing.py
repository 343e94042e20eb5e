"""Large inputs are repartitioned beyond the session's shuffle partition count without changing the results."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr

from metropanel.forecasting import ForecastSettings, LinearScorer, backtests
from metropanel.forecasting.backtests import rolling_origin_backtest
from metropanel.forecasting.features import Panel
from metropanel.operators import sizing
from metropanel.operators.merge import merge_rows
from metropanel.operators.temporal import build_scd2_history
from metropanel.scratch import materialize
from metropanel.warehouse.schema import HOME_VALUES
from metropanel.warehouse.validation import ConstraintViolation, validate
from tests.builders import largest_partition_share, collect_sorted


@pytest.fixture(scope="module")
def values(spark):
    columns = (
        "id div 14 AS metro_id",
        "last_day(add_months(date '2020-01-31', int(id % 14))) AS date",
        "'all_homes' AS home_type",
        "100 + sqrt(id) AS zhvi_value",
    )
    return materialize(spark.range(14 * 500).selectExpr(*columns))


@pytest.fixture
def count_as_large(spark, values, monkeypatch):
    """Provide a function that lowers the bytes per task so ``values`` spans many tasks, and returns the task count."""

    def reduce_task_size():
        num_tasks = 24 + spark.sparkContext.defaultParallelism
        monkeypatch.setattr(
            sizing,
            "FILE_BYTES_PER_TASK",
            sizing.estimate_input_bytes(values) // num_tasks,
        )
        return num_tasks

    return reduce_task_size


def assert_evenly_distributed(build_df, count_as_large):
    expected = collect_sorted(build_df())
    count_as_large()
    assert collect_sorted(build_df()) == expected
    assert largest_partition_share(build_df()) < 0.08


def test_rolling_origin_backtest_repartitions_large_input(values, count_as_large):
    assert_evenly_distributed(
        lambda: rolling_origin_backtest(Panel.of_all_homes(values), LinearScorer()),
        count_as_large,
    )


def test_feature_generation_repartitions_large_input(values, count_as_large):
    assert_evenly_distributed(Panel.of_all_homes(values).features, count_as_large)


def test_backtest_actuals_join_repartitions_large_input(
    values, count_as_large, large_data_plans, monkeypatch
):
    monkeypatch.setattr(
        backtests, "fit_if_possible", lambda *_: LinearScorer({"lag_1": 1.0})
    )
    panel = Panel.of_all_homes(values)
    settings = ForecastSettings(lags=(1,), horizon=6, holdout_months=3)
    assert_evenly_distributed(
        lambda: backtests.backtest_model(panel, panel.features(settings), settings),
        count_as_large,
    )


def test_backtest_joins_only_series_tails_without_dropping_actuals(values, monkeypatch):
    scorer = LinearScorer({"lag_1": 1.0})
    settings = ForecastSettings(lags=(1,), horizon=6, holdout_months=3)
    monkeypatch.setattr(backtests, "fit_if_possible", lambda *_: scorer)
    monkeypatch.setattr(
        backtests, "spread_by", repartition_spy := Mock(wraps=sizing.spread_by)
    )
    full_panel = Panel.of_all_homes(values)
    backtests.backtest_model(full_panel, full_panel.features(settings), settings)
    # Each series contributes two rows for its last known change and four after the November 28 cutoff.
    assert repartition_spy.call_args.args[0].count() == 500 * (2 + 4)

    sparse_col = expr(
        "CASE pmod(xxhash64(metro_id, date), 9) WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE zhvi_value END"
    )
    panel = Panel.of_all_homes(values.withColumn("zhvi_value", sparse_col))
    backtest_df = backtests.backtest_model(panel, panel.features(settings), settings)
    train_panel = panel.where(col("date") <= backtest_df.first().cutoff)
    actuals_df = panel.rows.selectExpr(
        "metro_id", "date AS forecast_date", "zhvi_value AS actual_value"
    )
    expected_df = backtests.forecast(train_panel, scorer, settings).join(
        actuals_df, ["metro_id", "forecast_date"], "left"
    )
    assert set(backtest_df.drop("cutoff").collect()) == set(expected_df.collect())
    assert backtest_df.count() == expected_df.count()
    assert not backtest_df.where(
        "forecast_date <= cutoff AND actual_value > 0"
    ).isEmpty()


def test_merge_repartitions_large_input(values, count_as_large):
    source_df = values.withColumn("metro_id", col("metro_id") + 250)
    assert_evenly_distributed(
        lambda: merge_rows(values, source_df, ["metro_id", "date", "home_type"]),
        count_as_large,
    )


def test_scd2_history_repartitions_large_input(values, count_as_large):
    assert_evenly_distributed(
        lambda: build_scd2_history(values, ["metro_id"], "date", "zhvi_value"),
        count_as_large,
    )


def test_key_validation_repartitions_large_input(spark, values, count_as_large):
    num_tasks = count_as_large()
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "key check")
    with pytest.raises(ConstraintViolation) as exc_info:
        validate(
            HOME_VALUES,
            values.union(values.where("metro_id = 3")),
            spark.range(499).toDF("metro_id"),
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert exc_info.value.problems == {"repeated_key": 14, "unknown_metro": 1}
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup("key check")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= num_tasks
    )
