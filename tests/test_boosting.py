"""Test that gradient boosting on packed rows produces the same model as MLlib. All test data is synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from metropanel.forecasting import ForecastSettings, blocks, boosting, model, runs
from metropanel.forecasting.model import fit_model, predict, get_feature_importances
from metropanel.scratch import materialize
from tests.builders import collect_sorted

FEW_TREES = ForecastSettings(trees=5, max_depth=3)


def make_training_df(spark, num_rows):
    column_names = [*FEW_TREES.lag_columns, "luck"]
    random_columns = {
        name: pmod(xxhash64("id", lit(name)), lit(9973)) / 1e6 for name in column_names
    }
    df = spark.range(num_rows).withColumns(
        {"metro_id": col("id") % 900, "month": col("id") % 12 + 1, **random_columns}
    )
    pct_change = expr("if(lag_6 < 0.0004, -0.05, lag_1) + month / 2000 + luck")
    return materialize(df.withColumn("pct_change", pct_change))


def force_row_packing(monkeypatch):
    monkeypatch.setattr(model, "MOST_UNPACKED_ROWS", 0)
    monkeypatch.setattr(boosting, "FEWEST_ROWS_PER_TASK", 30_000)
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "CACHES_PER_LINEAGE", 2)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("The rows were not packed.")
    )


@pytest.mark.parametrize(("count", "bins"), [(80_000, 256), (3_000, 400)])
def test_packed_fit_matches_mllib_and_releases_cache(
    spark, monkeypatch, tmp_path, count, bins
):
    train_df = make_training_df(spark, count)
    settings = replace(FEW_TREES, max_bins=bins)
    mllib_model = fit_model(train_df, settings)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    force_row_packing(monkeypatch)
    packed_model = runs.fit_and_save(train_df, str(tmp_path / "model"), settings)
    predictions_df = predict(
        packed_model, predict(mllib_model, train_df, "plain"), "packed"
    )
    assert (
        predictions_df.agg(F.max(F.abs(col("plain") - col("packed")))).first()[0]
        < 1e-12
    )
    assert get_feature_importances(packed_model) == pytest.approx(
        get_feature_importances(mllib_model)
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_packed_fit_is_identical_regardless_of_partitioning(spark, monkeypatch):
    force_row_packing(monkeypatch)
    train_df = make_training_df(spark, 2_000)
    settings = replace(FEW_TREES, trees=2)
    single_partition_result, multi_partition_result = (
        collect_sorted(
            predict(fit_model(train_df.repartition(num_partitions), settings), train_df)
        )
        for num_partitions in (1, 3)
    )
    assert single_partition_result == multi_partition_result


def test_passes_after_first_aggregate_at_most_half_the_rows(spark, monkeypatch):
    force_row_packing(monkeypatch)
    original_tally = boosting._Residuals.tally
    row_counts = []

    def tally_spy(*args, **kwargs):
        totals = original_tally(*args, **kwargs)
        row_counts.append(totals[:, 0, 0].sum())
        return totals

    monkeypatch.setattr(boosting._Residuals, "tally", tally_spy)
    fit_model(make_training_df(spark, 2_000), FEW_TREES)
    assert row_counts[0] == 2_000
    assert max(row_counts[1:]) <= 1_000


def test_packed_fit_predicts_label_mean_for_constant_features(spark, monkeypatch):
    force_row_packing(monkeypatch)
    train_df = spark.range(3).withColumns(
        {name: lit(1) for name in FEW_TREES.inputs} | {"pct_change": col("id") / 100}
    )
    assert (
        collect_sorted(
            predict(fit_model(train_df, FEW_TREES), train_df), "predicted_change"
        )
        == [(pytest.approx(0.01),)] * 3
    )


def test_assembles_vectors_only_for_split_threshold_sample(spark, monkeypatch):
    train_df = make_training_df(spark, 40_000).withColumn(
        "lag_1", expr("if(id % 5 = 0, 0, lag_1 - 0.004)")
    )
    settings = replace(FEW_TREES, max_bins=32)
    mllib_model = fit_model(train_df, settings)
    force_row_packing(monkeypatch)
    original_transform = VectorAssembler.transform
    row_counts = []

    def transform_spy(assembler, df):
        row_counts.append(df.count())
        return original_transform(assembler, df)

    monkeypatch.setattr(VectorAssembler, "transform", transform_spy)
    packed_model = fit_model(train_df, settings)
    assert sum(row_counts) < 11_000
    predictions_df = predict(
        packed_model, predict(mllib_model, train_df, "plain"), "packed"
    )
    assert (
        predictions_df.agg(F.max(F.abs(col("plain") - col("packed")))).first()[0]
        < 1e-12
    )


@pytest.mark.parametrize("column", ["input", "label"])
@pytest.mark.parametrize("value", [None, np.nan, np.inf])
def test_packing_rejects_null_and_non_finite_values(column, value):
    batch = pa.record_batch(
        {"input": [0.1, 0.9], "label": [1.0, 2.0]} | {column: [0.1, value]}
    )
    with pytest.raises(ValueError, match="must not hold null"):
        list(blocks.pack([np.array([0.5])], 1.0, [batch]))
