"""Model fits run concurrently only if the cluster has capacity for all their rows. All test figures are synthetic."""

import time

import pytest

from metropanel.forecasting import model


@pytest.fixture
def running_fits(monkeypatch):
    """Stub each fit with a sleep and record the number of concurrent fits as it finishes."""
    active_fits, concurrency_counts = [], []

    def fake_fit(training_rows, settings):
        active_fits.append(training_rows)
        time.sleep(2)
        concurrency_counts.append(len(active_fits))
        active_fits.remove(training_rows)
        return model.LinearScorer()

    monkeypatch.setattr(model.TrainingRows, "fit", fake_fit)
    return concurrency_counts


@pytest.mark.parametrize(
    ("rows_per_core", "fits"), [(0, 6), (1, 6), (40, 2), (51, 1), (500, 1)]
)
def test_fit_parallelism_decreases_with_row_count(
    spark, monkeypatch, rows_per_core, fits
):
    monkeypatch.setattr(model, "SHARED_ROWS_PER_CORE", 100)
    assert (
        model.get_fit_parallelism(
            spark.range(rows_per_core * spark.sparkContext.defaultParallelism)
        )
        == fits
    )
