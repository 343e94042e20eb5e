"""Scorers: MLlib transformers that add a ``predicted_change`` column to a DataFrame of features."""

import logging
import math
from collections.abc import Mapping

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from metropanel.forecasting.boosting import fit_boosted_trees, pack_rows
from metropanel.forecasting.mllib import to_mllib_model, compute_bin_edges
from metropanel.forecasting.settings import DEFAULTS, ForecastSettings
from metropanel.scratch import get_scratch_dir

log = logging.getLogger(__name__)

PREDICTION_COLUMN = "predicted_change"

# Baseline that needs no training: a weighted mean of the lags that favors the most recent ones.
MOMENTUM_WEIGHTS = {"lag_1": 0.4, "lag_3": 0.3, "lag_6": 0.2, "lag_12": 0.1}

# Boosting scans the cached rows once per tree level, and every scan has scheduling overhead per task. Task count
# and task size therefore both scale with the square root of the row count, until tasks reach MAX_ROWS_PER_TASK.
SINGLE_TASK_MAX_ROWS = 5_000
MAX_ROWS_PER_TASK = 2_000_000
# Up to this row count, scheduling overhead dominates a scan, so packing the rows gives no speedup.
MOST_UNPACKED_ROWS = 500_000
# Row budget per core for concurrent fits. This many rows use 560 MB while their caches are being refreshed.
SHARED_ROWS_PER_CORE = 20_000_000


class NoTrainingRows(ValueError):
    """Raised when no series is long enough to train on."""


class LinearScorer(Transformer):
    """Predicts a fixed weighted sum of input columns."""

    def __init__(self, weights: Mapping[str, float] = MOMENTUM_WEIGHTS):
        super().__init__()
        self.weights = dict(weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = (
            f"{float(weight)}D * `{name}`" for name, weight in self.weights.items()
        )
        return dataset.withColumn(PREDICTION_COLUMN, expr(" + ".join(terms)))


class NullModel(Transformer):
    """Fallback model that always predicts null, used when there is no training data."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PREDICTION_COLUMN, lit(None).cast("double"))


class TrainingRows:
    """Prepared training data, reusable across fits with the same input columns, bins and seed.

    Large datasets are stored in ``packed``. Packing does not affect the split thresholds or the trees, apart from
    rounding and tie-breaking between equally good splits.
    """

    def __init__(self, features: DataFrame, settings: ForecastSettings = DEFAULTS):
        row_count, sum_of_squares = features.agg(
            count("*"), F.sum(col("pct_change") ** 2)
        ).first()
        if not row_count:
            raise NoTrainingRows(
                f"Training needs a series with more than {settings.memory} changes."
            )
        columns = [*settings.inputs, "pct_change"]
        training_df = features.select(*columns)
        self._ordered = training_df.repartition(
            get_training_task_count(row_count), *columns
        ).sortWithinPartitions(*columns)
        self._assembler = VectorAssembler(
            inputCols=settings.inputs, outputCol="_inputs"
        )
        self.packed = None
        if row_count > MOST_UNPACKED_ROWS:
            bin_edges = compute_bin_edges(
                _build_regressor(settings), self._assembler, self._ordered, row_count
            )
            self.packed = pack_rows(training_df, bin_edges, row_count, sum_of_squares)

    def fit(self, settings: ForecastSettings) -> PipelineModel:
        spark = self._ordered.sparkSession
        regressor = _build_regressor(settings)
        if self.packed:
            gbt_model = to_mllib_model(
                spark,
                regressor,
                fit_boosted_trees(self.packed, settings),
                self.packed.edges,
            )
        else:
            # MLlib checkpoints residuals every few trees, so losing an executor does not recompute the full lineage.
            get_scratch_dir(spark)
            gbt_model = regressor.fit(self._assembler.transform(self._ordered))
        return PipelineModel([self._assembler, gbt_model])


def fit_model(
    features: DataFrame, settings: ForecastSettings = DEFAULTS
) -> PipelineModel:
    """Fit gradient-boosted trees to ``pct_change`` with squared error loss, using the numeric features of all rows.

    The model depends only on the data and settings, not on the cluster or the input partitioning.
    """
    return TrainingRows(features, settings).fit(settings)


def get_training_task_count(rows: int) -> int:
    """Return the number of tasks per training pass for the given row count."""
    return math.ceil(
        max(math.sqrt(rows / SINGLE_TASK_MAX_ROWS), rows / MAX_ROWS_PER_TASK)
    )


def get_fit_parallelism(features: DataFrame, max_parallelism: int = 6) -> int:
    """Return the number of fits to run concurrently on datasets about the size of ``features``.

    Running small fits concurrently uses otherwise idle cores. A large fit saturates the cores on its own, and a
    second one would only spill its cached rows to disk.
    """
    row_budget = (
        features.sparkSession.sparkContext.defaultParallelism * SHARED_ROWS_PER_CORE
    )
    return max(1, min(max_parallelism, row_budget // max(features.count(), 1)))


def fit_if_possible(
    features: DataFrame, settings: ForecastSettings = DEFAULTS
) -> Transformer:
    """Like :func:`fit_model`, but log a warning and return a :class:`NullModel` if there are no training rows."""
    try:
        return fit_model(features, settings)
    except NoTrainingRows as error:
        log.warning("Nothing will be predicted. %s", error)
        return NullModel()


def predict(
    scorer: Transformer, rows: DataFrame, name: str = PREDICTION_COLUMN
) -> DataFrame:
    """Add the scorer's prediction as column ``name`` and drop its intermediate columns."""
    scored = scorer.transform(rows)
    temp_columns = set(scored.columns) - {*rows.columns, PREDICTION_COLUMN}
    return scored.drop(*temp_columns).withColumnRenamed(PREDICTION_COLUMN, name)


def get_feature_importances(
    model: PipelineModel, settings: ForecastSettings = DEFAULTS
) -> dict[str, float]:
    """Return each feature's share of the training error reduction across all tree splits."""
    return dict(
        zip(
            settings.inputs,
            model.stages[-1].featureImportances.toArray().tolist(),
            strict=True,
        )
    )


def _build_regressor(settings: ForecastSettings) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="_inputs",
        labelCol="pct_change",
        predictionCol=PREDICTION_COLUMN,
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
