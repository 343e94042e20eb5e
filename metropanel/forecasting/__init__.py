"""A global gradient-boosted model of monthly metro changes: features, training, evaluation and recursive forecasts."""

from metropanel.forecasting.model import LinearScorer, NoTrainingRows
from metropanel.forecasting.settings import DEFAULTS, ForecastSettings

__all__ = ["DEFAULTS", "ForecastSettings", "LinearScorer", "NoTrainingRows"]
