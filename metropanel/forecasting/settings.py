"""Forecast configuration."""

from dataclasses import dataclass

from metropanel.operators.series import lag_column_name


@dataclass(frozen=True)
class ForecastSettings:
    """Lags (in rows), horizon and holdout (in months), and gradient-boosted tree hyperparameters.

    A series with too little history for the lags is excluded from the forecast, or raises an error if ``strict``.
    """

    lags: tuple[int, ...] = (1, 3, 6, 12)
    horizon: int = 12
    holdout_months: int = 12
    trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    seed: int = 42
    max_bins: int = 256
    strict: bool = False

    def __post_init__(self):
        if min(self.lags, default=0) != 1:
            raise ValueError(
                "The lags must be positive and include 1, which the naive baseline repeats."
            )
        if min(self.horizon, self.holdout_months) < 1:
            raise ValueError("Horizon and holdout must be at least one month.")
        if self.max_bins < 2:
            raise ValueError("An input needs at least two bins to be split.")

    @property
    def memory(self) -> int:
        """The lookback length: the number of past changes required to forecast a series."""
        return max(self.lags)

    @property
    def lag_columns(self) -> list[str]:
        return [lag_column_name(lag) for lag in self.lags]

    @property
    def inputs(self) -> list[str]:
        """The feature columns. Unlike rates and indexes, all are known before the target month."""
        return ["metro_id", *self.lag_columns, "month"]


DEFAULTS = ForecastSettings()
