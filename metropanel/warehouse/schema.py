"""Star schema definitions: the metro dimension (the roster) and five fact tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, convert_timezone, lit, localtimestamp

from metropanel.warehouse.layout import Layout

ALL_HOMES = "all_homes"


class Field(NamedTuple):
    """A column definition. A ``stamped`` column defaults to the current UTC timestamp when the input omits it."""

    name: str
    data_type: str
    comment: str
    stamped: bool = False

    def default(self) -> Column:
        return (
            convert_timezone(None, lit("UTC"), localtimestamp())
            if self.stamped
            else lit(None)
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and constraints.

    ``key`` and each ``unique`` column must be non-null and unique. ``measure`` is the column that
    summaries count and sum. If ``parent`` is set, every row must have a valid foreign key to that table.
    ``layout`` partitions the table to match the jobs' read and write patterns.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    measure: str
    unique: tuple[str, ...] = ()
    parent: "TableSpec | None" = None
    layout: Layout = Layout()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.unique

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the table's columns from ``df`` by name, filling missing columns with their defaults."""
        input_columns = set(df.columns)
        exprs = {
            field: col(field.name) if field.name in input_columns else field.default()
            for field in self.fields
        }
        return df.select(
            *(
                expr.cast(field.data_type).alias(field.name)
                for field, expr in exprs.items()
            )
        )

    def renamed(self, column_mapping: Mapping[str, str]) -> "TableSpec":
        """Return this spec with columns renamed, for a database that uses different column names."""

        def rename(name: str) -> str:
            return column_mapping.get(name, name)

        return TableSpec(
            self.name,
            self.comment,
            tuple(field._replace(name=rename(field.name)) for field in self.fields),
            tuple(map(rename, self.key)),
            rename(self.measure),
            tuple(map(rename, self.unique)),
            self.parent and self.parent.renamed(column_mapping),
        )


_METRO_ID_FIELD = Field("metro_id", "bigint", "The metro, as numbered in dim_metro.")
_MONTH_END_FIELD = Field("date", "date", "Last day of the month.")

ROSTER = TableSpec(
    name="dim_metro",
    comment="The roster: one row per metro that the warehouse follows. Refreshes never add to it.",
    fields=(
        Field(
            "metro_id",
            "bigint",
            "Numbered in order of admission, and by size among those admitted together.",
        ),
        Field(
            "region_name",
            "string",
            "Name that releases are matched on, character for character.",
        ),
        Field(
            "census_cbsa_code",
            "string",
            "Area code from the population estimates; may start with 0.",
        ),
        Field("state", "string", "State that the release lists the metro under."),
    ),
    key=("metro_id",),
    unique=("region_name",),
    measure="census_cbsa_code",
)

HOME_VALUES = TableSpec(
    name="fact_home_values",
    comment="Observed home values, one row per metro, month and home type.",
    fields=(
        _METRO_ID_FIELD,
        _MONTH_END_FIELD,
        Field(
            "home_type", "string", "Market segment; all_homes covers the whole market."
        ),
        Field(
            "zhvi_value",
            "double",
            "Dollar value of a typical home; null if unpublished or withdrawn.",
        ),
    ),
    key=("metro_id", "date", "home_type"),
    measure="zhvi_value",
    parent=ROSTER,
    layout=Layout(segment_by="home_type", bucket_by="metro_id"),
)

RENT = TableSpec(
    name="fact_rent",
    comment="Observed rents, one row per metro and month.",
    fields=(
        _METRO_ID_FIELD,
        _MONTH_END_FIELD,
        Field("zori_value", "double", "Dollars a month for a typical rental."),
    ),
    key=("metro_id", "date"),
    measure="zori_value",
    parent=ROSTER,
    layout=Layout(bucket_by="metro_id"),
)

POPULATION = TableSpec(
    name="fact_population",
    comment="Population estimates, one row per metro and year.",
    fields=(
        _METRO_ID_FIELD,
        Field("year", "int", "Calendar year of the estimate."),
        Field("population", "bigint", "Residents."),
        Field("net_migration", "int", "Arrivals minus departures during the year."),
    ),
    key=("metro_id", "year"),
    measure="population",
    parent=ROSTER,
    layout=Layout(bucket_by="metro_id"),
)

MACRO = TableSpec(
    name="fact_macro",
    comment="National indicators, one row per month, shared by all metros.",
    fields=(
        _MONTH_END_FIELD,
        Field(
            "mortgage_rate_30y",
            "double",
            "Mean of the weekly 30-year mortgage rates, in percent.",
        ),
        Field("home_price_index", "double", "National home price index."),
    ),
    key=("date",),
    measure="mortgage_rate_30y",
)

FORECAST = TableSpec(
    name="fact_forecast",
    comment="Predicted home values, one row per metro, month and run; never mixed with observed ones.",
    fields=(
        _METRO_ID_FIELD,
        Field("forecast_date", "date", "Last day of the predicted month."),
        Field("predicted_zhvi", "double", "Predicted dollar value of a typical home."),
        Field("model_version", "string", "Name of the run."),
        Field(
            "created_at",
            "timestamp_ntz",
            "When the run was stored, in UTC.",
            stamped=True,
        ),
    ),
    key=("metro_id", "forecast_date", "model_version"),
    measure="predicted_zhvi",
    parent=ROSTER,
    layout=Layout(segment_by="model_version", bucket_by="forecast_date"),
)

FACT_TABLES = (HOME_VALUES, RENT, POPULATION, MACRO, FORECAST)
STAR_SCHEMA = (ROSTER, *FACT_TABLES)


def all_homes(home_values_df: DataFrame) -> DataFrame:
    """Filter home values to ``all_homes`` and select ``metro_id``, ``date`` and ``zhvi_value``."""
    return home_values_df.where(col("home_type") == ALL_HOMES).select(
        "metro_id", "date", "zhvi_value"
    )
