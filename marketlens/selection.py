"""User-selectable dashboard parameters: the ranking period and the table filters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An optional year and an optional month, with predicates on ``year_num`` and ``month_num``."""

    year: int | None = None
    month: int | None = None

    def _compare(self, operator: str) -> Column:
        if self.year is None and self.month is None:
            return F.lit(True)
        if self.month is None:
            return F.expr(f"year_num {operator} {self.year:d}")
        if self.year is None:
            return F.expr(f"month_num {operator} {self.month:d}")
        return F.expr(
            f"12 * year_num + month_num {operator} {12 * self.year + self.month:d}"
        )

    def names(self) -> Column:
        """Return a predicate for rows that exactly match the selected year and month."""
        return self._compare("=")

    def reaches(self) -> Column:
        """Return a predicate for rows in or before the period.

        If only the month is set, the cutoff applies within every year.
        """
        return self._compare("<=")

    def covers(self) -> Column:
        """Return a predicate for rows included in the period's statistics.

        If both year and month are set, this matches all history up to and including that month.
        """
        return (
            self.names() if self.year is None or self.month is None else self.reaches()
        )


ALL_TIME = Period()


@dataclass(frozen=True)
class Selection:
    """Filters for computed tables. An empty filter matches all rows."""

    products: Sequence[str] = ()
    year: int | None = None
    months: Sequence[int] = ()
    qualities: Sequence[str] = ()
    channels: Sequence[str] = ()

    def by_period(self, df: DataFrame) -> DataFrame:
        """Filter a daily, weekly or monthly table by product, year and month."""
        use_obs_date = "year_num" not in df.columns
        year = F.year("obs_date") if use_obs_date else F.col("year_num")
        month = F.month("obs_date") if use_obs_date else F.col("month_num")
        years = () if self.year is None else (self.year,)
        return _apply_filters(
            df, (F.col("product"), self.products), (year, years), (month, self.months)
        )

    def by_grade(self, df: DataFrame) -> DataFrame:
        """Filter a table by product, quality and, if the column exists, channel."""
        channels = self.channels if "channel" in df.columns else ()
        return _apply_filters(
            df,
            (F.col("product"), self.products),
            (F.col("quality"), self.qualities),
            (F.col("channel"), channels),
        )


ALL = Selection()

# Default month for the operational dashboard panels.
REFERENCE_MONTH = Selection(year=2025, months=(3,))


def _apply_filters(df: DataFrame, *filters: tuple[Column, Sequence]) -> DataFrame:
    for column, allowed_values in filters:
        if allowed_values:
            df = df.filter(column.isin(*allowed_values))
    return df
