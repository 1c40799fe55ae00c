"""The warehouse calendar and date dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fxledger.functions import dates
from fxledger.functions.literals import literal

RUSSIAN_LOCALE = "ru-RU"
ENGLISH_LOCALE = "en-US"

DAYS_PER_TASK = 50_000


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first_day`` to ``last_day``. Receipts dated outside it are not reported.

    The range is contiguous, so membership is a range check that needs no join.
    """

    first_day: date
    last_day: date

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> "Calendar":
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    @classmethod
    def fromisoformat(cls, interval: str) -> "Calendar":
        """The calendar written like ``2019-01-01/2022-12-31``."""
        first_day, last_day = map(date.fromisoformat, interval.split("/"))
        return cls(first_day, last_day)

    def within_year(self, year: int) -> "Calendar":
        """Restrict the calendar to one year. Raise if the year is out of range, as every report would be empty."""
        if not self.first_day.year <= year <= self.last_day.year:
            raise ValueError(
                f"{year} lies outside the calendar {self.first_day}/{self.last_day}"
            )
        return Calendar(
            max(self.first_day, date(year, 1, 1)),
            min(self.last_day, date(year, 12, 31)),
        )

    def holds(self, date_expr: str) -> str:
        """Return a SQL predicate for whether a date or timestamp is within the calendar; null for null input."""
        return f"(date({date_expr}) >= {literal(self.first_day)} AND date({date_expr}) <= {literal(self.last_day)})"

    def holds_key(self, date_id: str) -> str:
        """Return a SQL predicate for whether a yyyyMMdd key is a valid date within the calendar."""
        first_key, last_key = (
            int(f"{day:%Y%m%d}") for day in (self.first_day, self.last_day)
        )
        return f"({date_id} >= {first_key} AND {date_id} <= {last_key} AND {dates.is_valid_date_key(date_id)})"

    def key(self, date_expr: str) -> str:
        """Return a SQL expression for the yyyyMMdd key of a date or timestamp; null outside the calendar."""
        return f"IF({self.holds(date_expr)}, {dates.date_key(date_expr)}, NULL)"

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``day`` with its ``date_id``, or no rows if the calendar ends before it starts."""
        day_count = max((self.last_day - self.first_day).days + 1, 0)
        return (
            spark.range(0, day_count, numPartitions=day_count // DAYS_PER_TASK + 1)
            .selectExpr(f"date_add({literal(self.first_day)}, int(id)) AS day")
            .selectExpr("day", f"{dates.date_key('day')} AS date_id")
        )


# Default calendar for tables that do not define their own.
BOOKKEEPING_YEARS = Calendar.of_years(2019, 2022)


def build_dim_date(
    spark: SparkSession, calendar: Calendar, locale: str = RUSSIAN_LOCALE
) -> DataFrame:
    """Build the date dimension, with weekday and month names in the given locale."""
    return calendar.days(spark).selectExpr(
        "date_id",
        "day AS full_date",
        *dates.date_parts("day"),
        *dates.localized_date_names("day", locale),
        *dates.period_boundaries("day"),
        *dates.display_date_columns("day"),
    )


def filter_date_range(
    df: DataFrame, start: int | None, end: int | None, inclusive: bool = True
) -> DataFrame:
    """Filter to rows with ``date_id`` between ``start`` and ``end``. Return no rows if either bound is None."""
    return df.filter(
        f"date_id >= {literal(start)} AND date_id {'<=' if inclusive else '<'} {literal(end)}"
    )
