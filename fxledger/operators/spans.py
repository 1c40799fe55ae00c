"""Operators on date spans, represented as rows with inclusive ``first_day`` and ``last_day`` bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

DAY_COUNT = "(datediff(last_day, first_day) + 1)"


def explode_span_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``day``. Spans that end before they start produce no rows."""
    return (
        spans.filter("first_day <= last_day")
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_day, first_day))) AS _offset"
        )
        .selectExpr(
            "* EXCEPT (first_day, last_day, _offset)",
            "date_add(first_day, _offset) AS day",
        )
    )


def split_spans(spans: DataFrame, chunk_days: int, index_col: str) -> DataFrame:
    """Split each span into consecutive chunks of ``chunk_days`` days, numbered from 1. The last may be shorter."""
    return (
        spans.filter("first_day <= last_day")
        .selectExpr(
            "*",
            f"explode(sequence(0, datediff(last_day, first_day), {chunk_days})) AS _offset",
        )
        .selectExpr(
            "* EXCEPT (first_day, last_day, _offset)",
            f"int(_offset DIV {chunk_days}) + 1 AS {index_col}",
            "date_add(first_day, _offset) AS first_day",
            f"least(date_add(first_day, _offset + {chunk_days - 1}), last_day) AS last_day",
        )
    )


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str] = (), sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping or adjacent spans within each group, summing the columns in ``sum_cols``.

    Spans are pre-aggregated by start date, so a window partition has at most one row per day.
    """
    sum_exprs = [expr(f"sum({column}) AS {column}") for column in sum_cols]
    max_last_day = expr("max(last_day) AS last_day")
    window_spec = f"{'PARTITION BY ' + ', '.join(group_cols) if group_cols else ''} ORDER BY first_day"
    prev_max_last_day = f"max(last_day) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.groupBy(*group_cols, "first_day")
        .agg(max_last_day, *sum_exprs)
        .selectExpr("*", f"datediff(first_day, {prev_max_last_day}) > 1 AS _after_gap")
        .selectExpr(
            "*",
            f"count_if(_after_gap) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _run",
        )
        .groupBy(*group_cols, "_run")
        .agg(expr("min(first_day) AS first_day"), max_last_day, *sum_exprs)
        .drop("_run")
    )


def find_date_islands(days: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the maximal spans of consecutive ``day`` values in each group (gaps and islands)."""
    return merge_spans(
        days.selectExpr(*group_cols, "day AS first_day", "day AS last_day"), group_cols
    )


def merge_month_spans(
    spans: DataFrame, group_cols: Sequence[str] = (), sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Extend spans to month boundaries and merge them into maximal spans of consecutive months per group."""
    month_spans = spans.selectExpr(
        *group_cols,
        *sum_cols,
        "trunc(first_day, 'month') AS first_day",
        "last_day(last_day) AS last_day",
    )
    return merge_spans(month_spans, group_cols, sum_cols)


def clip_to_islands(spans: DataFrame, islands: DataFrame) -> DataFrame:
    """Return the intersections of each span with the islands, which must not overlap each other.

    The range join is implemented as an equi-join on the year in which an intersection starts. The number of
    disjoint islands is bounded by the number of days, so they are broadcast.
    """
    explode_years_expr = "explode(sequence(year(first_day), year(last_day))) AS _year"
    islands_by_year = islands.selectExpr(
        "first_day AS _island_first", "last_day AS _island_last", explode_years_expr
    )
    return (
        spans.selectExpr("*", explode_years_expr)
        .join(broadcast(islands_by_year), "_year")
        .selectExpr(
            "* EXCEPT (first_day, last_day, _island_first, _island_last)",
            "greatest(first_day, _island_first) AS first_day",
            "least(last_day, _island_last) AS last_day",
        )
        .filter("first_day <= last_day AND year(first_day) = _year")
        .drop("_year")
    )
