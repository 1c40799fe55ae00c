"""Tests for the date dimension and date range operators."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from fxledger.operators.calendar import (
    BOOKKEEPING_YEARS,
    Calendar,
    build_dim_date,
    filter_date_range,
)
from fxledger.operators.spans import (
    clip_to_islands,
    find_date_islands,
    merge_spans,
    split_spans,
    merge_month_spans,
)
from fxledger.plans.calendar.store import CALENDAR_TABLE, store_calendar
from tests.support.rows import to_sorted_tuples

DATE_RANGE_SCHEMA = "first_day DATE, last_day DATE"

_DATE_STRATEGY = st.dates(date(2019, 12, 1), date(2020, 3, 1))


def days_in_range(first_day, last_day):
    return [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def test_dim_date_derives_calendar_attributes(spark):
    days_df = build_dim_date(spark, BOOKKEEPING_YEARS).filter(
        "date_id IN (20200229, 20210103, 20221231)"
    )
    assert to_sorted_tuples(
        days_df,
        "date_id",
        "day_of_quarter",
        "last_of_quarter",
        "week_of_year",
        "day_name",
        "month_name",
    ) == [
        (20200229, 60, date(2020, 3, 31), 9, "суббота", "Февраль"),
        (20210103, 3, date(2021, 3, 31), 2, "воскресенье", "Январь"),
        (20221231, 92, date(2022, 12, 31), 53, "суббота", "Декабрь"),
    ]


def test_leap_year_starting_on_saturday_has_54_weeks(spark):
    last_day = date(2000, 12, 31)
    days_df = build_dim_date(spark, Calendar(last_day, last_day), "de-DE")
    assert to_sorted_tuples(
        days_df, "week_of_year", "day_name", "english_month_name"
    ) == [(54, "Sonntag", "December")]


def test_store_calendar_inserts_only_missing_dates(warehouse):
    assert store_calendar(warehouse, date(2020, 1, 2), date(2020, 1, 1)).isEmpty()
    store_calendar(warehouse, date(2020, 1, 1), date(2020, 1, 1))
    for _ in range(2):
        stored_df = store_calendar(
            warehouse, date(2020, 1, 1), date(2020, 1, 2), "en-US"
        )
        assert to_sorted_tuples(stored_df, "date_id", "day_name") == [
            (20200101, "среда"),
            (20200102, "Thursday"),
        ]
    store_calendar(warehouse, date(2021, 1, 1), date(2021, 1, 3), table="new_year")
    assert (
        warehouse.read("new_year").count(),
        warehouse.read(CALENDAR_TABLE).count(),
    ) == (3, 2)


def test_date_ranges_are_inclusive_or_half_open(spark):
    days_df = BOOKKEEPING_YEARS.days(spark)
    assert filter_date_range(days_df, 20200228, 20200301).count() == 3
    assert filter_date_range(days_df, 20200228, 20200301, inclusive=False).count() == 2
    assert filter_date_range(days_df, None, 20200301).isEmpty()


def test_islands_in_same_month_merge_into_one_span(frame):
    days_df = frame(
        "day DATE",
        [(f"2020-{day}",) for day in ("01-05", "01-20", "01-21", "03-31", "04-01")],
    )
    assert [
        len(days_in_range(*island))
        for island in to_sorted_tuples(find_date_islands(days_df))
    ] == [1, 2, 2]
    assert to_sorted_tuples(merge_month_spans(find_date_islands(days_df))) == [
        (date(2020, 1, 1), date(2020, 1, 31)),
        (date(2020, 3, 1), date(2020, 4, 30)),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(_DATE_STRATEGY, st.integers(0, 9)), min_size=8))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(frame, span_specs):
    spans = [
        (first_day, first_day + timedelta(length)) for first_day, length in span_specs
    ]
    merged = to_sorted_tuples(merge_spans(frame(DATE_RANGE_SCHEMA, spans)))
    covered_days = {day for span in spans for day in days_in_range(*span)}
    assert [day for span in merged for day in days_in_range(*span)] == sorted(
        covered_days
    )
    assert all(
        (later[0] - earlier[1]).days > 1 for earlier, later in zip(merged, merged[1:])
    )


def test_split_spans_covers_long_span_with_contiguous_chunks(frame):
    span = (date(2010, 1, 1), date(2020, 12, 31))
    chunks = to_sorted_tuples(
        split_spans(frame(DATE_RANGE_SCHEMA, [span, span[::-1]]), 55, "number")
    )
    assert [
        day for _, *chunk in chunks for day in days_in_range(*chunk)
    ] == days_in_range(*span)
    assert [len(days_in_range(*chunk)) for _, *chunk in chunks] == [55] * 73 + [3]


def test_clipping_to_island_across_year_boundary_yields_no_duplicates(frame):
    spans_df = frame(
        DATE_RANGE_SCHEMA,
        [("2019-06-01", "2021-06-01"), ("2020-01-02", "2020-01-02"), (None, None)],
    )
    assert to_sorted_tuples(
        clip_to_islands(
            spans_df, frame(DATE_RANGE_SCHEMA, [("2019-12-30", "2020-01-03")])
        )
    ) == [
        (date(2019, 12, 30), date(2020, 1, 3)),
        (date(2020, 1, 2), date(2020, 1, 2)),
    ]
