"""Edge-case tests for scalar functions."""

import hashlib
import uuid
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxledger.functions import dates, keys, money, text
from fxledger.functions.catalog import register_functions
from fxledger.functions.literals import literal
from fxledger.operators.lists import split_to_rows
from tests.support.rows import to_sorted_tuples


@pytest.fixture(scope="module")
def check(frame):
    """Return a helper that checks a function against a dict of inputs and expected outputs."""

    def assert_outputs(function, input_type, cases):
        result_df = frame(
            f"n INT, given {input_type}", list(enumerate(cases))
        ).selectExpr("n", function("given"))
        assert (
            dict(zip(cases, (value for _, value in to_sorted_tuples(result_df))))
            == cases
        )

    return assert_outputs


def test_key_date_returns_null_for_invalid_keys(check):
    invalid = [
        None,
        0,
        -20200101,
        20210229,
        20200100,
        20200001,
        20201301,
        20200431,
        120200101,
        2**63 - 1,
        -(2**63),
    ]
    check(
        dates.key_date,
        "BIGINT",
        {20200229: date(2020, 2, 29), 99991231: date.max, **dict.fromkeys(invalid)},
    )


def test_dotted_dates_are_parsed_strictly(check):
    invalid = [
        None,
        "",
        "29.02.2021",
        "1.1.2020",
        "01.01.20",
        "2020-01-01",
        "01.01.0000",
        "01.01.2020\n",
    ]
    check(
        dates.parse_dotted_date,
        "STRING",
        {"29.02.2020": date(2020, 2, 29), **dict.fromkeys(invalid)},
    )


def test_iso_timestamps_are_parsed_strictly(check):
    invalid = [
        "2020",
        "2020-01-01 10:00",
        "2020-01-01 23:59:60",
        "2020-01-01 10:00:00.5",
        "0000-01-01",
        "today",
    ]
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        "0001-01-01 23:59:59": datetime(1, 1, 1, 23, 59, 59),
    }
    check(dates.parse_iso_time, "STRING", {**valid, **dict.fromkeys(invalid)})


def test_excel_serial_dates_round_to_nearest_second(check):
    valid = {
        "43898": datetime(2020, 3, 8),
        "43898.999999": datetime(2020, 3, 9),
        "4.38985E4": datetime(2020, 3, 8, 12),
        "-693593": datetime.min,
        "2958465.99999": datetime(9999, 12, 31, 23, 59, 59),
    }
    check(
        dates.parse_serial_time,
        "STRING",
        {**valid, **dict.fromkeys(["2958466", "-693594", "1E300", "NaN"])},
    )


def test_parse_comma_decimal(check):
    valid = {
        "66,1001": Decimal("66.1001"),
        "66.10005": Decimal("66.1001"),
        "-0,00005": Decimal("-0.0001"),
    }
    check(
        money.parse_comma_decimal,
        "STRING",
        {**valid, **dict.fromkeys(["1,2,3", "n/a", "1 000", "1" + "0" * 15])},
    )


def test_decimal_to_string_uses_plain_notation(check):
    values = ["100", "0", "-12.5", "0.0001", "999999999999999.999", None]
    check(money.decimal_to_string, "DECIMAL(19,4)", dict(zip(values, values)))


def test_parse_key_accepts_at_most_eighteen_ascii_digits(check):
    check(
        text.parse_key,
        "STRING",
        {"007": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(["0" * 19, "-1", "٣", "1 "])},
    )


_AMOUNT_STRATEGY = st.decimals(-(10**12), 10**12, places=4)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(_AMOUNT_STRATEGY, _AMOUNT_STRATEGY), min_size=50))
def test_multiply_money_avoids_double_rounding(frame, pairs):
    pairs += [
        (Decimal("0.0001"), Decimal("60.4996")),
        (Decimal("-0.5"), Decimal("999999999999999.9999")),
    ]
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    products_df = frame("a DECIMAL(19,4), b DECIMAL(19,4)", pairs).selectExpr(
        "a", "b", money.multiply_money("a", "b")
    )
    for amount, rate, product in to_sorted_tuples(products_df):
        assert product == context.quantize(
            context.multiply(amount, rate), Decimal("0.0001")
        )


def test_format_guid_uses_little_endian_byte_order(check):
    def expected_guid(key):
        return str(
            uuid.UUID(bytes_le=hashlib.sha256(key.encode()).digest()[:16])
        ).upper()

    cases = {
        20200308: "1148D1C0-5A37-D84C-639C-7C15CD67EE63",
        5: expected_guid("5||1"),
        None: expected_guid("null||1"),
    }
    check(
        lambda column: keys.format_guid(keys.key_digest(column, "1")), "BIGINT", cases
    )


def test_literals_round_trip_special_characters_and_timestamps(spark):
    values = [
        "it's \\ ${spark.master} \n",
        -(2**62),
        date(2020, 3, 8),
        datetime(2020, 3, 8, 2, 30, 0, 7),
        None,
    ]
    assert to_sorted_tuples(spark.sql(f"SELECT {', '.join(map(literal, values))}")) == [
        tuple(values)
    ]


@pytest.mark.parametrize("separator", [",", ".", "|", "\\", "'", " ", "😀"])
def test_split_to_rows_treats_separator_as_literal(frame, separator):
    lists_df = frame(
        "n INT, items STRING",
        [(1, separator.join([" a", " ", "b\t", "a", ""])), (2, None), (3, "")],
    )
    assert to_sorted_tuples(split_to_rows(lists_df, "items", separator)) == [
        (1, 1, "a"),
        (1, 2, "b\t"),
        (1, 3, "a"),
    ]


@pytest.mark.parametrize("separator", [None, ""])
def test_split_to_rows_returns_no_rows_for_null_or_empty_separator(frame, separator):
    assert split_to_rows(
        frame("n INT, items STRING", [(1, "a,b")]), "items", separator
    ).isEmpty()


def test_registered_functions_are_callable_from_sql(spark):
    register_functions(spark)
    scalars_df = spark.sql("""
        SELECT decimal_to_string(0.00000010000), money_product(0.0001, parse_comma_decimal('60,4996')),
               date_key(parse_dotted_date('08.03.2020')), key_date(20200230)
    """)
    assert to_sorted_tuples(scalars_df) == [
        ("0.0000001", Decimal("0.0060"), 20200308, None)
    ]
    items_df = spark.sql(
        "SELECT item_no, item FROM VALUES ('b| |a') AS t(list), LATERAL split_to_rows(list, '|')"
    )
    assert to_sorted_tuples(items_df) == [(1, "b"), (2, "a")]
