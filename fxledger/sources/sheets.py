"""Parse and validate income books delivered as text cells, one row per ``sheet_id`` and ``row_no``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.functions.dates import parse_iso_time
from fxledger.functions.money import is_plain_amount, parse_amount
from fxledger.operators.combine import lookup, with_runtime_stats
from fxledger.schemas import BOOK_COLUMNS, DATE_COLUMNS
from fxledger.storage.scratch import materialize

ROW_COLUMNS = ("sheet_id", "row_no", "ledger_id")


def _parse_cell_expr(name: str) -> str:
    parse = parse_iso_time if name in DATE_COLUMNS else parse_amount
    return parse(f"trim({name})")


def _is_invalid_cell(name: str) -> str:
    return f"(trim({name}) <> '' AND {_parse_cell_expr(name)} IS NULL)"


def _error_reason_expr(name: str) -> str:
    amount_reason_expr = (
        f"IF({is_plain_amount(f'trim({name})')}, 'too_large', 'bad_amount')"
    )
    reason_expr = "'bad_date'" if name in DATE_COLUMNS else amount_reason_expr
    return f"IF({_is_invalid_cell(name)}, {reason_expr}, NULL)"


def _filter_invalid_rows(sheets: DataFrame) -> DataFrame:
    return sheets.filter(" OR ".join(map(_is_invalid_cell, BOOK_COLUMNS)))


def conform_income_book(sheets: DataFrame) -> DataFrame:
    """Parse cells into typed columns and deduplicate the rows. Empty and invalid cells become null."""
    return sheets.selectExpr(
        *ROW_COLUMNS, *[f"{_parse_cell_expr(name)} AS {name}" for name in BOOK_COLUMNS]
    ).distinct()


def rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return the ``sheet_id`` of every sheet with at least one invalid cell."""
    return _filter_invalid_rows(sheets).select("sheet_id").distinct()


def bad_cells(sheets: DataFrame) -> DataFrame:
    """Return every invalid cell with its error reason and the number of invalid cells in its sheet."""
    stack_args = ", ".join(
        f"'{name}', {name}, {_error_reason_expr(name)}" for name in BOOK_COLUMNS
    )
    invalid_cells = materialize(
        _filter_invalid_rows(sheets)
        .selectExpr(
            *ROW_COLUMNS,
            f"stack({len(BOOK_COLUMNS)}, {stack_args}) AS (column_name, cell_text, reason)",
        )
        .filter("reason IS NOT NULL")
        .distinct()
    )
    error_counts = invalid_cells.groupBy("sheet_id").agg(
        expr("count(*) AS sheet_bad_cells")
    )
    return lookup(invalid_cells, with_runtime_stats(error_counts), ["sheet_id"]).select(
        "sheet_id",
        "row_no",
        "column_name",
        "ledger_id",
        "cell_text",
        "reason",
        "sheet_bad_cells",
    )
