"""Jobs that ingest, validate and export the income books submitted by traders."""

from pyspark.sql import DataFrame, SparkSession

from fxledger.functions.catalog import register_functions
from fxledger.operators import book_checks
from fxledger.operators.books import format_book_lines, get_latest_books
from fxledger.operators.calendar import Calendar
from fxledger.plans.calendar.store import resolve_calendar
from fxledger.plans.intake.landing import load_sheets, load_workbooks
from fxledger.sources.sheets import bad_cells
from fxledger.sources.tables import read_table, read_tables, ensure_parallelism
from fxledger.sources.workbooks import workbook_rows, validate_workbooks
from fxledger.storage.warehouse import Warehouse


def load_income_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land each ledger's latest valid Excel upload as its book and quarantine invalid uploads.

    The five book columns are located by header, and a file is rejected if any cell fails type conversion.
    Returns the typed rows of all landed books with their original sheet row numbers.
    """
    return load_workbooks(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "workbook_files")
    )


def workbook_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each Excel upload without landing it.

    Each file gets a ``status`` (unreadable, no_sheet, no_header, bad_cell or accepted) and, if its sheet is
    readable, a row count and an invalid cell count.
    """
    files_df = ensure_parallelism(
        read_table(spark, data_dir, "workbook_files"), "file_id"
    )
    return validate_workbooks(workbook_rows(files_df)).select(
        "file_id", "ledger_id", "status", "row_count", "bad_cells"
    )


def conform_income_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse text sheets into typed rows and land them, quarantining any sheet with an invalid cell.

    Sheets are never partially loaded, because the lots of the missing rows would be closed in the history.
    Returns the landed rows, with repeated deliveries deduplicated.
    """
    return load_sheets(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "sheet_rows")
    )


def validate_income_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid cell in the text sheets so that a trader can fix all errors at once.

    Each row has the cell's raw text, a ``reason`` (bad_date, bad_amount or too_large) and the number of invalid
    cells in its sheet.
    """
    return bad_cells(read_table(spark, data_dir, "sheet_rows"))


def export_income_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each ledger's latest book as semicolon-delimited lines.

    Dates use the Russian format, and amounts drop trailing zeros without losing precision. Also registers the
    ``decimal_to_string`` SQL function. Returns the lines, numbered from 1 per ledger.
    """
    register_functions(spark, "decimal_to_string")
    with Warehouse(spark, output_dir).transaction() as transaction:
        transaction.replace(
            "book_export", format_book_lines(read_table(spark, data_dir, "income_book"))
        )
    return transaction.read("book_export")


def diff_books_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each ledger's consecutive books as multisets, ignoring row position.

    The history keys lots by position, so deleting one row appears there as updates to its neighbors. Here
    ``row_change`` is the net change in row count for each distinct set of values.
    """
    return book_checks.diff_consecutive_books(
        read_table(spark, data_dir, "income_book")
    )


def reconcile_book_to_report(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Reconcile each latest book with its report by counting priced rows and dropped rows by reason.

    Every row is counted under exactly one ``fate``: no_date, outside_calendar, no_rate, no_amount or priced.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return book_checks.count_rows_by_pricing_status(
        *read_tables(spark, data_dir, "income_book", "daily_rates"), calendar
    )


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts with the same day and amount within each latest book, which may inflate its income.

    Loads do not deduplicate these rows, since identical payments can be legitimate. ``extra_usd`` is the amount
    that the duplicates add.
    """
    return book_checks.find_duplicate_receipts(
        get_latest_books(read_table(spark, data_dir, "income_book"))
    )


def flag_unusual_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts more than 10x above or below their book's median, e.g. from a misplaced decimal point.

    Only positive amounts are considered, and books with fewer than ten of them are skipped. The median is exact.
    """
    return book_checks.find_outlier_receipts(
        get_latest_books(read_table(spark, data_dir, "income_book"), reread=True)
    )
