"""Ingestion of uploaded workbooks and text sheets into the warehouse landing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.concurrency import run_concurrently
from fxledger.functions.literals import literal
from fxledger.operators.combine import lookup, with_runtime_stats
from fxledger.plans.history.store import next_batch_id
from fxledger.plans.strays import quarantine_files_without_ids
from fxledger.schemas import BOOK_COLUMNS
from fxledger.sources.sheets import conform_income_book, rejected_sheets
from fxledger.sources.tables import ensure_parallelism
from fxledger.sources.workbooks import (
    DEFAULT_SHEET,
    read_income_workbooks,
    workbook_rows,
    validate_workbooks,
)
from fxledger.storage.audit import RunLog, format_log_params
from fxledger.storage.files import Counts
from fxledger.storage.scratch import materialize, scratch_scope
from fxledger.storage.warehouse import Snapshot, Transaction, Warehouse

# The index maps each ledger to the file that holds its current book. Replacing a book appends the new rows
# and upserts the index entry, which avoids rewriting the books of other ledgers.
WORKBOOK_INDEX_TABLE = "workbook_index"
WORKBOOK_ROWS_TABLE = "workbook_rows"
WORKBOOK_QUARANTINE_TABLE = "rejected_workbooks"

SHEET_ROWS_TABLE = "sheet_books"
SHEET_QUARANTINE_TABLE = "rejected_sheets"

_FILE_KEY = ["ledger_id", "file_id"]
_INDEX_COLUMNS = (*_FILE_KEY, "saved_at", "row_count", "income_usd")
_ROW_COLUMNS = (*_FILE_KEY, "row_no", *BOOK_COLUMNS)


def land_workbooks(
    transaction: Transaction,
    files_df: DataFrame,
    sheet: str = DEFAULT_SHEET,
    newest_by: Sequence[str] = ("file_id",),
) -> Counts:
    """Land each ledger's latest valid file if it is newer than the one already landed, and quarantine invalid files."""
    rows_df = materialize(workbook_rows(files_df, sheet))
    validation_df = materialize(validate_workbooks(rows_df))
    rejected_df = validation_df.filter("status <> 'accepted'").selectExpr(
        "file_id", "ledger_id", "status AS reason"
    )
    accepted_df = validation_df.filter("status = 'accepted'").select(*_INDEX_COLUMNS)

    landed_df = transaction.read_or_empty(WORKBOOK_INDEX_TABLE, accepted_df).join(
        accepted_df, "ledger_id", "left_semi"
    )
    index_updates_df = (
        accepted_df.selectExpr("*", "false AS is_landed")
        .unionByName(landed_df.selectExpr("*", "true AS is_landed"))
        .groupBy("ledger_id")
        .agg(
            expr(
                f"max_by(struct(*), struct({', '.join(newest_by)}, is_landed)) AS book"
            )
        )
        .filter("NOT book.is_landed")
        .selectExpr(*[f"book.{name}" for name in _INDEX_COLUMNS])
    )
    new_rows_df = (
        rows_df.filter("row_no IS NOT NULL")
        .join(index_updates_df, _FILE_KEY, "left_semi")
        .select(*_ROW_COLUMNS)
    )
    written_counts, quarantined_counts, _ = run_concurrently(
        transaction.spark,
        lambda: transaction.append(WORKBOOK_ROWS_TABLE, new_rows_df),
        lambda: transaction.append_missing(
            WORKBOOK_QUARANTINE_TABLE, rejected_df, _FILE_KEY
        ),
        lambda: transaction.upsert(
            WORKBOOK_INDEX_TABLE, index_updates_df, ["ledger_id"]
        ),
    )
    return {
        "rows": written_counts["rows"],
        "rejected_files": quarantined_counts["rows"],
    }


def read_landed_workbooks(snapshot: Snapshot) -> DataFrame:
    """Return the rows of each ledger's current landed workbook."""
    return (
        snapshot.read(WORKBOOK_ROWS_TABLE)
        .join(snapshot.read(WORKBOOK_INDEX_TABLE), _FILE_KEY, "left_semi")
        .select(*_ROW_COLUMNS)
    )


def to_income_book(rows_df: DataFrame, batch_id: int) -> DataFrame:
    """Convert landed workbook or sheet rows (one book per ledger) to the income book schema with the given batch id."""
    return rows_df.selectExpr(
        "bigint(row_no) AS row_id",
        "ledger_id",
        f"{literal(batch_id)} AS batch_id",
        *BOOK_COLUMNS,
    )


def read_workbooks_as_books(snapshot: Snapshot) -> DataFrame:
    """Return the landed workbooks as income books tagged with the next batch id."""
    return to_income_book(read_landed_workbooks(snapshot), next_batch_id(snapshot))


def load_workbooks(
    warehouse: Warehouse, workbooks: DataFrame | str, sheet: str = DEFAULT_SHEET
) -> DataFrame:
    """Land workbooks from a DataFrame or folder and return all landed books. Folder files without ids are quarantined."""
    is_folder = isinstance(workbooks, str)
    with RunLog(warehouse).step(
        "load_workbooks", source=workbooks if is_folder else "table", sheet=sheet
    ) as step:
        with scratch_scope(), warehouse.transaction() as transaction:
            if is_folder:
                files_df = quarantine_files_without_ids(
                    transaction,
                    read_income_workbooks(warehouse.spark, workbooks),
                    _FILE_KEY,
                )
            else:
                files_df = ensure_parallelism(workbooks, "file_id")
            counts = land_workbooks(transaction, files_df, sheet)
        step.row_count, step.info = counts["rows"], format_log_params(counts)
    return read_landed_workbooks(transaction)


def load_sheets(warehouse: Warehouse, sheets_df: DataFrame) -> DataFrame:
    """Land the typed rows of valid text sheets and quarantine the raw rows of invalid ones."""
    with scratch_scope(), warehouse.transaction() as transaction:
        rejected_df = materialize(rejected_sheets(sheets_df))
        transaction.replace_all(
            {
                SHEET_ROWS_TABLE: conform_income_book(
                    lookup(sheets_df, rejected_df, ["sheet_id"], "left_anti")
                ),
                SHEET_QUARANTINE_TABLE: lookup(
                    sheets_df, rejected_df, ["sheet_id"], "left_semi"
                ),
            }
        )
    return transaction.read(SHEET_ROWS_TABLE)


def read_submitted_books(snapshot: Snapshot) -> DataFrame:
    """Return one landed book per ledger: its workbook, falling back to its valid sheet with the highest id."""
    sheets_df = snapshot.read(SHEET_ROWS_TABLE)
    latest_keys_df = sheets_df.groupBy("ledger_id").agg(
        expr("max(sheet_id) AS sheet_id")
    )
    fallback_keys_df = latest_keys_df.join(
        snapshot.read(WORKBOOK_INDEX_TABLE), "ledger_id", "left_anti"
    )
    fallback_rows_df = lookup(
        sheets_df,
        with_runtime_stats(fallback_keys_df),
        ["ledger_id", "sheet_id"],
        "left_semi",
    )
    batch_id = next_batch_id(snapshot)
    return to_income_book(read_landed_workbooks(snapshot), batch_id).unionByName(
        to_income_book(fallback_rows_df, batch_id)
    )
