"""Read and validate income books uploaded as Excel workbooks."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fxledger.functions.dates import parse_iso_time, parse_serial_time
from fxledger.functions.literals import literal
from fxledger.functions.money import MONEY_TYPE, parse_amount, total
from fxledger.functions.text import trim_to_null
from fxledger.schemas import BOOK_COLUMNS, DATE_COLUMNS
from fxledger.sources import xlsx
from fxledger.storage.files import schema_ddl

# Pickle the parser by value so that executors do not need fxledger installed.
cloudpickle.register_pickle_by_value(xlsx)

DEFAULT_SHEET = "Sheet1"

# Maps each income book column to its worksheet header.
HEADERS = {
    "income_date": "Date",
    "income_usd": "IncomeUsd",
    "exchange_date": "ExchangeDate",
    "exchange_value": "ExchangeValue",
    "exchange_rate": "ExchangeRate",
}

FILE_COLUMNS = ("file_id", "ledger_id", "saved_at")


def read_income_workbooks(
    spark: SparkSession, location: str, ledger_id: int | None = None
) -> DataFrame:
    """Read the workbooks stored as ``<location>/<ledger id>/<file id>[-any text].xlsx``.

    IDs are null for paths that do not match this pattern. If ``ledger_id`` is given, ``location`` is that ledger's
    single workbook, with any name, and its modification time is used as the file ID. A missing location is an error.
    """

    def extract_id_expr(group: int) -> str:
        return rf"try_cast(regexp_extract(path, r'/(\d+)/(\d+)(-[^/]*)?\.xlsx\z', {group}) AS BIGINT)"

    modified_ms = "unix_millis(modificationTime)"
    files_df = spark.read.load(
        location, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.xlsx"
    )
    return files_df.selectExpr(
        f"{extract_id_expr(2) if ledger_id is None else modified_ms} AS file_id",
        f"{extract_id_expr(1) if ledger_id is None else literal(ledger_id)} AS ledger_id",
        "substring_index(path, '/', -1) AS file_name",
        f"TIMESTAMP_NTZ'1970-01-01' + INTERVAL '0.001' SECOND * {modified_ms} AS saved_at",
        "content",
        "path",
    )


def workbook_rows(files_df: DataFrame, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Parse the non-empty rows of each workbook into typed columns, counting unparseable cells in ``bad_cells``.

    Each file also produces one status row with a null ``row_no``, whose ``fault`` holds the read error, if any.
    """
    cells_ddl = ", ".join(
        f"{name} STRUCT<text: STRING, is_number: BOOLEAN>" for name in HEADERS
    )
    cells_df = files_df.select(*FILE_COLUMNS, "content").mapInArrow(
        partial(xlsx.unpack_batches, sheet=sheet, headers=HEADERS),
        f"{schema_ddl(files_df, FILE_COLUMNS)}, fault STRING, row_no INT, {cells_ddl}",
    )
    metadata_columns = [*FILE_COLUMNS, "fault", "row_no"]
    text_columns = [f"{name}_text" for name in BOOK_COLUMNS]
    bad_cells_expr = " + ".join(
        f"int({name} IS NULL AND {name}_text IS NOT NULL)" for name in BOOK_COLUMNS
    )
    return (
        cells_df.selectExpr(
            "*",
            *[
                f"{trim_to_null(f'{name}.text')} AS {name}_text"
                for name in BOOK_COLUMNS
            ],
        )
        .filter(f"row_no IS NULL OR coalesce({', '.join(text_columns)}) IS NOT NULL")
        .selectExpr(
            *metadata_columns,
            *text_columns,
            *[f"{_parse_cell_expr(name)} AS {name}" for name in BOOK_COLUMNS],
        )
        .selectExpr(*metadata_columns, *BOOK_COLUMNS, f"{bad_cells_expr} AS bad_cells")
    )


def _parse_cell_expr(column: str) -> str:
    text_column = f"{column}_text"
    if column in DATE_COLUMNS:
        return f"IF({column}.is_number, {parse_serial_time(text_column)}, {parse_iso_time(text_column)})"
    return f"IF({column}.is_number, try_cast({text_column} AS {MONEY_TYPE}), {parse_amount(text_column)})"


def validate_workbooks(rows_df: DataFrame) -> DataFrame:
    """Aggregate :func:`workbook_rows` output per file into a ``status``, row and bad cell counts, and USD income."""
    return (
        rows_df.groupBy(*FILE_COLUMNS, "fault")
        .agg(
            expr("count(row_no) AS row_count"),
            expr("sum(bad_cells) AS bad_cells"),
            expr("sum(income_usd) AS income_usd"),
        )
        .groupBy(*FILE_COLUMNS)
        .agg(
            expr(
                "coalesce(max(fault), IF(sum(bad_cells) > 0, 'bad_cell', 'accepted')) AS status"
            ),
            expr("IF(max(fault) IS NULL, sum(row_count), NULL) AS row_count"),
            expr("IF(max(fault) IS NULL, sum(bad_cells), NULL) AS bad_cells"),
            expr(f"{total('income_usd')} AS income_usd"),
        )
    )
