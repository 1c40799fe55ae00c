"""Quarantine landing folder files whose names contain no valid ID, such as spreadsheet lock files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fxledger.storage.audit import logger
from fxledger.storage.warehouse import Transaction

INVALID_FILES_TABLE = "stray_files"


def quarantine_files_without_ids(
    transaction: Transaction, files: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return files whose ID columns are all non-null, and quarantine the rest by ``path``, skipping known paths."""
    has_all_ids = " AND ".join(f"{name} IS NOT NULL" for name in id_columns)
    counts = transaction.append_missing(
        INVALID_FILES_TABLE,
        files.filter(f"NOT ({has_all_ids})").select("path"),
        ["path"],
    )
    if counts["rows"]:
        logger.warning(
            "%d files have no id in their name; see the table %s",
            counts["rows"],
            INVALID_FILES_TABLE,
        )
    return files.filter(has_all_ids).drop("path")
