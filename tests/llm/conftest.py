import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
)


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from texts (assigned IDs from 0) or row tuples."""

    def create_df(rows):
        return frame(
            DOCUMENTS_SCHEMA,
            [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
        )

    return create_df


@pytest.fixture(scope="session")
def awkward(spark, documents, tmp_path_factory):
    """Return edge-case documents spread over several files, with extra columns whose names clash with the operators'."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    conflicting_columns = {name: lit("own") for name in CONFLICTING_COLUMN_NAMES}
    documents(make_edge_case_documents()).withColumns(conflicting_columns).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)
