"""Partitioned writes use concurrent file writers to avoid a sort, regardless of the caller's session configuration."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from fxledger.jobs import JOBS
from fxledger.storage.files import write_parquet
from tests.support.awkward import write_edge_case_tables

# With Spark's default of 0, each task sorts all its rows before writing any of them.
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("job", ["stream_priced_receipts", "price_held_receipts"])
def test_priced_and_held_receipts_are_partitioned_without_sorting(
    spark, tmp_path, settings, monkeypatch, job
):
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def write_spy(writer, path, **options):
        if options.get("partitionBy"):
            writer_limits.append(int(writer._spark.conf.get(MAX_FILE_WRITERS_KEY)))
        original_write(writer, path, **options)

    settings({MAX_FILE_WRITERS_KEY: "0"})
    write_edge_case_tables(tmp_path, seed=2)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    JOBS[job](spark, str(tmp_path))
    assert min(writer_limits) > 2
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


def test_failed_write_restores_session_conf(spark, tmp_path, settings):
    settings({MAX_FILE_WRITERS_KEY: "0"})
    with pytest.raises(AnalysisException):
        write_parquet(spark.range(3), str(tmp_path / "rows"), ["absent"])
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
