"""Read input tables from a warehouse or from ``<folder>/<table>.parquet`` (a single file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from fxledger.schemas import SCHEMAS
from fxledger.storage.files import Folder
from fxledger.storage.warehouse import Warehouse, empty_table


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_location(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``. Warehouse tables are all read from the same, latest commit."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    return [
        (
            snapshot.read(name)
            if snapshot.has(name)
            else read_parquet_table(spark, data_dir, name)
        )
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its declared schema if it does not exist."""
    exists = Warehouse(spark, data_dir).snapshot().has(name) or Folder(
        spark, data_dir
    ).has(f"{name}.parquet")
    return (
        read_table(spark, data_dir, name)
        if exists
        else empty_table(spark, SCHEMAS[name])
    )


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition across all cores unless the scan already uses them. Parsing costs far more than the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, partition_key)
    )
