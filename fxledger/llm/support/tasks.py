"""Helpers for running vectorized code in Spark tasks on size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import fxledger
from fxledger.llm.support.arrays import run_offsets
from fxledger.storage.files import Folder
from fxledger.storage.scratch import create_app_scratch_folder

# Target chunk size, kept small because vectorized code needs a dozen or more times its input size in memory.
# A single longer text is never split.
CHUNK_BYTES = 1 << 19

# Each batch is held off-heap several times: while it is built, while it is sent, and in the Python worker.
BATCH_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip file so they can import it without having it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(fxledger.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, create_app_scratch_folder(spark))
        zip_name = f"fxledger-{uuid.uuid4().hex}.zip"
        folder.publish(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{zip_name}")
        _shipped_contexts.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and limit the Arrow batch size, unless the caller has already set a limit.

    The limit stays set on the session because Spark only reads it when a query runs.
    """
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


@contextmanager
def _use_system_allocator() -> Iterator[None]:
    """Temporarily switch Arrow to the system allocator, which NumPy and the tokenizer also use.

    Arrow's default pool retains freed memory that they cannot reuse.
    """
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)


def chunk_slices(*columns: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices that split the text columns into chunks of about ``limit`` bytes."""
    cumulative_bytes = np.cumsum(
        sum(
            pc.binary_length(texts).to_numpy().astype(np.int64) + 1 for texts in columns
        )
    )
    return [
        slice(start, end)
        for start, end in pairwise(run_offsets(cumulative_bytes // limit).tolist())
    ]


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of text arrays as an Arrow UDF. It must return one result per row; inputs must be non-null."""
    _prepare_session(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        with _use_system_allocator():
            return pa.concat_arrays(
                [
                    func(*[texts[row_slice] for texts in columns])
                    for row_slice in chunk_slices(*columns)
                ]
            )

    return arrow_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches, then release unused memory because workers are reused across tasks."""
    _prepare_session(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        with _use_system_allocator():
            yield from func(batches)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def rebatch_by_group(
    batches: Batches, key_col: str, payload_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rechunk batches sorted by ``key_col`` so that no group is split, yielding each chunk with its group offsets."""
    pending_group = None
    for batch in batches:
        for row_slice in chunk_slices(batch[payload_col]):
            chunk = (
                batch[row_slice]
                if pending_group is None
                else pa.concat_batches([pending_group, batch[row_slice]])
            )
            offsets = run_offsets(chunk[key_col].to_numpy())[:-1]
            pending_group = chunk.slice(offsets[-1])
            if offsets[-1]:
                yield chunk.slice(0, offsets[-1]), offsets
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
