"""An incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980).

A level is the suffix array of 1, 2, 4 or more batches: a Parquet table of their sampled suffixes, bucketed and sorted
by head. Suffixes with the same head are aggregated into one entry with a count, so a frequent passage takes no more
space than any other. Since all levels use the same bucketing, Spark scans and merges them bucket by bucket, without a
shuffle. Each suffix is shuffled once, on ingestion, and rewritten a logarithmic number of times.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fxledger.functions.literals import literal
from fxledger.llm.passages.extension import repeated_spans
from fxledger.llm.passages.suffixes import sample_suffixes
from fxledger.llm.support.documents import DOC_REF_TYPE
from fxledger.llm.support.screening import bloom_filter_join
from fxledger.storage.files import Folder
from fxledger.storage.scratch import materialize, scratch_scope
from fxledger.storage.warehouse import empty_table

_LOCATION_TYPES = {
    "ref": DOC_REF_TYPE,
    "digest": "bigint",
    "start": "int",
    "windows": "int",
    "lead": "int",
}
_LOCATION_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in _LOCATION_TYPES.items()
)
_LEVEL_SCHEMA = f"head binary, copies bigint, place struct<{_LOCATION_FIELDS}>"
_MATCH_SCHEMA = f"seed bigint, copies bigint, {_LOCATION_FIELDS}"


@dataclass(frozen=True)
class _IndexState:
    """Index manifest: the batch count and folder of each level, and the folder of matches found by each batch."""

    window: int
    buckets: int
    levels: list[tuple[int, str]] = field(default_factory=list)
    matches: list[str] = field(default_factory=list)


class SuffixIndex:
    """A suffix index stored in a folder accessible to all executors. An existing index is opened and keeps its ``window``.

    A batch is committed by publishing a small manifest once all its tables are written, so a failed batch can be
    retried. A new index has one bucket per shuffle partition of the session. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, window: int = 200):
        self._spark = spark
        self._root = Folder(spark, root)
        self._state = _IndexState(
            window, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        if manifests := self._root.matching("batch-*.json"):
            self._state = _IndexState(
                **json.loads(self._root.read_text(max(manifests).rpartition("/")[2]))
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [size for size, _ in self._state.levels]

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents, and record matches within the batch and against all earlier batches."""
        with scratch_scope():
            self.add_suffixes(materialize(sample_suffixes(docs, self._state.window)))

    def add_suffixes(self, suffixes: DataFrame) -> None:
        """Index a materialized batch of sampled suffixes. Merging is deferred to the next batch, as there may be none."""
        levels = self._merge_equal_levels()
        batch_folder = self._build_array(suffixes)
        matches_folder = f"matches/{uuid.uuid4().hex}"
        with scratch_scope():
            matches = self._merge_scan(
                suffixes,
                self._read(batch_folder),
                [self._read(folder) for _, folder in levels],
            )
            matches.write.parquet(f"{self._root.uri}/{matches_folder}")
        state = replace(
            self._state,
            levels=[*levels, (1, batch_folder)],
            matches=[*self._state.matches, matches_folder],
        )
        self._root.publish_text(
            f"batch-{len(state.matches):010d}.json", json.dumps(asdict(state))
        )
        self._state = state

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return the ``ref`` and byte ``spans`` of each document with repeats. ``docs`` must include all indexed documents."""
        folders = [f"{self._root.uri}/{folder}" for folder in self._state.matches]
        matches = (
            self._spark.read.schema(_MATCH_SCHEMA).parquet(*folders)
            if folders
            else empty_table(self._spark, _MATCH_SCHEMA)
        )
        return repeated_spans(docs, matches, self._state.window)

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by merges and failed batches. Only delete them while no batch is being added."""
        referenced = [
            *self._state.matches,
            *[folder for _, folder in self._state.levels],
        ]
        return sorted(
            set(self._root.matching("{levels,matches}/*"))
            - {f"{self._root.uri}/{name}" for name in referenced}
        )

    def _build_array(self, suffixes: DataFrame) -> str:
        location = expr(f"any_value(struct({', '.join(_LOCATION_TYPES)})) AS place")
        entries = suffixes.groupBy("head").agg(
            F.sum("copies").alias("copies"), location
        )
        if self._state.buckets != int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        ):
            entries = entries.repartition(self._state.buckets, "head")
        return self._write(entries)

    def _merge_equal_levels(self) -> list[tuple[int, str]]:
        levels = list(self._state.levels)
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (size, newer_folder), (_, older_folder) = levels.pop(), levels.pop()
            joined = (
                self._read(older_folder)
                .alias("old")
                .join(
                    self._read(newer_folder).alias("new").hint("merge"), "head", "full"
                )
            )
            copies_expr = "coalesce(old.copies, 0) + coalesce(new.copies, 0) AS copies"
            merged = joined.selectExpr(
                "head", copies_expr, "coalesce(old.place, new.place) AS place"
            )
            levels.append((2 * size, self._write(merged)))
        return levels

    @staticmethod
    def _merge_scan(
        suffixes: DataFrame, batch: DataFrame, levels: list[DataFrame]
    ) -> DataFrame:
        """Return this batch's suffixes with a duplicated head, plus the previously unique suffixes that they match."""
        head_counts = batch.selectExpr(
            "head", "copies AS own", "0L AS earlier", "IF(false, place, NULL) AS met"
        )
        for level in levels:
            head_counts = head_counts.join(
                level.hint("merge"), "head", "left"
            ).selectExpr(
                "head",
                "own",
                "earlier + coalesce(copies, 0) AS earlier",
                "coalesce(met, place) AS met",
            )
        singleton_location_expr = "IF(earlier = 1, met, NULL) AS lone"
        duplicate_heads = materialize(
            head_counts.filter("own + earlier > 1").selectExpr(
                "head", "own", singleton_location_expr
            )
        )
        batch_matches = bloom_filter_join(
            suffixes, duplicate_heads, "head", "own", "left_semi"
        ).select("head", "copies", *_LOCATION_TYPES)
        earlier_matches = duplicate_heads.filter("lone IS NOT NULL").selectExpr(
            "head", "1L AS copies", "lone.*"
        )
        return batch_matches.union(earlier_matches).selectExpr(
            "xxhash64(head) AS seed", "copies", *_LOCATION_TYPES
        )

    def _write(self, entries: DataFrame) -> str:
        folder = f"levels/{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self._state.buckets, "head").sortBy("head")
        with self._passing_table() as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=f"{self._root.uri}/{folder}",
                compression="zstd",
            )
        return folder

    def _read(self, folder: str) -> DataFrame:
        with self._passing_table() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_LEVEL_SCHEMA}) USING parquet CLUSTERED BY (head) SORTED BY (head)"
                f" INTO {self._state.buckets} BUCKETS LOCATION {literal(f'{self._root.uri}/{folder}')}"
            )
            return self._spark.table(table_name)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
        table_name = f"fxledger_level_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
