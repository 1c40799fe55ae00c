"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage consumes the full output of the previous one. All but the last return rows of ``documents`` unchanged,
including any extra columns. Null texts are treated as empty, null and duplicate ids are allowed, and empty input
produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fxledger.llm import production
from fxledger.llm.exact_dedup import drop_exact_duplicates
from fxledger.llm.mixing import mix_sources
from fxledger.llm.near_dedup import Similarity, drop_near_duplicates
from fxledger.llm.toxicity import drop_toxic
from fxledger.sources.tables import read_table
from fxledger.storage.scratch import materialize_and_clean_up


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``. Texts with no words are kept."""
    return drop_toxic(docs, production.train_toxicity_model_from_dir(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, **production.EXACT_DEDUP_OPTIONS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are kept.

    Texts are near-duplicates if the Jaccard similarity of their five-word shingles is at least 80 percent.
    """
    return drop_near_duplicates(docs, Similarity(percent=80, width=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled copies keep the original id."""
    return mix_sources(docs, production.MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row into sequences. Each copy of an upsampled document is packed separately."""
    return production.build_sequence_layout(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
    return docs
