"""Resample sources to target weights using only DataFrame operations.

Word counts are summed per source, and each source's sampling rate is its target size divided by its actual size.
A document is emitted ``floor(rate)`` times, plus once more if a hash of its id falls below the fractional part of
the rate. Every step is deterministic, so reruns and task retries give the same result. The per-source table is
never collected to the driver, because it may have a row for every web host.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from fxledger.llm.support.documents import RAW_TEXT_EXPR, nest_documents, uniform_draw
from fxledger.operators.combine import lookup
from fxledger.operators.ordering import with_window_columns
from fxledger.storage.scratch import materialize

WORD_COUNT = rf"bigint(regexp_count({RAW_TEXT_EXPR}, r'[^\x20\x09-\x0D]+'))"

# A non-null join key that sorts sources by code point, with the null source last.
_SOURCE_KEY_EXPR = "named_struct('unnamed', source IS NULL, 'name', coalesce(string(source), '')) AS origin"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: Either a mapping from source to weight, where unlisted sources get 0, or a sequence of weights
            assigned round-robin to the sources in code point order. Null is a separate source and sorts last.
        budget: Output size as a multiple of the corpus size.
        max_repeats: Maximum sampling rate. A capped source's shortfall is redistributed to the others by weight.
        seed: Hash seed that determines which documents get the extra copy.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    Sizes are word counts, with 0 for a null text. A source with no words has rate 0. Duplicate rows are each counted
    and get the same sampling draw. A row with a null id is sampled by a hash of its text.
    """
    sizes_df = materialize(
        docs.selectExpr(
            "doc_id",
            "source",
            _SOURCE_KEY_EXPR,
            f"{WORD_COUNT} AS size",
            _random_draw_expr(config),
        )
    )
    plan_df = _with_copy_counts(sizes_df, _compute_source_rates(sizes_df, config))
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row unchanged, repeated as many times as its ``copies`` in :func:`plan_mix`."""
    rates_df = _compute_source_rates(
        docs.selectExpr(_SOURCE_KEY_EXPR, f"{WORD_COUNT} AS size"), config
    )
    plan_df = _with_copy_counts(
        nest_documents(docs, _SOURCE_KEY_EXPR, _random_draw_expr(config)), rates_df
    )
    return plan_df.selectExpr("document", "explode(array_repeat(true, copies))").select(
        "document.*"
    )


def _random_draw_expr(config: MixConfig) -> str:
    return f"{uniform_draw(f'{config.seed}L', f'coalesce(bigint(doc_id), xxhash64({RAW_TEXT_EXPR}))')} AS draw"


def _with_copy_counts(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    copies_expr = "int(floor(rate)) + int(draw < rate - floor(rate)) AS copies"
    return lookup(df, rates_df, ["origin"]).selectExpr("*", copies_expr)


def _with_weights(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        named_weights = {
            name: float(weight)
            for name, weight in config.weights.items()
            if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())),
        )
        weight = when(col("origin.unnamed"), float(config.weights.get(None, 0)))
        mapped_weight = coalesce(
            try_element_at(weight_map, col("origin.name")), lit(0.0)
        )
        return sources_df.withColumn("weight", weight.otherwise(mapped_weight))
    weight_array = lit([float(weight) for weight in config.weights])
    ranked_df = with_window_columns(sources_df, [], ["origin"], position="place")
    weight_index = expr(f"int((place - 1) % {len(config.weights)})")
    return materialize(
        ranked_df.select(
            "origin", "source_size", get(weight_array, weight_index).alias("weight")
        )
    )


def _compute_source_rates(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and ``rate`` by water-filling.

    Repeatedly redistributing the excess converges to a single level of words per unit of weight. Sources hit their
    cap in order of size per weight. Each source gives a candidate level, assuming that all earlier sources are capped
    and the rest share the remaining budget. A candidate never exceeds the true level and is exact for the first
    uncapped source, so the true level is the maximum candidate.
    """
    sources_df = _with_weights(
        materialize(sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))),
        config,
    )
    weighted_df = sources_df.filter("weight > 0").selectExpr(
        "*", "source_size / weight AS depth"
    )
    cumulative_df = with_window_columns(
        weighted_df,
        [],
        ["depth", "origin"],
        running={"size_so_far": "source_size", "weight_so_far": "weight"},
        overall={"all_weight": "weight"},
    )
    budget = sources_df.select(F.sum("source_size")).scalar() * float(config.budget)
    remaining = budget - expr("size_so_far - source_size") * float(config.max_repeats)
    levels_df = cumulative_df.select(
        (remaining / expr("greatest(all_weight - weight_so_far, 0) + weight")).alias(
            "level"
        )
    )
    level = coalesce(levels_df.select(F.max("level")).scalar(), lit(0.0))
    target = least(
        col("source_size") * float(config.max_repeats), col("weight") * level
    )
    targets_df = sources_df.select("origin", "source_size", target.alias("target"))
    return materialize(
        targets_df.selectExpr(
            "*", "coalesce(try_divide(target, source_size), 0) AS rate"
        )
    )
