"""Bloom filter joins that avoid shuffling unmatched rows, which helps when most rows are unmatched and carry text.

The keys of the smaller side are broadcast as a size-bounded Bloom filter, using only DataFrame operations. The false
positive rate is about 1% for up to four million keys. Beyond that it rises until the join degrades to a regular one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fxledger.operators import crowding

# The filter is a table of at most this many 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 1 << 20
KEYS_PER_WORD = 4
BITS_PER_KEY = 3

_MIGHT_CONTAIN_EXPR = "(coalesce(_set, 0) & _own) = _own"


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible matches and definite non-matches of the materialized ``keys``."""
    probed = _BloomFilter(keys, on).attach(rows)
    return probed.filter(_MIGHT_CONTAIN_EXPR).select(rows.columns), probed.filter(
        f"NOT {_MIGHT_CONTAIN_EXPR}"
    ).select(rows.columns)


def bloom_filter_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    match_count_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Inner, semi or left join ``rows`` to a materialized ``lookup`` table that has one row per key.

    ``match_count_expr`` is evaluated on ``lookup`` and gives the number of rows matching each key. Skewed keys, with
    more matches than the average task receives, are salted. Salt counts are broadcast with the filter, so ``rows``
    doesn't have to be counted first. Salts are deterministic across task retries.
    """
    bloom = _BloomFilter(lookup, on, match_count_expr)
    probed = bloom.attach(rows)
    salt_expr = (
        f"pmod(hash({', '.join(rows.columns)}, spark_partition_id()), _salts) AS _salt"
    )
    salted_lookup = bloom.attach(lookup).selectExpr(
        *lookup.columns, "explode(sequence(0, _salts - 1)) AS _salt"
    )
    joined = (
        probed.filter(_MIGHT_CONTAIN_EXPR)
        .selectExpr(*rows.columns, salt_expr)
        .join(salted_lookup, [on, "_salt"], how)
        .drop("_salt")
    )
    if how != "left":
        return joined
    return joined.unionByName(
        probed.filter(f"NOT {_MIGHT_CONTAIN_EXPR}").select(rows.columns),
        allowMissingColumns=True,
    )


class _BloomFilter:
    """A Bloom filter with one row per word: its bitmask (``_set``) and its most frequent key's salt count (``_salts``)."""

    def __init__(self, keys: DataFrame, on: str, match_count_expr: str = "1"):
        key_count, total_matches = keys.selectExpr(
            "count(*)", f"coalesce(sum({match_count_expr}), 0)"
        ).first()
        word_expr = f"pmod(xxhash64({on}), {min(key_count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)}) AS _word"
        mask_expr = " | ".join(
            f"shiftleft(1L, shiftright(hash({on}), {6 * i}) & 63)"
            for i in range(BITS_PER_KEY)
        )
        self._place = word_expr, f"{mask_expr} AS _own"
        rows_per_task = total_matches // crowding.get_parallelism(keys) + 1
        self._words = (
            keys.selectExpr(*self._place, f"{match_count_expr} AS _partners")
            .groupBy("_word")
            .agg(
                expr("bit_or(_own) AS _set"),
                expr(f"int(ceil(max(_partners) / {rows_per_task})) AS _salts"),
            )
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", *self._place).join(
            broadcast(self._words), "_word", "left"
        )
