"""Best-fit decreasing bin packing over a whole corpus.

Pieces of equal length are interchangeable, so the algorithm needs only a histogram of lengths. It places a run of
equal-length pieces into a run of equally full sequences in one step, with the same result as placing them one by
one. Its running time and plan size are bounded by the sequence length, not the corpus size. Spark then ranks the
pieces of each length and derives each piece's position from the plan. Packing is global, so no efficiency is lost
to sharding.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from fxledger.operators.ordering import with_window_columns
from fxledger.storage.scratch import materialize
from fxledger.storage.warehouse import create_local_df


class Placement(NamedTuple):
    """Assignment of equal-length pieces, starting at ``first_rank``, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


class OpenSequences:
    """Runs of sequences indexed by remaining capacity, with a segment tree that counts the runs in each range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._tree[node] += delta
            node //= 2

    def put(self, free_space: int, run: range) -> None:
        if free_space and run:
            self._runs[free_space].append(run)
            self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit run for ``length`` in logarithmic time. Return its free space and the run, or None."""
        node = self._leaves + length
        while not self._tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return free_space, self._runs[free_space].pop()


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for a histogram of lengths, longest first, putting each piece in the fullest sequence it fits.

    Each length adds at most three runs, and filling a run at least halves its free space, so there are at most
    about ``3 * capacity * log2(capacity)`` placements.
    """
    open_sequences = OpenSequences(capacity)
    num_opened = 0
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while remaining := count - num_placed:
            if best_fit := open_sequences.take_tightest(length):
                free_space, run = best_fit
            else:
                free_space = capacity
                run = range(
                    num_opened, num_opened + max(remaining // (capacity // length), 1)
                )
                num_opened = run.stop
            # A sequence is still the best fit after receiving a piece, so fill it until no further piece fits.
            per_sequence = min(free_space // length, remaining)
            used_run = run[: remaining // per_sequence]
            yield Placement(
                length,
                num_placed,
                used_run.start,
                len(used_run),
                per_sequence,
                capacity - free_space,
            )
            num_placed += len(used_run) * per_sequence
            open_sequences.put(free_space - per_sequence * length, used_run)
            open_sequences.put(free_space, run[len(used_run) :])


def plan_placements_by_block(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield each placement once for every ``block`` of ``stride`` ranks that it overlaps, for a binned range join.

    A short length can have thousands of placements. Its ranks are split into the same number of blocks, so the plan
    at most doubles in size and the average piece joins to a few placements instead of all of them.
    """
    placements = list(best_fit_decreasing(histogram, capacity))
    placements_per_length = Counter(placement.length for placement in placements)
    for placement in placements:
        stride = -(
            -histogram[placement.length] // placements_per_length[placement.length]
        )
        last_rank = placement.first_rank + placement.sequences * placement.each - 1
        for block in range(placement.first_rank // stride, last_rank // stride + 1):
            yield {**placement._asdict(), "stride": stride, "block": block}


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` within that sequence to rows with a ``length``.

    Pieces of equal length are ordered by row hash, so results are deterministic. Duplicate rows are all placed, in
    different sequences where the plan allows. Raises ``ValueError`` if a length is null, not positive or greater
    than ``capacity``.
    """
    sort_key_exprs = (
        "xxhash64(string(struct(*))) AS mark",
        "monotonically_increasing_id() AS tie",
    )
    keyed_df = materialize(
        pieces_df.selectExpr("struct(*) AS piece", "length", *sort_key_exprs)
    )
    histogram = dict(keyed_df.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    schema = ", ".join(
        f"{name} bigint" for name in (*Placement._fields, "stride", "block")
    )
    plan_df = create_local_df(
        pieces_df.sparkSession,
        schema,
        list(plan_placements_by_block(histogram, capacity)),
    )
    strides_df = plan_df.filter("first_rank = 0 AND block = 0").select(
        "length", "stride"
    )

    ranked_df = with_window_columns(
        keyed_df, ["length"], ["mark", "tie"], position="rank"
    )
    blocked_df = ranked_df.join(broadcast(strides_df), "length").selectExpr(
        "*", "(rank - 1) DIV stride AS block"
    )
    candidates_df = blocked_df.join(
        broadcast(plan_df.drop("stride")), ["length", "block"]
    )
    indexed_df = candidates_df.selectExpr("*", "rank - 1 - first_rank AS turn")
    placed_piece = (
        col("piece")
        .withField("sequence_id", expr("first_sequence + turn % sequences"))
        .withField("offset", expr("offset + turn DIV sequences * length"))
    )
    return (
        indexed_df.filter("turn >= 0 AND turn < sequences * each")
        .select(placed_piece.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
