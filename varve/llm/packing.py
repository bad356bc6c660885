"""Pack documents into training sequences with the minimum bin slack heuristic.

Following Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem"
(1999), each sequence takes the combination of remaining pieces with the least slack. Pieces of
equal length are interchangeable, so planning needs only a histogram of lengths. The plan's size
depends on the capacity rather than the corpus, and it covers the whole corpus, so no space is
wasted at partition boundaries. Each piece is then placed by its rank among pieces of its length.
"""

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.arrays import to_binary_array, ranges
from varve.llm.columns import PassthroughColumns
from varve.llm.groups import with_position
from varve.llm.tasks import Batches, map_batches, to_valid_utf8
from varve.llm.tokens import Vocabulary
from varve.session import create_control_table
from varve.sources.scratch import store

CAPACITY = 4_096

_PLACEMENT_SCHEMA = (
    "length long, first_rank long, places long, per_sequence long, first_sequence long, "
    "first_offset long"
)


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of ``capacity`` tokens plus any remainder.

    A null or empty text produces only the end token. Null and duplicate document ids are preserved,
    and other columns are ignored.

    Returns:
        One row per piece: ``doc_id``, a 0-based ``piece`` index, its ``start`` offset in the
        document, its ``length``, and its binary ``token_ids``.
    """
    return map_batches(
        documents.select(F.col("doc_id").cast("long"), to_valid_utf8().alias("text")),
        partial(_tokenize_and_split_batches, vocabulary=vocabulary, capacity=capacity),
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Rows of equal ``length`` are ordered by the hash of their ``keys``, so the result does not
    depend on partitioning. Duplicate rows are placed separately. All input columns are preserved,
    except that ``sequence_id`` and ``offset`` are overwritten. Empty input gives an empty result.

    Raises:
        ValueError: A length is null, or not between 1 and ``capacity``.
    """
    passthrough = PassthroughColumns(
        pieces, length=F.col("length").cast("long"), key=F.xxhash64(*keys)
    )
    stored = store(
        passthrough.rows, fitting=f"count_if(length BETWEEN 1 AND {capacity})"
    )
    if stored.figures["fitting"] != stored.count:
        raise ValueError(f"every length must be between 1 and {capacity}")
    counts = dict(stored.rows.groupBy("length").count().collect())
    placements = create_control_table(
        pieces.sparkSession, _places(counts, capacity), _PLACEMENT_SCHEMA
    )

    ranked = with_position(stored.rows, stored.count, ["length"], ["key"])
    assigned = (
        ranked.join(F.broadcast(placements), "length")
        .withColumn("rank", F.expr("position - first_rank"))
        .filter("rank >= 0 AND rank < places")
    )
    return passthrough.restore(
        assigned,
        sequence_id=F.expr("first_sequence + rank DIV per_sequence"),
        offset=F.expr("first_offset + rank % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``token_ids``, ``doc_ids`` and their ``offsets``."""
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(members.alias("members"))
        .selectExpr(
            "sequence_id",
            "aggregate(members.token_ids, X'', (head, ids) -> concat(head, ids)) AS token_ids",
            "members.doc_id AS doc_ids",
            "members.offset AS offsets",
        )
    )


def choose_best_plan(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[dict[int, int], int]]:
    """Run ``plan_sequences`` with and without seeding and return the plan with fewer sequences."""
    plans = [list(plan_sequences(counts, capacity, seeded)) for seeded in (False, True)]
    return min(plans, key=lambda plan: sum(num_sequences for _, num_sequences in plan))


def plan_sequences(
    counts: Mapping[int, int], capacity: int, seeded: bool = False
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each combination of piece lengths with the number of sequences that use it.

    A minimum-slack combination stays optimal until its pieces run out, so it is repeated as many
    times as possible.

    Args:
        seeded: Whether each combination must include the longest remaining piece, as proposed by
            Fleszar and Hindi (2002). This helps when short pieces are scarce.
    """
    remaining = dict(sorted(counts.items()))
    while remaining:
        if seeded:
            seed = next(reversed(remaining))
            combination = find_min_slack_combination(
                remaining | {seed: remaining[seed] - 1}, capacity - seed
            )
            combination[seed] = combination.get(seed, 0) + 1
        else:
            combination = find_min_slack_combination(remaining, capacity)
        num_sequences = min(
            remaining[length] // count for length, count in combination.items()
        )
        yield combination, num_sequences
        for length, count in combination.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]


def find_min_slack_combination(
    counts: Mapping[int, int], capacity: int
) -> dict[int, int]:
    """Return the number of pieces of each length that minimises slack.

    ``counts`` must be sorted by ascending length. Ties go to the combination with the longest
    pieces, which saves short pieces for filling later gaps.
    """
    lengths = list(counts)
    sums = _subset_sums(counts, capacity)
    remaining = sums[-1].bit_length() - 1
    combination = {}
    index = len(lengths)
    while remaining:
        index = bisect_right(lengths, remaining, hi=index) - 1
        length = lengths[index]
        shorter_sums = sums[min(index, len(sums) - 1)]
        for count in range(min(counts[length], remaining // length), 0, -1):
            if shorter_sums >> (remaining - count * length) & 1:
                combination[length] = count
                remaining -= count * length
                break
    return combination


def _subset_sums(counts: Mapping[int, int], capacity: int) -> list[int]:
    """Return subset-sum bitsets for the shortest 0, 1, 2, ... lengths, stopping once saturated."""
    full_mask = (2 << capacity) - 1
    sums = [1]
    for length, count in counts.items():
        reachable = sums[-1]
        if reachable >> length == full_mask >> length:
            break
        # Binary splitting: groups of 1, 2, 4, ... pieces combine to give every possible count.
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            reachable |= (reachable << group_size * length) & full_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        sums.append(reachable)
    return sums


def _places(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield a row per length in each combination, mapping a rank range to sequences and offsets."""
    next_rank = dict.fromkeys(counts, 0)
    first_sequence = 0
    for combination, num_sequences in choose_best_plan(counts, capacity):
        offset = 0
        for length, count in combination.items():
            yield length, next_rank[
                length
            ], count * num_sequences, count, first_sequence, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def _tokenize_and_split_batches(
    batches: Batches, vocabulary: Vocabulary, capacity: int
) -> Batches:
    for rows, token_ids, offsets in vocabulary.encode(batches):
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(rows)), piece_counts)
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        bounds = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "token_ids": to_binary_array(token_ids, bounds),
            }
        )
