"""Join each cell's indexed documents with its probe documents, in tiles of bounded size.

When only the groups are needed, a tile emits just the edges that merge separate components. A
near-duplicate group then produces about one edge per document rather than one per pair.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.arrays import lengths_to_offsets, ranges
from varve.llm.groups import explode_salts, salt, collect_salts
from varve.llm.jaccard.shingles import SimilarityThreshold
from varve.llm.tasks import Batches, map_batches

# Fixed per-document overhead used when sizing tiles, measured in shingles.
_DOCUMENT_OVERHEAD = 100
_EDGES_PER_BATCH = 10_000


class TileMember(NamedTuple):
    """A document on the index side (``is_resident``) or the probe side of a tile.

    Documents with the same ``label`` are known to be connected.
    """

    tile: int
    is_resident: bool
    doc_id: int
    label: int
    shared: int
    matches: int
    prefix: np.ndarray
    shingles: np.ndarray


Edge = tuple[int, int, float]
TileJoin = Callable[[Sequence[TileMember], Sequence[TileMember]], Iterator[Edge]]


def join_cells(
    members: DataFrame, sets: DataFrame, join_tile: TileJoin, tile_shingles: int
) -> DataFrame:
    """Return edges from probe (``source``) to indexed (``target``) documents, with ``jaccard``.

    Args:
        members: Rows of ``cell``, ``is_resident``, ``doc_id``, ``label`` and ``size``; read twice.
        sets: Rows of ``doc_id``, ``shared``, ``matches``, ``prefix`` and ``shingles``.
        join_tile: Finds the edges between one tile's indexed documents and probe documents.
        tile_shingles: Approximate number of shingles on each side of a tile.
    """
    is_indexed = F.col("is_resident")
    weight = F.col("size") + _DOCUMENT_OVERHEAD

    def count_splits(side):
        return F.least(
            F.ceil(F.sum(F.when(side, weight)) / tile_shingles), F.count_if(side)
        )

    salted = members.select("*", salt("doc_id"))
    grids = (
        salted.groupBy("cell")
        .agg(
            count_splits(is_indexed).alias("rows"),
            count_splits(~is_indexed).alias("cols"),
            collect_salts(),
        )
        .filter("rows > 0 AND cols > 0")
    )
    tiled = (
        salted.join(explode_salts(grids), ["cell", "salt"])
        .join(sets, "doc_id")
        .withColumn(
            "own",
            F.expr("pmod(hash(doc_id), if(is_resident, rows, cols))").cast("long"),
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, if(is_resident, cols, rows) - 1))")
        )
        .withColumn(
            "place", F.expr("if(is_resident, own * cols + other, other * cols + own)")
        )
        .withColumn("tile", F.xxhash64("cell", "place"))
        .select(*TileMember._fields)
    )
    return map_batches(
        tiled.repartition("tile").sortWithinPartitions("tile", "doc_id"),
        partial(_join_tiles, join_tile=join_tile),
        "source long, target long, jaccard double",
    )


class TileIndex:
    """Inverted prefix index over one side of a tile, with full shingle sets for verification."""

    def __init__(self, members: Sequence[TileMember], similarity: SimilarityThreshold):
        self._similarity = similarity
        self._sizes = np.array([len(member.shingles) for member in members])
        self._matches = np.array([member.matches for member in members])
        self._starts = lengths_to_offsets(self._sizes)
        shingles = np.concatenate([member.shingles for member in members])
        self._vocabulary, self._codes = np.unique(shingles, return_inverse=True)

        tokens = np.concatenate([member.prefix for member in members])
        order = np.argsort(tokens)
        lengths = [len(member.prefix) for member in members]
        self._tokens = tokens[order]
        self._holders = np.repeat(np.arange(len(members)), lengths)[order]
        self._following = np.concatenate([_following(member) for member in members])[
            order
        ]

    def candidates(self, probe: TileMember) -> np.ndarray:
        """Return the indices of documents with enough prefix matches, most matches first."""
        meets_threshold = self._similarity.suffices
        size = len(probe.shingles)
        starts = np.searchsorted(self._tokens, probe.prefix)
        counts = np.searchsorted(self._tokens, probe.prefix, "right") - starts
        hits = ranges(starts, counts)
        doc_indices = self._holders[hits]
        required_matches = np.minimum(self._matches, probe.matches)
        # Positional filter: the more overlap a pair requires, the shorter its effective prefixes.
        suffix_lengths = np.minimum(
            self._following[hits], np.repeat(_following(probe), counts)
        )
        in_pair_prefix = meets_threshold(
            suffix_lengths + required_matches[doc_indices],
            size,
            self._sizes[doc_indices],
        )
        match_counts = np.bincount(
            doc_indices[in_pair_prefix], minlength=len(self._sizes)
        )
        passes_length_filter = meets_threshold(
            np.minimum(size, self._sizes), size, self._sizes
        )
        candidates = np.flatnonzero(
            (match_counts >= required_matches) & passes_length_filter
        )
        return candidates[np.argsort(-match_counts[candidates], kind="stable")]

    def verified(
        self, probe: TileMember, candidates: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Return ``(index, jaccard)`` for each candidate whose full set meets the threshold."""
        positions = np.searchsorted(self._vocabulary, probe.shingles)
        in_probe = np.zeros(len(self._vocabulary), bool)
        in_probe[
            positions[self._vocabulary.take(positions, mode="clip") == probe.shingles]
        ] = True
        sizes = self._sizes[candidates]
        is_shared = in_probe[self._codes[ranges(self._starts[candidates], sizes)]]
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        is_match = self._similarity.suffices(overlaps, len(probe.shingles), sizes)
        jaccard = overlaps / (len(probe.shingles) + sizes - overlaps)
        return zip(candidates[is_match].tolist(), jaccard[is_match].tolist())


def spanning_links(
    residents: Sequence[TileMember],
    visitors: Sequence[TileMember],
    similarity: SimilarityThreshold,
) -> Iterator[Edge]:
    """Yield a spanning forest connecting each probe document to all its indexed matches."""
    index = TileIndex(residents, similarity)
    labels = np.array([member.label for member in (*residents, *visitors)])
    for probe_idx, probe in enumerate(visitors, len(residents)):
        pending, batch_size = index.candidates(probe), 1
        # Start with small batches, since one match lets us skip the rest of its component.
        while len(pending := pending[labels[pending] != labels[probe_idx]]):
            for match_idx, jaccard in index.verified(probe, pending[:batch_size]):
                if labels[match_idx] != labels[probe_idx]:
                    labels[labels == labels[match_idx]] = labels[probe_idx]
                    yield probe.doc_id, residents[match_idx].doc_id, jaccard
            pending = pending[batch_size:]
            batch_size = batch_size * 8


def all_links(
    residents: Sequence[TileMember],
    visitors: Sequence[TileMember],
    similarity: SimilarityThreshold,
) -> Iterator[Edge]:
    """Yield an edge for every matching pair of probe and indexed documents."""
    index = TileIndex(residents, similarity)
    for probe in visitors:
        for match_idx, jaccard in index.verified(probe, index.candidates(probe)):
            yield probe.doc_id, residents[match_idx].doc_id, jaccard


def _following(member: TileMember) -> np.ndarray:
    """Return the number of shingles after each token in the member's prefix."""
    return member.shared - 1 - np.arange(len(member.prefix))


def _join_tiles(batches: Batches, join_tile: TileJoin) -> Batches:
    edges = (edge for sides in _iter_tiles(batches) for edge in join_tile(*sides))
    for edge_batch in batched(edges, _EDGES_PER_BATCH):
        yield pa.record_batch(list(zip(*edge_batch)), ["source", "target", "jaccard"])


def _iter_tiles(
    batches: Batches,
) -> Iterator[tuple[list[TileMember], list[TileMember]]]:
    """Yield each tile's index and probe sides, skipping tiles where either is empty."""
    for _, tile in groupby(_iter_members(batches), key=lambda member: member.tile):
        index_side, probe_side = [], []
        for member in tile:
            (index_side if member.is_resident else probe_side).append(member)
        if index_side and probe_side:
            yield index_side, probe_side


def _iter_members(batches: Batches) -> Iterator[TileMember]:
    for batch in batches:
        *scalar_columns, prefixes, shingles = batch.columns
        tokens, offsets = prefixes.values.to_numpy(), prefixes.offsets.to_pylist()
        yield from map(
            TileMember,
            *[column.to_pylist() for column in scalar_columns],
            (tokens[start:end] for start, end in zip(offsets, offsets[1:])),
            (np.frombuffer(packed.as_buffer(), np.uint64) for packed in shingles),
        )
