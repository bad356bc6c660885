"""Approximate string matching of benchmark items against texts, using the q-gram lemma.

A window of ``w`` characters that matches with at most ``k`` edits retains at least
``w + 1 - q(k + 1)`` of its q-grams, which lie on ``k + 1`` adjacent diagonals. Following Rasmussen,
Stoye and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches over a Given Length"
(2006), shared q-grams are counted in diagonal bands that overlap by ``k``, so a single band
contains them all. Only windows that reach this threshold are aligned, and only within their band.
The filter has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from varve.llm.arrays import is_first, lengths_to_offsets, ranges, sorted_distinct
from varve.llm.folding import NormalisedTexts, to_code_points

_WORD_CHARACTERS = "LMN"
_HITS_AT_ONCE = 1 << 20
_WINDOWS_AT_ONCE = 1 << 14
_SLOTS_PER_GRAM = 8
# Hash multiplier: 2^32 divided by the golden ratio, an odd number with well-mixed bits.
_MULTIPLIER = np.uint32(0x9E3779B1)
# Mask for a key's low 32 bits, which hold a position in the items. The high bits hold the band.
_POSITION = 0xFFFFFFFF
_SPAN = np.dtype([("item", "i8"), ("start", "i8"), ("end", "i8"), ("edits", "i8")])


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a text against a benchmark item.

    A text matches if it contains any ``window`` consecutive characters of the item within an edit
    distance of ``edits``. Both are normalised to lower-case letters and digits, with each run of
    separators collapsed to one space. An item shorter than the window must match in full, with a
    proportional edit budget. Items under ``shortest_item`` characters are too common to indicate
    contamination and never match.
    """

    window: int = 50
    edits: int = 3
    q: int = 10
    shortest_item: int = 20

    def __post_init__(self):
        if not (
            0 <= self.edits
            and 1 <= self.q <= self.shortest_item <= self.window < 1 << 14
        ):
            raise ValueError(
                "it must hold that 1 <= q <= shortest_item <= window < 16384"
            )
        if self.shared_grams(self.window, self.edits) < 1:
            raise ValueError(
                "so many edits could leave no q-gram intact; lower q or edits"
            )

    def budget(self, window: np.ndarray) -> np.ndarray:
        """Return the edit budget for each window length, capped to leave one q-gram intact."""
        return np.minimum(window * self.edits // self.window, window // self.q - 1)

    def shared_grams(self, window, edits):
        """Return the minimum number of a window's q-grams left intact after ``edits`` edits."""
        return window + 1 - self.q * (edits + 1)


class QGramIndex:
    """Inverted index from q-grams to their positions in the benchmark items."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self._rule = rule
        self._band_step = 2 * (rule.edits + 1)
        normalised = NormalisedTexts(items, _WORD_CHARACTERS).texts()
        texts = [text if len(text) >= rule.shortest_item else "" for text in normalised]
        # Pad each item by one window so q-grams from different items are never counted together.
        self._codes = to_code_points(
            "".join(text + "\0" * rule.window for text in texts)
        )
        self._lengths = np.array([len(text) for text in texts], np.int64)
        self._starts = lengths_to_offsets(self._lengths + rule.window)[:-1]
        self._windows = np.minimum(self._lengths, rule.window)
        min_shared = rule.shared_grams(self._windows, rule.budget(self._windows))
        self._needed = np.repeat(
            min_shared.astype(np.int16), self._lengths + rule.window
        )

        positions = ranges(self._starts, np.maximum(self._lengths - rule.q + 1, 0))
        hashes = _hash_qgrams(self._codes, rule.q)[positions]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._positions = positions[order]
        bits = max(1, (len(hashes) * _SLOTS_PER_GRAM).bit_length())
        self._shift = 32 - bits
        slots = np.zeros((1 << bits) + 1, np.int32)
        np.add.at(slots, (hashes >> self._shift) + 1, 1)
        self._is_used = slots[1:] > 0
        self._slots = np.cumsum(slots, out=slots)

    def passages(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and spans of all matching passages, in text order.

        A passage is a run of overlapping windows that match the same ``item``. Its ``edits`` is the
        minimum over those windows; ``start`` and ``end`` are code point offsets in the input text.
        """
        # Crossing this gap exceeds the edit budget, so no alignment can span two texts.
        normalised = NormalisedTexts(
            texts, _WORD_CHARACTERS, gap=4 * self._rule.edits + 1
        )
        matches = [np.zeros(0, _SPAN)]
        for text_pos, item_pos in self._hits(normalised.codes):
            windows = self._candidate_windows(text_pos, item_pos)
            for offset in range(0, len(windows), _WINDOWS_AT_ONCE):
                batch = windows[offset : offset + _WINDOWS_AT_ONCE]
                matches += map(
                    _merge_overlapping_spans, self._verified(normalised.codes, batch)
                )
        spans = np.sort(
            _merge_overlapping_spans(np.concatenate(matches)), order=["start", "item"]
        )
        text_indices, spans["start"], spans["end"] = normalised.locate(
            spans["start"], spans["end"]
        )
        return text_indices, spans

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of shared q-grams in batches.

        Consecutive batches overlap by the maximum length of a match.
        """
        hashes = _hash_qgrams(codes, self._rule.q)
        positions = np.flatnonzero(self._is_used.take(hashes >> self._shift))
        slots = hashes[positions] >> self._shift
        slot_starts = self._slots[slots]
        counts = self._slots[slots + 1] - slot_starts
        bounds = [
            *np.flatnonzero(is_first(lengths_to_offsets(counts)[:-1] // _HITS_AT_ONCE)),
            len(positions),
        ]
        for start, stop in zip(bounds, bounds[1:]):
            overlap_end = positions[stop - 1] + self._rule.window + self._rule.edits
            batch = slice(start, np.searchsorted(positions, overlap_end))
            entries = ranges(slot_starts[batch], counts[batch])
            text_pos = np.repeat(positions[batch], counts[batch])
            is_match = self._hashes[entries] == hashes[text_pos]
            yield text_pos[is_match], self._positions[entries[is_match]]

    def _candidate_windows(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Return packed (band, start) keys for windows that meet the shared q-gram threshold."""
        rule = self._rule
        bands, band_offsets = np.divmod(
            text_pos - item_pos + len(self._codes), self._band_step
        )
        keys = bands << 32 | item_pos
        keys = sorted_distinct(
            np.concatenate([keys, keys[band_offsets < rule.edits] - (1 << 32)])
        )
        last_indices = np.arange(len(keys)) + self._needed[keys & _POSITION] - 1
        spread = keys.take(last_indices, mode="clip") - keys
        is_dense = (last_indices < len(keys)) & (spread <= rule.window - rule.q)
        keys, spread = keys[is_dense], spread[is_dense]

        positions = keys & _POSITION
        items = self._item_at(positions)
        offset = positions - self._starts[items]
        window = self._windows[items]
        min_keys = keys - np.minimum(window - rule.q - spread, offset)
        max_keys = keys - np.maximum(offset + window - self._lengths[items], 0)
        min_keys[1:] = np.maximum(min_keys[1:], max_keys[:-1] + 1)
        return ranges(min_keys, np.maximum(max_keys - min_keys + 1, 0))

    def _verified(self, codes: np.ndarray, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the spans of windows that align within their edit budget, grouped by length."""
        starts = keys & _POSITION
        items = self._item_at(starts)
        origins = starts + (keys >> 32) * self._band_step - len(self._codes)
        width = self._band_step + self._rule.edits
        for length in np.unique(self._windows[items]):
            indices = np.flatnonzero(self._windows[items] == length)
            patterns = self._codes[starts[indices] + np.arange(length)[:, None]]
            texts = codes.take(
                origins[indices] + np.arange(length + width)[:, None], mode="clip"
            )
            costs = banded_alignment(patterns, texts)
            edits = costs.min(axis=0)
            ends = origins[indices] + costs.argmin(axis=0) + length
            spans = np.rec.fromarrays(
                [items[indices], ends - length, ends, edits], dtype=_SPAN
            )
            yield np.asarray(spans)[edits <= self._rule.budget(length)]

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, positions, "right") - 1


def banded_alignment(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return the edit distance of each full pattern within its text, for every ending diagonal.

    Each column is one pattern-text pair. The band has ``len(texts) - len(patterns)`` diagonals,
    and an alignment may start on any of them.
    """
    width = len(texts) - len(patterns)
    costs = np.zeros((width, patterns.shape[1]), np.int16)
    for row, characters in enumerate(patterns):
        deletion_costs = costs[1:] + 1
        costs += texts[row : row + width] != characters
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for diagonal in range(1, width):
            np.minimum(costs[diagonal], costs[diagonal - 1] + 1, out=costs[diagonal])
    return costs


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans of the same item, keeping the lowest edit count."""
    spans = spans[np.lexsort((spans["start"], spans["item"]))]
    offset = spans["item"] << 40
    is_start = np.ones(len(spans), bool)
    is_start[1:] = (spans["start"] + offset)[1:] > np.maximum.accumulate(
        spans["end"] + offset
    )[:-1]
    merged = spans[is_start]
    group_starts = np.flatnonzero(is_start)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    merged["edits"] = np.minimum.reduceat(spans["edits"], group_starts)
    return merged
