"""Normalise text to lowercase words so matching ignores case, spacing and punctuation."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from varve.llm.arrays import lengths_to_offsets

_SPACE = ord(" ")
# All letters and digits are in the first four Unicode planes.
_TABLE_SIZE = 0x40000


def to_code_points(text: str) -> np.ndarray:
    """Convert text to a uint32 array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_normalisation_table(categories: str) -> np.ndarray:
    characters = map(chr, range(_TABLE_SIZE))
    normalised = (
        c.lower()[0] if unicodedata.category(c)[0] in categories else " "
        for c in characters
    )
    return to_code_points("".join(normalised))


class NormalisedTexts:
    """Lowercased texts with each run of characters outside ``categories`` collapsed to one space.

    Args:
        categories: The first letters of the Unicode categories to treat as word characters.
        gap: The number of padding zeros before, between and after the texts.

    Attributes:
        codes: The concatenated code points of the normalised texts, including padding.
    """

    def __init__(self, texts: Sequence[str], categories: str, gap: int = 1):
        self._gap = gap
        self._starts = lengths_to_offsets([len(text) + gap for text in texts]) + gap
        raw_codes = to_code_points(("\0" * gap).join(["", *texts, ""]))
        codes = _build_normalisation_table(categories).take(raw_codes, mode="clip")
        codes[self._starts[:, None] - np.arange(1, gap + 1)] = 0
        is_space = codes == _SPACE
        self._kept = ~(is_space & np.roll(is_space, 1))
        self.codes = codes[self._kept]

    def texts(self) -> list[str]:
        """Return the normalised texts without leading or trailing spaces."""
        joined = self.codes.tobytes().decode("utf-32-le")
        return [text.strip(" ") for text in joined.split("\0" * self._gap)[1:-1]]

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map spans of ``codes`` to text indices and start and end offsets in the original texts.

        Each span is assigned to the text containing its midpoint.
        """
        source_offsets = np.flatnonzero(self._kept)
        text_indices = (
            np.searchsorted(self._starts, source_offsets[(starts + ends) // 2], "right")
            - 1
        )
        text_starts = self._starts[text_indices]
        text_ends = self._starts[text_indices + 1] - self._gap
        starts = np.maximum(source_offsets.take(starts, mode="clip"), text_starts)
        ends = np.minimum(source_offsets.take(ends - 1, mode="clip") + 1, text_ends)
        return text_indices, starts - text_starts, ends - text_starts
