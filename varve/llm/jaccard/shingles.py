"""Word shingling and the Jaccard similarity threshold for comparing shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from varve.llm.arrays import lengths_to_offsets, sorted_distinct

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityThreshold:
    """Minimum Jaccard similarity, in ``percent``, between sets of ``width``-word shingles."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def suffices(self, overlap, size, other_size):
        """Check if two sets' overlap meets the threshold. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of this size needs to meet the threshold."""
        return -(-self.percent * size // 100)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words produces one shingle. A text that is null or has no words produces none.
    """
    word_hashes, text_indices = _hash_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that a short one still produces one full-width shingle.
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.uint64)
    padded[np.arange(len(word_hashes)) + text_indices * (width - 1)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes *= _MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    ends = starts[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return [sorted_distinct(hashes[start:end]) for start, end in zip(starts, ends)]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash that identifies a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, in order, and the index of the text it belongs to."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    return hashes[encoded.indices.to_numpy()[is_word]], text_indices[is_word]
