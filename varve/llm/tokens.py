"""Tokenize text using a tokenizer file from the ``tokenizers`` library.

Token ids are stored in DataFrames as a single binary value of little-endian uint32s, which Spark
transfers much faster than an array column.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from varve.llm.arrays import lengths_to_offsets, ranges
from varve.llm.tasks import Batches, iter_chunks

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 256

# Tokenizer steps that process each whitespace-delimited word independently of its context.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "StripAccents"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_DROPPING_SPLITS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    highest_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, filename: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer JSON file from a local ``folder`` (default: ``$TOKENIZER_DIR``)."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
            "utf-8"
        )
        highest_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, highest_id)

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text``, yielding each chunk with its flat token ids and per-row offsets.

        Appends ``end_id`` to every text and adds no other special tokens. Null text is treated as
        empty.
        """
        encoder = _get_encoder(self.definition.value)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids, offsets = encoder.encode(chunk["text"].fill_null("").cast(pa.string()))
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            yield chunk, terminated_ids, offsets + np.arange(len(offsets))


class TextEncoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        ids_per_text = [
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        ids = np.concatenate([np.array(ids, TOKEN_ID_DTYPE) for ids in ids_per_text])
        return ids, lengths_to_offsets([len(ids) for ids in ids_per_text])


class WordEncoder(TextEncoder):
    """Caching encoder for tokenizers that process whitespace-delimited words independently.

    Produces the same ids as ``TextEncoder`` many times faster by tokenizing each distinct word
    once. When the cache is full, it evicts the most recently added words, which tend to be the
    rarest.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        super().__init__(definition)
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)
        self._offsets = lengths_to_offsets([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._learn(self._words[num_cached:].to_numpy(zero_copy_only=False))

        word_indices = dict_encoded.indices.to_numpy()[num_cached:]
        starts = self._offsets[word_indices]
        lengths = self._offsets[word_indices + 1] - starts
        ids = self._ids[ranges(starts, lengths)]
        while self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget_after(len(self._words) * 3 // 4)
        return ids, lengths_to_offsets(lengths)[word_lists.offsets.to_numpy()]

    def _learn(self, words: np.ndarray) -> None:
        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        self._ids, self._offsets = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )

    def _forget_after(self, num_words: int) -> None:
        self._words, self._offsets = (
            self._words[:num_words],
            self._offsets[: num_words + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]


def supports_word_encoding(definition: str) -> bool:
    """Return whether word-by-word encoding is known to give the same ids as full-text encoding."""
    config = json.loads(definition)

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and first_step in _SPACE_DROPPING_SPLITS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            c.isspace() for token in config["added_tokens"] for c in token["content"]
        )
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return (WordEncoder if supports_word_encoding(definition) else TextEncoder)(
        definition
    )
