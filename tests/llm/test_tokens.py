"""Test encoding, token files and packing against the tokenizer library's full-text output."""

import os
import random
from collections import Counter
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import to_row_multiset
from tests.llm.texts import DOCUMENT_SCHEMA, generate_text
from varve.llm import packing, token_files
from varve.llm.tokens import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    WordEncoder,
    supports_word_encoding,
)

BY_WORDS = "word_bpe_49k.json"
BY_BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZ1 '\n\t\r\v\f\x1c\xa0\u0301Σİé😀.",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]


def definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def encode_whole_texts(
    name: str, rows: list[tuple], end_id: int = 1
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(definition(name))
    return [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id]
        for _, t in rows
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge-case and typical documents, sorted by document ID."""
    rng = random.Random(1)
    edge_cases = [
        (None, "no id"),
        (-5, None),
        (-4, ""),
        (-3, " "),
        (-2, "twice"),
        (-2, "twice"),
    ]
    typical_rows = [
        (doc_id, generate_text(rng, rng.randint(1, 40))) for doc_id in range(300)
    ]
    return [*edge_cases, (-1, generate_text(rng, 30_000)), *typical_rows]


def test_cached_word_encoding_matches_full_text_encoding():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 30)))
        for _ in range(3_000)
    ]
    expected = encode_whole_texts(BY_WORDS, list(enumerate(texts)))
    encoder = WordEncoder(definition(BY_WORDS), cache_bytes=20_000)
    for start in range(0, len(texts), 100):
        ids, offsets = encoder.encode(pa.array(texts)[start : start + 100])
        actual = [[*tokens, 1] for tokens in np.split(ids, offsets[1:-1])]
        assert actual == expected[start : start + 100]


def test_word_encoding_requires_tokenizer_that_drops_whitespace():
    assert supports_word_encoding(definition(BY_WORDS)) and not supports_word_encoding(
        definition(BY_BYTES)
    )


@pytest.mark.parametrize(
    "name, end_id, dtype", [(BY_WORDS, 1, "<u2"), (BY_BYTES, 70_000, "<u4")]
)
def test_token_files_preserve_corpus_order(
    spark, frame, tmp_path, rows, name, end_id, dtype
):
    documents = (
        frame(DOCUMENT_SCHEMA, *rows)
        .selectExpr("*", "1 AS part", "2 AS start")
        .repartition(5)
    )
    vocabulary = Vocabulary.load(spark, name, end_id)
    manifest = sorted(
        token_files.write_token_files(documents, str(tmp_path), vocabulary).collect()
    )

    ids = encode_whole_texts(name, rows, end_id)
    starts = accumulate(map(len, ids), initial=0)
    token_bytes = [np.array(tokens, TOKEN_ID_DTYPE).tobytes() for tokens in ids]
    expected = Counter(zip([doc_id for doc_id, _ in rows], starts, token_bytes))
    assert (
        to_row_multiset(token_files.read_token_files(spark, str(tmp_path))) == expected
    )

    part_tokens = [
        np.memmap(tmp_path / f"{entry.name}.tokens", dtype, "r") for entry in manifest
    ]
    assert len(part_tokens) > 1 and np.array_equal(
        np.concatenate(part_tokens), np.concatenate(ids)
    )
    last_part = token_files.TokenPart(tmp_path.as_uri(), manifest[-1].name, dtype)
    assert [tokens.tolist() for tokens in last_part] == ids[
        manifest[-1].first_document :
    ]
    assert not last_part[0].flags.owndata


def test_empty_input_produces_no_tokens_or_pieces(spark, frame, tmp_path):
    vocabulary = Vocabulary.load(spark, BY_WORDS, 1)
    assert token_files.write_token_files(
        frame(DOCUMENT_SCHEMA), str(tmp_path), vocabulary
    ).isEmpty()
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
    assert packing.pack(
        packing.tokenize_and_split(frame(DOCUMENT_SCHEMA), vocabulary)
    ).isEmpty()


def test_pack_assigns_each_piece_once_with_minimal_waste(spark, frame, rows):
    capacity = 128
    ids = encode_whole_texts(BY_WORDS, rows)
    documents = frame(DOCUMENT_SCHEMA, *rows).selectExpr(
        "*", "1 AS piece", "2 AS length"
    )
    pieces = packing.tokenize_and_split(
        documents, Vocabulary.load(spark, BY_WORDS, 1), capacity
    )
    packed_df = packing.pack(
        pieces.selectExpr("*", "'mine' AS rank", "-1 AS offset"), capacity
    )

    expected = Counter(
        (
            doc_id,
            start // capacity,
            start,
            np.array(tokens[start : start + capacity], TOKEN_ID_DTYPE).tobytes(),
            "mine",
        )
        for (doc_id, _), tokens in zip(rows, ids)
        for start in range(0, len(tokens), capacity)
    )
    assert (
        to_row_multiset(packed_df, "doc_id", "piece", "start", "token_ids", "rank")
        == expected
    )
    sequences = dict(
        packing.assemble_sequences(packed_df)
        .select("sequence_id", "token_ids")
        .collect()
    )
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(
            piece.token_ids
        )
    assert max(map(len, sequences.values())) == 4 * capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(map(len, ids)) / capacity + 3
    repacked_df = packing.pack(pieces.repartition(3), capacity)
    assert to_row_multiset(repacked_df) == to_row_multiset(
        packed_df, *repacked_df.columns
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack(frame("doc_id long, piece int, length long", (1, 0, length)), 10)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_sequence_minimises_slack_over_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for combination, num_sequences in packing.plan_sequences(remaining, 20):
        for _ in range(num_sequences):
            pieces = list(remaining.elements())
            sums = {
                sum(subset)
                for n in range(len(pieces) + 1)
                for subset in combinations(pieces, n)
            }
            assert sum(Counter(combination).elements()) == max(sums & set(range(21)))
            assert Counter(combination) <= remaining
            remaining = remaining - Counter(combination)
    assert not remaining


def test_minimum_slack_outperforms_best_fit_decreasing():
    # Best-fit decreasing packs both length-3 pieces together and needs three sequences.
    assert list(packing.plan_sequences({3: 2, 2: 4}, 7)) == [({3: 1, 2: 2}, 2)]


def test_best_plan_packs_long_pieces_early_to_reduce_sequence_count():
    rng = random.Random(3)
    length_counts = Counter(rng.randint(1, 4_096) for _ in range(1_000))
    plan = packing.choose_best_plan(length_counts, 4_096)
    packed_counts = Counter()
    for combination, num_sequences in plan:
        assert sum(Counter(combination).elements()) <= 4_096
        packed_counts.update(num_sequences * list(Counter(combination).elements()))
    baseline = packing.plan_sequences(length_counts, 4_096)
    assert packed_counts == length_counts and sum(n for _, n in plan) < sum(
        n for _, n in baseline
    )
