"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_row_multiset
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    generate_text,
    generate_words,
)
from varve.llm import groups
from varve.llm.jaccard import join
from varve.llm.jaccard.join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from varve.llm.jaccard.prefixes import choose_match_counts
from varve.llm.jaccard.shingles import SimilarityThreshold, compute_shingle_sets
from varve.llm.jaccard.tiles import TileMember, TileIndex


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(
    rows: list[tuple], similarity: SimilarityThreshold = SimilarityThreshold()
) -> Counter:
    shingle_sets = [(doc_id, shingles(text, similarity.width)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(
        [s for s in shingle_sets if s[1] and s[0] is not None], 2
    ):
        if components[id_a] != components[id_b] and 100 * len(
            a & b
        ) >= similarity.percent * len(a | b):
            min_id, max_id = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: min_id if root == max_id else root
                for doc_id, root in components.items()
            }
    return Counter(
        (doc_id, len(shingle_set), components[doc_id])
        for doc_id, shingle_set in shingle_sets
    )


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate borderline near duplicates, edit chains, shared passages and very short texts."""
    rng = random.Random(seed)
    edit_words = generate_words(rng, 50)
    passage = generate_words(rng, 90)
    texts = [generate_words(rng, rng.randint(1, 200)) for _ in range(60)]
    for length, num_copies in ((40, 60), (140, 200), (600, 10)):
        original = generate_words(rng, length)
        max_edits = length // 16
        texts += [
            apply_random_edits(rng, original, rng.randint(1, max_edits), edit_words)
            for _ in range(num_copies)
        ]
    texts.append(generate_words(rng, 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2, edit_words))
    texts += [generate_words(rng, rng.randint(5, 40)) + passage for _ in range(60)]
    texts += [passage[: rng.randint(3, 30)] for _ in range(20)]
    texts += [rng.choices("ab", k=rng.randint(0, 40)) for _ in range(80)]
    rng.shuffle(texts)
    return [(7 * index - 50, " ".join(text)) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity, tile_shingles",
    [(SimilarityThreshold(), join.TILE_SHINGLES), (SimilarityThreshold(2, 90), 3_000)],
)
def test_groups_match_brute_force(frame, similarity, tile_shingles):
    rows = generate_near_duplicate_corpus(tile_shingles)
    result = find_similar_groups(
        frame(DOCUMENT_SCHEMA, *rows).repartition(5), similarity, tile_shingles
    )
    assert to_row_multiset(result) == brute_force_components(rows, similarity)


def test_groups_match_brute_force_on_large_corpus_code_paths(
    frame, as_if_large, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 0)
    rows = generate_near_duplicate_corpus(2_000)
    result = find_similar_groups(
        frame(DOCUMENT_SCHEMA, *rows).repartition(5), tile_shingles=2_000
    )
    assert to_row_multiset(result) == brute_force_components(rows)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(frame):
    rows = generate_near_duplicate_corpus(1)
    first_id_by_set = {}
    expected = Counter()
    for doc_id, text in rows:
        if (shingle_set := frozenset(shingles(text, 5))) and first_id_by_set.setdefault(
            shingle_set, doc_id
        ) != doc_id:
            expected[doc_id, first_id_by_set[shingle_set], 1] = 1
    for (a, min_id), (b, max_id) in combinations(first_id_by_set.items(), 2):
        if 4 * len(a & b) >= 3 * len(a | b):
            expected[max_id, min_id, len(a & b) / len(a | b)] = 1
    assert (
        to_row_multiset(
            find_similar_pairs(frame(DOCUMENT_SCHEMA, *rows), tile_shingles=5_000)
        )
        == expected
    )


def test_groups_edge_case_rows(frame):
    long_text = generate_text(random.Random(1), 700_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, ""), (None, None)],
        *[(5, "One\x0bTWO"), (6, " one two "), (7, "one\xa0two"), (8, "É"), (9, "é")],
        # A Jaccard similarity of 3/4 is exactly at the threshold; 3/5 is below it.
        *[(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "x y a b c d e f g")],
        *[(13, "same id"), (13, "same id"), (13, "one two"), (None, "one two")],
        *[(14, long_text), (15, f"{long_text} and more")],
    ]
    documents = frame(DOCUMENT_SCHEMA, *rows).selectExpr(
        "*", "1 AS size", "2 AS component_id"
    )
    assert to_row_multiset(find_similar_groups(documents)) == brute_force_components(
        rows
    )


def test_empty_input_has_no_groups(frame):
    assert find_similar_groups(frame(DOCUMENT_SCHEMA)).isEmpty()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, "c"),
        (4, ""),
        (5, None),
        (None, "c"),
    ]
    documents = frame(DOCUMENT_SCHEMA, *rows).selectExpr("'x' AS leads", "*")
    assert to_row_multiset(drop_near_duplicates(documents)) == {
        ("x", *row): 1 for row in rows[2:]
    }


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    probe_counts, join_cells = [], join.join_cells

    def join_cells_spy(members, *args):
        probe_counts.append(members.filter("NOT is_resident").count())
        return join_cells(members, *args)

    monkeypatch.setattr(join, "join_cells", join_cells_spy)
    text = generate_text(random.Random(2), 80)
    documents = spark.range(10_000).selectExpr(
        "id AS doc_id", f"'{text} ' || id AS text"
    )
    assert to_row_multiset(find_similar_groups(documents), "component_id") == {
        (0,): 10_000
    }
    assert sum(probe_counts) < 10_000


def test_shingle_hashes_are_position_independent():
    first, second, short = compute_shingle_sets(
        pa.array(["a b c d", "x B  c d", "b c"]), 3
    )
    assert len(np.intersect1d(first, second)) == 1 and not np.isin(short, first).any()


def test_prefix_is_extended_only_while_cost_decreases():
    cheap_tokens = [50, 51, 52, 53]
    expensive_tokens = [1, 9_000, 18_000, 27_000]
    unshared_tokens = [0, 1, 2, 3]
    postings = np.array([cheap_tokens, cheap_tokens, expensive_tokens, unshared_tokens])
    match_counts = choose_match_counts(
        postings, np.full(4, 200), most=np.array([150, 2, 150, 150])
    )
    assert match_counts.tolist() == [4, 2, 1, 1]


def test_longer_prefix_requires_more_matches():
    def make_member(required_matches: int, *prefix: int) -> TileMember:
        return TileMember(
            0, True, 0, 0, 100, required_matches, np.array(prefix), np.arange(100)
        )

    index = TileIndex(
        [make_member(3, 1, 2, 3), make_member(3, 1, 2, 9), make_member(1, 1)],
        SimilarityThreshold(),
    )
    assert index.candidates(make_member(3, 1, 2, 3)).tolist() == [0, 2]
