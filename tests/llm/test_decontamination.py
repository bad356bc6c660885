"""Tests for benchmark decontamination, checked against brute-force alignment of every window."""

import random

import numpy as np
import pytest

from tests.comparing import to_row_multiset
from tests.llm.texts import DOCUMENT_SCHEMA, apply_random_edits, generate_text
from varve.llm import qgrams
from varve.llm.decontamination import drop_contaminated, find_contaminated_passages
from varve.llm.qgrams import MatchRule, QGramIndex

ITEM_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    positions = np.arange(len(text) + 1)
    text_chars = np.array(list(text), "U1")
    costs = np.zeros_like(positions)
    for character in pattern:
        substitution_costs = costs[:-1] + (text_chars != character)
        costs += 1
        costs[1:] = np.minimum(costs[1:], substitution_costs)
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def matches(item: str, text: str, rule: MatchRule) -> bool:
    size = min(len(item), rule.window)
    windows = (item[start : start + size] for start in range(len(item) - size + 1))
    within_budget = (
        min_substring_edit_distance(window, text) <= rule.budget(size)
        for window in windows
    )
    return len(item) >= rule.shortest_item and any(within_budget)


@pytest.mark.parametrize("hits_at_once", [7, 1_000_000])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(24, 4, 3, 12), MatchRule(20, 0, 5, 10)]
)
def test_qgram_index_matches_brute_force(rule, hits_at_once, monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)

    def random_string(length: int) -> str:
        return "".join(rng.choices("acgé", k=length))

    items = [random_string(rng.randint(9, rule.window + 6)) for _ in range(8)] + [
        "ac" * rule.window
    ]
    texts = [
        random_string(rng.choice([0, 30]))
        + "".join(
            apply_random_edits(rng, item, rng.randint(0, 2 * rule.edits + 1), "acgé")
        )
        + random_string(rng.choice([0, 30]))
        for item in items * 8
    ]
    text_indices, spans = QGramIndex(items, rule).passages(texts)
    expected = {
        (text_index, item_index)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items[:-1] + [items[-1][: rule.window + 1]])
        if matches(item, text, rule)
    }
    assert (
        set(zip(text_indices, spans["item"])) == expected and 10 < len(expected) < 150
    )


@pytest.mark.parametrize("block_characters", [300, 1_000_000])
def test_locates_passages_and_drops_contaminated_documents(frame, block_characters):
    rng = random.Random(1)
    question = generate_text(rng, 40, "south")
    answer = generate_text(rng, 40, "east")
    filler = generate_text(rng, 300_000)
    items = [(1, question), (1, question), (2, question), (None, answer)]
    benchmark = frame(ITEM_SCHEMA, *items, (3, None), (4, ""), (5, "yes"))
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "yes"),
        (3, question[:40]),
        (4, question[40:80]),
    ]
    reformatted = answer.upper().replace(" ", ",\n  ")
    contaminated_rows = [
        (5, f"{filler}… {question}"),
        (6, reformatted),
        (6, reformatted),
        (7, answer[30:110]),
    ]
    documents = (
        frame(DOCUMENT_SCHEMA, *clean_rows, *contaminated_rows)
        .selectExpr("*", "'old' AS passages")
        .coalesce(1)
    )

    result = find_contaminated_passages(
        documents, benchmark, block_characters=block_characters
    )
    passages = result.selectExpr("doc_id", "inline(passages)")
    assert to_row_multiset(passages.filter("doc_id < 7")) == {
        (5, 1, len(filler) + 2, len(filler) + 2 + len(question), 0): 1,
        (5, 2, len(filler) + 2, len(filler) + 2 + len(question), 0): 1,
        (6, None, 0, len(reformatted), 0): 2,
    }
    decontaminated = drop_contaminated(
        documents, benchmark, block_characters=block_characters
    )
    assert to_row_multiset(decontaminated) == {(*row, "old"): 1 for row in clean_rows}


def test_empty_inputs_have_no_contamination(frame):
    text = generate_text(random.Random(2), 30)
    assert (
        drop_contaminated(frame(DOCUMENT_SCHEMA, (1, text)), frame(ITEM_SCHEMA)).count()
        == 1
    )
    assert find_contaminated_passages(
        frame(DOCUMENT_SCHEMA), frame(ITEM_SCHEMA, (1, text))
    ).isEmpty()


def test_rejects_rule_unsupported_by_qgram_lemma():
    with pytest.raises(ValueError, match="no q-gram intact"):
        MatchRule(window=50, edits=5, q=10)
