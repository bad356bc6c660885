"""Tests that shards are balanced, co-locate duplicates and have contiguous slot numbers."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_row_multiset
from tests.llm.texts import DOCUMENT_SCHEMA, generate_text
from varve.llm.sharding import (
    assign_shards,
    add_shard_metrics,
    place_by_dot_product,
    write_shards,
)


def assert_contiguous_slots(sharded_df):
    for _, slots in sharded_df.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))


def compute_skew_ratios(sharded_df) -> np.ndarray:
    """Return the ratio of the largest to the smallest shard by bytes, tokens and row count."""
    totals = sharded_df.groupBy("shard").agg(
        F.sum("size"), F.sum("tokens"), F.count("*")
    )
    totals = np.array(totals.collect())[:, 1:]
    return totals.max(axis=0) / totals.min(axis=0)


@pytest.fixture
def texts() -> list[str]:
    rng = random.Random(1)
    return [generate_text(rng, int(rng.lognormvariate(4, 1)) + 1) for _ in range(6_000)]


@pytest.mark.parametrize(
    "copied", ["copy " * 100, None], ids=["too large for a shard", "tiny"]
)
def test_balances_bytes_when_one_third_of_rows_are_duplicates(frame, texts, copied):
    documents = frame(DOCUMENT_SCHEMA, *enumerate(texts + [copied] * 3_000))
    sharded_df = assign_shards(add_shard_metrics(documents), 8)
    assert compute_skew_ratios(sharded_df)[0] < 1.01
    assert_contiguous_slots(sharded_df)


def test_assigns_slots_to_edge_case_rows(frame):
    rows = [(1, None), (2, ""), (None, "é"), (3, "x " * 500_000), (4, "a"), (4, "a")]
    documents = frame(DOCUMENT_SCHEMA, *rows).selectExpr(
        "*", "'mine' AS salt", "'old' AS Shard"
    )
    sharded_df = assign_shards(add_shard_metrics(documents), 16)
    assert (
        sharded_df.columns
        == "doc_id text salt size tokens group_key shard slot".split()
    )
    expected_sizes = {(1, 1): 1, (2, 1): 1, (None, 3): 1, (3, 1_000_001): 1, (4, 2): 2}
    assert (
        to_row_multiset(sharded_df.filter("salt = 'mine'"), "doc_id", "size")
        == expected_sizes
    )
    assert len(to_row_multiset(sharded_df, "shard")) == 4
    assert_contiguous_slots(sharded_df)
    assert assign_shards(add_shard_metrics(frame(DOCUMENT_SCHEMA)), 16).isEmpty()


def test_shards_are_written_in_slot_order(spark, frame, texts, tmp_path):
    sharded_df = assign_shards(
        add_shard_metrics(frame(DOCUMENT_SCHEMA, *enumerate(texts[:200]))), 2
    )
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=30)
    [file] = (tmp_path / "out/shard=1/block=1").glob("*.parquet")
    assert [row.slot for row in spark.read.parquet(str(file)).collect()] == list(
        range(30, 60)
    )


def test_places_item_in_bin_with_best_aligned_residual_capacity():
    residual = np.array([[1.0, 0.0, 0.1], [0.1, 0.0, 1.0]])
    bins = place_by_dot_product(np.array([[0.0, 0.0, 0.5], [0.5, 0.0, 0.0]]), residual)
    assert bins.tolist() == [1, 0] and residual.max() == 0.5
