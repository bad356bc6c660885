"""Evaluate learned row limits and match rules on held-out data."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from tests.comparing import database, to_row_multiset
from varve import LoadType, RowLimits
from varve.operators.matching import match_records
from varve.operators.row_limits import apply_limits, learn_limits, get_row_limits
from varve.plans.inputs import Inputs
from varve.plans.keys import MATCH_FIELDS, prepare_asset_records
from varve.plans.monitoring import TRAINING_CUTOFF, learn_row_limits
from varve.sources.scratch import store

LOAD_SCHEMA = "object_code string, logged_at timestamp_ntz, count_rows bigint"
RECORD_SCHEMA = (
    "node int, system string, label string, name string, model int, colour string"
)
MONDAY = datetime(2024, 4, 1)


def get_intra_group_pairs(group_by_member: dict) -> set[frozenset]:
    """Return all unordered pairs of members that belong to the same group."""
    members = defaultdict(list)
    for member, group in group_by_member.items():
        members[group].append(member)
    return {
        frozenset(pair) for group in members.values() for pair in combinations(group, 2)
    }


def test_limits_capture_weekly_seasonality_and_ignore_outliers(frame):
    rng = random.Random(0)
    days = [MONDAY + timedelta(days=n) for n in range(28)]
    baseline_counts = {day: 300 if day.weekday() > 4 else 1000 for day in days}
    train_rows = [
        ("t", day, round(rng.gauss(1, 0.03) * baseline_counts[day])) for day in days
    ]
    train_rows[3], train_rows[9] = ("t", days[3], 0), ("t", days[9], 10_000)
    limits = learn_limits(frame(LOAD_SCHEMA, *train_rows, ("seldom", MONDAY, 5)))

    holdout_rows = [
        ("t", day, count)
        for day in (days[0], days[5])
        for count in (0, 300, 1000, 10_000)
    ]
    result_df = apply_limits(
        frame(LOAD_SCHEMA, *holdout_rows, ("seldom", MONDAY, 5)), limits
    )
    assert result_df.count() == len(holdout_rows)
    valid_loads = to_row_multiset(
        result_df.filter("within_limits"), "logged_at", "count_rows"
    )
    assert set(valid_loads) == {(days[0], 1000), (days[5], 300)}

    lower, upper = get_row_limits(limits, "t", days[5].date()).bounds(LoadType.FULL)
    assert 200 < lower < 300 < upper < 400
    assert get_row_limits(limits, "seldom", days[5].date()) == RowLimits()


def test_limits_cover_holdout_loads_and_are_tighter_than_historical_range(
    spark, data_root
):
    db = database(data_root / "sf0.1")
    db.register("result", learn_row_limits(spark, str(data_root / "sf0.1")).toArrow())
    [(coverage, width, naive_width)] = db.sql(f"""
        SELECT avg(within_limits::INT), median(ln((expect_max + 1) / (expect_min + 1))),
            median(seen)
        FROM result JOIN (
            SELECT object_code, ln((max(count_rows) + 1) / (min(count_rows) + 1)) AS seen
            FROM load_log
            WHERE status = 'Succeeded' AND count_rows >= 0 AND logged_at < '{TRAINING_CUTOFF}'
            GROUP BY ALL
        ) USING (object_code)""").fetchall()
    assert coverage > 0.93 and width < 0.6 * naive_width


def test_rules_learned_from_partial_labels_have_high_precision_and_recall(frame):
    # Synthetic devices, each in two systems; 10% have the placeholder name "spare".
    rng, records = random.Random(0), []
    for device in range(600):
        name = "spare" if device % 10 == 0 else f"name{device}"
        model = rng.randrange(40)
        is_labelled = rng.random() < 0.4
        for system_idx, system in enumerate(("eam", "gis")):
            label = f"g{device}" if is_labelled else None
            records.append(
                (2 * device + system_idx, system, label, name, model, rng.choice("rgb"))
            )
    records += [
        (2_000, "eam", None, None, None, None),
        (2_002, "gis", None, None, None, None),
    ]

    matched_df = match_records(
        frame(RECORD_SCHEMA, *records), ["name", "model", "colour"]
    )
    predicted_pairs = get_intra_group_pairs(
        dict(to_row_multiset(matched_df, "node", "lead").keys())
    )
    true_pairs = get_intra_group_pairs({node: node // 2 for node, *_ in records})
    assert len(predicted_pairs & true_pairs) > 0.9 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) > 0.9 * len(predicted_pairs)


def test_no_matches_without_labels(frame):
    duplicates_df = frame(
        RECORD_SCHEMA,
        (1, "eam", None, "pump", 1, "r"),
        (2, "gis", None, "pump", 1, "r"),
    )
    assert match_records(duplicates_df, ["name", "model"]).isEmpty()


def test_matches_assets_with_masked_guids(spark, data_root):
    records = store(prepare_asset_records(Inputs(spark, data_root / "sf0.1"))).rows
    is_holdout = F.xxhash64("label") < 0
    masked_df = records.withColumn("label", F.when(~is_holdout, F.col("label")))
    cluster_ids = dict(
        to_row_multiset(match_records(masked_df, MATCH_FIELDS), "node", "lead").keys()
    )

    holdout_labels = dict(
        to_row_multiset(
            records.filter(is_holdout & F.isnotnull("label")), "node", "label"
        ).keys()
    )
    systems = dict(to_row_multiset(records, "node", "system").keys())
    true_pairs = {
        pair
        for pair in get_intra_group_pairs(holdout_labels)
        if len({systems[node] for node in pair}) == 2
    }
    assert len(true_pairs & get_intra_group_pairs(cluster_ids)) > 0.6 * len(true_pairs)
    assert len(cluster_ids) < 0.3 * records.count()


def test_rejects_best_rule_when_all_rules_are_weak(frame):
    # Synthetic devices, each in two systems; hundreds share each colour.
    records = [
        (
            2 * device + system_idx,
            system,
            f"guid-{device}" if device % 2 else None,
            None,
            None,
            colour,
        )
        for device, colour in enumerate(["red", "green", "blue"] * 200)
        for system_idx, system in enumerate(["eam", "erp"])
    ]
    matched_df = match_records(frame(RECORD_SCHEMA, *records), ["colour"])
    assert to_row_multiset(matched_df, "matched_by") == {("label",): 600}
