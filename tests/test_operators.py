"""Tests for hashing, column naming, key assignment, sketches and load settings."""

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.awkward import key_hash
from tests.comparing import to_row_multiset
from tests.settings import settings
from varve import LoadContext, LoadType, TableSpec
from varve.functions.documents import parse_json_object, get_json_string
from varve.functions.hashing import compatible_hash, to_compatible_strings, exact_hash
from varve.layout import VALIDITY_SCHEMA
from varve.operators.batches import BatchSeries, estimate_key_churn
from varve.operators.checks import HISTORY_CHECKS, compute_history_metrics
from varve.operators.columns import conform, apply_name_style, without_technical_columns
from varve.operators.history import read_as_of, roll_back_to, with_derived_end_date
from varve.operators.master_keys import KeyDomain, unpivot_key_columns
from varve.operators.statistics import (
    build_column_sketches,
    find_heavy_hitters,
    merge_column_sketches,
)
from varve.operators.surrogate_keys import assign_keys_by_arrival
from varve.operators.unknown_member import with_true_unknown_member
from varve.plans.inputs import SITE_SPEC, Inputs, create_manual_context

MARCH = datetime(2024, 3, 1)


def test_compatible_hash_uses_canonical_date_and_float_formats(frame):
    df = frame(
        "n int, name string, day date, size double",
        (1, "Alice", date(2020, 1, 2), 10.5),
    )
    hashed_df = df.select(compatible_hash(to_compatible_strings(df, df.columns)))
    assert hashed_df.first()[0] == "AEA4060D6E89527BF393A632D8474261BFBA538A"


def test_only_exact_hash_distinguishes_column_positions(frame):
    df = frame("a string, b string", ("a~b", None), (None, "a~b"), ("a", "b"))
    assert len(to_row_multiset(df.select(compatible_hash([df.a, df.b])))) == 1
    assert len(to_row_multiset(df.select(exact_hash([df.a, df.b])))) == 3


def test_apply_name_style_converts_mixed_styles_and_rejects_collisions(frame):
    df = frame("AssetGUID int, `site-no` int, HTTPStatus int, loadDateTime int")
    renamed_df = apply_name_style(without_technical_columns(df), "snakeCase")
    assert renamed_df.columns == ["asset_guid", "site_no", "http_status"]
    with pytest.raises(ValueError, match="siteNo"):
        apply_name_style(frame("site_no int, `site no` int"), "camelCase")


def test_nonconforming_row_keeps_raw_values(frame):
    schema = StructType.fromDDL("code varchar(2) NOT NULL, size int")
    df = frame("code string, size string", ("ab", " 7 "), ("abc", "7.5"))
    assert set(to_row_multiset(conform(df, schema))) == {
        ("ab", 7, "", None),
        (None, None, "code,size", ("abc", "7.5")),
    }
    with pytest.raises(ValueError, match="size"):
        conform(df.drop("size"), schema)


def test_key_assignment_is_independent_of_row_order_and_partitioning(spark, data_root):
    postings_df = Inputs(spark, data_root / "sf0.01")["posting_extracts"].dropna(
        subset="posting_id"
    )
    original, repartitioned = (
        to_row_multiset(assign_keys_by_arrival(df, ["posting_id"], "batch_at", "sk"))
        for df in (postings_df, postings_df.repartition(13, "amount"))
    )
    assert original == repartitioned


def test_unregistered_key_domain_raises(frame):
    domains_df = frame(
        "domain_key bigint, domain_code string, domain_version string",
        (1, "asset", "1"),
    )
    with pytest.raises(LookupError, match="version 2 of the key domain asset"):
        KeyDomain.find(domains_df, "asset", "2", "AssetMK", ["asset_number"])


@pytest.mark.parametrize(
    "repair",
    [
        lambda sites_df: roll_back_to(sites_df, MARCH, "site_sk"),
        lambda sites_df: with_derived_end_date(sites_df, ["site_id"], "site_sk"),
        lambda sites_df: with_true_unknown_member(
            sites_df, SITE_SPEC, create_manual_context()
        ),
    ],
    ids=["rewind", "end dates", "unknown member"],
)
def test_repair_is_idempotent(spark, data_root, repair):
    sites_df = Inputs(spark, data_root / "sf0.01")["site_versions"]
    assert (
        to_row_multiset(sites_df)
        != to_row_multiset(repair(sites_df))
        == to_row_multiset(repair(repair(sites_df)))
    )


def test_rollback_preserves_earlier_as_of_reads(spark, data_root):
    sites_df = Inputs(spark, data_root / "sf0.01")["site_versions"]
    just_before = MARCH - timedelta(microseconds=1)
    before_df, after_df = (
        read_as_of(df, just_before) for df in (sites_df, roll_back_to(sites_df, MARCH))
    )
    assert to_row_multiset(before_df, "site_sk") == to_row_multiset(after_df, "site_sk")


def test_history_checks_match_brute_force_reference(frame, at_any_size):
    rng = random.Random(0)
    days = [MARCH + timedelta(days=n) for n in range(-4, 2)]
    rows = [
        (
            key,
            slot,
            rng.randint(1, 3),
            *rng.choices(days, k=2),
            rng.random() < 0.4,
            False,
        )
        for key in range(200)
        for slot in rng.sample(range(3), rng.randint(1, 3))
    ]
    history_df = frame(f"key int, slot int, {VALIDITY_SCHEMA}", *rows)
    versions = history_df.collect()
    expected = Counter()

    def filter_valid_at(day, rows) -> list:
        return [row for row in rows if row.dw_start_date <= day <= row.dw_end_date]

    for row in versions:
        key_versions = [other for other in versions if other.key == row.key]
        current_count, start = (
            sum(other.dw_is_current for other in key_versions),
            row.dw_start_date,
        )
        overlap_days = [
            day for day in days[1:5] if len(filter_valid_at(day, key_versions)) > 1
        ]
        expected["double_current"] += current_count > 1
        expected["overlap"] += any(
            other.dw_start_date < start
            for other in filter_valid_at(start, key_versions)
        )
        expected["version_repeated"] += (
            sum(other.dw_version == row.dw_version for other in key_versions) > 1
        )
        expected["deleted_key"] += not current_count and not filter_valid_at(
            MARCH, key_versions
        )
        expected["daily_cardinality"] += sum(
            len(filter_valid_at(day, [row])) for day in overlap_days
        )
    actual = compute_history_metrics(history_df, ["key"], "slot", MARCH)
    assert all(actual[check] == expected[check] > 0 for check in HISTORY_CHECKS)


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    df = spark.range(1_000_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 = 1 THEN -2 ELSE id END AS key",
    )
    heavy_hitters = dict(
        to_row_multiset(find_heavy_hitters(df, ["key"]), "key", "estimated_rows").keys()
    )
    assert heavy_hitters == pytest.approx({-1: 333_334, -2: 1_667}, abs=500)
    stats_df = merge_column_sketches(
        build_column_sketches(df, F.col("id") % 7), df.columns
    )
    distinct_counts = dict(
        to_row_multiset(stats_df, "column_name", "distinct_estimate").keys()
    )
    assert distinct_counts == pytest.approx({"id": 1_000_000, "key": 665_001}, rel=0.05)

    series = BatchSeries(
        [LoadContext(str(n), "P", "Full", datetime(2024, n, 1)) for n in (1, 2)]
    )
    january_df = df.filter("id < 900000").selectExpr(
        "id", "TIMESTAMP_NTZ '2024-01-01' AS batch_at"
    )
    february_df = df.filter("id >= 50000").selectExpr(
        "id", "TIMESTAMP_NTZ '2024-02-01' AS batch_at"
    )
    churn = estimate_key_churn(january_df.union(february_df), ["id"], series).first()
    assert churn[2:] == pytest.approx((900_000, 950_000, 100_000, 50_000), abs=20_000)


def test_context_arguments_override_settings_and_times_normalize_to_utc_seconds():
    settings_json = (
        '{"loadType": "FULL", "skipExisting": "True", "dwEndDate": "2999-01-01"}'
    )
    context = LoadContext.from_settings("S", "P", settings_json)
    assert (context.load_type, context.reload_unchanged) == (LoadType.FULL, True)
    assert LoadContext.from_settings("S", "P", context.settings).open_end == datetime(
        2999, 1, 1
    )
    assert abs(
        context.effective_at.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=1)

    local_time = datetime(
        2024, 3, 1, 13, 0, 0, 999, tzinfo=timezone(timedelta(hours=13))
    )
    overridden = LoadContext.from_settings("S", "P", settings_json, "delta", local_time)
    assert (overridden.load_type, overridden.effective_at) == (LoadType.DELTA, MARCH)
    with pytest.raises(ValueError):
        LoadContext("S", "P", "Weekly")


def test_inconsistent_table_spec_raises(spark):
    with pytest.raises(ValueError, match="surrogate key"):
        TableSpec("t", "id int", ["id"], unknown_member="integers")
    with pytest.raises(ValueError, match="does not declare code"):
        TableSpec("t", "id int", ["code"]).stored_schema(VALIDITY_SCHEMA)
    with pytest.raises(ValueError, match="fills dw_version itself"):
        TableSpec("t", "id int, dw_version int", ["id"]).stored_schema(VALIDITY_SCHEMA)


def test_json_object_allows_duplicate_keys(frame):
    text = '{"separator": "~", "loadType": "Full", "separator": "|"}'
    values = [
        get_json_string(parse_json_object("text"), path)
        for path in ("$.loadType", "$.separator")
    ]
    assert to_row_multiset(frame("text string", (text,)).select(*values)) == {
        ("Full", "|"): 1
    }


def test_batch_timestamp_with_fractional_seconds_raises(frame):
    schema = """
        session_no string, package_name string, load_type string, batch_at timestamp_ntz,
        read_at timestamp_ntz"""
    batch = ("S1", "test", "Full", datetime(2024, 1, 1, microsecond=1), None)
    with pytest.raises(ValueError, match="whole seconds"):
        BatchSeries.read(frame(schema, batch))


def test_business_key_supports_time_type(spark, frame):
    systems_df = frame("system_code string, system_key bigint", ("eam", 1))
    with settings(spark, {"spark.sql.timeType.enabled": "true"}):
        shifts_df = systems_df.selectExpr("system_code", "TIME '06:30:00.25' AS starts")
        key_parts_df = unpivot_key_columns(
            shifts_df, KeyDomain(1, "ShiftMK", ["starts"]), systems_df
        )
        expected = (key_hash("eam~06:30:00:250"), "06:30:00:250", None)
        assert to_row_multiset(key_parts_df, "bk_hash", "bk_time", "bk_string") == {
            expected: 1
        }
