"""The paths for hot keys and long histories give the same rows as the plain ones, spread evenly."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_row_multiset
from tests.settings import LOW_THRESHOLD_CONF, settings
from varve.layout import END_OF_TIME
from varve.operators import skew
from varve.operators.narrowing import BatchKeyFilter
from varve.operators.ordered import OrderedGroups, Lag, Scan
from varve.operators.skew import HOT_KEY_ROWS_SETTING, grid_join, hot_keys, spread_join
from varve.operators.temporal_joins import Timeline, join_overlapping

HISTORY_SCHEMA = (
    "key int, sk bigint, dw_start_date timestamp_ntz, dw_end_date timestamp_ntz"
)
BASE_TIME = datetime(2024, 3, 10, 2)
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """30,000 rows, of which key 0 has a third."""
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1000"}):
        yield spark.range(30_000).selectExpr(
            "id", "int(if(id < 10000, 0, id DIV 5)) AS key", "hash(id) AS value"
        )


def test_only_the_hot_key_is_found(skewed):
    hot = hot_keys(skewed, ["key"])
    assert [rows for _, rows in hot.row_counts.collect()] == [
        pytest.approx(10_000, rel=0.25)
    ]
    assert to_row_multiset(hot.split(skewed)[1], "key") == {(0,): 10_000}


def test_a_hot_key_is_found_in_a_tiny_file(spark, tmp_path):
    spark.range(0, 500_000, 1, 1).selectExpr("7 AS key").write.parquet(
        str(tmp_path / "tiny")
    )
    assert hot_keys(spark.read.parquet(str(tmp_path / "tiny")), ["key"]).count == 1


def test_any_number_of_hot_keys_is_split(spark):
    rows = spark.range(60_000).selectExpr("id", "id % 1500 AS key")
    with settings(spark, {HOT_KEY_ROWS_SETTING: "20"}):
        sliced = OrderedGroups(rows, ["key"], ["id"]).scan(rows, before=Lag("id"))
    slices = (
        spark.read.parquet(*sliced.inputFiles())
        .groupBy("key")
        .agg(F.max("_slice").alias("n"))
    )
    assert slices.filter("n > 1").count() == 1_500
    assert sliced.filter("before = id - 1500").count() == 58_500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_salted_join_equals_a_plain_one(skewed, frame, how):
    lookup = frame(
        "key bigint, name string", (0, "a"), (0, "b"), (2001, "c"), (None, "d")
    )
    salted = spread_join(skewed, lookup, ["key"], how)
    assert to_row_multiset(salted) == to_row_multiset(
        skewed.join(lookup, "key", how), *salted.columns
    )


def test_a_salted_join_spreads_the_hot_key_over_the_tasks(skewed, spark):
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined = spread_join(skewed, skewed.groupBy("key").count(), ["key"])
        per_task = to_row_multiset(
            joined.select(F.spark_partition_id(), F.isnull("count"))
        )
    assert max(per_task.values()) < 30_000 / 5


def test_a_grid_join_spreads_keys_that_are_hot_on_either_side(spark):
    def side(name: str, only_hot_here: int):
        key = f"CASE WHEN id < 300 THEN 900 WHEN id < 600 THEN {only_hot_here} ELSE id END AS key"
        return spark.range(1_000).selectExpr(key, f"id AS {name}")

    left, right = side("one", 901), side("other", 902)
    with settings(spark, {**NO_AQE_OR_BROADCAST_CONF, HOT_KEY_ROWS_SETTING: "100"}):
        joined = grid_join(
            left, right, ["key"], hot_keys(left, ["key"]), hot_keys(right, ["key"])
        )
        assert to_row_multiset(joined) == to_row_multiset(left.join(right, "key"))
        per_task = to_row_multiset(joined.select("key", F.spark_partition_id()))
    for hot_key in (900, 901, 902):
        pairs = [count for (key, _), count in per_task.items() if key == hot_key]
        assert max(pairs) < sum(pairs) / 2


def test_exact_copies_are_spread_too(spark):
    copies = spark.range(0, 32_000, numPartitions=32).selectExpr("id DIV 32000 AS key")
    with settings(spark, {**NO_AQE_OR_BROADCAST_CONF, HOT_KEY_ROWS_SETTING: "1000"}):
        joined = spread_join(copies, copies.groupBy("key").count(), ["key"])
        per_task = to_row_multiset(
            joined.select(F.spark_partition_id(), F.isnull("count"))
        )
    assert max(per_task.values()) < 32_000 / 3


def test_only_a_small_batch_is_broadcast_to_narrow_a_table(skewed, frame):
    small = BatchKeyFilter(
        frame("key bigint", (2001,), (2001,), (None,), (2**40,)), ["key"], 30_000
    )
    assert to_row_multiset(small.narrow(skewed), "key") == {(2001,): 5}
    assert BatchKeyFilter(skewed, ["key"], 30_000).narrow(skewed) is skewed


def test_sliced_windows_equal_plain_ones(skewed, spark):
    rows = skewed.withColumn("key", F.nullif("key", F.lit(0)))

    def scanned():
        groups = OrderedGroups(rows, ["key"], ["value", "id"])
        scans = {kind.__name__: kind("id") for kind in Scan.__subclasses__()}
        return groups.scan(rows, **scans)

    sliced = scanned()
    slices = to_row_multiset(spark.read.parquet(*sliced.inputFiles()), "key", "_slice")
    assert max(slices.values()) < 2_000
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1000000"}):
        assert to_row_multiset(sliced) == to_row_multiset(scanned())


@pytest.fixture(params=["no", "few", "very many"])
def long_histories(request, spark, monkeypatch):
    """Runs a test on each of the ways in which keys with long histories are told apart."""
    if request.param == "very many":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {} if request.param == "no" else LOW_THRESHOLD_CONF):
        yield


def generate_random_periods(seed: int, count: int) -> list[tuple]:
    """Short, long, open, nested and inverted periods, most of them of key 0."""
    chance = random.Random(seed)
    periods = [(0, -1, datetime(1, 1, 1), BASE_TIME)]
    for sk in range(count):
        start = BASE_TIME + timedelta(seconds=chance.randrange(300))
        end = start + timedelta(seconds=chance.choice([-2, -1, 0, 0, 1, 3, 7, 8, 70]))
        periods.append(
            (max(0, chance.randint(-12, 8)), sk, start, END_OF_TIME if sk == 5 else end)
        )
    return periods


def test_a_lookup_finds_the_latest_covering_version(frame, long_histories):
    history = generate_random_periods(1, 70)
    moments = [
        BASE_TIME + timedelta(milliseconds=n) for n in range(-2_000, 400_000, 700)
    ] + [None]
    facts = [(key, at) for key in (0, 1, 2, 99, None) for at in moments]

    def covering(key, at):
        found = [
            (start, sk)
            for of, sk, start, end in history
            if of == key and at and start <= at < end + timedelta(seconds=1)
        ]
        return max(found)[1] if found else None

    timeline = Timeline(frame(HISTORY_SCHEMA, *history), ["key"], "sk", ["sk"])
    found = timeline.look_up(frame("key int, at timestamp_ntz", *facts, *facts), "at")
    assert to_row_multiset(found) == {
        (key, at, covering(key, at)): 2 for key, at in facts
    }

    few = [(key, start) for key, _, start, _ in history if key][:3]
    found = timeline.settle().look_up(frame("key int, at timestamp_ntz", *few), "at")
    assert set(to_row_multiset(found)) == {
        (key, at, covering(key, at)) for key, at in few
    }


def test_fractions_of_a_second_in_a_history_are_cut_off_on_every_path(
    frame, long_histories
):
    starts = [BASE_TIME + timedelta(seconds=10 * number + 0.5) for number in range(20)]
    history = frame(
        HISTORY_SCHEMA,
        *[(0, sk, start, END_OF_TIME) for sk, start in enumerate(starts)],
    )
    facts = frame("key int, at timestamp_ntz", (0, BASE_TIME + timedelta(seconds=10.2)))
    assert to_row_multiset(
        Timeline(history, ["key"], "sk", ["sk"]).look_up(facts, "at"), "sk"
    ) == {(1,): 1}


def test_overlapping_periods_are_paired_once(frame, long_histories):
    left = generate_random_periods(2, 90)
    right = generate_random_periods(3, 70)
    expected = Counter()
    for key, sk, start, end in left:
        partners = [
            r[1] for r in right if r[0] == key and max(start, r[2]) <= min(end, r[3])
        ]
        expected.update((sk, partner) for partner in partners or [None])

    pairs = join_overlapping(
        frame(HISTORY_SCHEMA, *left).toDF("key", "left_sk", "since", "until"),
        frame(HISTORY_SCHEMA, *right),
        ["key"],
        ("since", "until"),
        ("dw_start_date", "dw_end_date"),
        keep_unmatched_by="left_sk",
    )
    assert to_row_multiset(pairs, "left_sk", "sk") == expected
