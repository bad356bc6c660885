"""Loader tests with hand-computed expectations, including failed, repeated and late loads."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import key_hash
from tests.comparing import to_row_multiset
from tests.settings import settings
from varve import (
    Batch,
    ChecksFailed,
    LoadContext,
    LoadRefused,
    LoadStillRunning,
    RowLimits,
    Status,
    TableSpec,
    Warehouse,
    loader_for,
)
from varve.layout import (
    END_OF_TIME,
    START_OF_TIME,
    VALIDITY_SCHEMA,
    VALIDITY_COLUMN_NAMES,
)
from varve.loaders.child import ParentLookup
from varve.loaders.history import HistoryLoader
from varve.loaders.keyed import stored
from varve.loaders.registry import REGISTRY_SCHEMA, RegistryLoader
from varve.loaders.versioned import OLDER
from varve.operators import log_reports, narrowing
from varve.operators.batches import BatchSeries
from varve.operators.checks import BATCH_CHECKS
from varve.operators.master_keys import KeyDomain
from varve.sources import clustered
from varve.sources.table import CURRENT, RETENTION_SETTING

TABLE_SCHEMA = "id bigint, val string"
JAN, FEB, MAR, APR = (datetime(2020, month, 1) for month in (1, 2, 3, 4))
SECOND = timedelta(seconds=1)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def loader(warehouse):
    def build(kind: str, name: str = "thing", **options):
        spec_options = {
            "columns": TABLE_SCHEMA,
            "keys": ["id"],
            "surrogate_key": "sk",
        } | options
        return loader_for(kind, warehouse, name, **spec_options)

    return build


@pytest.fixture
def batch(frame):
    def build(
        effective_at: datetime,
        load_type: str,
        *rows,
        columns=TABLE_SCHEMA,
        session=None,
        **kwargs,
    ) -> Batch:
        context = LoadContext(
            session or f"S{effective_at}", "test", load_type, effective_at, **kwargs
        )
        return Batch(frame(columns, *rows), context)

    return build


@pytest.fixture
def story(batch) -> list[Batch]:
    """Return three batches that update key 2, delete and reinsert key 3, and insert key 4."""
    return [
        batch(JAN, "Initial", (1, "a"), (2, "b"), (3, "c")),
        batch(FEB, "Full", (1, "a"), (2, "x"), (4, "d")),
        batch(MAR, "Delta", (3, "c")),
    ]


EXPECTED_SCENARIO_VERSIONS = {
    (-1, "UNKNOWN", 1, START_OF_TIME, END_OF_TIME, True, False): 1,
    (1, "a", 1, START_OF_TIME, END_OF_TIME, True, False): 1,
    (2, "b", 1, START_OF_TIME, FEB - SECOND, False, False): 1,
    (2, "x", 2, FEB, END_OF_TIME, True, False): 1,
    (3, "c", 1, START_OF_TIME, FEB - SECOND, False, True): 1,
    (3, "c", 2, MAR, END_OF_TIME, True, False): 1,
    (4, "d", 1, FEB, END_OF_TIME, True, False): 1,
}


def versions(target) -> dict:
    return to_row_multiset(target.read(), "id", "val", *VALIDITY_COLUMN_NAMES)


def failures(checks) -> dict[str, int]:
    return {check.check_name: check.actual for check in checks if not check.passed}


def test_history_tracks_updates_deletes_and_reinserts(loader, story, at_any_size):
    target = loader("domain_history")
    results = target.run_all(story)
    assert versions(target) == EXPECTED_SCENARIO_VERSIONS
    assert [failures(result.checks) for result in results] == [
        {},
        {"deleted_key": 1},
        {},
    ]
    assert set(to_row_multiset(target.as_of(FEB - SECOND / 2), "val")) == {
        ("UNKNOWN",),
        *zip("abc"),
    }
    assert set(to_row_multiset(target.as_of(FEB), "val")) == {("UNKNOWN",), *zip("axd")}
    assert ("val", 7) in to_row_multiset(
        target.table.statistics(), "column_name", "row_count"
    )
    assert not failures(target.verify(MAR))


@pytest.mark.parametrize("kind", ["domain_history", "master_pair", "mart_dimension"])
def test_late_batch_rolls_back_later_loads_and_allows_rerun(
    loader, story, kind, at_any_size
):
    target = loader(kind, statistics=False)
    target.run_all([story[0], story[2]])
    highest_key = target.table.latest().highest_key
    statuses = [result.status for result in target.run_all(story)]
    assert statuses == [Status.SKIPPED, Status.SUCCEEDED, Status.SUCCEEDED]
    assert versions(target) == EXPECTED_SCENARIO_VERSIONS
    assert target.read().filter(f"dw_version > 1 AND sk <= {highest_key}").isEmpty()


def test_reload_at_same_timestamp_replaces_batch_without_reusing_keys(
    loader, batch, story
):
    target = loader("store_history")
    target.run_all(story[:2])
    discarded_keys = to_row_multiset(
        target.read().filter("dw_start_date > '2000-01-01'"), "sk"
    )
    target.run(*batch(FEB, "Delta", (1, "z"), session="correction"))
    assert set(to_row_multiset(target.current(), "id", "val")) == {
        (1, "z"),
        (2, "b"),
        (3, "c"),
    }
    assert len(discarded_keys) == 2 and not discarded_keys & to_row_multiset(
        target.read(), "sk"
    )


def test_undated_loads_in_same_second_create_separate_versions(loader, frame):
    target = loader("store_history")
    for value in "abc":
        target.run(frame(TABLE_SCHEMA, (1, value)), LoadContext(value, "test", now=FEB))
    start_dates = dict(to_row_multiset(target.read(), "val", "dw_start_date").keys())
    assert start_dates == {"a": START_OF_TIME, "b": FEB + SECOND, "c": FEB + 2 * SECOND}


def test_daily_dimension_accepts_same_day_and_rejects_earlier_day(loader, batch):
    target = loader("daily_dimension")
    target.run_all(
        [batch(FEB, "Full", (1, "a")), batch(FEB, "Full", (1, "b"), session="again")]
    )
    with pytest.raises(LoadRefused):
        target.run(*batch(JAN, "Full", (1, "c")))
    periods = to_row_multiset(
        target.read().filter("id = 1"), "val", "scd_start_date", "scd_end_date"
    )
    assert set(periods) == {("a", FEB, FEB - SECOND), ("b", FEB, END_OF_TIME)}


def test_clustered_dimension_keeps_files_sorted_and_disjoint(
    loader, batch, spark, monkeypatch
):
    monkeypatch.setattr(clustered, "ROWS_PER_FILE", 100)
    target = loader("mart_dimension")

    def load_and_check_files(effective_at, *ids) -> set[str]:
        with settings(spark, NO_COALESCE_CONF):
            target.run(
                *batch(effective_at, "Delta", *[(n, str(effective_at)) for n in ids])
            )
        files = target.current().inputFiles()
        keys = sum(
            sorted([row.id for row in spark.read.parquet(f).collect()] for f in files),
            [],
        )
        assert keys == sorted(keys) and set(ids) < set(keys)
        return set(files)

    initial_files = load_and_check_files(JAN, *range(0, 598, 2))
    assert len(initial_files) == 3 and not target.table.unused_folders()
    assert len(initial_files - load_and_check_files(FEB, 301)) == 1
    load_and_check_files(MAR, 0, 3, 591, 999)


@pytest.fixture
def extract(story, frame):
    rows = [
        (*row, context.effective_at)
        for source_df, context in story
        for row in source_df.collect()
    ]
    return frame(f"{TABLE_SCHEMA}, batch_at timestamp_ntz", *rows)


def test_late_batch_allows_rerun_of_backfilled_batches(loader, story, extract, batch):
    target = loader("domain_history", newest_by=["val"], statistics=False)
    target.backfill(extract, BatchSeries([context for _, context in story]))
    target.run(*batch(FEB - SECOND, "Delta"))
    target.run_all(story)
    assert versions(target) == EXPECTED_SCENARIO_VERSIONS


def test_incremental_loads_continue_after_backfill(loader, story, extract):
    target = loader("master_pair", newest_by=["val"], statistics=False)
    target.backfill(extract, BatchSeries([context for _, context in story[:2]]))
    statuses = [result.status for result in target.run_all(story)]
    assert statuses == [Status.SKIPPED, Status.SKIPPED, Status.SUCCEEDED]
    assert versions(target) == EXPECTED_SCENARIO_VERSIONS


def test_backfill_does_not_overwrite_loaded_table(loader, story, extract):
    target = loader("store_history", newest_by=["val"])
    series = BatchSeries([context for _, context in story[:2]])
    target.backfill(extract, series)
    target.run(*story[2])
    before = to_row_multiset(target.read())
    assert (
        target.backfill(extract, series).status
        is target.run(*story[2]).status
        is Status.SKIPPED
    )
    with pytest.raises(LoadRefused):
        target.backfill(extract, series.with_settings(package_name="other"))
    with pytest.raises(LoadRefused):
        target.adopt(target.read(), LoadContext("adopt", "test", effective_at=FEB))
    assert to_row_multiset(target.read()) == before


def test_backfill_audit_columns_rejects_and_logs_match_sequential_loads(
    loader, story, extract, frame
):
    bad_rows_df = frame(
        f"{TABLE_SCHEMA}, batch_at timestamp_ntz", (None, "n", FEB), (1, "", JAN)
    )
    dirty_df = extract.union(bad_rows_df)
    series = BatchSeries([context for _, context in story])
    backfilled, sequential = (
        loader("mart_dimension", name, newest_by=["val"]) for name in "ab"
    )
    backfilled.backfill(dirty_df, series)
    sequential.run_all(
        Batch(dirty_df.filter(BatchSeries([context]).holds()), context)
        for context in series
    )

    def collect_audit_data(target) -> list:
        outcomes_df = target.log.outcomes(target.spec.name)
        checks_df = outcomes_df.select("session_no", F.inline("checks"))
        counts_df = outcomes_df.select("session_no", F.explode("counts")).filter(
            "key LIKE 'rows%'"
        )
        audit_values = to_row_multiset(
            target.read(), "id", "dw_version", "dw_session_no", "dw_hash"
        )
        batch_checks_df = checks_df.filter(F.col("check_name").isin(*BATCH_CHECKS))
        return [
            audit_values,
            to_row_multiset(target.rejects()),
            to_row_multiset(batch_checks_df),
            to_row_multiset(counts_df),
        ]

    assert collect_audit_data(backfilled) == collect_audit_data(sequential)
    limited_target = loader(
        "store_history", "c", newest_by=["val"], row_limits=RowLimits(lower=4)
    )
    with pytest.raises(ChecksFailed, match="row_limits"):
        limited_target.backfill(dirty_df, series)


def test_views_reflect_later_loads_while_earlier_reads_keep_snapshot(
    loader, story, batch, spark
):
    target = loader("transactions", statistics=False)
    target.run(*story[0])
    view = target.create_view("followed")
    snapshot_df = target.read()
    loader("transactions", statistics=False).run(*story[1])
    target.run_all([story[2], batch(APR, "Delta", (1, "z"))])
    assert set(to_row_multiset(view.at(APR), "val")) == set(zip("zxcd"))
    assert set(to_row_multiset(snapshot_df, "val")) == set(zip("abc"))


def test_create_views_registers_all_tables_in_new_session(
    loader, story, spark, warehouse
):
    loader("daily_dimension", "mart.thing").run_all(story[:2])
    loader("stage", "stage.thing").run(*story[2])
    session = spark.newSession()
    views = Warehouse(session, warehouse.root.path).create_views()
    assert views == ["mart_thing", "mart_thing_as_of", "stage_thing"]
    session.sql("SET VAR mart_thing_as_of_at = TIMESTAMP_NTZ '2020-01-15'")
    query = "SELECT m.val FROM mart_thing_as_of m JOIN stage_thing USING (id)"
    assert to_row_multiset(session.sql(query)) == {("c",): 1}


def test_declared_master_key_is_allocated_using_batch_settings(
    loader, frame, warehouse
):
    warehouse.save(
        "source_systems", frame("system_code string, system_key bigint", ("eam", 1))
    )
    domains_schema = "domain_key bigint, domain_code string, domain_version string"
    warehouse.save("key_domains", frame(domains_schema, (7, "thing", "2")))
    target = loader(
        "lookup_pair",
        columns="mk bigint, system_code string, id bigint",
        keys=["mk"],
        newest_by=["id"],
        master_key={
            "column": "mk",
            "domain": "thing",
            "name": "ThingMK",
            "keys": ["id"],
        },
    )

    def load(session: str, settings_json: str, *rows):
        context = LoadContext.from_settings(session, "test", settings_json)
        target.run(frame("system_code string, id bigint", *rows), context)

    with pytest.raises(LoadRefused, match="version 1"):
        load("S1", "{}", ("eam", 5))
    load("S1", '{"version": 2, "separator": "|"}', ("eam", 5), ("other", 5))
    load("S2", '{"version": 2, "separator": "|"}', ("eam", 5), ("eam", 6))
    registry = dict(
        warehouse.find("keys.7.ThingMK").read().select("bk_hash", "mk_value").collect()
    )
    allocated_keys = {n: registry[key_hash(f"eam|{n}")] for n in (5, 6)}
    expected = {(mk, key_hash(f"{mk}|eam|{n}")): 1 for n, mk in allocated_keys.items()}
    assert to_row_multiset(target.read().filter("mk > 0"), "mk", "dw_hash") == expected
    assert to_row_multiset(target.rejects(), "dw_reject_reason") == {
        ("unknown_system",): 1
    }


def test_registry_inherits_only_distinct_entries_of_its_domain(frame, warehouse):
    entries = [("A", 1, "ThingMK", 5), ("A", 1, "ThingMK", 5), ("A", 2, "ThingMK", 9)]
    systems_df = frame("system_code string, system_key bigint")
    registry = RegistryLoader(warehouse, KeyDomain(1, "ThingMK", ["id"]), systems_df)
    registry.inherit(frame(REGISTRY_SCHEMA, *entries), LoadContext("S1", "test"))
    assert to_row_multiset(registry.read(), *registry.spec.names) == {entries[0]: 1}


def test_adopt_rejects_corrupt_history(loader, frame):
    duplicate_current_rows = [
        (1, "a", version, JAN, END_OF_TIME, True, False) for version in (1, 2)
    ]
    target = loader("store_history")
    with pytest.raises(ChecksFailed, match="double_current"):
        target.adopt(
            frame(f"{TABLE_SCHEMA}, {VALIDITY_SCHEMA}", *duplicate_current_rows),
            LoadContext("S", "P"),
        )
    assert target.read().isEmpty()


def test_table_pair_view_uses_as_of_session_variable(loader, story, spark):
    target = loader("transactions", statistics=False)
    target.run_all(story)
    view = target.create_view("things")
    assert "sk" not in spark.table("things").columns
    assert set(to_row_multiset(spark.table("things"), "val")) == set(zip("axcd"))
    assert set(to_row_multiset(view.at(FEB), "val")) == set(zip("axd"))
    spark.sql("SET VAR things_at = TIMESTAMP_NTZ '2020-01-31 23:59:59.5'")
    assert set(to_row_multiset(spark.table("things"), "val")) == set(zip("abc"))


def test_closed_versions_are_written_once(loader, batch, story):
    target = loader("store_history")
    target.run_all(story[:2])
    older_paths = set(target.table.latest().paths(OLDER))
    target.run(*batch(APR, "Full", (1, "changed")))
    assert older_paths and older_paths < set(target.table.latest().paths(OLDER))


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_load_rewrites_only_files_with_changed_keys(
    loader, batch, spark, as_if_large, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", broadcast_keys)
    schema = "id bigint, amount decimal(8,2)"
    fact = loader("fact", columns=schema, control_totals=["amount"], statistics=True)

    def load_and_check_totals(effective_at, load_type, ids, amount) -> set[str]:
        fact.run(
            *batch(
                effective_at,
                load_type,
                *[(n, Decimal(amount)) for n in ids],
                columns=schema,
            )
        )
        [(count, total)] = fact.current().agg(F.count("*"), F.sum("amount")).collect()
        totals = fact.table.latest().load["totals"]
        assert (int(totals["live_rows"]), Decimal(totals["live_amount"])) == (
            count,
            total,
        )
        assert fact.row_counts()[CURRENT] == count
        assert set(to_row_multiset(fact.table.statistics(), "row_count")) == {
            (fact.read().count(),)
        }
        return set(fact.current().inputFiles())

    with settings(spark, NO_COALESCE_CONF):
        initial_files = load_and_check_totals(JAN, "Initial", range(200), 1)
    after_full = load_and_check_totals(FEB, "Full", range(1, 201), 1)
    after_delta = load_and_check_totals(MAR, "Delta", [0, 110], 5)
    assert (
        len(initial_files),
        len(initial_files - after_full),
        len(after_full - after_delta),
    ) == (8, 1, 1)
    assert load_and_check_totals(APR, "Delta", [110], 5) == after_delta
    plan = fact.read()._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan and fact.read().count() == 202
    with settings(spark, {RETENTION_SETTING: "0"}):
        expired = {path.rpartition("/")[2] for path in fact.table.unused_folders()}
    assert {
        file for file in initial_files if file.rpartition("/")[2] in expired
    } == initial_files - after_delta


@pytest.mark.parametrize("size", [1_000, 200_000])
def test_load_checks_cover_whole_table_at_any_size(loader, spark, size):
    target = loader("store_history")
    for effective_at, load_type, ids_df, value in [
        (JAN, "Initial", spark.range(size), "'a'"),
        (FEB, "Delta", spark.range(10), "'b'"),
        (MAR, "Full", spark.range(10, size), "'a'"),
        (APR, "Delta", spark.range(500, 501), "'c'"),
    ]:
        context = LoadContext(str(effective_at), "test", load_type, effective_at)
        load_checks = target.run(
            ids_df.selectExpr("id", f"{value} AS val"), context
        ).checks
        assert failures(load_checks) == (
            {"deleted_key": 20} if effective_at >= MAR else {}
        )
    assert set(target.verify(APR)) <= set(load_checks)


def test_corrupt_older_versions_fail_load(loader, story):
    target = loader("store_history")
    target.run_all(story[:2])
    table, base = target.table, target.table.latest()
    corrupt_draft = table.write(table.read(OLDER), base, [OLDER], keep=base.parts)
    table.publish(replace(corrupt_draft, load=base.load))
    with pytest.raises(ChecksFailed, match="version_repeated"):
        target.run(*story[2])


@pytest.mark.parametrize("lost", [3, 2], ids=["of the batch", "beside it"])
def test_row_dropped_on_write_fails_row_count_check(
    loader, story, batch, monkeypatch, lost
):
    target = loader("fact", newest_by=["val"])
    target.run(*story[0])
    monkeypatch.setattr(target, "_to_files", lambda df: df.filter(F.col("id") != lost))
    with pytest.raises(ChecksFailed, match="row_count"):
        target.run(*batch(FEB, "Delta", (3, "changed")))


def test_surrogate_keys_do_not_depend_on_partitioning(loader, spark):
    keys = []
    for num_partitions in (4, 40):
        target = loader("fact", f"thing{num_partitions}")
        with settings(
            spark,
            {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            for value in "ab":
                df = spark.range(0, 100, 1, num_partitions).withColumn(
                    "val", F.lit(value)
                )
                target.run(df, LoadContext(value, "test"))
        keys.append(dict(target.read().select("id", "sk").collect()))
    assert keys[0] == keys[1] and max(keys[0].values()) < 200_000


def test_type1_surrogate_keys_are_stable_across_updates_and_deletes(loader, story):
    target = loader("type1")
    target.run(*story[0])
    keys = to_row_multiset(target.read(), "id", "sk")
    target.run_all(story[1:])
    assert keys < to_row_multiset(target.read(), "id", "sk")
    assert dict(to_row_multiset(target.read(), "id", "row_change_type").keys()) == {
        -1: "I",
        1: "I",
        2: "U",
        3: "U",
        4: "I",
    }


def test_supports_key_only_table(loader, batch):
    target = loader("store_history", columns="id bigint", surrogate_key=None)
    target.run_all(
        [batch(JAN, "Full", (1, "a"), (2, "b")), batch(FEB, "Full", (1, "other"))]
    )
    assert set(to_row_multiset(target.read(), "id", "dw_is_deleted")) == {
        (1, False),
        (2, True),
    }


def test_detects_value_moved_between_columns_despite_hash_collision(loader, batch):
    schema = "id bigint, a string, b string"
    target = loader("store_history", columns=schema, hash_separator="~")
    target.run(*batch(JAN, "Full", (1, "v", None), columns=schema))
    target.run(*batch(FEB, "Full", (1, None, "v"), columns=schema))
    assert to_row_multiset(target.read(), "dw_hash") == {(key_hash("1~v~"),): 2}


def test_supports_column_and_session_names_that_need_escaping(loader, batch):
    schema = "`Site No` bigint, `select` string, `a.b-c` string"
    session = "it's \\ ${odd}/ü"
    target = loader(
        "mart_dimension", columns=schema, keys=["Site No"], surrogate_key="Site SK"
    )
    target.run(*batch(JAN, "Full", (1, "a", "b"), columns=schema, session=session))
    assert to_row_multiset(target.read(), "dw_session_no") == {(session,): 2}


@pytest.mark.parametrize(
    "rows, failed",
    [
        ([(5, "e"), (5, "e")], {"row_count": 1, "key_unique": 1}),
        ([(5, "e"), (None, "f")], {"row_count": 1, "key_unique": 1, "key_not_null": 1}),
        ([], {"row_limits": 0}),
    ],
)
def test_failed_batch_leaves_table_unchanged_and_can_be_retried(
    loader, batch, story, rows, failed
):
    target = loader("fact", row_limits=RowLimits(lower=1))
    target.run(*story[0])
    before = to_row_multiset(target.read())
    with pytest.raises(ChecksFailed) as exc_info:
        target.run(*batch(FEB, "Full", *rows))
    assert failures(exc_info.value.results) == failed
    assert (
        to_row_multiset(target.read()) == before and not target.table.unused_folders()
    )
    log_entry = target.log.outcomes().filter("status = 'Failed'").first()
    assert all(name in log_entry.message for name in failed)
    assert target.run(*story[1]).status is Status.SUCCEEDED


def test_history_checks_detect_faulty_merge(warehouse, story):
    class NonClosingHistoryLoader(HistoryLoader):
        def _closed(self):
            return stored(CURRENT)

    target = NonClosingHistoryLoader(
        warehouse, TableSpec("thing", TABLE_SCHEMA, ["id"])
    )
    with pytest.raises(ChecksFailed) as exc_info:
        target.run_all(story)
    assert failures(exc_info.value.results) == {
        "double_current": 2,
        "overlap": 1,
        "daily_cardinality": 2,
    }


def test_warning_does_not_fail_load(loader, story):
    target = loader("type1", row_limits=RowLimits(lower=10))
    result = target.run(*story[0])
    assert result.status is Status.SUCCEEDED and failures(result.checks) == {
        "row_limits": 3
    }


def test_severity_override_preserves_other_loader_defaults(loader):
    severities = loader("type1", severities={"row_limits": "fatal"}).severities
    assert severities["row_limits"] == severities["unknown_member"] == "fatal"


def test_failed_output_is_kept_in_test_session(loader, batch):
    target = loader("stage")
    result = target.run(*batch(JAN, "Full", (None, "a"), session="my testSession"))
    assert result.status is Status.FAILED
    assert to_row_multiset(target.read(), "id", "val") == {(None, "a"): 1}


def test_rejects_include_all_invalid_rows_of_raw_batch(loader, batch):
    target = loader("stage")
    rows = [(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "sound")]
    target.run(*batch(JAN, "Full", *rows, session="my testSession"))
    reasons = dict(target.rejects().select("val", "dw_reject_reason").collect())
    assert reasons == dict.fromkeys("ab", "repeated_key") | dict.fromkeys(
        "cd", "null_key"
    )


def test_rejects_are_stored_with_reason(loader, batch):
    target = loader("mart_dimension", newest_by=["val"])
    result = target.run(*batch(JAN, "Full", (1, "a"), (1, "b"), (None, "c"), (-1, "d")))
    assert set(to_row_multiset(target.rejects(), "val", "dw_reject_reason")) == {
        ("c", "null_key"),
        ("d", "reserved_key"),
    }
    assert set(to_row_multiset(target.read(), "id", "val")) == {
        (-1, "UNKNOWN"),
        (1, "b"),
    }
    assert [
        result.counts[f"rows_{name}"] for name in ("accepted", "rejected", "read")
    ] == [2, 2, 1]


def test_schema_enforcement_rejects_nonconforming_rows(loader, batch):
    schema = "id bigint, val varchar(2) NOT NULL"
    target = loader("type1", columns=schema, enforce_columns=True)
    rows = [(" 1 ", "ab"), ("2", "abc"), ("3", None), ("x", "a")]
    target.run(*batch(JAN, "Full", *rows, columns="id string, val string"))
    assert set(to_row_multiset(target.read(), "id", "val")) == {(-1, "U"), (1, "ab")}
    assert set(to_row_multiset(target.rejects(), "id", "val")) == set(rows[1:])


def test_rerun_does_not_load_data_staged_by_later_session(loader, story):
    stage = loader("stage", "staged")
    fact = loader("fact")
    stage.run(*story[0])
    fact.run(lambda: stage.read_for(story[0].context), story[0].context)
    stage.run_all(story[1:])
    rerun_result = fact.run(lambda: stage.read_for(story[0].context), story[0].context)
    assert rerun_result.status is Status.SKIPPED
    with pytest.raises(LoadRefused, match="does not hold"):
        fact.run(lambda: stage.read_for(story[1].context), story[1].context)


def test_table_can_be_read_without_spec(loader, story, warehouse, as_if_large):
    target = loader("fact")
    target.run_all(story)
    assert to_row_multiset(warehouse.find("thing").read()) == to_row_multiset(
        target.read()
    )
    assert warehouse.find("other") is None


def test_log_reports_summarize_warehouse_log(loader, batch, story, warehouse):
    stage = loader("stage", "staged")
    fact = loader("fact", sources=["staged"])
    for target in (stage, fact):
        target.run_all(
            [story[0], batch(FEB, "Full", (1, "a"), (1, "a"))], keep_going=True
        )
    log_df = log_reports.to_log_messages(warehouse.log.entries())

    statuses_df = log_reports.get_latest_statuses(log_df)
    assert to_row_multiset(statuses_df, "status", "may_run") == {
        ("Succeeded", False): 2,
        ("Failed", True): 2,
    }
    assert to_row_multiset(log_reports.sum_row_counts(log_df), "rows_read") == {(3,): 2}
    assert (
        to_row_multiset(log_reports.resolve_settings(log_df), "effective_load_type")[
            ("Full",)
        ]
        == 2
    )
    assert ("key_unique", 1) in to_row_multiset(
        log_reports.summarize_checks(log_df), "check_name", "failed"
    )
    impacted_df = log_reports.find_impacted_tables(log_df)
    assert to_row_multiset(impacted_df, "object_code", "nearest_failed") == {
        ("thing", "staged"): 1
    }


def test_small_batch_looks_up_parent_and_master_keys_in_large_tables(
    loader, batch, frame, warehouse, as_if_large
):
    large_batch = batch(JAN, "Full", *[(n, "eam") for n in range(40)])
    small_batch = batch(FEB, "Delta", (7, "eam"), (99, "eam"))
    parents = loader("mart_dimension")
    parents.run(*large_batch)
    [(parent_key,)] = to_row_multiset(parents.read().filter("id = 7"), "sk")
    with ParentLookup(warehouse, "thing", "sk", required=False)(
        *small_batch
    ) as facts_df:
        assert set(to_row_multiset(facts_df, "id", "sk")) == {(7, parent_key), (99, -1)}

    systems_df = frame("system_code string, system_key bigint", ("eam", 10))
    registry = RegistryLoader(warehouse, KeyDomain(1, "ThingMK", ["id"]), systems_df)
    results = registry.run_all(
        Batch(df.toDF("id", "system_code"), context)
        for df, context in (large_batch, small_batch)
    )
    assert [result.counts["rows_new"] for result in results] == [40, 1]
    assert len(to_row_multiset(registry.entries(), "mk_value")) == 41


def test_stage_keeps_only_latest_batch_and_deletes_expired_files(loader, story, spark):
    target = loader("stage")
    with settings(spark, {RETENTION_SETTING: "0"}):
        target.run_all(story)
        assert not target.table.unused_folders()
    assert to_row_multiset(target.read(), "id", "val") == {(3, "c"): 1}
    assert to_row_multiset(target.previous(), "id", "val") == to_row_multiset(
        story[1].rows
    )


def test_fact_load_rejects_read_time_outside_tolerance(loader, batch):
    fact = loader("fact")
    with pytest.raises(LoadRefused):
        fact.run(*batch(JAN, "Full", (1, "a"), read_at=JAN - 2 * SECOND))
    assert (
        fact.run(*batch(JAN, "Full", (1, "a"), read_at=JAN + SECOND)).counts["rows_new"]
        == 1
    )


def test_load_is_refused_after_upstream_failure(loader, batch):
    duplicate_key_batch = batch(JAN, "Full", (1, "a"), (1, "a"))
    loader("stage", "staged").run_all([duplicate_key_batch], keep_going=True)
    with pytest.raises(LoadRefused, match="staged"):
        loader("fact", sources=["staged"]).run(*duplicate_key_batch)


def test_stale_running_load_blocks_series_until_reset(loader, story):
    target = loader("fact")
    target.log.append("thing", story[0].context, Status.RUNNING)
    with pytest.raises(LoadStillRunning):
        target.run_all(story, keep_going=True)
    assert target.read().isEmpty()
    target.log.append("thing", story[0].context, Status.READY)
    assert target.run(*story[0]).status is Status.SUCCEEDED


def test_load_that_crashes_after_publish_is_not_applied_twice(
    loader, story, monkeypatch
):
    crashing_loader = loader("fact")
    crashing_loader.table.ensure()
    publish = crashing_loader.table.publish

    def publish_and_crash(draft):
        publish(draft)
        raise SystemExit

    monkeypatch.setattr(crashing_loader.table, "publish", publish_and_crash)
    with pytest.raises(SystemExit):
        crashing_loader.run(*story[0])
    statuses = [result.status for result in loader("fact").run_all(story[:2])]
    assert statuses == [Status.SKIPPED, Status.SUCCEEDED]
    assert crashing_loader.status(story[0].context) is Status.SUCCEEDED


def test_schema_mismatch_raises_until_table_is_recreated(loader, story):
    with pytest.raises(ValueError, match="lacks the columns colour"):
        loader("stage", columns=f"{TABLE_SCHEMA}, colour string").run(*story[0])
    loader("stage").run(*story[0])
    with pytest.raises(ValueError, match="other columns: val"):
        loader("stage", columns="id bigint").run(*story[1])
    id_only_stage = loader("stage", columns="id bigint", statistics=True)
    id_only_stage.table.recreate()
    assert (
        id_only_stage.read().isEmpty()
        and id_only_stage.run(*story[1]).status is Status.SUCCEEDED
    )
