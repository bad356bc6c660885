"""Every job against its SQL statement, and the laws of the columns that SQL cannot state."""

import json
import re
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrameWriter

from tests.awkward import CONTROL_TABLES, generate_edge_case_tables, write_tables
from tests.comparing import assert_same_rows, database
from tests.settings import LOW_THRESHOLD_CONF, settings
from varve.plans import shared_sql
from varve.plans.catalog import jobs, get_reference_sql

JOBS = jobs()
UNSCALABLE_PLAN_NODES = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)
UNPARTITIONED_WINDOW = re.compile(
    r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


class Outcome(NamedTuple):
    rows: pa.Table
    plan: str


class JobRunner:
    """Runs each job once on one folder of tables, several at a time."""

    def __init__(self, spark, data_dir):
        self.database = database(data_dir)
        self.pool = ThreadPoolExecutor(5)
        self._started: dict[str, Future] = {}

        @inheritable_thread_target(spark)
        def run(name: str) -> Outcome:
            result = JOBS[name](spark, str(data_dir))
            return Outcome(
                result.toArrow(), result._jdf.queryExecution().executedPlan().toString()
            )

        self._run = run

    def start(self, name: str) -> Future:
        if name not in self._started:
            self._started[name] = self.pool.submit(self._run, name)
        return self._started[name]

    def sql(self, name: str, query: str) -> list[tuple]:
        """Query the inputs and the job's ``result``."""
        self.database.register("result", self.start(name).result().rows)
        return self.database.sql(query).fetchall()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def runs(request, spark, data_root, tmp_path_factory):
    is_sample = request.param == "sample"
    if is_sample:
        folder = data_root / "sf0.01"
    else:
        folder = write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        )
    with settings(spark, {} if is_sample else LOW_THRESHOLD_CONF):
        runs = JobRunner(spark, folder)
        for test in request.session.items:
            if test.originalname == test_job_returns_what_its_statement_says.__name__:
                runs.start(test.callspec.params["name"])
        yield runs
        runs.pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_what_its_statement_says(runs, name):
    outcome = runs.start(name).result()
    assert not UNSCALABLE_PLAN_NODES.search(outcome.plan)
    if query := get_reference_sql(JOBS[name]):
        assert_same_rows(outcome.rows, runs.database.sql(query))


@pytest.mark.parametrize(
    "name",
    [
        "load_scd1",
        "read_dated_orc",
        "run_history_checks",
        "assign_surrogate_keys",
        "refresh_statistics",
        "cluster_master_entities",
        "stream_fact_upsert",
    ],
)
def test_job_takes_tables_without_rows(spark, tmp_path, name):
    tables = {
        t: rows if t in CONTROL_TABLES else []
        for t, rows in generate_edge_case_tables().items()
    }
    result = JOBS[name](spark, str(write_tables(tmp_path, tables)))
    assert_same_rows(
        result.toArrow(), database(tmp_path).sql(get_reference_sql(JOBS[name]))
    )


@pytest.mark.parametrize(
    "name", ["load_scd2_child", "backfill_history", "stream_scd2_load"]
)
def test_the_writes_of_a_job_are_spread_over_the_cluster(
    spark, data_root, monkeypatch, name
):
    plans, write = [], DataFrameWriter.parquet

    def recording(writer, *arguments):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, *arguments)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording)
    JOBS[name](spark, str(data_root / "sf0.001"))
    assert any("Exchange" in plan for plan in plans)
    for plan in plans:
        assert not UNSCALABLE_PLAN_NODES.search(
            plan
        ) and not UNPARTITIONED_WINDOW.search(plan)


# Job, its surrogate key, its unknown rows, and what orders the rows by the batch that wrote them.
SESSION_BATCH_TIME_SQL = (
    "(SELECT batch_at FROM load_batches WHERE session_no = dw_session_no)"
)
SURROGATE_KEYS = [
    ("load_scd1", "asset_key", 1, "NULL"),
    ("load_scd2_daily", "asset_key", 1, "scd_start_date"),
    ("load_dim_scd2_daily", "dim_key", 1, "scd_start_date"),
    ("load_store_scd2", "asset_key", 0, "dw_start_date"),
    ("load_domain_scd2", "asset_sk", 1, "dw_start_date"),
    ("backfill_history", "asset_sk", 1, "dw_start_date"),
    ("load_link_scd2", "link_sk", 1, "dw_start_date"),
    ("load_dim_scd2", "dim_key", 1, "dw_start_date"),
    ("load_link_history", "link_sk", 1, "dw_start_date"),
    ("load_transactions", "posting_sk", 0, "dw_start_date"),
    ("load_fact", "posting_key", 0, SESSION_BATCH_TIME_SQL),
    ("load_fact_reload_unchanged", "posting_key", 0, SESSION_BATCH_TIME_SQL),
    ("assign_surrogate_keys", "posting_sk", 0, "first_batch_at"),
]


@pytest.mark.parametrize("name, key, unknown_rows, batch", SURROGATE_KEYS)
def test_surrogate_keys_are_unique_and_rise_by_batch(
    runs, name, key, unknown_rows, batch
):
    keys, batches = zip(
        *runs.sql(name, f"SELECT {key}, {batch} FROM result ORDER BY 1")
    )
    assert len(set(keys)) == len(keys)
    assert [value for value in keys if value <= 0] == [-1] * unknown_rows
    assert batch == "NULL" or list(batches) == sorted(batches)


def test_repeatable_keys_start_at_one(runs):
    assert runs.sql("assign_surrogate_keys", "SELECT min(posting_sk) FROM result") == [
        (1,)
    ]


def test_merged_rows_keep_their_key_or_get_one_above_all_stored(runs):
    assert not runs.sql(
        "merge_into_history",
        """FROM result QUALIFY count(*) OVER (PARTITION BY site_sk) > 1
           OR if(stored_sk = 0, site_sk <= max(stored_sk) OVER (), site_sk != stored_sk)""",
    )


MODEL_HASH = shared_sql.key_hash("system_code", "model_id")
MASTER_KEYS = {
    "allocate_master_keys": ("asset_mk", "bk_hash", shared_sql.ASSET_REGISTRY),
    "stream_master_keys": ("mk_value", "bk_hash", shared_sql.ASSET_REGISTRY),
    "load_domain_scd2_mk": (
        "asset_mk",
        shared_sql.ASSET_HASH,
        shared_sql.ASSET_REGISTRY,
    ),
    "load_master_history": (
        "asset_mk",
        shared_sql.ASSET_HASH,
        shared_sql.ASSET_REGISTRY,
    ),
    "load_reference_history": (
        "model_mk",
        MODEL_HASH,
        shared_sql.registry("catalog", "1", "ModelMK"),
    ),
}


@pytest.mark.parametrize("name", MASTER_KEYS)
def test_master_keys_are_the_registered_ones_or_fresh_and_lasting(runs, name):
    key, fingerprint, registry = MASTER_KEYS[name]
    given = f"SELECT DISTINCT {fingerprint} AS bk_hash, {key} AS given FROM result"
    assert not runs.sql(
        name,
        f"""FROM ({given}) LEFT JOIN {registry} USING (bk_hash) WHERE given != -1
        QUALIFY count(*) OVER (PARTITION BY bk_hash) > 1 OR coalesce(given != mk_value,
            given <= (SELECT max(mk_value) FROM {registry})
            OR count(*) OVER (PARTITION BY given) > 1)""",
    )


@pytest.mark.parametrize("name", ["load_stage", "stamp_audit"])
def test_a_run_has_one_clock_time(runs, name):
    assert len(runs.sql(name, "SELECT DISTINCT dw_update_date FROM result")) == 1


def test_a_stream_is_staged_in_several_deliveries(runs):
    sessions = runs.sql("stream_stage", "SELECT DISTINCT dw_session_no FROM result")
    assert len(sessions) > 1 and (None,) not in sessions


def test_resolved_settings_keep_their_other_fields(runs):
    query = """
        SELECT if(readable, message, '{}'), effective_load_type, settings
        FROM result JOIN load_log USING (entry_id)"""
    for message, load_type, resolved in runs.sql("resolve_load_settings", query):
        assert json.loads(resolved) == json.loads(message) | {"loadType": load_type}


def test_files_are_even_or_hold_disjoint_ranges(runs):
    assert not runs.sql(
        "write_clustered",
        """FROM result
        WINDOW files AS (PARTITION BY table_name),
               in_order AS (PARTITION BY table_name ORDER BY min_site_id)
        QUALIFY sum(row_count) OVER files != table_rows OR if(
            table_name = 'posting_extracts',
            row_count > table_rows / 8 + 10,
            min_site_id <= lag(max_site_id) OVER in_order OR row_count > table_rows / 8 + 10
                + (SELECT count(*) FROM site_versions GROUP BY site_id ORDER BY 1 DESC LIMIT 1))""",
    )


def test_distinct_estimates_are_within_five_percent(runs):
    estimates = runs.sql(
        "refresh_statistics", "SELECT column_name, distinct_estimate FROM result"
    )
    for name, estimate in estimates:
        [(exact,)] = runs.database.sql(
            f"SELECT count(DISTINCT {name}) FROM posting_extracts"
        ).fetchall()
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_churn_estimates_are_within_two_percent(runs):
    query = "SELECT batch_at, list(posting_id) FROM posting_extracts GROUP BY 1"
    keys = dict(runs.database.sql(query).fetchall())
    for batch_at, previous_at, *estimates in runs.sql(
        "approx_key_churn", "FROM result"
    ):
        before, after = (
            set(keys.get(at, [])) - {None} for at in (previous_at, batch_at)
        )
        exact = map(len, (before, after, after - before, before - after))
        assert estimates == pytest.approx(
            list(exact), abs=max(2, 0.02 * len(before | after))
        )


def test_lag_quantiles_are_lags_of_nearly_the_right_rank(runs):
    lag = "date_diff('second', date_trunc('second', posted_at), batch_at)"
    query = f"""
        SELECT [p50_lag, p95_lag, p99_lag], list({lag} ORDER BY {lag})
        FROM result JOIN {shared_sql.FIRST_POSTINGS} USING (system_code)
        WHERE posted_at IS NOT NULL GROUP BY system_code, 1"""
    for estimates, lags in runs.sql("approx_arrival_lag", query):
        for share, estimate in zip((0.5, 0.95, 0.99), estimates):
            misses = [
                abs(rank - share * len(lags))
                for rank, n in enumerate(lags, 1)
                if n == estimate
            ]
            assert min(misses) <= 0.002 * len(lags) + 1


def test_heavy_keys_are_all_found_and_counted_closely(runs):
    assert not runs.sql(
        "approx_heavy_keys",
        """FROM result FULL JOIN (
            SELECT system_code, asset_number, count(*) AS exact, sum(exact) OVER () AS total
            FROM posting_extracts WHERE system_code IS NOT NULL AND asset_number IS NOT NULL
            GROUP BY 1, 2
        ) USING (system_code, asset_number)
        WHERE if(estimated_rows IS NULL, exact >= total / 1000,
            exact IS NULL OR exact < total / 2000 OR total_rows != total
            OR abs(estimated_rows - exact) > total / 2000)""",
    )


def test_learned_limits_are_ordered_and_applied(runs):
    assert not runs.sql(
        "learn_row_limits",
        """FROM result WHERE expect_min NOT BETWEEN 0 AND expect_max
           OR within_limits IS DISTINCT FROM (count_rows BETWEEN expect_min AND expect_max)""",
    )
