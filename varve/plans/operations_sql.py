"""Reference SQL for the expected output of the ``operations`` jobs."""

from varve.plans.shared_sql import (
    ASSET_KEY_COLUMNS,
    LINK_KEY_COLUMNS,
    PAIR_VALIDITY_COLUMNS,
    all_not_null,
    key_states_by_batch,
    versions,
)

_ASSET_VERSIONS = versions("asset_extracts", ASSET_KEY_COLUMNS, "model_id, site_id")

REPLAY_LATE_BATCH = f"SELECT {ASSET_KEY_COLUMNS}, model_id, site_id, {PAIR_VALIDITY_COLUMNS} FROM {_ASSET_VERSIONS}"

RUN_WAREHOUSE_SESSION = f"""
SELECT posting_id, amount, coalesce(a.system_code, 'UNKNOWN') AS system_code,
    coalesce(a.asset_number, 'UNKNOWN') AS asset_number,
    coalesce(a.dw_version, 1) AS asset_version, if(a.dw_version IS NULL, -1, model_id) AS model_id
FROM {versions("posting_extracts", "posting_id", "batch_at")} p LEFT JOIN {_ASSET_VERSIONS} a
  ON p.system_code = a.system_code AND p.asset_number = a.asset_number
 AND p.batch_at BETWEEN a.batch_at AND a.dw_end_date
WHERE p.dw_is_current
"""

LOAD_AUDIT = f"""
WITH delivered AS (
    SELECT batch_at, count(row_id) AS rows_delivered,
        count(row_id) FILTER (NOT ({all_not_null(ASSET_KEY_COLUMNS)})) AS rows_rejected
    FROM load_batches LEFT JOIN asset_extracts USING (batch_at) GROUP BY ALL
), changes AS (
    SELECT batch_at, count(state) AS rows_read,
        count(state) FILTER (state_before IS NULL) AS rows_new,
        count(state) FILTER (state_before IS NOT NULL AND state IS DISTINCT FROM state_before)
            AS rows_updated,
        count(state) FILTER (state IS NOT DISTINCT FROM state_before) AS rows_skipped,
        count(state_before) FILTER (state IS NULL) AS rows_deleted,
        count(state) AS rows_written
    FROM load_batches
    LEFT JOIN {key_states_by_batch("asset_extracts", ASSET_KEY_COLUMNS, "asset_name, model_id, site_id")}
    USING (batch_at) GROUP BY ALL
)
SELECT * FROM (SELECT batch_at, session_no, package_name, 'Succeeded' AS status FROM load_batches)
JOIN delivered USING (batch_at) JOIN changes USING (batch_at)
"""

PUBLISH_CHECKED = """
WITH counted AS (
    SELECT batch_at, lower(load_type) AS kind, count(row_id) AS rows_read,
        count(row_id) - count(model_id) AS null_keys,
        count(model_id) - count(DISTINCT model_id) AS surplus_rows
    FROM load_batches LEFT JOIN model_extracts USING (batch_at) GROUP BY ALL
), assessed AS (
    SELECT *, null_keys + surplus_rows = 0 AND (rows_read > 0 OR kind = 'delta') AS passed,
        max(if(passed AND kind = 'full', batch_at, NULL)) OVER (ORDER BY batch_at) AS last_full
    FROM counted
), live AS (
    SELECT j.batch_at, model_id, list_price
    FROM assessed j JOIN (FROM model_extracts JOIN assessed USING (batch_at) WHERE passed) m
      ON m.batch_at BETWEEN coalesce(j.last_full, m.batch_at) AND j.batch_at
    QUALIFY row_number() OVER (PARTITION BY j.batch_at, model_id ORDER BY m.batch_at DESC) = 1
)
SELECT batch_at, if(passed, 'Succeeded', 'Failed') AS status, rows_read, null_keys, surplus_rows,
    count(model_id) AS live_rows, coalesce(sum(list_price), 0)::DECIMAL(22,2) AS live_price
FROM assessed LEFT JOIN live USING (batch_at) GROUP BY ALL
"""

RESTART_AFTER_STOP = f"""
WITH stop AS (
    SELECT coalesce(min(batch_at), 'infinity') AS stop_at
    FROM load_batches WHERE lower(load_type) = 'full'
), steps AS (
    SELECT 1 AS attempt, batch_at, if(batch_at = stop_at, 'Failed', 'Succeeded') AS outcome,
        least(batch_at, stop_at - INTERVAL 1 SECOND) AS loaded_until
    FROM load_batches JOIN stop ON batch_at <= stop_at
    UNION ALL
    SELECT 2, batch_at, 'Skipped', stop_at - INTERVAL 1 SECOND
    FROM load_batches JOIN stop ON batch_at < stop_at
    UNION ALL
    SELECT 2, batch_at, 'Succeeded', batch_at FROM load_batches JOIN stop ON batch_at >= stop_at
    UNION ALL
    SELECT 3, batch_at, 'Skipped', 'infinity'::TIMESTAMP FROM load_batches
)
SELECT attempt, s.batch_at, outcome, count(dw_version) AS stored_versions,
    count(dw_version) FILTER (coalesce(ended_at > loaded_until, true)) AS open_versions
FROM steps s LEFT JOIN {versions("link_extracts", LINK_KEY_COLUMNS, "share_pct")} v
  ON v.batch_at <= loaded_until
GROUP BY ALL
"""

LOAD_ONCE = """
SELECT unnest([1, 2, 3]) AS entry_no, unnest(['Running', 'Succeeded', 'Skipped']) AS status,
    unnest([NULL, count(DISTINCT site_id), NULL]) AS rows_written
FROM site_stage
"""
