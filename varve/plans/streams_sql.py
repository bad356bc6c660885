"""Reference SQL for the ``streams`` jobs, excluding values that depend on arrival order."""

from varve.plans.shared_sql import (
    ASSET_KEY_COLUMNS,
    ASSET_HASH,
    ASSET_REGISTRY,
    COST_TOTALS,
    LATEST_POSTINGS,
    OPEN_END,
    POSTINGS_WITH_SITE,
    SECOND,
    all_not_null,
    deduplicate_by_key,
    text,
)

STREAM_STAGE = """
SELECT DISTINCT row_id, if(posting_id IS NULL, 'quarantine', 'stage') AS stored_in, batch_at,
    posting_id, posted_at, amount, memo
FROM posting_extracts
"""

STREAM_SCD2_LOAD = f"""
SELECT {ASSET_KEY_COLUMNS}, asset_name, model_id, site_id, (row_number() OVER in_order)::INT AS dw_version,
    {text("batch_at", "dw_start_date")},
    {text(f"coalesce(lead(batch_at) OVER in_order - {SECOND}, {OPEN_END})", "dw_end_date")},
    lead(batch_at) OVER in_order IS NULL AS dw_is_current
FROM (
    SELECT *, row(asset_name, model_id, site_id) AS state
    FROM {deduplicate_by_key("asset_extracts", f"{ASSET_KEY_COLUMNS}, batch_at")}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {ASSET_KEY_COLUMNS} ORDER BY batch_at))
WINDOW in_order AS (PARTITION BY {ASSET_KEY_COLUMNS} ORDER BY batch_at)
"""

STREAM_FACT_UPSERT = f"""
SELECT posting_id, row_id, batch_at, site_id, posted_at, cost_type, amount FROM {LATEST_POSTINGS}
"""

STREAM_MASTER_KEYS = f"""
SELECT bk_hash, mk_value IS NULL AS is_new, mk_value AS known_mk
FROM {ASSET_REGISTRY} FULL JOIN (
    SELECT DISTINCT {ASSET_HASH} AS bk_hash
    FROM asset_extracts SEMI JOIN source_systems USING (system_code) WHERE {all_not_null(ASSET_KEY_COLUMNS)}
) USING (bk_hash)
"""

STREAM_COST_BY_REGION = f"""
SELECT posted_at::DATE AS posted_date, coalesce(region_code, 'U') AS region_code, {COST_TOTALS}
FROM {POSTINGS_WITH_SITE} WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_LOAD_ATTEMPTS = """
SELECT entry_id, session_no, object_code, logged_at AS started_at,
    CASE WHEN next_status = 'Running' THEN 'Restarted' ELSE coalesce(next_status, 'Open') END
        AS outcome,
    if(outcome IN ('Succeeded', 'Failed'), next_at, NULL) AS ended_at,
    (epoch_us(ended_at) - epoch_us(logged_at)) // 1000 AS duration_ms
FROM (
    SELECT *, lead(status) OVER in_order AS next_status, lead(logged_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT * FROM load_log)
    WHERE entry_type = 'status' AND status IN ('Running', 'Succeeded', 'Failed')
    WINDOW in_order AS (
        PARTITION BY session_no, package_name, object_code ORDER BY logged_at, entry_id))
WHERE status = 'Running'
"""
