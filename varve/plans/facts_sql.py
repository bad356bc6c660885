"""Reference SQL for the expected output of the ``facts`` jobs, excluding generated keys."""

from varve.plans.shared_sql import (
    ASSET_KEY_COLUMNS,
    ASSET_HASH,
    ASSET_REGISTRY,
    FIRST_POSTINGS,
    PAIR_VALIDITY_COLUMNS,
    POSTINGS_WITH_SITE,
    SNAPSHOT_FILTER,
    all_not_null,
    deduplicate_by_key,
    round_half_up,
    versions,
)

_VALUE_COLUMNS = "site_id, posted_at, cost_type, amount"


def _incremental_fact_sql(tracked_columns: str) -> str:
    read_time_filter = (
        "coalesce(abs(date_diff('second', read_at, batch_at)) <= 1, true)"
    )
    return f"""
        SELECT posting_id, {_VALUE_COLUMNS}, dw_is_deleted, session_no AS dw_session_no
        FROM {versions("posting_extracts", "posting_id", tracked_columns, read_time_filter)}
        WHERE dw_is_current OR dw_is_deleted"""


LOAD_FACT = _incremental_fact_sql(_VALUE_COLUMNS)

LOAD_FACT_RELOAD_UNCHANGED = _incremental_fact_sql("batch_at")

LOAD_FACT_FULL = f"""
SELECT ['current', 'previous'][dense_rank() OVER (ORDER BY batch_at DESC)] AS generation,
    posting_id, {_VALUE_COLUMNS}, session_no AS dw_session_no
FROM {deduplicate_by_key("posting_extracts", "posting_id, batch_at")} JOIN load_batches USING (batch_at)
WHERE {SNAPSHOT_FILTER} QUALIFY generation IS NOT NULL
"""

_ROUNDED_POSTINGS = f"(SELECT * REPLACE ({round_half_up('quantity')} AS quantity) FROM posting_extracts)"
LOAD_TRANSACTIONS = f"""
SELECT posting_id, site_id, posted_at, amount, quantity, {PAIR_VALIDITY_COLUMNS}
FROM {versions(_ROUNDED_POSTINGS, "posting_id", "site_id, posted_at, amount, quantity")}
"""

_LIVE_AFTER_EACH_BATCH = f"""(
    SELECT b.batch_at, posting_id, posted_at, amount
    FROM load_batches b LEFT JOIN {versions("posting_extracts", "posting_id", _VALUE_COLUMNS)} v
      ON b.batch_at BETWEEN v.batch_at AND v.dw_end_date)"""

ARCHIVE_TO_FACT = f"""
SELECT batch_at, coalesce(rows_in_file, 0) AS rows_in_file, coalesce(rows_staged, 0) AS rows_staged,
    live_rows, live_amount
FROM (
    SELECT batch_at, count(posting_id) AS live_rows,
        coalesce(sum(amount), 0)::DECIMAL(24,2) AS live_amount
    FROM {_LIVE_AFTER_EACH_BATCH} GROUP BY ALL
) LEFT JOIN (
    SELECT batch_at, count(*) AS rows_in_file, count(DISTINCT posting_id) AS rows_staged
    FROM posting_extracts GROUP BY ALL
) USING (batch_at)
"""

FACT_RESTATEMENTS = f"""
WITH totals AS (
    SELECT batch_at, date_trunc('month', posted_at)::DATE AS posted_month,
        count(*) AS live_rows, sum(amount) AS live_amount
    FROM {_LIVE_AFTER_EACH_BATCH} WHERE posted_at IS NOT NULL GROUP BY ALL
)
SELECT batch_at, posted_month, coalesce(live_rows, 0) AS postings,
    coalesce(live_amount, 0)::DECIMAL(24,2) AS amount,
    postings - coalesce(lag(live_rows) OVER so_far, 0) AS postings_change,
    (amount - coalesce(lag(live_amount) OVER so_far, 0))::DECIMAL(25,2) AS amount_change
FROM (SELECT posted_month, min(batch_at) AS first_at FROM totals GROUP BY ALL)
JOIN load_batches ON batch_at >= first_at LEFT JOIN totals USING (batch_at, posted_month)
WINDOW so_far AS (PARTITION BY posted_month ORDER BY batch_at)
QUALIFY postings_change != 0 OR amount_change != 0
"""

BUILD_STAR_FACT = f"""
SELECT posting_id, coalesce(strftime(posted_at, '%Y%m%d')::INT, -1) AS date_key,
    coalesce(system_key, -1) AS system_key, coalesce(mk_value, -1) AS asset_mk,
    coalesce(site_sk, -1) AS site_sk, amount
FROM (SELECT *, {ASSET_HASH} AS bk_hash FROM {POSTINGS_WITH_SITE})
LEFT JOIN source_systems USING (system_code) LEFT JOIN {ASSET_REGISTRY} USING (bk_hash)
"""

REKEY_LATE_DIMENSION = f"""
SELECT posting_id, {ASSET_KEY_COLUMNS}, p.batch_at AS parked_at, a.batch_at AS resolved_at,
    if(a.batch_at IS NULL, -1, model_id) AS model_id
FROM {FIRST_POSTINGS} p
LEFT JOIN {deduplicate_by_key("asset_extracts", ASSET_KEY_COLUMNS, "batch_at, row_id DESC")} a USING ({ASSET_KEY_COLUMNS})
WHERE {all_not_null(ASSET_KEY_COLUMNS)} AND coalesce(a.batch_at > p.batch_at, true)
"""
