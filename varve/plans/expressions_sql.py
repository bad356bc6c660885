"""Reference SQL for the expected output of the ``expressions`` jobs, excluding serialised JSON."""

from varve.plans.shared_sql import (
    ASSET_KEY_COLUMNS,
    ASSET_HASH,
    LOG_ENTRIES,
    SECOND,
    all_not_null,
    format_timestamp_ms,
)
from varve.plans.staging_sql import CONFORM_SCHEMA

FN_CONCAT = """
SELECT row_id, concat_ws('~', street, locality) AS separated, concat(street, locality) AS joined
FROM site_stage
"""

FN_STRING = """
SELECT DISTINCT entry_id, repeat('-', 20) || ' ' || object_code AS banner,
    replace(message, 'TEST FAILED', 'WARNING') AS warning
FROM load_log WHERE entry_type = 'check'
"""

FN_SHA256 = f"""
SELECT DISTINCT {ASSET_KEY_COLUMNS}, {ASSET_HASH} AS bk_hash FROM asset_extracts WHERE {all_not_null(ASSET_KEY_COLUMNS)}
"""

FN_CAST = f"""
SELECT row_id, c.installed_on, c.purchase_price, model_id::VARCHAR AS model_text
FROM asset_extracts JOIN ({CONFORM_SCHEMA}) c USING (row_id)
"""

FN_DATE_FORMAT = f"""
SELECT row_id, {format_timestamp_ms("posted_at")} AS moment_text,
    strftime(posted_at, '%Y-%m-%d') AS date_text,
    left(strftime(posted_at, '%H:%M:%S:%f'), 12) AS time_text,
    strftime(posted_at, '%Y/%m/%d') AS folder
FROM posting_extracts
"""

FN_DATE_ADD = f"""
SELECT site_sk, dw_start_date - {SECOND} AS previous_end,
    dw_start_date - INTERVAL 3 DAY AS look_back_from
FROM site_versions
"""

FN_DATE_DIFF = """
SELECT row_id, date_diff('second', date_trunc('second', posted_at), batch_at) AS lag_seconds
FROM posting_extracts
"""

FN_LOCAL_TIME = """
SELECT entry_id, timezone('Pacific/Auckland', timezone('UTC', logged_at)) AS local_at FROM load_log
"""

FN_NULL_HANDLING = """
SELECT row_id, coalesce(site_id, -1) AS site_key, nullif(model_id, -1) AS known_model,
    coalesce(asset_guid, nullif(serial_no, ''), asset_number) AS identifier
FROM asset_extracts
"""

FN_CASE = """
SELECT site_sk, if(dw_is_current, 'Current', if(dw_is_deleted, 'Deleted', 'Replaced')) AS state,
    if(dw_is_current, 'Y', 'N') AS current_flag
FROM site_versions
"""

FN_MATH = """
SELECT site_sk, dw_version::BIGINT + 1 AS next_version, abs(area_m2) AS area_m2,
    (dw_is_current != dw_is_deleted)::INT AS one_flag
FROM site_versions
"""

FN_JSON_VALUE = f"""
SELECT entry_id, doc ->> '$.loadType' AS load_type, doc ->> '$.separator' AS separator
FROM {LOG_ENTRIES} WHERE entry_type = 'settings'
"""

FN_JSON_MODIFY = (
    f"SELECT entry_id, 'Full' AS load_type, separator FROM ({FN_JSON_VALUE})"
)

FILTER_PREDICATES = """
SELECT entry_id, object_code, status, message FROM load_log
WHERE (entry_type = 'check' AND contains(message, 'TEST FAILED'))
   OR (status IN ('Succeeded', 'Failed') AND coalesce(count_rows, 0) BETWEEN 0 AND 100)
"""
