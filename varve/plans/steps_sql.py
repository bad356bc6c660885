"""Reference SQL for the expected output of the ``steps`` jobs, excluding wall-clock timestamps."""

from varve.plans.shared_sql import (
    ASSET_KEY_COLUMNS,
    LATEST_ASSETS,
    LINK_KEY_COLUMNS,
    KNOWN_SITE_VERSIONS,
    SITE_VALUES,
    SNAPSHOT_FILTER,
    STAGED_SITES,
    VALIDITY_COLUMNS,
    format_timestamp_ms,
    deduplicate_by_key,
    round_half_up,
)
from varve.plans.site_history_sql import CLASSIFY_CHANGES, MERGE_INTO_HISTORY

READ_TABLE = "SELECT * FROM site_stage"

READ_QUERY = """
SELECT region_code, count(*) AS versions, sum(area_m2)::DECIMAL(30,4) AS area_m2
FROM site_versions WHERE dw_is_current GROUP BY ALL
"""

ENSURE_TABLE = "SELECT * FROM model_extracts"

RECREATE_STAGE_TABLE = f"""
SELECT site_id, site_name, 'adminSession' AS dw_session_no, 'ETL' AS dw_package_name
FROM {deduplicate_by_key("site_stage", "site_id")}
"""

OVERWRITE_ROWS = f"FROM {deduplicate_by_key('model_extracts', 'model_id', 'batch_at DESC, row_id DESC')}"

APPEND_ROWS = "SELECT * FROM link_extracts"

UPDATE_FROM = f"""
SELECT site_sk, site_id, if(row_id IS NULL, v.site_name, s.site_name) AS site_name
FROM site_versions v LEFT JOIN {STAGED_SITES} s USING (site_id)
"""

DELETE_ROWS = """
SELECT row_id, site_id, amount FROM posting_extracts p
WHERE coalesce(amount >= 0, true)
  AND NOT EXISTS (FROM site_versions s WHERE s.site_id = p.site_id AND dw_is_deleted)
"""

MAP_COLUMNS = """
SELECT model_id AS model_no, model_name AS title, list_price AS price FROM model_extracts
"""

DROP_TECHNICAL_COLUMNS = (
    f"SELECT row_id, site_id, {SITE_VALUES}, opened_on FROM site_stage"
)

NORMALIZE_FLOATS = f"""
SELECT row_id, {round_half_up("rated_kw")} AS rounded_kw, trunc(rated_kw)::BIGINT AS whole_kw
FROM asset_extracts
"""

STAMP_AUDIT = """
SELECT *, 'adminSession' AS dw_session_no, 'ETL' AS dw_package_name FROM link_extracts
"""

COMPOSITE_KEY = f"""
SELECT row_id, concat_ws('~', {LINK_KEY_COLUMNS}, {format_timestamp_ms("batch_at")}) || '~' AS key_text
FROM link_extracts
"""

ADD_UNKNOWN_MEMBER = f"""
WITH assets AS (SELECT {ASSET_KEY_COLUMNS}, row_id, model_id, rated_kw FROM {LATEST_ASSETS})
FROM assets
UNION ALL SELECT 'UNKNOWN', 'UNKNOWN', -1, -1, NULL WHERE -1 NOT IN (SELECT row_id FROM assets)
"""

FILTER_VALID_KEYS = "SELECT * FROM model_extracts WHERE model_id != -1"

CURRENT_ROWS = f"""
SELECT site_sk, site_id, {SITE_VALUES}, {VALIDITY_COLUMNS} FROM site_versions WHERE dw_is_current
"""

DETECT_DELETES = f"""
SELECT site_id, max(site_sk) AS current_sk
FROM {KNOWN_SITE_VERSIONS} ANTI JOIN site_stage USING (site_id) WHERE dw_is_current GROUP BY site_id
"""

CLOSE_VERSIONS = f"""
SELECT stored_sk AS site_sk, site_id, COLUMNS('^dw_')
FROM ({MERGE_INTO_HISTORY}) WHERE stored_sk != 0
"""

OPEN_VERSIONS = (
    f"SELECT * EXCLUDE (stored_sk) FROM ({MERGE_INTO_HISTORY}) WHERE stored_sk = 0"
)

RESUME_VERSIONS = f"""
SELECT site_id, dw_last_version + 1 AS dw_version FROM ({CLASSIFY_CHANGES})
WHERE dw_row_change_type = 'New' AND dw_version IS NOT NULL
"""

ARCHIVE_VERSIONS = f"""
SELECT * EXCLUDE (dw_is_current),
    row_number() OVER (PARTITION BY site_id ORDER BY dw_version DESC, site_sk DESC) = 1
        AS dw_is_last_version
FROM ({CLOSE_VERSIONS}) WHERE NOT dw_is_current
"""

SOFT_DELETE = f"""
SELECT site_sk, site_id, dw_is_deleted OR current_sk IS NOT NULL AS dw_is_deleted
FROM site_versions LEFT JOIN ({DETECT_DELETES}) USING (site_id) WHERE dw_is_current
"""

_STATUS_COLUMNS = f"{ASSET_KEY_COLUMNS}, status_code, status_attribute"
SNAPSHOT_DIFFERENCE = f"""
WITH steps AS (
    SELECT batch_at AS later_at, lag(batch_at) OVER (ORDER BY batch_at) AS earlier_at
    FROM load_batches WHERE {SNAPSHOT_FILTER} QUALIFY earlier_at IS NOT NULL
), later AS (SELECT later_at, {_STATUS_COLUMNS} FROM steps JOIN status_extracts ON batch_at = later_at),
earlier AS (SELECT later_at, {_STATUS_COLUMNS} FROM steps JOIN status_extracts ON batch_at = earlier_at)
SELECT later_at AS batch_at, 'added' AS direction, {_STATUS_COLUMNS} FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT later_at, 'removed', {_STATUS_COLUMNS} FROM (FROM earlier EXCEPT FROM later)
"""
