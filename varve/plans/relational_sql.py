"""Reference SQL for the expected output of the jobs in ``relational``."""

from varve.plans.shared_sql import ASSET_KEY_COLUMNS, LINK_KEY_COLUMNS, STAGED_SITES

JOIN_INNER = f"""
SELECT row_id, {ASSET_KEY_COLUMNS}, system_key FROM asset_extracts JOIN source_systems USING (system_code)
"""

JOIN_LEFT = f"""
SELECT site_sk, v.site_id, s.site_name
FROM site_versions v LEFT JOIN {STAGED_SITES} s ON s.site_id = v.site_id AND s.site_name != ''
"""

_IS_CATALOGUED = "EXISTS (FROM model_extracts m WHERE m.model_id = a.model_id)"

JOIN_ANTI = f"SELECT row_id, {ASSET_KEY_COLUMNS}, model_id FROM asset_extracts a WHERE NOT {_IS_CATALOGUED}"

JOIN_SEMI = f"SELECT row_id, {ASSET_KEY_COLUMNS}, model_id FROM asset_extracts a WHERE {_IS_CATALOGUED}"

JOIN_THETA = f"""
SELECT site_sk, v.site_id, v.region_code, s.region_code AS staged_region
FROM site_versions v JOIN {STAGED_SITES} s
  ON v.site_id = s.site_id AND v.region_code != s.region_code
"""

JOIN_TOTALS = """
SELECT batch_at, count(*) AS batch_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM posting_extracts GROUP BY batch_at
"""

AGG_COUNT = "SELECT count(*) AS row_count FROM posting_extracts"

AGG_CONDITIONAL = """
SELECT dw_session_no, count(*) FILTER (dw_is_current) AS current_rows,
    count(*) FILTER (NOT (dw_is_current OR dw_is_deleted)) AS replaced_rows,
    count(*) FILTER (dw_is_deleted) AS deleted_rows
FROM site_versions GROUP BY ALL
"""

AGG_COUNT_DISTINCT = f"""
SELECT batch_at, count(*) AS assets
FROM (SELECT DISTINCT batch_at, {ASSET_KEY_COLUMNS} FROM posting_extracts) GROUP BY ALL
"""

AGG_GROUP_MAX = (
    "SELECT site_id, max(dw_version) AS last_version FROM site_versions GROUP BY ALL"
)

AGG_HAVING = f"""
SELECT batch_at, count(*) AS repeated_keys, sum(copies)::BIGINT AS repeated_rows
FROM (
    SELECT batch_at, count(*) AS copies FROM link_extracts
    GROUP BY batch_at, {LINK_KEY_COLUMNS} HAVING copies > 1)
GROUP BY ALL
"""

AGG_PERIOD = """
SELECT min(dw_start_date) AS first_start, max(dw_start_date) AS last_start, count(*) AS total_rows
FROM site_versions WHERE site_sk != -1
"""

DISTINCT_ROWS = "SELECT DISTINCT * FROM status_extracts"

COUNT_OVER_PARTITION = """
SELECT site_sk, site_id, count(*) OVER (PARTITION BY site_id) AS versions FROM site_versions
"""

_STORED = "SELECT site_id, street, locality FROM site_versions"
_STAGED = "SELECT site_id, street, locality FROM site_stage"

SET_EXCEPT = f"{_STAGED} EXCEPT {_STORED}"

SET_UNION = f"{_STORED} UNION {_STAGED}"

SET_UNION_ALL = f"{_STORED} UNION ALL {_STAGED}"
