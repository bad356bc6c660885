"""Reference SQL for the expected output of the ``findings`` jobs."""

from varve.plans.inputs import EXTRACT_KEYS
from varve.plans.quality_sql import CHECK_BATCHES, FAILED_ROWS, history_checks_sql
from varve.plans.shared_sql import STAGED_SITES
from varve.plans.site_history_sql import MERGE_INTO_HISTORY

RUN_CHECKS = f"""
WITH loaded AS (
    SELECT * REPLACE (
        dw_start_date::TIMESTAMP AS dw_start_date, dw_end_date::TIMESTAMP AS dw_end_date
    ), stored_sk AS site_sk
    FROM ({MERGE_INTO_HISTORY})
), reconciled AS (
    SELECT count(DISTINCT site_id) AS sites, count(site_sk) AS live_rows,
        (SELECT count(*) FROM loaded WHERE site_sk = -1 AND dw_is_current) AS unknown_rows
    FROM {STAGED_SITES} LEFT JOIN (FROM loaded WHERE dw_is_current) USING (site_id)
)
SELECT *, expected = actual AS passed FROM (
    SELECT unnest(['row_count', 'key_unique', 'key_not_null', 'row_limits', 'unknown_member'])
            AS check_name,
        unnest([sites, sites, 0, sites, 1]) AS expected,
        unnest([live_rows, sites, 0, sites, unknown_rows]) AS actual,
        unnest(['fatal', 'fatal', 'fatal', 'fatal', 'info']) AS severity
    FROM reconciled
    UNION ALL
    SELECT 'rejected_rows', 0, count(*), 'warning' FROM site_stage WHERE coalesce(site_id, -1) = -1
    UNION ALL SELECT check_name, expected, actual, severity FROM ({history_checks_sql("loaded")}))
"""

CHECK_ROW_COUNT = """
SELECT site_id, count(*) AS staged_rows, (
    SELECT count(*) FROM site_versions v
    WHERE v.site_id = s.site_id AND dw_is_current AND site_sk != -1) AS live_rows
FROM site_stage s GROUP BY site_id HAVING staged_rows != live_rows
"""

CHECK_KEY_UNIQUE = """
SELECT site_id, count(site_id) AS staged_rows FROM site_stage GROUP BY ALL HAVING staged_rows > 1
"""

CHECK_KEY_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) - count({key}) AS null_rows
    FROM {table}"""
    for table, keys in EXTRACT_KEYS.items()
    for key in keys
)

CHECK_ROW_LIMITS = (
    f"SELECT table_name, batch_at, row_count, within_limits FROM ({CHECK_BATCHES})"
)

CHECK_UNKNOWN_MEMBER = """
SELECT site_sk, site_id, site_sk = -1 AND site_id = -1 AS is_genuine
FROM site_versions WHERE site_sk = -1 OR site_id = -1
"""

CHECK_SINGLE_CURRENT = """
SELECT site_id, count(*) FILTER (dw_is_current) AS current_rows, count(*) AS versions
FROM site_versions GROUP BY ALL HAVING current_rows > 1
"""

CHECK_VERSION_UNIQUE = f"""
SELECT site_id, dw_version, count(*) AS stored_rows
FROM ({FAILED_ROWS}) WHERE version_repeated GROUP BY ALL
"""

CHECK_DELETED_ROWS = f"""
SELECT site_id, count(*) AS versions FROM ({FAILED_ROWS}) WHERE deleted_key GROUP BY ALL
"""
