"""Reference SQL for the ``monitoring`` jobs, excluding learned limits and JSON formatting."""

from varve.plans.shared_sql import LOG_ENTRIES, ascii_lower, deduplicate_by_key

_LOAD_KEY = "session_no, package_name, object_code"
_LATEST_FIRST = "logged_at DESC, entry_id DESC"
_STATUSES = f"(FROM {LOG_ENTRIES} WHERE entry_type = 'status' AND status IS NOT NULL)"


def _row_count_sql(field: str) -> str:
    value = f"try_cast(doc ->> '$.output.{field}' AS BIGINT)"
    is_integer = f"json_type(doc, '$.output.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer} AND {value} BETWEEN 0 AND 1000000000000, {value}, NULL)"


LOAD_STATUS = f"""
SELECT {_LOAD_KEY}, coalesce(latest.status, 'Ready') AS status, logged_at AS status_at,
    coalesce(latest.status IN ('Ready', 'Failed'), true) AS may_run, attempts, failures, count_rows
FROM (
    SELECT {_LOAD_KEY}, count(*) FILTER (entry_type = 'status' AND status = 'Running') AS attempts,
        count(*) FILTER (entry_type = 'status' AND status = 'Failed') AS failures
    FROM {LOG_ENTRIES} GROUP BY ALL
) LEFT JOIN {deduplicate_by_key(_STATUSES, _LOAD_KEY, _LATEST_FIRST)} latest USING ({_LOAD_KEY})
"""

LOAD_METRICS = f"""
SELECT object_code, count(*) AS loads, count(*) - count(taken + given) AS unreadable,
    coalesce(sum(taken) FILTER (given IS NOT NULL), 0)::BIGINT AS rows_read,
    coalesce(sum(given) FILTER (taken IS NOT NULL), 0)::BIGINT AS rows_written,
    count(*) FILTER (taken != given) AS unbalanced, max(logged_at) AS last_success
FROM (
    SELECT *, {_row_count_sql("rowsRead")} AS taken, {_row_count_sql("rowsWritten")} AS given
    FROM {_STATUSES} WHERE status = 'Succeeded')
GROUP BY object_code
"""

RESOLVE_LOAD_SETTINGS = f"""
SELECT entry_id, doc IS NOT NULL AS readable,
    CASE {ascii_lower("coalesce(load_type, doc ->> '$.loadType', 'Delta')")}
        WHEN 'initial' THEN 'Initial' WHEN 'full' THEN 'Full' WHEN 'delta' THEN 'Delta'
        ELSE 'Invalid' END AS effective_load_type,
    coalesce(lower(doc ->> '$.skipExisting') = 'true', false) AS skip_existing,
    doc ->> '$.version' AS domain_version
FROM {LOG_ENTRIES} WHERE entry_type = 'settings'
"""

CHECK_READ_CLOCK = f"""
SELECT entry_id, object_code, logged_at, try_strptime(stated, '%Y-%m-%dT%H:%M:%S') AS read_at,
    date_diff('second', read_at, date_trunc('second', logged_at)) AS seconds_apart
FROM (SELECT *, doc ->> '$.dwCurrentDate' AS stated FROM {LOG_ENTRIES})
WHERE entry_type = 'settings' AND strftime(read_at, '%Y-%m-%dT%H:%M:%S') = stated
  AND year(read_at) > 0 AND abs(seconds_apart) > 1
"""

CHECK_MESSAGE_SUMMARY = f"""
SELECT package_name, check_name, count(*) FILTER (NOT is_problem) AS passed,
    count(*) FILTER (is_problem AND is_minor) AS warnings,
    count(*) FILTER (is_problem AND NOT is_minor) AS failed,
    count(DISTINCT object_code) FILTER (is_problem) AS tables_affected,
    max(logged_at) FILTER (is_problem) AS last_problem_at
FROM (
    SELECT *, split_part(message, ' ', 3) AS check_name, message LIKE 'TEST F%' AS is_problem,
        check_name IN ('deleted_rows', 'daily_cardinality', 'unknown_member') AS is_minor
    FROM {LOG_ENTRIES}
    WHERE entry_type = 'check' AND regexp_matches(message, '^TEST (PASSED|FAILED): '))
GROUP BY 1, 2
"""

DEPENDENCY_IMPACT = f"""
WITH RECURSIVE failures AS (
    SELECT session_no, object_code AS origin
    FROM {deduplicate_by_key(_STATUSES, "session_no, object_code", _LATEST_FIRST)} WHERE status = 'Failed'
), readers AS (
    SELECT DISTINCT message AS source, object_code AS reader
    FROM load_log WHERE entry_type = 'source'
), paths(origin, object_code, steps) USING KEY (origin, object_code) AS (
    SELECT DISTINCT origin, origin, 0 FROM failures
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT origin, reader AS object_code, steps + 1
        FROM paths JOIN readers ON source = paths.object_code
    ) ANTI JOIN recurring.paths USING (origin, object_code)
)
SELECT session_no, object_code, count(*) AS failed_sources, min(steps) AS distance,
    first(origin ORDER BY steps, origin) AS nearest_failed
FROM failures JOIN paths USING (origin) WHERE steps > 0 GROUP BY 1, 2
"""

LEARN_ROW_LIMITS = f"""
SELECT entry_id, object_code, count_rows
FROM {_STATUSES} WHERE status = 'Succeeded' AND count_rows >= 0
QUALIFY logged_at >= '2024-04-24'
    AND count(*) FILTER (logged_at < '2024-04-24') OVER (PARTITION BY object_code) >= 10
"""
