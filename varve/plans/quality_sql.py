"""Reference SQL for the expected output of the jobs in ``quality``."""

from varve.plans.inputs import EXTRACT_KEYS
from varve.plans.shared_sql import (
    ASSET_KEY_COLUMNS,
    CURRENT_SITES,
    SITE_VALUES,
    SNAPSHOT_FILTER,
    STAGED_SITES,
    changed_column_names,
    all_not_null,
    ascii_lower,
    text,
)

_STAGE_EFFECTIVE_AT = "TIMESTAMP '2024-06-01'"


def _batch_checks_sql(table: str, keys: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, batch_at, count(row_id) AS row_count,
        count(row_id) FILTER (NOT ({all_not_null(keys)})) AS null_key_rows,
        count(DISTINCT row({keys})) FILTER ({all_not_null(keys)}) AS distinct_keys,
        null_key_rows = 0 AS keys_filled, distinct_keys = row_count - null_key_rows AS keys_unique,
        if({SNAPSHOT_FILTER}, row_count BETWEEN 100 AND 100000000, row_count <= 50000) AS within_limits
    FROM load_batches LEFT JOIN {table} USING (batch_at) GROUP BY batch_at, load_type"""


CHECK_BATCHES = " UNION ALL ".join(
    _batch_checks_sql(table, ", ".join(keys)) for table, keys in EXTRACT_KEYS.items()
)

CHECK_TARGET_AGAINST_SOURCE = """
WITH matches AS (
    FROM site_versions SEMI JOIN site_stage USING (site_id) WHERE dw_is_current AND site_sk != -1
), results(check_name, expected, actual, severity) AS (
    SELECT 'row_count', (SELECT count(*) FROM site_stage), count(*), 'fatal' FROM matches
    UNION ALL
    SELECT 'key_unique', (SELECT count(*) FROM site_stage), count(DISTINCT site_id), 'fatal'
    FROM matches
    UNION ALL
    SELECT 'key_not_null', 0, count(*), 'fatal' FROM site_stage WHERE site_id IS NULL
    UNION ALL
    SELECT 'unknown_member', 1, count(*), 'info'
    FROM site_versions WHERE dw_is_current AND site_sk = -1
)
SELECT *, expected = actual AS passed FROM results
"""


def _flagged_versions_sql(history: str) -> str:
    same_site_subquery = f"FROM {history} o WHERE o.site_id = v.site_id"
    return f"""(
    SELECT *,
        (SELECT count(*) {same_site_subquery} AND o.dw_is_current) > 1 AS double_current,
        EXISTS ({same_site_subquery} AND o.dw_start_date < v.dw_start_date
                AND o.dw_end_date >= v.dw_start_date) AS overlap,
        (SELECT count(*) {same_site_subquery} AND o.dw_version = v.dw_version) > 1 AS version_repeated,
        NOT EXISTS ({same_site_subquery} AND (
            o.dw_is_current OR {_STAGE_EFFECTIVE_AT} BETWEEN o.dw_start_date AND o.dw_end_date)) AS deleted_key
    FROM {history} v)"""


def history_checks_sql(history: str) -> str:
    """Build a query that runs the history checks on a table of site versions."""
    return f"""
    WITH flagged AS {_flagged_versions_sql(history)}, known AS (FROM {history} WHERE site_sk != -1), crowded AS (
        FROM generate_series({_STAGE_EFFECTIVE_AT} - INTERVAL 3 DAY, {_STAGE_EFFECTIVE_AT}, INTERVAL 1 DAY) calendar(midnight)
        JOIN {history} ON midnight BETWEEN dw_start_date AND dw_end_date
        QUALIFY count(*) OVER (PARTITION BY site_id, midnight) > 1
    ), results(check_name, actual, severity) AS (
        SELECT 'double_current', count(*), 'fatal' FROM flagged WHERE double_current
        UNION ALL SELECT 'overlap', count(*), 'fatal' FROM flagged WHERE overlap
        UNION ALL SELECT 'version_repeated', count(*), 'fatal' FROM flagged WHERE version_repeated
        UNION ALL SELECT 'deleted_key', count(*), 'warning' FROM flagged WHERE deleted_key
        UNION ALL SELECT 'daily_cardinality', count(*), 'warning' FROM crowded
    )
    SELECT check_name, 0::BIGINT AS expected, actual, severity, actual = 0 AS passed,
        (SELECT min(dw_start_date) FROM known) AS first_start,
        (SELECT max(dw_start_date) FROM known) AS last_start,
        (SELECT count(*) FROM known) AS total_rows
    FROM results"""


RUN_HISTORY_CHECKS = history_checks_sql("site_versions")

FAILED_ROWS = f"""
SELECT site_sk, site_id, dw_version, {text("dw_start_date")}, {text("dw_end_date")},
    double_current, overlap, version_repeated, deleted_key
FROM {_flagged_versions_sql("site_versions")} WHERE double_current OR overlap OR version_repeated OR deleted_key
"""

CHECK_NO_OVERLAP = f"""
SELECT site_id, low_sk, high_sk, {text("shared_from", "overlap_start")},
    {text("shared_to", "overlap_end")},
    date_diff('second', shared_from, shared_to) + 1 AS overlap_seconds
FROM (
    SELECT a.site_id, a.site_sk AS low_sk, b.site_sk AS high_sk,
        greatest(a.dw_start_date, b.dw_start_date) AS shared_from,
        least(a.dw_end_date, b.dw_end_date) AS shared_to
    FROM site_versions a JOIN site_versions b ON a.site_id = b.site_id AND a.site_sk < b.site_sk)
WHERE shared_from <= shared_to
"""

CHECK_DAILY_CARDINALITY = """
SELECT batch_at, calendar_date, site_id, count(*) AS valid_rows,
    count(DISTINCT dw_version) AS distinct_versions
FROM (SELECT batch_at, batch_at::DATE - unnest([0, 1, 2, 3]) AS calendar_date FROM load_batches)
JOIN site_versions ON calendar_date BETWEEN dw_start_date AND dw_end_date
WHERE calendar_date >= batch_at - INTERVAL 3 DAY
GROUP BY ALL HAVING valid_rows > 1
"""

DUPLICATE_KEY_REPORT = f"""
SELECT batch_at, posting_id, count(*) AS row_count, count(DISTINCT row_id) AS landings,
    count(DISTINCT row({ASSET_KEY_COLUMNS}, site_id, posted_at, cost_type, quantity, amount, memo)) AS variants,
    CASE WHEN variants > 1 THEN 'conflict' WHEN landings > 1 THEN 'resent' ELSE 'repeat' END
        AS kind,
    max(row_id) AS winning_row_id
FROM posting_extracts WHERE posting_id IS NOT NULL
GROUP BY batch_at, posting_id HAVING row_count > 1
"""

KEY_SPELLING_CLASHES = f"""
SELECT {ASSET_KEY_COLUMNS}, {ascii_lower("rtrim(system_code, ' ')")} AS match_system,
    {ascii_lower("rtrim(asset_number, ' ')")} AS match_number,
    count(*) OVER (PARTITION BY match_system, match_number) AS spellings,
    count(*) AS row_count, bool_or(is_register) AS in_register
FROM (
    SELECT {ASSET_KEY_COLUMNS}, true AS is_register FROM asset_extracts
    UNION ALL SELECT {ASSET_KEY_COLUMNS}, false FROM status_extracts
    UNION ALL SELECT {ASSET_KEY_COLUMNS}, false FROM posting_extracts)
WHERE {all_not_null(ASSET_KEY_COLUMNS)} GROUP BY {ASSET_KEY_COLUMNS} QUALIFY spellings > 1
"""

_SELECT_WITH_HASH_INPUT = (
    f"SELECT *, concat_ws('~', site_id, {SITE_VALUES}) || '~' AS hashed_text FROM"
)
HASH_BLIND_CHANGES = f"""
SELECT site_id, hashed_text, {changed_column_names("s", "c")} AS changed_columns
FROM ({_SELECT_WITH_HASH_INPUT} {STAGED_SITES}) s
JOIN ({_SELECT_WITH_HASH_INPUT} {CURRENT_SITES}) c USING (site_id, hashed_text)
WHERE changed_columns != ''
"""

ORPHAN_REFERENCES = f"""
WITH mentions AS (
    SELECT 'status' AS kind, row_id, batch_at, {ASSET_KEY_COLUMNS} FROM status_extracts
    UNION SELECT 'posting', row_id, batch_at, {ASSET_KEY_COLUMNS} FROM posting_extracts
    UNION SELECT 'link_parent', row_id, batch_at, system_code, parent_number FROM link_extracts
    UNION SELECT 'link_child', row_id, batch_at, system_code, child_number FROM link_extracts
)
SELECT kind, batch_at, {ASSET_KEY_COLUMNS}, count(*) AS referring_rows, count(is_known) > 0 AS known_elsewhere
FROM mentions JOIN load_batches USING (batch_at) ANTI JOIN asset_extracts USING (batch_at, {ASSET_KEY_COLUMNS})
LEFT JOIN (SELECT DISTINCT {ASSET_KEY_COLUMNS}, true AS is_known FROM asset_extracts) USING ({ASSET_KEY_COLUMNS})
WHERE {SNAPSHOT_FILTER} AND {all_not_null(ASSET_KEY_COLUMNS)} GROUP BY ALL
"""
