"""Reference SQL for the expected output of the ``site_history`` jobs, excluding generated keys."""

from varve.plans.shared_sql import (
    DEFAULT_VALIDITY_VALUES,
    CURRENT_SITES,
    OPEN_END,
    PAIR_VALIDITY_COLUMNS,
    KNOWN_SITE_VERSIONS,
    SECOND,
    SITE_VALUES,
    STAGED_SITES,
    VALIDITY_COLUMNS,
    changed_column_names,
    deduplicate_by_key,
    text,
)

_MARCH = "TIMESTAMP '2024-03-01'"
_JUNE = "TIMESTAMP '2024-06-01'"
_SITE_COLUMNS = f"site_id, {SITE_VALUES}, {VALIDITY_COLUMNS}"
_LAST_VERSIONS = (
    "(SELECT site_id, max(dw_version) AS last_version FROM site_versions GROUP BY ALL)"
)
_REWOUND = f"""(
    SELECT * REPLACE (
        if(reopens, {OPEN_END}, dw_end_date) AS dw_end_date,
        reopens OR dw_is_current AS dw_is_current, dw_is_deleted AND NOT reopens AS dw_is_deleted)
    FROM (
        SELECT *, site_sk != -1 AND dw_end_date >= {_MARCH} - {SECOND} AS reopens
        FROM site_versions WHERE site_sk = -1 OR dw_start_date < {_MARCH}))"""


def _valid_at(timestamp: str) -> str:
    return f"dw_start_date <= {timestamp} AND {timestamp} < dw_end_date + {SECOND}"


def _state_at(as_of_date: str) -> str:
    valid_versions = (
        f"(FROM {KNOWN_SITE_VERSIONS} WHERE {_valid_at(f"TIMESTAMP '{as_of_date}'")})"
    )
    return deduplicate_by_key(
        valid_versions, "site_id", "dw_start_date DESC, site_sk DESC"
    )


def _build_scd2_merge(history: str, effective_at: str, is_full: bool) -> str:
    current_versions = deduplicate_by_key(
        "(FROM stored WHERE dw_is_current AND site_id != -1)", "site_id", "site_sk DESC"
    )
    return f"""
    WITH stored AS (FROM {history}), staged AS {STAGED_SITES}, compared AS (
        SELECT site_id, s.row_id IS NULL AS is_absent, {changed_column_names("s", "c")} != '' AS differs
        FROM {current_versions} c LEFT JOIN staged s USING (site_id)
    ), merged AS (
        SELECT site_sk AS stored_sk, site_id, {SITE_VALUES}, dw_version, dw_start_date,
            if(closes, {effective_at} - {SECOND}, dw_end_date) AS dw_end_date,
            if(closes, false, dw_is_current) AS dw_is_current,
            if(closes, is_absent, dw_is_deleted) AS dw_is_deleted
        FROM (
            SELECT *, dw_is_current AND if(is_absent, {is_full}, differs) AS closes
            FROM stored LEFT JOIN compared USING (site_id))
        UNION ALL
        SELECT 0, site_id, {SITE_VALUES},
            1 + coalesce((SELECT max(dw_version) FROM stored WHERE site_id = staged.site_id), 0),
            {effective_at}, {OPEN_END}, true, false
        FROM staged LEFT JOIN compared USING (site_id) WHERE coalesce(differs, true)
    )
    SELECT stored_sk, {_SITE_COLUMNS} FROM merged"""


MERGE_INTO_HISTORY = _build_scd2_merge("site_versions", _JUNE, is_full=True)

RELOAD_BACKDATED = _build_scd2_merge(_REWOUND, _MARCH, is_full=False)

REWIND = f"SELECT site_sk, {_SITE_COLUMNS} FROM {_REWOUND}"

CLASSIFY_CHANGES = f"""
SELECT site_id,
    CASE WHEN site_sk IS NULL THEN 'New' WHEN row_id IS NULL THEN 'Delete'
         WHEN {changed_column_names("s", "c")} = '' THEN 'Skip' ELSE 'Update' END AS dw_row_change_type,
    site_sk AS current_sk, last_version AS dw_last_version
FROM {STAGED_SITES} s FULL JOIN {CURRENT_SITES} c USING (site_id)
LEFT JOIN {_LAST_VERSIONS} USING (site_id)
"""

_OPENED_AT = f"if(last_version IS NULL AND opened_on < {_JUNE}, opened_on, {_JUNE})"
OPEN_VERSIONS_FROM_SOURCE_DATE = f"""
SELECT site_id, site_name, region_code, coalesce(last_version, 0) + 1 AS dw_version,
    {text(_OPENED_AT, "dw_start_date")}, {text(OPEN_END, "dw_end_date")}
FROM {STAGED_SITES} ANTI JOIN {CURRENT_SITES} USING (site_id)
LEFT JOIN {_LAST_VERSIONS} USING (site_id)
"""

REPAIR_UNKNOWN_MEMBER = f"""
SELECT site_sk, {_SITE_COLUMNS} FROM site_versions WHERE site_id != -1 OR site_sk = -1
UNION ALL
SELECT -1, -1, 'UNKNOWN', 'U', 'UNKNOWN', 'UNKNOWN', NULL, {DEFAULT_VALIDITY_VALUES}, true, false
WHERE -1 NOT IN (SELECT site_sk FROM site_versions)
"""

_STATE = f"row({SITE_VALUES}, site_sk IS NULL)"
REPAIR_HISTORY = f"""
WITH moments AS (
    SELECT DISTINCT site_id, unnest([dw_start_date, dw_end_date + {SECOND}]) AS moment
    FROM {KNOWN_SITE_VERSIONS}
), winners AS (
    SELECT m.site_id, moment, site_sk, {SITE_VALUES}, {_STATE} AS state
    FROM moments m LEFT JOIN site_versions v ON m.site_id = v.site_id AND {_valid_at("moment")}
    QUALIFY row_number() OVER (
        PARTITION BY m.site_id, moment ORDER BY dw_start_date DESC, site_sk DESC) = 1
), changes AS (
    FROM winners
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY site_id ORDER BY moment)
), repaired AS (
    SELECT *, (count(site_sk) OVER in_order)::INT AS dw_version, moment AS dw_start_date,
        lead(moment) OVER in_order - {SECOND} AS dw_end_date,
        dw_end_date >= {OPEN_END} AS dw_is_current,
        NOT dw_is_current AND lead(site_sk) OVER in_order IS NULL AS dw_is_deleted
    FROM changes WINDOW in_order AS (PARTITION BY site_id ORDER BY moment)
)
SELECT {_SITE_COLUMNS} FROM repaired WHERE site_sk IS NOT NULL
UNION ALL SELECT -1, 'UNKNOWN', 'U', 'UNKNOWN', 'UNKNOWN', NULL, {DEFAULT_VALIDITY_VALUES}, true, false
"""

AS_OF = f"""
SELECT as_of, site_sk, {_SITE_COLUMNS}
FROM (VALUES (TIMESTAMP '2024-02-29 23:59:59.5'), ({_MARCH}), ({_JUNE})) instants(as_of)
JOIN site_versions ON {_valid_at("as_of")}
"""

_PAIR = f"""(
    SELECT * REPLACE (
        if(dw_is_current, {OPEN_END}, dw_end_date) AS dw_end_date,
        dw_is_deleted AND NOT dw_is_current AS dw_is_deleted)
    FROM site_versions)"""
AS_OF_SPLIT = f"""
SELECT DISTINCT {_SITE_COLUMNS} FROM {_PAIR} WHERE {_valid_at("TIMESTAMP '2024-02-15 12:00:00'")}
"""

REWIND_SPLIT = f"""
SELECT site_sk, site_id, site_name, region_code, {PAIR_VALIDITY_COLUMNS}
FROM (
    SELECT *, row_number() OVER newest_first = 1 AS dw_is_last_version FROM {_REWOUND}
    WINDOW newest_first AS (
        PARTITION BY site_id, dw_is_current ORDER BY dw_version DESC, site_sk DESC))
"""

DERIVE_END_DATES = f"""
SELECT site_sk, site_id, dw_version, {text("dw_start_date")}, {text("dw_end_date", "old_end_date")},
    {text("derived", "new_end_date")}, derived != dw_end_date AS is_changed
FROM (
    SELECT *, coalesce(
        lead(dw_start_date - {SECOND}) OVER in_order, if(dw_is_current, {OPEN_END}, dw_end_date)
    ) AS derived
    FROM site_versions
    WINDOW in_order AS (PARTITION BY site_id ORDER BY dw_version, dw_start_date, site_sk))
"""

JOIN_PREVIOUS_VERSION = f"""
SELECT v.site_sk, coalesce(p.site_sk, 0) AS previous_sk, v.site_id,
    CASE WHEN p.site_sk IS NULL THEN 'none'
         WHEN p.dw_end_date + {SECOND} = v.dw_start_date THEN 'adjoins'
         ELSE 'overlaps' END AS relation,
    p.region_code AS region_before, v.region_code AS region_after,
    v.area_m2 - p.area_m2 AS area_change
FROM site_versions v LEFT JOIN site_versions p
  ON v.site_id = p.site_id AND v.dw_start_date - {SECOND} BETWEEN p.dw_start_date AND p.dw_end_date
"""

JOIN_CALENDAR = f"""
SELECT midnight::DATE AS calendar_date, coalesce(region_code, 'U') AS region_code,
    count(*) AS versions, count(DISTINCT site_id) AS sites,
    coalesce(sum(area_m2), 0)::DECIMAL(30,4) AS area_m2
FROM range(TIMESTAMP '2024-01-01', {_JUNE}, INTERVAL 1 DAY) calendar(midnight)
JOIN {KNOWN_SITE_VERSIONS} ON midnight BETWEEN dw_start_date AND dw_end_date
GROUP BY 1, 2
"""

CHANGES_BETWEEN_INSTANTS = f"""
SELECT site_id,
    CASE WHEN b.site_sk IS NULL THEN 'New' WHEN a.site_sk IS NULL THEN 'Delete' ELSE 'Update' END
        AS dw_row_change_type,
    b.site_sk AS before_sk, a.site_sk AS after_sk,
    if(dw_row_change_type = 'Update', {changed_column_names("b", "a")}, NULL) AS changed_columns
FROM {_state_at("2024-01-01")} b FULL JOIN {_state_at("2024-05-01")} a USING (site_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

_SAME_GROUP = """
    o.site_id = v.site_id AND o.site_name IS NOT DISTINCT FROM v.site_name
    AND o.region_code IS NOT DISTINCT FROM v.region_code"""
COMPACT_HISTORY = f"""
WITH usable AS (FROM {KNOWN_SITE_VERSIONS} WHERE dw_start_date <= dw_end_date), openers AS (
    FROM usable v ANTI JOIN usable o ON {_SAME_GROUP}
        AND o.dw_start_date < v.dw_start_date AND o.dw_end_date + {SECOND} >= v.dw_start_date
), assigned AS (
    SELECT *, (
        SELECT max(o.dw_start_date) FROM openers o
        WHERE {_SAME_GROUP} AND o.dw_start_date <= v.dw_start_date) AS opened
    FROM usable v
)
SELECT min(site_sk) AS first_sk, site_id, site_name, region_code, {text("opened", "dw_start_date")},
    {text("max(dw_end_date)", "dw_end_date")}, count(*) AS merged_versions
FROM assigned GROUP BY site_id, site_name, region_code, opened
"""
