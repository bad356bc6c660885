"""Reference SQL for the expected output of the ``keys`` jobs, excluding generated keys."""

from varve.plans.shared_sql import (
    ASSET_KEY_COLUMNS,
    ASSET_HASH,
    ASSET_REGISTRY,
    LATEST_ASSETS,
    all_not_null,
    key_hash,
    ascii_lower,
    format_timestamp_ms,
    round_half_up,
    utf16_hash,
)

ROW_HASH = f"""
SELECT row_id, concat(system_code || '~', posting_id || '~') AS key_text,
    {utf16_hash("joined")} AS dw_hash
FROM (
    SELECT DISTINCT *, concat(
        posting_id || '~', asset_number || '~', {format_timestamp_ms("posted_at")} || '~',
        cost_type || '~', {round_half_up("quantity")} || '~', amount || '~', memo || '~') AS joined
    FROM posting_extracts)
"""

ASSIGN_SURROGATE_KEYS = """
SELECT posting_id, min(batch_at) AS first_batch_at
FROM posting_extracts WHERE posting_id IS NOT NULL GROUP BY ALL
"""

UNPIVOT_BUSINESS_KEYS = f"""
WITH business_keys AS (
    SELECT DISTINCT system_code, system_key, posting_id, asset_number,
        {format_timestamp_ms("posted_at")} AS moment
    FROM posting_extracts JOIN source_systems USING (system_code)
    WHERE {all_not_null("posting_id, asset_number, posted_at")}
)
SELECT {key_hash("system_code", "posting_id", "asset_number", "moment")} AS bk_hash,
    unnest(['posting_id', 'asset_number', 'posted_at']) AS bk_column_name, system_key,
    (SELECT domain_key FROM key_domains WHERE domain_code = 'finance' AND domain_version = '1')
        AS domain_key,
    'PostingMK' AS mk_column_name, unnest([posting_id, NULL, NULL]) AS bk_int,
    unnest([NULL, asset_number, NULL]) AS bk_string,
    unnest([NULL, NULL, moment::TIMESTAMP]) AS bk_date_time
FROM business_keys
"""

ALLOCATE_MASTER_KEYS = f"""
SELECT {ASSET_KEY_COLUMNS}, bk_hash, mk_value IS NULL AS is_new, mk_value AS known_mk
FROM (
    SELECT DISTINCT {ASSET_KEY_COLUMNS}, {ASSET_HASH} AS bk_hash
    FROM asset_extracts SEMI JOIN source_systems USING (system_code) WHERE {all_not_null(ASSET_KEY_COLUMNS)}
) LEFT JOIN {ASSET_REGISTRY} USING (bk_hash)
"""

RESOLVE_MASTER_KEYS = f"""
SELECT row_id, posting_id,
    CASE WHEN bk_hash IS NULL THEN 'null_key' WHEN system_key IS NULL THEN 'unknown_system'
         WHEN mk_value IS NULL THEN 'unregistered' ELSE 'found' END AS outcome,
    if(outcome = 'found', mk_value, -1) AS asset_mk
FROM (
    SELECT DISTINCT row_id, posting_id, system_code, {ASSET_HASH} AS bk_hash FROM posting_extracts
) LEFT JOIN source_systems USING (system_code) LEFT JOIN {ASSET_REGISTRY} USING (bk_hash)
"""

CLUSTER_MASTER_ENTITIES = f"""
WITH RECURSIVE assets AS (
    SELECT *, row_number() OVER (ORDER BY {ASSET_KEY_COLUMNS}) AS id FROM {LATEST_ASSETS}
), tokens AS (
    SELECT id, 'serial' AS kind, {ascii_lower("trim(serial_no, ' ')")} AS token FROM assets
    UNION ALL SELECT id, 'guid', {ascii_lower("trim(asset_guid, ' ')")} FROM assets
), ties AS (
    SELECT id, min(id) OVER (PARTITION BY kind, token) AS other
    FROM tokens WHERE token NOT IN ('', 'n/a')
), reached(id, origin) AS (
    SELECT id, id FROM assets
    UNION
    SELECT other, origin FROM reached JOIN (FROM ties UNION SELECT other, id FROM ties) USING (id)
    WHERE origin < other
)
SELECT a.system_code, a.asset_number, l.system_code AS lead_system, l.asset_number AS lead_number,
    count(*) OVER (PARTITION BY l.id) AS cluster_size,
    count(DISTINCT a.system_code) OVER (PARTITION BY l.id) AS systems
FROM (SELECT id, min(origin) AS lowest FROM reached GROUP BY id)
JOIN assets a USING (id) JOIN assets l ON l.id = lowest
"""
