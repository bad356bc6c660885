"""Reference SQL for the expected output of the ``dimensions`` jobs, excluding generated keys."""

from varve.plans.shared_sql import (
    DEFAULT_VALIDITY_VALUES,
    ASSET_KEY_COLUMNS,
    ASSET_HASH,
    ASSET_REGISTRY,
    LINK_KEY_COLUMNS,
    OPEN_END,
    PAIR_VALIDITY_COLUMNS,
    SECOND,
    SNAPSHOT_FILTER,
    VALIDITY_COLUMNS,
    all_not_null,
    key_hash,
    ascii_lower,
    deduplicate_by_key,
    registry,
    round_half_up,
    text,
    versions,
)


def _daily_validity_sql(deleted_end_expr: str) -> str:
    end_expr = (
        f"coalesce(succeeded_at::DATE - {SECOND}, {deleted_end_expr}, {OPEN_END})"
    )
    return f"""
        dw_version AS scd_version, {text("batch_at::DATE", "scd_start_date")},
        {text(end_expr, "scd_end_date")}, if(dw_is_current, 'Y', 'N') AS scd_current_flag,
        if(dw_is_deleted, 'Y', 'N') AS scd_deleted_flag"""


def _with_entity_sql(
    source: str, key_columns: str, hash_expr: str, registry_sql: str
) -> str:
    """Build a subquery of rows from registered systems, with ``entity`` as a master key proxy."""
    return f"""(
        SELECT *, coalesce(mk_value::VARCHAR, bk_hash) AS entity
        FROM (SELECT *, {hash_expr} AS bk_hash FROM {source} WHERE {all_not_null(key_columns)})
        SEMI JOIN source_systems USING (system_code) LEFT JOIN {registry_sql} USING (bk_hash))"""


_ROUNDED_ASSETS = (
    f"(SELECT * REPLACE ({round_half_up('rated_kw')} AS rated_kw) FROM asset_extracts)"
)
_MASTER_ASSETS = _with_entity_sql(
    _ROUNDED_ASSETS, "asset_number", ASSET_HASH, ASSET_REGISTRY
)
_PREVIOUS_DAY_END = f"ended_at::DATE - {SECOND}"
_UNKNOWN_PAIR_VALUES = "'current', 1, '1990-01-01 00:00:00', NULL, NULL, NULL"

_SCD1_COLUMNS = "asset_name, model_id, site_id, serial_no"
LOAD_SCD1 = f"""
SELECT {ASSET_KEY_COLUMNS}, {_SCD1_COLUMNS},
    CASE WHEN dw_is_deleted THEN 'D' WHEN dw_version > 1 THEN 'U' ELSE 'I' END AS row_change_type,
    coalesce(ending.session_no, v.session_no) AS dw_session_no
FROM {versions("asset_extracts", ASSET_KEY_COLUMNS, _SCD1_COLUMNS, SNAPSHOT_FILTER)} v
LEFT JOIN load_batches ending ON ending.batch_at = ended_at
WHERE succeeded_at IS NULL
UNION ALL
SELECT 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', -1, -1, 'UNKNOWN', 'I', arg_min(session_no, batch_at)
FROM load_batches
"""

LOAD_DIM_STATIC = f"""
WITH delivered AS {deduplicate_by_key("model_extracts", "model_id, batch_at")},
     kept AS (FROM delivered QUALIFY batch_at = min(batch_at) OVER ())
SELECT model_id, true AS is_stored, model_name, category, list_price, 0::BIGINT AS failed_batches
FROM kept
UNION ALL
SELECT model_id, false, NULL, NULL, NULL, count(*)
FROM delivered ANTI JOIN kept USING (model_id) GROUP BY model_id
"""

LOAD_SCD2_DAILY = f"""
SELECT {ASSET_KEY_COLUMNS}, asset_name, site_id, rated_kw, {_daily_validity_sql("ended_at::DATE")}
FROM {versions("asset_extracts", ASSET_KEY_COLUMNS, "asset_name, site_id, rated_kw", SNAPSHOT_FILTER)}
UNION ALL SELECT 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', -1, NULL, {DEFAULT_VALIDITY_VALUES}, 'Y', 'N'
"""

_MODELS = "(FROM model_extracts WHERE model_id != -1)"
LOAD_DIM_SCD2_DAILY = f"""
SELECT model_id, model_name, unit_code, list_price, {_daily_validity_sql(_PREVIOUS_DAY_END)}
FROM {versions(_MODELS, "model_id", "model_name, unit_code, list_price", SNAPSHOT_FILTER)}
UNION ALL SELECT -1, 'UNKNOWN', 'U', -1, {DEFAULT_VALIDITY_VALUES}, 'Y', 'N'
"""

_CHILD_ROWS = f"""(
    SELECT s.*, a.dw_version AS asset_version
    FROM status_extracts s JOIN {versions("asset_extracts", ASSET_KEY_COLUMNS, "site_id", SNAPSHOT_FILTER)} a
      ON s.system_code = a.system_code AND s.asset_number = a.asset_number
     AND s.batch_at BETWEEN a.batch_at AND a.dw_end_date)"""
_CHILD_KEY = f"{ASSET_KEY_COLUMNS}, asset_version, status_code"
LOAD_SCD2_CHILD = f"""
SELECT {_CHILD_KEY}, status_attribute, {_daily_validity_sql(_PREVIOUS_DAY_END)}
FROM {versions(_CHILD_ROWS, _CHILD_KEY, "status_attribute", SNAPSHOT_FILTER)}
"""

_RAW_COLUMNS = "asset_name, serial_no, installed_on, notes, rated_kw"
_TRUNCATED_ASSETS = (
    "(SELECT * REPLACE (trunc(rated_kw)::BIGINT AS rated_kw) FROM asset_extracts)"
)
LOAD_STORE_SCD2 = f"SELECT {ASSET_KEY_COLUMNS}, {_RAW_COLUMNS}, {VALIDITY_COLUMNS} FROM {versions(_TRUNCATED_ASSETS, ASSET_KEY_COLUMNS, _RAW_COLUMNS)}"

_DOMAIN_COLUMNS = "asset_name, model_id, site_id, rated_kw"
LOAD_DOMAIN_SCD2 = f"""
SELECT {ASSET_KEY_COLUMNS}, {_DOMAIN_COLUMNS}, {VALIDITY_COLUMNS} FROM {versions(_ROUNDED_ASSETS, ASSET_KEY_COLUMNS, _DOMAIN_COLUMNS)}
UNION ALL SELECT 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', -1, -1, NULL, {DEFAULT_VALIDITY_VALUES}, true, false
"""

BACKFILL_HISTORY = LOAD_DOMAIN_SCD2

_LINK_VALUE_COLUMNS = "link_role, share_pct, load_factor"
_ROUNDED_LINKS = f"(SELECT * REPLACE ({round_half_up('load_factor')} AS load_factor) FROM link_extracts)"
LOAD_LINK_SCD2 = f"""
SELECT {LINK_KEY_COLUMNS}, {_LINK_VALUE_COLUMNS}, {VALIDITY_COLUMNS} FROM {versions(_ROUNDED_LINKS, LINK_KEY_COLUMNS, _LINK_VALUE_COLUMNS)}
UNION ALL SELECT 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', NULL, NULL, {DEFAULT_VALIDITY_VALUES}, true, false
"""

LOAD_DOMAIN_SCD2_MK = f"""
SELECT {ASSET_KEY_COLUMNS}, asset_name, rated_kw, {VALIDITY_COLUMNS}
FROM {versions(_MASTER_ASSETS, "entity", f"{ASSET_KEY_COLUMNS}, asset_name, rated_kw")}
UNION ALL SELECT 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', NULL, {DEFAULT_VALIDITY_VALUES}, true, false
"""

_MART_COLUMNS = "model_name, category, unit_code, list_price, weight_kg"
LOAD_DIM_SCD2 = f"""
SELECT model_id, {_MART_COLUMNS}, {VALIDITY_COLUMNS} FROM {versions(_MODELS, "model_id", _MART_COLUMNS)}
UNION ALL SELECT -1, 'UNKNOWN', 'UNKNOWN', 'U', -1, NULL, {DEFAULT_VALIDITY_VALUES}, true, false
"""

LOAD_DIM_SCD2_EXTERNAL_KEY = f"""
SELECT model_key, model_id, model_name, category, list_price, {VALIDITY_COLUMNS}
FROM {versions("model_extracts", "model_id", "model_key, model_name, category, list_price")}
"""

_NORMALIZED_ASSETS = f"""(
    SELECT *, {ascii_lower("rtrim(system_code, ' ')")} AS match_system,
        {ascii_lower("rtrim(asset_number, ' ')")} AS match_number
    FROM asset_extracts)"""
LOAD_SCD2_LOOSE_KEYS = f"""
SELECT match_system, match_number, {ASSET_KEY_COLUMNS}, model_id, site_id, {VALIDITY_COLUMNS}
FROM {versions(_NORMALIZED_ASSETS, "match_system, match_number", "model_id, site_id")}
"""

LOAD_MASTER_HISTORY = f"""
SELECT {ASSET_KEY_COLUMNS}, site_id, rated_kw, {PAIR_VALIDITY_COLUMNS}
FROM {versions(_MASTER_ASSETS, "entity", f"{ASSET_KEY_COLUMNS}, site_id, rated_kw")}
UNION ALL SELECT 'UNKNOWN', 'UNKNOWN', -1, NULL, {_UNKNOWN_PAIR_VALUES}
"""

_CATALOGUE_COLUMNS = "system_code, model_id, list_price, weight_kg"
_MASTER_MODELS = _with_entity_sql(
    _MODELS,
    "model_id",
    key_hash("system_code", "model_id"),
    registry("catalog", "1", "ModelMK"),
)
LOAD_REFERENCE_HISTORY = f"""
SELECT {_CATALOGUE_COLUMNS}, {PAIR_VALIDITY_COLUMNS} FROM {versions(_MASTER_MODELS, "entity", _CATALOGUE_COLUMNS)}
UNION ALL SELECT 'UNKNOWN', -1, -1, NULL, {_UNKNOWN_PAIR_VALUES}
"""

LOAD_LINK_HISTORY = f"""
SELECT {LINK_KEY_COLUMNS}, {_LINK_VALUE_COLUMNS}, {PAIR_VALIDITY_COLUMNS} FROM {versions("link_extracts", LINK_KEY_COLUMNS, _LINK_VALUE_COLUMNS)}
UNION ALL SELECT 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', -1, NULL, {_UNKNOWN_PAIR_VALUES}
"""
