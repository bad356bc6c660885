"""DuckDB reference queries for the jobs in ``costs``."""

from varve.plans.shared_sql import (
    ASSET_KEY_COLUMNS,
    COST_TOTALS,
    CURRENT_SITES,
    LATEST_POSTINGS,
    LINK_KEY_COLUMNS,
    POSTINGS_WITH_SITE,
    KNOWN_SITE_VERSIONS,
    SECOND,
    SNAPSHOT_FILTER,
    all_not_null,
    format_timestamp_ms,
    text,
    versions,
)

LOCAL_TIME_COSTS = f"""
SELECT local_at::DATE AS local_date,
    date_diff('minute', posted_at, local_at)::INT AS utc_offset_minutes, {COST_TOTALS},
    {format_timestamp_ms("min(local_at)")} AS first_local, {format_timestamp_ms("max(local_at)")} AS last_local
FROM (
    SELECT *, timezone('Pacific/Auckland', timezone('UTC', posted_at)) AS local_at
    FROM {LATEST_POSTINGS} WHERE posted_at IS NOT NULL)
GROUP BY 1, 2
"""

JOIN_AS_OF = f"""
SELECT posting_id, posted_at, amount, coalesce(site_sk, -1) AS site_sk,
    coalesce(dw_version, 1) AS dw_version, if(site_sk IS NULL, 'U', region_code) AS region_code
FROM {POSTINGS_WITH_SITE}
"""

COST_AS_WAS_AS_IS = f"""
SELECT coalesce(p.region_code, 'U') AS region_then, coalesce(c.region_code, 'U') AS region_now,
    {COST_TOTALS}, count(DISTINCT site_id) AS sites
FROM {POSTINGS_WITH_SITE} p LEFT JOIN {CURRENT_SITES} c USING (site_id) GROUP BY 1, 2
"""

COST_BY_MODEL_AS_OF = f"""
SELECT date_trunc('month', posted_at)::DATE AS posted_month, coalesce(model_id, -1) AS model_id,
    {COST_TOTALS}
FROM {LATEST_POSTINGS} p LEFT JOIN {versions("asset_extracts", ASSET_KEY_COLUMNS, "model_id")} a
  ON p.system_code = a.system_code AND p.asset_number = a.asset_number
 AND dw_start_date <= posted_at AND posted_at < dw_end_date + {SECOND}
WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""

_FROM = "greatest(a.dw_start_date, s.dw_start_date)"
_TO = "least(a.dw_end_date, s.dw_end_date)"
JOIN_TWO_HISTORIES = f"""
SELECT {ASSET_KEY_COLUMNS}, a.dw_version AS asset_version, site_sk, site_id, region_code,
    {text(_FROM, "valid_from")}, {text(_TO, "valid_to")}
FROM {versions("asset_extracts", ASSET_KEY_COLUMNS, "site_id")} a JOIN {KNOWN_SITE_VERSIONS} s USING (site_id)
WHERE {_FROM} <= {_TO}
"""

_HIERARCHY_CTE = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT {LINK_KEY_COLUMNS} FROM link_extracts
    WHERE {all_not_null(LINK_KEY_COLUMNS)} AND batch_at >= (SELECT max(batch_at) FROM load_batches WHERE {SNAPSHOT_FILTER})
), paths(system_code, ancestor_number, descendant_number, depth)
USING KEY (system_code, ancestor_number, descendant_number) AS (
    SELECT DISTINCT system_code, parent_number, parent_number, 0 FROM links
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT p.system_code, ancestor_number, child_number AS descendant_number, depth + 1
        FROM paths p JOIN links l
          ON p.system_code = l.system_code AND p.descendant_number = parent_number
    ) ANTI JOIN recurring.paths USING (system_code, ancestor_number, descendant_number)
)"""

LINK_CLOSURE = f"{_HIERARCHY_CTE} SELECT * FROM paths WHERE depth > 0"

ROLLUP_COST_OVER_LINKS = f"""
{_HIERARCHY_CTE}
SELECT system_code, ancestor_number AS asset_number, count(*) - 1 AS descendants,
    coalesce(sum(own) FILTER (depth = 0), 0)::DECIMAL(24,2) AS own_amount,
    coalesce(sum(own), 0)::DECIMAL(34,2) AS total_amount
FROM paths LEFT JOIN (
    SELECT system_code, asset_number AS descendant_number, sum(amount) AS own
    FROM {LATEST_POSTINGS} GROUP BY ALL
) USING (system_code, descendant_number) GROUP BY 1, 2
"""
