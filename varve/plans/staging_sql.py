"""Reference SQL for the ``staging`` jobs, excluding wall-clock timestamps and file layouts."""

from varve.plans.shared_sql import deduplicate_by_key

LOAD_STAGE = f"""
SELECT site_id AS site_no, site_name AS title, region_code AS region, street AS address_1,
    locality AS address_2, area_m2 AS floor_area, opened_on AS opened,
    'adminSession' AS dw_session_no, 'ETL' AS dw_package_name
FROM {deduplicate_by_key("site_stage", "site_id")}
"""

LOAD_STAGE_FROM_QUERY = """
SELECT o_orderkey AS order_key, o_orderdate AS order_date, o_totalprice AS total_price,
    c_name AS customer_name, n_name AS nation_name, 'adminSession' AS dw_session_no,
    'ETL' AS dw_package_name
FROM orders LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
"""

READ_DATED_ORC = "SELECT batch_at::DATE AS archive_date, * FROM asset_extracts"

CONFORM_SCHEMA = r"""
WITH trimmed AS (
    SELECT DISTINCT *, nullif(trim(installed_on, ' '), '') AS day_text,
        nullif(trim(purchase_price, ' '), '') AS price_text
    FROM asset_extracts
), converted AS (
    SELECT * REPLACE (
        if(regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND day_text >= '0001',
           try_cast(day_text AS DATE), NULL) AS installed_on,
        if(regexp_full_match(price_text, '-?\d+(\.\d+)?'),
           try_cast(price_text AS DECIMAL(38,2)), NULL) AS purchase_price)
    FROM trimmed
), fitted AS (
    SELECT * REPLACE (try_cast(purchase_price AS DECIMAL(12,2)) AS purchase_price) FROM converted
)
SELECT row_id, installed_on, purchase_price,
    concat_ws(',',
        if(length(system_code) <= 10, NULL, 'system_code'),
        if(length(asset_number) <= 10, NULL, 'asset_number'),
        if(length(asset_name) > 50, 'asset_name', NULL),
        if(day_text IS NOT NULL AND installed_on IS NULL, 'installed_on', NULL),
        if(price_text IS NOT NULL AND purchase_price IS NULL, 'purchase_price', NULL),
        if(length(notes) > 4000, 'notes', NULL)) AS failed_columns,
    failed_columns = '' AS is_valid
FROM fitted
"""

FORMAT_COLUMN_NAMES = """
WITH counted AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM link_extracts) ON COLUMNS(*)
    INTO NAME source_name VALUE filled_rows
), named AS (
    SELECT (row_number() OVER ())::INT AS column_no, column_name AS source_name,
        string_split(column_name, '_') AS words,
        list_transform(words, lambda word: upper(word[1]) || word[2:]) AS capitals
    FROM (DESCRIBE link_extracts)
)
SELECT unnest(['none', 'camelCase', 'kebabCase', 'snakeCase', 'upperCase', 'startCase']) AS style,
    column_no, source_name,
    unnest([
        source_name, concat(words[1], array_to_string(capitals[2:], '')),
        array_to_string(words, '-'), source_name, upper(array_to_string(words, ' ')),
        array_to_string(capitals, ' ')
    ]) AS stored_name,
    filled_rows
FROM named JOIN counted USING (source_name)
"""
