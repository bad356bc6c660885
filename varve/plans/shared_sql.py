"""DuckDB SQL fragments shared by the reference queries of several jobs."""

ALL_BATCHES_FILTER = "true"
SNAPSHOT_FILTER = "lower(load_type) != 'delta'"
ASSET_KEY_COLUMNS = "system_code, asset_number"
LINK_KEY_COLUMNS = "system_code, parent_number, child_number"
SITE_VALUES = "site_name, region_code, street, locality, area_m2"
OPEN_END = "TIMESTAMP '9999-12-31'"
START_OF_TIME = "TIMESTAMP '1990-01-01'"
SECOND = "INTERVAL 1 SECOND"
DEFAULT_VALIDITY_VALUES = "1, '1990-01-01 00:00:00', '9999-12-31 00:00:00'"
COST_TOTALS = "count(*) AS postings, coalesce(sum(amount), 0)::DECIMAL(24,2) AS amount"


def text(timestamp: str, alias: str | None = None) -> str:
    """Format a timestamp with second precision, keeping its name unless ``alias`` is given."""
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S') AS {alias or timestamp}"


def format_timestamp_ms(timestamp: str) -> str:
    """Format a timestamp as a string, truncated to milliseconds."""
    return f"left(strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%f'), 23)"


def round_half_up(number: str) -> str:
    """Round a double half up to four decimal places, using its decimal string representation."""
    return f"{number}::VARCHAR::DECIMAL(38,20)::DECIMAL(20,4)"


def ascii_lower(value: str) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return f"translate({value}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def all_not_null(columns: str) -> str:
    """Build a predicate requiring all of the comma-separated columns to be non-null."""
    return " AND ".join(f"{name.strip()} IS NOT NULL" for name in columns.split(","))


def deduplicate_by_key(source: str, keys: str, order: str = "row_id DESC") -> str:
    """Select the first row per key by ``order``, dropping rows with a null in any key column."""
    return f"""(
        SELECT * FROM {source} WHERE {all_not_null(keys)}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"""


def utf16_hash(value: str) -> str:
    """Hash a string's UTF-16LE bytes with SHA-256 and keep the first 40 uppercase hex digits."""
    code_points = (
        f"list_transform(regexp_extract_all({value}, '(?s).'), lambda c: unicode(c))"
    )
    surrogate_pair = "[55296 + ((p - 65536) >> 10), 56320 + ((p - 65536) & 1023)]"
    code_units = f"flatten(list_transform({code_points}, lambda p: if(p < 65536, [p], {surrogate_pair})))"
    hex_digits = (
        f"list_transform({code_units}, lambda u: printf('%02x%02x', u & 255, u >> 8))"
    )
    return f"upper(left(sha256(unhex(coalesce(array_to_string({hex_digits}, ''), ''))), 40))"


def key_hash(*parts: str) -> str:
    """Hash a system code and business key. The result is null if any part is null."""
    return f"if({all_not_null(', '.join(parts))}, {utf16_hash(" || '~' || ".join(parts))}, NULL)"


def registry(domain_code: str, domain_version: str, mk_column_name: str) -> str:
    """Select the distinct key registry entries for one master key domain."""
    return f"""(
        SELECT DISTINCT bk_hash, mk_value FROM key_registry JOIN key_domains USING (domain_key)
        WHERE (domain_code, domain_version, mk_column_name) = ('{domain_code}', '{domain_version}', '{mk_column_name}'))"""


def key_states_by_batch(
    source: str, keys: str, tracked_columns: str, batch_filter: str = ALL_BATCHES_FILTER
) -> str:
    """Select each key's ``state`` per batch, or null if the key is missing from a Full batch."""
    return f"""(
        WITH batches AS (
            SELECT *, batch_at = min(batch_at) OVER () AS is_first FROM load_batches WHERE {batch_filter}
        ), delivered AS (
            SELECT *, row({tracked_columns}, true) AS state FROM {deduplicate_by_key(source, f"{keys}, batch_at")}
        ), expected AS (
            SELECT * FROM (SELECT {keys}, min(batch_at) AS first_at FROM delivered GROUP BY ALL)
            JOIN batches ON batch_at >= first_at
        )
        SELECT *, lag(state) OVER (PARTITION BY {keys} ORDER BY batch_at) AS state_before
        FROM expected LEFT JOIN delivered USING ({keys}, batch_at)
        WHERE state IS NOT NULL OR lower(load_type) = 'full')"""


def versions(
    source: str, keys: str, tracked_columns: str, batch_filter: str = ALL_BATCHES_FILTER
) -> str:
    """Build the SCD Type 2 history of an extract, with the metadata columns of every layout."""
    window = f"OVER (PARTITION BY {keys} ORDER BY batch_at)"
    return f"""(
        WITH changes AS (
            SELECT *, lead(batch_at) {window} AS ended_at, lead(state) {window} AS state_after
            FROM {key_states_by_batch(source, keys, tracked_columns, batch_filter)}
            WHERE state IS DISTINCT FROM state_before
        )
        SELECT *,
            (row_number() {window})::INT AS dw_version,
            if(is_first, {START_OF_TIME}, batch_at) AS dw_start_date,
            coalesce(ended_at - {SECOND}, {OPEN_END}) AS dw_end_date,
            ended_at IS NULL AS dw_is_current,
            ended_at IS NOT NULL AND state_after IS NULL AS dw_is_deleted,
            lead(ended_at) {window} IS NULL AS dw_is_last_version,
            lead(batch_at) {window} AS succeeded_at
        FROM changes WHERE state IS NOT NULL)"""


VALIDITY_COLUMNS = f"""
    dw_version, {text("dw_start_date")}, {text("dw_end_date")}, dw_is_current, dw_is_deleted"""

PAIR_VALIDITY_COLUMNS = f"""
    if(dw_is_current, 'current', 'history') AS stored_in, dw_version, {text("dw_start_date")},
    {text("if(dw_is_current, NULL, dw_end_date)", "dw_end_date")},
    if(dw_is_current, NULL, dw_is_deleted) AS dw_is_deleted,
    if(dw_is_current, NULL, dw_is_last_version) AS dw_is_last_version"""

ASSET_REGISTRY = registry("asset", "2", "AssetMK")
ASSET_HASH = key_hash("system_code", "asset_number")
LATEST_POSTINGS = deduplicate_by_key(
    "posting_extracts", "posting_id", "batch_at DESC, row_id DESC"
)
FIRST_POSTINGS = deduplicate_by_key(
    "posting_extracts", "posting_id", "batch_at, row_id DESC"
)
LATEST_ASSETS = deduplicate_by_key(
    "asset_extracts", ASSET_KEY_COLUMNS, "batch_at DESC, row_id DESC"
)
KNOWN_SITE_VERSIONS = "(SELECT * FROM site_versions WHERE site_id != -1)"
CURRENT_SITES = deduplicate_by_key(
    f"(FROM {KNOWN_SITE_VERSIONS} WHERE dw_is_current)", "site_id", "site_sk DESC"
)
STAGED_SITES = f"""(
    SELECT * REPLACE ({round_half_up("area_m2")} AS area_m2)
    FROM {deduplicate_by_key("site_stage", "site_id")} WHERE site_id != -1)"""

LOG_ENTRIES = """(
    SELECT DISTINCT *, if(json_type(try_cast(message AS JSON)) = 'OBJECT', message, NULL) AS doc
    FROM load_log)"""

POSTINGS_WITH_SITE = f"""(
    SELECT p.*, s.site_sk, s.dw_version, s.region_code
    FROM {LATEST_POSTINGS} p LEFT JOIN {KNOWN_SITE_VERSIONS} s
      ON p.site_id = s.site_id AND dw_start_date <= posted_at AND posted_at < dw_end_date + {SECOND}
    QUALIFY row_number() OVER (
        PARTITION BY posting_id ORDER BY dw_start_date DESC, site_sk DESC) = 1
)"""


def changed_column_names(left: str, right: str, columns: str = SITE_VALUES) -> str:
    """Build a comma-separated list of the columns that differ between two rows."""
    names = columns.split(", ")
    diff_exprs = [
        f"if({left}.{n} IS DISTINCT FROM {right}.{n}, '{n}', NULL)" for n in names
    ]
    return f"concat_ws(',', {', '.join(diff_exprs)})"
