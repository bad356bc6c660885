"""Reports built from the load log.

The log has one row per message: ``entry_id``, ``logged_at``, the load key (``session_no``,
``package_name``, ``object_code``) and an ``entry_type`` that determines how ``status``,
``count_rows``, ``load_type`` and ``message`` are used. Entries may be duplicated, late-arriving or
truncated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from varve.context import LoadType
from varve.functions.documents import (
    get_json_integer,
    parse_json_object,
    get_json_string,
    set_json_field,
)
from varve.functions.text import ascii_lower, parse_strictly
from varve.functions.times import diff_in_seconds
from varve.operators.graph import shortest_paths
from varve.operators.ordered import Lead, OrderedGroups
from varve.operators.rows import get_latest_per_key
from varve.operators.skew import spread_join

LOAD_KEY = ("session_no", "package_name", "object_code")
LOG_ORDER = ("logged_at", "entry_id")
PASSED, FAILED = "TEST PASSED: ", "TEST FAILED: "
NON_FATAL_CHECKS = ("deleted_rows", "daily_cardinality", "unknown_member")
MAX_REPORTED_ROWS = 10**12


def to_log_messages(entries: DataFrame) -> DataFrame:
    """Convert a warehouse's ``LoadLog`` entries to the message schema these reports expect."""
    output_sql = """to_json(struct(
        struct(counts.rows_read AS rowsRead, counts.rows_written AS rowsWritten) AS output))"""
    unpivoted = entries.filter("status != 'Skipped'").selectExpr(
        *LOAD_KEY,
        "entry_no",
        "logged_at",
        "status",
        "counts.rows_written",
        f"""stack(
            4,
            'source', if(status = 'Running', sources, NULL),
            'settings', if(status = 'Running', array(settings), NULL),
            'check', transform(checks, c -> if(c.passed, '{PASSED}', '{FAILED}') || c.check_name),
            'status', array(if(status = 'Succeeded', {output_sql}, message))
        ) AS (entry_type, messages)""",
    )
    return unpivoted.selectExpr(
        "*", "posexplode(messages) AS (place, message)"
    ).selectExpr(
        f"xxhash64({', '.join(LOAD_KEY)}, entry_no, entry_type, place) AS entry_id",
        "logged_at",
        *LOAD_KEY,
        "entry_type",
        "if(entry_type = 'status', status, NULL) AS status",
        "if(entry_type = 'status', rows_written, NULL) AS count_rows",
        "string(NULL) AS load_type",
        "message",
    )


def get_entries_by_type(log: DataFrame, entry_type: str, *columns: str) -> DataFrame:
    """Return the deduplicated ``entry_id`` and ``columns`` for entries of the given type."""
    return (
        log.filter(F.col("entry_type") == entry_type)
        .select("entry_id", *columns)
        .distinct()
    )


def get_latest_statuses(log: DataFrame) -> DataFrame:
    """Return each load's latest status, attempt and failure counts, and rerun eligibility."""
    is_status = F.expr("entry_type = 'status' AND status IS NOT NULL")
    status_entry = F.when(is_status, F.struct(*LOG_ORDER, "status", "count_rows"))
    loads = (
        log.select(*LOAD_KEY, status_entry.alias("entry"))
        .distinct()
        .groupBy(*LOAD_KEY)
        .agg(
            F.max("entry").alias("latest"),
            F.expr("count_if(entry.status = 'Running') AS attempts"),
            F.expr("count_if(entry.status = 'Failed') AS failures"),
        )
    )
    status = F.coalesce("latest.status", F.lit("Ready"))
    return loads.select(
        *LOAD_KEY,
        status.alias("status"),
        F.col("latest.logged_at").alias("status_at"),
        status.isin("Ready", "Failed").alias("may_run"),
        "attempts",
        "failures",
        "latest.count_rows",
    )


def sum_row_counts(log: DataFrame) -> DataFrame:
    """Sum the row counts reported by each table's successful loads and count invalid reports."""
    successes = get_entries_by_type(
        log.filter("status = 'Succeeded'"),
        "status",
        "object_code",
        "logged_at",
        "message",
    )
    row_counts = successes.withColumn(
        "document", parse_json_object("message")
    ).withColumns(
        {
            "read": get_json_integer("document", "$.output.rowsRead"),
            "written": get_json_integer("document", "$.output.rowsWritten"),
        }
    )
    rows_read = F.col("read")
    rows_written = F.col("written")
    is_valid = rows_read.between(0, MAX_REPORTED_ROWS) & rows_written.between(
        0, MAX_REPORTED_ROWS
    )
    return row_counts.groupBy("object_code").agg(
        F.count("*").alias("loads"),
        (F.count("*") - F.count_if(is_valid)).alias("unreadable"),
        F.sum(F.when(is_valid, rows_read).otherwise(0)).alias("rows_read"),
        F.sum(F.when(is_valid, rows_written).otherwise(0)).alias("rows_written"),
        F.count_if(is_valid & (rows_read != rows_written)).alias("unbalanced"),
        F.max("logged_at").alias("last_success"),
    )


def resolve_settings(log: DataFrame) -> DataFrame:
    """Resolve each load's effective load type and options.

    The logged ``load_type`` argument overrides the JSON settings. The default is Delta.
    """
    parsed = get_entries_by_type(log, "settings", "load_type", "message").withColumn(
        "document", parse_json_object("message")
    )
    is_valid = F.isnotnull("document")
    raw_type = F.coalesce(
        "load_type", get_json_string("document", "$.loadType"), F.lit("Delta")
    )
    type_lookup = F.create_map(
        [F.lit(text) for member in LoadType for text in (member.lower(), str(member))]
    )
    load_type = F.coalesce(
        F.try_element_at(type_lookup, ascii_lower(raw_type)), F.lit("Invalid")
    )
    skip_existing = ascii_lower(
        get_json_string("document", "$.skipExisting")
    ).eqNullSafe("true")
    return parsed.select(
        "entry_id",
        is_valid.alias("readable"),
        load_type.alias("effective_load_type"),
        skip_existing.alias("skip_existing"),
        F.when(is_valid, F.get_json_object("message", "$.version")).alias(
            "domain_version"
        ),
        set_json_field("document", "loadType", load_type).alias("settings"),
    )


def find_clock_skew(log: DataFrame, tolerance_seconds: int = 1) -> DataFrame:
    """Return loads whose source read time and log time differ by more than the tolerance."""
    entries = log.filter("entry_type = 'settings'")
    extracted = entries.withColumn(
        "stated", get_json_string(parse_json_object("message"), "$.dwCurrentDate")
    )
    read_at = parse_strictly("stated", TimestampNTZType()).alias("read_at")
    # Deduplicate after parsing to block predicate pushdown, which would repeat the parsing.
    parsed = extracted.select("entry_id", "object_code", "logged_at", read_at)
    with_skew = parsed.dropDuplicates(["entry_id"]).withColumn(
        "seconds_apart", diff_in_seconds("read_at", "logged_at")
    )
    return with_skew.filter(F.abs("seconds_apart") > tolerance_seconds)


def summarize_checks(
    log: DataFrame, non_fatal: Sequence[str] = NON_FATAL_CHECKS
) -> DataFrame:
    """Count passes, warnings and failures per package and check from the logged check messages."""
    has_passed, has_failed = (
        F.col("message").startswith(prefix) for prefix in (PASSED, FAILED)
    )
    details = F.substr("message", F.lit(len(PASSED) + 1))
    check_results = log.filter(has_passed | has_failed).withColumns(
        {"check_name": F.substring_index(details, " ", 1), "is_problem": has_failed}
    )
    columns = ("package_name", "check_name", "is_problem", "object_code", "logged_at")
    is_problem = F.col("is_problem")
    is_non_fatal = F.col("check_name").isin(*non_fatal)
    return (
        get_entries_by_type(check_results, "check", *columns)
        .groupBy("package_name", "check_name")
        .agg(
            F.count_if(~is_problem).alias("passed"),
            F.count_if(is_problem & is_non_fatal).alias("warnings"),
            F.count_if(is_problem & ~is_non_fatal).alias("failed"),
            F.count_distinct(F.when(is_problem, F.col("object_code"))).alias(
                "tables_affected"
            ),
            F.max(F.when(is_problem, F.col("logged_at"))).alias("last_problem_at"),
        )
    )


def find_impacted_tables(log: DataFrame) -> DataFrame:
    """Return the tables directly or transitively downstream of a failed table, per session."""
    statuses = log.filter("entry_type = 'status' AND status IS NOT NULL")
    latest = get_latest_per_key(
        statuses, ["session_no", "object_code"], LOG_ORDER, ["status"]
    )
    failures = latest.filter("status = 'Failed'").selectExpr(
        "session_no", "object_code AS source"
    )
    edges = log.filter("entry_type = 'source'").selectExpr(
        "message AS source", "object_code AS target"
    )
    downstream = spread_join(
        shortest_paths(edges, origins=failures), failures, ["source"], "inner"
    )
    return (
        downstream.groupBy("session_no", F.col("target").alias("object_code"))
        .agg(
            F.count("*").alias("failed_sources"),
            F.expr("min(struct(distance, source AS nearest_failed)) AS nearest"),
        )
        .select("session_no", "object_code", "failed_sources", "nearest.*")
    )


def pair_attempt_statuses(statuses: DataFrame) -> DataFrame:
    """Pair each ``Running`` entry with the next status entry of the same load.

    ``statuses`` must be deduplicated. The ``outcome`` is the next entry's status if it ends the
    attempt, ``Restarted`` if it starts another attempt, and ``Open`` if there is no next entry.
    """
    groups = OrderedGroups(statuses, LOAD_KEY, LOG_ORDER)
    with_next = groups.scan(statuses, next=Lead(F.struct("status", "logged_at")))
    return with_next.filter("status = 'Running'").selectExpr(
        "entry_id",
        *LOAD_KEY,
        "logged_at AS started_at",
        "if(next.status = 'Running', 'Restarted', coalesce(next.status, 'Open')) AS outcome",
        "if(next.status != 'Running', next.logged_at, NULL) AS ended_at",
        "(ended_at - logged_at) DIV INTERVAL '0.001' SECOND AS duration_ms",
    )
