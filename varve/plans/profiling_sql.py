"""Reference SQL for the expected output of the ``profiling`` jobs, excluding estimates."""

from varve.plans.shared_sql import FIRST_POSTINGS, SNAPSHOT_FILTER

REFRESH_STATISTICS = """
SELECT column_name, count(is_row) AS row_count, row_count - count(content) AS null_count,
    max(length(content)) FILTER (column_type = 'VARCHAR') AS max_length
FROM (DESCRIBE posting_extracts) LEFT JOIN (
    SELECT *, true AS is_row FROM (SELECT COLUMNS(*)::VARCHAR FROM posting_extracts)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
) USING (column_name) GROUP BY column_name
"""

APPROX_KEY_CHURN = f"""
SELECT batch_at, lag(batch_at) OVER (ORDER BY batch_at) AS previous_at
FROM load_batches WHERE {SNAPSHOT_FILTER} QUALIFY previous_at IS NOT NULL
"""

APPROX_ARRIVAL_LAG = f"""
SELECT system_code, count(*) AS postings,
    max(date_diff('second', date_trunc('second', posted_at), batch_at)) AS max_lag
FROM {FIRST_POSTINGS} WHERE system_code IS NOT NULL AND posted_at IS NOT NULL GROUP BY system_code
"""
