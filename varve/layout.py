"""Metadata columns and sentinel values shared by all warehouse tables.

Validity is a closed interval of whole seconds: a version ends one second before the next one
starts. All timestamps are ``timestamp_ntz`` values in UTC.
"""

from datetime import datetime

START_OF_TIME = datetime(1990, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)
UNKNOWN_KEY = -1
SEPARATOR = "~"

AUDIT_SCHEMA = (
    "dw_session_no string, dw_package_name string, dw_update_date timestamp_ntz"
)
VALIDITY_SCHEMA = (
    "dw_version int, dw_start_date timestamp_ntz, dw_end_date timestamp_ntz, "
    "dw_is_current boolean, dw_is_deleted boolean"
)
VALIDITY_COLUMN_NAMES = (
    "dw_version",
    "dw_start_date",
    "dw_end_date",
    "dw_is_current",
    "dw_is_deleted",
)
# Validity column names for daily-grain tables, which store flags as `Y` or `N`.
DAILY_COLUMN_MAPPING = {
    "dw_version": "scd_version",
    "dw_start_date": "scd_start_date",
    "dw_end_date": "scd_end_date",
    "dw_is_current": "scd_current_flag",
    "dw_is_deleted": "scd_deleted_flag",
}
