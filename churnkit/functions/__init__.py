"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from churnkit.functions.columns import (
    utc_hour,
    utc_day_number,
    utc_date,
    utc_week_number,
    week_start,
    first_ms_from,
    is_clean_user,
    on_page,
    page_is,
    flag,
    id_bucket,
)

__all__ = [
    "utc_hour",
    "utc_day_number",
    "utc_date",
    "utc_week_number",
    "week_start",
    "first_ms_from",
    "is_clean_user",
    "on_page",
    "page_is",
    "flag",
    "id_bucket",
]
