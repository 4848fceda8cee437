"""Sources and sinks: shop tables, cohort tables and the raw CSV feed."""

from cartscope.sources.tables import (
    COHORT_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    conform,
    read_cohorts,
    read_events,
    read_table,
    register_views,
    table_path,
    write_cohorts,
    write_table,
)

__all__ = [
    "COHORT_SCHEMA",
    "EVENT_COLUMNS",
    "EVENT_SCHEMA",
    "conform",
    "read_cohorts",
    "read_events",
    "read_table",
    "register_views",
    "table_path",
    "write_cohorts",
    "write_table",
]
