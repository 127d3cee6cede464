"""Reading the event export and its config tables; storing marts and tables."""

from clickmart.sources.events import (
    load_mart_config,
    read_auto_event_names,
    read_daily_shard,
    read_events,
    read_kpi_rules,
    read_live_events,
    table_path,
)
from clickmart.sources.sinks import (
    read_dated_mart,
    storage_location,
    write_dated_mart,
    write_partitioned,
)

__all__ = [
    "load_mart_config",
    "read_auto_event_names",
    "read_daily_shard",
    "read_dated_mart",
    "read_events",
    "read_kpi_rules",
    "read_live_events",
    "storage_location",
    "table_path",
    "write_dated_mart",
    "write_partitioned",
]
