"""Publishing: whole tables, daily partitions, CSV folders and merges by user key."""

from userprism.sinks.tables import (
    merge_by_key,
    overwrite_csv,
    overwrite_partition,
    overwrite_table,
    read_partitioned,
)

__all__ = ["merge_by_key", "overwrite_csv", "overwrite_partition", "overwrite_table", "read_partitioned"]
