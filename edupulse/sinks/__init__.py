"""Table writes: partition overwrite, versioned replacement and merge-on-read upserts."""

from edupulse.sinks.tables import (ChangeLogTable, VersionedTable, compact, read_partitioned,
                                   write_partitions)

__all__ = ["ChangeLogTable", "VersionedTable", "compact", "read_partitioned", "write_partitions"]
