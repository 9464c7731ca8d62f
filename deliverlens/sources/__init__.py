"""Table schemas, readers and writers."""

from deliverlens.sources.schemas import SCHEMAS
from deliverlens.sources.tables import Tables, load_tables, read_table
from deliverlens.sources.sinks import write_table, replace_partitions, scratch_dir

__all__ = [
    "SCHEMAS",
    "Tables",
    "load_tables",
    "read_table",
    "write_table",
    "replace_partitions",
    "scratch_dir",
]
