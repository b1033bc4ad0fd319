"""Table readers (batch and streaming) and writers of job outputs."""

from rectiflow.sources.tables import read_table, stream_table, table_path
from rectiflow.sources.outputs import write_table, read_written

__all__ = ["read_table", "stream_table", "table_path", "write_table", "read_written"]
