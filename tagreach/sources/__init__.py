"""Table schemas and batch/stream readers."""

from tagreach.sources.streams import decoded_records, file_stream, table_stream, topic_stream
from tagreach.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "decoded_records", "file_stream", "read_table",
           "table_path", "table_stream", "topic_stream"]
