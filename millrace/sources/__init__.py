"""Readers and writers for tables, files, topics and databases."""

from millrace.sources.sinks import (
    append_rows,
    create_table,
    preview,
    preview_stream,
    replace_table,
    write_csv,
    write_json,
    write_partition,
)
from millrace.sources.tables import (
    file_inventory,
    from_rows,
    read_avro,
    read_csv,
    read_database,
    read_documents,
    read_lines,
    read_parquet,
    read_table,
)
from millrace.sources.topics import (
    TOPIC_SCHEMA,
    decode_json,
    encode_json,
    read_topic,
    with_corrupt_field,
    write_topic,
)

__all__ = [
    "TOPIC_SCHEMA",
    "append_rows",
    "decode_json",
    "encode_json",
    "file_inventory",
    "from_rows",
    "create_table",
    "preview",
    "preview_stream",
    "read_avro",
    "read_csv",
    "read_database",
    "read_documents",
    "read_lines",
    "read_parquet",
    "read_table",
    "read_topic",
    "replace_table",
    "with_corrupt_field",
    "write_csv",
    "write_json",
    "write_partition",
    "write_topic",
]
