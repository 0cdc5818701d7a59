"""Readers and writers: the snapshot store, fetch log, request list and the
forecast table."""

from stratus.sources.tables import (read_table, read_store, read_responses,
                                    read_cities, read_history,
                                    read_store_files)
from stratus.sources.sinks import (append_table, table_exists, count_rows,
                                   replace_table, overwrite_partitions,
                                   land_documents, upsert_store_rows)

__all__ = [
    "read_table", "read_store", "read_responses", "read_cities",
    "read_history", "read_store_files", "append_table", "table_exists",
    "count_rows", "replace_table", "overwrite_partitions", "land_documents",
    "upsert_store_rows",
]
