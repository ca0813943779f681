"""Sources and sinks: input tables, landed batches, URL lists and warehouse tables."""

from .batches import batch_path, read_batch, read_url_list, write_batch, write_url_list
from .tables import both_histories, crawled_pages, daily_batches, history, read_table, table_path
from .warehouse import JdbcWarehouse, ParquetWarehouse, TableWarehouse, Warehouse, stage

__all__ = [
    "JdbcWarehouse",
    "ParquetWarehouse",
    "TableWarehouse",
    "Warehouse",
    "batch_path",
    "both_histories",
    "crawled_pages",
    "daily_batches",
    "history",
    "read_batch",
    "read_table",
    "read_url_list",
    "stage",
    "table_path",
    "write_batch",
    "write_url_list",
]
