"""Table readers, text folders, sinks and shared working folders."""
from hoptally.sources.tables import SCHEMAS, read_table, table_path
from hoptally.sources.workspace import fresh_dir, materialize, shared_dir

__all__ = [
    "SCHEMAS",
    "fresh_dir",
    "materialize",
    "read_table",
    "shared_dir",
    "table_path",
]
