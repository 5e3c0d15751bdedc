"""Sources and sinks: declared-schema table reads, SQL, JDBC, report writes."""

from leavescreen.sources.jdbc import Partitioning, read_jdbc
from leavescreen.sources.sql import run_sql
from leavescreen.sources.tables import SchemaMismatch, check_schema, load_tables, read_table

__all__ = [
    "Partitioning",
    "SchemaMismatch",
    "check_schema",
    "load_tables",
    "read_jdbc",
    "read_table",
    "run_sql",
]
