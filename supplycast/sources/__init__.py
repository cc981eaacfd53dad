"""Readers for the report, facility, forecast and budget tables, and stage storage."""

from supplycast.sources.tables import SCHEMAS, Tables, read_budget, read_reports, read_table
from supplycast.sources.stages import materialize, stage_path, write_table

__all__ = ["SCHEMAS", "Tables", "read_budget", "read_reports", "read_table",
           "materialize", "stage_path", "write_table"]
