"""DuckDB reference queries for the full-table copies."""

from hireloom.plans.common_sql import STORED_ROWS

ALL_HIRES = "SELECT * FROM hired_employees"

ALL_STORED_ROWS = f"SELECT * FROM {STORED_ROWS}"
