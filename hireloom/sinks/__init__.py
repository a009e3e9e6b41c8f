"""Writers for Parquet tables, JSON records, CSV data files and relational databases."""
