"""Reading and landing raw tables: Parquet tables, JSON-lines batches, API response pages."""
