"""End-to-end ETL jobs."""
