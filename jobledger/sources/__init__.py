"""Data sources: Parquet files and paginated responses from the search service."""
