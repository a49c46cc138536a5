"""File ingestion and incremental updates."""
