"""Readers and writers for Parquet tables, CSV exchange files, downloaded quotes and upserted tables."""
