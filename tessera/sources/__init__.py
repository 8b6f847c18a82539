"""Readers: Parquet tables of the store and parsers for submitted documents."""
