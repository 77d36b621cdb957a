"""Readers for raw files, lake tables and database tables."""
