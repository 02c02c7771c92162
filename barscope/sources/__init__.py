"""Readers for the raw tables and for CSV downloads."""
