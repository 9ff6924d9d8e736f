"""Readers and writers: landed tables, CSV sheets, JSON markers, BI fetches."""
