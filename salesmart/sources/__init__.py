"""Readers and writers: raw exports, master data, warehouse tables, CSV and JDBC."""
