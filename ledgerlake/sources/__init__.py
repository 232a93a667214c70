"""Readers and writers: stored tables, landed ERP pages, CSV files and export files."""
