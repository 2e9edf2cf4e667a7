"""Readers and writers for CSV reports, catalog tables and exports."""
