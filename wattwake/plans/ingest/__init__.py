"""Ingestion of uploaded CSV files into typed rows: validation, parsing, quarantine and battery current profiling."""
