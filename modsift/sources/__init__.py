"""Readers and writers for warehouse tables, CSV files, the export ledger and output folders."""
