"""Readers and writers for declared input tables, the output store, databases and workbook exports."""
