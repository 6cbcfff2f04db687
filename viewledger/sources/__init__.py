"""Readers and writers for landing files, staged CSV, the day-partitioned dataset and warehouses."""
