"""Readers and the day-partitioned landing of the raw layer."""
