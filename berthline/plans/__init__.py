"""Compositions of operators: the derived-table model and runnable jobs."""
