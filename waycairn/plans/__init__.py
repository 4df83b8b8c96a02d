"""Batch jobs that connect operators to warehouse tables. Every job is safe to rerun after a failure."""
