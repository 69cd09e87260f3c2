"""Batch jobs that write to a warehouse. Each job is safe to rerun after an interruption at any point."""
