"""Batch jobs that maintain a warehouse. All of them are safe to rerun after an interruption."""
