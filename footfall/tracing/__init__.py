"""Debugging queries that run individual pipeline steps over a data directory to trace unexpected values.

These queries add no logic. They return an intermediate result of the production code, or an expression with its input.
"""
