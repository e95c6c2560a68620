"""Batch job definitions: input tables, output tables and execution order."""
