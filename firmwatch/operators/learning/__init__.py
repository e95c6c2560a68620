"""Spark ML models used as low-cost substitutes for, and cross-checks on, the hand-written rules."""
