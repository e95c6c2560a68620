"""Expression builders and small per-document helpers.

Most builders take and return Spark SQL strings for use with ``selectExpr``, ``where`` and ``expr``. A nested
expression then needs a single JVM call instead of several per expression node.
"""
