"""Scalar functions composed from Spark's built-in expressions.

Each takes Spark SQL expression strings, usually column names, and returns one. The same definition therefore works
in ``selectExpr``, ``where``, ``functions.expr`` and the SQL functions registered by :mod:`.catalog`.
"""
