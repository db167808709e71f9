"""Scalar expressions, returned as Spark SQL strings for ``selectExpr``, ``where`` and ``expr``."""
