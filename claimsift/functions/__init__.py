"""Spark SQL expression builders.

Every builder takes and returns SQL strings, so results are composable and work in ``selectExpr``,
``where`` and ``spark.sql``. This also sends a large expression to the JVM in one call instead of
one call per operator. ``frames`` applies these expressions to DataFrames.
"""
