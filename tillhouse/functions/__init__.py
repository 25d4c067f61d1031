"""Scalar functions, written as Spark SQL expressions.

Each takes its arguments as SQL strings, usually column names, and returns a SQL string. The same
expression therefore works in `selectExpr`, `where` and `spark.sql`, and always runs inside the JVM.
"""
