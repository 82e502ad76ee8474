"""Scalar column expressions.  All are native Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF."""
