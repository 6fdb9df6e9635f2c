"""Column expressions: dates, stored name lists, text cleaning and tokens.

All of them are built from Spark SQL functions, so they run inside the JVM
and take part in whole-stage code generation.
"""
