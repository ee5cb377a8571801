"""Native Spark column expressions, all evaluated in the JVM.

Helpers whose names end in ``_sql`` return SQL strings: they are applied to hundreds of columns at a time, and Spark
parses one string much faster than Python builds the same expression through the Column API.
"""
