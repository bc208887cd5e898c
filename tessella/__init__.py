"""tessella: spatial analytics on plain Spark DataFrames.

Geometry lives in ordinary columns; joins, statistics, layouts and maps are
Spark jobs built from DataFrame and SQL expressions. Jobs are in
``tessella.plans`` and ``tessella.streaming``.
"""
