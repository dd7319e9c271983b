"""Scalar functions that take and return Spark SQL expression strings.

Most jobs apply the same function to forty columns. With ``Column`` objects, that takes thousands
of Py4J calls and adds seconds per query; SQL strings produce the same plan with one call per
column. All expressions are evaluated in the JVM and work with or without ANSI mode.
"""
