"""Scalar helpers that take and return Spark SQL expression strings.

The feature tables are wide. Spark parses a projection given as SQL in one step, whereas building it
from ``Column`` objects takes thousands of calls into the JVM. Wrap a result in ``F.expr`` to get a ``Column``.
"""
