"""Spark SQL expression builders.

The builders take and return SQL strings, which `named` converts to columns. Each expression
reaches the JVM in one call instead of one call per operator, reducing planning time in jobs that
rebuild their plans for every micro-batch. Only column names, numbers, timestamps and this
package's constants are interpolated into SQL; strings from users or data go through
`pyspark.sql.functions.lit`.
"""

from skytally.functions.columns import named, settled, stacked

__all__ = ["named", "settled", "stacked"]
