"""Row-level formulas as Spark SQL expression strings.

Each function takes SQL expressions, usually column names, and returns a SQL expression. The result can be used in
`selectExpr`, `where`, `functions.expr` and `spark.sql`, in batch and streaming queries, and supports code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as `agg` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]
