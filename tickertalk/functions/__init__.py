"""Column expressions that run in the JVM, return null for malformed input and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters reuse its result.

    When Catalyst pushes a filter through a projection, it inlines the projected expression once
    per reference. A generator blocks this predicate pushdown.
    """
    return F.explode(F.array(expression))
