"""Scalar helpers made of built-in functions. Like those, they take a column or its name."""

from pyspark.sql import Column
from pyspark.sql.functions import col

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return col(column) if isinstance(column, str) else column
