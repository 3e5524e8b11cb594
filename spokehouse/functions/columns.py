"""Helpers for naming and combining columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Requires at least one condition."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(isnotnull(column) for column in columns)
