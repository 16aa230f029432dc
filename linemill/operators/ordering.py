"""Sort orders specified by column name, used by operators to sort and compare rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType


class Descending(NamedTuple):
    """A descending sort key, nulls last. A plain column name sorts ascending, nulls first."""

    name: str


SortKey = str | Descending
Order = Sequence[SortKey]


def key_name(key: SortKey) -> str:
    """Return the column name of a sort key."""
    return key.name if isinstance(key, Descending) else key


def sort_columns(order: Order) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``."""
    return [
        F.desc(key.name) if isinstance(key, Descending) else F.asc(key) for key in order
    ]


def sort_struct(order: Order, schema: StructType) -> Column:
    """Build a struct whose ascending order matches ``order``. Descending keys must be numeric."""
    fields = []
    for key in order:
        column = F.col(key_name(key))
        data_type = schema[key_name(key)].dataType
        if not isinstance(key, Descending):
            fields.append(column)
        elif isinstance(data_type, IntegralType):
            # Use bitwise NOT because negating the minimum integer would overflow.
            fields += [F.isnull(column), F.bitwise_not(column)]
        elif isinstance(data_type, NumericType):
            fields += [F.isnull(column), F.negate(column)]
        else:
            raise TypeError(
                f"{key.name} is not a number, so it can only be ordered ascending here"
            )
    return F.struct(*(field.alias(f"part_{i}") for i, field in enumerate(fields)))
