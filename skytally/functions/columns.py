"""Helpers for building columns from SQL expression strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def stacked(expressions: Mapping[str, str], label_col: str, value_col: str) -> Column:
    """Unpivot expressions into rows, with each key in `label_col` and its result in `value_col`."""
    stack_args = ", ".join(
        f"'{key}', {expression}" for key, expression in expressions.items()
    )
    return F.expr(
        f"stack({len(expressions)}, {stack_args}) AS (`{label_col}`, `{value_col}`)"
    )


def settled(**expressions: str) -> Column:
    """Build columns like `named`, but keep filters from re-evaluating expensive expressions.

    During predicate pushdown, Catalyst inlines a projected expression and its dependencies into
    every filter that references it. A single-row generator acts as an optimization barrier.
    The expressions must not access struct fields, or Spark 4.1 prunes the wrong columns.
    """
    struct_args = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return F.expr(f"inline(array(named_struct({struct_args})))")
