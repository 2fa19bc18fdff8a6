"""Workarounds for inefficient Catalyst query plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in an optimization barrier so downstream operators reuse its value instead of recomputing it.

    Predicate pushdown inlines projected expressions into the filter. For a validation predicate over twenty
    derived columns, this parses each value many times, and a downstream join then spends minutes on constraint
    propagation. Filters on a generator's output cannot be pushed below it, and this one emits one row per input row.
    It also starts a new method in the generated code, which keeps wide stages small enough for the JVM to compile.
    """
    return F.explode(F.array(expr))
