"""Grouping that takes a bounded amount of memory per task, however large the input is.

A task that reads a compressed file can get ten million lines. Where nearly every line is a group of
its own, combining them before the shuffle saves nothing and holds them all. Such groupings shuffle first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_EACH = 500_000


def in_parts(rows: DataFrame, keys: Sequence[str], rows_each: int = ROWS_EACH) -> DataFrame:
    """``rows`` dealt by ``keys`` over as many tasks as give each about ``rows_each`` rows.

    Rows with equal keys meet in one task, so grouping by these keys needs no further shuffle. Few
    values may hold many rows only if they are combined by the grouping. Rows that fit one task stay where they are.
    """
    parts = -(-rows.count() // rows_each)
    return rows.repartition(parts, *keys) if parts > 1 else rows
