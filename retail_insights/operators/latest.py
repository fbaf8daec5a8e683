"""Pick the latest record per key.

Both services are polled repeatedly, so a user id or a weather location can
have several records. Reports use the record with the latest fetch time.

``max_by`` over a struct of the remaining columns is a single grouped
aggregate: one shuffle on the key, with partial aggregation before it, so a
key fetched many times sends one row per map task instead of all its copies.
Exact copies (equal key and fetch time) are interchangeable, so the choice
among them does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: str, key_names: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` value.

    ``keys`` may be column names or expressions; ``key_names`` names expression
    keys in the output. Output columns are the keys followed by every other
    column of ``df`` in its order.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if key_names is None:
        key_names = [k if isinstance(k, str) else f"key{i}" for i, k in enumerate(keys)]
    key_cols = [c.alias(n) for c, n in zip(key_cols, key_names)]
    rest = [c for c in df.columns if c not in key_names]
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order_by)).alias("_latest")
    return df.groupBy(*key_cols).agg(picked).select(*key_names, *[F.col(f"_latest.{c}").alias(c) for c in rest])
