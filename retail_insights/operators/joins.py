"""Joining users to their sales lines.

Sales lines are by far the largest input and are skewed: one customer can hold
a tenth of all lines or more. A plain ``users LEFT JOIN sales`` would put that
customer's lines in one task. Instead the join is written as two parts that
each scale:

* ``users INNER JOIN sales`` - customers with more lines than an even share of
  a task are counted first; their lines are dealt over several tasks by a hash
  of the line, and their user record is copied to each of these;
* ``users LEFT ANTI JOIN (distinct sales keys)`` - the users without any line.
  The distinct keys are pre-aggregated on the map side, so the hot customer
  sends one row per task.

The union of both is exactly the left outer join.

``spread_join`` does the same for any lookup table: users share locations, and
the users without coordinates all share one empty key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import customer_key

KEY = "_customer_key"
PIECE = "_piece"


def with_customer_key(sales: DataFrame, name: str = KEY) -> DataFrame:
    return sales.withColumn(name, customer_key(F.col("customer_id")))


def hot_keys(keyed: DataFrame) -> dict[int, int]:
    """Keys with more rows than an even share of a task, with the pieces to cut them into.

    They are fewer than the shuffle partitions. Pieces are a quarter of a share, so that tasks
    that get several of them stay even. Runs jobs that read the key column alone.
    """
    partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = keyed.count()
    counts = keyed.where(F.col(KEY).isNotNull()).groupBy(KEY).count()
    hot = counts.where(F.col("count") * partitions > total).collect()
    return {r[KEY]: 4 * -(-r["count"] * partitions // total) for r in hot}


def _pieces(hot: dict[int, int], key: Column) -> Column:
    """How many pieces the rows of ``key`` are cut into."""
    if not hot:
        return F.lit(1)
    known = F.create_map(*[F.lit(x).cast(t) for k, n in hot.items() for x, t in ((k, "bigint"), (n, "int"))])
    return F.coalesce(F.try_element_at(known, key.cast("bigint")), F.lit(1))


def spread_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], deal_by: Sequence[str], how: str = "left") -> DataFrame:
    """``rows`` joined to ``lookup``, which has one row per value of ``keys``, in even tasks.

    Rows of a hot key are dealt over several tasks by a hash of ``deal_by``, and its lookup row is
    copied to each. Rows with a NULL key match nothing and are dealt freely.
    """
    has_key = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    place = F.xxhash64(*keys)
    hot = hot_keys(rows.where(has_key).select(place.alias(KEY)))
    deal = F.xxhash64(*deal_by)
    dealt = rows.withColumn(PIECE, F.when(has_key, F.pmod(deal, _pieces(hot, place))).otherwise(deal))
    last = (_pieces(hot, place) - 1).cast("bigint")
    copies = lookup.withColumn(PIECE, F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    return dealt.join(copies, [*keys, PIECE], how).drop(PIECE)


def users_join_sales(users: DataFrame, keyed: DataFrame, sale_columns: Sequence[str]) -> DataFrame:
    """Inner join of users (one row per id) and lines with a customer key, hot customers spread."""
    lines = keyed.where(F.col(KEY).isNotNull())
    hot = hot_keys(keyed)
    if not hot:
        return users.join(lines, F.col("id") == F.col(KEY))
    last = _pieces(hot, F.col("id")) - 1
    copies = users.withColumn(PIECE, F.explode(F.sequence(F.lit(0), last))).withColumnRenamed("id", KEY)
    dealt = lines.withColumn(PIECE, F.pmod(F.xxhash64(*sale_columns), _pieces(hot, F.col(KEY))).cast("int"))
    return copies.join(dealt, [KEY, PIECE]).withColumn("id", F.col(KEY))


def users_left_join_sales(
    users: DataFrame, sales: DataFrame, user_columns: Sequence[str], sale_columns: Sequence[str]
) -> DataFrame:
    """Every (user, line) pair whose customer key equals the user id, plus one
    row per user without lines with NULL line columns.

    Lines whose key matches no user are dropped. ``users`` must hold one row
    per id. Output columns: ``user_columns`` then ``sale_columns``.
    """
    user_side = users.select(*user_columns) if "id" in user_columns else users.select("id", *user_columns)
    # A user id is never NULL. Saying so on the shared side keeps both branches'
    # plans identical, so Spark computes the user side once and reuses it.
    user_side = user_side.where(F.col("id").isNotNull())
    keyed = with_customer_key(sales).select(KEY, *sale_columns)
    matched = users_join_sales(user_side, keyed, sale_columns).select(*user_columns, *sale_columns)
    sale_types = dict(sales.select(*sale_columns).dtypes)
    keys = keyed.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    lonely = user_side.join(keys, F.col("id") == F.col(KEY), "left_anti").select(
        *user_columns, *[F.lit(None).cast(sale_types[c]).alias(c) for c in sale_columns]
    )
    return matched.unionByName(lonely)

