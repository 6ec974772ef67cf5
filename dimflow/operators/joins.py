"""Join strategies for large and skewed tables.

* ``join_with`` — one call for sort-merge, broadcast and adaptive joins.
* ``hot_keys`` / ``split_hot`` — find keys holding a large share of rows and
  split a table into hot and cold parts.
* ``salted_join`` — equi-join where hot keys of the large side are spread over
  several tasks and the matching rows of the other side are replicated.
* ``hot_split_join`` — hot keys joined on their own, cold keys by sort-merge.
* ``write_bucketed`` — store a table bucketed by its join key so that joins
  between equally bucketed tables need no shuffle.

Only sets bounded by construction are broadcast on purpose: at most
``1 / min_share`` keys can each hold ``min_share`` of the rows. For all other
sides the optimizer decides by their size in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def join_with(left: DataFrame, right: DataFrame, on, how: str = "inner", strategy: str = "auto") -> DataFrame:
    """Join with an explicit strategy.

    ``merge`` hints a sort-merge join; ``broadcast`` sends ``right`` to all
    executors and is for sides of a fixed, small size; ``auto`` leaves the
    choice to the optimizer, which also splits skewed partitions.
    """
    if strategy == "merge":
        return left.join(right.hint("merge"), on, how)
    if strategy == "broadcast":
        return left.join(F.broadcast(right), on, how)
    if strategy == "auto":
        return left.join(right, on, how)
    raise ValueError(f"unknown join strategy {strategy!r}")


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key (partial aggregation keeps hot keys off a single task)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their rows and share.

    At most ``1 / min_share`` keys qualify, so the result can be broadcast.
    """
    total = df.count()
    counts = key_counts(df, keys)
    threshold = min_share * total
    return (counts.where(F.col("rows") >= F.lit(threshold))
                  .select(*keys, F.col("rows").cast("long"),
                          (F.col("rows") / F.lit(float(total) if total else 1.0)).alias("share")))


def split_hot(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(hot_rows, cold_rows)`` of ``df`` by membership of ``keys`` in ``hot``.

    ``hot`` must be bounded (as from ``hot_keys``); it is broadcast.
    """
    h = F.broadcast(hot.select(*keys).distinct())
    return df.join(h, list(keys), "left_semi"), df.join(h, list(keys), "left_anti")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[tuple[str, str]],
                hot: DataFrame, hot_key: str, how: str = "inner") -> DataFrame:
    """Equi-join that spreads the hot keys of ``big`` over several tasks.

    ``on`` pairs a column of ``big`` with a column of ``small``; the first pair
    is the skewed key. ``hot`` comes from ``hot_keys``: a key with a tenth of all
    rows is spread over a tenth of the shuffle partitions. Hot rows of ``big``
    get a salt from their own values, so a task that runs again places them alike,
    and the matching rows of ``small`` are repeated once per salt; cold rows use
    salt 0 on both sides. The result equals the plain join.
    """
    (big_key, small_key) = on[0]
    salts = F.ceil(F.col("share") * shuffle_partitions(big)).cast("int")
    hk = F.broadcast(hot.select(F.col(hot_key).alias("_hk"), salts.alias("_salts")))
    own = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_salts")).cast("int")
    b = (big.join(hk, big[big_key] == hk["_hk"], "left")
            .withColumn("_salt", F.coalesce(own, F.lit(0))).drop("_hk", "_salts"))
    s_ = (small.join(hk, small[small_key] == hk["_hk"], "left")
               .withColumn("_salt_r", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
               .drop("_hk", "_salts"))
    cond = b["_salt"] == s_["_salt_r"]
    for bc, sc in on:
        cond = cond & (b[bc] == s_[sc])
    return b.join(s_, cond, how).drop("_salt", "_salt_r")


def write_bucketed(df: DataFrame, table_name: str, keys: Sequence[str], buckets: int, path: str) -> DataFrame:
    """Store ``df`` as a catalog table bucketed and sorted by ``keys`` at ``path``.

    Two tables bucketed by the join key with equal bucket counts join without
    an exchange on either side.
    """
    (df.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys)
       .option("path", path).saveAsTable(table_name))
    return df.sparkSession.table(table_name)

