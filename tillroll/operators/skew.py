"""Hot key detection and salting to mitigate data skew."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import materialize
from tillroll.session import can_broadcast, get_shuffle_partitions

# Count keys by hash bucket to keep per-task aggregation state small regardless of key cardinality.
_BUCKETS = 1 << 16
_MAX_SHARES = _BUCKETS // 8
_SHARES_PER_PARTITION = 4


def find_heavy_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the keys that account for at least `min_share` of all rows, with `key_rows` and `all_rows`.

    A heavy key always falls in a heavy hash bucket, so exact counts are only needed for keys in those buckets.
    """
    buckets, total_rows = _find_heavy_buckets(df, [key], math.ceil(1 / min_share))
    counts = (
        df.where(_hash_bucket([key]).isin(list(buckets)))
        .groupBy(key)
        .agg(F.count("*").alias("key_rows"))
    )
    heavy_keys = counts.where(F.col("key_rows") * (1 / min_share) >= total_rows)
    return heavy_keys.withColumn("all_rows", F.lit(total_rows).cast("bigint"))


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into (regular rows, hot key rows). The second is None if no key reaches the skew threshold.

    Hot keys are detected in one pass over the key columns. The few regular keys that share a hash bucket with a hot
    key are also treated as hot.
    """
    hot_buckets, _ = _find_heavy_buckets(df, keys, _task_shares(df))
    if not hot_buckets:
        return df, None
    is_hot = _hash_bucket(keys).isin(list(hot_buckets))
    return df.where(~is_hot), df.where(is_hot)


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count `left_rows` and `right_rows` per key in one pass over both sides, and materialize the result."""
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    count_exprs = (
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    )
    return materialize(tagged_keys.groupBy(key).agg(*count_exprs))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    many_to_many: bool = False,
    salt_by: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, left_semi or left_anti equi-join, salting the left side's hot keys.

    Adaptive query execution cannot split a skewed join when one side comes directly from an aggregation, as in most
    of our joins. Unless Spark will broadcast the right side, one pass over the key columns detects the hot keys. Their
    left rows are salted and their right rows replicated once per salt. With `many_to_many`, an inner join handles
    skew on both sides.

    Prune unused columns first: the salt hashes every column, unless `salt_by` lists a subset of the left columns.
    If the `count_rows_per_key` result is already available, pass it as `sizes` to avoid the extra scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        many_to_many and how != "inner"
    ):
        raise ValueError(f"A {how} join would show the repeated rows of a spread key.")
    keys = [on] if isinstance(on, str) else list(on)
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in keys):
        raise TypeError(
            f"The keys {keys} must have the same types on both sides, or they would hash differently."
        )
    if can_broadcast(right):
        return left.join(right, keys, how)

    def get_salt_factor(df: DataFrame, count_col: str) -> Column | None:
        return (
            _compute_salt_factor(df, keys)
            if sizes is None
            else _compute_salt_factor(sizes, keys, count_col)
        )

    left_salt_factor = get_salt_factor(left, "left_rows")
    right_salt_factor = get_salt_factor(right, "right_rows") if many_to_many else None
    salt_cols = []
    if left_salt_factor is not None:
        salt_cols.append("_left_salt")
        left, right = _add_salt_columns(
            left, right, left_salt_factor, salt_cols[-1], salt_by or left.columns
        )
    if right_salt_factor is not None:
        salt_cols.append("_right_salt")
        right, left = _add_salt_columns(
            right, left, right_salt_factor, salt_cols[-1], right.columns
        )
    return left.join(right, keys + salt_cols, how).drop(*salt_cols)


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))


def _task_shares(df: DataFrame) -> int:
    return min(
        _SHARES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_SHARES
    )


def _find_heavy_buckets(
    df: DataFrame, keys: Sequence[str], num_shares: int, weight_col: str | None = None
) -> tuple[dict[int, int], int]:
    """Return the size of each hash bucket holding at least `1 / num_shares` of the rows, and the total row count.

    At most `num_shares` buckets can qualify, which bounds the data collected to the driver.
    """
    weighted = df.select(
        _hash_bucket(keys).alias("bucket"),
        (F.col(weight_col) if weight_col else F.lit(1)).alias("weight"),
    )
    counts = (
        weighted.where(F.col("weight") > 0)
        .rollup("bucket")
        .agg(F.sum("weight").alias("count"))
    )
    top_buckets = dict(counts.orderBy(F.desc("count")).take(num_shares + 1))
    total_rows = top_buckets.pop(None, 0)
    return {
        bucket: size
        for bucket, size in top_buckets.items()
        if size * num_shares >= total_rows
    }, total_rows


def _compute_salt_factor(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> Column | None:
    """Return the number of salt values for each key, or None if no key reaches the skew threshold."""
    num_shares = _task_shares(df)
    hot_buckets, total_rows = _find_heavy_buckets(df, keys, num_shares, weight_col)
    # Round up to powers of two so each row is tested against only a few sets of buckets.
    buckets_by_factor = defaultdict(list)
    for bucket, size in hot_buckets.items():
        buckets_by_factor[
            2 ** math.ceil(math.log2(num_shares * size / total_rows))
        ].append(bucket)
    cases = [
        F.when(_hash_bucket(keys).isin(buckets), factor)
        for factor, buckets in buckets_by_factor.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def _add_salt_columns(
    skewed: DataFrame,
    replicated: DataFrame,
    factor: Column,
    salt_col: str,
    salt_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col` to both sides, assigning one salt to each `skewed` row and exploding `replicated` over all salts."""
    # The partition id spreads identical rows across salts. Unlike a random number, it is stable across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *salt_by)
    all_salts = F.explode(F.sequence(F.lit(0), factor - 1))
    return skewed.withColumn(
        salt_col, F.pmod(row_hash, factor).cast("int")
    ), replicated.withColumn(salt_col, all_salts)
