"""Repeatable shuffles, exact-size splits and folds.

The shuffle order of a row is a seeded hash of its id: the first 12 hex
digits of ``md5('<seed>:<id>')``, ties broken by the id. It depends only on
(seed, id), never on partitioning or arrival order, and DuckDB computes the
same value.

Exact sizes need the rows at a few global ranks of that order. An
unpartitioned window would rank every row in one task; instead rows fall
into hash-range buckets (the hash is uniform, so buckets are balanced
whatever the data), bucket sizes are counted in parallel, and only the
bucket holding a wanted rank is read to find the key at that rank (split
again by the next hash bits while it holds more than a fixed number of
rows). Split membership is then a comparison with that key: no window and
no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HASH_HEX_DIGITS = 12
# Counts of 2^RANK_BUCKET_BITS buckets reach the driver for every seed.
RANK_BUCKET_BITS = 12
# Most rows of one bucket read on the driver; larger buckets are split again.
BUCKET_READ_LIMIT = 100_000


def shuffle_key(seed, id_col: str) -> Column:
    """48-bit seeded hash of the id, uniform over [0, 2^48); ``seed`` is an int or a column."""
    prefix = F.lit(f"{seed}:") if isinstance(seed, int) else F.concat(seed.cast("string"), F.lit(":"))
    text = F.concat(prefix, F.col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, HASH_HEX_DIGITS), 16, 10).cast("long")


def _keyed(df: DataFrame, id_col: str, seed: int) -> DataFrame:
    shift = HASH_HEX_DIGITS * 4 - RANK_BUCKET_BITS
    return df.withColumn("_h", shuffle_key(seed, id_col)).withColumn(
        "_b", F.shiftright("_h", shift)
    )


def _keys_in_bucket(rows: DataFrame, id_col: str, shift: int, bucket: int, count: int, inside: dict) -> dict:
    """Keys at ranks ``inside`` ({rank: rank within bucket}) of one hash bucket.

    ``rows`` holds ``_h`` and the id. A bucket larger than the read limit is
    split by the next hash bits and only the sub-bucket holding a rank is
    read, so the driver never reads more than the limit.
    """
    part = rows.filter(F.shiftright("_h", shift) == bucket)
    if count <= BUCKET_READ_LIMIT or shift == 0:
        ordered = sorted((r._h, r[id_col]) for r in part.select("_h", id_col).collect())
        return {rank: ordered[pos] for rank, pos in inside.items()}
    sub_shift = max(0, shift - RANK_BUCKET_BITS)
    counts = sorted(
        (r.b, r.n)
        for r in part.groupBy(F.shiftright("_h", sub_shift).alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    out, cum = {}, 0
    for b, c in counts:
        here = {rank: pos - cum for rank, pos in inside.items() if cum <= pos < cum + c}
        if here:
            out.update(_keys_in_bucket(part, id_col, sub_shift, b, c, here))
        cum += c
    return out


def rank_keys(df: DataFrame, id_col: str, seed: int, ranks) -> tuple[int, dict]:
    """(n, {rank: (hash, id)}): the shuffle key of the row at each 0-based rank.

    ``ranks`` is a list, or a function of the row count n returning one.
    Bucket sizes are counted in parallel (at most 2^RANK_BUCKET_BITS rows
    reach the driver, and they also give n); only the bucket holding a
    wanted rank is read, and a uniform hash keeps every bucket near
    n / 2^RANK_BUCKET_BITS rows.
    """
    keyed = _keyed(df, id_col, seed)
    counts = sorted(
        (r._b, r.n) for r in keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    n = sum(c for _, c in counts)
    wanted = ranks(n) if callable(ranks) else ranks
    shift = HASH_HEX_DIGITS * 4 - RANK_BUCKET_BITS
    out: dict = {}
    cum = 0
    for b, c in counts:
        inside = {r: r - cum for r in wanted if cum <= r < cum + c}
        if inside:
            out.update(_keys_in_bucket(keyed, id_col, shift, b, c, inside))
        cum += c
    return n, out


def rank_keys_many(df: DataFrame, id_col: str, seeds, ranks) -> dict[int, tuple[int, dict]]:
    """``rank_keys`` for several seeds with one counting job and one bucket read.

    Returns seed -> (n, {rank: (hash, id)}).
    """
    shift = HASH_HEX_DIGITS * 4 - RANK_BUCKET_BITS
    keyed = (
        df.select(id_col)
        .withColumn("_s", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))
        .withColumn("_h", shuffle_key(F.col("_s"), id_col))
        .withColumn("_b", F.shiftright("_h", shift))
    )
    counts: dict[int, list] = {int(s): [] for s in seeds}
    for r in keyed.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r._s].append((r._b, r.n))
    wanted_buckets, plan = [], {}
    for s, cs in counts.items():
        cs.sort()
        n = sum(c for _, c in cs)
        wanted = ranks(n) if callable(ranks) else ranks
        cum, where = 0, {}
        for b, c in cs:
            inside = [r for r in wanted if cum <= r < cum + c]
            if inside:
                where[b] = (cum, inside)
                wanted_buckets.append((s, b))
            cum += c
        plan[s] = (n, where)
    sizes = {(s, b): c for s, cs in counts.items() for b, c in cs}
    small = [(s, b) for s, b in wanted_buckets if sizes[(s, b)] <= BUCKET_READ_LIMIT]
    rows: dict[tuple[int, int], list] = {}
    if small:
        cond = None
        for s, b in small:
            c = (F.col("_s") == s) & (F.col("_b") == b)
            cond = c if cond is None else cond | c
        for r in keyed.filter(cond).select("_s", "_b", "_h", id_col).collect():
            rows.setdefault((r._s, r._b), []).append((r._h, r[id_col]))
    out = {}
    for s, (n, where) in plan.items():
        keys = {}
        for b, (cum, inside) in where.items():
            if (s, b) in rows:
                ordered = sorted(rows[(s, b)])
                for r in inside:
                    keys[r] = ordered[r - cum]
            else:
                seeded = keyed.filter(F.col("_s") == s)
                keys.update(_keys_in_bucket(seeded, id_col, shift, b, sizes[(s, b)], {r: r - cum for r in inside}))
        out[s] = (n, keys)
    return out


def split_from_keys(id_col: str, seed: int, n: int, keys: dict, test_size: float) -> Column:
    """'test' for the first ceil(n * test_size) rows of the seeded order, else 'train'."""
    n_test = _test_count(n, test_size)
    test = F.lit(False) if n_test <= 0 else before_key(id_col, seed, keys.get(n_test))
    return F.when(test, "test").otherwise("train")


def before_key(id_col: str, seed: int, key) -> Column:
    """True for rows that come before ``key`` in the seeded shuffle order."""
    if key is None:
        return F.lit(True)
    h, i = key
    hv = shuffle_key(seed, id_col)
    return (hv < F.lit(h)) | ((hv == F.lit(h)) & (F.col(id_col) < F.lit(i)))


def _test_count(n: int, test_size: float) -> int:
    return math.ceil(n * test_size - 1e-12)


def train_test_split(df: DataFrame, id_col: str, test_size: float = 0.3, seed: int = 0) -> DataFrame:
    """Add ``split``: exactly ceil(n * test_size) 'test' rows, the rest 'train'."""
    n, keys = rank_keys(df, id_col, seed, lambda n: [_test_count(n, test_size)])
    n_test = _test_count(n, test_size)
    test = F.lit(False) if n_test <= 0 else before_key(id_col, seed, keys.get(n_test))
    return df.withColumn("split", F.when(test, "test").otherwise("train"))


def train_val_test_split(df: DataFrame, id_col: str, seed: int = 0, holdout: float = 0.3) -> DataFrame:
    """Add ``split``: ceil(0.3 n) held out, of which ceil(half) 'test' and the rest 'val'."""

    def cuts(n):
        h = _test_count(n, holdout)
        return [math.ceil(0.5 * h), h]

    n, keys = rank_keys(df, id_col, seed, cuts)
    n_test, h = cuts(n)
    test = F.lit(False) if n_test <= 0 else before_key(id_col, seed, keys.get(n_test))
    held = F.lit(False) if h <= 0 else before_key(id_col, seed, keys.get(h))
    split = F.when(test, "test").when(held, "val").otherwise("train")
    return df.withColumn("split", split)


def fold_size(n: int, k: int) -> int:
    """round(n / k) with halves to even: the size of folds 0..k-2."""
    return round(n / k)


def fold_cuts(n: int, k: int, sizing: str = "rounded") -> list[int]:
    """Ranks at which folds 1..k-1 start.

    'rounded': folds 0..k-2 hold round(n / k) rows (halves to even) and the
    last holds the rest. 'spread': the first n % k folds hold one row more
    than the others.
    """
    if sizing == "rounded":
        size = fold_size(n, k)
        return [j * size for j in range(1, k)] if size > 0 else [0] * (k - 1)
    if sizing == "spread":
        base, extra = divmod(n, k)
        cuts, pos = [], 0
        for j in range(k - 1):
            pos += base + (1 if j < extra else 0)
            cuts.append(pos)
        return cuts
    raise ValueError(f"unknown fold sizing {sizing!r}")


def kfold_assign(df: DataFrame, id_col: str, k: int = 5, seed: int = 0, sizing: str = "rounded") -> DataFrame:
    """Add ``fold`` 0..k-1 over the seeded shuffle order, sized as ``fold_cuts`` says."""
    n, keys = rank_keys(df, id_col, seed, lambda n: [c for c in fold_cuts(n, k, sizing) if 0 < c < n])
    fold = F.lit(0)
    for c in fold_cuts(n, k, sizing):
        if c <= 0:
            fold = fold + 1
        elif c < n:
            fold = fold + F.when(before_key(id_col, seed, keys.get(c)), 0).otherwise(1)
    return df.withColumn("fold", fold.cast("int"))


def shuffled_rank(df: DataFrame, id_col: str, seed: int) -> tuple[DataFrame, int]:
    """``df`` with ``_rank``, the 0-based position in seeded shuffle order, and n.

    The rank is the bucket's offset (from parallel bucket counts) plus the
    row's position within its bucket.
    """
    keyed = _keyed(df, id_col, seed)
    counts = sorted(
        (r._b, r.n) for r in keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = [], 0
    for b, n in counts:
        offsets.append((b, total))
        total += n
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], "_b long, _off long")
    w = Window.partitionBy("_b").orderBy("_h", id_col)
    ranked = keyed.join(F.broadcast(off), "_b").withColumn(
        "_rank", F.col("_off") + F.row_number().over(w) - 1
    )
    return ranked.drop("_h", "_b", "_off"), total


def kfold_rotations(folds: DataFrame, k: int) -> DataFrame:
    """Every row once per ordered (val_fold, test_fold) pair, with its role.

    The k(k-1) pairs are a literal array, so this is a bounded explode, not a join.
    """
    if k < 3:
        raise ValueError("rotations need at least three folds")
    pairs = F.array(
        *[
            F.struct(F.lit(v).alias("val_fold"), F.lit(t).alias("test_fold"))
            for v in range(k)
            for t in range(k)
            if v != t
        ]
    )
    exploded = folds.withColumn("_p", F.explode(pairs))
    role = (
        F.when(F.col("fold") == F.col("_p.val_fold"), "val")
        .when(F.col("fold") == F.col("_p.test_fold"), "test")
        .otherwise("train")
    )
    return exploded.select(
        "*", F.col("_p.val_fold").alias("val_fold"), F.col("_p.test_fold").alias("test_fold"),
        role.alias("role"),
    ).drop("_p")
