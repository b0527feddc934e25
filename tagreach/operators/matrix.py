"""Distributed matrices in long form: row numbering, entries, transpose, statistics.

A matrix is stored as entries (row, column, value) or as rows of dense
vectors (row_id, vector) when the column count is bounded, as it is for the
tag dictionary.  Row identity travels as a column; positions are only
assigned where a caller asks for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagreach.session import checkpoint_root, stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def row_index(df: DataFrame, key: str, out: str = "idx") -> DataFrame:
    """Number the distinct values of ``key`` from 0 in ascending order.

    Never a single-partition window: the ids are range-partitioned and sorted
    within partitions, each row gets its position inside its partition, the
    (few) partition sizes give the offsets, and a broadcast join adds them.
    The range-partitioned ids are checkpointed to the shared checkpoint folder
    so positions and sizes come from the same materialised partitions.
    """
    checkpoint_root(df.sparkSession)
    ids = (df.select(key).distinct().repartitionByRange(key).sortWithinPartitions(key)
           .withColumn("_mid", F.monotonically_increasing_id()))
    ids = ids.checkpoint(eager=True)
    part = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    ids = ids.select(key, part.alias("_part"), local.alias("_local"))
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return (ids.join(F.broadcast(offsets), "_part")
            .select(key, (F.col("_off") + F.col("_local")).cast("long").alias(out)))


def entries(vectors: DataFrame, row: str = "row_id") -> DataFrame:
    """Unroll (row, vector) into (row, col, value), zeros included."""
    return vectors.select(row, F.posexplode("vector").alias("col", "value")).select(
        row, F.col("col").cast("long").alias("col"), "value")


def transpose_blocks(vectors: DataFrame, row: str, users: int = 1000) -> DataFrame:
    """Transpose numbered dense rows into blocks of ``users`` rows: (idx, block, vector).

    A block gathers at most ``users`` rows, so no task or row grows with the matrix.
    """
    blocks = vectors.groupBy(F.floor(F.col(row) / users).cast("long").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(row).alias("r"), F.col("vector").alias("v"))))
        .alias("_rows"))
    columns = F.transform(
        F.sequence(F.lit(0), F.size(F.col("_rows")[0]["v"]) - 1),
        lambda i: F.struct(i.cast("long").alias("idx"),
                           F.transform("_rows", lambda r: F.get(r["v"], i)).alias("vector")))
    return blocks.select("block", F.explode(columns).alias("_c")).select(
        "_c.idx", "block", "_c.vector")


def column_stats(weights: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per dictionary idx: nonzeros, mean, sample variance, max and L2 norm.

    Only stored entries are aggregated; the implicit zeros of the n rows are
    added analytically (a two-group variance merge), so the result is exact
    and numerically stable without materialising zeros.
    """
    n = weights.select(F.count_distinct("user_id")).scalar()
    w = F.col("weight")
    per = weights.groupBy("idx").agg(
        F.count(F.when(w != 0, True)).alias("nz"), F.count(F.lit(1)).alias("k"),
        F.sum(w).alias("s"), F.var_pop(w).alias("vp"), F.max(w).alias("mx"),
        F.sum(w * w).alias("ss"))
    d = dictionary.select("idx").join(per, "idx", "left")
    k = F.coalesce("k", F.lit(0)).cast("double")
    nd = n.cast("double")
    mean_stored = F.try_divide(F.col("s"), k)
    m2 = (F.coalesce(F.col("vp") * k, F.lit(0.0))
          + F.coalesce(k * (nd - k) / nd * mean_stored * mean_stored, F.lit(0.0)))
    has_zero = k < nd
    mx = F.when(F.col("mx").isNull(), F.lit(0.0)).when(
        has_zero, F.greatest("mx", F.lit(0.0))).otherwise(F.col("mx"))
    return d.select(
        "idx", F.coalesce("nz", F.lit(0)).cast("long").alias("nonzeros"),
        F.try_divide(F.coalesce("s", F.lit(0.0)), nd).alias("mean"),
        F.when(nd > 1, m2 / (nd - 1)).alias("variance"),
        F.when(nd > 0, mx).alias("max"),
        F.sqrt(F.coalesce("ss", F.lit(0.0))).alias("norm_l2"))


def gram(weights: DataFrame) -> DataFrame:
    """Upper triangle of X^T X from stored entries: (a, b, dot) for columns sharing a row.

    A user's tags are paired up where they lie, since the weights are
    partitioned by user, and the products are summed before the shuffle.
    """
    w = weights.where(F.col("weight") != 0)
    left = w.select("user_id", F.col("idx").alias("a"), F.col("weight").alias("_wa"))
    right = w.select("user_id", F.col("idx").alias("b"), F.col("weight").alias("_wb"))
    return left.join(right, "user_id").where("a <= b").groupBy("a", "b").agg(
        F.sum(F.col("_wa") * F.col("_wb")).alias("dot"))


def cosine_from_gram(g: DataFrame) -> DataFrame:
    """Cosine of every column pair a < b sharing a nonzero row."""
    norms = g.where(F.col("a") == F.col("b")).select(
        F.col("a").alias("i"), F.sqrt("dot").alias("norm"))
    off = g.where(F.col("a") < F.col("b"))
    na = norms.select(F.col("i").alias("a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("i").alias("b"), F.col("norm").alias("nb"))
    out = off.join(na, "a").join(nb, "b")
    return out.select(F.col("a").alias("idx_a"), F.col("b").alias("idx_b"),
                      (F.col("dot") / (F.col("na") * F.col("nb"))).alias("cosine"))


# Columns of the thin matrices that the weights are multiplied with.
THIN = 16


def gram_times(users: DataFrame, thin: np.ndarray) -> np.ndarray:
    """X^T X times a thin matrix, where ``users`` holds each row of X as ``idx`` and ``weight`` lists.

    Every task multiplies its users' rows and sums the products; Spark adds up the
    sums.  Nothing is larger than the thin matrix, which has a row per column of X.
    """
    dim, width = thin.shape
    names = [f"c{i}" for i in range(width)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, width))
        for batch in batches:
            lists = batch.column("idx")
            idx = lists.flatten().to_numpy()
            weight = batch.column("weight").flatten().to_numpy()
            user = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            for i in range(width):
                scores = np.bincount(user, weight * thin[idx, i], len(lists))
                total[:, i] += np.bincount(idx, weight * scores[user], dim)
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, total[some].T)], ["idx", *names])

    sums = users.mapInArrow(multiply, ", ".join(["idx long", *(f"{c} double" for c in names)])).groupBy(
        "idx").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
    out = np.zeros((dim, width))
    out[sums["idx"].to_numpy(int)] = sums[names].to_numpy()
    return out


def singular_values(weights: DataFrame, dim: int, k: int = 5) -> DataFrame:
    """The k largest singular values of the user-by-column matrix, as ``rank`` and ``sigma``.

    A random thin matrix is multiplied with X^T X again and again (a block Krylov
    method), until the largest eigenvalues within the span of all products are
    exact to 1e-7.  Values that rounding can't tell from 0 are 0.
    """
    spark = weights.sparkSession
    users = stored(weights.where(F.col("weight") != 0).groupBy("user_id").agg(
        F.collect_list("idx").alias("idx"), F.collect_list("weight").alias("weight")).select(
        "idx", "weight"), "matrix_rows")
    top = min(k, dim, weights.select("user_id").distinct().count())
    block = np.linalg.qr(np.random.default_rng(7).normal(size=(dim, min(max(THIN, k), dim))))[0]
    basis, products = np.zeros((dim, 0)), np.zeros((dim, 0))
    values = np.zeros(top)
    while top and block.shape[1]:
        product = gram_times(users, block)
        basis, products = np.hstack([basis, block]), np.hstack([products, product])
        inner = basis.T @ products
        found, vectors = np.linalg.eigh((inner + inner.T) / 2)
        values, vectors = found[::-1][:top], vectors[:, ::-1][:, :top]
        noise = dim * np.finfo(float).eps * max(values[0], 0.0)
        values = np.where(values > noise, values, 0.0)
        # How far each pair is from a true eigenvalue and vector bounds the error of the value.
        errors = np.linalg.norm(products @ vectors - basis @ vectors * values, axis=0)
        if len(values) == top and (errors <= np.maximum(1e-7 * values, noise)).all():
            break
        for _ in range(2):
            product = product - basis @ (basis.T @ product)
        left, sizes, _ = np.linalg.svd(product, full_matrices=False)
        block = left[:, sizes > noise]
        block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(np.sqrt(values), 1)],
                                 "rank int, sigma double")


def sampled_cosine(weights: DataFrame, dim: int, threshold: float = 0.1,
                   seed: int = 17) -> DataFrame:
    """DIMSUM estimate of column cosines for pairs at or above ``threshold``.

    Entries are scaled into [-1, 1].  Each is kept with probability
    min(1, sqrt(g)/|column|), g = 40 log(dim)/threshold, and only kept entries
    are paired up, weighted so that the estimate is unbiased.  The work per row
    thus no longer grows with the square of popular columns.  The coin is a
    hash of row and column, which makes the estimate repeatable.
    """
    most = float(np.sqrt(40.0 * np.log(max(dim, 2)) / threshold))
    top = weights.select(F.max(F.abs("weight"))).scalar()
    scaled = weights.where(F.col("weight") != 0).withColumn("weight", F.col("weight") / top)
    norms = scaled.groupBy("idx").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    bits = 1 << 53
    coin = F.xxhash64("user_id", "idx", F.lit(seed)).bitwiseAND(F.lit(bits - 1)) / float(bits)
    kept = scaled.join(norms, "idx").where(coin < F.lit(most) / F.col("norm")).select(
        "user_id", "idx", (F.col("weight") / F.least("norm", F.lit(most))).alias("weight"))
    return gram(kept).where((F.col("a") < F.col("b")) & (F.col("dot") >= threshold)).select(
        F.col("a").alias("idx_a"), F.col("b").alias("idx_b"), F.col("dot").alias("cosine_est"))
