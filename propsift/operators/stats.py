"""Market statistics: medians, bootstrap intervals, correlation, collinearity,
histograms, kernel densities and seeded samples.

Exact medians per group use Spark's ``median`` aggregate, whose partial
buffers hold each group's distinct values with counts; rates are quoted in
whole rupees, so a group's buffer is bounded by the range of quoted rates,
not by its row count.  Whole-column quantiles (histogram IQR) use a
range-partitioned sort instead, so no task ever holds the whole column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propsift.session import checkpoint_root

FEATURES = ["area", "bedrooms", "bathrooms", "balcony", "floor"]

def group_median(df: DataFrame, keys: list[str], value: str, count_all: bool = False) -> DataFrame:
    """keys, median_rate (interpolated exact median of non-null values), n."""
    n = F.count(F.lit(1)) if count_all else F.count(value)
    return df.groupBy(*keys).agg(F.median(value).alias("median_rate"), n.alias("n"))


def _uniform(*cols) -> F.Column:
    """A uniform number in [0, 1) derived from a hash of the given columns."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)


def median_ranks(n: int, draws: int, seed: int) -> np.ndarray:
    """Ranks (1 to n) of the two middle rows in each of ``draws`` resamples of n rows.

    Resampling picks n ranks uniformly, so a middle one follows a beta
    distribution and the next one lies above it like the smallest of the rest.
    """
    rng = np.random.default_rng([seed, n])
    middle = (n + 1) // 2
    first = rng.beta(middle, n - middle + 1, draws)
    second = first if n % 2 else first + (1 - first) * rng.beta(1, n - middle, draws)
    return np.minimum(np.stack([first, second]) * n, n - 1).astype(np.int64) + 1


def bootstrap_median_interval(
    df: DataFrame, key: str, value: str, replicates: int = 1000, seed: int = 7, low_q: float = 0.025, high_q: float = 0.975
) -> DataFrame:
    """Percentile-bootstrap interval of each group's median.

    A resample's median depends on the ranks of its middle rows only, so these
    are drawn from their exact distribution, whatever the group's size, and
    looked up among the group's distinct values and their counts.  Work per
    group grows with its distinct values plus the replicates.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(value).alias("_v")).agg(F.count("*").alias("_c"))
    upto = Window.partitionBy("_key").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    values = counted.select("_key", F.sum("_c").over(upto).alias("_rank"), "_v", F.lit(None).cast("int").alias("_draw"))
    kind = values.schema["_key"].dataType.simpleString()

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, n in zip(batch["_key"], batch["_n"]):
                ranks = median_ranks(int(n), replicates, seed)
                yield pd.DataFrame({"_key": group, "_rank": ranks.ravel(), "_draw": np.tile(np.arange(replicates), 2)})

    sizes = counted.groupBy("_key").agg(F.sum("_c").alias("_n"))
    draws = sizes.mapInPandas(draw, f"_key {kind}, _rank long, _draw int")
    # From the highest rank down, the last value met before a draw is the one at its rank.
    down = Window.partitionBy("_key").orderBy(F.desc("_rank"), F.asc_nulls_first("_draw")).rowsBetween(Window.unboundedPreceding, 0)
    drawn = values.unionByName(draws, allowMissingColumns=True).withColumn("_v", F.last("_v", ignorenulls=True).over(down))
    medians = drawn.where("_draw is not null").groupBy("_key", "_draw").agg(F.avg("_v").alias("_m"))
    bounds = medians.groupBy("_key").agg(F.percentile("_m", F.lit(low_q)).alias("low"), F.percentile("_m", F.lit(high_q)).alias("high"))
    out = group_median(df, [key], value).join(bounds, F.col(key).eqNullSafe(F.col("_key")), "left")
    return out.select(
        key, "median_rate", F.least("low", "median_rate").alias("low"), F.greatest("high", "median_rate").alias("high")
    )


def feature_fill(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])


def correlation_matrix(filled: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Long table (feature_a, feature_b, corr) from one aggregate pass.

    corr is sample covariance over the product of sample standard deviations,
    null for a constant column or fewer than 2 rows, clamped to [-1, 1].
    """
    aggs = [F.stddev_samp(c).alias(f"sd_{c}") for c in features]
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    aggs += [F.covar_samp(a, b).alias(f"cov_{a}__{b}") for a, b in pairs]
    one = filled.agg(*aggs)
    cells = []
    for a in features:
        for b in features:
            if a == b:
                v = F.when(F.col(f"sd_{a}") > 0, F.lit(1.0))
            else:
                x, y = (a, b) if features.index(a) < features.index(b) else (b, a)
                raw = F.try_divide(F.col(f"cov_{x}__{y}"), F.col(f"sd_{a}") * F.col(f"sd_{b}"))
                v = F.when((F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw)))
            cells.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), v.alias("corr")))
    return one.select(F.inline(F.array(*cells)))


def gram_matrix(spark: SparkSession, filled: DataFrame, features: list[str] = FEATURES) -> np.ndarray:
    """XᵀX of the features from one aggregate; only the k x k result reaches the Spark driver."""
    k = len(features)
    aggs = [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"g_{i}_{j}") for i in range(k) for j in range(i, k)]
    row = filled.agg(*aggs).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"g_{i}_{j}"] or 0.0
            g[i, j] = g[j, i] = v
    return g


def vif_from_gram(g: np.ndarray) -> list[float]:
    """Uncentred VIF of each column: G[i,i] / residual sum of squares of
    regressing it on the others.  Exact collinearity or an all-zero column
    gives infinity."""
    k = g.shape[0]
    out = []
    scale = max(float(np.max(np.abs(np.diag(g)))), 1.0)
    for i in range(k):
        gii = g[i, i]
        if gii <= 0:
            out.append(math.inf)
            continue
        others = [j for j in range(k) if j != i]
        a = g[np.ix_(others, others)]
        b = g[others, i]
        coef, *_ = np.linalg.lstsq(a, b, rcond=None)
        rss = gii - float(b @ coef)
        if rss <= gii * 1e-12 or rss <= scale * 1e-15:
            out.append(math.inf)
        else:
            out.append(float(gii / rss))
    return out


def variance_inflation(spark: SparkSession, filled: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    vifs = vif_from_gram(gram_matrix(spark, filled, features))
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("vif", T.DoubleType())])
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, vifs)], schema)


def collinearity_ranking(vif: DataFrame) -> DataFrame:
    """Rank 1 for the largest VIF, ties by feature name; a k-row table."""
    w = Window.orderBy(F.desc("vif"), F.asc("feature"))
    return vif.select("feature", "vif", F.row_number().over(w).cast("int").alias("rank"))


def exact_quantiles(df: DataFrame, column: str, probs: list[float], partitions: int | None = None) -> list[float | None]:
    """Linearly interpolated exact quantiles of a column, without one task holding it.

    Equal values are counted first, so a common one weighs no more than others.
    The distinct values are range-partitioned; each partition's row count goes to
    the Spark driver (one number per partition), and only the partitions that
    hold a wanted rank are sorted.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c")).repartitionByRange(n_parts, "v")
    ranged = counted.withColumn("p", F.spark_partition_id()).checkpoint()
    totals = sorted(tuple(r) for r in ranged.groupBy("p").agg(F.sum("c")).collect())
    ends = np.cumsum([c for _, c in totals])
    if not len(ends):
        return [None for _ in probs]
    places = [(int(ends[-1]) - 1) * q for q in probs]
    wanted = sorted({r for at in places for r in (math.floor(at), math.ceil(at))})
    homes = [int(np.searchsorted(ends, r, "right")) for r in wanted]
    upto = Window.partitionBy("p").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    sorted_parts = ranged.where(F.col("p").isin([totals[h][0] for h in set(homes)])).withColumn("upto", F.sum("c").over(upto))
    picks = []
    for r, h in zip(wanted, homes):
        inside = r - (int(ends[h - 1]) if h else 0)
        picks.append(F.min(F.when((F.col("p") == totals[h][0]) & (F.col("upto") > inside), F.col("v"))))
    at = dict(zip(wanted, sorted_parts.agg(*picks).first()))
    return [at[math.floor(x)] + (at[math.ceil(x)] - at[math.floor(x)]) * (x - math.floor(x)) for x in places]


def histogram(df: DataFrame, column: str, bins: int | None = None) -> DataFrame:
    """Equal-width bins from min to max, last bin closed, empty bins kept.

    The automatic bin count takes the smaller width of Sturges and
    Freedman-Diaconis.  A constant column gives one bin of width 1.
    """
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    schema = "bin int, low double, high double, count bigint"
    if not st.n:
        return spark.createDataFrame([], schema)
    n, lo, hi = st.n, st.lo, st.hi
    if hi == lo:
        return spark.createDataFrame([(1, lo - 0.5, lo + 0.5, n)], schema)
    rng = hi - lo
    if bins is None:
        sturges = rng / (math.log2(n) + 1)
        q25, q75 = exact_quantiles(vals, "x", [0.25, 0.75])
        iqr = q75 - q25
        width = sturges if iqr == 0 else min(sturges, 2 * iqr * n ** (-1 / 3))
        bins = max(1, math.ceil(rng / width))
    return binned_counts(vals, "x", lo, hi, bins)


def binned_counts(vals: DataFrame, x: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Counts per equal-width bin 1..bins, empty bins included (no join)."""
    spark = vals.sparkSession
    rng = hi - lo

    def low_edge(b):
        return (b - 1) * F.lit(rng) / F.lit(bins) + F.lit(lo)

    guess = F.least(F.greatest(F.floor((F.col(x) - F.lit(lo)) * F.lit(bins) / F.lit(rng)).cast("int") + 1, F.lit(1)), F.lit(bins))
    # Settle values that rounding put one bin off, comparing with the edges as reported.
    b = (
        F.when((guess > 1) & (F.col(x) < low_edge(guess)), guess - 1)
        .when((guess < bins) & (F.col(x) >= low_edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counted = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), F.lit(0).cast("bigint").alias("count"))
    both = counted.unionByName(grid).groupBy("bin").agg(F.sum("count").cast("bigint").alias("count"))
    edges = (F.col("bin") - 1) * F.lit((hi - lo)) / F.lit(bins) + F.lit(lo)
    return both.select(
        "bin",
        edges.alias("low"),
        (F.col("bin") * F.lit(hi - lo) / F.lit(bins) + F.lit(lo)).alias("high"),
        "count",
    )


def kernel_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian KDE at ``points`` grid points from min to max.

    Bandwidth is the sample standard deviation times n^(-1/5).  Each value only
    visits grid points within 39 bandwidths, beyond which the kernel underflows
    to exactly 0, and every task adds up its own values per grid point, so at
    most ``points`` rows per task are shuffled.
    """
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.stddev_samp("x").alias("sd"),
    ).first()
    schema = "j int, x double, density double"
    if not st.n or st.lo == st.hi:
        return spark.createDataFrame([], schema)
    n, lo, hi, sd = st.n, st.lo, st.hi, st.sd
    h = sd * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    rng = hi - lo
    reach = 39.0 * h
    j_lo = F.greatest(F.ceil((F.col("x") - reach - lo) / step), F.lit(0)).cast("int")
    j_hi = F.least(F.floor((F.col("x") + reach - lo) / step), F.lit(points - 1)).cast("int")
    spread = vals.where(j_lo <= j_hi).select("x", F.explode(F.sequence(j_lo, j_hi)).alias("j"))
    gx = F.lit(lo) + F.col("j") * F.lit(rng) / F.lit(points - 1)
    contrib = F.exp(-F.pow((gx - F.col("x")) / F.lit(h), 2) / 2)
    sums = spread.groupBy("j").agg(F.sum(contrib).alias("s"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("j"), F.lit(0.0).alias("s"))
    both = sums.unionByName(grid).groupBy("j").agg(F.sum("s").alias("s"))
    norm = n * h * math.sqrt(2 * math.pi)
    return both.select("j", (F.lit(lo) + F.col("j") * F.lit(rng) / F.lit(points - 1)).alias("x"), (F.col("s") / F.lit(norm)).alias("density"))


def seeded_order(seed: int, *cols) -> F.Column:
    return F.xxhash64(F.lit(seed), *cols)


def row_sample(df: DataFrame, seed: int, cols: list[str], key_cols: list[str]) -> DataFrame:
    """n_rows and the columns of one pseudo-random row (smallest seeded hash)."""
    pick = F.min_by(F.struct(*cols), seeded_order(seed, *key_cols))
    one = df.agg(F.count(F.lit(1)).alias("n_rows"), pick.alias("_r"))
    return one.select("n_rows", *[F.col(f"_r.{c}").alias(c) for c in cols])


def capped_sample(df: DataFrame, group: str, cap: int, seed: int, cols: list[str], key_cols: list[str]) -> DataFrame:
    """Up to ``cap`` pseudo-random rows per group, without replacement.

    The rows kept are those with the ``cap`` smallest seeded hashes in their
    group.  Rather than sorting a whole group in one task, each row's hash is
    mapped to a uniform u in [0, 1) and only rows with u below
    ``(cap + margin) / n_group`` go on to the per-group ranking; that keeps
    about cap + margin rows per group whatever its size.  Whenever at least
    ``cap`` rows of a group pass, the cap smallest among them are the cap
    smallest overall, so the result is exact; the rare group that falls
    short is ranked from all its rows.  Rows without a group form one of their own.
    """
    u = _uniform(F.lit(seed), *[F.col(c) for c in key_cols])
    margin = 8 * math.sqrt(cap) + 64
    sized = df.withColumn("_u", u)
    sizes = sized.groupBy(F.col(group).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    share = F.least(F.lit(1.0), F.lit(cap + margin) / F.col("_n"))
    same = F.col(group).eqNullSafe(F.col("_g"))
    passing = sized.join(sizes, same).groupBy("_g").agg(F.first("_n").alias("_n"), F.count_if(F.col("_u") < share).alias("_k"))
    enough = F.col("_k") >= F.least(F.lit(cap), F.col("_n"))
    limits = passing.select("_g", F.when(enough, share).otherwise(F.lit(1.0)).alias("_limit"))
    kept = sized.join(limits, same).where(F.col("_u") < F.col("_limit"))
    w = Window.partitionBy(group).orderBy("_u", *key_cols)
    return kept.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).select(*cols)
