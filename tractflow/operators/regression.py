"""Least squares, variance inflation and collinearity pruning on Spark aggregates.

Every pass over rows is one Spark aggregate: executors reduce their rows to
centred cross-product sums, and only a (k+1) x (k+1) matrix per group reaches
the driver, whatever the number of rows. The driver solves the small systems
with NumPy. Centring uses the group means from a first aggregate, so the
normal equations stay well conditioned when incomes sit next to 0/1 flags.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Per-partition reducers ship with their helpers, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / ...)), the continued fraction of the incomplete beta function (DLMF 8.17.22).

    Read from the innermost term outwards. The terms needed grow with the square root of the larger parameter.
    """
    value = 1.0
    for n in range(100 + 10 * math.isqrt(int(a + b)), 0, -1):
        m, odd = divmod(n, 2)
        step = -(a + m) * (a + b + m) if odd else m * (b - m)
        value = 1.0 + step * x / ((a + n - 1) * (a + n)) / value
    return 1.0 / value


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or not math.isfinite(t) or df <= 0:
        return float("nan") if t is None or df <= 0 else 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def z_two_sided_p(z: float) -> float:
    """Two-sided p-value of a standard normal statistic."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _partition_moments(group: str | None, cols: list[str]):
    """Per-partition (group, n, means, centred cross-products) with NumPy on Arrow batches."""
    k = len(cols)

    def run(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            pieces = pdf.groupby(group, dropna=False) if group else [(None, pdf)]
            for g, sub in pieces:
                g = None if g is None or (isinstance(g, float) and math.isnan(g)) else g
                x = sub[cols].to_numpy(dtype=np.float64)
                n, mean = len(x), x.mean(axis=0)
                dev = x - mean
                part = (n, mean, dev.T @ dev)
                acc[g] = _combine(acc[g], part) if g in acc else part
        if acc:
            yield pd.DataFrame({
                "g": [None if g is None else str(g) for g in acc],
                "n": [v[0] for v in acc.values()],
                "mean": [v[1].tolist() for v in acc.values()],
                "cross": [v[2].ravel().tolist() for v in acc.values()],
            })

    return run, k


def model_moments(df: DataFrame, models: Mapping[str, Sequence[str]], group: str | None = None) -> dict[tuple[str | None, str], tuple]:
    """Per group and outcome: row count, means and centred cross-products of the outcome and its own terms.

    ``models`` maps each outcome to its terms. A model uses the rows that have its outcome and all its terms; NaN counts as
    missing. Each row is sent to Python once, whatever the number of models, and reduced there to one matrix per model.
    """
    columns = list(dict.fromkeys(c for outcome, terms in models.items() for c in (outcome, *terms)))
    places = {outcome: [columns.index(c) for c in (outcome, *terms)] for outcome, terms in models.items()}

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for rows in batches:
            for name, some in rows.groupby("_group") if group else [("", rows)]:
                values = some[columns].to_numpy(np.float64)
                for outcome, place in places.items():
                    x = values[:, place]
                    x = x[~np.isnan(x).any(axis=1)]
                    if len(x):
                        mean = x.mean(axis=0)
                        part = (len(x), mean, (x - mean).T @ (x - mean))
                        key = f"{name}|{outcome}"
                        acc[key] = _combine(acc[key], part) if key in acc else part
        if acc:
            yield pd.DataFrame({"g": list(acc), "n": [v[0] for v in acc.values()], "mean": [v[1].tolist() for v in acc.values()],
                                "cross": [v[2].ravel().tolist() for v in acc.values()]})

    keys = [F.col(group).cast("string").alias("_group")] if group else []
    rows = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    schema = "g string, n long, mean array<double>, cross array<double>"
    found: dict = {}
    for r in tree_collect(rows.mapInPandas(reduced, schema), _merge_moments, schema):
        name, outcome = r["g"].rsplit("|", 1)
        k = len(r["mean"])
        part = (int(r["n"]), np.array(r["mean"]), np.array(r["cross"]).reshape(k, k))
        key = (name if group else None, outcome)
        found[key] = _combine(found[key], part) if key in found else part
    return found


def tree_collect(parts: DataFrame, merge, schema: str, fan_in: int = 64) -> list:
    """Collect per-partition partial rows after merging them on the executors, ``fan_in`` at a time.

    ``merge`` is a ``mapInPandas`` function that merges the partial rows it
    receives into one row per group. While there are more than ``fan_in``
    partitions, the partials are shuffled into ``fan_in`` times fewer
    partitions and merged again, so the driver receives at most ``fan_in``
    rows per group however many partitions the input has; the input's own
    parallelism is untouched.
    """
    n = parts.rdd.getNumPartitions()
    while n > fan_in:
        n = math.ceil(n / fan_in)
        parts = parts.repartition(n).mapInPandas(merge, schema)
    return parts.collect()


def _merge_moments(batches):
    """Merge (g, n, mean, cross) partial rows into one row per group."""
    acc = {}
    for pdf in batches:
        for g, n, mean, cross in zip(pdf["g"], pdf["n"], pdf["mean"], pdf["cross"]):
            k = len(mean)
            part = (int(n), np.asarray(mean, dtype=np.float64), np.asarray(cross, dtype=np.float64).reshape(k, k))
            acc[g] = _combine(acc[g], part) if g in acc else part
    if acc:
        yield pd.DataFrame({
            "g": list(acc),
            "n": [v[0] for v in acc.values()],
            "mean": [v[1].tolist() for v in acc.values()],
            "cross": [v[2].ravel().tolist() for v in acc.values()],
        })


def _combine(a, b):
    """Merge two (n, mean, centred cross-product) summaries (Chan, Golub and LeVeque)."""
    n_a, m_a, c_a = a
    n_b, m_b, c_b = b
    n = n_a + n_b
    delta = m_b - m_a
    mean = m_a + delta * (n_b / n)
    cross = c_a + c_b + np.outer(delta, delta) * (n_a * n_b / n)
    return n, mean, cross


def moment_matrices(
    df: DataFrame,
    cols: Sequence[str],
    group: str | None = None,
    required=None,
    jvm_max_cols: int = 8,
) -> dict:
    """Per group: row count, means and the centred cross-product matrix of ``cols``.

    One pass over the rows: each partition reduces its rows to a count, a
    mean vector and a centred cross-product matrix per group (NumPy on Arrow
    batches); the summaries are merged on the executors in a tree and then
    on the driver, with the pairwise update of Chan, Golub and LeVeque, which stays accurate when
    columns differ in scale by orders of magnitude. Rows with a NULL in any
    column are left out (complete cases), unless ``required`` is given: then
    rows where that condition holds are used and NULLs count 0, so that each
    group can have its own complete-case set over its own columns (read only
    the matching sub-block). Returns ``{group_value: (n, means, cross)}``;
    its size depends only on the number of groups and columns. Up to
    ``jvm_max_cols`` columns the sums are plain built-in aggregates (two
    passes: means, then centred products) and no Python worker starts.
    """
    cols = list(cols)
    keys = [F.col(group).cast("string").alias(group)] if group else []
    if required is None:
        complete = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    else:
        complete = df.where(required).select(
            *keys, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    if len(cols) <= jvm_max_cols:
        return _jvm_moments(complete, cols, group)
    run, k = _partition_moments(group, cols)
    schema = "g string, n long, mean array<double>, cross array<double>"
    parts = tree_collect(complete.mapInPandas(run, schema), _merge_moments, schema)
    out: dict = {}
    for r in parts:
        part = (int(r["n"]), np.array(r["mean"]), np.array(r["cross"]).reshape(k, k))
        g = r["g"]
        out[g] = _combine(out[g], part) if g in out else part
    return out


def _jvm_moments(complete: DataFrame, cols: list[str], group: str | None) -> dict:
    """Few columns: two built-in aggregates (means, then sums of products of deviations)."""
    keys = [group] if group else []
    means = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in cols]).collect()
    if not means:
        return {}
    mrows = {(r[group] if group else None): r for r in means}
    if group:
        def mean_of(c):
            return F.element_at(F.create_map(*[x for g, r in mrows.items() for x in (F.lit(g), F.lit(float(r[c])))]),
                                F.col(group))
    else:
        def mean_of(c):
            return F.lit(float(mrows[None][c]))
    centred = complete.select(*keys, *[(F.col(c) - mean_of(c)).alias(c) for c in cols])
    k = len(cols)
    sums = [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"s_{i}_{j}") for i in range(k) for j in range(i, k)]
    out = {}
    for row in centred.groupBy(*keys).agg(*sums).collect():
        g = row[group] if group else None
        cross = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cross[i, j] = cross[j, i] = row[f"s_{i}_{j}"]
        m = mrows[g]
        out[g] = (int(m["_n"]), np.array([float(m[c]) for c in cols]), cross)
    return out


def ols_from_moments(n: int, means: np.ndarray, cross: np.ndarray, names: Sequence[str]) -> dict:
    """Least squares of column 0 on the others with an intercept, from centred moments.

    Returns estimates, classical standard errors, t-based p-values and R
    squared; coefficients of a rank-deficient design are NaN.
    """
    syy = cross[0, 0]
    sxx = cross[1:, 1:]
    sxy = cross[1:, 0]
    k = sxx.shape[0]
    scale = np.sqrt(np.where(np.diag(sxx) > 0, np.diag(sxx), 1.0))
    sxx_s = sxx / np.outer(scale, scale)
    rank = np.linalg.matrix_rank(sxx_s, tol=1e-10) if k else 0
    df_resid = n - k - 1
    result = {"n": n, "names": ["intercept", *names], "rank_deficient": rank < k}
    if rank < k or df_resid <= 0:
        result.update(estimate=[float("nan")] * (k + 1), std_err=[float("nan")] * (k + 1),
                      p_value=[float("nan")] * (k + 1), r_squared=float("nan"))
        return result
    inv_s = np.linalg.inv(sxx_s)
    inv = inv_s / np.outer(scale, scale)
    beta = inv @ sxy
    rss = max(syy - float(sxy @ beta), 0.0)
    sigma2 = rss / df_resid
    intercept = means[0] - float(means[1:] @ beta)
    var_beta = sigma2 * np.diag(inv)
    mx = means[1:]
    var_icpt = sigma2 * (1.0 / n + float(mx @ inv @ mx))
    est = [intercept, *beta.tolist()]
    se = [math.sqrt(var_icpt), *np.sqrt(np.maximum(var_beta, 0.0)).tolist()]
    p = [t_two_sided_p(e / s, df_resid) if s > 0 else float("nan") for e, s in zip(est, se)]
    r2 = 1.0 - rss / syy if syy > 0 else float("nan")
    result.update(estimate=est, std_err=se, p_value=p, r_squared=r2, inverse=inv)
    return result


def clustered_errors(df: DataFrame, cluster: str, moments: Mapping[str, tuple], fits: Mapping[str, dict]) -> dict[str, tuple[int, list[float]]]:
    """Per outcome: the number of clusters, and standard errors that allow for dependent rows within a cluster.

    ``moments`` and ``fits`` hold, per outcome, what ``model_moments`` and ``ols_from_moments`` gave for the rows of ``df``.
    The variance is the sandwich B (sum of s s') B x G / (G - 1) x (n - 1) / (n - k), with s a cluster's sum of residual x
    terms. One aggregate makes these sums; terms are taken from their means, which keeps incomes and flags accurate.
    """
    terms = list(dict.fromkeys(c for fit in fits.values() for c in fit["names"][1:]))
    rows, none = [], F.lit(None).cast("double")
    for outcome, fit in fits.items():
        _, means, _ = moments[outcome]
        centred = {c: F.col(c) - float(m) for c, m in zip(fit["names"][1:], means[1:])}
        residual = F.col(outcome) - float(means[0])
        for slope, x in zip(fit["estimate"][1:], centred.values()):
            residual = residual - (float(slope) if math.isfinite(slope) else 0.0) * x
        rows.append(F.struct(F.lit(outcome).alias("_outcome"), residual.alias("_residual"), *[centred.get(c, F.lit(0.0)).alias(f"_{c}") for c in terms]))
    numbers = df.select(cluster, *[F.nanvl(F.col(c).cast("double"), none).alias(c) for c in dict.fromkeys([*fits, *terms])])
    each = numbers.select(cluster, F.inline(F.array(*rows))).where(F.col("_residual").isNotNull())
    sums = each.groupBy("_outcome", cluster).agg(F.sum("_residual").alias("_s"), *[F.sum(F.col("_residual") * F.col(f"_{c}")).alias(f"_s_{c}") for c in terms])
    found = {}
    for outcome, (clusters, mean, cross) in moment_matrices(sums, ["_s", *[f"_s_{c}" for c in terms]], "_outcome", jvm_max_cols=0).items():
        fit, (n, means, _) = fits[outcome], moments[outcome]
        k = len(fit["names"])
        if "inverse" not in fit or clusters < 2:
            found[outcome] = (clusters, [float("nan")] * k)
            continue
        use = [0, *[1 + terms.index(c) for c in fit["names"][1:]]]
        meat = (cross + clusters * np.outer(mean, mean))[np.ix_(use, use)]
        bread = np.zeros((k, k))
        bread[0, 0], bread[1:, 1:] = 1.0 / n, fit["inverse"]
        variance = bread @ meat @ bread * (clusters / (clusters - 1) * (n - 1) / (n - k))
        back = np.eye(k)
        back[0, 1:] = -means[1:]  # from the mean of the outcome to the intercept
        found[outcome] = (clusters, np.sqrt(np.maximum(np.diag(back @ variance @ back.T), 0.0)).tolist())
    return found


OLS_SCHEMA = T.StructType([
    T.StructField("group", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_err", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def ols(df: DataFrame, y: str, xs: Sequence[str], group: str | None = None) -> DataFrame:
    """Ordinary least squares of ``y`` on ``xs`` with an intercept, per group if given.

    One row per group and term: estimate, classical standard error, two-sided
    t p-value, R squared of the fit and rows used (complete cases).
    """
    spark = df.sparkSession
    moments = moment_matrices(df, [y, *xs], group)
    rows = []
    for g, (n, means, cross) in moments.items():
        fit = ols_from_moments(n, means, cross, xs)
        for term, e, s, p in zip(fit["names"], fit["estimate"], fit["std_err"], fit["p_value"]):
            rows.append((None if g is None else str(g), term, _num(e), _num(s), _num(p), _num(fit["r_squared"]), n))
    return spark.createDataFrame(rows, OLS_SCHEMA)


def _num(v: float) -> float | None:
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def vif_from_cross(cross: np.ndarray) -> np.ndarray:
    """Variance inflation factors: the diagonal of the inverse correlation matrix.

    A constant column, or one exactly explained by the others, has an
    infinite VIF.
    """
    d = np.sqrt(np.maximum(np.diag(cross), 0.0))
    out = np.full(len(d), np.inf)
    live = d > 0
    if not live.any():
        return out
    values, vectors = np.linalg.eigh(cross[np.ix_(live, live)] / np.outer(d[live], d[live]))
    # Directions without variance are exact dependencies; only the columns that take part in one are explained by others.
    flat = values < 1e-12 * len(values)
    dependent = (np.abs(vectors[:, flat]) > 1e-6).any(axis=1)
    out[live] = np.where(dependent, np.inf, (vectors[:, ~flat] ** 2 / values[~flat]).sum(axis=1))
    return out


def prune_collinear(cross: np.ndarray, names: Sequence[str], tolerance: float = 10.0,
                    protect: Sequence[str] = (), rel_tie: float = 1e-9) -> list[tuple[str, float]]:
    """Drop the predictors with the largest VIF until every VIF is at most ``tolerance``.

    Every predictor tied at the largest VIF is dropped together (the study's
    rule); names in ``protect`` are never dropped. Works on the sub-matrices
    of one cross-product matrix, so no step re-reads the rows.
    """
    keep = list(range(len(names)))
    while len(keep) > 1:
        vifs = vif_from_cross(cross[np.ix_(keep, keep)])
        candidates = [i for i, j in enumerate(keep) if names[j] not in protect]
        if not candidates:
            break
        worst = max(vifs[i] for i in candidates)
        if not worst > tolerance:
            break
        drop = {keep[i] for i in candidates if vifs[i] >= worst * (1 - rel_tie)}
        keep = [j for j in keep if j not in drop]
    final = vif_from_cross(cross[np.ix_(keep, keep)]) if len(keep) > 1 else np.ones(len(keep))
    return [(names[j], float(v)) for j, v in zip(keep, final)]


def vif_table(spark: SparkSession, df: DataFrame, predictors: Sequence[str], tolerance: float = 10.0,
              protect: Sequence[str] = ()) -> DataFrame:
    """Kept predictors and their final VIF after pruning, over the complete cases of ``df``."""
    moments = moment_matrices(df, predictors)
    if not moments:
        return spark.createDataFrame([], "predictor string, vif double")
    _, _, cross = moments[None]
    kept = prune_collinear(cross, list(predictors), tolerance, protect)
    return spark.createDataFrame(kept, "predictor string, vif double")
