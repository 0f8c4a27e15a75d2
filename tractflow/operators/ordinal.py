"""Proportional-odds (ordinal logit) regression fitted by distributed Newton steps.

Model: logit P(Y <= j) = theta_j - x'beta for classes j = 0 .. J-2
(McCullagh 1980). Each Newton iteration is one pass over the rows: every
partition sums its log-likelihood, gradient and observed information with
NumPy on Arrow batches (``mapInPandas``), and the driver adds up one small
vector and matrix per partition and solves for the step. Steps that lower the
likelihood are halved. The rows never leave the executors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractflow.operators.regression import tree_collect, z_two_sided_p

# The per-partition step ships with its helpers, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def partition_terms(y: np.ndarray, x: np.ndarray, theta: np.ndarray, beta: np.ndarray,
                    with_derivatives: bool = True):
    """Log-likelihood, gradient and Hessian of a batch; parameters are (theta, beta)."""
    n_cut = theta.shape[0]
    p = beta.shape[0]
    eta = x @ beta if p else np.zeros(len(y))
    ext = np.concatenate([[-np.inf], theta, [np.inf]])
    a = ext[y + 1] - eta
    b = ext[y] - eta
    fa, fb = _sigmoid(a), _sigmoid(b)
    prob = fa - fb
    if np.any(prob <= 0):
        return -np.inf, None, None
    ll = float(np.sum(np.log(prob)))
    if not with_derivatives:
        return ll, None, None
    ga, gb = fa * (1 - fa), fb * (1 - fb)
    ha, hb = ga * (1 - 2 * fa), gb * (1 - 2 * fb)
    dim = n_cut + p
    grad = np.zeros(dim)
    hess = np.zeros((dim, dim))
    upper = y < n_cut
    lower = y > 0
    r_a, r_b = ga / prob, gb / prob
    # Thresholds: theta_y (upper) and theta_{y-1} (lower).
    np.add.at(grad, y[upper], r_a[upper])
    np.add.at(grad, y[lower] - 1, -r_b[lower])
    d_aa = ha / prob - r_a ** 2
    d_bb = -hb / prob - r_b ** 2
    d_ab = r_a * r_b
    np.add.at(hess, (y[upper], y[upper]), d_aa[upper])
    np.add.at(hess, (y[lower] - 1, y[lower] - 1), d_bb[lower])
    both = upper & lower
    np.add.at(hess, (y[both], y[both] - 1), d_ab[both])
    np.add.at(hess, (y[both] - 1, y[both]), d_ab[both])
    if p:
        diff = r_a - r_b
        grad[n_cut:] = -(x * diff[:, None]).sum(axis=0)
        w = (ha - hb) / prob - diff ** 2
        hess[n_cut:, n_cut:] = (x * w[:, None]).T @ x
        c_a = -(ha / prob - r_a * diff)
        c_b = -(-hb / prob + r_b * diff)
        for j in range(n_cut):
            sel_a = upper & (y == j)
            sel_b = lower & (y - 1 == j)
            row = (x[sel_a] * c_a[sel_a, None]).sum(axis=0) + (x[sel_b] * c_b[sel_b, None]).sum(axis=0)
            hess[j, n_cut:] += row
            hess[n_cut:, j] += row
    return ll, grad, hess


def _merge_sums(batches):
    """Add (g, ll, grad, hess) partial rows into one row per outcome."""
    acc = {}
    for pdf in batches:
        for g, ll, grad, hess in zip(pdf["g"], pdf["ll"], pdf["grad"], pdf["hess"]):
            grad = None if grad is None else np.asarray(grad, dtype=np.float64)
            hess = None if hess is None else np.asarray(hess, dtype=np.float64)
            if g in acc:
                a_ll, a_g, a_h = acc[g]
                acc[g] = (a_ll + ll, None if grad is None or a_g is None else a_g + grad,
                          None if hess is None or a_h is None else a_h + hess)
            else:
                acc[g] = (ll, grad, hess)
    if acc:
        yield pd.DataFrame({
            "g": list(acc),
            "ll": [v[0] for v in acc.values()],
            "grad": [None if v[1] is None else v[1].tolist() for v in acc.values()],
            "hess": [None if v[2] is None else v[2].tolist() for v in acc.values()],
        })


def _pass(data: DataFrame, params: dict, remaps: dict, derivatives: bool) -> dict:
    """One distributed pass over the stacked rows of every outcome still being fitted.

    ``params`` maps an outcome to its (theta, beta); each partition returns,
    per outcome, its summed log-likelihood and, when asked, gradient and
    Hessian. The pieces are added on the executors in a tree, then on the driver.
    """
    shipped = {g: (list(map(float, th)), list(map(float, bt))) for g, (th, bt) in params.items()}
    ranks = {g: np.array([remaps[g].get(r, -1) for r in range(max(remaps[g]) + 1)]) for g in params}
    columns = [c for c in data.columns if c.startswith("_x")]

    def per_partition(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for g, sub in pdf.groupby("_g"):
                if g not in shipped:
                    continue
                th, bt = shipped[g]
                y = ranks[g][sub["_r"].to_numpy()]
                x = sub[columns[: len(bt)]].to_numpy(np.float64)
                ll, grad, hess = partition_terms(y, x, np.array(th), np.array(bt), derivatives)
                if g in acc:
                    a_ll, a_g, a_h = acc[g]
                    acc[g] = (a_ll + ll, None if grad is None else a_g + grad, None if hess is None else a_h + hess)
                else:
                    acc[g] = (ll, grad, hess)
        if acc:
            yield pd.DataFrame({
                "g": list(acc),
                "ll": [v[0] for v in acc.values()],
                "grad": [None if v[1] is None else v[1].tolist() for v in acc.values()],
                "hess": [None if v[2] is None else v[2].ravel().tolist() for v in acc.values()],
            })

    schema = "g string, ll double, grad array<double>, hess array<double>"
    out: dict = {}
    for r in tree_collect(data.mapInPandas(per_partition, schema), _merge_sums, schema):
        g = r["g"]
        dim = len(params[g][0]) + len(params[g][1])
        grad = None if r["grad"] is None else np.array(r["grad"])
        hess = None if r["hess"] is None else np.array(r["hess"]).reshape(dim, dim)
        if g in out:
            ll, a_g, a_h = out[g]
            out[g] = (ll + r["ll"], None if grad is None or a_g is None else a_g + grad,
                      None if hess is None or a_h is None else a_h + hess)
        else:
            out[g] = (r["ll"], grad, hess)
    return out


def fit_ordinal_many(
    df: DataFrame,
    specs: dict[str, tuple[str, Sequence[str]]],
    levels: Sequence[str],
    max_iter: int = 50,
    tol: float = 1e-9,
    standardize: bool = True,
) -> dict[str, dict]:
    """Fit one proportional-odds model per outcome, all outcomes sharing each pass over the rows.

    ``specs`` maps an outcome name to (label column, predictor columns). Each
    outcome uses its own complete cases; levels no row takes are dropped so
    the thresholds stay identified. Predictors are standardised with the
    frame's means and standard deviations (undone on the way out). Returns,
    per outcome, thresholds, coefficients, standard errors from the inverse
    observed information, Wald p-values, the log-likelihood and whether the
    iterations converged.
    """
    all_terms = sorted({c for _, terms in specs.values() for c in terms})
    centre, scale = {c: 0.0 for c in all_terms}, {c: 1.0 for c in all_terms}
    if standardize and all_terms:
        stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in all_terms],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in all_terms]).first()
        for c in all_terms:
            centre[c] = float(stats[f"m_{c}"] or 0.0)
            scale[c] = float(stats[f"s_{c}"] or 1.0) or 1.0
    level_arr = F.array(*[F.lit(v) for v in levels])
    most = max((len(terms) for _, terms in specs.values()), default=0)
    rows = []
    for name, (label, terms) in specs.items():
        ok = F.array_position(level_arr, F.col(label)) > 0
        for c in terms:
            ok = ok & F.col(c).isNotNull()
        rows.append(F.struct(
            F.lit(name).alias("_g"),
            (F.array_position(level_arr, F.col(label)).cast("int") - 1).alias("_r"),
            *[((F.col(terms[i]).cast("double") - centre[terms[i]]) / scale[terms[i]] if i < len(terms) else F.lit(0.0)).alias(f"_x{i}")
              for i in range(most)],
            ok.alias("_ok"),
        ))
    data = df.select(F.inline(F.array(*rows))).where(F.col("_ok")).drop("_ok").persist()
    counts: dict = {}
    for r in data.groupBy("_g", "_r").count().collect():
        counts.setdefault(r["_g"], {})[r["_r"]] = r["count"]
    remaps, params, state = {}, {}, {}
    for name, (_, terms) in specs.items():
        present = sorted(counts.get(name, {}))
        remaps[name] = {r: i for i, r in enumerate(present)}
        n = sum(counts.get(name, {}).values())
        n_cut = max(len(present) - 1, 0)
        cum = np.cumsum([counts[name][r] for r in present])[:-1] / max(n, 1) if present else np.zeros(0)
        theta = np.log(cum / (1 - cum)) if n_cut else np.zeros(0)
        state[name] = {"n": n, "present": present, "n_cut": n_cut, "converged": False, "it": 0}
        if n_cut and n:
            params[name] = (theta, np.zeros(len(terms)))
    current = _pass(data, params, remaps, True)
    active = set(params)
    for _ in range(max_iter):
        if not active:
            break
        steps = {}
        for g in active:
            _, grad, hess = current[g]
            try:
                steps[g] = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                steps[g] = np.linalg.lstsq(hess, grad, rcond=None)[0]
        size = {g: 1.0 for g in active}
        pending = set(active)
        accepted = {}
        while pending:
            trial = {}
            for g in list(pending):
                n_cut = state[g]["n_cut"]
                th = params[g][0] - size[g] * steps[g][:n_cut]
                bt = params[g][1] - size[g] * steps[g][n_cut:]
                if np.all(np.diff(th) > 0):
                    trial[g] = (th, bt)
                else:
                    size[g] /= 2
            if trial:
                lls = _pass(data, trial, remaps, False)
                for g, p in trial.items():
                    ll = lls.get(g, (-np.inf,))[0]
                    if math.isfinite(ll) and ll >= current[g][0] - 1e-12:
                        accepted[g] = p
                        pending.discard(g)
                    else:
                        size[g] /= 2
            for g in list(pending):
                if size[g] < 1e-8:
                    pending.discard(g)
        if not accepted:
            break
        previous = {g: current[g][0] for g in accepted}
        params.update(accepted)
        fresh = _pass(data, {g: params[g] for g in accepted}, remaps, True)
        current.update(fresh)
        for g in accepted:
            state[g]["it"] += 1
            ll, grad, _ = current[g]
            n = state[g]["n"]
            if abs(ll - previous[g]) < tol * (abs(ll) + tol) and np.max(np.abs(grad)) < 1e-6 * max(n, 1):
                state[g]["converged"] = True
                active.discard(g)
        active &= set(accepted)
    data.unpersist()
    fits = {}
    for name, (_, terms) in specs.items():
        st = state[name]
        if name not in params:
            fits[name] = {"names": list(terms), "beta": [float("nan")] * len(terms),
                          "std_err": [float("nan")] * len(terms), "p_value": [float("nan")] * len(terms),
                          "theta": [], "levels": [levels[i] for i in st["present"]], "n": st["n"],
                          "converged": False, "iterations": 0, "loglik": float("nan")}
            continue
        theta, beta = params[name]
        ll, _, hess = current[name]
        n_cut = st["n_cut"]
        sd = np.array([scale[c] for c in terms])
        mu = np.array([centre[c] for c in terms])
        # Back to raw units: beta = beta_s / sd and theta = theta_s + mu' beta; the covariance follows.
        jac = np.eye(n_cut + len(terms))
        jac[n_cut:, n_cut:] = np.diag(1.0 / sd) if len(terms) else jac[n_cut:, n_cut:]
        jac[:n_cut, n_cut:] = (mu / sd)[None, :]
        raw = jac @ np.concatenate([theta, beta])
        cov = jac @ np.linalg.pinv(-hess) @ jac.T
        se = np.sqrt(np.maximum(np.diag(cov), 0.0))
        p_values = [z_two_sided_p(b / s) if s > 0 else float("nan") for b, s in zip(raw[n_cut:], se[n_cut:])]
        fits[name] = {
            "levels": [levels[i] for i in st["present"]],
            "theta": raw[:n_cut].tolist(),
            "theta_std_err": se[:n_cut].tolist(),
            "beta": raw[n_cut:].tolist(),
            "std_err": se[n_cut:].tolist(),
            "p_value": p_values,
            "loglik": ll,
            "n": st["n"],
            "iterations": st["it"],
            "converged": st["converged"],
            "names": list(terms),
        }
    return fits


def fit_ordinal(df: DataFrame, y: str, xs: Sequence[str], levels: Sequence[str], max_iter: int = 50,
                tol: float = 1e-9, standardize: bool = True) -> dict:
    """Fit one proportional-odds model of label column ``y`` (ordered by ``levels``) on ``xs``."""
    return fit_ordinal_many(df, {y: (y, list(xs))}, levels, max_iter, tol, standardize)[y]


ORDINAL_SCHEMA = T.StructType([
    T.StructField("var", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_err", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("odds_ratio", T.DoubleType()),
    T.StructField("significant", T.BooleanType()),
])


def ordinal_term_rows(spark: SparkSession, fit: dict, terms: Sequence[str], alpha: float = 0.01,
                      outcome: str | None = None) -> list[tuple]:
    rows = []
    for name, b, s, p in zip(fit["names"], fit["beta"], fit["std_err"], fit["p_value"]):
        if name in terms:
            rows.append(((outcome,) if outcome is not None else ()) + (
                name, float(b), float(s), float(p), float(math.exp(b)), bool(p < alpha)))
    return rows
