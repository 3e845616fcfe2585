"""Logistic regression by iteratively reweighted least squares on Spark aggregates.

The model frame is first compressed to one row per distinct (group, outcome,
covariate pattern) with a count -- for 0/1 flags and integer ages this is a
few thousand rows however many people there are -- and checkpointed.  Each
Newton step is then one aggregation over that frame that returns, for every
model being fitted, the weighted cross-products X'WX, the score X'(y - mu)
and the log-likelihood; the p x p solve happens on the Spark driver.

The sums are evaluated per partition with numpy (see ``partials``) so the
plan does not change between iterations.  Many models are fitted in lock-step
in the same pass: both cohorts, every
candidate of a backward-selection round, or every point of a likelihood
profile.  So the number of Spark jobs follows the number of Newton steps, not
the number of models.
"""

from __future__ import annotations

import math
import statistics
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohortlens.functions import distributions as dist
from cohortlens.operators.partials import FAR, drifting_terms, sum_over_partitions
from cohortlens.session import materialize

INTERCEPT = "(Intercept)"


class ConstantTermError(ValueError):
    """A model term takes a single value over the rows used."""


def compress(df: DataFrame, y: str, terms: list[str], group_col: str) -> DataFrame:
    """Distinct (group, y, terms...) patterns with their row count ``_n``; rows with a NULL are left out."""
    cols = [group_col, y, *terms]
    used = df.select(*cols).na.drop("any", subset=[y, *terms])
    return materialize(used.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")))


def check_not_constant(patterns: DataFrame, terms: list[str], group_col: str, groups: list) -> None:
    """Raise ``ConstantTermError`` naming any term constant within a group."""
    aggs = []
    for g in groups:
        for t in terms:
            v = F.when(F.col(group_col) == g, F.col(t))
            aggs.append((F.max(v) == F.min(v)).alias(f"{g}|{t}"))
    row = patterns.agg(*aggs).first()
    bad = [k for k, v in row.asDict().items() if v is True or v is None]
    if bad:
        names = ", ".join(sorted({k.split("|", 1)[1] for k in bad}))
        raise ConstantTermError(f"model term(s) constant over the rows used: {names}")


@dataclass
class Spec:
    """One logistic model: rows of ``group``; ``free`` coefficients; ``fixed`` ones held at a value."""

    key: object
    group: object
    free: list[str]
    fixed: dict[str, float] = field(default_factory=dict)


@dataclass
class Fit:
    """A fitted model.

    ``unbounded`` has -1 or 1 for a coefficient that runs to -inf or +inf and 0
    for the others; ``beta`` holds a far value there and ``cov`` zeros.
    """

    spec: Spec
    beta: np.ndarray
    cov: np.ndarray | None
    loglik: float
    n: int
    converged: bool
    unbounded: np.ndarray

    @property
    def deviance(self) -> float:
        return -2.0 * self.loglik

    @property
    def aic(self) -> float:
        return self.deviance + 2 * len(self.spec.free)

    def estimates(self) -> np.ndarray:
        """The coefficients, infinite where the likelihood only keeps rising."""
        return np.where(self.unbounded != 0, np.copysign(np.inf, self.unbounded), self.beta)

    def se(self) -> np.ndarray:
        se = np.sqrt(np.diag(self.cov)) if self.cov is not None else np.full(len(self.beta), np.nan)
        return np.where(self.unbounded != 0, np.nan, se)


def _x(term: str) -> Column:
    return F.lit(1.0) if term == INTERCEPT else F.col(term).cast("double")


def _eta(spec: Spec, beta: np.ndarray) -> Column:
    parts = [F.lit(float(b)) * _x(t) for t, b in zip(spec.free, beta)]
    parts += [F.lit(float(v)) * _x(t) for t, v in spec.fixed.items()]
    expr = parts[0] if parts else F.lit(0.0)
    for p in parts[1:]:
        expr = expr + p
    return expr


def _softplus(e: Column) -> Column:
    return F.greatest(e, F.lit(0.0)) + F.log1p(F.exp(-F.abs(e)))


def _design(pdf, spec: Spec) -> np.ndarray:
    cols = [np.ones(len(pdf)) if t == INTERCEPT else pdf[t].to_numpy(dtype=float) for t in spec.free]
    return np.column_stack(cols) if cols else np.zeros((len(pdf), 0))


def _offset(pdf, spec: Spec) -> np.ndarray:
    off = np.zeros(len(pdf))
    for t, v in spec.fixed.items():
        off += v * (1.0 if t == INTERCEPT else pdf[t].to_numpy(dtype=float))
    return off


def _newton_sums(specs: list[Spec], betas: dict, y: str, group_col: str):
    """Per batch: for each spec, [loglik, n, score (p), X'WX upper triangle]."""

    def fn(pdf):
        out = []
        g = pdf[group_col].to_numpy()
        for s in specs:
            m = g == s.group
            sub = pdf[m]
            p = len(s.free)
            if not len(sub):
                out.append(np.zeros(2 + p + p * (p + 1) // 2))
                continue
            x = _design(sub, s)
            n = sub["_n"].to_numpy(dtype=float)
            yv = sub[y].to_numpy(dtype=float)
            eta = x @ betas[s.key] + _offset(sub, s)
            mu = 0.5 * (1.0 + np.tanh(0.5 * eta))
            ll = np.sum(n * (yv * eta - np.logaddexp(0.0, eta)))
            w = n * mu * (1.0 - mu)
            u = x.T @ (n * (yv - mu))
            h = (x * w[:, None]).T @ x
            iu = np.triu_indices(p)
            out.append(np.concatenate([[ll, n.sum()], u, h[iu]]))
        return np.concatenate(out) if out else np.zeros(0)

    return fn


def fit_batch(
    patterns: DataFrame,
    specs: list[Spec],
    y: str,
    group_col: str,
    max_iter: int = 50,
    tol: float = 1e-10,
    start: dict | None = None,
    infinite: dict | None = None,
) -> dict[object, Fit]:
    """Fit every spec by Newton-Raphson; one pass over ``patterns`` per step.

    By the key of a spec, ``start`` has coefficients to begin with instead of
    zeros, and ``infinite`` the directions of those known to run to infinity.
    """
    beta = {s.key: (np.array(start[s.key], float) if start and s.key in start else np.zeros(len(s.free))) for s in specs}
    # directions of coefficients that run to infinity
    gone = {s.key: infinite[s.key] if infinite else np.zeros(len(s.free)) for s in specs}
    spans = _spans(patterns, specs, group_col)
    last: dict[object, tuple] = {}  # log-likelihood and coefficients of the last step that raised it
    done: dict[object, Fit] = {}
    for it in range(max_iter + 1):
        active = [s for s in specs if s.key not in done]
        if not active:
            break
        sizes = [2 + len(s.free) + len(s.free) * (len(s.free) + 1) // 2 for s in active]
        sums = sum_over_partitions(
            patterns.select(group_col, y, "_n", *sorted({t for s in active for t in [*s.free, *s.fixed] if t != INTERCEPT})),
            _newton_sums(active, {s.key: beta[s.key] for s in active}, y, group_col),
            sum(sizes),
        )
        pos = 0
        for s, size in zip(active, sizes):
            v = sums[pos:pos + size]
            pos += size
            p = len(s.free)
            ll, n = float(v[0]), int(round(v[1]))
            u = v[2:2 + p]
            h = np.zeros((p, p))
            h[np.triu_indices(p)] = v[2 + p:]
            h = h + np.triu(h, 1).T
            used = gone[s.key] == 0
            cov = np.zeros((p, p))
            try:
                cov[np.ix_(used, used)] = np.linalg.inv(h[np.ix_(used, used)])
            except np.linalg.LinAlgError:
                cov = None
            old, at = last.get(s.key, (None, None))
            converged = old is not None and cov is not None and abs(-2 * ll + 2 * old) / (abs(-2 * ll) + 0.1) < tol
            if old is not None and not converged and (cov is None or not ll >= old) and it < max_iter:
                # the step went too far: halve it
                beta[s.key] = (beta[s.key] + at) / 2
                continue
            width = np.array([1.0 if t == INTERCEPT else spans[(s.group, t)] for t in s.free])
            runs = np.zeros(p) if cov is None else drifting_terms(cov @ u, cov, width)
            converged = converged and not runs.any()
            if converged or p == 0 or it >= max_iter or cov is None:
                if not converged and p:
                    raise RuntimeError(f"logistic model of {s.key} did not converge in {it} steps")
                done[s.key] = Fit(s, beta[s.key].copy(), cov, ll, n, converged or p == 0, gone[s.key])
                continue
            last[s.key] = ll, beta[s.key]
            gone[s.key] = np.where(runs != 0, runs, gone[s.key])
            beta[s.key] = np.where(runs != 0, runs * FAR / width, beta[s.key] + cov @ u)
    return done


def _spans(patterns: DataFrame, specs: list[Spec], group_col: str) -> dict[tuple, float]:
    """{(group, term): largest minus smallest value}."""
    terms = sorted({t for s in specs for t in s.free if t != INTERCEPT})
    if not terms:
        return {}
    rows = patterns.groupBy(group_col).agg(*[(F.max(t) - F.min(t)).cast("double").alias(t) for t in terms]).collect()
    return {(r[group_col], t): r[t] for r in rows for t in terms}


def coefficient_rows(fit: Fit) -> list[tuple]:
    """(term, estimate, std_error, z, p) for each free coefficient."""
    se = fit.se()
    out = []
    for t, b, s in zip(fit.spec.free, fit.estimates(), se):
        z = b / s if s and not math.isnan(s) and s > 0 else None
        out.append((t, float(b), float(s), z, dist.normal_two_sided(z) if z is not None else None))
    return out


def backward_step(patterns: DataFrame, groups: list, terms: list[str], y: str, group_col: str) -> dict:
    """Backward selection by AIC for each group; returns {group: final Fit}.

    Every candidate of a round, for every group still selecting, is fitted in
    the same passes over the pattern frame.
    """
    full = fit_batch(patterns, [Spec(g, g, [INTERCEPT, *terms]) for g in groups], y, group_col)
    current = {g: full[g] for g in groups}
    kept = {g: list(terms) for g in groups}
    active = [g for g in groups if kept[g]]
    while active:
        specs = [
            Spec((g, t), g, [INTERCEPT, *[k for k in kept[g] if k != t]])
            for g in active for t in kept[g]
        ]
        start, infinite = {}, {}
        for s in specs:
            larger = current[s.group]
            at = [larger.spec.free.index(t) for t in s.free]
            # An infinite intercept may turn finite without the term, so everything is sought anew.
            anew = larger.unbounded[0] != 0
            start[s.key] = np.zeros(len(at)) if anew else larger.beta[at]
            infinite[s.key] = np.zeros(len(at)) if anew else larger.unbounded[at]
        fits = fit_batch(patterns, specs, y, group_col, start=start, infinite=infinite)
        still = []
        for g in active:
            cands = [fits[(g, t)] for t in kept[g]]
            best = min(cands, key=lambda f: f.aic)
            if best.aic < current[g].aic - 1e-9:
                kept[g].remove(best.spec.key[1])
                current[g] = best
                if kept[g]:
                    still.append(g)
        active = still
    return current


@dataclass
class _Search:
    """The search for one profile limit; ``inner`` and ``outer`` are (value, root of the rise in deviance)."""

    side: int
    b: float
    step: float
    inner: tuple[float, float]
    outer: tuple[float, float] | None = None
    last: str = ""

    def move(self, root: float, target: float) -> bool:
        """Take in the result at ``b`` and choose the next value; true once ``b`` is the limit."""
        if abs(root - target) < 1e-7:
            return True
        where = "outer" if root > target else "inner"
        setattr(self, where, (self.b, root))
        if self.outer is None:
            self.step *= 2
            self.b += self.side * self.step
            return False
        (b0, r0), (b1, r1) = self.inner, self.outer
        # the root is nearly a straight line in b; halve when one end stays put
        share = 0.5 if where == self.last else (target - r0) / (r1 - r0)
        self.last = "" if where == self.last else where
        self.b = b0 + share * (b1 - b0)
        return abs(b1 - b0) < 1e-10 * max(1.0, abs(b1))


def profile_limits(
    patterns: DataFrame,
    fits: list[Fit],
    y: str,
    group_col: str,
    threshold: float = 3.841459,
    max_rounds: int = 100,
) -> dict[tuple, tuple[float | None, float | None]]:
    """Profile-likelihood limits {(model key, term): (lower, upper)} of every coefficient of ``fits``.

    A limit is the value at which the deviance minimised with the coefficient
    held there exceeds the minimum by ``threshold``.  The profile deviance is
    convex, so it exists on every side to which the estimate does not run off;
    there it is None.  All searches advance together, one batch of constrained
    fits per round.
    """
    target = math.sqrt(threshold)
    models = {f.spec.key: f for f in fits}
    searches, limits, warm = {}, {}, {}
    for f in fits:
        for j, (t, se) in enumerate(zip(f.spec.free, f.se())):
            at = float(f.beta[j])
            for side in (-1, 1):
                key = (f.spec.key, t, side)
                if f.unbounded[j] == side:
                    limits[key] = None
                    continue
                # an estimate that runs off the other way is searched from zero
                step = target * float(se) if se > 0 else 1.0
                searches[key] = _Search(side, at + side * step if se > 0 else 0.0, step, (at, 0.0))
                warm[key] = np.delete(np.where(f.unbounded != 0, 0.0, f.beta), j)
    for _ in range(max_rounds):
        if not searches:
            break
        specs = []
        for (k, t, side), search in searches.items():
            spec = models[k].spec
            specs.append(Spec((k, t, side), spec.group, [x for x in spec.free if x != t], {**spec.fixed, t: search.b}))
        for key, f in fit_batch(patterns, specs, y, group_col, start=warm).items():
            warm[key] = np.where(f.unbounded != 0, 0.0, f.beta)
            root = math.sqrt(max(f.deviance - models[key[0]].deviance, 0.0))
            if searches[key].move(root, target):
                limits[key] = searches.pop(key).b
    if searches:
        raise RuntimeError(f"no profile limit found in {max_rounds} rounds for {sorted(searches, key=repr)}")
    return {(f.spec.key, t): (limits[(f.spec.key, t, -1)], limits[(f.spec.key, t, 1)]) for f in fits for t in f.spec.free}


def diagnostics(df: DataFrame, fit: Fit, y: str) -> DataFrame:
    """Per-row fitted value, deviance and Pearson residuals, leverage and Cook's distance.

    Coefficients and the inverse information enter as literals, so this is a
    projection over the rows with no Python code and no shuffle.
    """
    s = fit.spec
    eta = _eta(s, fit.beta)
    mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    yv = F.col(y).cast("double")
    p = len(s.free)
    xs = [_x(t) for t in s.free]
    quad = None
    for a in range(p):
        for b in range(p):
            term = F.lit(float(fit.cov[a, b])) * xs[a] * xs[b]
            quad = term if quad is None else quad + term
    w = mu * (F.lit(1.0) - mu)
    ll_i = yv * eta - _softplus(eta)
    dev = F.signum(yv - mu) * F.sqrt(F.lit(-2.0) * ll_i)
    pearson = (yv - mu) / F.sqrt(w)
    lev = w * quad
    cooks = pearson * pearson * lev / (F.lit(float(p)) * (F.lit(1.0) - lev) ** 2)
    return df.select(
        "*", mu.alias("mu"), dev.alias("dev_resid"), pearson.alias("pearson_resid"),
        lev.alias("leverage"), cooks.alias("cooks_distance"),
    )


#: Positions that one row unfolds to at most.
_BLOCK = 1 << 16


@F.pandas_udf(DoubleType())
def _normal_quantile(p: pd.Series) -> pd.Series:
    return pd.Series(map(statistics.NormalDist().inv_cdf, p), dtype=float)


def qq_points(patterns: DataFrame, fits: dict[object, Fit], y: str, group_col: str) -> DataFrame:
    """Normal Q-Q plot of the standardised deviance residuals of each group's model.

    ``patterns`` is the compressed frame the models were fitted to.  One row for
    each of its rows: ``position`` from 1 in order of residual, the residual as
    ``sample`` and the normal quantile of (position - 0.5) / n as
    ``theoretical``.  Where coefficients are infinite, rows whose fitted
    probability runs to 0 or 1 have residual 0.

    Rows with equal covariates have equal residuals, so only patterns are sorted.
    """
    parts = []
    for group, fit in fits.items():
        rows = diagnostics(patterns.filter(F.col(group_col) == group), fit, y)
        certain = F.lit(bool(fit.unbounded.any())) & (F.least("mu", 1 - F.col("mu")) < math.exp(-FAR / 2))
        residual = F.when(certain, 0.0).otherwise(F.col("dev_resid") / F.sqrt(1 - F.col("leverage")))
        parts.append(rows.select(group_col, "_n", residual.alias("sample"), F.lit(fit.n).cast("long").alias("n")))
    upto = Window.partitionBy(group_col).orderBy("sample").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = reduce(DataFrame.unionByName, parts).withColumn("end", F.sum("_n").over(upto))
    blocks = ends.withColumn("from", F.explode(F.sequence(F.col("end") - F.col("_n") + 1, "end", F.lit(_BLOCK))))
    places = blocks.withColumn("position", F.explode(F.sequence("from", F.least(F.col("from") + _BLOCK - 1, "end"))))
    # Taken from the nearer end, so that the quantiles are symmetric to the last digit.
    mirrored = F.col("position") * 2 > F.col("n")
    from_end = F.when(mirrored, F.col("n") + 1 - F.col("position")).otherwise(F.col("position"))
    quantile = _normal_quantile((from_end - 0.5) / F.col("n"))
    return places.select(
        group_col, "position", F.when(mirrored, -quantile).otherwise(quantile).alias("theoretical"), "sample"
    )
