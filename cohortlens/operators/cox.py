"""Cox proportional-hazards regression with Efron ties, on Spark partial sums.

The analysis frame is compressed to distinct (time, event, covariates)
patterns with counts and checkpointed.  Each Newton step is one pass: every partition bins its patterns
by the distinct event time that opens their risk interval and returns, per
bin, the sums of w = exp(x'b), w*x and w*x*x' over all rows and over event
rows, plus the event count and the event sums of x and x'b.  The per-partition
bins are summed by (model, bin) in a Spark aggregation, so the Spark driver
receives one row per model and distinct event day -- not one array per
partition -- and there reverse cumulative sums give the risk sets and the
Efron terms give log partial likelihood, score and information.

Several models (the candidates of a selection round) are fitted in the same
passes.  A coefficient that runs to infinity is set far out and left there, so
that the others take the values they approach.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.operators.partials import FAR, drifting_terms
from cohortlens.session import materialize


class ConstantTermError(ValueError):
    """A model term takes a single value over the rows used."""


class NoEventsError(ValueError):
    """None of the rows used has an event."""


@dataclass
class CoxData:
    """Compressed survival patterns and the distinct event times."""

    patterns: DataFrame
    terms: list[str]
    event_times: np.ndarray
    means: np.ndarray
    n_rows: int
    n_events: int
    spans: np.ndarray  # largest minus smallest value of each term


def prepare(df: DataFrame, time_col: str, event_col: str, terms: list[str], entry_col: str | None = None) -> CoxData:
    """Compress the rows with a known time to patterns; fail on a constant term.

    With ``entry_col`` a row is at risk only after its entry time.  It then also
    counts with the opposite sign at its entry, which takes it out of the risk
    sets of all earlier events.
    """
    used = df.select(
        F.col(time_col).cast("double").alias("_t"),
        F.coalesce(F.col(event_col).cast("int"), F.lit(0)).alias("_e"),
        F.lit(1.0).alias("_n"),
        *([F.col(entry_col).cast("double").alias("_entry")] if entry_col else []),
        *[F.col(t).cast("double").alias(t) for t in terms],
    ).filter(F.col("_t").isNotNull())
    if entry_col:
        entries = used.select(F.col("_entry").alias("_t"), F.lit(0).alias("_e"), F.lit(-1.0).alias("_n"), *terms)
        used = used.drop("_entry").unionByName(entries)
    pats = used.groupBy("_t", "_e", F.signum("_n").alias("_side"), *terms).agg(F.sum("_n").alias("_n"))
    pats = materialize(pats)
    stats = pats.filter("_side > 0").agg(
        F.sum("_n").alias("n"),
        F.sum(F.col("_n") * F.col("_e")).alias("d"),
        *[(F.sum(F.col("_n") * F.col(t)) / F.sum("_n")).alias(f"m_{t}") for t in terms],
        *[(F.max(t) - F.min(t)).alias(f"c_{t}") for t in terms],
    ).first()
    const = [t for t in terms if not stats[f"c_{t}"]]
    if const:
        raise ConstantTermError(f"Cox model term(s) constant over the rows used: {', '.join(const)}")
    times = np.array(
        sorted(r._t for r in pats.filter(F.col("_e") == 1).select("_t").distinct().collect()), dtype=float
    )
    if not len(times):
        raise NoEventsError("the Cox model cannot be fitted: no row used has an event")
    means = np.array([stats[f"m_{t}"] for t in terms], dtype=float)
    spans = np.array([stats[f"c_{t}"] for t in terms], dtype=float)
    return CoxData(pats, list(terms), times, means, int(stats["n"] or 0), int(stats["d"] or 0), spans)


def _layout(p: int) -> tuple[int, np.ndarray]:
    iu = np.triu_indices(p)
    # per bin: A0, A1(p), A2(tri), E0, E1(p), E2(tri), d, sx(p), sxb
    return 1 + p + len(iu[0]) + 1 + p + len(iu[0]) + 1 + p + 1, iu


def _bin_sums(models: list[tuple[list[int], np.ndarray]], all_terms: list[str], means, event_times):
    """Per Arrow batch: per model, per event-time bin, the sums Efron needs."""
    nb = len(event_times)

    def fn(pdf):
        t = pdf["_t"].to_numpy(dtype=float)
        e = pdf["_e"].to_numpy(dtype=float)
        n = pdf["_n"].to_numpy(dtype=float)
        xall = pdf[all_terms].to_numpy(dtype=float) - means
        # bin = last event time <= t (rows before the first event time are in no risk set)
        b = np.searchsorted(event_times, t, side="right") - 1
        keep = b >= 0
        out = []
        for idx, beta in models:
            p = len(idx)
            size, iu = _layout(p)
            acc = np.zeros((nb, size))
            if keep.any():
                x = xall[keep][:, idx]
                bb, ee, nn = b[keep], e[keep], n[keep]
                lp = x @ beta
                w = np.exp(lp) * nn
                xx = (x[:, iu[0]] * x[:, iu[1]])
                ev = ee * nn
                cols = [
                    w[:, None], w[:, None] * x, w[:, None] * xx,
                    (w * ee)[:, None], (w * ee)[:, None] * x, (w * ee)[:, None] * xx,
                    ev[:, None], ev[:, None] * x, (ev * lp)[:, None],
                ]
                vals = np.hstack(cols)
                np.add.at(acc, bb, vals)
            out.append(acc.ravel())
        return np.concatenate(out)

    return fn


def _efron(acc: np.ndarray, p: int):
    """Log partial likelihood, score and information from per-bin sums."""
    size, iu = _layout(p)
    o = 0
    a0 = acc[:, o]; o += 1
    a1 = acc[:, o:o + p]; o += p
    a2t = acc[:, o:o + len(iu[0])]; o += len(iu[0])
    e0 = acc[:, o]; o += 1
    e1 = acc[:, o:o + p]; o += p
    e2t = acc[:, o:o + len(iu[0])]; o += len(iu[0])
    d = acc[:, o]; o += 1
    sx = acc[:, o:o + p]; o += p
    sxb = acc[:, o]
    r0 = np.cumsum(a0[::-1])[::-1]
    r1 = np.cumsum(a1[::-1], axis=0)[::-1]
    r2t = np.cumsum(a2t[::-1], axis=0)[::-1]
    ll = 0.0
    u = np.zeros(p)
    info = np.zeros((p, p))
    for k in range(len(d)):
        dk = int(round(d[k]))
        if dk == 0:
            continue
        r2 = np.zeros((p, p)); r2[iu] = r2t[k]; r2 = r2 + np.triu(r2, 1).T
        q2 = np.zeros((p, p)); q2[iu] = e2t[k]; q2 = q2 + np.triu(q2, 1).T
        ll += sxb[k]
        u += sx[k]
        fr = np.arange(dk) / dk
        z0 = r0[k] - fr * e0[k]
        ll -= np.log(z0).sum()
        z1 = r1[k][None, :] - fr[:, None] * e1[k][None, :]
        u -= (z1 / z0[:, None]).sum(axis=0)
        m = z1 / z0[:, None]
        info += sum((r2 - f * q2) / z for f, z in zip(fr, z0)) - m.T @ m
    return ll, u, info


@dataclass
class CoxFit:
    """A fitted model.

    ``unbounded`` has -1 or 1 for a coefficient that runs to -inf or +inf and 0
    for the others; ``beta`` holds a far value there and ``cov`` zeros.
    """

    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray
    loglik: float
    loglik0: float
    score0: np.ndarray
    info0: np.ndarray
    iterations: int
    unbounded: np.ndarray | None = None

    def __post_init__(self):
        if self.unbounded is None:
            self.unbounded = np.zeros(len(self.terms))

    @property
    def aic(self) -> float:
        return -2 * self.loglik + 2 * len(self.terms)

    def estimates(self) -> np.ndarray:
        """The coefficients, infinite where the likelihood only keeps rising."""
        return np.where(self.unbounded != 0, np.copysign(np.inf, self.unbounded), self.beta)

    def se(self) -> np.ndarray:
        se = np.sqrt(np.diag(self.cov))
        return np.where(self.unbounded != 0, np.nan, se)


def _sums(data: CoxData, models: list[tuple[list[int], np.ndarray]]):
    """Per model, the (event bins x sums) array of one Newton step.

    Each partition accumulates its bins with numpy and emits one array per
    (model, non-empty bin); the arrays of a bin are added in a second pass, so the
    driver receives one row per model and event bin however many partitions there are.
    """
    nb = len(data.event_times)
    sizes = [_layout(len(idx))[0] for idx, _ in models]
    if not models or nb == 0:
        return [np.zeros((nb, size)) for size in sizes]
    fn = _bin_sums(models, data.terms, data.means, data.event_times)

    def of_partition(batches):
        acc = sum((fn(pdf) for pdf in batches if len(pdf)), 0)
        if np.ndim(acc):
            ends = np.cumsum([nb * size for size in sizes])[:-1]
            for m, block in enumerate(np.split(acc, ends)):
                block = block.reshape(nb, -1)
                used = np.flatnonzero(block.any(axis=1))
                yield pd.DataFrame({"model": np.int32(m), "bin": used.astype("int32"), "sums": list(block[used])})

    def of_bin(batches):
        total = {}
        for pdf in batches:
            for m, b, sums in zip(pdf["model"], pdf["bin"], pdf["sums"]):
                total[m, b] = total[m, b] + sums if (m, b) in total else sums
        yield pd.DataFrame([(m, b, sums) for (m, b), sums in total.items()], columns=["model", "bin", "sums"])

    schema = "model int, bin int, sums array<double>"
    per_bin = data.patterns.mapInPandas(of_partition, schema).repartition("bin").mapInPandas(of_bin, schema)
    out = [np.zeros((nb, size)) for size in sizes]
    for m, b, sums in per_bin.collect():
        out[m][b] = sums
    return out


def fit_many(
    data: CoxData, term_sets: list[list[str]], max_iter: int = 30, eps: float = 1e-9, larger: CoxFit | None = None
) -> list[CoxFit]:
    """Fit several Cox models (subsets of ``data.terms``) together by Newton-Raphson with step halving.

    The steps begin at zero, or at the estimates of ``larger``, a fitted model
    that has all the terms of each.  A coefficient that is infinite there is so
    in the smaller models too.
    """
    idxs = [[data.terms.index(t) for t in ts] for ts in term_sets]
    beta = [np.zeros(len(i)) for i in idxs]
    gone = [np.zeros(len(i)) for i in idxs]  # directions of the coefficients that run to infinity
    state = [None] * len(idxs)
    first = [None] * len(idxs)
    if larger is not None:
        for k, ts in enumerate(term_sets):
            at = [larger.terms.index(t) for t in ts]
            beta[k], gone[k] = larger.beta[at], larger.unbounded[at]
            # With all coefficients zero, the sums of a term do not depend on the others.
            first[k] = larger.loglik0, larger.score0[at], larger.info0[np.ix_(at, at)]
    done = [False] * len(idxs)
    its = [0] * len(idxs)
    for _ in range(max_iter + 1):
        act = [k for k in range(len(idxs)) if not done[k]]
        if not act:
            break
        accs = _sums(data, [(idxs[k], beta[k]) for k in act])
        for k, acc in zip(act, accs):
            ll, u, info = _efron(acc, len(idxs[k]))
            if first[k] is None:
                first[k] = (ll, u, info)
            prev = state[k]
            if prev is not None and ll < prev[0] - 1e-12 * max(1.0, abs(ll)) and its[k] < max_iter:
                # the step lowered the likelihood: halve it towards the previous estimate
                beta[k] = (beta[k] + prev[3]) / 2
                its[k] += 1
                continue
            state[k] = (ll, u, info, beta[k].copy())
            cov = _inverse(info, gone[k] == 0)
            step = cov @ u
            spans = data.spans[idxs[k]]
            runs = drifting_terms(step, cov, spans)
            settled = prev is not None and abs(ll - prev[0]) <= eps * abs(prev[0]) + 1e-12
            if len(idxs[k]) == 0 or its[k] >= max_iter or (settled and not runs.any()):
                done[k] = True
                continue
            gone[k] = np.where(runs != 0, runs, gone[k])
            beta[k] = np.where(runs != 0, runs * FAR / spans, beta[k] + step)
            its[k] += 1
    fits = []
    for k, ts in enumerate(term_sets):
        ll, u, info, b = state[k]
        if its[k] >= max_iter:
            widest = ts[int(np.argmax(np.abs(b)))]
            raise RuntimeError(f"Cox model did not converge in {max_iter} steps; {widest} drifts furthest")
        l0, u0, i0 = first[k]
        fits.append(CoxFit(list(ts), b, _inverse(info, gone[k] == 0), ll, l0, u0, i0, its[k], gone[k]))
    return fits


def _inverse(info: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Inverse of the information over the ``used`` terms, with zeros for the others."""
    cov = np.zeros_like(info)
    cov[np.ix_(used, used)] = np.linalg.inv(info[np.ix_(used, used)])
    return cov


def coef_rows(fit: CoxFit) -> list[tuple]:
    se = fit.se()
    rows = []
    for t, b, s in zip(fit.terms, fit.estimates(), se):
        z = b / s
        p = None if math.isnan(z) else dist.normal_two_sided(z)
        rows.append((t, float(b), _safe_exp(b), float(s), float(z), p))
    return rows


def _safe_exp(x: float) -> float:
    try:
        return math.exp(x)
    except OverflowError:
        return math.inf


def global_tests(fit: CoxFit) -> list[tuple]:
    p = len(fit.terms)
    lr = 2 * (fit.loglik - fit.loglik0)
    wald = float(fit.beta @ np.linalg.pinv(fit.cov, hermitian=True) @ fit.beta)
    score = float(fit.score0 @ np.linalg.solve(fit.info0, fit.score0))
    return [
        ("likelihood_ratio", lr, p, dist.chi2_sf(lr, p)),
        ("wald", wald, p, dist.chi2_sf(wald, p)),
        ("score", score, p, dist.chi2_sf(score, p)),
    ]


def backward_step(data: CoxData, terms: list[str]) -> CoxFit:
    """Backward elimination by AIC = -2 logPL + 2 p; all candidates of a round fitted together."""
    current = fit_many(data, [terms])[0]
    kept = list(terms)
    while kept:
        cands = [[t for t in kept if t != drop] for drop in kept]
        fits = fit_many(data, cands, larger=current)
        aics = [f.aic if f.terms else -2 * f.loglik for f in fits]
        j = int(np.argmin(aics))
        if aics[j] < current.aic - 1e-9:
            kept = cands[j]
            current = fits[j]
        else:
            break
    return current


def linear_predictor(fit: CoxFit):
    expr = F.lit(0.0)
    for t, b in zip(fit.terms, fit.beta):
        expr = expr + F.lit(float(b)) * F.col(t).cast("double")
    return expr


def risk_within(data: CoxData, fit: CoxFit, days: float) -> Column:
    """Predicted probability of the event by time ``days``, as a column over the model's terms.

    The baseline hazard adds up, over the event times so far, what each event
    weighs against all rows at risk, with ties shared out as in the fit.
    """
    at = [data.terms.index(t) for t in fit.terms]
    sums, p = _sums(data, [(at, fit.beta)])[0], len(at)
    _, pairs = _layout(p)
    # The first column has the weights of all rows of a bin; those of its event rows, and their number, follow.
    first_event = 1 + p + len(pairs[0])
    at_risk = np.cumsum(sums[::-1, 0])[::-1]
    hazard = 0.0
    for k in np.flatnonzero(data.event_times <= days):
        d = int(round(sums[k, 2 * first_event]))
        hazard += (1 / (at_risk[k] - sums[k, first_event] * np.arange(d) / d)).sum()
    centred = linear_predictor(fit) - float(fit.beta @ data.means[at])
    return -F.expm1(-float(hazard) * F.exp(centred))


def concordance(data: CoxData, fit: CoxFit) -> float | None:
    """Share of comparable pairs ordered correctly by the linear predictor (ties count 1/2).

    A pair is comparable when the shorter time has the event.  Patterns are
    reduced to distinct (time, predictor) cells and dealt into ranges of the
    predictor.  Pairs within a range are counted by its task; for pairs across
    ranges the rows at each distinct time of the lower ranges are enough.
    """
    cells = materialize(
        data.patterns.filter("_side > 0")
        .select(F.col("_t").alias("t"), linear_predictor(fit).alias("lp"), F.col("_n").alias("n"), (F.col("_n") * F.col("_e")).alias("d"))
        .groupBy("t", "lp").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
        .repartitionByRange("lp").withColumn("part", F.spark_partition_id())
    )
    at_time = cells.groupBy("part", "t").agg(F.sum("n").alias("n"), F.sum("d").alias("d")).toPandas()
    if at_time.empty:
        return None
    times, place = np.unique(at_time["t"], return_inverse=True)
    rows = np.zeros((at_time["part"].max() + 1, len(times)))
    np.add.at(rows, (at_time["part"], place), at_time["n"])
    # later[p, i]: rows of the ranges below p with a time after the i-th
    below = np.cumsum(rows, axis=0) - rows
    later = np.cumsum(below[:, ::-1], axis=1)[:, ::-1] - below

    def count(batches):
        frames = list(batches)
        if frames:
            pdf = pd.concat(frames)
            t = np.searchsorted(times, pdf["t"])
            _, rank = np.unique(pdf["lp"], return_inverse=True)
            lower, equal = later_rows_below(rank, t, pdf["n"].to_numpy(), len(times))
            ordered = pdf["d"] * (lower + later[pdf["part"], t] + equal / 2)
            yield pd.DataFrame({"right": [ordered.sum()]})

    right = cells.mapInPandas(count, "right double").agg(F.sum("right")).first()[0]
    total = rows.sum(axis=0)
    comparable = (at_time["d"] * (total[::-1].cumsum()[::-1] - total)[place]).sum()
    return float(right / comparable) if comparable else None


def later_rows_below(rank: np.ndarray, time: np.ndarray, n: np.ndarray, n_times: int) -> tuple[np.ndarray, np.ndarray]:
    """For each cell, the rows with a later time and a lower rank, and those with a later time and its own rank.

    Two ranks differ first in one bit, so each pair is met in exactly one round:
    that of this bit, in the group of the bits above it.
    """

    def later(group: np.ndarray, counted: np.ndarray) -> np.ndarray:
        # Sorted by group and then from the last time to the first.
        key = group * n_times + (n_times - 1 - time)
        order = np.argsort(key)
        keys, upto = key[order], np.concatenate([[0.0], np.cumsum((n * counted)[order])])
        return upto[np.searchsorted(keys, key)] - upto[np.searchsorted(keys, group * n_times)]

    lower = np.zeros(len(rank))
    for bit in range(int(rank.max(initial=0)).bit_length()):
        upper = (rank >> bit) & 1
        lower += later(rank >> bit + 1, upper == 0) * upper
    return lower, later(rank, np.ones(len(rank)))
