"""Tail probabilities and quantiles of standard distributions.

These evaluate a handful of scalars on the Spark driver after a distributed
aggregation has produced the test statistics; they never touch rows.
"""

from __future__ import annotations

import math

import numpy as np


def normal_sf(z: float) -> float:
    """P(Z > z) for a standard normal Z."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def normal_two_sided(z: float | None) -> float | None:
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gammainc_lower_reg(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x)."""
    if x <= 0:
        return 0.0
    if x < a + 1:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    return 1.0 - _gammainc_upper_cf(a, x)


def _gammainc_upper_cf(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by continued fraction (x >= a + 1)."""
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(x: float | None, df: int) -> float | None:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom."""
    if x is None or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    a = df / 2.0
    if x / 2.0 < a + 1:
        return 1.0 - _gammainc_lower_reg(a, x / 2.0)
    return _gammainc_upper_cf(a, x / 2.0)


def chi2_quantile(p: float, df: int) -> float:
    """The x with lower-tail probability ``p`` under chi-square with ``df`` degrees of freedom."""
    if p <= 0:
        return 0.0
    lo, hi = 0.0, df + 20.0 * math.sqrt(2.0 * df) + 50.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 1.0 - chi2_sf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def poisson_limits(count: float, level: float = 0.95) -> tuple[float, float]:
    """Exact (Garwood) confidence limits for the mean of a Poisson count."""
    alpha = 1.0 - level
    lower = 0.0 if count <= 0 else chi2_quantile(alpha / 2, int(2 * count)) / 2
    upper = chi2_quantile(1 - alpha / 2, int(2 * count + 2)) / 2
    return lower, upper


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1, a - 1
    c, d = 1.0, 1 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return h


def betainc_reg(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def t_cdf(t: float, df: float) -> float:
    x = df / (df + t * t)
    tail = 0.5 * betainc_reg(df / 2.0, 0.5, x)
    return 1 - tail if t > 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the CDF."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _fisher_two_by_two(cell: int, row: int, col: int, n: int) -> float:
    """Two-sided Fisher exact p of the two-by-two table with this first cell, row sum, column sum and total."""
    least, most = max(0, row + col - n), min(row, col)
    a = np.arange(least, most, dtype=float)
    # Each table's probability follows from that of the table before it.
    steps = np.log(row - a) + np.log(col - a) - np.log(a + 1) - np.log(n - row - col + a + 1)
    log_prob = np.concatenate([[0.0], np.cumsum(steps)])
    prob = np.exp(log_prob - log_prob.max())
    return float(prob[log_prob <= log_prob[cell - least] + 1e-7].sum() / prob.sum())


def fisher_exact_two_sided(table: list[list[int]]) -> float:
    """Two-sided Fisher exact p for an r x c table: sum of tables no more likely than observed.

    Enumerates tables with the observed margins (network-free recursion);
    intended for the small tables that arise when an expected count is below 5.
    """
    rows = [sum(r) for r in table]
    cols = [sum(c) for c in zip(*table)]
    n = sum(rows)
    if n == 0:
        return 1.0

    def log_prob(t):
        s = sum(math.lgamma(r + 1) for r in rows) + sum(math.lgamma(c + 1) for c in cols) - math.lgamma(n + 1)
        return s - sum(math.lgamma(v + 1) for r in t for v in r)

    obs = log_prob(table)
    nr, nc = len(rows), len(cols)
    if nr == 2 and nc == 2:
        return _fisher_two_by_two(table[0][0], rows[0], cols[0], n)
    # general r x c: enumerate column by column
    total = 0.0

    def rec(ci, remaining, cells):
        nonlocal total
        if ci == nc - 1:
            t = [r + [remaining[i]] for i, r in enumerate(cells)]
            lp = log_prob(t)
            if lp <= obs + 1e-7 * abs(obs) + 1e-12:
                total += math.exp(lp)
            return

        def fill(ri, left, col, rem):
            if ri == nr - 1:
                if left <= rem[ri]:
                    yield col + [left]
                return
            for v in range(0, min(left, rem[ri]) + 1):
                yield from fill(ri + 1, left - v, col + [v], rem)

        for col in fill(0, cols[ci], [], remaining):
            rec(ci + 1, [remaining[i] - col[i] for i in range(nr)], [cells[i] + [col[i]] for i in range(nr)])

    rec(0, rows[:], [[] for _ in range(nr)])
    return min(1.0, total)
