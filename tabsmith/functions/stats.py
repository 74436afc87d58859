"""Small numeric helpers with no SciPy: chi-square tail, normal quantiles and Shapiro–Wilk parts.

``norm_ppf_col`` is the inverse normal CDF as a Spark column expression (Wichura's AS 241,
PPND16), so per-row quantiles stay on the JVM. The driver-side helpers work on scalars only.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_STD_NORMAL = NormalDist()


def norm_ppf(p: float) -> float:
    return _STD_NORMAL.inv_cdf(p)


def norm_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x): series below a + 1, continued fraction above."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, total, term = a, 1.0 / a, 1.0 / a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom."""
    if not math.isfinite(x):
        return 0.0 if x > 0 else 1.0
    return _gamma_q(df / 2.0, x / 2.0)


# Coefficients of Wichura's AS 241 (PPND16) rational approximations, in the published order.
_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
      45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727]
_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674, 5226.495278852545925]
_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055, 3.64784832476320460504,
      1.27045825245236838258, 0.24178072517745061177, 0.0227238449892691845833, 7.7454501427834140764e-4]
_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4, 1.05075007164441684324e-9]
_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358, 0.29656057182850489123,
      0.026532189526576123093, 0.0012426609473880784386, 2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7, 2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def norm_ppf_col(p: Column) -> Column:
    """Inverse standard normal CDF of a probability column (0 < p < 1)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(_C, r_tail - F.lit(1.6)) / _poly(_D, r_tail - F.lit(1.6))
    far = _poly(_E, r_tail - F.lit(5.0)) / _poly(_F, r_tail - F.lit(5.0))
    tail = F.when(r_tail <= 5.0, near).otherwise(far)
    signed = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(signed)


def norm_pdf_col(z: Column) -> Column:
    return F.exp(-z * z / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))


# Royston's (1992, 1995 AS R94) polynomial coefficients for the Shapiro–Wilk test: the two
# largest weights (c1, c2) and the normalising transform of W for n >= 12 (c5, c6), for
# 4 <= n <= 11 (c3, c4, g).
SW_C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]


def _poly_f(coefs: list[float], x: float) -> float:
    return sum(c * x**i for i, c in enumerate(coefs))


def shapiro_from_sums(
    n: int, sum_mx: float, sum_m2: float, m1: float, m2: float, x_low: tuple[float, float], x_high: tuple[float, float], sst: float
) -> tuple[float, float]:
    """W and its p-value from distributed sums.

    ``sum_mx`` is Σ m_i x_(i) and ``sum_m2`` is Σ m_i² over all ranks, with m_i the normal scores
    Φ⁻¹((i − 3/8)/(n + 1/4)); ``m1``, ``m2`` are the two smallest scores, ``x_low`` the two smallest
    and ``x_high`` the two largest values, ``sst`` the centred sum of squares.
    """
    if n < 3 or sst <= 0:
        return float("nan"), float("nan")
    if n == 3:
        a1 = math.sqrt(0.5)
        num = a1 * (x_high[1] - x_low[0])
        w = min(1.0, num * num / sst)
        pw = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, pw
    rsn = 1.0 / math.sqrt(n)
    ss = math.sqrt(sum_m2)
    a1 = _poly_f(SW_C1, rsn) - m1 / ss  # weight of the extreme pair (positive)
    if n > 5:
        a2 = _poly_f(SW_C2, rsn) - m2 / ss
        fac = math.sqrt((sum_m2 - 2 * m1 * m1 - 2 * m2 * m2) / (1 - 2 * a1 * a1 - 2 * a2 * a2))
        inner = sum_mx - (m1 * (x_low[0] - x_high[1]) + m2 * (x_low[1] - x_high[0]))
        num = inner / fac + a1 * (x_high[1] - x_low[0]) + a2 * (x_high[0] - x_low[1])
    else:
        fac = math.sqrt((sum_m2 - 2 * m1 * m1) / (1 - 2 * a1 * a1))
        inner = sum_mx - m1 * (x_low[0] - x_high[1])
        num = inner / fac + a1 * (x_high[1] - x_low[0])
    w = min(1.0, num * num / sst)
    return w, shapiro_p_value(w, n)


def shapiro_p_value(w: float, n: int) -> float:
    w1 = math.log(1.0 - w) if w < 1.0 else -math.inf
    if n <= 11:
        gamma = _poly_f(SW_G, n)
        if w1 == -math.inf:
            return 1.0
        if w1 >= gamma:
            return 1e-99
        y = -math.log(gamma - w1)
        m = _poly_f(SW_C3, n)
        s = math.exp(_poly_f(SW_C4, n))
    else:
        if w1 == -math.inf:
            return 1.0
        xx = math.log(n)
        y = w1
        m = _poly_f(SW_C5, xx)
        s = math.exp(_poly_f(SW_C6, xx))
    return norm_sf((y - m) / s)
