"""Special functions as Spark Column expressions.

Spark SQL has no normal distribution, log-gamma or digamma function.  These
builders assemble them from built-in arithmetic so that per-row work stays
inside whole-stage codegen instead of crossing into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)
LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def _horner(x: Column, coefs) -> Column:
    """coefs[0] * x^(k-1) + ... + coefs[-1]."""
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_pdf(x) -> Column:
    x = _c(x)
    return F.exp(-0.5 * x * x) / F.lit(SQRT_2PI)


# Rational approximation of the upper normal tail (Hart 1968, algorithm 5666),
# double precision for |x| < 7.07 and a continued fraction beyond.
_HART_NUM = [
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
]
_HART_DEN = [
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
]


def _upper_tail_abs(a: Column) -> Column:
    """P(Z > a) for a >= 0."""
    e = F.exp(-0.5 * a * a)
    near = e * _horner(a, _HART_NUM) / _horner(a, _HART_DEN)
    cf = a + F.lit(1.0) / (a + F.lit(2.0) / (a + F.lit(3.0) / (a + F.lit(4.0) / (a + F.lit(0.65)))))
    far = e / cf / F.lit(SQRT_2PI)
    return F.when(a > 37.0, F.lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)


def norm_cdf(x) -> Column:
    """Standard normal distribution function Phi(x)."""
    x = _c(x)
    t = _upper_tail_abs(F.abs(x))
    return F.when(x > 0, F.lit(1.0) - t).otherwise(t)


def norm_sf(x) -> Column:
    """Upper tail 1 - Phi(x), accurate far into the tail."""
    x = _c(x)
    t = _upper_tail_abs(F.abs(x))
    return F.when(x > 0, t).otherwise(F.lit(1.0) - t)


# Rational approximation of the normal quantile (Acklam), relative error about 1e-9.
_AK_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_AK_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01]
_AK_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_AK_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
         3.754408661907416e00]


def norm_ppf(p) -> Column:
    """Standard normal quantile; NULL outside the open interval (0, 1)."""
    p = _c(p)
    lo = 0.02425
    q_c = p - 0.5
    r_c = q_c * q_c
    central = _horner(r_c, _AK_A) * q_c / (_horner(r_c, _AK_B) * r_c + F.lit(1.0))
    ql = F.sqrt(F.lit(-2.0) * F.log(p))
    lower = _horner(ql, _AK_C) / (_horner(ql, _AK_D) * ql + F.lit(1.0))
    qu = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    upper = -_horner(qu, _AK_C) / (_horner(qu, _AK_D) * qu + F.lit(1.0))
    # Rational approximation, relative error below 1.2e-9 over (0, 1).  A
    # Newton refinement would nest the whole expression inside the normal
    # CDF several times over, so it is left out to keep the plan small.
    x0 = F.when(p < lo, lower).when(p > 1.0 - lo, upper).otherwise(central)
    return F.when((p > 0.0) & (p < 1.0), x0)


def _shift_sum(x: Column, fn, k: int = 6) -> Column:
    acc = fn(x)
    for i in range(1, k):
        acc = acc + fn(x + float(i))
    return acc


def lgamma(x) -> Column:
    """log Gamma(x) for x > 0 (Stirling series after shifting by 6)."""
    x = _c(x)
    z = x + 6.0
    iz = F.lit(1.0) / z
    iz2 = iz * iz
    series = iz * (F.lit(1.0 / 12) - iz2 * (F.lit(1.0 / 360) - iz2 * (F.lit(1.0 / 1260) - iz2 / 1680.0)))
    stirling = (z - 0.5) * F.log(z) - z + F.lit(LOG_SQRT_2PI) + series
    prod = x * (x + 1.0) * (x + 2.0) * (x + 3.0) * (x + 4.0) * (x + 5.0)
    return F.when(x > 0, stirling - F.log(prod))


def digamma(x) -> Column:
    """psi(x) for x > 0."""
    x = _c(x)
    z = x + 6.0
    iz2 = F.lit(1.0) / (z * z)
    asym = F.log(z) - F.lit(0.5) / z - iz2 * (F.lit(1.0 / 12) - iz2 * (F.lit(1.0 / 120) - iz2 * (F.lit(1.0 / 252) - iz2 / 240.0)))
    return asym - _shift_sum(x, lambda t: F.lit(1.0) / t)


def trigamma(x) -> Column:
    """psi'(x) for x > 0."""
    x = _c(x)
    z = x + 6.0
    iz = F.lit(1.0) / z
    iz2 = iz * iz
    asym = iz + iz2 / 2.0 + iz * iz2 * (F.lit(1.0 / 6) - iz2 * (F.lit(1.0 / 30) - iz2 * (F.lit(1.0 / 42) - iz2 / 30.0)))
    return asym + _shift_sum(x, lambda t: F.lit(1.0) / (t * t))


def xlogy(x, y) -> Column:
    """x * log(y) with 0 * log(0) = 0."""
    x, y = _c(x), _c(y)
    return F.when(x == 0, F.lit(0.0)).otherwise(x * F.log(y))


def inv_logit(eta) -> Column:
    """1 / (1 + exp(-eta)) without overflow for large |eta|."""
    eta = _c(eta)
    return F.when(eta >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).otherwise(
        F.exp(eta) / (F.lit(1.0) + F.exp(eta))
    )
