"""Tail probabilities of the t and F distributions, which Spark SQL does not provide."""

import math
from statistics import NormalDist

# Above this many degrees of freedom the distributions match their limits to seven digits,
# while lgamma loses as many digits of precision.
_MAX_DEGREES = 1e7


def _incomplete_beta(a, b, x, one_minus_x):
    """Evaluate the regularised incomplete beta function by continued fraction (DLMF 8.17.22)."""
    if x <= 0:
        return 0.0
    if x * (b + 1) > one_minus_x * (a + 1):
        return 1 - _incomplete_beta(b, a, one_minus_x, x)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / a
    fraction, upper, lower = 1.0, 1.0, math.inf
    for step in range(1, 10_000):
        m, is_odd = divmod(step, 2)
        numerator = -(a + m) * (a + b + m) if is_odd else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        upper, lower = 1 + term / upper, 1 + term / lower
        fraction *= upper / lower
        if is_odd and abs(upper / lower - 1) < 1e-14:
            break
    return prefactor / fraction


def f_tail(statistic, model_degrees, residual_degrees):
    """Return P(F > statistic), or None if the test is undefined."""
    if not (statistic >= 0 and model_degrees > 0 and residual_degrees > 0):
        return None
    if math.isinf(statistic):
        return 0.0
    residual = min(residual_degrees, _MAX_DEGREES)
    explained = model_degrees * statistic
    total = residual + explained
    return _incomplete_beta(
        residual / 2, model_degrees / 2, residual / total, explained / total
    )


def t_critical(alpha, degrees):
    """Return the two-sided critical t for ``alpha``, by Newton's method from the normal quantile."""
    degrees = min(degrees, _MAX_DEGREES)
    peak_density = math.exp(math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2))
    peak_density /= math.sqrt(degrees * math.pi)
    t = NormalDist().inv_cdf(1 - alpha / 2)
    for _ in range(50):
        density = peak_density * (1 + t * t / degrees) ** (-(degrees + 1) / 2)
        step = (f_tail(t * t, 1, degrees) - alpha) / (2 * density)
        t += step
        if abs(step) < 1e-8:
            break
    return t
