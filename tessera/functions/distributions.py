"""Distribution functions as Column expressions.

Spark SQL has no error function, log-gamma or incomplete beta, so the ones the
statistical tests need are written here with higher-order array functions
(``aggregate`` over ``sequence``).  They evaluate per row inside the JVM, which
matters little for their callers (one row per test), but keeps every job free
of Python workers.

* ``normal_cdf``: the series of Marsaglia (2004), 0.5 + phi(x) * sum
  x^(2n+1) / (2n+1)!!, whose terms are all positive, giving about 1e-15
  absolute accuracy; |x| > 9 is clamped to 0 or 1.
* ``log_gamma``: Stirling's series after shifting the argument above 7.
* ``student_t_two_sided_p``: the regularized incomplete beta function
  I_x(df/2, 1/2), x = df / (df + t^2), by Lentz's continued fraction.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL_SERIES_TERMS = 160
BETA_CF_ITERATIONS = 400


def normal_quantile(p: float) -> float:
    """Quantile of the standard normal distribution (a parameter, not data)."""
    return NormalDist().inv_cdf(p)


def _sql(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


#: Terms of the tail's continued fraction, exact to double precision from |x| = 4 on.
NORMAL_TAIL_TERMS = 60


def normal_cdf(x: Column | str) -> Column:
    """Standard normal CDF of a DOUBLE column; NULL in, NULL out."""
    x = _sql(x).cast("double")
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(NORMAL_SERIES_TERMS)),
        F.struct(x.alias("term"), x.alias("total")),
        lambda acc, n: F.struct(
            (acc["term"] * x * x / (n * 2 + 1)).alias("term"),
            (acc["total"] + acc["term"] * x * x / (n * 2 + 1)).alias("total")),
        lambda acc: acc["total"],
    )
    density = F.exp(-x * x / 2) / F.sqrt(F.lit(2 * 3.141592653589793))
    # Far out the series cancels, so the tail comes from its continued fraction.
    tail = density / F.aggregate(F.sequence(F.lit(NORMAL_TAIL_TERMS), F.lit(1), F.lit(-1)), F.abs(x),
                                 lambda below, n: F.abs(x) + n / below)
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
            .when(x > 4, 1 - tail)
            .when(x < -4, tail)
            .otherwise(F.lit(0.5) + density * series))


def log_gamma(z: Column | str) -> Column:
    """ln Gamma(z) for z > 0 (Stirling's series on z + 7, then shifted back)."""
    z = _sql(z).cast("double")
    w = z + 7
    stirling = ((w - 0.5) * F.log(w) - w + 0.9189385332046727
                + 1 / (12 * w) - 1 / (360 * F.pow(w, 3)) + 1 / (1260 * F.pow(w, 5))
                - 1 / (1680 * F.pow(w, 7)))
    shift = F.log(z * (z + 1) * (z + 2) * (z + 3) * (z + 4) * (z + 5) * (z + 6))
    return stirling - shift


def _beta_continued_fraction(a: Column, b: Column, x: Column) -> Column:
    tiny = F.lit(1e-300)

    def guard(v: Column) -> Column:
        return F.when(F.abs(v) < tiny, tiny).otherwise(v)

    d0 = 1 / guard(1 - (a + b) * x / (a + 1))

    def step(acc, m):
        m = m.cast("double")
        even = m * (b - m) * x / ((a - 1 + 2 * m) * (a + 2 * m))
        d1 = 1 / guard(1 + even * acc["d"])
        c1 = guard(1 + even / acc["c"])
        h1 = acc["h"] * d1 * c1
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 1 + 2 * m))
        d2 = 1 / guard(1 + odd * d1)
        c2 = guard(1 + odd / c1)
        return F.struct(c2.alias("c"), d2.alias("d"), (h1 * d2 * c2).alias("h"))

    # Lentz's fraction needs on the order of sqrt(max(a, b)) terms.
    terms = F.least(F.greatest(F.lit(BETA_CF_ITERATIONS),
                               (F.ceil(F.sqrt(F.greatest(a, b))) * 10).cast("int")), F.lit(200000))
    return F.aggregate(
        F.sequence(F.lit(1), terms),
        F.struct(F.lit(1.0).alias("c"), d0.alias("d"), d0.alias("h")),
        step,
        lambda acc: acc["h"],
    )


def regularized_beta(x: Column | str, a: Column | str, b: Column | str) -> Column:
    """I_x(a, b) for 0 <= x <= 1 and a, b > 0."""
    x, a, b = _sql(x).cast("double"), _sql(a).cast("double"), _sql(b).cast("double")
    log_front = (log_gamma(a + b) - log_gamma(a) - log_gamma(b)
                 + a * F.log(x) + b * F.log(1 - x))
    direct = F.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    mirrored = 1 - F.exp(log_front) * _beta_continued_fraction(b, a, 1 - x) / b
    return (F.when(x.isNull() | a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(x <= 0, F.lit(0.0))
            .when(x >= 1, F.lit(1.0))
            .when(x < (a + 1) / (a + b + 2), direct)
            .otherwise(mirrored))


def student_t_two_sided_p(t: Column | str, df: Column | str) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t, df = _sql(t).cast("double"), _sql(df).cast("double")
    x = df / (df + t * t)
    return (F.when(t.isNull() | df.isNull() | (df <= 0), F.lit(None).cast("double"))
            .otherwise(regularized_beta(x, df / 2, F.lit(0.5))))
