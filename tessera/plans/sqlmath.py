"""DuckDB spellings of the distribution functions in
``tessera.functions.distributions``, for reference SQL that checks the jobs.
They follow the same series, so both sides agree to rounding."""

from __future__ import annotations


def normal_cdf_sql(x: str) -> str:
    """Standard normal CDF of the SQL expression ``x`` (Marsaglia's series)."""
    v = f"CAST(({x}) AS DOUBLE)"
    series = (f"list_reduce(range(1, 161), lambda acc, n: {{'t': acc.t * {v} * {v} / (2 * n + 1), "
              f"'s': acc.s + acc.t * {v} * {v} / (2 * n + 1)}}, {{'t': {v}, 's': {v}}}).s")
    return (f"(CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL WHEN {v} > 9 THEN 1.0 WHEN {v} < -9 THEN 0.0 "
            f"ELSE 0.5 + exp(-{v} * {v} / 2) / sqrt(2 * pi()) * {series} END)")
