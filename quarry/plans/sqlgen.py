"""Small generators for the DuckDB check SQL kept beside the jobs."""

from __future__ import annotations

from collections.abc import Sequence


def split_bucket_sql(key: str, seed: int = 42) -> str:
    """DuckDB form of ``quarry.functions.hashing.split_bucket``."""
    return (f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"
            f" % 100)")


def masked_corr_sql(y: str, x: str) -> str:
    """Sample correlation over rows where both are non-null; NULL when a side is constant."""
    y, x = f'"{y}"', f'"{x}"'
    both = f"({y} IS NOT NULL AND {x} IS NOT NULL)"
    ym = f"CASE WHEN {both} THEN {y} END"
    xm = f"CASE WHEN {both} THEN {x} END"
    return (f"covar_samp({ym}, {xm}) / NULLIF(stddev_samp({ym}) * stddev_samp({xm}), 0)")


def correlation_report_sql(source: str, target: str, features: Sequence[str]) -> str:
    """One row per feature, ``feature, corr``, over the rows of ``source``."""
    parts = [f"SELECT '{f}' AS feature, CAST({masked_corr_sql(target, f)} AS DOUBLE) AS corr "
             f"FROM {source}" for f in features]
    return "\nUNION ALL\n".join(parts)


def ols3_sql(train: str, y: str, x: Sequence[str]) -> str:
    """Least-squares weights and intercept of ``y`` on three columns, by
    Cramer's rule on population covariances: one row ``b1, b2, b3, b0``."""
    x1, x2, x3 = x
    return f"""
WITH m AS (
  SELECT covar_pop({x1},{x1}) a11, covar_pop({x1},{x2}) a12, covar_pop({x1},{x3}) a13,
         covar_pop({x2},{x2}) a22, covar_pop({x2},{x3}) a23, covar_pop({x3},{x3}) a33,
         covar_pop({x1},{y}) r1, covar_pop({x2},{y}) r2, covar_pop({x3},{y}) r3,
         avg({x1}) m1, avg({x2}) m2, avg({x3}) m3, avg({y}) my
  FROM {train}
), d AS (
  SELECT *,
    a11*(a22*a33 - a23*a23) - a12*(a12*a33 - a23*a13) + a13*(a12*a23 - a22*a13) AS det,
    r1*(a22*a33 - a23*a23) - a12*(r2*a33 - a23*r3) + a13*(r2*a23 - a22*r3) AS d1,
    a11*(r2*a33 - a23*r3) - r1*(a12*a33 - a23*a13) + a13*(a12*r3 - r2*a13) AS d2,
    a11*(a22*r3 - r2*a23) - a12*(a12*r3 - r2*a13) + r1*(a12*a23 - a22*a13) AS d3
  FROM m
)
SELECT d1/det AS b1, d2/det AS b2, d3/det AS b3,
       my - (d1/det)*m1 - (d2/det)*m2 - (d3/det)*m3 AS b0
FROM d
"""
