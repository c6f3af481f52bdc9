"""Built-in column expressions used across the jobs.

Everything here stays inside Catalyst (no Python UDFs), so the expressions
join whole-stage code generation wherever they are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_round(c: str | Column, scale: int = 2) -> Column:
    """Half-up rounding of a double's shortest decimal form (1.005 -> 1.01).

    Spark's ``round`` converts the double through its decimal string before
    rounding, which is the half-up-on-decimal-text rule the reports use.
    """
    return F.round(_col(c), scale)


def sum_rounded(c: str | Column, scale: int = 2) -> Column:
    """Sum of the non-null values, rounded half up; null when all are null."""
    return F.round(F.sum(_col(c)), scale)


def guarded_ratio(numerator: str | Column, denominator: str | Column, scale: int = 4) -> Column:
    """``numerator / denominator`` rounded, a zero denominator replaced by 1.

    A null operand gives null. The guard keeps the division legal under ANSI
    mode, where dividing by zero raises instead of returning null.
    """
    den = _col(denominator)
    return F.round(_col(numerator) / F.when(den == 0, F.lit(1.0)).otherwise(den), scale)


def short_label(c: str | Column, width: int = 20) -> Column:
    """Chart label: values longer than ``width`` code points are cut and get ``...``."""
    s = _col(c)
    return F.when(F.char_length(s) > width, F.concat(F.substring(s, 1, width), F.lit("..."))).otherwise(s)


def power_of_ten_bucket(c: str | Column) -> Column:
    """Largest integer b with 10^b <= x, for finite x > 0; otherwise null.

    ``floor(log10(x))`` can land one off next to a power of ten, so the
    estimate is corrected against ``pow(10, b)`` on both sides.
    """
    x = _col(c)
    est = F.floor(F.log10(x))
    fixed = (
        F.when(F.pow(F.lit(10.0), est) > x, est - 1)
        .when(F.pow(F.lit(10.0), est + 1) <= x, est + 1)
        .otherwise(est)
    )
    finite_positive = (x > 0) & ~F.isnan(x) & (x < F.lit(float("inf")))
    return F.when(finite_positive, fixed.cast("int"))


def split_bucket(*parts: str | Column, modulus: int = 100) -> Column:
    """Stable bucket in [0, modulus) from the first 8 hex digits of the MD5 of the parts.

    The parts are joined with ``|``; a null part is skipped the way ``concat_ws``
    skips it. The value depends only on the row's own columns, so it is the
    same under any partitioning and on every rerun.
    """
    key = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(modulus))
