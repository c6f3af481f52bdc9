"""Column expressions shared by the operators; all built-in Spark functions."""

from claimlens.functions.columns import (
    guarded_ratio,
    money_round,
    power_of_ten_bucket,
    short_label,
    split_bucket,
    sum_rounded,
)

__all__ = [
    "guarded_ratio",
    "money_round",
    "power_of_ten_bucket",
    "short_label",
    "split_bucket",
    "sum_rounded",
]
