"""Scalar column helpers: rounding, safe ratios, name folding, lenient casts."""

from pitchside.functions.columns import (
    count_pct,
    fold_accents,
    fold_name,
    mean_of_rounded,
    nan_to_null,
    plain_mean,
    ratio,
    rnd,
    rnd_div,
    rnd_mean_of_rounded,
    strip_space,
    text_to_int,
)

__all__ = [
    "count_pct",
    "fold_accents",
    "fold_name",
    "mean_of_rounded",
    "nan_to_null",
    "plain_mean",
    "ratio",
    "rnd",
    "rnd_div",
    "rnd_mean_of_rounded",
    "strip_space",
    "text_to_int",
]
