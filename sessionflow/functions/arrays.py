"""Array column expressions: history padding, modes, counts and statistics over arrays.

All are built-in higher-order functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def right_pad(arr, n: int, pad) -> Column:
    """Cut to ``n`` elements or right-fill with ``pad`` up to ``n``; order kept."""
    a = _col(arr)
    return F.slice(F.concat(a, F.array_repeat(F.lit(pad), n)), 1, n)


def string_mode(arr, skip=None) -> Column:
    """Mode of a string array: struct(value string, count int), value '' and count 0 when empty."""
    a = _col(arr)
    kept = F.filter(a, lambda x: x.isNotNull() if skip is None else (x.isNotNull() & (x != F.lit(skip))))
    # equal values stand together once sorted, so one pass over their runs finds the longest, and the smallest value of these
    start = F.struct(F.lit("").alias("v"), F.lit(0).alias("c"), F.lit("").alias("last"), F.lit(0).alias("run"))

    def longer(best: Column, x: Column) -> Column:
        run = F.when(x == best["last"], best["run"]).otherwise(0) + 1
        return F.struct(F.when(run > best["c"], x).otherwise(best["v"]).alias("v"), F.greatest(best["c"], run).alias("c"), x.alias("last"), run.alias("run"))

    return F.aggregate(F.sort_array(kept), start, longer, lambda best: F.struct(best["v"].alias("v"), best["c"].alias("c")))


def count_value(arr, value) -> Column:
    """Occurrences of ``value`` in the array."""
    return F.size(F.filter(_col(arr), lambda x: x == value))


def dot(a, b) -> Column:
    """Dot product of two numeric arrays of equal length (double)."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda acc, x: acc + x)


def norm(a) -> Column:
    """Euclidean norm of a numeric array."""
    return F.sqrt(F.aggregate(F.transform(_col(a), lambda x: x.cast("double") * x.cast("double")), F.lit(0.0), lambda acc, x: acc + x))


def l2_distance(a, b, eps: float = 0.0) -> Column:
    """Euclidean distance ||a - b + eps|| (eps as in pairwise distance losses)."""
    diff = F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double") + F.lit(eps)))
    return F.sqrt(F.aggregate(F.transform(diff, lambda d: d * d), F.lit(0.0), lambda acc, x: acc + x))


def first_occurrences(arr, drop_value=0) -> Column:
    """Drop ``drop_value`` and nulls, keep only the first occurrence of every element (order kept)."""
    kept = F.filter(_col(arr), lambda x: x.isNotNull() & (x != F.lit(drop_value)))
    return F.array_distinct(kept)


def round_half_up(x, digits: int) -> Column:
    """Round a double to ``digits`` decimals as round(|x| * 10^digits) / 10^digits, ties away from zero.

    This is the rounding of C-style engines (the product is rounded to a double first).  Spark's own
    ``round`` rounds the shortest decimal text of the double instead.
    """
    c = _col(x)
    scale = F.lit(float(10 ** digits))
    return F.signum(c) * F.floor(F.abs(c) * scale + F.lit(0.5)) / scale
