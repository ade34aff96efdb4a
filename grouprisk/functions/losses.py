"""Per-row losses as ``Column`` expressions.

All are built-in Spark expressions, so they run inside whole-stage code
generation and can share one aggregation pass. ``y`` is the 0/1 label,
``pred`` the predicted class and ``prob`` the predicted probability of class 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [EPS, 1 - EPS] before taking logarithms.
EPS = 1e-15


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def predicted_class(prob: Column | str, threshold: float = 0.5) -> Column:
    """1 where the probability is strictly above the threshold, else 0."""
    return (_c(prob) > F.lit(threshold)).cast("int")


def clipped(prob: Column | str) -> Column:
    """The probability clipped away from 0 and 1."""
    return F.least(F.greatest(_c(prob), F.lit(EPS)), F.lit(1.0 - EPS))


def squared_loss(y: Column | str, yhat: Column | str) -> Column:
    """``(y - yhat)^2``, the regression loss."""
    d = _c(y).cast("double") - _c(yhat).cast("double")
    return d * d


def zero_one_loss(y: Column | str, pred: Column | str) -> Column:
    """1.0 where the predicted class differs from the label."""
    return (_c(y) != _c(pred)).cast("double")


def false_positive_loss(y: Column | str, pred: Column | str) -> Column:
    """1.0 where class 1 is predicted for a row of class 0."""
    return ((_c(y) == 0) & (_c(pred) == 1)).cast("double")


def false_negative_loss(y: Column | str, pred: Column | str) -> Column:
    """1.0 where class 0 is predicted for a row of class 1."""
    return ((_c(y) == 1) & (_c(pred) == 0)).cast("double")


def log_loss(y: Column | str, prob: Column | str) -> Column:
    """``-y ln p - (1 - y) ln(1 - p)`` with ``p`` clipped."""
    p = clipped(prob)
    yy = _c(y).cast("double")
    return -yy * F.log(p) - (F.lit(1.0) - yy) * F.log(F.lit(1.0) - p)


def false_positive_log_loss(y: Column | str, prob: Column | str, pred: Column | str) -> Column:
    """Log loss on false positives, 0 elsewhere."""
    p = clipped(prob)
    return F.when((_c(y) == 0) & (_c(pred) == 1), -F.log(F.lit(1.0) - p)).otherwise(F.lit(0.0))


def false_negative_log_loss(y: Column | str, prob: Column | str, pred: Column | str) -> Column:
    """Log loss on false negatives, 0 elsewhere."""
    p = clipped(prob)
    return F.when((_c(y) == 1) & (_c(pred) == 0), -F.log(p)).otherwise(F.lit(0.0))


def penalty(params: Column | str, kind: str = "l2", c: float = 1.0) -> Column:
    """Regularisation penalty of a coefficient array whose first entry is the intercept.

    ``l2``: half the sum of squared weights over ``c``; ``l1``: the sum of
    absolute weights over ``c``. The intercept is not penalised.
    """
    weights = F.slice(_c(params), 2, F.greatest(F.size(_c(params)) - 1, F.lit(0)))
    if kind == "l2":
        total = F.aggregate(weights, F.lit(0.0), lambda acc, b: acc + b * b)
        return total * F.lit(0.5 / c)
    if kind == "l1":
        total = F.aggregate(weights, F.lit(0.0), lambda acc, b: acc + F.abs(b))
        return total / F.lit(c)
    raise ValueError(f"unknown penalty {kind!r}; use 'l1' or 'l2'")
