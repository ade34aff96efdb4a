"""Generated grouped data for experiments: each group has its own linear model.

Rows come from ``spark.range(N)``; a row's group is decided by its id range,
and every random draw is a hash of ``(id, seed, column)`` turned into a
uniform and, where needed, a normal value (Box-Muller). So the rows do not
depend on partitioning, and a partition recomputed after an executor loss is
identical. Only the per-group parameters (group count, sizes, coefficients,
intercepts, feature means) are drawn on the driver; they are a few numbers
per group.

For a group ``g``: features ``x_j = mu_gj + variability * e_j`` where ``e_j``
is standard normal, except for the last ``num_uniform_features`` where it is
uniform on ``[-1, 1]``; label ``y = x . beta_g + b_g + noise * N(0, 1)``.
Group counts are uniform in ``[min_groups, max_groups]``; sizes come from
random cut points over what is left after every group gets ``min_group_size``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, stream: int, id_col: str = "id") -> Column:
    """A uniform value in (0, 1) from a hash of the row id, the seed and a stream number."""
    h = F.xxhash64(F.col(id_col), F.lit(int(seed)), F.lit(int(stream)))
    return (F.pmod(h, F.lit(2**53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: int, stream: int, id_col: str = "id") -> Column:
    """A standard normal value by Box-Muller from two hashed uniforms."""
    u1, u2 = uniform(seed, 2 * stream, id_col), uniform(seed, 2 * stream + 1, id_col)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * np.pi) * u2)


@dataclass
class GroupParams:
    sizes: np.ndarray
    coef: np.ndarray
    intercept: np.ndarray
    means: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes)[:-1]])


def draw_group_params(
    rng: np.random.Generator,
    num_samples: int,
    num_dims: int,
    min_groups: int,
    max_groups: int,
    min_group_size: int,
    mean_range: float,
) -> GroupParams:
    groups = int(rng.integers(min_groups, max_groups + 1))
    spare = num_samples - groups * min_group_size
    if spare < 0:
        raise ValueError("num_samples is too small for the minimum group size")
    cuts = np.sort(rng.integers(0, spare + 1, size=groups - 1))
    sizes = np.diff(np.concatenate([[0], cuts, [spare]])) + min_group_size
    return GroupParams(
        sizes=sizes.astype(int),
        coef=rng.normal(size=(groups, num_dims)),
        intercept=rng.normal(size=groups),
        means=rng.uniform(-mean_range, mean_range, size=(groups, num_dims)),
    )


def _group_of_id(params: GroupParams) -> Column:
    expr = F.lit(0)
    for g, start in enumerate(params.starts[1:], start=1):
        expr = F.when(F.col("id") >= F.lit(int(start)), F.lit(g)).otherwise(expr)
    return expr


def _table(values: np.ndarray) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in np.atleast_2d(values)])


def _draw_columns(
    params: GroupParams, k: int, num_dims: int, noise: float, variability: float,
    num_uniform_features: int, seed: int,
) -> tuple[list[Column], Column]:
    """Feature and label expressions of draw ``k`` over a frame holding ``id`` and ``g{k}``."""
    group = F.col(f"g{k}")
    coef, means, icpt = _table(params.coef), _table(params.means), _table(params.intercept[:, None])
    streams = k * (num_dims + 1)
    xs = []
    for j in range(num_dims):
        if j >= num_dims - num_uniform_features:
            e = F.lit(2.0) * uniform(seed, 2 * (streams + j)) - F.lit(1.0)
        else:
            e = normal(seed, streams + j)
        xs.append(means[group][j] + F.lit(float(variability)) * e)
    y = icpt[group][0] + F.lit(float(noise)) * normal(seed, streams + num_dims)
    for j in range(num_dims):
        y = y + coef[group][j] * F.col(f"x{j}_{k}")
    return xs, y


def synthetic_groups(
    spark: SparkSession,
    num_samples: int = 200,
    num_dims: int = 10,
    noise: float = 1.0,
    num_group_types: int = 1,
    min_groups: int = 2,
    max_groups: int = 4,
    min_group_size: int = 10,
    mean_range: float = 0.0,
    variability: float = 1.0,
    num_uniform_features: int = 0,
    binary: bool = False,
    drop_group_as_feature: bool = True,
    seed: int = 0,
    partitions: int | None = None,
) -> tuple[DataFrame, list[GroupParams]]:
    """Rows ``id, g0..g{K-1}, features array<double>, label`` and the parameters of each draw.

    With ``K = num_group_types`` above one, ``K`` independent grouped draws
    are averaged (features and labels), each contributing its own group
    column. Unless ``drop_group_as_feature``, one-hot group indicators of
    every type are appended to the features. With ``binary`` the label is
    ``y > 0`` as 0/1. All draws are columns of one scan of the id range.
    """
    rng = np.random.default_rng(seed)
    params = [
        draw_group_params(rng, num_samples, num_dims, min_groups, max_groups, min_group_size, mean_range)
        for _ in range(num_group_types)
    ]
    df = spark.range(0, num_samples, numPartitions=partitions) if partitions else spark.range(0, num_samples)
    df = df.select("id", *[_group_of_id(p).alias(f"g{k}") for k, p in enumerate(params)])
    labels = []
    for k, p in enumerate(params):
        xs, y = _draw_columns(p, k, num_dims, noise, variability, num_uniform_features, seed)
        df = df.select("*", *[x.alias(f"x{j}_{k}") for j, x in enumerate(xs)])
        labels.append(y)
    df = df.select("*", *[y.alias(f"y_{k}") for k, y in enumerate(labels)])
    K = float(num_group_types)
    feats = [
        sum((F.col(f"x{j}_{k}") for k in range(num_group_types)), F.lit(0.0)) / F.lit(K)
        for j in range(num_dims)
    ]
    if not drop_group_as_feature:
        for k, p in enumerate(params):
            feats += [(F.col(f"g{k}") == F.lit(g)).cast("double") for g in range(len(p.sizes))]
    label = sum((F.col(f"y_{k}") for k in range(num_group_types)), F.lit(0.0)) / F.lit(K)
    if binary:
        label = (label > F.lit(0.0)).cast("double")
    out = df.select(
        "id", *[f"g{k}" for k in range(num_group_types)], F.array(*feats).alias("features"),
        label.alias("label"),
    )
    return out, params
