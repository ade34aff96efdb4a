"""Weighted logistic regression against a dense NumPy solve of the same objective."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from grouprisk.plans.regression_runs import CONTACT_NUMERIC
from tests.conftest import duck_query


def _numpy_logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float) -> np.ndarray:
    """Exact minimiser of C * sum w l + |b|^2 / 2 (intercept free), by Newton on scaled features."""
    mean, scale = x.mean(0), x.std(0)
    scale[scale == 0] = 1.0
    z = np.hstack([np.ones((len(x), 1)), (x - mean) / scale])
    pen = np.concatenate([[0.0], 1.0 / (c * scale**2)])
    b = np.zeros(z.shape[1])
    for _ in range(200):
        p = 1.0 / (1.0 + np.exp(-(z @ b)))
        g = z.T @ (w * (p - y)) + pen * b
        h = (z * (w * p * (1 - p))[:, None]).T @ z + np.diag(pen)
        step = np.linalg.solve(h, g)
        b = b - step
        if np.max(np.abs(step)) < 1e-13 * (1 + np.max(np.abs(b))):
            break
    coef = b[1:] / scale
    return np.concatenate([[b[0] - coef @ mean], coef])


def _mean_log_loss(x, y, w, beta):
    p = np.clip(1.0 / (1.0 + np.exp(-(beta[0] + x @ beta[1:]))), 1e-15, 1 - 1e-15)
    return float(np.sum(w * -(y * np.log(p) + (1 - y) * np.log(1 - p))) / np.sum(w))


def _contact_rows(data_dir: str) -> pd.DataFrame:
    cols = ", ".join(CONTACT_NUMERIC)
    sql = f"""
        SELECT {cols}, CASE WHEN subscribed = 'yes' THEN 1.0 ELSE 0.0 END AS y
        FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at) AS k
              FROM contacts) WHERE k = 1
          AND {' AND '.join(f'{c} IS NOT NULL' for c in CONTACT_NUMERIC)}
    """
    return duck_query(sql, data_dir)


def test_symmetric_packing_round_trip():
    from grouprisk.learners.cellsums import symmetric, upper

    rng = np.random.default_rng(1)
    a = rng.normal(size=(5, 5))
    m = a + a.T
    assert np.array_equal(symmetric(upper(m), 5), m)
    stacked = np.stack([upper(m), upper(2 * m)])
    assert np.array_equal(symmetric(stacked, 5)[1], 2 * m)
