"""Group-weight updates shared by every training mode.

``eta(t) = a * t^(-b)`` (optionally divided by the squared largest label).
Per group type, with ``p_g = n_g / N`` on the training rows:

- minimax: ``q_g <- q_g exp(eta e_g)``, renormalised to sum 1 (kept in log
  space so ``exp`` cannot overflow); row weight ``q_g / n_g``;
- bounded: ``lambda_g <- max(0, lambda_g + eta (e_g - gamma))``,
  ``q_g = p_g + lambda_g``, not renormalised;
- equal error: ``lambda_g <- lambda_g + eta (e_g - e_bar)``,
  ``q_g = p_g (1 - sum lambda) + lambda_g``; weights may be negative.

A group whose error is undefined (NULL, e.g. a rate over an empty class)
keeps its multiplier. The weights recorded for round ``t`` are those after its
update; they train round ``t + 1``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

MODES = ("minimax", "bounded", "equal_error")


def step_size(t: int, a: float = 1.0, b: float = 0.5, label_absmax: float | None = None) -> float:
    eta = a * t ** (-b)
    if label_absmax:
        eta /= label_absmax**2
    return eta


@dataclass
class GroupWeights:
    """Weights of the groups of one type."""

    mode: str
    p: np.ndarray
    gamma: float | None = None
    log_q: np.ndarray = field(init=False)
    lam: np.ndarray = field(init=False)

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"unknown mode {self.mode!r}; choose from {MODES}")
        if self.mode == "bounded" and self.gamma is None:
            raise ValueError("the bounded mode needs a bound gamma")
        with np.errstate(divide="ignore"):
            self.log_q = np.log(self.p)
        self.lam = np.zeros_like(self.p)

    @property
    def q(self) -> np.ndarray:
        if self.mode == "minimax":
            z = self.log_q - np.max(self.log_q)
            e = np.exp(z)
            return e / e.sum()
        if self.mode == "bounded":
            return self.p + self.lam
        return self.p * (1.0 - self.lam.sum()) + self.lam

    def update(self, errors: np.ndarray, eta: float, reference: float | None = None) -> None:
        known = ~np.isnan(errors)
        e = np.where(known, errors, 0.0)
        if self.mode == "minimax":
            self.log_q = np.where(known, self.log_q + eta * e, self.log_q)
        elif self.mode == "bounded":
            self.lam = np.where(known, np.maximum(0.0, self.lam + eta * (e - self.gamma)), self.lam)
        else:
            self.lam = np.where(known, self.lam + eta * (e - reference), self.lam)
