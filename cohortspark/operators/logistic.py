"""Logistic regressions for several groups at once, by Newton's method.

Each step sums gradient and information over the rows in one grouped aggregate, so
only a few numbers per group reach the driver. Groups whose likelihood has no
single finite maximum have no estimate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps after which a group that still moves is taken to have no finite maximum. Where the outcomes
#: can be told apart without error, coefficients grow by about one standard deviation a step for ever.
MAX_STEPS = 40
#: Largest change of a coefficient, in standard deviations, that counts as standing still.
TOLERANCE = 1e-9
#: Least eigenvalue of the covariates' correlations; below it one follows from the others.
LEAST_EIGENVALUE = 1e-10


@dataclass
class Fit:
    """A group's current coefficients (intercept first) for standardised covariates."""

    means: np.ndarray
    deviations: np.ndarray
    beta: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(0))
    likelihood: float = -math.inf
    errors: np.ndarray | None = None
    moving: bool = True

    def update(self, likelihood: float, gradient: np.ndarray, information: np.ndarray) -> None:
        """Move on from the sums at ``beta``; go half of the way back if the last step lost likelihood."""
        if likelihood < self.likelihood - 1e-9 * abs(self.likelihood):
            self.step = self.step / 2
            self.beta = self.beta - self.step
            return
        scale = np.sqrt(np.diag(information))
        if not np.all(scale > 0) or np.linalg.eigvalsh(information / np.outer(scale, scale))[0] < LEAST_EIGENVALUE:
            self.moving = False
            return
        self.likelihood, self.step = likelihood, np.linalg.solve(information, gradient)
        self.beta = self.beta + self.step
        if np.abs(self.step).max() < TOLERANCE:
            self.errors, self.moving = np.sqrt(np.diag(np.linalg.inv(information))), False


def start_fits(rows: DataFrame, group: str, outcome: str, covariates: Sequence[str]) -> dict[str, Fit]:
    """Fits at zero for the groups that hold both outcomes and whose covariates are independent."""
    pairs = [(a, b) for a in covariates for b in covariates]
    moments = rows.groupBy(group).agg(
        F.min(outcome).alias("least"), F.max(outcome).alias("most"),
        F.array(*[F.avg(c) for c in covariates]).alias("means"), F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("covariances"),
    )
    fits = {}
    for row in moments.collect():  # one row per group
        covariances = np.array(row["covariances"], float).reshape(len(covariates), -1)
        deviations = np.sqrt(np.diag(covariances))
        varies = row["least"] != row["most"] and np.all(deviations > 0)
        if varies and np.linalg.eigvalsh(covariances / np.outer(deviations, deviations))[0] >= LEAST_EIGENVALUE:
            fits[row[group]] = Fit(np.array(row["means"]), deviations, np.zeros(len(covariates) + 1))
    return fits


def step_sums(rows: DataFrame, group: str, outcome: str, covariates: Sequence[str], fits: dict[str, Fit]) -> DataFrame:
    """``group, likelihood, gradient, information`` at the current coefficients of ``fits``."""

    def of_group(value) -> Column:
        """A number that depends on the row's group."""
        return F.coalesce(*[F.when(F.col(group) == name, F.lit(float(value(fit)))) for name, fit in fits.items()])

    terms = [F.lit(1.0)] + [F.col(f"_x{i}") for i in range(len(covariates))]
    scaled = rows.filter(F.col(group).isin(list(fits))).select(
        group,
        F.col(outcome).cast("double").alias("_y"),
        *[((F.col(c) - of_group(lambda f, i=i: f.means[i])) / of_group(lambda f, i=i: f.deviations[i])).alias(f"_x{i}") for i, c in enumerate(covariates)],
    )
    odds = sum(term * of_group(lambda f, i=i: f.beta[i]) for i, term in enumerate(terms))
    rare = F.exp(-F.abs("_odds"))
    chance = F.when(F.col("_odds") > 0, 1 / (1 + rare)).otherwise(rare / (1 + rare))
    known = scaled.withColumn("_odds", odds).withColumn("_p", chance).withColumn("_w", rare / (1 + rare) / (1 + rare))
    return known.groupBy(group).agg(
        F.sum(F.col("_y") * F.col("_odds") - F.greatest("_odds", F.lit(0.0)) - F.log1p(rare)).alias("likelihood"),
        F.array(*[F.sum((F.col("_y") - F.col("_p")) * t) for t in terms]).alias("gradient"),
        F.array(*[F.sum(F.col("_w") * a * b) for a in terms for b in terms]).alias("information"),
    )


def fit_logistic(rows: DataFrame, group: str, outcome: str, covariates: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Coefficient of the first covariate and its standard error, per group with a finite maximum of likelihood.

    ``rows`` has no NULL in ``outcome`` (0 or 1) and ``covariates``, and should be
    stored or checkpointed, as every step reads it. Groups are few, such as cell populations.
    """
    fits = start_fits(rows, group, outcome, covariates)
    for _ in range(MAX_STEPS):
        moving = {name: fit for name, fit in fits.items() if fit.moving}
        if not moving:
            break
        for row in step_sums(rows, group, outcome, covariates, moving).collect():  # one row per group
            size = len(row["gradient"])
            moving[row[group]].update(row["likelihood"], np.array(row["gradient"]), np.array(row["information"]).reshape(size, size))
    return {name: (float(f.beta[1] / f.deviations[0]), float(f.errors[1] / f.deviations[0])) for name, f in fits.items() if f.errors is not None}
