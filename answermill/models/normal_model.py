"""Multivariate normal regression of measures with missing values on the remaining columns.

A missingness pattern is a bitmask of a row's missing measures. Fitting needs only one cross-product
matrix per pattern, computed with missing measures set to 0 and the constant 1 in column 0.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from answermill.models.least_squares import ConvergenceError

MAX_STEPS = 10_000
TOLERANCE = 1e-8


@dataclass(frozen=True)
class NormalModel:
    """The measures' column indices, their slopes on the other columns, and residual covariance."""

    measures: np.ndarray
    slopes: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(
        cls, products_by_pattern: Mapping[int, np.ndarray], measures: np.ndarray
    ) -> NormalModel:
        """Fit by maximum likelihood using expectation-maximisation (EM)."""
        n_cols = len(next(iter(products_by_pattern.values())))
        model = cls(measures, np.zeros((len(measures), n_cols)), np.eye(len(measures)))
        for _ in range(MAX_STEPS):
            previous = model
            model = model._refitted(model._expected_products(products_by_pattern))
            if np.allclose(
                previous._parameters(), model._parameters(), TOLERANCE, TOLERANCE
            ):
                return model
        raise ConvergenceError(
            f"the imputation model did not settle in {MAX_STEPS:,} steps"
        )

    def conditional(self, pattern: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the conditional mean and covariance of the measures for a missingness pattern.

        The mean is expressed as a linear map of the pattern's observed columns.
        """
        observed = [i for i in range(len(self.measures)) if not pattern >> i & 1]
        precision = np.linalg.pinv(self.covariance[np.ix_(observed, observed)])
        gain = self.covariance[:, observed] @ precision
        gain[observed] = np.eye(len(observed))
        residuals = (
            np.eye(self.slopes.shape[1])[self.measures[observed]]
            - self.slopes[observed]
        )
        return (
            self.slopes + gain @ residuals,
            self.covariance - gain @ self.covariance[observed],
        )

    def _expected_products(
        self, products_by_pattern: Mapping[int, np.ndarray]
    ) -> np.ndarray:
        """Compute the expected complete-data cross-products under this model (E-step)."""
        n_cols = self.slopes.shape[1]
        expected = np.zeros((n_cols, n_cols))
        for pattern, observed in products_by_pattern.items():
            imputation_map = np.eye(n_cols)
            imputation_map[self.measures], conditional_cov = self.conditional(pattern)
            expected += imputation_map @ observed @ imputation_map.T
            expected[np.ix_(self.measures, self.measures)] += (
                observed[0, 0] * conditional_cov
            )
        return expected

    def _refitted(self, products: np.ndarray) -> NormalModel:
        measures = self.measures
        covariates = np.delete(np.arange(len(products)), measures)
        slopes = np.zeros_like(self.slopes)
        inverse = np.linalg.pinv(products[np.ix_(covariates, covariates)], rcond=1e-12)
        slopes[:, covariates] = products[np.ix_(measures, covariates)] @ inverse
        residual_scatter = (
            products[np.ix_(measures, measures)] - slopes @ products[:, measures]
        )
        return NormalModel(measures, slopes, residual_scatter / products[0, 0])

    def _parameters(self) -> np.ndarray:
        return np.hstack([self.slopes, self.covariance])
