"""Ordinary and regularised least squares, fitted in a single pass over the data.

The pass reduces the rows to a triangular factor (a tall-skinny QR decomposition, Demmel et al. 2012).
Unlike the normal equations, this does not square the condition number, so high-degree polynomials stay
accurate. Every penalty, degree and regularisation path is then solved on that small factor.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.numeric import vector
from loadlens.functions.sql import array
from loadlens.models.examples import Examples, Model
from loadlens.models.expansions import Monomials, with_intercept
from loadlens.operators.batches import row_slices, with_computed
from loadlens.operators.blocks import Block, merge_with

_RANK_TOLERANCE = 1e-12
_MAX_SWEEPS = 20_000
_GAMMA_PRIOR = 1e-6
_EXPANDED_ROWS = 384


def stack_factors(*matrices: np.ndarray) -> np.ndarray:
    """Stack the matrices vertically and return the triangular QR factor, which has the same Gram matrix."""
    return np.linalg.qr(np.vstack(matrices), mode="r")


@dataclass(frozen=True)
class LeastSquares:
    """A regression problem, stored as the triangular QR factor of the matrix [1, features, target].

    Solvers return coefficient vectors whose first element is the unpenalised intercept.
    """

    factor: np.ndarray

    @property
    def rows(self) -> float:
        """The number of rows, or their total weight if weighted."""
        return float(np.rint(self.factor[0, 0] ** 2))

    @cached_property
    def _centred(self) -> tuple[np.ndarray, np.ndarray]:
        return self.factor[1:, 1:-1], self.factor[1:, -1]

    def _with_intercept(self, weights: np.ndarray) -> np.ndarray:
        means = self.factor[0] / (self.factor[0, 0] or 1)
        return np.concatenate([[means[-1] - means[1:-1] @ weights], weights])

    def squared_error(self, coefficients: np.ndarray) -> float:
        """Return the residual sum of squares for the given coefficients."""
        return float(np.sum((self.factor @ np.append(coefficients, -1)) ** 2))

    def rmse(self, coefficients: np.ndarray) -> float:
        """Return the root mean squared error for the given coefficients."""
        return (self.squared_error(coefficients) / self.rows) ** 0.5

    def ordinary(self, num_terms: int | None = None) -> np.ndarray:
        """Return the minimum-norm least squares solution using the first ``num_terms`` features."""
        x, y = self._centred
        weights = np.zeros(x.shape[1])
        weights[:num_terms] = np.linalg.lstsq(
            x[:num_terms, :num_terms], y[:num_terms], rcond=_RANK_TOLERANCE
        )[0]
        return self._with_intercept(weights)

    @cached_property
    def _spectrum(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        u, singular_values, vt = np.linalg.svd(self._centred[0], full_matrices=False)
        return u.T @ self._centred[1], singular_values, vt.T

    def ridge(self, alpha: float = 1.0) -> np.ndarray:
        """Minimise the residual sum of squares plus ``alpha`` times the squared L2 norm of the weights."""
        projected_y, singular_values, v = self._spectrum
        return self._with_intercept(
            v @ (projected_y * singular_values / (singular_values**2 + alpha))
        )

    def lasso_limit(self) -> float:
        """Return the smallest lasso penalty at which all feature weights are zero."""
        x, y = self._centred
        return float(np.abs(x.T @ y).max() / self.rows)

    def lasso(self, alpha: float = 0.01) -> np.ndarray:
        """Minimise half the mean squared error plus ``alpha`` times the L1 norm of the weights."""
        return self.elastic_net(alpha, l1_ratio=1.0)

    def elastic_net(self, alpha: float = 0.01, l1_ratio: float = 0.5) -> np.ndarray:
        """Solve as :meth:`lasso`, but apply a fraction ``1 - l1_ratio`` of the penalty to half the squared L2 norm.

        Coordinate descent only needs to find the signs of the weights; a linear solve gives their exact values.
        """
        x, y = self._centred
        num_rows = max(self.rows, 1)
        l1_penalty = alpha * l1_ratio
        gram = x.T @ x / num_rows + alpha * (1 - l1_ratio) * np.eye(x.shape[1])
        xty = x.T @ y / num_rows
        tolerance = 1e-12 * max(np.abs(xty).max(), l1_penalty)
        weights = np.zeros(len(xty))
        for _ in range(_MAX_SWEEPS):
            for j in np.flatnonzero(np.diag(gram)):
                rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
                weights[j] = np.sign(rho) * max(abs(rho) - l1_penalty, 0) / gram[j, j]
            signs = np.sign(weights)
            active = np.flatnonzero(weights)
            candidate = np.zeros(len(xty))
            candidate[active] = np.linalg.lstsq(
                gram[np.ix_(active, active)],
                (xty - l1_penalty * signs)[active],
                rcond=_RANK_TOLERANCE,
            )[0]
            kkt_violations = np.abs(
                xty - gram @ candidate - l1_penalty * signs
            ) - l1_penalty * (signs == 0)
            if (
                np.sign(candidate) == signs
            ).all() and kkt_violations.max() <= tolerance:
                return self._with_intercept(candidate)
        return self._with_intercept(weights)

    def evidence_precisions(self) -> tuple[float, float]:
        """Estimate the noise and weight precisions by maximising the marginal likelihood (MacKay 1992)."""
        eigenvalues = self._spectrum[1] ** 2
        noise_precision = 1 / (
            np.sum(self._centred[1] ** 2) / max(self.rows, 1) + 1e-16
        )
        weight_precision = 1.0
        for _ in range(_MAX_SWEEPS):
            coefficients = self.ridge(weight_precision / noise_precision)
            previous = (noise_precision, weight_precision)
            effective_dof = np.sum(
                noise_precision
                * eigenvalues
                / (weight_precision + noise_precision * eigenvalues)
            )
            weight_precision = (effective_dof + 2 * _GAMMA_PRIOR) / (
                np.sum(coefficients[1:] ** 2) + 2 * _GAMMA_PRIOR
            )
            noise_precision = (self.rows - effective_dof + 2 * _GAMMA_PRIOR) / (
                self.squared_error(coefficients) + 2 * _GAMMA_PRIOR
            )
            if np.allclose(
                (noise_precision, weight_precision), previous, rtol=1e-13, atol=0
            ):
                break
        return float(noise_precision), float(weight_precision)

    def bayesian_ridge(self) -> np.ndarray:
        """Solve ridge regression with the penalty derived from :meth:`evidence_precisions`."""
        noise_precision, weight_precision = self.evidence_precisions()
        return self.ridge(weight_precision / noise_precision)


def least_squares_problems(examples: Examples, degree: int = 1) -> list[LeastSquares]:
    """Build one least squares problem per fit in a single pass, using polynomial features up to ``degree``."""
    expand = Monomials(degree)
    num_fits = examples.fits
    num_columns = len(expand.terms(examples.width)) + 2

    def factorise(block: Block) -> list[np.ndarray]:
        factors = [np.zeros((2, num_columns))] * num_fits
        for rows in row_slices(len(block.x), num_columns, cells=1 << 22):
            design = np.column_stack(
                [with_intercept(expand(block.x[rows])), block.y[rows]]
            )
            for fit_no, weights in enumerate(block.weights[rows].T.astype(float)):
                weighted = design[weights > 0] * np.sqrt(weights[weights > 0])[:, None]
                factors[fit_no] = stack_factors(factors[fit_no], weighted)
        return factors

    return [
        LeastSquares(factor)
        for factor in examples.reduce_once(factorise, merge_with(stack_factors))
    ]


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model over an intercept and expanded features, with coefficients indexed by fit and setting."""

    coefficients: np.ndarray
    expand: Callable[[np.ndarray], np.ndarray] = Monomials(1)

    def prepare(self, x: np.ndarray) -> np.ndarray:
        return with_intercept(self.expand(x))

    def outputs(self, prepared: np.ndarray, fit_no: int) -> np.ndarray:
        return (self.coefficients[fit_no] @ prepared.T)[:, :, None]

    def score(
        self, df: DataFrame, features: Sequence[str], output_col: str, fit_no: int = 0
    ) -> DataFrame:
        """Score polynomials in SQL to avoid Python overhead, and wider expansions in chunks that fit the CPU cache."""

        def score_batch(x: np.ndarray) -> np.ndarray:
            slices = row_slices(len(x), 1, _EXPANDED_ROWS)
            return np.hstack(
                [self.outputs(self.prepare(x[rows]), fit_no) for rows in slices]
            ).swapaxes(0, 1)

        if not isinstance(self.expand, Monomials):
            return with_computed(
                df, output_col, score_batch, vector(features), "array<array<double>>"
            )
        setting_exprs = (
            array([self.expand.weighted_sum(features, coefs)])
            for coefs in self.coefficients[fit_no]
        )
        return df.withColumn(output_col, F.expr(array(setting_exprs)))


def fit_linear(
    examples: Examples,
    solvers: Sequence[Callable[[LeastSquares], np.ndarray]] = (LeastSquares.ordinary,),
) -> LinearModel:
    """Fit a linear model with one setting per solver, such as ``LeastSquares.ridge``."""
    problems = least_squares_problems(examples)
    return LinearModel(
        np.array([[solve(problem) for solve in solvers] for problem in problems])
    )


def fit_polynomial(examples: Examples, degrees: Sequence[int] = (3,)) -> LinearModel:
    """Fit a polynomial regression by least squares, with one setting per degree."""
    problems = least_squares_problems(examples, max(degrees))
    term_counts = [len(Monomials(degree).terms(examples.width)) for degree in degrees]
    return LinearModel(
        np.array([[p.ordinary(n) for n in term_counts] for p in problems]),
        Monomials(max(degrees)),
    )
