"""Nonlinear feature maps for linear models: polynomial features and a Gaussian (RBF) kernel approximation."""

import itertools
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from loadlens.functions.sql import balanced_sum, number, quote
from loadlens.operators.batches import row_slices, squared_distances
from loadlens.operators.blocks import Blocks
from loadlens.operators.summary import summarise

_MIN_EXPONENT = -100


@dataclass(frozen=True)
class Monomials:
    """Polynomial expansion into all monomials up to a total degree, in ascending order of degree."""

    degree: int = 1

    def terms(self, num_features: int) -> list[tuple[int, ...]]:
        """Return the indices of the features multiplied in each monomial."""
        by_degree = (
            itertools.combinations_with_replacement(range(num_features), d)
            for d in range(1, self.degree + 1)
        )
        return list(itertools.chain(*by_degree))

    def names(self, features: Sequence[str]) -> list[str]:
        """Return a readable name for each monomial, such as ``cpu^2*memory``."""
        powers = (Counter(term).items() for term in self.terms(len(features)))
        return [
            "*".join(
                features[i] + (f"^{power}" if power > 1 else "") for i, power in term
            )
            for term in powers
        ]

    def weighted_sum(self, features: Sequence[str], coefficients: np.ndarray) -> str:
        """Return a SQL expression that evaluates the polynomial. The first coefficient is the intercept."""
        term_factors = [
            [],
            *([quote(features[i]) for i in term] for term in self.terms(len(features))),
        ]
        return balanced_sum(
            [
                " * ".join([number(weight), *factors])
                for weight, factors in zip(coefficients, term_factors)
            ]
        )

    def __call__(self, x: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(x.T)
        products = {(): 1.0}
        for term in self.terms(x.shape[1]):
            products[term] = products[term[:-1]] * columns[term[-1]]
        return np.array(list(products.values())[1:]).T


def polynomial_features(
    df: DataFrame, features: Sequence[str], degree: int
) -> DataFrame:
    """Add a named column for every monomial of degree 2 through ``degree``."""
    monomials = Monomials(degree)
    product_exprs = (
        f"{' * '.join(f'double({quote(features[i])})' for i in term)} AS {quote(name)}"
        for term, name in zip(monomials.terms(len(features)), monomials.names(features))
        if len(term) > 1
    )
    return df.selectExpr("*", *product_exprs)


@dataclass(frozen=True)
class KernelMap:
    """Maps each row to its similarities, ``exp(-gamma * squared distance)``, to a fixed set of landmarks.

    Weighted sums of these similarities approximate functions in the Gaussian kernel's space. This is the
    Nyström method (Williams and Seeger 2001), using the centres from a summary of all rows as landmarks.
    """

    landmarks: np.ndarray
    gamma: float

    @classmethod
    def fit(cls, blocks: Blocks, gamma: float, max_landmarks: int) -> "KernelMap":
        """Compute up to ``max_landmarks`` landmarks in a single pass."""
        return cls(summarise(blocks, max_landmarks).centres, gamma)

    def norm_matrix(self) -> np.ndarray:
        """Return the Gram matrix ``M``, where ``w @ M @ w`` is the squared norm of the function with weights ``w``."""
        return self(self.landmarks)

    def write_design(self, x: np.ndarray, out: np.ndarray) -> None:
        """Write an intercept column and the kernel features to ``out``, using one matrix product for the exponents."""
        x = x - self.landmarks[0]
        landmarks = self.landmarks - self.landmarks[0]
        left = np.column_stack([x, np.square(x).sum(axis=1), np.ones(len(x))])
        right = np.zeros((left.shape[1], len(landmarks) + 1))
        right[:, 1:] = -self.gamma * np.vstack(
            [
                -2 * landmarks.T,
                np.ones(len(landmarks)),
                np.square(landmarks).sum(axis=1),
            ]
        )
        for rows in row_slices(*out.shape, cells=1 << 15):
            exponents = np.matmul(left[rows], right, out=out[rows])
            if exponents.min() < _MIN_EXPONENT:
                exponents[exponents < _MIN_EXPONENT] = _MIN_EXPONENT
            np.exp(exponents, out=exponents)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        exponents = squared_distances(x, self.landmarks)
        exponents *= -self.gamma
        return np.exp(
            np.maximum(exponents, _MIN_EXPONENT, out=exponents), out=exponents
        )


def with_intercept(x: np.ndarray) -> np.ndarray:
    """Return the matrix with a leading column of ones."""
    return np.column_stack([np.ones(len(x)), x])
