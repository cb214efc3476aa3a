"""Grouped linear models on top of :mod:`marketlens.operators.moments`.

Spark reduces each group to its moments, with the response as the last variable. Python UDFs only
receive one such row per group; prediction and scoring stay in the JVM.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.numerics import linear, tails
from marketlens.operators.moments import pairs

_MODEL_SCHEMA = (
    "coefficients array<double>, std_errors array<double>, rank int, r2 double"
)

# Mean squared error below which predictions are treated as exact.
_ZERO_ERROR_TOLERANCE = 1e-20


def least_squares(moments_col: Column | str, feature_indices: Sequence[int]) -> Column:
    """Fit a least-squares model from a moments struct, using the variables at ``feature_indices``.

    The result has ``coefficients`` and ``std_errors`` (intercept first), ``rank`` and ``r2``.
    """

    @F.pandas_udf(_MODEL_SCHEMA)
    def fit(groups: pd.DataFrame) -> pd.DataFrame:
        fits = [
            linear.least_squares(*group, feature_indices)
            for group in groups.itertuples(index=False)
        ]
        return pd.DataFrame(fits, columns=["coefficients", "std_errors", "rank", "r2"])

    return fit(moments_col)


def predict(coefficients_col: str, features: Sequence[str]) -> Column:
    """Apply the coefficients in ``coefficients_col`` to a row's ``features``."""
    terms = (
        f" + {coefficients_col}[{i + 1}] * {name}" for i, name in enumerate(features)
    )
    return F.expr(f"{coefficients_col}[0]{''.join(terms)}")


def holdout_r2(coefficients_col: str, moments_col: str, n_features: int) -> Column:
    """Compute R-squared on a holdout set from its moments, with the holdout mean as the baseline.

    If the holdout response is constant, the result is 1 for exact predictions and 0 otherwise.
    """
    weights = [*(f"{coefficients_col}[{i + 1}]" for i in range(n_features)), "-1"]
    terms = [
        f"{1 if i == j else 2} * {weights[i]} * {weights[j]} * {moments_col}.products[{k}]"
        for k, (i, j) in enumerate(pairs(n_features + 1))
    ]
    means = [f"{moments_col}.means[{i}]" for i in range(n_features + 1)]
    bias = predict(coefficients_col, means[:-1]) - F.expr(means[-1])
    n = F.col(f"{moments_col}.n")
    ss_res = F.greatest(F.expr(" + ".join(terms)), F.lit(0.0)) + n * bias * bias
    ss_tot = F.expr(f"{moments_col}.products[{len(terms) - 1}]")
    return (
        F.when(ss_tot > 0, 1 - ss_res / ss_tot)
        .when(ss_res <= n * _ZERO_ERROR_TOLERANCE, 1.0)
        .otherwise(0.0)
    )


def f_test_p(statistic: Column, model_dof: Column, residual_dof: Column) -> Column:
    """Return the upper-tail p-value of an F statistic, or null where the test is undefined."""

    @F.pandas_udf("double")
    def compute_p_values(
        statistics: pd.Series, model_dofs: pd.Series, residual_dofs: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(tails.f_tail, statistics, model_dofs, residual_dofs), dtype=float
        )

    return compute_p_values(statistic, model_dof, residual_dof)


def t_test_p(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return f_test_p(statistic * statistic, F.lit(1), dof)


def t_critical(alpha: float, dof: Column) -> Column:
    """Return the critical t value for a two-sided 1 - ``alpha`` confidence interval."""

    @F.pandas_udf("double")
    def compute_critical_values(dofs: pd.Series) -> pd.Series:
        return dofs.map(
            {value: tails.t_critical(alpha, value) for value in dofs.unique()}
        )

    return compute_critical_values(dof)


def principal_axes(products_col: Column | str, n_variables: int, n_axes: int) -> Column:
    """Run PCA on the standardised variables; return the top ``axes`` and variance ``shares``."""

    @F.pandas_udf("axes array<array<double>>, shares array<double>")
    def decompose(groups: pd.Series) -> pd.DataFrame:
        components = [
            linear.principal_axes(group, n_variables, n_axes) for group in groups
        ]
        return pd.DataFrame(components, columns=["axes", "shares"])

    return decompose(products_col)
