"""Least squares regression and PCA from one group's moments."""

import numpy as np

# Thresholds below which correlation eigenvalues and unexplained variance ratios count as zero.
_SINGULARITY_TOLERANCE = 1e-12
_PERFECT_FIT_TOLERANCE = 1e-14


def _scatter_matrix(cross_products, n_variables):
    upper = np.zeros((n_variables, n_variables))
    upper[np.triu_indices(n_variables)] = cross_products
    return upper + np.triu(upper, 1).T


def _correlation_matrix(scatter):
    """Return the correlation matrix and scale factors. Entries for constant variables stay zero."""
    scale = np.sqrt(np.maximum(np.diag(scatter), 0.0))
    scale[scale == 0] = 1.0
    return scatter / np.outer(scale, scale), scale


def least_squares(n, means, cross_products, predictors):
    """Regress the last variable on an intercept and the variables at indices ``predictors``.

    Returns coefficients and their standard errors (intercept first, 0 for unused variables),
    the design matrix rank and R-squared. A rank-deficient design gets the minimum-norm solution.
    """
    predictors, means = list(predictors), np.asarray(means)
    scatter = _scatter_matrix(cross_products, len(means))
    correlations, scale = _correlation_matrix(scatter[np.ix_(predictors, predictors)])
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    directions = eigenvectors / scale[:, None]
    is_nonzero = eigenvalues > _SINGULARITY_TOLERANCE
    whitening = directions[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    loadings = whitening.T @ scatter[predictors, -1]

    # The intercept depends on the slopes, since the fit passes through the means.
    with_intercept = np.vstack([-means[predictors], np.eye(len(predictors))])
    intercept_only = np.eye(len(predictors) + 1)[:, :1]
    # Project out the null space to get the minimum-norm solution.
    null_space = np.linalg.qr(with_intercept @ directions[:, ~is_nonzero])[0]
    projector = np.eye(len(predictors) + 1) - null_space @ null_space.T
    projector[np.diag(projector) < 1e-15] = 0.0
    basis = projector @ np.hstack(
        [intercept_only / np.sqrt(n), with_intercept @ whitening]
    )

    total_ss, rank = scatter[-1, -1], basis.shape[1]
    residual_ss = total_ss - loadings @ loadings
    if residual_ss < _PERFECT_FIT_TOLERANCE * total_ss:
        residual_ss = 0.0
    terms = [0, *(index + 1 for index in predictors)]
    coefficients = np.zeros(len(means))
    std_errors = np.zeros(len(means))
    coefficients[terms] = basis @ np.append(means[-1] * np.sqrt(n), loadings)
    std_errors[terms] = np.sqrt((basis**2).sum(axis=1) * residual_ss / max(n - rank, 1))
    return (
        coefficients,
        std_errors,
        rank,
        1 - residual_ss / total_ss if total_ss > 0 else None,
    )


def principal_axes(cross_products, n_variables, n_axes):
    """Return the correlation matrix's leading unit eigenvectors and percent of variance explained.

    Each axis is signed so that its first clearly non-zero loading is positive, for reproducibility.
    """
    correlations = _correlation_matrix(_scatter_matrix(cross_products, n_variables))[0]
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    axes = eigenvectors.T[::-1][:n_axes]
    axes = [axis * np.sign(axis[np.argmax(np.abs(axis) > 1e-6)]) for axis in axes]
    total_variance = np.trace(correlations)
    return axes, (
        100 * np.maximum(eigenvalues[::-1][:n_axes], 0) / total_variance
        if total_variance > 0
        else None
    )
