"""Small dense solves on moment matrices.

Fits that regress columns on each other (variance inflation, recursive
elimination, ridge, lasso) only need the p x p cross-product matrix of the
design, which one distributed pass produces (see ``moments``). The solves
below run on the driver over those p x p numbers; rows never leave the
executors.
"""

from __future__ import annotations

import numpy as np

# Relative eigenvalue cut-off below which a direction counts as singular.
RCOND = 1e-12


def vif_from_gram(gram: np.ndarray) -> np.ndarray:
    """Variance inflation of each column from the uncentred Gram matrix X'X.

    R2_i = 1 - RSS_i / sum(x_i^2) of x_i regressed on the others without an
    intercept; vif = 1 / (1 - R2). An exact linear combination gives +inf.
    """
    p = gram.shape[0]
    d = np.sqrt(np.diag(gram))
    out = np.full(p, np.inf)
    for i in range(p):
        if d[i] == 0:
            out[i] = np.nan
            continue
        others = [k for k in range(p) if k != i and d[k] > 0]
        if not others:
            out[i] = 1.0
            continue
        scale = d[others]
        a = gram[np.ix_(others, others)] / np.outer(scale, scale)
        b = gram[others, i] / (scale * d[i])
        w, *_ = np.linalg.lstsq(a, b, rcond=RCOND)
        unexplained = 1.0 - float(b @ w)
        out[i] = np.inf if unexplained <= 1e-13 else 1.0 / unexplained
    return out


def ols_min_norm(cov: np.ndarray, cross: np.ndarray) -> np.ndarray:
    """Least-squares slopes from centred moments, minimum-norm when singular.

    ``cov`` is the centred X'X and ``cross`` the centred X'y. Columns are
    equilibrated first, so what counts as singular does not depend on units.
    The part of that solution in the null space of X is then taken off in the
    original units, which leaves pinv(X) y.
    """
    d = np.sqrt(np.diag(cov))
    d = np.where(d > 0, d, 1.0)
    a = cov / np.outer(d, d)
    b = cross / d
    values, vectors = np.linalg.eigh(a)
    kept = values > RCOND * values[-1]
    w = vectors[:, kept] @ ((vectors[:, kept].T @ b) / values[kept]) / d
    null, _ = np.linalg.qr(vectors[:, ~kept] / d[:, None])
    return w - null @ (null.T @ w)


def ridge(cov: np.ndarray, cross: np.ndarray, alpha: float) -> np.ndarray:
    """Slopes minimising |y - Xw - b|^2 + alpha |w|^2 from centred moments."""
    p = cov.shape[0]
    return np.linalg.solve(cov + alpha * np.eye(p), cross)


def lasso(cov: np.ndarray, cross: np.ndarray, n: float, alpha: float,
          tol: float = 1e-13, max_sweeps: int = 200000) -> np.ndarray:
    """Slopes minimising (1/2n)|y - Xw - b|^2 + alpha |w|_1 by coordinate descent.

    Works on the centred moments: with C = X'X / n and c = X'y / n the
    objective is w'Cw/2 - c'w + alpha |w|_1 (plus a constant). Sweeps stop
    when no coefficient moves by more than ``tol`` relative to the largest;
    if that takes more than ``max_sweeps``, the fit fails.
    """
    c_mat = cov / n
    c_vec = cross / n
    p = c_mat.shape[0]
    w = np.zeros(p)
    diag = np.diag(c_mat).copy()
    grad = c_vec.copy()        # c - C w, kept up to date
    for _ in range(max_sweeps):
        biggest = 0.0
        scale = max(1.0, float(np.max(np.abs(w))))
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = grad[j] + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            delta = new - w[j]
            if delta != 0.0:
                grad -= c_mat[:, j] * delta
                w[j] = new
                biggest = max(biggest, abs(delta))
        if biggest <= tol * scale:
            return w
    raise RuntimeError(f"the lasso did not converge in {max_sweeps} sweeps")


def lasso_objective(cov: np.ndarray, cross: np.ndarray, syy: float, n: float,
                    alpha: float, w: np.ndarray) -> float:
    """(1/2n)|yc - Xc w|^2 + alpha |w|_1 from centred moments."""
    rss = syy - 2 * cross @ w + w @ cov @ w
    return float(rss / (2 * n) + alpha * np.abs(w).sum())
