"""Brute-force reference implementations that share no code with the library."""

import numpy as np


def least_squares(x, y, ridge=0.0):
    """Return the intercept and minimum-norm weights minimising `SSE + ridge * sum(weights**2)`."""
    design = np.vstack([x - x.mean(axis=0), np.sqrt(ridge) * np.eye(x.shape[1])])
    target = np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    weights = np.linalg.lstsq(design, target, rcond=1e-11)[0]
    return y.mean() - x.mean(axis=0) @ weights, weights


def lasso_objective(x, y, alpha, intercept, weights):
    return (
        np.mean((y - intercept - x @ weights) ** 2) / 2 + alpha * np.abs(weights).sum()
    )


def lasso(x, y, alpha):
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(y)
    xy_cov = centred.T @ y / len(y)
    weights = _proximal_descent(lambda w: gram @ w - xy_cov, gram, alpha, steps=20_000)
    return y.mean() - x.mean(axis=0) @ weights, weights


def logistic_objective(x, y, sample_weights, l1, l2, intercept, weights):
    log_odds = intercept + x @ weights
    loss = np.mean(sample_weights * (np.logaddexp(0, log_odds) - y * log_odds))
    return loss + np.sum(l1 * np.abs(weights) + l2 * weights**2 / 2)


def logistic(x, y, sample_weights, l1, l2, steps=1500):
    """Minimise `logistic_objective`. Each penalty is a scalar or a per-feature array."""
    means, ones = x.mean(axis=0), np.ones(x.shape[1])
    design = np.column_stack([np.ones(len(y)), x - means])
    l1, l2 = np.r_[0, l1 * ones], np.r_[0, l2 * ones]
    loss_weights = sample_weights * np.ones(len(y)) / len(y)

    def gradient(w):
        return design.T @ (loss_weights * (sigmoid(design @ w) - y)) + l2 * w

    hessian_bound = design.T @ (design * loss_weights[:, None]) / 4 + np.diag(l2)
    solution = _proximal_descent(gradient, hessian_bound, l1, steps)
    return solution[0] - means @ solution[1:], solution[1:]


def balanced(y):
    return len(y) / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))


def sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def errors(y_true, y_pred):
    residuals = y_true - y_pred
    mse = np.mean(residuals**2)
    return np.abs(residuals).mean(), np.sqrt(mse), 1 - mse / y_true.var()


def roc_auc(y_true, scores):
    score_diffs = scores[y_true == 1][:, None] - scores[y_true == 0]
    return (
        np.mean((score_diffs > 0) + (score_diffs == 0) / 2)
        if score_diffs.size
        else None
    )


def average_precision(y_true, scores):
    precisions = [y_true[scores >= score].mean() for score in scores[y_true == 1]]
    return np.mean(precisions) if precisions else None


def log_loss(y_true, scores):
    p = np.clip(scores, 2.0**-52, 1 - 2.0**-52)
    return -np.mean(np.log(np.where(y_true == 1, p, 1 - p)))


def macro_f1(y_true, scores, threshold):
    y_pred = (scores >= threshold).astype(int)
    totals = [np.sum(y_true == c) + np.sum(y_pred == c) for c in (0, 1)]
    true_positives = [np.sum((y_true == c) & (y_pred == c)) for c in (0, 1)]
    return (
        sum(2 * tp / total if total else 0 for tp, total in zip(true_positives, totals))
        / 2
    )


def nearest(query, points, ids, k, p):
    """Return IDs and distances of the `k` nearest points, ordered by rounded distance, then ID."""
    distances = np.linalg.norm(points - query, ord=p, axis=1)
    order = np.lexsort((ids, distances.round(9)))[:k]
    return ids[order], distances[order]


def _proximal_descent(gradient, hessian_bound, l1, steps):
    """Run accelerated proximal gradient descent with soft thresholding and adaptive restart."""
    scale = np.sqrt(np.maximum(np.diag(hessian_bound), 1e-30))
    step_size = 1 / (
        scale**2 * np.linalg.norm(hessian_bound / np.outer(scale, scale), 2)
    )
    w = lookahead = np.zeros(len(scale))
    since_restart = 0
    for _ in range(steps):
        w_next = lookahead - step_size * gradient(lookahead)
        w_next = np.sign(w_next) * np.maximum(np.abs(w_next) - step_size * l1, 0)
        since_restart = (
            0
            if ((lookahead - w_next) / step_size) @ (w_next - w) > 0
            else since_restart + 1
        )
        w, lookahead = w_next, w_next + since_restart / (since_restart + 3) * (
            w_next - w
        )
    return w
