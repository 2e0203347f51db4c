"""Logistic regression over sparse binary features, with L1 regularization and an arbitrary quadratic penalty."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# In units of per-row log loss. A feature must explain about two rows to get a nonzero weight.
_L1_PENALTY = 1.0
_L2_PENALTY = 0.01
# Featureless pseudo-observations that keep the intercept finite and favor class 0 when labels are missing.
_PRIOR_LABELS = (0, 0, 1)
_TOLERANCE = 1e-6


def fit_sparse_logistic(
    rows: pa.ChunkedArray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    penalty: Mapping[tuple[str, str], float],
) -> tuple[float, dict[str, float]]:
    """Return the intercept and nonzero weights that minimize the total log loss plus w'Qw and the L1 penalty.

    Each entry of `rows` lists the `feature_names` present in that row, and `penalty` holds the entries of the
    symmetric matrix Q. Runs coordinate descent with Newton steps until a full pass no longer reduces the loss.
    """
    rows = rows.combine_chunks()
    dim = len(feature_names)
    labels = np.append(labels, _PRIOR_LABELS)
    features = pc.index_in(
        pc.list_flatten(rows), pa.array(feature_names, pa.string())
    ).to_numpy()
    row_ids = pc.list_parent_indices(rows).to_numpy()
    rows_by_feature = np.split(
        row_ids[np.lexsort((row_ids, features))],
        np.cumsum(np.bincount(features, minlength=dim)),
    )
    rows_by_feature[dim] = np.arange(len(labels))
    feature_index = {name: i for i, name in enumerate(feature_names)}
    penalty_rows = [{} for _ in rows_by_feature]
    for (name, other), coef in sorted(penalty.items()):
        penalty_rows[feature_index[name]][feature_index[other]] = coef
    is_coupled = np.array(list(map(bool, penalty_rows[:dim])), bool)

    weights = np.zeros(dim + 1)
    logits = np.zeros(len(labels))
    loss_reduction = np.inf
    while loss_reduction > _TOLERANCE * len(labels):
        # Find the active set in one pass: most weights are 0 and their gradients are too small to change them.
        gradients = np.bincount(features, (_sigmoid(logits) - labels)[row_ids], dim)
        loss_reduction = 0.0
        for feature in (
            dim,
            *np.flatnonzero(
                (abs(gradients) > _L1_PENALTY) | (weights[:dim] != 0) | is_coupled
            ),
        ):
            feature_rows, weight = rows_by_feature[feature], weights[feature]
            probs = _sigmoid(logits[feature_rows])
            penalty_term = sum(
                coef * weights[other] for other, coef in penalty_rows[feature].items()
            )
            gradient = (probs - labels[feature_rows]).sum() + 2 * (
                penalty_term + _L2_PENALTY * weight
            )
            hessian = (probs * (1 - probs)).sum() + 2 * (
                penalty_rows[feature].get(feature, 0) + _L2_PENALTY
            )
            newton_weight = weight - gradient / hessian
            shrinkage = _L1_PENALTY / hessian if feature < dim else 0
            # Clip the step to [-1, 1], where the curvature changes too little for it to increase the loss.
            step = min(
                max(
                    np.sign(newton_weight) * max(abs(newton_weight) - shrinkage, 0)
                    - weight,
                    -1,
                ),
                1,
            )
            weights[feature] += step
            logits[feature_rows] += step
            loss_reduction += hessian * step**2 / 2
    return float(weights[dim]), {
        name: weight for name, weight in zip(feature_names, weights.tolist()) if weight
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
