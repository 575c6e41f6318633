"""A linear softmax classifier, fitted to the exact optimum with Newton's method.

Each iteration aggregates the loss, gradient and Hessian in one pass, and convergence takes about
ten regardless of feature scale. Spark ML's L-BFGS standardises features internally, so with a
penalty on unscaled coefficients it can fail to converge even after thousands of passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from breedlens.imaging.chunks import prepare_network_input
from breedlens.models.network import Layer, Network, log_softmax
from breedlens.models.training import Shards
from breedlens.operators.inference import compute_network_output
from breedlens.schemas import InputError

# Maximum Hessian dimension, which limits the matrix to 128 MB per task.
MAX_PARAMETERS = 4096

_MAX_PASSES = 200
_TOLERANCE = 1e-12
_MASKED_LOGIT = -1e30


def _as_network(params: np.ndarray, labels: Sequence[int], n_classes: int) -> Network:
    """Build a single-layer softmax network, masking classes that are not in ``labels``.

    ``params`` has one row per label: the coefficients followed by the intercept.
    """
    weights = np.zeros((params.shape[1] - 1, n_classes))
    bias = np.full(n_classes, _MASKED_LOGIT)
    weights[:, labels], bias[labels] = params[:, :-1].T, params[:, -1]
    return Network((Layer("dense", activation="softmax", weights=weights, bias=bias),))


def _compute_loss_and_derivatives(
    network: Network, chunk: pa.RecordBatch, labels: Sequence[int]
) -> np.ndarray:
    """Return a chunk's weighted loss, gradient and Hessian as one flat vector."""
    x = np.column_stack([prepare_network_input(chunk), np.ones(len(chunk))])
    weights = chunk["weight"].to_numpy()
    one_hot = chunk["label"].to_numpy()[:, None] == labels
    log_probs = log_softmax(compute_network_output(network, chunk))[:, labels]
    probs = np.exp(log_probs)

    prob_weighted_x = (probs[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    hessian = -((prob_weighted_x.T * weights) @ prob_weighted_x).reshape(
        2 * (len(labels), x.shape[1])
    )
    for label_idx, label_probs in enumerate(probs.T):
        hessian[label_idx, :, label_idx] += (x.T * (weights * label_probs)) @ x
    gradient = ((probs - one_hot).T * weights) @ x
    return np.concatenate(
        [[-weights @ log_probs[one_hot]], gradient.ravel(), hessian.ravel()]
    )


def fit_softmax(
    train: Shards,
    labels: list[int],
    n_features: int,
    n_classes: int,
    penalty: float = 0.005,
) -> tuple[Network, float]:
    """Fit a classifier for the ``labels`` in the training data and return it with its loss.

    The loss is the mean weighted cross-entropy plus ``penalty`` times the squared L2 norm of the
    coefficients.
    """
    params = np.zeros((len(labels), n_features + 1))
    if params.size > MAX_PARAMETERS:
        raise InputError(
            f"{params.size} parameters are too many for an exact fit; train a head"
        )
    l2_diagonal = np.tile([2 * penalty] * n_features + [0], len(labels))

    loss, step = np.inf, np.zeros_like(params)
    for _ in range(_MAX_PASSES):
        trial_params = params - step
        network = _as_network(trial_params, labels, n_classes)
        sums = train.chunk_total(
            network,
            lambda net, chunk: _compute_loss_and_derivatives(net, chunk, labels),
            1 + params.size + params.size**2,
        )
        (trial_loss,), gradient, hessian = np.split(
            sums / train.n_rows, [1, 1 + params.size]
        )
        trial_loss += l2_diagonal @ trial_params.ravel() ** 2 / 2
        if trial_loss > loss:
            step /= 2
            continue

        params = trial_params
        loss = trial_loss
        gradient = gradient + l2_diagonal * trial_params.ravel()
        # Shifting all intercepts equally has no effect, so add damping to keep the Hessian invertible.
        hessian = hessian.reshape(params.size, -1) + np.diag(l2_diagonal + 1e-10)
        step = np.linalg.solve(hessian, gradient).reshape(params.shape)
        if gradient @ step.ravel() < _TOLERANCE:
            return network, float(loss)
    raise ArithmeticError(f"the classifier didn't converge in {_MAX_PASSES} passes")
