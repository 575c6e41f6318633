"""Sequential neural network that runs inside tasks: forward pass, gradients and the Adam update.

This module only covers the computation for a single mini-batch. Batch assignment, distribution
and aggregation are handled by Spark in ``models.training`` and ``operators.inference``.

Image tensors have shape (channels, batch, height, width), so a convolution is one matrix product.
Feature vectors have shape (batch, features).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product, takewhile
from math import prod, sqrt

import numpy as np

from breedlens.functions.scrambling import uniform_at

_PATCH_VALUES = 2**24
_ADAM_BLOCK = 2**15
_NARROW_CHANNELS = 32
_POOL_OFFSETS = tuple(product(range(2), repeat=2))


@dataclass(frozen=True, eq=False)
class Layer:
    """A layer of kind conv, avg_pool, max_pool, flatten, dense or, during training only, scale.

    ``weights`` has shape (inputs, outputs), with conv inputs ordered by row, column and channel. A
    scale layer has one fixed factor and bias per feature. ``dropout`` is applied after a ReLU.
    """

    kind: str
    side: int | None = None
    activation: str | None = None
    weights: np.ndarray | None = None
    bias: np.ndarray | None = None
    dropout: float = 0.0


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(log_softmax(logits))


def _pool_views(x: np.ndarray, pool_size: int) -> Iterator[np.ndarray]:
    """Yield a strided view of ``x`` for each offset in the pooling window."""
    height, width = (length - length % pool_size for length in x.shape[2:])
    for i, j in product(range(pool_size), repeat=2):
        yield x[:, :, i:height:pool_size, j:width:pool_size]


def _pool_windows(x: np.ndarray, pool_size: int) -> np.ndarray:
    """Return all ``_pool_views`` as one view, indexed by row and column offset in the window."""
    out_h, out_w = (length // pool_size for length in x.shape[2:])
    cropped = x[:, :, : out_h * pool_size, : out_w * pool_size]
    return cropped.reshape(*x.shape[:2], out_h, pool_size, out_w, pool_size).transpose(
        3, 5, 0, 1, 2, 4
    )


def _conv_views(padded: np.ndarray, kernel_size: int) -> Iterator[np.ndarray]:
    """Yield a view of ``padded`` for each offset in the convolution kernel."""
    out_h, out_w = (length - kernel_size + 1 for length in padded.shape[2:])
    for i, j in product(range(kernel_size), repeat=2):
        yield padded[:, :, i : i + out_h, j : j + out_w]


def _allocate_padded(x: np.ndarray, kernel_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return zeros shaped like ``x`` plus convolution padding, and a view of the interior."""
    c, n, h, w = x.shape
    padded = np.zeros((c, n, h + kernel_size - 1, w + kernel_size - 1), x.dtype)
    return (
        padded,
        padded[
            :,
            :,
            kernel_size // 2 : kernel_size // 2 + h,
            kernel_size // 2 : kernel_size // 2 + w,
        ],
    )


def _im2col(x: np.ndarray, kernel_size: int) -> np.ndarray:
    """Unfold the patch around each pixel into a matrix column."""
    padded, interior = _allocate_padded(x, kernel_size)
    interior[...] = x
    return np.concatenate(list(_conv_views(padded, kernel_size))).reshape(
        kernel_size * kernel_size * len(x), -1
    )


def _forward(layer: Layer, x: np.ndarray) -> np.ndarray:
    """Compute the layer's output. Softmax is left to the caller, which may need the logits."""
    if layer.kind == "dense":
        out = x @ layer.weights + layer.bias
    elif layer.kind == "scale":
        out = x * layer.weights + layer.bias
    elif layer.kind == "conv":
        out = layer.weights.T @ _im2col(x, layer.side)
        out += layer.bias[:, None]
        out = out.reshape(-1, *x.shape[1:])
    elif layer.kind == "max_pool":
        out = reduce(np.maximum, _pool_views(x, layer.side))
    elif layer.kind == "avg_pool":
        out = (
            np.ascontiguousarray(_pool_windows(x, layer.side)).sum(axis=(0, 1))
            / layer.side**2
        )
    else:
        out = x.transpose(1, 2, 3, 0).reshape(x.shape[1], -1)
    if layer.activation == "relu":
        return np.maximum(out, 0, out=None if np.may_share_memory(out, x) else out)
    return out


def _input_gradient(
    layer: Layer, x: np.ndarray, out: np.ndarray, grad_out: np.ndarray
) -> np.ndarray:
    """Compute the loss gradient w.r.t. the layer's input ``x`` from the output gradient."""
    if layer.kind == "dense":
        return grad_out @ layer.weights.T
    if layer.kind == "scale":
        return grad_out * layer.weights
    if layer.kind == "flatten":
        return grad_out.reshape(*x.shape[1:], len(x)).transpose(3, 0, 1, 2)
    if layer.kind == "conv":
        patch_grads = (layer.weights @ grad_out.reshape(len(grad_out), -1)).reshape(
            -1, *x.shape
        )
        padded, interior = _allocate_padded(x, layer.side)
        for view, patch_grad in zip(_conv_views(padded, layer.side), patch_grads):
            view += patch_grad
        return interior
    grad_in = np.zeros_like(x)
    if layer.kind == "avg_pool":
        _pool_windows(grad_in, layer.side)[...] = grad_out / layer.side**2
    else:
        _route_max_pool_gradient(
            _pool_views(grad_in, layer.side), _pool_views(x, layer.side), out, grad_out
        )
    return grad_in


def _route_max_pool_gradient(
    grad_views: Iterable[np.ndarray],
    input_views: Iterable[np.ndarray],
    maxima: np.ndarray,
    grad_out: np.ndarray,
) -> None:
    """Write ``grad_out`` to ``grad_views`` at each window's maximum. Ties go to the first match."""
    for grad_view, input_view in zip(grad_views, input_views):
        np.multiply(grad_out, input_view == maxima, out=grad_view)
        grad_out = grad_out - grad_view


class _PooledConv:
    """A fused convolution and 2 x 2 max pool, applied to ``x``.

    The four pixels of a pooling window share one patch, a pixel wider than the kernel. This needs
    more arithmetic but far less copying, which dominates the cost of convs with few channels.
    """

    def __init__(self, layer: Layer, x: np.ndarray) -> None:
        self.x = x
        self.side = layer.side
        n_out = len(layer.bias)
        out_h, out_w = (length // 2 for length in x.shape[2:])
        patch_shape = (self.side + 1, self.side + 1, len(x))
        weights = np.zeros((*patch_shape, 2, 2, n_out), layer.weights.dtype)
        for view in self._by_corner(weights):
            view[...] = layer.weights.reshape(view.shape)

        padded, interior = _allocate_padded(x, self.side)
        interior[...] = x
        subgrids = {(i, j): padded[:, :, i::2, j::2].copy() for i, j in _POOL_OFFSETS}
        patches = np.empty((*patch_shape, x.shape[1], out_h, out_w), x.dtype)
        for i, j in np.ndindex(patch_shape[:2]):
            subgrid = subgrids[i % 2, j % 2]
            patches[i, j] = subgrid[
                :, :, i // 2 : i // 2 + out_h, j // 2 : j // 2 + out_w
            ]

        self.weights, self.patches = (
            arr.reshape(prod(patch_shape), -1) for arr in (weights, patches)
        )
        self.corners = np.empty(
            (4, n_out, *patches.shape[3:]), np.result_type(weights, x)
        )
        # Use one matmul per image so that rounding doesn't depend on its position in the chunk.
        inputs, outputs = (
            arr.reshape(-1, x.shape[1], out_h * out_w).swapaxes(0, 1)
            for arr in (patches, self.corners)
        )
        np.matmul(self.weights.T, inputs, out=outputs)
        self.maxima = self.corners.max(axis=0)
        self.out = self.maxima + layer.bias[:, None, None, None]
        if layer.activation == "relu":
            np.maximum(
                self.out, np.zeros(self.out.shape[1:], self.out.dtype), out=self.out
            )

    def _by_corner(self, fused: np.ndarray) -> list[np.ndarray]:
        """Return a kernel-sized view into the fused weights for each pooling offset."""
        fused = fused.reshape(self.side + 1, self.side + 1, len(self.x), 2, 2, -1)
        return [
            fused[i : i + self.side, j : j + self.side, :, i, j]
            for i, j in _POOL_OFFSETS
        ]

    def corner_slopes(self, grad_out: np.ndarray) -> np.ndarray:
        """Backpropagate the pool's output gradient to the convolution's output."""
        grad_conv = np.empty_like(self.corners)
        _route_max_pool_gradient(grad_conv, self.corners, self.maxima, grad_out)
        return grad_conv.reshape(4 * len(grad_out), -1)

    def weight_gradient(self, grad_conv: np.ndarray) -> np.ndarray:
        return sum(self._by_corner(self.patches @ grad_conv.T))

    def input_gradient(self, grad_conv: np.ndarray) -> np.ndarray:
        patch_size, (n_images, out_h, out_w) = self.side + 1, self.out.shape[1:]
        patch_grads = (self.weights @ grad_conv).reshape(
            patch_size, patch_size, -1, n_images, out_h, out_w
        )
        padded, interior = _allocate_padded(self.x, self.side)
        for i, j in np.ndindex(patch_size, patch_size):
            padded[:, :, i : i + 2 * out_h : 2, j : j + 2 * out_w : 2] += patch_grads[
                i, j
            ]
        return interior


@dataclass(frozen=True, eq=False)
class Network:
    """A sequence of layers. The first ``frozen`` layers are not updated during training."""

    layers: tuple[Layer, ...]
    frozen: int = 0

    @property
    def n_classes(self) -> int:
        return len(self.layers[-1].bias)

    @property
    def n_features(self) -> int:
        """The input size of the first dense layer."""
        return next(
            len(layer.weights) for layer in self.layers if layer.kind == "dense"
        )

    @property
    def n_bytes(self) -> int:
        return sum(
            layer.weights.nbytes for layer in self.layers if layer.weights is not None
        )

    @property
    def input_pool(self) -> int:
        return self.split_input_pool()[0]

    def base(self) -> Network:
        """Return the feature extractor: all layers up to and including flatten."""
        return Network(
            self.layers[: [layer.kind for layer in self.layers].index("flatten") + 1]
        )

    def head(self) -> Network:
        """Return the layers after the base."""
        return Network(self.layers[len(self.base().layers) :])

    def split_input_pool(self) -> tuple[int, Network]:
        """Return the size of a leading average pool (cheaper during resize) and the other layers."""
        if not self.layers or self.layers[0].kind != "avg_pool":
            return 1, self
        return self.layers[0].side, Network(self.layers[1:], max(self.frozen - 1, 0))

    def _pieces(self, x: np.ndarray) -> list[tuple[slice, np.ndarray]]:
        """Split ``x`` into micro-batches to bound the size of the largest im2col matrix."""
        if x.ndim == 2:
            return [(slice(None), x)]
        n_pixels, max_patch_values = x[0, 0].size, 1
        for layer in self.layers:
            if layer.kind == "conv":
                max_patch_values = max(max_patch_values, n_pixels * len(layer.weights))
            elif layer.kind.endswith("pool"):
                n_pixels //= layer.side**2
        size = max(_PATCH_VALUES // max_patch_values, 1)
        slices = [slice(start, start + size) for start in range(0, x.shape[1], size)]
        return [(batch_slice, x[:, batch_slice]) for batch_slice in slices]

    def _pooled_convs(self) -> set[int]:
        """Return the indices of the convolutions that are fused with the following max pool."""
        return {
            idx
            for idx, (conv, pool) in enumerate(zip(self.layers, self.layers[1:]))
            if (conv.kind, pool.kind, pool.side, pool.activation)
            == ("conv", "max_pool", 2, None)
            and len(conv.bias) <= _NARROW_CHANNELS
            and not conv.dropout
        }

    def forward(self, x: np.ndarray) -> np.ndarray:
        """Return the last layer's output for each input, before softmax and without dropout."""
        outputs, fused = [], self._pooled_convs()
        for _, activations in self._pieces(x):
            for idx, layer in enumerate(self.layers):
                if idx in fused:
                    activations = _PooledConv(layer, activations).out
                elif idx - 1 not in fused:
                    activations = _forward(layer, activations)
            outputs.append(activations)
        return np.concatenate(outputs, axis=0 if outputs[0].ndim == 2 else 1)

    def _trainable(self) -> list[int]:
        indices = range(self.frozen, len(self.layers))
        return [idx for idx in indices if self.layers[idx].kind in ("conv", "dense")]

    def parameters(self) -> np.ndarray:
        """Return a copy of all trainable weights and biases as a flat vector."""
        layers = [self.layers[idx] for idx in self._trainable()]
        return np.concatenate(
            [p.ravel() for layer in layers for p in (layer.weights, layer.bias)]
        )

    def with_parameters(self, vector: np.ndarray) -> Network:
        """Return a copy of this network whose trainable parameters are views of ``vector``."""
        layers = list(self.layers)
        for idx in self._trainable():
            old = layers[idx]
            weights, bias, vector = np.split(
                vector, np.cumsum([old.weights.size, old.bias.size])
            )
            layers[idx] = replace(
                old, weights=weights.reshape(old.weights.shape), bias=bias
            )
        return Network(tuple(layers), self.frozen)

    def in_double_precision(self) -> Network:
        return self.with_parameters(self.parameters().astype(np.float64))

    def loss_and_gradient(
        self,
        x: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        dropout_seeds: np.ndarray | None = None,
    ) -> tuple[float, np.ndarray]:
        """Return the weighted sum of cross-entropy losses and its gradient w.r.t. ``parameters()``.

        Each sample's dropout mask is drawn from its own 64-bit seed. Omit seeds to disable dropout.
        """
        per_sample = [labels, sample_weights] + (
            [] if dropout_seeds is None else [dropout_seeds]
        )
        results = (
            self._backpropagate(
                micro_batch, *(values[batch_slice] for values in per_sample)
            )
            for batch_slice, micro_batch in self._pieces(x)
        )
        return reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]), results)

    def _backpropagate(
        self,
        x: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        seeds: np.ndarray | None = None,
    ) -> tuple[float, np.ndarray]:
        activations = [x]
        keep_probs = []
        fused = dict.fromkeys(self._pooled_convs())
        for idx, layer in enumerate(self.layers):
            if idx in fused:
                fused[idx] = _PooledConv(layer, activations[-1])
                out = fused[idx].out
            else:
                out = (
                    activations[-1]
                    if idx - 1 in fused
                    else _forward(layer, activations[-1])
                )
            keep_probs.append(1.0 if seeds is None else 1 - layer.dropout)
            if keep_probs[-1] < 1:
                draws = uniform_at(
                    seeds[:, None], (idx << 32) + np.arange(out.shape[1])
                )
                out = out * (draws < keep_probs[-1]) / keep_probs[-1]
            activations.append(out)

        log_probs = log_softmax(activations[-1])
        target_idx = np.arange(len(labels)), labels
        grad = np.exp(log_probs)
        grad[target_idx] -= 1
        grad *= sample_weights[:, None]

        param_grads: list[np.ndarray] = []
        first_trainable = self._trainable()[0]
        for idx in reversed(range(first_trainable, len(self.layers))):
            layer = self.layers[idx]
            x = activations[idx]
            out = activations.pop()
            if layer.activation == "relu":
                grad = grad * (out > 0) / keep_probs[idx]
            if idx - 1 in fused:
                continue
            if conv := fused.get(idx):
                grad_conv = conv.corner_slopes(grad)
                param_grads = [
                    conv.weight_gradient(grad_conv),
                    grad.sum(axis=(1, 2, 3)),
                    *param_grads,
                ]
                grad = conv.input_gradient(grad_conv) if idx > first_trainable else None
                continue
            if layer.kind == "dense":
                param_grads = [x.T @ grad, grad.sum(axis=0), *param_grads]
            elif layer.kind == "conv":
                grad_2d = grad.reshape(len(grad), -1)
                param_grads = [
                    _im2col(x, layer.side) @ grad_2d.T,
                    grad_2d.sum(axis=1),
                    *param_grads,
                ]
            if idx > first_trainable:
                grad = _input_gradient(layer, x, out, grad)
        return float(-log_probs[target_idx] @ sample_weights), np.concatenate(
            [g.ravel() for g in param_grads]
        )


def count_shared_layers(networks: Iterable[Network]) -> int:
    """Count the leading layers that are identical across all networks."""

    def all_equal(layers: tuple[Layer, ...]) -> bool:
        first, *others = (vars(layer).values() for layer in layers)
        return all(all(map(np.array_equal, first, other)) for other in others)

    return len(
        list(takewhile(all_equal, zip(*(network.layers for network in networks))))
    )


@dataclass
class Adam:
    """The state of the Adam optimiser (Kingma and Ba, 2015)."""

    mean: np.ndarray
    variance: np.ndarray
    steps: int = 0

    @classmethod
    def fresh(cls, parameters: np.ndarray) -> Adam:
        return cls(np.zeros_like(parameters), np.zeros_like(parameters))

    def step(
        self, parameters: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Update ``parameters`` in place, one cache-sized block at a time."""
        self.steps += 1
        step_size = learning_rate * sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for start in range(0, len(parameters), _ADAM_BLOCK):
            block = slice(start, start + _ADAM_BLOCK)
            grad = gradient[block]
            mean = self.mean[block]
            variance = self.variance[block]
            mean += 0.1 * (grad - mean)
            variance += 0.001 * (grad * grad - variance)
            parameters[block] -= step_size * mean / (np.sqrt(variance) + 1e-7)
