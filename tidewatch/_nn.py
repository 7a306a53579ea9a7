"""NumPy arithmetic that runs inside Spark tasks, one Arrow batch or one shard at a time.

Only what the Spark jobs need: dense layers with relu / sigmoid / linear
activations, their gradients under mean squared reconstruction error, Adam,
Glorot initialisation and a 'same'-padded 1-D convolution for scoring.
Weights are a flat list ``[kernel_0, bias_0, kernel_1, bias_1, ...]`` with
kernels shaped ``(in, out)``.  Arithmetic is float64 unless single precision is asked for.
"""

from __future__ import annotations

import numpy as np

ADAM_LR = 0.001
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPS = 1e-7

ROWS_AT_ONCE = 1_024  # rows measured at a time, so that their layers stay in the processor's cache
SINGLE_LIMIT = 1e12  # products of gradients of larger inputs could pass the range of single precision


def activate(name: str, z: np.ndarray) -> np.ndarray:
    if name == "relu":
        return np.maximum(z, 0.0)
    if name == "sigmoid":
        if z.dtype == np.float32:  # beyond the limit e^-z could pass its range
            return 1.0 / (1.0 + np.exp(np.minimum(-z, 80.0)))
        with np.errstate(over="ignore"):  # an infinite e^-z gives 0, as it should
            return 1.0 / (1.0 + np.exp(-z))
    if name == "linear":
        return z
    if name == "softmax":
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)
    raise ValueError(f"unknown activation {name!r}")


def layer(h: np.ndarray, kernel: np.ndarray, bias: np.ndarray, activation: str) -> np.ndarray:
    """One dense layer; its output takes one new array where the activation allows."""
    z = h @ kernel
    z += bias
    return np.maximum(z, 0.0, out=z) if activation == "relu" else activate(activation, z)


def forward(x: np.ndarray, weights: list[np.ndarray], activations: list[str],
            start: int = 0, stop: int | None = None) -> np.ndarray:
    """Apply weighted layers ``start`` .. ``stop - 1`` to the rows of ``x``."""
    stop = len(activations) if stop is None else stop
    h = x
    for k in range(start, stop):
        h = layer(h, weights[2 * k], weights[2 * k + 1], activations[k])
    return h


def row_squared_error(x: np.ndarray, weights: list[np.ndarray], activations: list[str]) -> np.ndarray:
    """Per row, the mean over features of (input - reconstruction)^2."""
    out = np.empty(len(x))
    for at in range(0, len(x), ROWS_AT_ONCE):
        rows = x[at:at + ROWS_AT_ONCE]
        difference = np.subtract(rows, forward(rows, weights, activations), dtype=np.float64)
        out[at:at + ROWS_AT_ONCE] = np.mean(np.square(difference, out=difference), axis=1)
    return out


def gradients(x: np.ndarray, weights: list[np.ndarray], activations: list[str]) -> tuple[float, list[np.ndarray]]:
    """Loss (mean over rows and features of squared error) and its gradient per tensor."""
    hs = [x]
    h = x
    for k, act in enumerate(activations):
        h = layer(h, weights[2 * k], weights[2 * k + 1], act)
        hs.append(h)
    n, d = x.shape
    diff = hs[-1] - x
    loss = float(np.mean(diff * diff))
    g = diff * (2.0 / (n * d))
    grads: list[np.ndarray] = [None] * len(weights)  # type: ignore[list-item]
    for k in range(len(activations) - 1, -1, -1):
        out = hs[k + 1]
        act = activations[k]
        if act == "relu":
            g *= out > 0.0
        elif act == "sigmoid":
            g = g * out * (1.0 - out)
        elif act != "linear":
            raise ValueError(f"cannot train through {act!r}")
        grads[2 * k] = hs[k].T @ g
        grads[2 * k + 1] = g.sum(axis=0)
        if k:
            g = g @ weights[2 * k].T
    return loss, grads


class Adam:
    """Adam (Kingma & Ba, 2015) with bias correction; state can be carried between passes.

    The tensors' moments lie in one array each, so a step takes a few operations however many layers there are.
    """

    def __init__(self, weights: list[np.ndarray], m=None, v=None, t: int = 0, lr: float = ADAM_LR):
        flat = [np.concatenate([np.ravel(a) for a in (map(np.zeros_like, weights) if moment is None else moment)])
                for moment in (m, v)]
        flat += [np.empty_like(flat[0]), np.empty_like(flat[0])]
        ends = np.cumsum([w.size for w in weights])[:-1]
        views = [[part.reshape(w.shape) for part, w in zip(np.split(a, ends), weights)] for a in flat]
        self.flat = flat
        self.m, self.v, self.moves, self.grads = views
        self.t = int(t)
        self.lr = lr

    def step(self, weights: list[np.ndarray], grads: list[np.ndarray]) -> None:
        self.t += 1
        # The corrections of both moments are taken out of the arrays: m / c1 / (sqrt(v / c2) + eps).
        root = np.sqrt(1.0 - ADAM_BETA2 ** self.t)
        rate, eps = float(self.lr * root / (1.0 - ADAM_BETA1 ** self.t)), float(ADAM_EPS * root)
        for place, g in zip(self.grads, grads):
            place[...] = g
        m, v, a, b = self.flat
        m *= ADAM_BETA1
        m += np.multiply(b, 1.0 - ADAM_BETA1, out=a)
        v *= ADAM_BETA2
        np.square(b, out=b)
        b *= 1.0 - ADAM_BETA2
        v += b
        np.sqrt(v, out=a)
        a += eps
        np.divide(m, a, out=a)
        a *= rate
        for w, move in zip(weights, self.moves):
            w -= move


def narrowed(x: np.ndarray) -> np.ndarray:
    """``x`` in single precision, unless its values are too large for that."""
    return x.astype(np.float32) if len(x) and max(x.max(), -x.min()) <= SINGLE_LIMIT else x


def train_epochs(x: np.ndarray, weights: list[np.ndarray], activations: list[str], rngs: list,
                 batch_size: int, opt: Adam) -> list[np.ndarray]:
    """Mini-batch Adam over the rows of ``x``, one epoch per entry of ``rngs``.

    Each epoch's generator shuffles the rows (``None`` keeps their order).
    Gradients have the precision of ``x``, weights and moments keep their own.
    """
    w = [a.copy() for a in weights]
    n = x.shape[0]
    for rng in rngs:
        order = rng.permutation(n) if rng is not None else np.arange(n)
        for s in range(0, n, batch_size):
            xb = x[order[s:s + batch_size]]
            _, g = gradients(xb, [a.astype(x.dtype, copy=False) for a in w], activations)
            opt.step(w, g)
    return w


def glorot_init(widths: list[int], rng: np.random.Generator) -> list[np.ndarray]:
    """Glorot-uniform kernels and zero biases for a dense stack of ``widths``."""
    out = []
    for a, b in zip(widths[:-1], widths[1:]):
        lim = np.sqrt(6.0 / (a + b))
        out.append(rng.uniform(-lim, lim, size=(a, b)))
        out.append(np.zeros(b))
    return out


def conv1d_same(x: np.ndarray, kernel: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Stride-1 convolution with zero padding that keeps length.

    ``x`` is (rows, length, in), ``kernel`` (width, in, out); the output position
    ``i`` sees inputs ``i - (width - 1) // 2`` onwards, as 'same' padding does.
    Computed as a sum of shifted matrix products, so no unrolled copy is built,
    except for a single input channel, whose products would be too small.
    """
    n, length, _ = x.shape
    width = kernel.shape[0]
    left = (width - 1) // 2
    pad = np.zeros((n, length + width - 1, x.shape[2]), dtype=x.dtype)
    pad[:, left:left + length, :] = x
    if x.shape[2] == 1:
        seen = np.lib.stride_tricks.sliding_window_view(pad[:, :, 0], width, axis=1).reshape(n * length, width)
        return (seen @ kernel[:, 0] + bias).reshape(n, length, -1)
    out = np.zeros((n, length, kernel.shape[2]), dtype=x.dtype)
    for j in range(width):
        out += pad[:, j:j + length, :] @ kernel[j]
    return out + bias


def conv1d_same_gradients(x: np.ndarray, kernel: np.ndarray, g: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of :func:`conv1d_same` for its input, kernel and bias, given the gradient ``g`` of its output."""
    n, length, _ = x.shape
    width = kernel.shape[0]
    left = (width - 1) // 2
    pad = np.zeros((n, length + width - 1, x.shape[2]), dtype=x.dtype)
    pad[:, left:left + length, :] = x
    d_pad, d_kernel = np.zeros_like(pad), np.empty_like(kernel)
    flat = g.reshape(n * length, -1)
    for j in range(width):
        d_kernel[j] = pad[:, j:j + length, :].reshape(n * length, -1).T @ flat
        d_pad[:, j:j + length, :] += g @ kernel[j].T
    return d_pad[:, left:left + length, :], d_kernel, flat.sum(axis=0)


# The trace network: three convolutions side by side, one over their joined outputs, then three dense layers.
CNN_WIDTHS = (1, 3, 5, 7)
CNN_FILTERS = 64
CNN_DENSE = (256, 128)


def cnn_shapes(length: int, classes: int) -> list[tuple[int, ...]]:
    """Tensor shapes of the trace network in layer order, kernel before bias."""
    f = CNN_FILTERS
    kernels = [(w, 1, f) for w in CNN_WIDTHS[:3]] + [(CNN_WIDTHS[3], 3 * f, f)]
    sizes = (length * f, *CNN_DENSE, classes)
    kernels += list(zip(sizes, sizes[1:]))
    return [shape for k in kernels for shape in (k, k[-1:])]


def cnn_layers(x: np.ndarray, w: list[np.ndarray]) -> list[np.ndarray]:
    """Outputs of the trace network for rows of steps: joined branches, last convolution, dense layers, probabilities."""
    rows = x[:, :, None]
    joined = np.concatenate([activate("relu", conv1d_same(rows, w[2 * i], w[2 * i + 1])) for i in range(3)], axis=2)
    out = [joined, activate("relu", conv1d_same(joined, w[6], w[7])).reshape(len(x), -1)]
    for k in (8, 10):
        out.append(activate("relu", out[-1] @ w[k] + w[k + 1]))
    return [*out, activate("softmax", out[-1] @ w[12] + w[13])]


def cnn_gradients(x: np.ndarray, labels: np.ndarray, w: list[np.ndarray]) -> tuple[float, list[np.ndarray]]:
    """Summed cross-entropy of the rows and its gradient for every tensor."""
    joined, conv, first, second, probabilities = cnn_layers(x, w)
    rows = np.arange(len(x))
    loss = -float(np.log(np.maximum(probabilities[rows, labels], np.finfo(w[0].dtype).tiny)).sum())
    g = probabilities.copy()
    g[rows, labels] -= 1
    grads: list[np.ndarray] = [None] * len(w)  # type: ignore[list-item]
    for k, below in ((12, second), (10, first), (8, conv)):
        grads[k], grads[k + 1] = below.T @ g, g.sum(axis=0)
        g = (g @ w[k].T) * (below > 0)
    g, grads[6], grads[7] = conv1d_same_gradients(joined, w[6], g.reshape(len(x), x.shape[1], -1))
    g = g * (joined > 0)
    for i, part in enumerate(np.split(g, 3, axis=2)):
        _, grads[2 * i], grads[2 * i + 1] = conv1d_same_gradients(x[:, :, None], w[2 * i], part)
    return loss, grads
