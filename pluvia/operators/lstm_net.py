"""A two-layer LSTM regressor in NumPy: forward, backward and Adam.

Architecture: LSTM(50, ReLU, full sequence) -> dropout 0.2 -> LSTM(50, ReLU,
last step) -> dropout 0.2 -> Dense(2, linear), trained on mean squared error.
The cell uses sigmoid gates i, f, o and ReLU in place of both tanh calls:
``c = f * c + i * relu(z)``, ``h = o * relu(c)``. Gate blocks are ordered
i, f, c, o along the last axis of every kernel. Input kernels start
Glorot-uniform, recurrent kernels orthogonal, biases zero except the forget
gate at 1.

This module holds only per-batch arithmetic; the Spark jobs in
``pluvia.operators.lstm`` decide which rows each worker sees. Results have the
precision of the given weights and samples.
"""

from __future__ import annotations

import math

import numpy as np

HIDDEN = 50
N_FEATURES = 5
N_OUTPUTS = 2
DROPOUT = 0.2
#: Inference takes so many rows at once: their states fit into a CPU's cache.
ROWS_AT_ONCE = 128
#: Added to the moments: without gradients they would shrink to numbers that a CPU handles very slowly.
NEARLY_ZERO = 1e-30

PARAM_NAMES = ["W1", "U1", "b1", "W2", "U2", "b2", "Wd", "bd"]


def param_shapes(n_features: int = N_FEATURES, hidden: int = HIDDEN, n_outputs: int = N_OUTPUTS) -> dict[str, tuple]:
    g = 4 * hidden
    return {
        "W1": (n_features, g), "U1": (hidden, g), "b1": (g,),
        "W2": (hidden, g), "U2": (hidden, g), "b2": (g,),
        "Wd": (hidden, n_outputs), "bd": (n_outputs,),
    }


def n_params(**kw) -> int:
    return int(sum(np.prod(s) for s in param_shapes(**kw).values()))


def _glorot(rng: np.random.Generator, shape: tuple) -> np.ndarray:
    limit = np.sqrt(6.0 / (shape[0] + shape[1]))
    return rng.uniform(-limit, limit, size=shape)


def _orthogonal(rng: np.random.Generator, shape: tuple) -> np.ndarray:
    rows, cols = shape
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q.T if rows < cols else q


def init_params(seed: int = 0, **kw) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = param_shapes(**kw)
    hidden = shapes["U1"][0]
    p = {}
    for layer in ("1", "2"):
        p["W" + layer] = _glorot(rng, shapes["W" + layer])
        p["U" + layer] = _orthogonal(rng, shapes["U" + layer])
        b = np.zeros(shapes["b" + layer])
        b[hidden:2 * hidden] = 1.0
        p["b" + layer] = b
    p["Wd"] = _glorot(rng, shapes["Wd"])
    p["bd"] = np.zeros(shapes["bd"])
    return p


def flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in PARAM_NAMES])


def unflatten(flat: np.ndarray, **kw) -> dict[str, np.ndarray]:
    """The weights by name, as views of the flat vector."""
    out, pos = {}, 0
    for k, shape in param_shapes(**kw).items():
        size = math.prod(shape)
        out[k] = flat[pos:pos + size].reshape(shape)
        pos += size
    return out


def _kernel(p: dict[str, np.ndarray], layer: str) -> np.ndarray:
    """All weights of a layer, one row for each input, each hidden unit and the bias."""
    return np.concatenate([p["W" + layer], p["U" + layer], p["b" + layer][None]])


def _lstm_forward(x: np.ndarray, kernel: np.ndarray):
    """Hidden states of every step, and what the backward pass needs.

    ``x`` and the result have the steps first and the samples last, so every
    gate of a step is one block of memory. The inputs of a step are the rows of
    ``x``, the hidden states before it and a one for the bias: one product
    with the kernel serves all three.
    """
    steps, n_in, n = x.shape
    hidden = kernel.shape[1] // 4
    inputs = np.empty((steps + 1, len(kernel), n), np.result_type(x, kernel))
    inputs[:-1, :n_in] = x
    inputs[0, n_in:-1] = 0.0
    inputs[:, -1] = 1.0
    hs = inputs[1:, n_in:-1]
    s = np.empty((steps, 4 * hidden, n), inputs.dtype)
    g, cs, r = np.empty((3, steps, hidden, n), inputs.dtype)
    kept = np.empty((hidden, n), inputs.dtype)
    for t in range(steps):
        gates = np.matmul(kernel.T, inputs[t], out=s[t])
        np.maximum(gates[2 * hidden:3 * hidden], 0.0, out=g[t])
        # sigmoid of all four blocks at once; that of the candidate block is not used
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1.0
        gates *= 0.5
        np.multiply(gates[:hidden], g[t], out=cs[t])
        if t:
            cs[t] += np.multiply(gates[hidden:2 * hidden], cs[t - 1], out=kept)
        np.maximum(cs[t], 0.0, out=r[t])
        np.multiply(gates[3 * hidden:], r[t], out=hs[t])
    return hs, (inputs[:-1], s, g, cs, r)


def _lstm_backward(dhs: np.ndarray, saved, kernel: np.ndarray, inputs_too: bool = True):
    """Gradients of the kernel and, if wanted, of the layer's inputs."""
    inputs, s, g, cs, r = saved
    steps, hidden, n = dhs.shape
    n_in = len(kernel) - hidden - 1
    first = 0 if inputs_too else n_in
    # what each gate's input adds per unit of the cell's (i, f, c) or the hidden state's (o) gradient
    da = 1.0 - s
    da *= s
    da[:, :hidden] *= g
    da[1:, hidden:2 * hidden] *= cs[:-1]
    da[0, hidden:2 * hidden] = 0.0
    np.multiply(s[:, :hidden], g > 0, out=da[:, 2 * hidden:3 * hidden])
    da[:, 3 * hidden:] *= r
    through = s[:, 3 * hidden:] * (r > 0)
    by_gate = da.reshape(steps, 4, hidden, n)
    dx = np.empty((steps, n_in, n), da.dtype) if inputs_too else None
    dh, dc = dhs[-1], 0.0
    for t in reversed(range(steps)):
        dc = dc + dh * through[t]
        by_gate[t, :3] *= dc
        by_gate[t, 3] *= dh
        if t or inputs_too:
            back = kernel[first:-1] @ da[t]
        if inputs_too:
            dx[t] = back[:n_in]
        if t:
            dc *= s[t, hidden:2 * hidden]
            dh = dhs[t - 1] + back[n_in - first:]
    return np.tensordot(inputs, da, ((0, 2), (0, 2))), dx


def _samples_last(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x.transpose(1, 2, 0))


def predict(p: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Inference (no dropout): x of shape (n, steps, features) to (n, outputs)."""
    out = np.empty((len(x), len(p["bd"])), np.result_type(x, p["Wd"]))
    kernels = _kernel(p, "1"), _kernel(p, "2")
    for start in range(0, len(x), ROWS_AT_ONCE):
        h = _samples_last(x[start:start + ROWS_AT_ONCE])
        for kernel in kernels:
            h, _ = _lstm_forward(h, kernel)
        out[start:start + ROWS_AT_ONCE] = h[-1].T @ p["Wd"] + p["bd"]
    return out


def _dropped(shape: tuple, rng: np.random.Generator | None, dropout: float, dtype) -> np.ndarray:
    """Factors of a dropout layer; ones without one."""
    if rng is None or dropout <= 0:
        return np.ones(shape, dtype)
    keep = 1.0 - dropout
    return (rng.random(shape) < keep) * np.dtype(dtype).type(1.0 / keep)


def loss_and_grads(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray,
                   rng: np.random.Generator | None = None, dropout: float = DROPOUT):
    """Mean squared error of a batch and its gradients; dropout applies when ``rng`` is given."""
    kernel1, kernel2 = _kernel(p, "1"), _kernel(p, "2")
    h1, cache1 = _lstm_forward(_samples_last(x), kernel1)
    steps, hidden, n = h1.shape
    m1 = _samples_last(_dropped((n, steps, hidden), rng, dropout, h1.dtype))
    h2, cache2 = _lstm_forward(h1 * m1, kernel2)
    m2 = _dropped((n, hidden), rng, dropout, h2.dtype).T
    h2d = h2[-1] * m2
    diff = h2d.T @ p["Wd"] + p["bd"] - y
    loss = float(np.vdot(diff, diff)) / diff.size
    dy = diff * (2.0 / diff.size)
    grads = {"Wd": h2d @ dy, "bd": dy.sum(axis=0)}
    dh2 = np.zeros_like(m1)
    dh2[-1] = (p["Wd"] @ dy.T) * m2
    dk2, dh1 = _lstm_backward(dh2, cache2, kernel2)
    dh1 *= m1
    dk1, _ = _lstm_backward(dh1, cache1, kernel1, inputs_too=False)
    for layer, dk in (("1", dk1), ("2", dk2)):
        grads |= {"W" + layer: dk[:-hidden - 1], "U" + layer: dk[-hidden - 1:-1], "b" + layer: dk[-1]}
    return loss, grads


class Adam:
    """Adam on flat parameter vectors (learning rate 0.001, betas 0.9 and 0.999, eps 1e-7)."""

    def __init__(self, lr: float = 0.001, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-7,
                 clip_norm: float | None = 5.0):
        self.lr, self.beta1, self.beta2, self.eps, self.clip_norm = lr, beta1, beta2, eps, clip_norm

    def step(self, flat: np.ndarray, grad: np.ndarray, m: np.ndarray, v: np.ndarray, t: int) -> None:
        """Update the weights and both moments in place."""
        if self.clip_norm is not None:
            norm = np.linalg.norm(grad)
            if norm > self.clip_norm:
                grad = grad * (self.clip_norm / norm)
        lr_t = self.lr * math.sqrt(1 - self.beta2 ** t) / (1 - self.beta1 ** t)
        part = (1 - self.beta1) * grad
        part += NEARLY_ZERO
        m *= self.beta1
        m += part
        np.multiply(grad, 1 - self.beta2, out=part)
        part *= grad
        part += NEARLY_ZERO
        v *= self.beta2
        v += part
        np.sqrt(v, out=part)
        part += self.eps
        np.divide(m, part, out=part)
        part *= lr_t
        flat -= part


def train_epoch(flat: np.ndarray, m: np.ndarray, v: np.ndarray, t0: int, x: np.ndarray, y: np.ndarray,
                seed: int, batch_size: int = 32, optimizer: Adam | None = None):
    """One shuffled pass of mini-batches from the given weights and optimizer state."""
    optimizer = optimizer or Adam()
    flat, m, v = flat.copy(), m.copy(), v.copy()
    p = unflatten(flat)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    t = t0
    for start in range(0, len(order), batch_size):
        idx = order[start:start + batch_size]
        _, grads = loss_and_grads(p, x[idx], y[idx], rng)
        t += 1
        optimizer.step(flat, flatten(grads), m, v, t)
    return flat, m, v, t - t0
