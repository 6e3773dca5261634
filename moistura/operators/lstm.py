"""A two-layer LSTM sequence model in NumPy: forward pass, backpropagation through time, Adam.

Layout follows the usual Keras convention: gate order input, forget, cell,
output; kernel ``W [in, 4H]``, recurrent kernel ``U [H, 4H]``, bias ``b [4H]``.
Sequences are batched ``[sites, days, features]``; the output is one value per
day. This is the per-task helper of the distributed trainer, which averages the
weights of many tasks in Spark.

Several models of one shape can be computed together: their parameters, inputs
and results then carry the models as an extra first axis.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PARAM_NAMES = ["W1", "U1", "b1", "W2", "U2", "b2", "Wd", "bd"]
#: Days that both layers go through before the next ones are read: this bounds the memory of predictions.
BLOCK_STEPS = 64


@dataclass(frozen=True)
class ModelShape:
    features: int
    units: int = 8

    def shapes(self) -> dict[str, tuple[int, ...]]:
        f, h = self.features, self.units
        return {"W1": (f, 4 * h), "U1": (h, 4 * h), "b1": (4 * h,),
                "W2": (h, 4 * h), "U2": (h, 4 * h), "b2": (4 * h,),
                "Wd": (h,), "bd": (1,)}

    def size(self) -> int:
        return int(sum(np.prod(s) for s in self.shapes().values()))


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    """All parameters in one vector, or one vector per model."""
    models = np.shape(params["bd"])[:-1]
    return np.concatenate([np.asarray(params[n], dtype=np.float64).reshape(*models, -1) for n in PARAM_NAMES], axis=-1)


def unflatten(flat: np.ndarray, shape: ModelShape) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for name in PARAM_NAMES:
        s = shape.shapes()[name]
        n = int(np.prod(s))
        out[name] = np.asarray(flat[..., i:i + n], dtype=np.float64).reshape(*flat.shape[:-1], *s)
        i += n
    return out


def _glorot(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=(fan_in, fan_out))


def _orthogonal(rng: np.random.Generator, rows: int, cols: int) -> np.ndarray:
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q if rows >= cols else q.T


def init_params(shape: ModelShape, seed: int = 0, output_bias: float = 0.0) -> dict[str, np.ndarray]:
    """Glorot kernels, orthogonal recurrent kernels, forget-gate bias 1.

    The output layer starts at zero weight with ``output_bias``, so the initial
    model predicts that constant (the training mean) and learns departures from it.
    """
    rng = np.random.default_rng(seed)
    f, h = shape.features, shape.units
    b = np.zeros(4 * h)
    b[h:2 * h] = 1.0
    return {"W1": _glorot(rng, f, 4 * h), "U1": _orthogonal(rng, h, 4 * h), "b1": b.copy(),
            "W2": _glorot(rng, h, 4 * h), "U2": _orthogonal(rng, h, 4 * h), "b2": b.copy(),
            "Wd": np.zeros(h), "bd": np.array([output_bias])}


def _time_first(a: np.ndarray) -> np.ndarray:
    """``[(models,) B, T, k]`` as ``[T, k, (models,) B]``: a step's values lie together, and in it those of each unit."""
    return np.ascontiguousarray(np.moveaxis(a, (-2, -1), (0, 1)))


def _apply(w: np.ndarray, a: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """A matrix, or one per model, times the units of ``[..., k, (models,) B]``."""
    if w.ndim == 2:
        return np.matmul(w, a, out=out)
    if out is None:
        out = np.empty((*a.shape[:-3], w.shape[-2], *a.shape[-2:]))
    np.matmul(w, a.swapaxes(-3, -2), out=out.swapaxes(-3, -2))
    return out


def _turned(w: np.ndarray) -> np.ndarray:
    """A matrix, or one per model, transposed."""
    return np.ascontiguousarray(w.swapaxes(-1, -2))


def _gate_scale(h_units: int) -> np.ndarray:
    """0.5 for the three gates and 1 for the cell's input: as sigmoid(z) = 0.5 + 0.5 tanh(0.5 z), one tanh serves all four."""
    return np.repeat([0.5, 0.5, 1.0, 0.5], h_units)


def _gate_inputs(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What the inputs ``[T, in, (models,) B]`` add to the scaled gates of their steps."""
    scale = _gate_scale(w.shape[-1] // 4)
    z = _apply(_turned(w * scale), x)
    z += np.moveaxis(b * scale, -1, 0)[..., None]
    return z


def _run_steps(z: np.ndarray, u: np.ndarray, h: np.ndarray, c: np.ndarray, hs: np.ndarray, cs: np.ndarray | None = None,
               tcs: np.ndarray | None = None):
    """Turn gate inputs ``z [T, 4H, (models,) B]`` into gates in place, and write hidden states; return the last ones.

    Cell states and their tanh are written too, if the backward pass needs them.
    """
    n = u.shape[-2]
    u = _turned(u * _gate_scale(n))
    c, back, part = c.copy(), np.empty(z.shape[1:]), np.empty(c.shape)
    for t, gates in enumerate(z):
        gates += _apply(u, h, out=back)
        np.tanh(gates, out=gates)
        for sigmoid in (gates[:2 * n], gates[3 * n:]):
            sigmoid *= 0.5
            sigmoid += 0.5
        np.multiply(gates[:n], gates[2 * n:3 * n], out=part)
        c = np.multiply(gates[n:2 * n], c, out=c if cs is None else cs[t])
        c += part
        h = np.multiply(gates[3 * n:], np.tanh(c, out=part if tcs is None else tcs[t]), out=hs[t])
    return h, c


def lstm_forward(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray):
    """Run one LSTM layer over ``x [T, in, (models,) B]``; return hidden states ``[T, H, (models,) B]`` and a cache."""
    gates = _gate_inputs(x, w, b)
    hs, cs, tcs = (np.empty((len(gates), u.shape[-2], *gates.shape[2:])) for _ in range(3))
    start = np.zeros(hs.shape[1:])
    _run_steps(gates, u, start, start, hs, cs, tcs)
    return hs, (x, gates, cs, tcs, hs)


def _sum_of_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of the units of two ``[T, k, (models,) B]``, summed over all steps and sites, for each model."""
    if a.ndim == 4:
        a, b = a.swapaxes(1, 2), b.swapaxes(1, 2)
    return (a @ b.swapaxes(-1, -2)).sum(axis=0)


def lstm_backward(dhs: np.ndarray, cache, u: np.ndarray):
    """Gradients of one layer given ``dL/dh`` for every step; returns those of the gate inputs, and dW, dU, db."""
    x, gates, cs, tcs, hs = cache
    n = u.shape[-2]
    i, f, g, o = (gates[:, k * n:(k + 1) * n] for k in range(4))
    # The slopes of all steps at once; the loop only carries the gradient back through them.
    into_cell = o * (1.0 - tcs * tcs)
    flat = np.empty(gates.shape)
    dz = flat.reshape(len(flat), 4, n, *gates.shape[2:])
    np.multiply(g, i * (1 - i), out=dz[:, 0])
    dz[0, 1] = 0.0
    np.multiply(cs[:-1], f[1:] * (1 - f[1:]), out=dz[1:, 1])
    np.multiply(i, 1 - g * g, out=dz[:, 2])
    np.multiply(tcs, o * (1 - o), out=dz[:, 3])
    dh, dc, part = (np.zeros(cs.shape[1:]) for _ in range(3))
    for t in range(len(dz) - 1, -1, -1):
        dh += dhs[t]
        dc += np.multiply(dh, into_cell[t], out=part)
        dz[t, :3] *= dc
        dz[t, 3] *= dh
        _apply(u, flat[t], out=dh)
        dc *= f[t]
    return flat, _sum_of_products(x, flat), _sum_of_products(hs[:-1], flat[1:]), np.moveaxis(flat.sum(axis=(0, -1)), 0, -1)


def dropout_masks(rng: np.random.Generator, shape: tuple[int, ...], rate: float) -> np.ndarray:
    if rate <= 0:
        return np.ones(shape)
    keep = 1.0 - rate
    return (rng.random(shape) < keep) / keep


def _output(params: dict[str, np.ndarray], h: np.ndarray) -> np.ndarray:
    """One value per step and site, ``[T, (models,) B]``."""
    return _apply(params["Wd"][..., None, :], h)[:, 0] + params["bd"]


def predict(params: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Predictions ``[B, T]`` without dropout; both layers go through the days in blocks and keep only their last states."""
    out = np.empty(x.shape[:-1])
    start = np.zeros((params["U1"].shape[-2], *x.shape[:-2]))
    states = {layer: (start, start) for layer in "12"}
    for t in range(0, x.shape[-2], BLOCK_STEPS):
        h = _time_first(x[..., t:t + BLOCK_STEPS, :])
        for layer, state in states.items():
            z = _gate_inputs(h, params["W" + layer], params["b" + layer])
            h = np.empty((len(z), *start.shape))
            states[layer] = _run_steps(z, params["U" + layer], *state, h)
        out[..., t:t + BLOCK_STEPS] = np.moveaxis(_output(params, h), 0, -1)
    return out


def loss_and_grads(params: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray,
                   weight: np.ndarray, masks: tuple[np.ndarray, np.ndarray] | None = None):
    """Sum of weighted absolute errors and its gradient (no regularisation, not averaged)."""
    m1, m2 = map(_time_first, masks) if masks is not None else (None, None)
    h1, c1 = lstm_forward(_time_first(x), params["W1"], params["U1"], params["b1"])
    d1 = h1 * m1 if m1 is not None else h1
    h2, c2 = lstm_forward(d1, params["W2"], params["U2"], params["b2"])
    d2 = h2 * m2 if m2 is not None else h2
    err = np.moveaxis(_output(params, d2), 0, -1) - y
    loss = np.sum(weight * np.abs(err), axis=(-2, -1))
    dpred = np.ascontiguousarray(np.moveaxis(weight * np.sign(err), -1, 0))
    grads = {"Wd": _sum_of_products(d2, dpred[:, None])[..., 0], "bd": dpred.sum(axis=(0, -1))[..., None]}
    dh2 = dpred[:, None] * np.moveaxis(params["Wd"], -1, 0)[..., None]
    if m2 is not None:
        dh2 *= m2
    dz2, grads["W2"], grads["U2"], grads["b2"] = lstm_backward(dh2, c2, params["U2"])
    dh1 = _apply(params["W2"], dz2)
    if m1 is not None:
        dh1 *= m1
    _, grads["W1"], grads["U1"], grads["b1"] = lstm_backward(dh1, c1, params["U1"])
    return loss, grads


def cyclic_rate(step: int, base: float = 1e-6, peak: float = 0.002, half_cycle: int = 250,
                mode: str = "triangular", gamma: float = 1.0) -> float:
    """Cyclic learning rate: triangular, triangular2 (halving peaks) or exp_range."""
    cycle = np.floor(1 + step / (2 * half_cycle))
    x = abs(step / half_cycle - 2 * cycle + 1)
    if mode == "triangular":
        scale = 1.0
    elif mode == "triangular2":
        scale = 2.0 ** (1 - cycle)
    elif mode == "exp_range":
        scale = gamma ** step
    else:
        raise ValueError(f"unknown cyclic mode {mode!r}")
    return float(base + (peak - base) * max(0.0, 1.0 - x) * scale)


@dataclass
class Adam:
    """Adam on a flat parameter vector (Keras defaults)."""

    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7

    def __post_init__(self):
        self.m = None
        self.v = None
        self.t = 0

    def update(self, theta: np.ndarray, grad: np.ndarray, rate: float) -> np.ndarray:
        if self.m is None:
            self.m = np.zeros_like(theta)
            self.v = np.zeros_like(theta)
        self.t += 1
        self.m = self.beta1 * self.m + (1 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1 - self.beta2) * grad * grad
        m_hat = self.m / (1 - self.beta1 ** self.t)
        v_hat = self.v / (1 - self.beta2 ** self.t)
        return theta - rate * m_hat / (np.sqrt(v_hat) + self.eps)
