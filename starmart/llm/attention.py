"""A small causal self-attention model in numpy.

It reads a sequence of symbols and predicts each from those before it. Texts
are cut into windows of ``2 * STRIDE`` positions that overlap by half: the
second half of a window is scored, the first half is its context, so every
position is scored once and sees at least ``STRIDE`` earlier ones. All windows
of a batch go through masked attention together.
"""

from __future__ import annotations

import numpy as np

SYMBOLS, WIDTH, STRIDE = 32, 16, 16
START = SYMBOLS  # stands before a text and fills windows that begin there

SHAPES = {
    "embed": (SYMBOLS + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
    "recent": (2 * STRIDE,), "out": (WIDTH, SYMBOLS), "bias": (SYMBOLS,),
}
# How far back each key lies from each query; negative for what a query must not see.
_BACK = (np.arange(STRIDE)[:, None] + STRIDE) - np.arange(2 * STRIDE)[None, :]


def initial(frequencies: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters before training: with these, the model predicts the symbols' overall frequencies."""
    rng = np.random.default_rng(0)
    found = {k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in SHAPES.items()}
    found["recent"][:] = 0
    found["out"] *= 0.1
    found["bias"] = np.log((frequencies + 1) / (frequencies + 1).sum()).astype(np.float32)
    return found


def flat(parameters: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([parameters[k].ravel() for k in SHAPES]).astype(np.float64)


def shaped(values: np.ndarray) -> dict[str, np.ndarray]:
    parts = np.split(values.astype(np.float32), np.cumsum([np.prod(s, dtype=int) for s in SHAPES.values()])[:-1])
    return {k: v.reshape(s) for (k, s), v in zip(SHAPES.items(), parts)}


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts: inputs (n, 2 * STRIDE), each shifted by one, and targets (n, STRIDE), -1 past an end."""
    sizes = [-(-len(t) // STRIDE) for t in texts]
    stream = np.full((sum(sizes) + len(texts)) * STRIDE + 1, START, np.int64)
    target = np.full((sum(sizes) + len(texts)) * STRIDE, -1, np.int64)
    at, rows = 0, []
    for text, size in zip(texts, sizes):
        begin = at + STRIDE  # a stride of nothing keeps texts apart
        stream[begin + 1:begin + 1 + len(text)] = text
        target[begin:begin + len(text)] = text
        rows.append(np.arange(size) * STRIDE + begin)
        at = begin + size * STRIDE
        stream[begin + len(text) + 1:at + 1] = START
    rows = np.concatenate([*rows, np.zeros(0, np.int64)])
    return stream[rows[:, None] + np.arange(-STRIDE, STRIDE)], target[rows[:, None] + np.arange(STRIDE)]


def _times(a: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``a @ matrix`` over the last axis as one large product instead of one for each window."""
    return (a.reshape(-1, a.shape[-1]) @ matrix).reshape(*a.shape[:-1], -1)


def forward(p: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Log probabilities (n, STRIDE, SYMBOLS) of what follows each scored position, and what the gradient needs."""
    x = p["embed"][inputs]
    here = x[:, STRIDE:]
    q, k, v = (p["embed"] @ p["query"])[inputs[:, STRIDE:]], (p["embed"] @ p["key"])[inputs], (p["embed"] @ p["value"])[inputs]
    scores = (q * np.float32(WIDTH ** -0.5)) @ k.transpose(0, 2, 1)
    scores += np.where(_BACK >= 0, p["recent"][_BACK], np.float32(-1e9))
    np.minimum(scores, 60, out=scores)  # exp stays finite
    weights = np.exp(scores, out=scores)
    weights /= weights.sum(2, keepdims=True)
    h = here + weights @ v
    logits = _times(h, p["out"])
    logits += p["bias"]
    np.minimum(logits, 60, out=logits)
    logits -= np.log(np.exp(logits).sum(2, keepdims=True))
    return logits, (x, q, k, v, weights, h)


def score(p: dict[str, np.ndarray], texts: list[np.ndarray]) -> list[np.ndarray]:
    """The natural log probability of every symbol of every text, given those before it."""
    inputs, targets = windows(texts)
    found = np.zeros(targets.shape, np.float64)
    for at in range(0, len(inputs), 512):
        logits, _ = forward(p, inputs[at:at + 512])
        found[at:at + 512] = np.take_along_axis(logits, np.maximum(targets[at:at + 512], 0)[..., None], 2)[..., 0]
    kept = found[targets >= 0]
    return np.split(kept, np.cumsum([len(t) for t in texts])[:-1]) if texts else []


def gradient(p: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """The gradient of the mean negative log probability of the targets."""
    logits, (x, q, k, v, weights, h) = forward(p, inputs)
    real = targets >= 0
    d = np.exp(logits)
    n, s = np.nonzero(real)
    d[n, s, targets[n, s]] -= 1
    d *= (real / np.float32(max(1, real.sum())))[..., None].astype(np.float32)
    g = {"out": h.reshape(-1, WIDTH).T @ d.reshape(-1, SYMBOLS), "bias": d.sum((0, 1))}
    dh = _times(d, p["out"].T)
    dv = weights.transpose(0, 2, 1) @ dh
    dw = dh @ v.transpose(0, 2, 1)
    ds = weights * (dw - (dw * weights).sum(2, keepdims=True))
    g["recent"] = np.bincount(np.maximum(_BACK, 0).ravel(), (ds.sum(0) * (_BACK >= 0)).ravel(), 2 * STRIDE)
    ds *= np.float32(WIDTH ** -0.5)
    dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
    here = x[:, STRIDE:]
    g["query"] = here.reshape(-1, WIDTH).T @ dq.reshape(-1, WIDTH)
    g["key"], g["value"] = (x.reshape(-1, WIDTH).T @ y.reshape(-1, WIDTH) for y in (dk, dv))
    dx = _times(dk, p["key"].T) + _times(dv, p["value"].T)
    dx[:, STRIDE:] += dh + _times(dq, p["query"].T)
    one_hot = np.zeros((inputs.size, SYMBOLS + 1), np.float32)
    one_hot[np.arange(inputs.size), inputs.ravel()] = 1
    g["embed"] = one_hot.T @ dx.reshape(-1, WIDTH)
    return g


def train(p: dict[str, np.ndarray], texts: list[np.ndarray], moments: tuple[np.ndarray, np.ndarray, int], rate: float = 0.01, batch: int = 256) -> tuple:
    """One pass over ``texts`` by Adam; the new parameters and moments."""
    inputs, targets = windows(texts)
    order = np.random.default_rng(len(inputs)).permutation(len(inputs))
    values, (first, second, step) = flat(p), moments
    for at in range(0, len(order), batch):
        rows = order[at:at + batch]
        g = flat(gradient(shaped(values), inputs[rows], targets[rows]))
        step += 1
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        values = values - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return shaped(values), (first, second, step)
