"""A small gated recurrent network over symbols, in numpy, with a class-factored softmax.

Sequences run side by side in lanes. A lane holds whole documents one after the other; its state is
carried from window to window and cleared where a document begins. Training goes back through the
steps of one window only.

An output symbol is a class and a place in it, so a step computes two short softmaxes instead of one
over all symbols.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 16
CLASSES = 32
CLASS_SIZE = 33
SYMBOLS = CLASSES * CLASS_SIZE
WINDOW = 24
LANES = 256

_SHAPES = {
    "inputs": (SYMBOLS, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN),
    "classes": (HIDDEN + 1, CLASSES), "places": (CLASSES, HIDDEN + 1, CLASS_SIZE),
}
WEIGHTS = sum(int(np.prod(s)) for s in _SHAPES.values())


def start_weights(seed: int = 7) -> np.ndarray:
    random = np.random.default_rng(seed)
    return random.normal(0, 0.1, WEIGHTS).astype(np.float32)


def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
    views, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        views[name] = flat[at:at + size].reshape(shape)
        at += size
    return views


def windows(documents: list[np.ndarray], begin: int, lanes: int = LANES) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows of ``previous`` and ``symbol``, ``first`` (a document begins) and ``owner``, each steps x lanes.

    Lanes are sorted by length, so that those still running come first; a window ends where a lane does.
    """
    heap = [(0, k) for k in range(min(lanes, len(documents)))]
    dealt: list[list[int]] = [[] for _ in heap]
    for k in sorted(range(len(documents)), key=lambda k: -len(documents[k])):
        length, lane = heapq.heappop(heap)
        dealt[lane].append(k)
        heapq.heappush(heap, (length + len(documents[k]), lane))
    lengths = np.array([sum(len(documents[k]) for k in lane) for lane in dealt])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    symbols = np.zeros((int(lengths.max(initial=0)), len(order)), np.int16)
    owner = np.zeros_like(symbols)
    first = np.zeros(symbols.shape, bool)
    for column, lane in enumerate(order):
        at = 0
        for k in dealt[lane]:
            end = at + len(documents[k])
            symbols[at:end, column], owner[at:end, column], first[at, column] = documents[k], k, True
            at = end
    last = np.full(len(order), begin, np.int16)
    at = 0
    while at < len(symbols):
        running = int((lengths > at).sum())
        end = min(at + WINDOW, int(lengths[running - 1]))
        here = symbols[at:end, :running]
        previous = np.vstack([last[None, :running], here[:-1]])
        previous[first[at:end, :running]] = begin
        yield previous, here, first[at:end, :running], owner[at:end, :running]
        last, at = here[-1], end


def _forward(w: dict[str, np.ndarray], previous: np.ndarray, first: np.ndarray, state: np.ndarray, keep: bool):
    """Hidden states of a window; with ``keep``, also what going back needs."""
    steps, lanes = previous.shape
    given = w["inputs"][previous]
    hidden = np.empty((steps, lanes, HIDDEN), np.float32)
    kept = []
    begins = first.any(axis=1)
    for t in range(steps):
        if begins[t]:
            state = np.where(first[t][:, None], np.float32(0), state)
        mixed = state @ w["state"]
        gates = np.tanh((given[t, :, :2 * HIDDEN] + mixed[:, :2 * HIDDEN]) * np.float32(0.5))
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * mixed[:, 2 * HIDDEN:])
        if keep:
            kept.append((state, gates, mixed[:, 2 * HIDDEN:], new))
        state = new + update * (state - new)
        hidden[t] = state
    return hidden, state, kept


def _log_softmax(x: np.ndarray) -> np.ndarray:
    # Scores stay far from these limits; a product sums short rows faster than sum() does.
    x = np.clip(x, -80, 80)
    return x - np.log(np.exp(x) @ np.ones((x.shape[1], 1), x.dtype))


def _output(w: dict[str, np.ndarray], hidden: np.ndarray, symbols: np.ndarray, grads: dict[str, np.ndarray] | None):
    """Natural log probability of each symbol; with ``grads``, also the gradient by hidden state."""
    rows = np.concatenate([hidden.reshape(-1, HIDDEN), np.ones((symbols.size, 1), np.float32)], axis=1)
    kind, place = np.divmod(symbols.reshape(-1).astype(np.int64), CLASS_SIZE)
    order = np.argsort(kind, kind="stable")
    rows, kind, place = rows[order], kind[order], place[order]
    each = np.arange(len(rows))
    logs = _log_softmax(rows @ w["classes"])
    found = logs[each, kind]
    back = None
    if grads is not None:
        error = np.exp(logs)
        error[each, kind] -= 1
        grads["classes"] += rows.T @ error
        back = error @ w["classes"].T
    limits = np.searchsorted(kind, np.arange(CLASSES + 1))
    for c in np.unique(kind):
        part = slice(limits[c], limits[c + 1])
        own = each[:limits[c + 1] - limits[c]]
        logs = _log_softmax(rows[part] @ w["places"][c])
        found[part] += logs[own, place[part]]
        if grads is not None:
            error = np.exp(logs)
            error[own, place[part]] -= 1
            grads["places"][c] += rows[part].T @ error
            back[part] += error @ w["places"][c].T
    result = np.empty_like(found)
    result[order] = found
    if grads is None:
        return result, None
    unsorted = np.empty((len(rows), HIDDEN), np.float32)
    unsorted[order] = back[:, :HIDDEN]
    return result, unsorted.reshape(hidden.shape)


def log_probabilities(flat: np.ndarray, documents: list[np.ndarray], begin: int) -> np.ndarray:
    """Natural log probability of each whole document, which has one symbol at least."""
    w, totals, state = _views(flat), np.zeros(len(documents)), None
    for previous, symbols, first, owner in windows(documents, begin):
        state = np.zeros((previous.shape[1], HIDDEN), np.float32) if state is None else state[:previous.shape[1]]
        hidden, state, _ = _forward(w, previous, first, state, False)
        logs, _ = _output(w, hidden, symbols, None)
        totals += np.bincount(owner.reshape(-1), logs, len(documents))
    return totals


class Trainer:
    """Adam over windows of documents, from given weights; short windows are gathered into one step."""

    def __init__(self, flat: np.ndarray, rate: float = 0.01):
        self.flat, self.rate = flat.copy(), rate
        self.mean, self.square, self.step = np.zeros_like(flat), np.zeros_like(flat), 0
        self.gradient, self.waiting, self.symbols = np.zeros_like(flat), 0, 0

    def learn(self, documents: list[np.ndarray], begin: int) -> None:
        state = None
        for previous, symbols, first, _ in windows(documents, begin):
            state = np.zeros((previous.shape[1], HIDDEN), np.float32) if state is None else state[:previous.shape[1]]
            state = self._window(previous, symbols, first, state)

    def _window(self, previous: np.ndarray, symbols: np.ndarray, first: np.ndarray, state: np.ndarray) -> np.ndarray:
        w, g = _views(self.flat), _views(self.gradient)
        hidden, end, kept = _forward(w, previous, first, state, True)
        _, back = _output(w, hidden, symbols, g)
        given = np.empty((*previous.shape, 3 * HIDDEN), np.float32)
        later = np.zeros_like(end)
        for t in range(len(previous) - 1, -1, -1):
            before, gates, recalled, new = kept[t]
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            error = back[t] + later
            by_new = error * (1 - update) * (1 - new * new)
            by_gates = np.concatenate([by_new * recalled, error * (before - new)], axis=1) * gates * (1 - gates)
            by_mixed = np.concatenate([by_gates, by_new * reset], axis=1)
            given[t, :, :2 * HIDDEN], given[t, :, 2 * HIDDEN:] = by_gates, by_new
            g["state"] += before.T @ by_mixed
            later = error * update + by_mixed @ w["state"].T
            later[first[t]] = 0
        flat_given, at = given.reshape(-1, 3 * HIDDEN), previous.reshape(-1)
        order = np.argsort(at, kind="stable")
        begins = np.flatnonzero(np.r_[True, np.diff(at[order]) > 0])
        g["inputs"][at[order][begins]] += np.add.reduceat(flat_given[order], begins, axis=0)
        self.symbols += symbols.size
        self.waiting += symbols.size
        if self.waiting >= WINDOW * LANES // 2:
            self._apply()
        return end

    def _apply(self) -> None:
        gradient = self.gradient / np.float32(self.waiting)
        self.gradient[:] = 0
        self.waiting = 0
        self.step += 1
        norm = float(np.sqrt(np.square(gradient).sum()))
        if norm > 1:
            gradient /= np.float32(norm)
        # The added trifle keeps averages of unused weights from fading into slow subnormal numbers.
        self.mean += np.float32(0.1) * (gradient - self.mean) + np.float32(1e-15)
        self.square += np.float32(0.01) * (gradient * gradient - self.square) + np.float32(1e-15)
        scale = np.float32(self.rate * np.sqrt(1 - 0.99 ** self.step) / (1 - 0.9 ** self.step))
        self.flat -= scale * self.mean / (np.sqrt(self.square) + np.float32(1e-6))
