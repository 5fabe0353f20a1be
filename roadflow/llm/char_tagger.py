"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Small on purpose: it is trained in seconds from a few thousand labelled windows, and its
weights travel to the executors inside the function that uses them.
"""

from __future__ import annotations

import numpy as np

KINDS = ("email", "ip", "card", "phone")
N_TAGS = 1 + 2 * len(KINDS)  # outside, then the beginning and the inside of each kind
N_SYMBOLS = 99  # padding, printable ASCII, other white space, other letters and signs

# From an "inside" tag's point of view, only its own kind may come before.
_ALLOWED = np.ones((N_TAGS, N_TAGS), bool)
for _k in range(len(KINDS)):
    _ALLOWED[:, 2 + 2 * _k] = False
    _ALLOWED[[1 + 2 * _k, 2 + 2 * _k], 2 + 2 * _k] = True
_BARRED = np.where(_ALLOWED, 0.0, -1e4).astype(np.float32)


def symbols(text: str, size: int) -> np.ndarray:
    """Symbol numbers of a text's characters, padded to ``size``."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    out = np.zeros(size, np.intp)
    out[: len(points)] = np.where(points < 32, 96, np.where(points < 127, points.astype(np.int64) - 31, np.where(points < 0x250, 97, 98)))
    return out


def tags(spans: list[tuple[str, int, int]], size: int) -> np.ndarray:
    """Tag numbers for labelled spans (kind, start, end)."""
    out = np.zeros(size, np.intp)
    for kind, start, end in spans:
        inside = 2 + 2 * KINDS.index(kind)
        out[start:end] = inside
        out[start] = inside - 1
    return out


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class CharTagger:
    """Tags windows of characters; ``fit`` trains it, ``decode`` gives the best tags."""

    def __init__(self, hidden: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.2).astype(np.float32)

        self.hidden = hidden
        self.weights = {}
        for way in "fb":
            self.weights |= {f"in_{way}": draw(N_SYMBOLS, 4 * hidden), f"rec_{way}": draw(hidden, 4 * hidden)}
            self.weights[f"in_{way}"][:, hidden : 2 * hidden] += 1.0  # remember by default
        self.weights |= {"out": draw(2 * hidden, N_TAGS), "bias": np.zeros(N_TAGS, np.float32), "move": draw(N_TAGS, N_TAGS) * 0.1}

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what training needs again. ``x`` is time by window."""
        h = np.zeros((x.shape[1], self.hidden), np.float32)
        c = np.zeros_like(h)
        out, kept, n = np.empty((*x.shape, self.hidden), np.float32), [], self.hidden
        drive = self.weights[f"in_{way}"][x]
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            gates = drive[t] + h @ self.weights[f"rec_{way}"]
            ifo = 1 / (1 + np.exp(-gates[:, : 3 * n]))
            g = np.tanh(gates[:, 3 * n :])
            before, held = h, c
            c = ifo[:, n : 2 * n] * held + ifo[:, :n] * g
            squashed = np.tanh(c)
            h = ifo[:, 2 * n :] * squashed
            out[t] = h
            kept.append((t, ifo, g, before, held, squashed))
        return out, kept

    def _back(self, x: np.ndarray, way: str, kept: list, dout: np.ndarray) -> dict[str, np.ndarray]:
        n, rec = self.hidden, self.weights[f"rec_{way}"]
        dh, dc = np.zeros_like(dout[0]), np.zeros_like(dout[0])
        drec, dgates = np.zeros_like(rec), np.empty((*x.shape, 4 * n), np.float32)
        for t, ifo, g, before, held, squashed in reversed(kept):
            i, f, o = ifo[:, :n], ifo[:, n : 2 * n], ifo[:, 2 * n :]
            dh = dh + dout[t]
            dc = dc + dh * o * (1 - squashed**2)
            dgates[t] = np.concatenate([dc * g * i * (1 - i), dc * held * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
            drec += before.T @ dgates[t]
            dh, dc = dgates[t] @ rec.T, dc * f
        din = np.zeros_like(self.weights[f"in_{way}"])
        np.add.at(din, x.ravel(), dgates.reshape(-1, 4 * n))
        return {f"in_{way}": din, f"rec_{way}": drec}

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Score of each tag at each character; ``x`` is window by time, the result time first."""
        h = np.concatenate([self._run(x.T, "f")[0], self._run(x.T, "b")[0]], 2)
        return h @ self.weights["out"] + self.weights["bias"]

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        x, y = x.T, y.T
        runs = {way: self._run(x, way) for way in "fb"}
        h = np.concatenate([runs["f"][0], runs["b"][0]], 2)
        e = h @ self.weights["out"] + self.weights["bias"]
        move = self.weights["move"] + _BARRED
        size, batch = x.shape
        ahead, behind = np.empty_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, size):
            ahead[t] = _logsumexp(ahead[t - 1][:, :, None] + move, 1) + e[t]
        for t in range(size - 2, -1, -1):
            behind[t] = _logsumexp(move + (e[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[-1], 1)
        de = np.exp(ahead + behind - total[None, :, None])
        pairs = np.exp(ahead[:-1, :, :, None] + move + (e[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None])
        dmove = pairs.sum((0, 1))
        de[np.arange(size)[:, None], np.arange(batch), y] -= 1
        np.add.at(dmove, (y[:-1].ravel(), y[1:].ravel()), -1)
        dh = de @ self.weights["out"].T
        out = {"out": np.tensordot(h, de, ((0, 1), (0, 1))), "bias": de.sum((0, 1)), "move": dmove * _ALLOWED}
        for way, part in (("f", dh[..., : self.hidden]), ("b", dh[..., self.hidden :])):
            out |= self._back(x, way, runs[way][1], part)
        return {k: v / batch for k, v in out.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 150, batch: int = 64, rate: float = 0.01, seed: int = 7) -> CharTagger:
        """Minimise the CRF's negative log likelihood with Adam."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            for k, g in self._gradients(x[rows], y[rows]).items():
                g = np.clip(g, -1, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                slower = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.weights[k] -= slower * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tags of each window by Viterbi, and at each character their score over 'outside'."""
        e = self.scores(x)
        move = self.weights["move"] + _BARRED
        best, back = e[0] + _BARRED[0], []
        for t in range(1, len(e)):
            through = best[:, :, None] + move
            back.append(through.argmax(1))
            best = through.max(1) + e[t]
        path = [best.argmax(1)]
        for step in reversed(back):
            path.append(np.take_along_axis(step, path[-1][:, None], 1)[:, 0])
        y = np.stack(path[::-1])
        gain = np.take_along_axis(e, y[..., None], 2)[..., 0] - e[..., 0]
        return y.T, gain.T
