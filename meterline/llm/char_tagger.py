"""A character-level bidirectional LSTM with a conditional random field on top, in numpy.

It tags fixed windows of characters. All windows of a batch advance together,
so numpy's overhead is shared, and the model is small enough to train within
seconds and to send to every task.
"""

from __future__ import annotations

import numpy as np

#: ASCII characters keep their number; all others are this one.
OTHER = 127


def char_codes(text: str) -> np.ndarray:
    """A small integer for each character (code point)."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), OTHER).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class CharTagger:
    """``weights`` holds, for each direction, a row of gate inputs per character
    and the recurrent matrix; then the tag scores and the scores of moving from
    one tag to the next."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.hidden, self.tags = hidden, tags
        self.weights = {"out": draw(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags),
                        "move": np.zeros((tags, tags))}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = draw(0, 0.3, (OTHER + 1, 4 * hidden))
            self.weights[f"{side}_in"][:, hidden:2 * hidden] += 1  # remember at first
            self.weights[f"{side}_rec"] = draw(0, 0.2, (hidden, 4 * hidden))
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _run(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states by time, batch and unit, and what the backward pass needs."""
        n, size = self.hidden, len(codes)
        h = c = np.zeros((size, n), np.float32)
        inputs, recurrent = self.weights[f"{side}_in"], self.weights[f"{side}_rec"]
        states, steps = [], []
        for t in range(codes.shape[1]):
            z = inputs[codes[:, t]] + h @ recurrent
            gates = _sigmoid(z[:, :3 * n])
            i, f, o, g = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:], np.tanh(z[:, 3 * n:])
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            steps.append((h, before, i, f, o, g, squashed))
            h = o * squashed
            states.append(h)
        return np.array(states), steps

    def _run_back(self, codes: np.ndarray, side: str, steps: list, grad: np.ndarray) -> dict[str, np.ndarray]:
        recurrent = self.weights[f"{side}_rec"]
        to_inputs, to_recurrent = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(recurrent)
        dh = dc = np.zeros((len(codes), self.hidden), np.float32)
        for t in reversed(range(len(steps))):
            h, before, i, f, o, g, squashed = steps[t]
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                 dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            np.add.at(to_inputs, codes[:, t], dz)
            to_recurrent += h.T @ dz
            dh, dc = dz @ recurrent.T, dc * f
        return {f"{side}_in": to_inputs, f"{side}_rec": to_recurrent}

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, ahead_steps = self._run(codes, "ahead")
        back, back_steps = self._run(codes[:, ::-1], "back")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, ahead_steps, back_steps

    def loss_and_gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags of each window, and its gradient."""
        scores, both, ahead_steps, back_steps = self._scores(codes)
        move, length, size = self.weights["move"], codes.shape[1], len(codes)
        alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, length):
            alpha.append(_log_sum(alpha[-1][:, :, None] + move, 1) + scores[t])
            beta.append(_log_sum(move + (scores[length - t] + beta[-1])[:, None, :], 2))
        alpha, beta = np.array(alpha), np.array(beta[::-1])
        total = _log_sum(alpha[-1], 1)
        at, rows = np.arange(length)[:, None], np.arange(size)
        gold = tags.T
        score = scores[at, rows, gold].sum(axis=0) + move[gold[:-1], gold[1:]].sum(axis=0)

        to_scores = np.exp(alpha + beta - total[:, None])
        to_scores[at, rows, gold] -= 1
        pairs = np.exp(alpha[:-1, :, :, None] + move + (scores[1:] + beta[1:])[:, :, None, :]
                       - total[:, None, None])
        to_move = pairs.sum(axis=(0, 1))
        np.subtract.at(to_move, (gold[:-1], gold[1:]), 1)
        to_scores = (to_scores / size).astype(np.float32)
        to_both = to_scores @ self.weights["out"].T
        n = self.hidden
        gradient = {"out": np.einsum("tbh,tbk->hk", both, to_scores), "bias": to_scores.sum(axis=(0, 1)),
                    "move": to_move / size,
                    **self._run_back(codes, "ahead", ahead_steps, to_both[:, :, :n]),
                    **self._run_back(codes[:, ::-1], "back", back_steps, to_both[::-1, :, n:])}
        return float((total - score).mean()), gradient

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64,
              rate: float = 0.02, seed: int = 7) -> float:
        """Fit by Adam on random batches; returns the mean loss of the last tenth of the steps."""
        draw = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(codes), batch)
            loss, gradient = self.loss_and_gradient(codes[rows], tags[rows])
            losses.append(loss)
            pace = rate * (1 - step / (steps + 1))
            for name, g in gradient.items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                self.weights[name] -= (pace * mean[name] / (1 - 0.9 ** step)
                                       / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return float(np.mean(losses[-max(1, steps // 10):]))

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window."""
        scores = self._scores(codes)[0]
        best, came = scores[0], []
        for t in range(1, len(scores)):
            through = best[:, :, None] + self.weights["move"]
            came.append(through.argmax(axis=1))
            best = through.max(axis=1) + scores[t]
        tag, rows = best.argmax(axis=1), np.arange(len(codes))
        path = [tag]
        for step in reversed(came):
            tag = step[rows, tag]
            path.append(tag)
        return np.array(path[::-1], np.uint8).T
