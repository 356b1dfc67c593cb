"""A small causal self-attention language model in numpy.

One attention layer looks back over a window of ids and yields weights for a
few fixed distributions over the vocabulary; their mixture predicts the next id.
The distributions are normalised once, so that scoring costs no softmax over the
vocabulary.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW = 32
WIDTH = 16
MIXTURE = 32
_SCALE = np.float32(WIDTH**-0.5)
_NEVER = np.float32(-1e9)
_TINY = np.float32(1e-30)
#: Targets that the distributions from before stand for, in each part of the mixture, when they are learned anew.
KNOWN = 1000
#: Weights that are moved at once, few enough to stay in the processor's cache.
_MOVED = 1 << 15
#: Windows that are scored at once.
_AT_ONCE = 256


def _softmax(x: np.ndarray) -> np.ndarray:
    """Shares along the last axis."""
    x = np.exp(np.clip(x, -60, 60))
    x /= (x @ np.ones(x.shape[-1], x.dtype))[..., None]
    return x


def _side_by_side(x: np.ndarray, step: int) -> np.ndarray:
    """Windows over the columns of ``x``, one every ``step``, without a copy."""
    return sliding_window_view(x, WINDOW, axis=1)[:, ::step].transpose(1, 0, 2)


def _move(weights: np.ndarray, first: np.ndarray, second: np.ndarray, slope: np.ndarray, rate: float, seen: float) -> None:
    """One step of Adam, in place; ``slope`` is used up."""
    square = slope * slope
    square -= second
    square *= 0.01
    second += square
    slope -= first
    slope *= 0.1
    first += slope
    np.divide(second, seen, out=square)
    np.sqrt(square, out=square)
    square += 1e-8
    np.divide(first, square, out=square)
    square *= rate
    weights -= square


def sum_rows(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and for each the sum of its rows."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(np.take(rows, order, axis=0), first, axis=0)


class AttentionModel:
    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 0) -> AttentionModel:
        """Untrained weights whose distributions scatter around the frequencies ``counts``."""
        rng = np.random.default_rng(seed)

        def draw(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        size = len(counts)
        logits = np.log(counts + 0.05)[None] + draw(MIXTURE, size, scale=0.5)
        return cls({"embed": draw(size, WIDTH, scale=0.5), "query": draw(WIDTH, WIDTH, scale=0.3),
                    "key": draw(WIDTH, WIDTH, scale=0.3), "value": draw(WIDTH, WIDTH, scale=0.3),
                    "last": draw(WIDTH, WIDTH, scale=0.3), "distance": np.zeros(WINDOW, np.float32),
                    "mix": draw(WIDTH, MIXTURE, scale=0.3), "logits": logits.astype(np.float32)})

    def _attend(self, x: np.ndarray, asked: int, texts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Attention, what it finds, hidden states and mixture weights at the last ``asked`` places of windows.

        ``x`` has the embeddings of a stream, in which a window starts every
        ``asked`` places. Attention looks back only and, with ``texts``, stays
        in the same text. The first and the last result are not divided by
        their sums yet.
        """
        w, late = self.w, WINDOW - asked
        back = np.arange(late, WINDOW)[:, None] - np.arange(WINDOW)
        scores = (x[late:] @ (w["query"] * _SCALE)).reshape(-1, asked, WIDTH) @ _side_by_side(w["key"].T @ x.T, asked)
        scores += np.where(back >= 0, w["distance"][np.maximum(back, 0)], _NEVER)
        if texts is not None:
            texts = sliding_window_view(texts, WINDOW)[::asked]
            mixed = np.flatnonzero(texts[:, 0] != texts[:, -1])
            scores[mixed] += np.where(texts[mixed, late:, None] == texts[mixed, None, :], np.float32(0), _NEVER)
        attention = np.exp(np.minimum(scores, 60, out=scores), out=scores)
        found = attention @ sliding_window_view(x @ w["value"], WINDOW, axis=0)[::asked].transpose(0, 2, 1)
        found /= (attention @ np.ones(WINDOW, np.float32) + _TINY)[..., None]
        hidden = np.tanh(found.reshape(-1, WIDTH) + x[late:] @ w["last"])
        gate = hidden @ w["mix"]
        return attention, found, hidden, np.exp(np.clip(gate, -60, 60, out=gate), out=gate)

    def distributions(self) -> np.ndarray:
        """The chance of each id (rows) in each part of the mixture."""
        return np.ascontiguousarray(_softmax(self.w["logits"]).T)

    def log10_chances(self, ids: np.ndarray, targets: np.ndarray, texts: np.ndarray, distributions: np.ndarray,
                      firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the chance of each target after the ids before it, for a stream of texts.

        The second array has that of any of the ids that ``firsts`` marks.
        Windows overlap by half: every target is scored once, in the window that
        shows it the longest context.
        """
        count, half = len(ids), WINDOW // 2
        out, first = np.empty(count, np.float32), np.empty(count, np.float32)
        sums = np.column_stack([np.ones(MIXTURE, np.float32), distributions[firsts].sum(axis=0)])
        padding = (-count) % half
        ids, texts = np.pad(ids, (half, padding)), np.pad(texts, (half, padding), constant_values=-1)
        for start in range(0, count, _AT_ONCE * half):
            end = min(start + _AT_ONCE * half, count + padding)
            span, place = slice(start, end + half), slice(start, min(end, count))
            gate = self._attend(np.take(self.w["embed"], ids[span], axis=0), half, texts[span])[-1][:place.stop - start]
            whole, firsts_share = (gate @ sums).T
            out[place] = np.einsum("nk,nk->n", gate, np.take(distributions, targets[place], axis=0)) / whole
            first[place] = firsts_share / whole
        return np.log10(out + _TINY), np.log10(first + _TINY)

    def train(self, windows: np.ndarray, steps: int = 1200, batch: int = 96, rate: float = 0.03, seed: int = 1) -> None:
        """Adam on the mean log-likelihood of windows of ``WINDOW`` + 1 ids each; all are used before any is again."""
        rng, w = np.random.default_rng(seed), self.w
        order = np.concatenate([rng.permutation(len(windows)) for _ in range(-(-steps * batch // len(windows)))])
        first = {name: np.zeros_like(x) for name, x in w.items()}
        second = {name: np.zeros_like(x) for name, x in w.items()}
        for step in range(1, steps + 1):
            own = windows[order[(step - 1) * batch:step * batch]]
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, slope in self._slopes(own[:, :-1], own[:, 1:]).items():
                lines = [x.reshape(-1) for x in (w[name], first[name], second[name], slope)]
                for start in range(0, slope.size, _MOVED):
                    _move(*[x[start:start + _MOVED] for x in lines], now / (1 - 0.9**step), 1 - 0.99**step)

    def train_further(self, windows: np.ndarray, distributions: np.ndarray, batch: int, rate: float,
                      seed: int = 1) -> np.ndarray:
        """Adam once through all windows on everything but the distributions.

        Returns for each id (rows) how often it was the target, shared out among
        the parts of the mixture. Summed over a corpus, these shares are the
        distributions that suit it best, see :meth:`learn_distributions`. A step
        touches only what its windows hold, not the whole vocabulary.
        """
        order = np.random.default_rng(seed).permutation(len(windows))
        shares = np.zeros(distributions.shape, np.float32)
        embed, small = self.w["embed"], [name for name in self.w if name not in ("embed", "logits")]
        first, second = ({name: np.zeros_like(self.w[name]) for name in ("embed", *small)} for _ in range(2))
        steps = -(-len(windows) // batch)
        for step in range(1, steps + 1):
            own = windows[order[(step - 1) * batch:step * batch]]
            ids, targets = own[:, :-1], own[:, 1:].ravel()
            slopes, d_x, share = self._inner_slopes(ids, np.take(distributions, targets, axis=0))
            values, sums = sum_rows(targets, share)
            shares[values] += sums
            moved = rate * min(1.0, 2 * (1 - step / (steps + 1))) / (1 - 0.9**step), 1 - 0.99**step
            for name in small:
                _move(self.w[name], first[name], second[name], slopes[name], *moved)
            values, slope = sum_rows(ids.ravel(), d_x)
            rows = [np.take(x, values, axis=0) for x in (embed, first["embed"], second["embed"])]
            _move(*rows, slope, *moved)
            embed[values], first["embed"][values], second["embed"][values] = rows
        return shares

    def learn_distributions(self, shares: np.ndarray) -> None:
        """Replace the distributions by ``shares`` of targets; what was known before counts as ``KNOWN`` more of them."""
        self.w["logits"] = np.log(shares.T + KNOWN * _softmax(self.w["logits"]) + _TINY).astype(np.float32)

    def _slopes(self, ids: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log-likelihood."""
        chances = _softmax(self.w["logits"])
        slopes, d_x, share = self._inner_slopes(ids, chances[:, targets.ravel()].T)
        share /= ids.size
        logits = chances * share.sum(axis=0)[:, None]
        values, sums = sum_rows(targets.ravel(), share)
        logits[:, values] -= sums.T
        embed = np.zeros_like(self.w["embed"])
        values, sums = sum_rows(ids.ravel(), d_x)
        embed[values] = sums
        return {"embed": embed, **slopes, "logits": logits}

    def _inner_slopes(self, ids: np.ndarray, likely: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Slopes of the small weights and of each place's embedding, and each part's responsibility for the targets.

        ``likely`` has the chance of each target in each part of the mixture.
        """
        w, size = self.w, np.float32(ids.size)
        x = np.take(w["embed"], ids.ravel(), axis=0)
        attention, found, hidden, gate = self._attend(x, WINDOW)
        attention /= (attention @ np.ones(WINDOW, np.float32) + _TINY)[..., None]
        ones = np.ones(MIXTURE, np.float32)
        share = gate * likely
        share /= (share @ ones + _TINY)[:, None]
        gate /= (gate @ ones)[:, None]
        gate -= share
        gate /= size
        d_hidden = (gate @ w["mix"].T) * (1 - hidden * hidden)
        deep = d_hidden.reshape(-1, WINDOW, WIDTH)
        d_scores = deep @ (x @ w["value"]).reshape(deep.shape).transpose(0, 2, 1)
        d_scores -= np.einsum("nik,nik->ni", deep, found)[..., None]
        d_scores *= attention
        back = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        distance = np.bincount(np.maximum(back, 0).ravel(), d_scores.sum(axis=0).ravel(), WINDOW).astype(np.float32)
        query = w["query"] * _SCALE
        asking, keys = (x @ query).reshape(deep.shape), (x @ w["key"]).reshape(deep.shape)
        d_all = np.concatenate([d_scores @ keys, d_scores.transpose(0, 2, 1) @ asking, attention.transpose(0, 2, 1) @ deep,
                                deep], axis=2).reshape(-1, 4 * WIDTH)
        d_x = d_all @ np.concatenate([query, w["key"], w["value"], w["last"]], axis=1).T
        d_query, d_key, d_value, d_last = np.split(x.T @ d_all, 4, axis=1)
        return ({"query": d_query * _SCALE, "key": d_key, "value": d_value, "last": d_last, "distance": distance,
                 "mix": hidden.T @ gate}, d_x, share)
