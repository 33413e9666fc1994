"""Toxicity scores from a small recurrent network written in numpy.

Every word enters the network as the mean of hashed embeddings of the word and
of its character n-grams, so unseen spellings of a known stem are recognized.
A gated recurrent network reads each window in both directions, attention
pools its states, and a logistic unit gives the window's score. A text is cut
into overlapping windows that cover all its words; its highest window decides.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE = 64, 48
WORD_SLOTS, NGRAM_SLOTS = 1 << 14, 1 << 16
NGRAMS = (3, 4)
WIDTH, STATES = 16, 8
# Words whose network inputs one worker remembers, about 300 bytes each.
REMEMBERED_WORDS = 150_000
# Windows that are scored together, and texts that are cut together.
WINDOWS_AT_ONCE, TEXTS_AT_ONCE = 512, 500


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text without the punctuation around them."""
    return text.lower().translate(_PUNCTUATION).split()


_PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() or b == 39 else 32 for b in range(256))


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding slots of all words, one word after another, and where each word starts.

    The first slot of a word is its own; the others are those of the n-grams
    of its bytes, with a mark at both ends.
    """
    marked = [b"\x01" + w + b"\x02" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64) + np.uint64(1)
    left = np.repeat(ends, sizes) - np.arange(len(data))
    owner = np.repeat(np.arange(len(words)), sizes)
    slots = [np.fromiter((zlib.crc32(w) % WORD_SLOTS for w in words), np.int64, len(words))]
    owners = [np.arange(len(words))]
    for n in NGRAMS:
        if len(data) >= n:
            mixed = np.full(len(data) - n + 1, n, np.uint64)
            for i in range(n):
                mixed = (mixed ^ data[i:len(data) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            inside = left[:len(mixed)] >= n
            slots.append((mixed[inside] % np.uint64(NGRAM_SLOTS)).astype(np.int64) + WORD_SLOTS)
            owners.append(owner[:len(mixed)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(slots)[order], np.searchsorted(owners[order], np.arange(len(words)))


def window_starts(n_words: int) -> range | list[int]:
    """Starts of overlapping windows that cover all words; the last ends with the text."""
    if n_words <= WINDOW:
        return [0]
    return [*range(0, n_words - WINDOW, STRIDE), n_words - WINDOW]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class ToxicityModel:
    """Weights of the network; ``scale`` and ``shift`` turn the highest window into a probability."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    rows: dict[bytes, int] = field(default_factory=dict)
    inputs: np.ndarray | None = None

    def __getstate__(self):
        return {**self.__dict__, "rows": {}, "inputs": None}

    def _read(self, x: np.ndarray, mask: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States over ``x`` (steps, windows, 3 * STATES), and what the gradient needs."""
        u = self.weights[f"recurrent_{side}"]
        h = np.zeros((x.shape[1], STATES), np.float32)
        states, kept = np.empty((*x.shape[:2], STATES), np.float32), []
        for t in range(len(x)) if side == "forward" else reversed(range(len(x))):
            r = h @ u
            gates = _sigmoid(x[t, :, :2 * STATES] + r[:, :2 * STATES])
            update, reset = gates[:, :STATES], gates[:, STATES:]
            new = np.tanh(x[t, :, 2 * STATES:] + reset * r[:, 2 * STATES:])
            kept.append((t, h, r[:, 2 * STATES:], update, reset, new))
            h = (new + update * (h - new)) * mask[t, :, None]
            states[t] = h
        return states, kept

    def forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit of every window; ``x`` holds the gate inputs of both directions."""
        ahead, kept_ahead = self._read(x[..., :3 * STATES], mask, "forward")
        back, kept_back = self._read(x[..., 3 * STATES:], mask, "backward")
        states = np.concatenate([ahead, back], axis=2)
        focus = states @ self.weights["attention"] + (mask - 1) * 1e4
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = (focus[..., None] * states).sum(axis=0)
        logits = pooled @ self.weights["output"] + self.weights["bias"]
        return logits, (states, focus, pooled, kept_ahead, kept_back)

    def _read_gradient(self, d_states: np.ndarray, mask: np.ndarray, kept: list, side: str, grads: dict) -> np.ndarray:
        u = self.weights[f"recurrent_{side}"]
        d_x = np.empty((*d_states.shape[:2], 3 * STATES), np.float32)
        d_u, d_h = np.zeros_like(u), np.zeros_like(d_states[0])
        for t, before, carried, update, reset, new in reversed(kept):
            d_h = (d_h + d_states[t]) * mask[t, :, None]
            d_new = d_h * (1 - update) * (1 - new * new)
            d_update = d_h * (before - new) * update * (1 - update)
            d_reset = d_new * carried * reset * (1 - reset)
            d_x[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_r = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_u += before.T @ d_r
            d_h = d_h * update + d_r @ u.T
        grads[f"recurrent_{side}"] = d_u
        return d_x

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss by weight, and that of ``x``."""
        logits, (states, focus, pooled, kept_ahead, kept_back) = self.forward(x, mask)
        d_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_pooled = d_logits[:, None] * self.weights["output"]
        d_focus = (states * d_pooled).sum(axis=2)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        grads = {"output": pooled.T @ d_logits, "bias": d_logits.sum(keepdims=True),
                 "attention": np.einsum("twh,tw->h", states, d_focus)}
        d_states = focus[..., None] * d_pooled + d_focus[..., None] * self.weights["attention"]
        d_x = np.concatenate([
            self._read_gradient(d_states[..., :STATES], mask, kept_ahead, "forward", grads),
            self._read_gradient(d_states[..., STATES:], mask, kept_back, "backward", grads)], axis=2)
        return grads, d_x

    def _embed(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        slots, starts = word_features(words)
        counts = np.diff(starts, append=len(slots))
        vectors = np.add.reduceat(self.weights["embedding"][slots], starts, axis=0) / counts[:, None]
        return vectors.astype(np.float32), slots, starts, counts

    def _rows_of(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Row in ``inputs`` of every word; row 0 is the padding."""
        fresh = list(set().union(*texts).difference(self.rows))
        if self.inputs is None or len(self.rows) + len(fresh) > REMEMBERED_WORDS:
            self.rows, fresh = {}, list(set().union(*texts))
            self.inputs = np.zeros((1, 6 * STATES), np.float32)
        if fresh:
            self.rows.update(zip(fresh, range(len(self.inputs), len(self.inputs) + len(fresh))))
            gates = self._embed(fresh)[0] @ self.weights["input"] + self.weights["input_bias"]
            self.inputs = np.concatenate([self.inputs, gates])
        return [np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words)) for words in texts]

    def window_logits(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Logit of every window of every text, and the text it belongs to."""
        windows, owners = [], []
        for i, rows in enumerate(self._rows_of(texts)):
            for start in window_starts(len(rows)):
                windows.append(rows[start:start + WINDOW])
                owners.append(i)
        order = np.argsort([len(w) for w in windows], kind="stable")
        logits = np.empty(len(windows), np.float32)
        for at in range(0, len(order), WINDOWS_AT_ONCE):
            part = order[at:at + WINDOWS_AT_ONCE]
            x, mask = _stack([windows[i] for i in part])
            logits[part] = self.forward(self.inputs[x], mask)[0]
        return logits, np.array(owners)

    def highest_logits(self, texts: list[list[bytes]]) -> np.ndarray:
        """Highest window logit of each text; a text without words has one empty window."""
        logits, owners = self.window_logits(texts)
        highest = np.full(len(texts), -np.inf, np.float32)
        np.maximum.at(highest, owners, logits)
        return highest

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        return _sigmoid(self.highest_logits([split_words(t) for t in texts]).astype(float) * self.scale + self.shift)


def _stack(windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Windows as columns of equal length, padded with 0, and where words are."""
    steps = max(1, max(map(len, windows)))
    x = np.zeros((steps, len(windows)), np.int64)
    for i, w in enumerate(windows):
        x[:len(w), i] = w
    return x, (x > 0).astype(np.float32)


def fit(texts: list[bytes], labels: list[int], toxic_share: float | None = None, steps: int = 360,
        batch: int = 128, rate: float = 0.05, seed: int = 0) -> ToxicityModel:
    """Train on whole texts with 0/1 labels.

    Each of ``steps`` steps draws ``batch`` windows. At first every window
    learns its text's label. After a third of the steps, and again after two
    thirds, windows of toxic texts that score as clean drop out, all but the
    highest one of each text, since most of them hold nothing toxic. Every
    fifth text takes no part in this; on these, the probability of a text is
    fitted to its highest window.
    ``toxic_share`` is the share of toxic texts to
    expect, that of ``labels`` unless given.
    """
    random = np.random.default_rng(seed)

    def normal(*shape: int, size: float) -> np.ndarray:
        return (random.standard_normal(shape) * size).astype(np.float32)

    model = ToxicityModel({
        "embedding": normal(WORD_SLOTS + NGRAM_SLOTS, WIDTH, size=0.03),
        "input": normal(WIDTH, 6 * STATES, size=0.4), "input_bias": np.zeros(6 * STATES, np.float32),
        "recurrent_forward": normal(STATES, 3 * STATES, size=0.3),
        "recurrent_backward": normal(STATES, 3 * STATES, size=0.3),
        "attention": normal(2 * STATES, size=0.3), "output": normal(2 * STATES, size=0.3),
        "bias": np.zeros(1, np.float32),
    })
    labelled = [(w, label) for w, label in zip(map(split_words, texts), labels) if w]
    if not labelled:
        return model
    words, truth = [w for w, _ in labelled], np.array([label for _, label in labelled])
    windows = [(w[s:s + WINDOW], label) for w, label in labelled for s in window_starts(len(w))]
    held_back = np.arange(len(words)) % 5 == 4
    squares = {name: np.full_like(w, 1e-6) for name, w in model.weights.items()}
    owners = np.repeat(np.arange(len(words)), [len(window_starts(len(w))) for w in words])
    useful = np.flatnonzero(~held_back[owners])
    for _ in range(3):
        for _ in range(steps // 3):
            _step(model, squares, [windows[i] for i in random.choice(useful, batch)], rate)
        model.rows, model.inputs = {}, None
        logits = np.concatenate([model.window_logits(words[at:at + TEXTS_AT_ONCE])[0]
                                 for at in range(0, len(words), TEXTS_AT_ONCE)])
        highest = np.full(len(words), -np.inf, np.float32)
        np.maximum.at(highest, owners, logits)
        useful = np.flatnonzero(~held_back[owners] & ((truth[owners] == 0) | (logits > 0) | (logits == highest[owners])))
    share = truth.mean() if toxic_share is None else toxic_share
    if held_back.any():
        highest, truth = highest[held_back], truth[held_back]
    model.scale, model.shift = _calibrate(highest, truth, share)
    model.rows, model.inputs = {}, None
    return model


def _step(model: ToxicityModel, squares: dict, windows: list, rate: float) -> None:
    """One Adagrad step; only the embeddings that the windows use change."""
    vocabulary = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for words, _ in windows for w in words))}
    x, mask = _stack([np.array([vocabulary[w] for w in words]) for words, _ in windows])
    vectors, slots, starts, counts = model._embed(list(vocabulary))
    gates = np.concatenate([np.zeros((1, 6 * STATES), np.float32),
                            vectors @ model.weights["input"] + model.weights["input_bias"]])
    grads, d_x = model.gradients(gates[x], mask, np.array([label for _, label in windows]))
    flat, d_x = x.ravel(), d_x.reshape(-1, 6 * STATES)
    d_gates = _sum_rows(flat, d_x, len(gates))[1:]
    grads["input"], grads["input_bias"] = vectors.T @ d_gates, d_gates.sum(axis=0)
    used, where = np.unique(slots, return_inverse=True)
    per_slot = np.repeat((d_gates @ model.weights["input"].T) / counts[:, None], counts, axis=0)
    d_used = _sum_rows(where, per_slot, len(used))
    squares["embedding"][used] += d_used**2
    model.weights["embedding"][used] -= rate * d_used / np.sqrt(squares["embedding"][used])
    for name, g in grads.items():
        squares[name] += g**2
        model.weights[name] -= rate * g / np.sqrt(squares[name])


def _sum_rows(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(keys, rows[:, i], size) for i in range(rows.shape[1])], axis=1).astype(np.float32)


def _calibrate(logits: np.ndarray, labels: np.ndarray, toxic_share: float) -> tuple[float, float]:
    """Scale and shift of a logistic fit from highest window to label (Newton steps, slightly damped)."""
    mean, spread = float(logits.mean()), float(logits.std()) or 1.0
    x = np.stack([(logits - mean) / spread, np.ones(len(logits))], axis=1)
    found = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    weight = np.where(labels == 1, toxic_share / found, (1 - toxic_share) / (1 - found))
    w = np.zeros(2)
    for _ in range(25):
        p = _sigmoid(x @ w)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.5
        w -= np.linalg.solve(curve, x.T @ (weight * (p - labels)) + 0.5 * w)
    return float(w[0] / spread), float(w[1] - w[0] * mean / spread)


def train_model(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic", max_per_class: int = 1500, **options) -> ToxicityModel | None:
    """Train on labelled documents: at most ``max_per_class`` toxic and as many clean ones.

    The sample is chosen by a hash of the id, so reruns and regrouped files
    give the same model. Rows without id or label are not used. The bounded
    sample is fitted in one task; only the finished model, a few megabytes,
    comes back. Without texts of both kinds there is nothing to tell apart, and
    the result is None.
    """
    def pick(label: int) -> DataFrame:
        rows = labels.where(F.col(label_col) == label).where(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("id"), F.lit(label).alias("label")).distinct()
        return rows.orderBy(F.xxhash64("id"), "id").limit(max_per_class)

    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    share = labels.agg(F.avg(F.col(label_col).cast("double"))).first()[0]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((str(r["id"]), r["label"], r["text"]) for batch in batches for r in batch.to_pylist())
        if len({label for _, label, _ in rows}) < 2:
            return
        model = fit([text.encode() for _, _, text in rows], [label for _, label, _ in rows], share, **options)
        yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    sample = texts.join(F.broadcast(pick(1).unionByName(pick(0))), "id")
    fitted = sample.repartition(1).mapInArrow(train, "model binary").first()
    return fitted and pickle.loads(fitted.model)


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Probability from 0 to 1 that a text is toxic; NULL counts as empty. Without a model it is 0."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts.slice(at, TEXTS_AT_ONCE).cast(pa.binary()).to_pylist()
            scores.append(model.score([t or b"" for t in part]))
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text)


def drop_toxic(documents: DataFrame, model: ToxicityModel | None, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Documents that score below ``threshold``, with all their columns."""
    return documents.where(toxicity_score(F.col(text_col), model) < threshold)
