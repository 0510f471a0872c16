"""Language identification by a small convolutional network over bytes.

Bytes are embedded; filters of several widths slide over a window, their
largest responses go through a rectifier and a softmax layer.  Training and
prediction use numpy.  A whole text is read as overlapping windows of fixed
length, and the windows' log-probabilities are averaged by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import labelled_sample
from .textbytes import chunks

WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
WINDOW = 256
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``embedding`` (256, e), ``kernels`` (width, e, filters) for each width, ``weights``, ``bias``."""

    labels: list[str]
    embedding: np.ndarray
    kernels: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def _window_matrix(texts: list[bytes]) -> np.ndarray:
    out = np.full((len(texts), WINDOW), 32, np.uint8)
    for i, text in enumerate(texts):
        part = np.frombuffer(text[:WINDOW], np.uint8)
        out[i, : part.size] = part
    return out


def fit(texts: list[str], labels: list[str], steps: int = 400, rate: float = 0.005, seed: int = 7) -> LanguageModel:
    """Train on short texts (one window each) with Adam, for ``steps`` batches and to the end of a pass."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    x = _window_matrix([t.encode() for t in texts])
    y = np.array([names.index(label) for label in labels])
    params = [rng.normal(0, 0.5, (256, EMBEDDING))]
    params += [rng.normal(0, 0.3, (w, EMBEDDING, FILTERS)) for w in WIDTHS]
    params += [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))), np.zeros(len(names))]
    mean, square, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    while step < steps:
        order = rng.permutation(len(y))
        for at in range(0, len(y), 64):
            rows = order[at : at + 64]
            grads, step = _gradients(params, x[rows], y[rows]), step + 1
            for p, g, m, s in zip(params, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(names, params[0], params[1:-2], params[-2], params[-1])


def _gradients(params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    embedding, *kernels, weights, bias = params
    seen, n = embedding[x], np.arange(len(y))
    pooled, places = [], []
    for kernel in kernels:
        length = WINDOW - len(kernel) + 1
        response = sum(seen[:, j : j + length] @ kernel[j] for j in range(len(kernel)))
        places.append(response.argmax(axis=1))
        pooled.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
    hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
    logits = hidden @ weights + bias
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[n, y] -= 1
    p /= len(y)
    back = (p @ weights.T) * (hidden > 0)
    d_embedding, d_kernels = np.zeros_like(embedding), []
    for i, (kernel, place) in enumerate(zip(kernels, places)):
        part = back[:, i * FILTERS : (i + 1) * FILTERS]
        d_kernel = np.zeros_like(kernel)
        for j in range(len(kernel)):
            symbols = x[n[:, None], place + j]
            d_kernel[j] = np.einsum("nfe,nf->ef", embedding[symbols], part)
            np.add.at(d_embedding, symbols, part[:, :, None] * kernel[j].T)
        d_kernels.append(d_kernel)
    return [d_embedding, *d_kernels, hidden.T @ p, p.sum(axis=0)]


class Predictor:
    """Applies a model to many windows at once.

    Two bytes at a time are looked up in tables that hold what they add to
    every filter, so a position costs two look-ups for all widths.
    """

    def __init__(self, model: LanguageModel):
        self.model = model
        count = len(WIDTHS) * FILTERS
        single = np.zeros((4, 256, count), np.float32)
        for i, kernel in enumerate(model.kernels):
            for j in range(len(kernel)):
                single[j, :, i * FILTERS : (i + 1) * FILTERS] = model.embedding @ kernel[j]
        self.tables = [(single[j][:, None] + single[j + 1][None]).reshape(65536, count) for j in (0, 2)]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-probabilities of the labels for each row of a byte run."""
        stride = WINDOW - max(WIDTHS) + 1
        size = np.diff(offsets)
        count = np.maximum(1, -(-(size - max(WIDTHS) + 1) // stride))
        row = np.repeat(np.arange(size.size), count)
        begin = (np.arange(row.size) - np.repeat(np.cumsum(count) - count, count)) * stride
        length = np.minimum(WINDOW, size[row] - begin)
        padded = np.r_[data, np.full(WINDOW, 32, np.uint8)]
        total = np.zeros((size.size, len(self.model.labels)))
        for at in range(0, row.size, 32):
            part = slice(at, at + 32)
            windows = padded[(offsets[row[part]] + begin[part])[:, None] + np.arange(WINDOW)]
            windows[np.arange(WINDOW) >= length[part][:, None]] = 32
            pair = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
            response = self.tables[0][pair[:, :-2]]
            response += self.tables[1][pair[:, 2:]]
            logits = np.maximum(response.max(axis=1), 0) @ self.model.weights + self.model.bias
            logits -= logits.max(axis=1, keepdims=True)
            logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
            np.add.at(total, row[part], logits * length[part][:, None])
        return total / np.maximum(size, 1)[:, None]


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id", sample_rows: int = 2000) -> LanguageModel | None:
    """A model fitted on a window from each of about ``sample_rows`` labelled texts.

    The rows are spread evenly over the labels; rows without a label or a
    letter are left out.  None if no row is left.
    """
    usable = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    usable = usable.filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    room = F.greatest(F.char_length("text") - WINDOW, F.lit(0)) + 1
    window = F.substring("text", F.pmod(F.xxhash64("key", F.lit(5)), room).cast("int") + 1, F.lit(WINDOW))
    rows = labelled_sample(usable, "label", "key", sample_rows).select("label", window.alias("text")).collect()
    return fit([r.text for r in rows], [r.label for r in rows]) if rows else None


def predict(text: Column, model: LanguageModel | None) -> Column:
    """``struct(label, score)`` of each whole text; score is the label's probability.

    A text that is null or has no letter gets the label ``und`` and score 0, as
    does every text if there is no model.
    """
    undetermined = F.struct(F.lit(UNDETERMINED).alias("label"), F.lit(0.0).alias("score"))
    if model is None:
        return undetermined

    def labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor, names = Predictor(model), np.array(model.labels, object)
        for batch in batches:
            parts = [predictor(data, offsets) for _, _, data, offsets in chunks(batch)]
            scores = np.concatenate(parts) if parts else np.zeros((0, len(names)))
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            best = p.argmax(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(p.max(axis=1) / p.sum(axis=1))], ["label", "score"]
            )

    found = F.arrow_udf(labels, "struct<label: string, score: double>")(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(undetermined)
