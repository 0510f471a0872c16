"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the average of the embeddings of its character n-grams (with word
ends marked) and of itself, hashed into ``BUCKETS`` rows; a passage of
``PASSAGE`` words is the average of its words, followed by a softmax layer.
Embeddings and layer are trained together in numpy.  A misspelt word shares
most n-grams with the word it stands for, and so its vector.

Only whole texts are labelled, and a few words may decide the label.  So the
text takes the score of its most toxic passage, in training and in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import labelled_sample
from .textbytes import StretchHasher

BUCKETS = 1 << 17
NGRAMS = (3, 4, 5)
EMBEDDING = 8
PASSAGE = 6
#: Distinct words that a task remembers with their scores before it starts afresh.
REMEMBERED = 400_000
_find_words = regex.compile(r"\p{L}+").findall


def subwords(words: list[str], hasher: StretchHasher) -> tuple[np.ndarray, np.ndarray]:
    """``buckets, counts``: the hashed subwords of all words, and how many each has."""
    marked = [f"<{w}>".encode() for w in words]
    data = np.frombuffer(b"".join(marked), np.uint8)
    sizes = np.array([len(m) for m in marked])
    ends = np.cumsum(sizes)
    prefix = hasher.prefix(data)
    hashes, owners = [hasher.stretches(prefix, ends - sizes, ends)], [np.arange(len(words))]
    owner = np.repeat(np.arange(len(words)), sizes)
    for n in NGRAMS:
        starts = np.flatnonzero(owner[: max(0, data.size - n + 1)] == owner[n - 1 :])
        hashes.append(hasher.stretches(prefix, starts, starts + n))
        owners.append(owner[starts])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(hashes)[order] % np.uint64(BUCKETS)).astype(np.int64), np.bincount(owner, minlength=len(words))


@dataclass
class ToxicityModel:
    """``evidence`` of each bucket: what it adds to the logit; and the ``bias``."""

    evidence: np.ndarray
    bias: float

    def words(self, words: list[str], hasher: StretchHasher) -> np.ndarray:
        buckets, counts = subwords(words, hasher)
        return np.add.reduceat(self.evidence[buckets], np.cumsum(counts) - counts) / counts


def _passages(sums: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of the passage with the largest mean, of each text."""
    begins = np.r_[0, ends[:-1]]
    first, last = begins.copy(), np.minimum(begins + PASSAGE, ends)
    for i in np.flatnonzero(ends - begins > PASSAGE):
        inside = sums[begins[i] + PASSAGE : ends[i] + 1] - sums[begins[i] : ends[i] + 1 - PASSAGE]
        first[i] = begins[i] + inside.argmax()
        last[i] = first[i] + PASSAGE
    return first, last


def _first_guess(found: list[np.ndarray], y: np.ndarray, words: int) -> np.ndarray:
    """Log-odds of each word to occur in a toxic text rather than another."""
    texts = np.repeat(np.arange(len(found)), [f.size for f in found])
    pairs = np.unique(np.stack([np.concatenate(found), texts]), axis=1)
    toxic = np.bincount(pairs[0], y[pairs[1]], words)
    other = np.bincount(pairs[0], 1 - y[pairs[1]], words)
    return np.log((toxic + 1) / (y.sum() + 2)) - np.log((other + 1) / ((1 - y).sum() + 2))


def fit(texts: list[str], labels: list[int], searches: int = 8, steps: int = 30, rate: float = 0.02, decay: float = 1e-3, seed: int = 7) -> ToxicityModel:
    """Train on whole texts: find each text's most toxic passage, learn from these, and again.

    The first search goes by how often toxic and other texts use a word.
    """
    rng = np.random.default_rng(seed)
    index: dict[str, int] = {}
    found = [np.array([index.setdefault(w, len(index)) for w in _find_words(t.lower())], np.int64) for t in texts]
    kept = [i for i, words in enumerate(found) if words.size]
    y, found = np.array([labels[i] for i in kept], np.int64), [found[i] for i in kept]
    if not kept or y.min() == y.max():
        return ToxicityModel(np.zeros(BUCKETS), 4.0 if kept and y[0] else -4.0)
    tokens, ends = np.concatenate(found), np.cumsum([f.size for f in found])
    all_buckets, all_counts = subwords(list(index), StretchHasher())
    all_starts = np.cumsum(all_counts) - all_counts
    params = [rng.normal(0, 0.05, (BUCKETS, EMBEDDING)), rng.normal(0, 0.5, (EMBEDDING, 2)), np.zeros(2)]
    balance = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())[:, None]
    evidence = _first_guess(found, y, len(index))
    for _ in range(searches):
        first, last = _passages(np.r_[0, np.cumsum(evidence[tokens])], ends)
        size = last - first
        begin = np.cumsum(size) - size
        text = np.repeat(np.arange(size.size), size)
        words, word = np.unique(tokens[np.repeat(first - begin, size) + np.arange(text.size)], return_inverse=True)
        counts = all_counts[words]
        starts, owner = np.cumsum(counts) - counts, np.repeat(np.arange(words.size), counts)
        used, buckets = np.unique(all_buckets[np.repeat(all_starts[words] - starts, counts) + np.arange(owner.size)], return_inverse=True)
        local = [params[0][used], *params[1:]]
        mean, square = [np.zeros_like(p) for p in local], [np.zeros_like(p) for p in local]
        for step in range(1, steps + 1):
            embedding, weights, bias = local
            vectors = np.add.reduceat(embedding[buckets], starts) / counts[:, None]
            hidden = np.add.reduceat(vectors[word], begin) / size[:, None]
            logits = hidden @ weights + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(y.size), y] -= 1
            p *= balance
            back = (p @ weights.T / size[:, None])[text]
            d_words = np.stack([np.bincount(word, b, words.size) for b in back.T], axis=1) / counts[:, None]
            d_embedding = np.stack([np.bincount(buckets, d, used.size) for d in d_words[owner].T], axis=1)
            for q, g, m, s in zip(local, [d_embedding + decay / used.size * embedding, hidden.T @ p, p.sum(axis=0)], mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                q -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-5)
        params[0][used] = local[0]
        model = ToxicityModel(params[0] @ (params[1][:, 1] - params[1][:, 0]), float(params[2][1] - params[2][0]))
        evidence = np.add.reduceat(model.evidence[all_buckets], all_starts) / all_counts
    return model


def train(docs: DataFrame, labels: DataFrame, key_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 3000, max_chars: int = 8000) -> ToxicityModel:
    """Fit on about ``sample_rows`` labelled texts of at most ``max_chars`` characters.

    Half of the sample is toxic, if there are so many.  Rows without a label
    or text are left out; without any, all texts score low.
    """
    known = labels.select(F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("label")).filter("label IN (0, 1)")
    texts = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")).filter(F.char_length("text") <= max_chars)
    # The sample is drawn from keys and labels; only its own texts are then fetched.
    sample = labelled_sample(texts.select("key").join(known, "key"), "label", "key", sample_rows).distinct()
    rows = texts.join(F.broadcast(sample), "key").select("text", "label").collect()
    return fit([r.text for r in rows], [r.label for r in rows])


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; texts without words get the prior's."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        hasher = StretchHasher()
        for batch in batches:
            out = []
            for text in batch:
                words = _find_words((text.as_py() or "").lower())
                if len(known) > REMEMBERED:
                    known.clear()
                if new := list(set(words).difference(known)):
                    known.update(zip(new, model.words(new, hasher).tolist()))
                sums = np.cumsum([0.0, *map(known.__getitem__, words)])
                size = min(PASSAGE, len(words))
                logit = model.bias + ((sums[size:] - sums[: sums.size - size]).max() / size if words else 0.0)
                out.append(1 / (1 + np.exp(-np.clip(logit, -500, 500))))
            yield pa.array(out, pa.float64())

    return F.arrow_udf(scores, "double")(text)
