"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed random vector; a word's meaning vector is the mean of
the random vectors of its neighbours over the whole corpus. A document pools
the meaning vectors of its words (mean, and mean change from word to word),
and a two-layer network with a calibrated temperature reads its quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.scoring import temperature, with_scores
from airshed.llm.words import NOT_BLANK, WORD, row_sums, text_blocks, word_hashes

#: Word buckets and vector width: the table of word vectors has a fixed size.
BUCKETS, WIDTH = 8192, 24
_RANDOM = np.random.default_rng(5).choice(
    np.array([-1, 0, 0, 1], dtype=np.float32), (BUCKETS, WIDTH))
# Words and runs of other signs are separate tokens.
_KINDS = np.where(WORD, 1, np.where(NOT_BLANK, 2, 0)).astype(np.uint8)


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    hidden: tuple[np.ndarray, np.ndarray]
    out: tuple[np.ndarray, np.ndarray]
    temperature: float


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, at = word_hashes(data, offsets, _KINDS)
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), at


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Meaning vectors of all word buckets, counted over every text of ``docs``.

    Each task sums its texts into one table of fixed size and Spark adds the
    tables, so the driver gets ``BUCKETS`` rows however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BUCKETS, WIDTH + 1))
        for batch in batches:
            for data, offsets in text_blocks(batch.column(0)):
                word, at = _tokens(data, offsets)
                inner = np.ones(len(word), dtype=bool)
                inner[at[:-1][at[:-1] < len(word)]] = False
                here = np.flatnonzero(inner)  # words with a word before them
                pairs = (np.concatenate([word[here], word[here - 1]]),
                         np.concatenate([word[here - 1], word[here]]))
                sums[:, WIDTH] += np.bincount(pairs[0], minlength=BUCKETS)
                for k in range(WIDTH):
                    sums[:, k] += np.bincount(pairs[0], _RANDOM[pairs[1], k], minlength=BUCKETS)
        seen = np.flatnonzero(sums[:, WIDTH])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), *[pa.array(sums[seen, k]) for k in range(WIDTH + 1)]], names)

    names = ["bucket", *[f"v{k}" for k in range(WIDTH + 1)]]
    schema = "bucket long, " + ", ".join(f"{n} double" for n in names[1:])
    table = (docs.select("text").mapInArrow(count, schema).groupBy("bucket")
             .agg(*[F.sum(n).alias(n) for n in names[1:]]).toArrow())
    vectors = np.zeros((BUCKETS, WIDTH), dtype=np.float32)
    if table.num_rows:
        sums = np.stack([table[n].to_numpy() for n in names[1:]], axis=1)
        vectors[table["bucket"].to_numpy()] = sums[:, :WIDTH] / sums[:, WIDTH:]
    return vectors


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, mean change between neighbours and log length of each text."""
    rows = [np.zeros((0, 2 * WIDTH + 1))]
    for data, offsets in text_blocks(texts):
        word, at = _tokens(data, offsets)
        own = vectors[word]
        change = np.zeros_like(own)
        np.abs(own[1:] - own[:-1], out=change[1:])
        first = at[:-1][at[:-1] < len(word)]
        change[first] = 0
        n = np.diff(at)[:, None]
        rows.append(np.hstack([row_sums(own, at) / np.maximum(1, n),
                               row_sums(change, at) / np.maximum(1, n - 1), np.log1p(n)]))
    return np.concatenate(rows)


def _logits(x: np.ndarray, hidden: tuple, out: tuple) -> np.ndarray:
    return np.tanh(x @ hidden[0] + hidden[1]) @ out[0] + out[1]


def fit(sample: pa.Table, vectors: np.ndarray, *, units: int = 32, epochs: int = 60,
        step: float = 0.003, seed: int = 9) -> QualityModel:
    """Train the network on a sample (text, label); a fifth sets the temperature.

    With no rows, or one label only, every text gets the share of good rows
    (one half without rows).
    """
    y = np.array(sample["label"].to_pylist(), dtype=int)
    x = _pooled(sample["text"], vectors)
    centre = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    spread = x.std(axis=0) + 1e-6 if len(x) else np.ones(x.shape[1])
    rng = np.random.default_rng(seed)
    hidden = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], units)), np.zeros(units)]
    out = [np.zeros((units, 2)), np.zeros(2)]
    if len(set(y)) < 2:
        share = y.mean() if len(y) else 0.5
        out[1][1] = np.log((share + 1e-3) / (1 - share + 1e-3))
        return QualityModel(vectors, centre, spread, tuple(hidden), tuple(out), 1.0)
    x = (x - centre) / spread
    order = rng.permutation(len(y))
    held, train = order[:len(y) // 5], order[len(y) // 5:]
    params = [*hidden, *out]
    mean, power, count = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            act = np.tanh(x[part] @ params[0] + params[1])
            z = act @ params[2] + params[3]
            z = np.exp(z - z.max(axis=1, keepdims=True))
            error = z / z.sum(axis=1, keepdims=True)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            back = (error @ params[2].T) * (1 - act ** 2)
            slopes = [x[part].T @ back, back.sum(axis=0), act.T @ error, error.sum(axis=0)]
            count += 1
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                power[k] = 0.999 * power[k] + 0.001 * slope ** 2
                params[k] = params[k] - step * (mean[k] / (1 - 0.9 ** count)) / (
                    np.sqrt(power[k] / (1 - 0.999 ** count)) + 1e-8)
    hidden, out = tuple(params[:2]), tuple(params[2:])
    check = held if len(held) else train
    return QualityModel(vectors, centre, spread, hidden, out,
                        temperature(_logits(x[check], hidden, out), y[check]))


def score(docs: DataFrame, model: QualityModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``score``, the chance that the whole text is good.

    Null texts count as empty ones, which get a score like any other text.
    """
    def chances(texts: pa.Array) -> list:
        x = (_pooled(texts, model.vectors) - model.centre) / model.spread
        z = _logits(x, model.hidden, model.out) / model.temperature
        return [1 / (1 + np.exp(np.clip(z[:, 0] - z[:, 1], -50, 50)))]

    return with_scores(docs, columns, "score double", chances)
