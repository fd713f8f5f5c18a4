"""Language identification with averaged, hashed subword embeddings.

A text is the mean embedding of its three- and four-byte subwords, and a
linear softmax reads the language from that mean. Since both are linear, the
fitted model folds into one score per subword and language, and scoring is a
table look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.scoring import softmax, temperature, with_scores
from airshed.llm.words import ASCII_LOWER, byte_class, mix, row_sums, text_blocks

#: Subword buckets and embedding width.
BUCKETS, WIDTH = 8192, 16
#: Bytes of text scored at a time.
SLICE = 1 << 20
#: What the model answers where it can't or won't name a language.
UNKNOWN = "und"
_ASCII_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # subword bucket x language, and a last row of zeros
    temperature: float
    reject_below: float  # calibrated probability under which an answer is unsure


def _subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Buckets of the three- and four-byte subwords, and the row offsets between them.

    Each text has a zero byte at both ends, so the shortest one has a subword.
    Where the text ends before a subword does, its bucket is ``BUCKETS``. A long
    text comes in several slices.
    """
    data = np.insert(ASCII_LOWER[data], np.concatenate([offsets[:-1], offsets[1:]]), 0)
    offsets = offsets + 2 * np.arange(len(offsets))
    for low in range(0, len(data), SLICE):
        n = min(SLICE, len(data) - low)
        codes = np.zeros(n + 3, np.uint64)
        part = data[low:low + n + 3]
        codes[:len(part)] = part
        three = codes[:n] | codes[1:n + 1] << np.uint64(8) | codes[2:n + 2] << np.uint64(16)
        four = three | codes[3:] << np.uint64(24) | np.uint64(1 << 40)
        edges = np.clip(offsets, low, low + n) - low
        left = np.repeat(offsets[1:] - low, np.diff(edges)) - np.arange(n)
        yield edges, *(np.where(left >= size, (mix(x) % np.uint64(BUCKETS)).astype(np.int64), BUCKETS)
                       for size, x in ((3, three), (4, four)))


def fit(sample: pa.Table, *, epochs: int = 12, step: float = 20.0,
        precision: float = 0.98, seed: int = 3) -> LanguageModel:
    """Train on a sample (text, label) by stochastic gradient descent.

    A fifth of the sample calibrates the temperature and finds the probability
    from which on answers reach ``precision``. An empty sample gives a model
    without languages, which answers ``und``.
    """
    labels = np.array(sample["label"].to_pylist(), dtype=object)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0)), 1.0, 1.0)
    y = np.searchsorted(languages, labels)
    x = np.zeros((len(y), BUCKETS), dtype=np.float32)
    row = 0
    for data, offsets in text_blocks(sample["text"]):
        for edges, *found in _subwords(data, offsets):
            for k in np.flatnonzero(np.diff(edges)):
                for buckets in found:
                    x[row + k] += np.bincount(buckets[edges[k]:edges[k + 1]], minlength=BUCKETS + 1)[:BUCKETS]
        row += len(offsets) - 1
    x /= np.maximum(1, x.sum(axis=1, keepdims=True))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, train = order[:len(y) // 5], order[len(y) // 5:]
    embed = rng.normal(0, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    out = np.zeros((WIDTH, len(languages)), dtype=np.float32)
    for epoch in range(epochs):
        rate = step * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            mean = x[part] @ embed
            error = softmax(mean @ out)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            back = error @ out.T
            out -= rate * mean.T @ error
            embed -= rate * x[part].T @ back
    table = embed.astype(np.float64) @ out
    check = held if len(held) else train
    logits = x[check] @ table
    t = temperature(logits, y[check])
    best = softmax(logits / t)
    right = best.argmax(axis=1) == y[check]
    order = np.argsort(-best.max(axis=1))
    exact = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(exact >= precision)
    floor = float(best.max(axis=1)[order[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, np.vstack([table, np.zeros(len(languages))]), t, floor)


def identify(docs: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with lang_pred, score and rejected.

    The whole ``text`` is read, a slice at a time if it is long. Null texts and
    texts without any letter give ``und`` with score 0. ``rejected`` marks answers
    whose calibrated probability is under the model's bound; a caller that wants
    only sure answers takes them as ``und``.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def score(texts: pa.Array) -> list:
        picked, sure = [], []
        row = 0
        for data, offsets in text_blocks(texts):
            n = len(offsets) - 1
            best, p = np.full(n, len(names) - 1), np.zeros(n)
            if len(names) > 1:
                size = np.diff(offsets)
                count = size + np.maximum(size - 1, 0)
                logits = sum(row_sums(model.table[three] + model.table[four], edges)
                             for edges, three, four in _subwords(data, offsets))
                logits /= np.maximum(1, count)[:, None]
                chances = softmax(logits / model.temperature)
                best = np.where(count > 0, chances.argmax(axis=1), len(names) - 1)
                p = np.where(count > 0, chances.max(axis=1), 0.0)
            letters = row_sums(_ASCII_LETTER[data], offsets) > 0
            for k in np.flatnonzero(~letters):
                text = texts[row + int(k)].as_py()
                if not text or not any(c.isalpha() for c in text):
                    best[k], p[k] = len(names) - 1, 0.0
            row += n
            picked.append(names[best])
            sure.append(p)
        sure = np.concatenate(sure) if sure else np.zeros(0)
        picked = np.concatenate(picked) if picked else np.zeros(0, dtype=object)
        return [pa.array(picked, pa.string()), sure, sure < model.reject_below]

    return with_scores(docs, columns, "lang_pred string, score double, rejected boolean", score)
