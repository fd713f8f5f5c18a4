"""Toxicity scores from weak supervision.

Many weak voters look at a text: each fires if some word equals a lexicon
entry or begins with a mined pattern. A generative label model estimates how
often each voter fires on toxic and on clean texts and how voters depend on
each other, and turns the votes into posterior labels. A linear classifier
trained on those posteriors scores every text.

All labelled texts take part. Spark tasks read them and add up what a step of
the training needs, so only sums over voters reach the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.scoring import with_scores
from airshed.llm.words import ASCII_LOWER, WORD, byte_runs, run_hashes, text_blocks
from airshed.session import written

#: Common English insults, as starting voters.
LEXICON = ("clown", "disgusting", "dumb", "idiot", "imbecile", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "vermin", "worthless")
#: Lengths in bytes of the word beginnings that may become voters.
PREFIXES = (4, 5, 6)
#: A voter's weight before training, in log-odds, and how strongly training is drawn to it.
START, PULL = 3.0, 3e-3


@dataclass(frozen=True)
class ToxicityModel:
    voters: np.ndarray  # sorted hashes of words and word beginnings
    weights: np.ndarray
    bias: float


def _marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and its beginnings, one row a word, and word offsets."""
    data = ASCII_LOWER[data]
    starts, ends = byte_runs(data, offsets, WORD)
    cuts = [ends] + [np.minimum(starts + k, ends) for k in PREFIXES]
    marks = np.stack([run_hashes(data, starts, cut) for cut in cuts], axis=1)
    # A beginning and a whole word are different marks, unless the word is that short.
    marks[:, 1:] ^= np.arange(1, len(cuts), dtype=np.uint64)
    return marks, np.searchsorted(starts, offsets)


def _lexicon_marks() -> np.ndarray:
    words = pa.array(LEXICON)
    return np.concatenate([_marks(*block)[0][:, 0] for block in text_blocks(words)])


def _mark_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, np.ndarray]]:
    """Label and distinct marks of each (text, label)."""
    for batch in batches:
        labels = iter(batch.column(1).to_pylist())
        for data, offsets in text_blocks(batch.column(0)):
            marks, at = _marks(data, offsets)
            for low, high in zip(at[:-1], at[1:]):
                yield next(labels) > 0, np.unique(marks[low:high])


def _telling_marks(sample: DataFrame, support: int, precision: float) -> np.ndarray:
    """Marks of at least ``support`` toxic texts, ``precision`` of whose texts are toxic; the commonest first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                found = list(_mark_sets([batch.slice(low, 500)]))
                marks, at = np.unique(np.concatenate([s for _, s in found]), return_inverse=True)
                toxic = np.repeat([label for label, _ in found], [len(s) for _, s in found])
                hits = np.bincount(at[toxic], minlength=len(marks))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks.view(np.int64)), pa.array(hits), pa.array(np.bincount(at) - hits)],
                    ["mark", "hits", "misses"])
    telling = (sample.mapInArrow(count, "mark long, hits long, misses long").groupBy("mark")
               .agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
               .where((F.col("hits") >= support) & (F.col("hits") >= precision * (F.col("hits") + F.col("misses")))))
    rows = telling.select("mark", "hits").toArrow().sort_by([("hits", "descending"), ("mark", "ascending")])
    return rows["mark"].to_numpy().view(np.uint64)


def _mine(sample: DataFrame, telling: np.ndarray, support: int, cover: int) -> np.ndarray:
    """The ``telling`` marks that become voters.

    Each toxic text names the ``cover`` commonest ones that it holds, and those that
    ``support`` texts name are taken. So of the many words that merely repeat in
    copies of one toxic text only a few get in.
    """
    order = np.argsort(telling)
    ranked = telling[order]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.sort(order[np.isin(ranked, marks, assume_unique=True)])[:cover]
                      for toxic, marks in _mark_sets([batch]) if toxic]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([order[:0], *places]), pa.int64())], ["place"])
    named = sample.mapInArrow(name, "place long").groupBy("place").count().where(F.col("count") >= support)
    return telling[named.select("place").toArrow()["place"].to_numpy()]


def _vote_patterns(sample: DataFrame, voters: np.ndarray) -> DataFrame:
    """How many texts (n) of each label have the same votes, one bit for each voter."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(toxic, np.packbits(np.isin(voters, marks, assume_unique=True)).tobytes())
                    for toxic, marks in _mark_sets([batch])]
            yield pa.RecordBatch.from_arrays([pa.array([toxic for toxic, _ in rows], pa.bool_()),
                                              pa.array([votes for _, votes in rows], pa.binary())], ["toxic", "votes"])
    return (sample.mapInArrow(vote, "toxic boolean, votes binary").groupBy("toxic", "votes")
            .agg(F.count(F.lit(1)).alias("n")))


#: Sums over texts, from their votes (n x voters), their labels and how often each occurs.
Part = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _summed(patterns: DataFrame, voters: int, part: Part) -> np.ndarray:
    """The sum of ``part`` over blocks of all patterns."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                toxic, votes, n = (c.to_pylist() for c in batch.slice(low, 1000).columns)
                bits = np.frombuffer(b"".join(votes), np.uint8).reshape(len(votes), -1)
                total = total + part(np.unpackbits(bits, axis=1, count=voters).astype(np.float64),
                                     np.array(toxic), np.array(n, dtype=np.float64))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])
    rows = patterns.select("toxic", "votes", "n").mapInArrow(add, "sums binary").collect()
    return sum(np.frombuffer(row.sums) for row in rows)


def _known(toxic: np.ndarray) -> np.ndarray:
    return np.where(toxic, 0.95, 0.05)


def _label_model(patterns: DataFrame, voters: int, together: np.ndarray,
                 rounds: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The generative label model: from votes and known labels to the chance of being toxic.

    Expectation maximisation over the rates at which voters fire on toxic and
    clean texts; it starts from the known labels, which keep half the say. A
    voter's evidence is divided by its summed correlation with the others
    among texts of one class, so near-copies of a voter don't count twice.
    ``together`` counts the texts on which two voters fire.
    """
    def start(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        return _known(toxic)

    def from_evidence(base: float, evidence: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        def chance(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
            return (_known(toxic) + 1 / (1 + np.exp(-np.clip(base + votes @ evidence, -30, 30)))) / 2
        return chance

    chance, fired, before = start, np.diag(together), None
    for _ in range(rounds):
        def sums(votes: np.ndarray, toxic: np.ndarray, n: np.ndarray, chance=chance) -> np.ndarray:
            c = chance(votes, toxic)
            return np.concatenate([[n.sum(), n @ c, n @ c ** 2], (n * c) @ votes])
        (total, mass, square), hits = np.split(_summed(patterns, voters, sums), [3])
        prior = np.clip(mass / total, 1e-3, 1 - 1e-3)
        on, off = (hits + 0.1) / (mass + 1), (fired - hits + 0.1) / (total - mass + 10)
        # What the classes leave unexplained, votes - off - chance * (on - off), multiplied out.
        more = on - off
        cross = np.outer(fired - total * off / 2 - mass * more, off) + np.outer(hits, more)
        left = together - cross - cross.T + square * np.outer(more, more)
        scale = np.sqrt(np.maximum(np.diag(left), 0) / total) + 1e-9
        say = 1 / np.maximum(1, np.clip(left / total / np.outer(scale, scale), 0, 1).sum(axis=1))
        fire, hold = say * np.log(on / off), say * np.log((1 - on) / (1 - off))
        chance = from_evidence(np.log(prior / (1 - prior)) + hold.sum(), fire - hold)
        now = np.concatenate([on, off])
        if before is not None and np.abs(now - before).max() < 1e-5:
            break
        before = now
    return chance


def _train(patterns: DataFrame, voters: int, target: Callable[[np.ndarray, np.ndarray], np.ndarray],
           rounds: int) -> np.ndarray:
    """Weights of the voters and the bias that fit ``target`` best, by Newton's method.

    Weights are drawn to the one that voters start with, so voters that were never heard keep it.
    """
    first = np.append(np.full(voters, START), -START)
    pull = np.append(np.full(voters, PULL), 1e-9)
    size = voters + 1

    def sums_at(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(votes: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> np.ndarray:
            x = np.column_stack([votes, np.ones(len(votes))])
            z, y = x @ at, target(votes, toxic)
            p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
            return np.concatenate([[n.sum(), n @ (np.logaddexp(0, z) - y * z)], (n * (p - y)) @ x,
                                   ((x.T * (n * p * (1 - p))) @ x).ravel()])
        (total, loss), slope, bend = np.split(_summed(patterns, voters, sums), [2, 2 + size])
        away = at - first
        return (loss / total + pull @ away ** 2 / 2, slope / total + pull * away,
                bend.reshape(size, size) / total + np.diag(pull))

    best, step = first, np.zeros(size)
    loss, slope, bend = sums_at(best)
    for _ in range(rounds):
        step = np.linalg.solve(bend, slope) if not step.any() else step
        tried = sums_at(best - step)
        if tried[0] > loss + 1e-12:
            step = step / 4
            continue
        best, done = best - step, np.abs(step).max() < 1e-3
        (loss, slope, bend), step = tried, np.zeros(size)
        if done:
            break
    return best


def fit(sample: DataFrame, *, support: int = 3, share: float = 0.003, precision: float = 0.9, cover: int = 8,
        rounds: int = 20) -> ToxicityModel:
    """Mine voters, estimate the label model and train the linear classifier.

    ``sample`` has text and label (1: toxic), without nulls; it may be as large as
    the corpus. A voter needs ``support`` toxic texts and a ``share`` of them all,
    which bounds the number of voters. Without rows only the lexicon votes.
    """
    sample = written(sample, "toxicity-sample")
    known = sample.agg(F.count(F.lit(1)).alias("texts"), F.count_if(F.col("label") > 0).alias("toxic")).first()
    support = max(support, int(np.ceil(share * known["toxic"])))
    telling = _telling_marks(sample, support, precision) if known["toxic"] else np.zeros(0, np.uint64)
    mined = _mine(sample, telling, support, cover) if len(telling) else telling
    voters = np.union1d(_lexicon_marks(), mined)
    if known["toxic"] in (0, known["texts"]):
        return ToxicityModel(voters, np.full(len(voters), START), -START)
    patterns = written(_vote_patterns(sample, voters), "toxicity-votes")
    together = _summed(patterns, len(voters), lambda votes, toxic, n: ((votes.T * n) @ votes).ravel())
    chance = _label_model(patterns, len(voters), together.reshape(len(voters), -1), rounds)
    # Rounded, as sums differ in their last digits with the order of the rows.
    found = np.round(_train(patterns, len(voters), chance, rounds), 6)
    return ToxicityModel(voters, found[:-1], float(found[-1]))


def score(docs: DataFrame, model: ToxicityModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``score``, the chance that the whole text is toxic.

    Null and empty texts get the score of a text on which no voter fires.
    """
    # Most words share their low 16 bits with no voter, which one look-up shows.
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[(model.voters & np.uint64(0xFFFF)).astype(np.int64)] = True

    def chances(texts: pa.Array) -> list:
        out = []
        for data, offsets in text_blocks(texts):
            marks, at = _marks(data, offsets)
            word, kind = np.nonzero(maybe[(marks & np.uint64(0xFFFF)).astype(np.int64)])
            found = marks[word, kind]
            voter = np.minimum(np.searchsorted(model.voters, found), len(model.voters) - 1)
            real = model.voters[voter] == found
            row = np.searchsorted(at, word[real], "right") - 1
            pairs = np.unique(row * len(model.voters) + voter[real])
            odds = model.bias + np.bincount(pairs // len(model.voters),
                                            model.weights[pairs % len(model.voters)],
                                            minlength=len(offsets) - 1)
            out.append(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
        return [np.concatenate(out) if out else np.zeros(0)]

    return with_scores(docs, columns, "score double", chances)
