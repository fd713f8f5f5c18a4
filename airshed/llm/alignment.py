"""Alignment of two tokenizers over a corpus, with external spill counting.

A token of one tokenizer is linked to every token of the other whose bytes it
shares. How many documents hold a pair of ids linked is counted across the
corpus in three steps, none of which gathers a frequent token in one task:

1. Each chunk of documents is aligned once. Its pairs, with the number of its
   documents that hold them, are split by the first id (radix partitions) and
   leave as sorted, zstd-compressed runs; which document holds which pair stays
   with the chunk.
2. Runs of one partition are merged through a heap, a bounded number at a time,
   until one is left. As pairs are sorted by their first id, its highest count
   is known as soon as the merge passes it.
3. The counts stream back to the chunks that hold the pairs, where they are
   added up for each document.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.session import written

#: Partitions of the first tokenizer's ids. The pairs of one, without documents, fit a task.
RADIX = 32
#: Characters of text in a chunk; a longer text is a chunk of its own.
CHUNK_CHARS = 4_000_000
#: Runs that one task merges.
FAN_IN = 256
#: Distinct pieces of text whose alignment a worker remembers.
REMEMBERED = 200_000

_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups string"
# A space after a visible character starts a new token in both tokenizers. A last
# single space stays with its word: alone it would be an empty text after one space.
_UNIT = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?: \Z)?|\s+")
_WHOLE = re.compile(r"(?s).+")


@dataclass(frozen=True)
class Alignment:
    """``documents``: what each text's tokens share; ``pairs``: a, b, documents, best."""

    documents: DataFrame
    pairs: DataFrame


class _Units:
    """Aligned pieces of text; ``groups`` is None where a tokenizer lost bytes."""

    def __init__(self) -> None:
        self.place: dict[str, int] = {}
        self.sizes: list[tuple[int, int, int, int]] = []  # tokens of a and of b, groups, links
        self.groups: list[str | None] = []
        self.links: list[np.ndarray] = []


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class PairedTokenizers:
    """Aligns texts under a byte-level BPE tokenizer (a) and a sentencepiece model (b)."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(byte_level)
        self.a.no_padding()
        self.a.no_truncation()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for name, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters.get(c, 63) for c in name)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i)
                        else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        split = json.loads(byte_level).get("pre_tokenizer") or {}
        apart = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not any(re.search(r"\S ", n.replace("▁", " ")) for n in names))
        self.unit = _UNIT if apart else _WHOLE
        self.lengths = [np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes)]
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.written = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], dtype=object)
        self.units = _Units()

    def _add(self, new: list[str]) -> None:
        """Encode and align pieces of text, which all begin with the space that both add."""
        a = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)]
        b = self.b.encode([u[1:] for u in new], num_threads=1)
        whole = [b"".join(map(self.a_bytes.__getitem__, x)) == u.encode() == b"".join(map(self.b_bytes.__getitem__, y))
                 for u, x, y in zip(new, a, b)]
        a, b = ([row if good else [] for row, good in zip(rows, whole)] for rows in (a, b))
        ids = [np.fromiter(chain.from_iterable(rows), np.int64) for rows in (a, b)]
        counts = [np.fromiter(map(len, rows), np.int64, len(rows)) for rows in (a, b)]
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids)]
        # Between two neighbouring token ends lie the bytes that one token of each side shares.
        cuts = np.union1d(*ends)
        links = [i[np.searchsorted(end, cuts)].astype(np.uint64) for i, end in zip(ids, ends)]
        links = links[0] << np.uint64(32) | links[1]
        common = np.intersect1d(*ends, assume_unique=True)
        last = np.concatenate([[0], ends[0]])[np.cumsum(counts[0])]
        n_links, n_groups = (np.diff(np.searchsorted(x, last, "right"), prepend=0) for x in (cuts, common))
        # All tokens as text: those of a group together, first a, then b.
        key = np.concatenate([2 * np.searchsorted(common, end) + side for side, end in enumerate(ends)])
        order = np.argsort(key, kind="stable")
        key = key[order]
        mark = np.where(np.diff(key, append=-1) == 0, 0, key % 2 + 1)
        texts = self.written[mark, np.concatenate(ids)[order]].tolist()
        tokens, links_to = np.cumsum(counts[0] + counts[1]).tolist(), np.cumsum(n_links).tolist()
        units = self.units
        units.place.update(zip(new, range(len(units.sizes), len(units.sizes) + len(new))))
        units.sizes += zip(*(n.tolist() for n in (*counts, n_groups, n_links)))
        units.groups += ["".join(texts[low:high]) if good else None
                         for low, high, good in zip([0, *tokens], tokens, whole)]
        units.links += [links[low:high] for low, high in zip([0, *links_to], links_to)]

    def align(self, texts: list[str | None]) -> list[np.ndarray]:
        """The aligned unit of each piece of each text, as places in ``units``."""
        if len(self.units.sizes) > REMEMBERED:
            self.units = _Units()
        cut = [self.unit.findall(" " + text) if text else [] for text in texts]
        place = self.units.place
        new = list(dict.fromkeys(u for row in cut for u in row if u not in place))
        if new:
            self._add(new)
        return [np.fromiter(map(place.__getitem__, row), np.int64, len(row)) for row in cut]


_paired: dict[int, PairedTokenizers] = {}


def _tokenizers(byte_level: str, pieces: bytes) -> PairedTokenizers:
    """One pair for each Python worker, which later tasks use again."""
    key = hash((byte_level, pieces))
    if key not in _paired:
        _paired.clear()
        _paired[key] = PairedTokenizers(byte_level, pieces)
    return _paired[key]


def pack_run(codes: np.ndarray, *values: np.ndarray) -> bytes:
    """A compressed run: ascending pair codes, as steps, and values beside them."""
    steps = np.diff(codes, prepend=np.uint64(0))
    return zstandard.compress(np.stack([steps, *values]).astype("<u8").tobytes(), 3)


def unpack_run(run: bytes, columns: int = 2) -> np.ndarray:
    rows = np.frombuffer(zstandard.decompress(run), "<u8").reshape(columns, -1).copy()
    np.cumsum(rows[0], out=rows[0])
    return rows


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """Each pair of the sorted runs once, in order, with its summed count."""
    rows = [zip(*unpack_run(run).tolist()) for run in runs]
    for code, same in groupby(heapq.merge(*rows), key=itemgetter(0)):
        yield code, sum(n for _, n in same)


def _merged(table: pa.Table) -> bytes:
    rows = np.array(list(merge_runs(table["run"].to_pylist())), np.uint64).reshape(-1, 2)
    return pack_run(rows[:, 0], rows[:, 1])


def _merged_with_best(table: pa.Table) -> bytes:
    """The last merge: each pair's count and the highest one of its first id."""
    codes, counts, best = [], [], []
    for _, pairs in groupby(merge_runs(table["run"].to_pylist()), key=lambda pair: pair[0] >> 32):
        pairs = list(pairs)  # at most one for each id of the second tokenizer
        codes += [code for code, _ in pairs]
        counts += [n for _, n in pairs]
        best += [max(n for _, n in pairs)] * len(pairs)
    return pack_run(*(np.array(column, np.uint64) for column in (codes, counts, best)))


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Row ranges of bounded text."""
    low, held = 0, 0
    for row, text in enumerate(texts):
        size = len(text or "")
        if held and held + size > CHUNK_CHARS:
            yield low, row
            low, held = row, 0
        held += size
    yield low, len(texts)


def _aligned_chunk(paired: PairedTokenizers, texts: list[str | None],
                   groups: Callable[[bytes], str]) -> tuple[list, bytes, list[bytes]]:
    """Columns of the documents, the pairs that each holds, and runs of all pairs."""
    rows = paired.align(texts)
    lost = np.array([g is None for g in paired.units.groups], bool)
    rows = [row[:0] if lost[row].any() else row for row in rows]
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    used, which = np.unique(np.concatenate([np.zeros(0, np.int64), *rows]), return_inverse=True)
    used = used.tolist()
    numbers = np.array([paired.units.sizes[u] for u in used], np.int64).reshape(-1, 4)
    ends = np.cumsum(sizes)
    columns = [np.concatenate([[0], np.cumsum(numbers[which, k])]) for k in range(4)]
    columns = [c[ends] - c[ends - sizes] for c in columns]
    names = [paired.units.groups[u] for u in used]
    columns.append([groups("".join(map(names.__getitem__, which[end - n:end].tolist()))[:-1].encode()) if n else ""
                    for end, n in zip(ends, sizes)])
    # Units of each document once, with how often they stand in it.
    unit_count = max(1, len(used))
    met, times = np.unique(np.repeat(np.arange(len(rows)), sizes) * unit_count + which, return_counts=True)
    doc, unit = met // unit_count, met % unit_count
    # Pairs in the order of the radix partitions, and by code within each.
    codes = np.concatenate([np.zeros(0, np.uint64), *(paired.units.links[u] for u in used)])
    names, code = np.unique(codes, return_inverse=True)
    part = (names >> np.uint64(32)) % np.uint64(RADIX)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    lengths = numbers[:, 3]
    starts = np.cumsum(lengths) - lengths
    long = lengths[unit]
    spread = np.arange(long.sum()) + np.repeat(starts[unit] - (np.cumsum(long) - long), long)
    pair_count = max(1, len(names))
    held, where = np.unique(np.repeat(doc, long) * pair_count + place[code[spread]], return_inverse=True)
    weight = np.bincount(where, np.repeat(times, long), len(held))
    documents = np.bincount(held % pair_count, minlength=len(names))
    bounds = np.searchsorted(part[order], np.arange(RADIX + 1))
    runs = [pack_run(names[order[a:b]], documents[a:b]) if a < b else None
            for a, b in zip(bounds[:-1], bounds[1:])]
    return columns, pack_run(held.astype(np.uint64), weight), runs


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, columns: list[str], *,
                 groups: Callable[[bytes], str] = bytes.decode) -> Alignment:
    """Align the tokens of every whole ``text`` under two tokenizers.

    ``byte_level`` is the path of a byte-level BPE file (a), ``pieces`` that of a
    sentencepiece model (b); the calling process reads them, and they travel with
    the tasks. Both see the text after one space and take special tokens in it as
    plain text. ``documents`` has ``columns`` of ``docs`` and

    - n_a, n_b: tokens; n_groups: parts between places where tokens of both end;
      n_links: pairs of overlapping tokens
    - groups: the ids of each part as ``a1,a2|b1;a3|b2,b3``, passed through the
      function ``groups`` as bytes
    - count_sum: the number of documents that hold a link's ids linked, summed over
      links; n_best: links for which no other partner of their first id has more

    ``pairs`` lists all linked ids with that number (documents) and whether it is
    their first id's highest (best). Null and empty texts, and texts that a
    tokenizer does not give back byte for byte, have no tokens: zeros and an empty
    ``groups``. Repeated rows count as documents of their own. Columns of ``docs``
    named like a new one are replaced.
    """
    definition, model = _read(byte_level).decode(), _read(pieces)
    new = StructType.fromDDL(f"{_COUNTS}, n_best long, count_sum long")
    columns = [c for c in columns if c not in new.names]
    kept = [docs.schema[c] for c in columns]
    counted = StructType(kept + new.fields[:5])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paired = _tokenizers(definition, model)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(len(columns)).to_pylist()
            for low, high in _chunks(texts) if texts else ():
                found, held, runs = _aligned_chunk(paired, texts[low:high], groups)
                rows = pa.StructArray.from_arrays(
                    [*(c.slice(low, high - low) for c in batch.columns[:len(columns)]),
                     *map(pa.array, found)], counted.names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.ListArray.from_arrays([0, high - low], rows),
                     pa.array([held], pa.binary()), pa.array([runs], pa.list_(pa.binary()))],
                    ["chunk", "rows", "held", "runs"])
                chunk += 1

    shape = f"chunk long, rows array<{counted.simpleString()}>, held binary, runs array<binary>"
    chunks = written(docs.select(*columns, F.col("text").alias("_text")).mapInArrow(align, shape),
                     "aligned-chunks")
    runs = (chunks.select("chunk", F.posexplode("runs").alias("radix", "run"))
            .where(F.col("run").isNotNull()))
    parts = -(-chunks.count() // FAN_IN) or 1
    totals = _totals(runs, parts)
    return Alignment(_counted(chunks, _returned(runs, totals, parts), columns, StructType(kept + new.fields)),
                     _pairs(totals))


def _totals(runs: DataFrame, parts: int) -> DataFrame:
    """One run for each radix partition: pair, documents, highest number of its first id."""
    def merge(how: Callable[[pa.Table], bytes]):
        def run(table: pa.Table) -> pa.Table:
            return pa.table({"radix": table["radix"][:1], "chunk": table["chunk"][:1],
                             "run": pa.array([how(table)], pa.binary())})
        return run

    shape = "radix int, chunk long, run binary"
    while parts > 1:
        runs = written(runs.groupBy("radix", F.pmod(F.xxhash64("chunk"), F.lit(parts)).alias("part"))
                       .applyInArrow(merge(_merged), shape), "merged-runs")
        parts = -(-parts // FAN_IN)
    return written(runs.groupBy("radix").applyInArrow(merge(_merged_with_best), shape)
                   .select("radix", F.col("run").alias("total")), "pair-totals")


def _returned(runs: DataFrame, totals: DataFrame, parts: int) -> DataFrame:
    """For each chunk, the counts of its pairs: one part for each radix partition."""
    def answer(runs: pa.Table, totals: pa.Table) -> pa.Table:
        if not runs.num_rows:
            return pa.table({"chunk": pa.array([], pa.int64()), "radix": pa.array([], pa.int32()),
                             "counts": pa.array([], pa.binary())})
        codes, counts, best = unpack_run(totals["total"][0].as_py(), 3)
        answers = []
        for run in runs["run"]:
            at = np.searchsorted(codes, unpack_run(run.as_py())[0])
            answers.append(zstandard.compress(np.stack([counts[at], best[at] == counts[at]])
                                              .astype("<u8").tobytes(), 3))
        return pa.table({"chunk": runs["chunk"], "radix": runs["radix"],
                         "counts": pa.array(answers, pa.binary())})

    asked = runs.withColumn("part", F.pmod(F.xxhash64("chunk"), F.lit(parts)).cast("int"))
    spread = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return (asked.groupBy("radix", "part").cogroup(spread.groupBy("radix", "part"))
            .applyInArrow(answer, "chunk long, radix int, counts binary")
            .groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("radix", "counts"))).alias("counts")))


def _counted(chunks: DataFrame, counts: DataFrame, columns: list[str], schema: StructType) -> DataFrame:
    """Documents with the returned counts added up over the pairs that each holds."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs = batch.column(0)[row].values
                known = [np.frombuffer(zstandard.decompress(part["counts"]), "<u8").reshape(2, -1)
                         for part in batch.column(2)[row].as_py() or []]
                known = np.concatenate([np.zeros((2, 0), np.uint64), *known], axis=1)
                held, weight = unpack_run(batch.column(1)[row].as_py()).astype(np.int64)
                pairs = max(1, known.shape[1])
                edges = np.searchsorted(held, np.arange(len(docs) + 1) * pairs)
                sums = []
                for value in (known[1], known[0]):
                    total = np.concatenate([[0], np.cumsum(weight * value.astype(np.int64)[held % pairs])])
                    sums.append(pa.array(total[edges[1:]] - total[edges[:-1]]))
                yield pa.RecordBatch.from_arrays([*docs.flatten(), *sums], schema.names)

    # Chunks and their counts grow with the corpus, so neither is broadcast.
    return (chunks.select("chunk", "rows", "held").join(counts.hint("merge"), "chunk", "left")
            .select("rows", "held", "counts").mapInArrow(add, schema))


def _pairs(totals: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column(0):
                codes, counts, best = unpack_run(run.as_py(), 3)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((codes >> np.uint64(32)).astype(np.int32)),
                     pa.array((codes & np.uint64(0xFFFFFFFF)).astype(np.int32)),
                     pa.array(counts.astype(np.int64)), pa.array(counts == best)],
                    ["a", "b", "documents", "best"])
    return totals.select("total").mapInArrow(rows, "a int, b int, documents long, best boolean")
