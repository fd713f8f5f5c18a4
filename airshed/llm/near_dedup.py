"""Near-duplicate groups of documents from SetSketch registers.

A document is the set of its distinct word shingles. Its registers are
exponentially spaced, truncated minima: equal registers are likely for similar
sets, and registers of two parts merge by maximum. Bands of registers gather
documents that may be similar; a joint likelihood of both register rows drops
hopeless pairs; the full sets decide about the others.

Copies never meet as pairs. Equal sets form one class first, so a group of
copies costs one row however large it is. Classes that share a band form a
candidate group; within it only pairs that are not yet connected are compared,
in blocks of bounded size, and a block returns a spanning forest of its links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.words import NOT_BLANK, mix, text_blocks, word_hashes
from airshed.operators.graph import connected_components
from airshed.session import written

#: Bands and registers in each: at a similarity of 0.8 or more a link is missed
#: in fewer than one of 10,000 cases, at 0.85 in one of a million.
BANDS, ROWS = 24, 5
#: Base of the exponential spacing; near 1, equal registers mean equal minima.
SPACING = 1.0005
#: Shingles in a block of a large candidate group.
BLOCK_SHINGLES = 1_000_000
#: Shingles that are compared at once.
SLICE = 100_000

_SEEDS = np.random.default_rng(11).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(
    np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    A text with fewer than ``width`` words is one shingle; without words the
    set is empty.
    """
    for data, offsets in text_blocks(texts):
        words, at = word_hashes(data, offsets, NOT_BLANK)
        joined = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            joined = mix(joined * np.uint64(3) + words[k:k + len(joined)])
        for first, last in zip(at[:-1], at[1:]):
            if last - first >= width:
                yield np.unique(joined[first:last - width + 1])
            elif last > first:
                short = np.full(1, last - first, dtype=np.uint64)
                for word in words[first:last]:
                    short = mix(short * np.uint64(5) + word)
                yield short
            else:
                yield joined[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers (int32) of a non-empty set."""
    low = np.full(len(_SEEDS), 0xFFFFFFFF, dtype=np.uint32)
    points = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(points), 512):
        np.minimum(low, (_SEEDS[:, None] * points[None, k:k + 512]).min(axis=1), out=low)
    rate = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0 ** 32)
    return np.floor(1 - np.log(rate) / math.log(SPACING)).astype(np.int32)


def _may_reach(rows: np.ndarray, sizes: np.ndarray, one: np.ndarray, size: int,
               least: float) -> np.ndarray:
    """Whether the likeliest similarity of ``one`` to each row is ``least`` or more.

    With known set sizes the numbers of larger, smaller and equal registers
    have a likelihood that is concave in the similarity, so the sign of its
    slope at ``least`` tells on which side the maximum lies.
    """
    more = (rows > one).sum(axis=1)
    less = (rows < one).sum(axis=1)
    same = rows.shape[1] - more - less
    u = sizes / (sizes + size)
    v = 1 - u
    b, log_b = SPACING, math.log(SPACING)
    x, y = u - v * least, v - u * least
    with np.errstate(divide="ignore", invalid="ignore"):
        def p(z):
            return -np.log1p(-z * (b - 1) / b) / log_b

        def dp(z):
            return (b - 1) / b / (log_b * (1 - z * (b - 1) / b))
        rest = 1 - p(x) - p(y)
        slope = (same * (v * dp(x) + u * dp(y)) / rest
                 - more * v * dp(x) / p(x) - less * u * dp(y) / p(y))
    return (x > 0) & (y > 0) & ~(slope < 0)


def _common(mark: np.ndarray, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Marked shingles in each run (start, length) of ``flat``; few runs at a time, to bound memory."""
    ends = np.cumsum(lengths)
    cuts = np.unique(np.searchsorted(ends, np.arange(SLICE, ends[-1], SLICE)))
    found = []
    for first, n in zip(np.split(starts, cuts), np.split(lengths, cuts)):
        if len(n):
            at = np.cumsum(n) - n
            places = np.arange(n.sum()) + np.repeat(first - at, n)
            found.append(np.add.reduceat(mark[flat[places]], at, dtype=np.int64))
    return np.concatenate(found)


def _links(left: list, right: list | None, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the true links of a block, or between two blocks.

    Items are (id, sorted shingles). Only pairs not yet connected are checked.
    """
    items = left + (right or [])
    sizes = np.array([len(s) for _, s in items], dtype=np.float64)
    rows = np.stack([registers(s) for _, s in items])
    least = percent / 100
    least -= 5 * math.sqrt(least * (1 - least) / rows.shape[1])
    flat = np.concatenate([s for _, s in items])
    names, flat = np.unique(flat, return_inverse=True)
    mark, flat = np.zeros(len(names), dtype=bool), flat.astype(np.int32)
    del names
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    group = np.arange(len(items))
    found = []
    for k in range(len(left) if right else 1, len(items)):
        to = len(left) if right else k
        others = np.flatnonzero(group[:to] != group[k])
        others = others[_may_reach(rows[others], sizes[others], rows[k], int(sizes[k]), least)]
        if not len(others):
            continue
        mark[flat[bounds[k]:bounds[k + 1]]] = True
        lengths = bounds[others + 1] - bounds[others]
        common = _common(mark, flat, bounds[others], lengths)
        mark[flat[bounds[k]:bounds[k + 1]]] = False
        linked = others[100 * common >= percent * (lengths + int(sizes[k]) - common)]
        for other in linked:
            if group[other] != group[k]:
                found.append((items[k][0], items[other][0]))
                group[group == group[other]] = group[k]
    return found


def near_duplicates(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its shingle count and near-duplicate group.

    Two documents are linked if the common part of their shingle sets is at
    least ``percent`` % of the union; groups are everything that links chain
    together. Output: doc_id, n_shingles, component_id (smallest id of the
    group), kept (whether the row has that id). Repeated rows share one answer.
    Null texts, empty texts and texts of blanks alone have no shingles and are
    a group of their own each; a row with a null id has a null component
    unless another row of its group has an id, and is never kept. Extra columns are ignored.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, rows = [], [], []
            for s in shingle_sets(batch.column(1), width):
                counts.append(len(s))
                total = mix(s * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64)
                keys.append(int(s.sum(dtype=np.uint64)).to_bytes(8) + int(total).to_bytes(8)
                            + len(s).to_bytes(4))
                rows.append(registers(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(rows, pa.binary())], ["doc_id", "n_shingles", "key", "registers"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = written(source.mapInArrow(
        sketch, "doc_id long, n_shingles long, key binary, registers binary"), "near-sketches")
    # Equal sets are one class, named by its smallest document.
    classes = written(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("key")
                      .agg(F.min("doc_id").alias("class_id"), F.first("registers").alias("registers"),
                           F.first("n_shingles").alias("n_shingles")), "near-classes")
    groups = _candidate_groups(classes)
    links = _verified(source, groups, width, percent)
    merged = connected_components(links)
    named = (classes.select("key", "class_id")
             .join(merged.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select("key", F.coalesce("component", "class_id").alias("component_id")))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (sketches.select("doc_id", "n_shingles", "key").join(named, "key", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"),
                    F.coalesce(F.col("doc_id") == own, F.lit(False)).alias("kept")))


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """Classes that share a band with another one: class_id, n_shingles, group."""
    size = 4 * ROWS
    keys = F.array(*[F.xxhash64(F.lit(k), F.substring("registers", k * size + 1, size))
                     for k in range(BANDS)])
    banded = classes.select("class_id", F.explode(keys).alias("band"))
    pivots = (banded.groupBy("band").agg(F.min("class_id").alias("pivot"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1"))
    edges = banded.join(pivots, "band").select(F.col("class_id").alias("a"),
                                               F.col("pivot").alias("b"))
    found = connected_components(edges)
    every = found.unionByName(found.select(F.col("component").alias("node"), "component")
                              .distinct())
    return written(every.select(F.col("node").alias("class_id"), F.col("component").alias("group"))
                   .join(classes.groupBy("class_id").agg(F.max("n_shingles").alias("n_shingles")),
                         "class_id"), "near-groups")


def _verified(source: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between classes, confirmed on the full sets.

    Groups above the block size are split into parts, and each pair of parts
    is one block, so no task holds a whole large group.
    """
    parts = (groups.groupBy("group")
             .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts")))
    placed = (groups.join(parts, "group")
              .withColumn("part", F.pmod(F.xxhash64("class_id"), "parts").cast("int")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [s.tobytes() for s in shingle_sets(batch.column(4), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(rows, pa.binary())],
                                             ["class_id", "group", "part", "parts", "shingles"])

    # The list of candidates grows with the corpus, so it is never broadcast.
    texts = (source.join(placed.withColumnRenamed("class_id", "doc_id").hint("merge"), "doc_id")
             .select("doc_id", "group", "part", "parts", "text"))
    held = (texts.mapInArrow(sets, "class_id long, group long, part int, parts int, shingles binary")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("class_id", "group", "part", "shingles", F.least("part", "other").alias("i"),
                    F.greatest("part", "other").alias("j")))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key[1:])
        items = [(n, np.frombuffer(s, dtype=np.uint64), p)
                 for n, s, p in zip(*[rows[c].to_pylist() for c in ("class_id", "shingles", "part")]) if len(s)]
        left = [x[:2] for x in items if x[2] == i]
        right = [x[:2] for x in items if x[2] == j] if i != j else None
        pairs = _links(left, right, percent) if left and (right or i == j) else []
        return pa.table([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    return held.groupBy("group", "i", "j").applyInArrow(compare, "a long, b long")
