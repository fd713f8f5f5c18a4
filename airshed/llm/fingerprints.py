"""Document fingerprints by winnowing.

A rolling hash runs over every ``GRAM`` characters of a text. Of each ``WINDOW``
consecutive hashes the smallest one stays (the rightmost of equal ones), with
its place. So two texts that share ``GRAM + WINDOW - 1`` characters or more in a
row always share a mark at the same place of that passage, and passages shorter
than ``GRAM`` never make one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.llm.words import mix

#: Characters under one hash (a power of two), and hashes of which one stays.
GRAM, WINDOW = 16, 32
#: Characters of a text hashed at a time; slices overlap, so nothing is cut.
SLICE = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_MARKS = "array<struct<hash:bigint,place:int>>"


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``GRAM`` characters; a shorter text is one run."""
    hashes, size, base = codes.astype(np.uint64) + np.uint64(1), 1, _BASE
    if len(codes) < GRAM:
        total = 0
        for code in codes.tolist():
            total = (total * _BASE + code + 1) % (1 << 64)
        return mix(np.array([total] if len(codes) else [], np.uint64))
    while size < GRAM:  # the hash of a run is rolled from those of its halves
        hashes = hashes[:-size] * np.uint64(base) + hashes[size:]
        size, base = 2 * size, base * base % (1 << 64)
    return mix(hashes)


def smallest_places(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the smallest hash of every window, the rightmost of equal ones."""
    window = min(window, len(hashes))
    best, at, size = hashes, np.arange(len(hashes)), 1
    while size < window:
        step = min(size, window - size)
        right = best[step:] <= best[:-step]
        at = np.where(right, at[step:], at[:-step])
        best = np.where(right, best[step:], best[:-step])
        size += step
    return at[np.diff(at, prepend=-1) > 0]


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places (in characters) of the marks of one text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    hashes, places = [], []
    last = max(1, len(codes) - GRAM - WINDOW + 2)  # windows of a long text
    for low in range(0, last, SLICE):
        part = gram_hashes(codes[low:min(low + SLICE, last) + GRAM + WINDOW - 2])
        at = smallest_places(part)
        hashes.append(part[at])
        places.append(at + low)
    places = np.concatenate(places)
    new = np.diff(places, prepend=-1) > 0  # neighbouring slices may choose the same mark
    return np.concatenate(hashes)[new].astype(np.int64), places[new]


def fingerprints(docs: DataFrame, columns: list[str], texts: dict[str, str]) -> DataFrame:
    """``columns`` of ``docs`` and, for each pair (name, text column) of ``texts``, its marks.

    Marks are structs (hash, place) in the order of the text; places count
    characters from 0. The whole text is read, however long it is. Null and empty
    texts have no marks, other texts at least one. Equal texts have equal marks. Columns
    of ``docs`` named like a new one are replaced.
    """
    columns = [c for c in columns if c not in texts]
    new = StructType.fromDDL(", ".join(f"`{name}` {_MARKS}" for name in texts))
    schema = StructType([docs.schema[c] for c in columns] + new.fields)

    def marks(column: pa.Array) -> pa.Array:
        found = [winnow(text.as_py() or "") for text in column]
        ends = np.cumsum([0, *(len(places) for _, places in found)]).astype(np.int32)
        hashes, places = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found))
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
            [pa.array(hashes), pa.array(places.astype(np.int32))], ["hash", "place"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000).columns
                yield pa.RecordBatch.from_arrays(
                    [*part[:len(columns)], *map(marks, part[len(columns):])], schema.names)

    picked = [F.col(text).alias(f"_text{k}") for k, text in enumerate(texts.values())]
    return docs.select(*columns, *picked).mapInArrow(run, schema)


def likeness(one: str, other: str) -> Column:
    """The share of equal hashes among all hashes of two fingerprint columns.

    1 for equal texts, also for two without marks.
    """
    a, b = F.col(f"{one}.hash"), F.col(f"{other}.hash")
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def shared_places(one: str, other: str) -> Column:
    """Structs (place, other) of all marks that two fingerprint columns share."""
    return F.flatten(F.transform(one, lambda m: F.transform(
        F.filter(other, lambda o: o["hash"] == m["hash"]),
        lambda o: F.struct(m["place"].alias("place"), o["place"].alias("other")))))


def listed(marks: str) -> Column:
    """A fingerprint as text: hash@place, with the hash in hexadecimal digits."""
    return F.concat_ws(" ", F.transform(marks, lambda m: F.concat(F.hex(m["hash"]), F.lit("@"), m["place"])))
