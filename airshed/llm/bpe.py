"""BPE encoding and decoding with content-defined chunk reuse.

Texts are cut into small chunks where a rolling window of two bytes says so,
so equal passages give equal chunks wherever they stand. A chunk is known by
its rolling hash and encoded once by each worker; a text's tokens are the
tokens of its chunks. That holds only if chunks encode alone as they do
together, so the tokenizer's definition decides which joins are open: those at
which it always ends a word, and none that can stand inside an added token.
With a definition that gives no such promise every text is one chunk.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.llm.words import byte_class, run_hashes, text_blocks

#: Chunks that a worker remembers; then it starts afresh, which costs time only.
REMEMBERED = 2_000_000
#: A pre-tokenizer that keeps runs of letters, single digits and runs of signs apart.
WORDS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Normalizers that change no character because of the ones before or after a join.
_LOCAL = ({"type": "NFC"}, {"type": "Lowercase"},
          {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "})

_BLANK = byte_class((0x20, 0x20), (0x09, 0x0D))
_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
_DIGIT = byte_class((0x30, 0x39))
# Apostrophes bind contractions; the other three stand in special tokens.
_SIGN = byte_class((0x21, 0x7E)) & ~_LETTER & ~_DIGIT
_SIGN[[ord(c) for c in "'|<>"]] = False


def _open_joins(definition: dict) -> np.ndarray:
    """Byte pairs between which any text may be cut and keep its tokens: before
    blanks, and where letters, digits and signs meet."""
    def steps(part: str, several: str) -> list[dict]:
        found = definition.get(part) or {}
        return found.get(several, [found] if found else [])

    split, *rest = steps("pre_tokenizer", "pretokenizers") or [{}]
    added = definition.get("added_tokens") or []
    if not (split.get("type") == "Split" and split["pattern"] == {"Regex": WORDS_APART}
            and split["behavior"] == "Removed" and split["invert"]
            and all(s["type"] == "ByteLevel" and not s["use_regex"] and not s["add_prefix_space"] for s in rest)
            and all(s in _LOCAL for s in steps("normalizer", "normalizers"))
            and not any(t["single_word"] or t["normalized"] for t in added)):
        return np.zeros(1 << 16, dtype=bool)
    kind = _LETTER * 1 + _DIGIT * 2 + _SIGN * 3
    meet = (kind[:, None] != kind[None, :]) & (kind[:, None] > 0) & (kind[None, :] > 0)
    joins = meet | (~_BLANK[:, None] & _BLANK[None, :])
    for token in added:
        inside = np.frombuffer(token["content"].encode(), np.uint8)
        joins[inside[:-1], inside[1:]] = False
    return joins.ravel()


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all items of the runs (start, length), run after run."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class ChunkEncoder:
    """Encodes and decodes blocks of texts with one tokenizer."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        parsed = json.loads(definition)
        self.joined_by_blanks = parsed.get("decoder") is None
        self.cuts = _open_joins(parsed)
        self._forget()
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        texts = [b" "] * (max(names.values(), default=-1) + 1)
        for name, token in names.items():
            texts[token] = name.encode() + b" "
        self.name_bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.name_sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.name_starts = np.cumsum(self.name_sizes) - self.name_sizes

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.places = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids, self.used = np.zeros(1 << 16, dtype=np.uint32), 0

    def _tokens(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the chunks of all texts."""
        window = np.zeros(len(data), dtype=np.uint16)
        window[1:] = data[:-1].astype(np.uint16) << 8 | data[1:]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        bounds = np.flatnonzero(np.append(self.cuts[window] & ~edge[:-1], False) | edge)
        return bounds[:-1], bounds[1:]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a block, and the n + 1 offsets of the texts."""
        starts, ends = self._chunks(data, offsets)
        full = starts < ends
        starts, ends = starts[full], ends[full]
        names, first, which = np.unique(run_hashes(data, starts, ends), return_index=True,
                                        return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        new = ~np.isin(names, self.hashes, assume_unique=True)
        if new.any():
            texts = [data[a:b].tobytes().decode() for a, b in zip(starts[first[new]], ends[first[new]])]
            self._remember(names[new], self._tokens(texts))
        slot = np.searchsorted(self.hashes, names)[which]
        sizes = self.sizes[slot]
        ids = self.ids[_spread(self.places[slot], sizes)]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids, total[np.searchsorted(starts, offsets)]

    def _remember(self, names: np.ndarray, tokens: list[list[int]]) -> None:
        sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        flat = np.fromiter((i for t in tokens for i in t), dtype=np.uint32, count=int(sizes.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + 2 * len(flat), np.uint32)])
        self.ids[self.used:self.used + len(flat)] = flat
        at = np.searchsorted(self.hashes, names)
        self.hashes = np.insert(self.hashes, at, names)
        self.places = np.insert(self.places, at, self.used + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.used += len(flat)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The decoded texts, special tokens included, as UTF-8."""
        if not self.joined_by_blanks:
            return [self.tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False).encode()
                    for a, b in zip(offsets[:-1], offsets[1:])]
        sizes = self.name_sizes[ids]
        text = self.name_bytes[_spread(self.name_starts[ids], sizes)]
        at = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        return [text[a:max(a, b - 1)].tobytes() for a, b in zip(at[:-1], at[1:])]


_encoders: dict[int, ChunkEncoder] = {}


def _encoder(definition: str) -> ChunkEncoder:
    """One encoder for each Python worker, which later tasks use again."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(definition)
    return _encoders[key]


Finish = Callable[[ChunkEncoder, np.ndarray, np.ndarray], list]


def _lists(encoder: ChunkEncoder, ids: np.ndarray, offsets: np.ndarray) -> list:
    return [np.diff(offsets), pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))]


def encode(docs: DataFrame, tokenizer: str, columns: list[str], *,
           adds: str = "n_tokens long, ids array<int>", finish: Finish = _lists) -> DataFrame:
    """``columns`` of ``docs`` with the tokens of the whole ``text``.

    ``tokenizer`` is the path of a tokenizer file that the calling process can
    read; its text travels with the tasks. No special tokens are added, padding
    and truncation are off. Null and empty texts have no tokens. ``finish`` turns
    each block's ids into the columns ``adds``, which replace equal names.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    new = StructType.fromDDL(adds)
    columns = [c for c in columns if c not in new.names]
    schema = StructType([docs.schema[c] for c in columns] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            row = 0
            for data, offsets in text_blocks(batch.column(len(columns))):
                n = len(offsets) - 1
                kept = [c.slice(row, n) for c in batch.columns[:len(columns)]]
                got = [pa.array(x) for x in finish(encoder, *encoder.encode(data, offsets))]
                yield pa.RecordBatch.from_arrays([*kept, *got], names)
                row += n

    return docs.select(*columns, F.col("text").alias("_text")).mapInArrow(run, schema)
