"""Hard negatives, fingerprints and token alignment against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import alignment, fingerprints, hard_negatives


def _brute_negatives(rows, anchors):
    """The definition, row by row: (anchor, positive, rank, negative, both scores)."""
    rows = {(i, label, tuple(v)) for i, label, v in rows
            if None not in (i, label, v) and None not in v}
    for i, label, v in sorted(r for r in rows if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(n, j) for n, j, other in scored
                    if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            yield from ((i, positive, k + 1, j, -p, -n) for k, (n, j) in enumerate(hard))


@pytest.mark.parametrize("scale", [60, 3])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "BUCKET", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rng = np.random.default_rng(scale)
    centres = rng.normal(0, scale, (6, 8))
    rows = [(k, int(rng.integers(3)), (centres[k % 6] * rng.uniform(0.5, 2) + rng.normal(0, scale / 9, 8))
             .astype(int).tolist()) for k in range(500)]
    rows += [(500 + k, k % 3, rows[0][2]) for k in range(170)]  # one vector has a quarter of the rows
    rows += [rows[3], (900, 1, None), (901, None, rows[1][2]), (902, 1, [1, None]), (903, 1, [0] * 8),
             (None, 1, rows[2][2]), (904, 2, [scale * 9, -scale])]
    table = spark.createDataFrame([(*r, "mine", 1) for r in rows],
                                  "vec_id long, label int, vector array<long>, block string, part int")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 12 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(
        _brute_negatives(rows, {i for i, *_ in rows if i is not None and i % 12 == 0}))


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0


def test_buckets_find_all_products():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (300, 6)) + np.array([90, 0, 0, 0, 0, 0])
    anchors = np.vstack([vectors[:20], np.eye(6, dtype=int)[1:] * 40])
    scores = anchors @ vectors.T
    for share in (0, 50, 90, 99, 100):
        least = np.percentile(scores, share, axis=1)
        found = hard_negatives.Bucket(np.arange(300), np.zeros(300), vectors).reaching(anchors, least)
        got = sorted((a, v, s) for part in found for a, v, s in zip(*(c.tolist() for c in part)))
        assert got == [(a, v, scores[a, v]) for a, v in zip(*np.nonzero(scores >= least[:, None]))]


def _brute_marks(text):
    """The smallest hash of each window, the rightmost of equal ones."""
    codes = np.array([ord(c) for c in text], np.uint32)
    hashes = [int(fingerprints.gram_hashes(codes[k:k + fingerprints.GRAM])[0])
              for k in range(max(1, len(codes) - fingerprints.GRAM + 1))] if text else []
    width = min(fingerprints.WINDOW, len(hashes))
    picked = {max(range(k, k + width), key=lambda p: (-hashes[p], p))
              for k in range(len(hashes) - width + 1)} if hashes else set()
    return [(int(np.uint64(hashes[p]).astype(np.int64)), p) for p in sorted(picked)]


@pytest.fixture(scope="module")
def marked_texts():
    rng = np.random.default_rng(2)
    prose = "".join(rng.choice(list("abcde fgé漢😀\n"), 3000))
    return [prose, prose, prose[:47], prose[:46], "a" * 200, "short", "", None, "abab" * 60, prose[500:900]]


def test_fingerprints_equal_brute_force(spark, monkeypatch, marked_texts):
    monkeypatch.setattr(fingerprints, "SLICE", 700)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(marked_texts)],
                                 "doc_id int, text string, marks string")
    rows = fingerprints.fingerprints(docs, ["doc_id", "marks"], {"marks": "text"}).collect()
    got = {r.doc_id: [tuple(m) for m in r.marks] for r in rows}
    assert [got[k] for k in range(len(marked_texts))] == [_brute_marks(t or "") for t in marked_texts]


def test_long_enough_passages_always_share_a_mark(spark):
    rng = np.random.default_rng(3)
    least = fingerprints.GRAM + fingerprints.WINDOW - 1
    rows = []
    for k in range(60):
        one, other, shared = ("".join(rng.choice(list("abcdefgh "), n)) for n in (200, 150, least))
        rows.append((one[:k] + shared + one[k:], other + shared, k))
    docs = spark.createDataFrame(rows, "one string, other string, at int")
    marks = fingerprints.fingerprints(docs, ["at"], {"a": "one", "b": "other"})
    found = marks.select("at", fingerprints.shared_places("a", "b").alias("same"),
                         fingerprints.likeness("a", "b").alias("like")).collect()
    assert all(any(s.place - r["at"] == s.other - 150 for s in r.same) and 0 < r.like < 1 for r in found)


def _tokens(text):
    """Ids and bytes of a text's tokens under both tokenizers, encoded whole."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment._byte_letters()
    ids = a.encode(" " + text, add_special_tokens=False).ids
    left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in ids]
    right = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        right.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    return left, right


def _spans(tokens):
    at = 0
    for i, raw in tokens:
        yield i, at, at + len(raw)
        at += len(raw)


def _brute_alignment(texts):
    links, parts = [], []
    for text in texts:
        left, right = _tokens(text) if text else ([], [])
        raw = (" " + (text or "")).encode()
        if not text or b"".join(r for _, r in left) != raw or b"".join(r for _, r in right) != raw:
            links.append(([], 0, 0))
            parts.append([])
            continue
        a, b = list(_spans(left)), list(_spans(right))
        links.append(([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e], len(a), len(b)))
        ends = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
        parts.append([",".join(str(i) for i, s, e in a if low <= s < high) + "|"
                      + ",".join(str(j) for j, s, e in b if low <= s < high) for low, high in zip(ends, ends[1:])])
    counts = Counter(pair for found, *_ in links for pair in set(found))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    rows = [(n_a, n_b, len(part), len(found), ";".join(part), sum(counts[p] == best[p[0]] for p in found),
             sum(counts[p] for p in found)) for (found, n_a, n_b), part in zip(links, parts)]
    return rows, sorted((a, b, n, n == best[a]) for (a, b), n in counts.items())


@pytest.mark.parametrize("chunk, fan_in", [(4_000_000, 256), (300, 2)])
def test_alignment_equals_brute_force(spark, monkeypatch, chunk, fan_in):
    monkeypatch.setattr(alignment, "CHUNK_CHARS", chunk)
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    texts = ["The quick brown fox, isn't it?", "the quick  brown\n fox \t", " leading", "", None, "a  b\r\n\r\n c;\r d",
             "Übergrößenträger 漢字 😀 naïve", "<|endoftext|> and <s> </s> <0x0A>", "a ▁ b", "   ", "\n", "x\n  y\n\n   z",
             "The quick brown fox, isn't it?", "\x1c a\x00b", "é 1234567 https://ex.org/a_b?c=1", "　 wide   line",
             "ends in a space ", "one ", "line\n end ", "two  ",
             *(" ".join(np.random.default_rng(k).choice(["tokenization", "of", "Words", "42", "don't", "re-use,"], 60))
               for k in range(12))]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, n_a string")
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(docs.repartition(3), f"{folder}/byte_bpe_50k.json",
                                   f"{folder}/piece_bpe_32k.model", ["doc_id", "n_a"])
    rows, pairs = _brute_alignment(texts)
    got = sorted(map(tuple, found.documents.collect()))
    assert got == [(k, *row) for k, row in enumerate(rows)]
    assert sorted(map(tuple, found.pairs.collect())) == pairs


def test_alignment_of_nothing(spark):
    folder = os.environ["TOKENIZER_DIR"]
    empty = spark.createDataFrame([], "text string")
    found = alignment.align_tokens(empty, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", [])
    assert found.documents.count() == found.pairs.count() == 0
