"""What the text classifiers share: labelled texts to learn from and batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _labelled(labels: DataFrame) -> DataFrame:
    return (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["doc_id"])
            .select("doc_id", "label"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of all labelled documents; ``labels`` has doc_id and label.

    A hint on ``labels`` chooses how they are joined.
    """
    return (docs.where("text IS NOT NULL").select("doc_id", "text").join(_labelled(labels), "doc_id")
            .select("text", "label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> pa.Table:
    """Texts and labels of at most ``rows`` labelled documents, fairly drawn and fetched.

    The rows with the smallest hashes of their id are taken, so a rerun draws the
    same ones. Only the ids are sorted; the texts are read for the drawn ids alone.
    """
    drawn = _labelled(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` pairs of numbers: the broadcast cannot grow with the data.
    return labelled_texts(docs, F.broadcast(drawn)).toArrow()


def with_scores(docs: DataFrame, columns: list[str], scores: str,
                score: Callable[[pa.Array], list]) -> DataFrame:
    """``columns`` of ``docs`` plus the columns ``scores`` computed from ``text``.

    ``score`` maps a batch of texts to one array for each new column. A column
    of ``docs`` with the name of a new one is replaced.
    """
    new = StructType.fromDDL(scores)
    columns = [c for c in columns if c not in new.names]
    schema = StructType([docs.schema[c] for c in columns] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [pa.array(x) for x in score(batch.column(len(columns)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], *got], names)

    return docs.select(*columns, F.col("text").alias("_text")).mapInArrow(run, schema)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits (n x classes) that makes their softmax likeliest."""
    def loss(t: float) -> float:
        z = logits / t
        z = z - z.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), labels]))
    return min((float(t) for t in np.geomspace(0.05, 20, 60)), key=loss)


def softmax(logits: np.ndarray) -> np.ndarray:
    z = np.exp(logits - logits.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)
