"""Quality classifier: a small convolutional network over the bytes of a text, in NumPy.

Learned filters look at chunks of 16 bytes that begin every 8 bytes, so they overlap and cover the
whole text. A filter sees a learned embedding of each byte and whether the chunk's first bytes
repeat just-written ones. Each stretch of 128 chunks keeps every filter's largest response; these give the
stretch's score, and a text's probability comes from the mean over its stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollengrid.llm.labelled import labelled_sample

STEP = 8  # bytes; a chunk is two steps
STRETCH = 128  # steps
CHANNELS = 4  # of a byte's embedding
FILTERS = 16
LOOK_BACK = 24  # bytes within which a repeat is noticed
SAMPLE_ROWS = 6000
THRESHOLD = 0.7
_PIECE = STEP * STRETCH * 512  # a long text is scored in pieces of this many bytes


def stretches_of(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text by stretch and step (the end is filled with zeros), and the repeat flags."""
    size = max(1, -(-len(raw) // (STEP * STRETCH))) * STEP * STRETCH
    padded = bytes(LOOK_BACK) + raw.ljust(size, b"\0")
    here = np.frombuffer(padded, np.uint64, size // STEP, LOOK_BACK)
    repeats = np.zeros(len(here), bool)
    for back in range(1, LOOK_BACK + 1):
        repeats |= here == np.frombuffer(padded, np.uint64, len(here), LOOK_BACK - back)
    repeats &= here != 0
    return here.view(np.uint8).reshape(-1, STRETCH, STEP), repeats.reshape(-1, STRETCH, 1).astype(np.float32)


class ByteNetwork:
    """The network's parameters, training and scoring."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        inputs = STEP * CHANNELS + 1
        self.p = {
            "embedding": rng.normal(0, 0.5, (256, CHANNELS)),
            "first": rng.normal(0, 0.2, (inputs, FILTERS)),
            "second": rng.normal(0, 0.2, (inputs, FILTERS)),
            "bias": np.zeros(FILTERS),
            "out": rng.normal(0, 0.3, FILTERS),
            "offset": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _respond(self, steps: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = self.p
        inputs = np.concatenate([p["embedding"][steps].reshape(*steps.shape[:2], -1), repeats], axis=2)
        following = inputs @ p["second"]
        responses = inputs @ p["first"] + p["bias"]
        responses[:, :-1] += following[:, 1:]
        return inputs, responses

    def score_stretches(self, steps: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self._respond(steps, repeats)[1].max(axis=1), 0)
        return pooled @ self.p["out"] + self.p["offset"][0]

    def probability(self, text: str | None) -> float:
        """Of label 1, for a whole text; a null text is an empty one."""
        raw, total, count = (text or "").encode(), 0.0, 0
        for at in range(0, max(len(raw), 1), _PIECE):
            scores = self.score_stretches(*stretches_of(raw[at : at + _PIECE]))
            total, count = total + float(scores.sum(dtype=np.float64)), count + len(scores)
        return float(1 / (1 + np.exp(-np.clip(total / count, -50, 50))))

    def fit(self, steps: np.ndarray, repeats: np.ndarray, labels: np.ndarray, updates: int = 1200, batch: int = 64, seed: int = 1) -> ByteNetwork:
        """About `updates` steps of Adam on the log loss of stretches, and at least four passes over
        them. Both labels weigh the same in sum."""
        if not len(labels):
            return self
        rng, rate = np.random.default_rng(seed), 0.01
        share = np.clip(labels.mean(), 0.02, 0.98)
        weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        t = 0
        passes = max(4, updates * batch // len(labels))
        for turn in range(passes):
            for rows in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch)):
                t += 1
                for key, slope in self._slopes(steps[rows], repeats[rows], labels[rows], weights[rows]).items():
                    mean[key] += 0.1 * (slope - mean[key])
                    square[key] += 0.001 * (slope**2 - square[key])
                    self.p[key] -= rate * (1 - turn / passes) * (mean[key] / (1 - 0.9**t)) / (np.sqrt(square[key] / (1 - 0.999**t)) + 1e-7)
        return self

    def _slopes(self, steps: np.ndarray, repeats: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        p, rows = self.p, np.arange(len(labels))[:, None]
        inputs, responses = self._respond(steps, repeats)
        top = responses.argmax(axis=1)
        pooled = np.maximum(responses[rows, top, np.arange(FILTERS)], 0)
        score = pooled @ p["out"] + p["offset"][0]
        wrong = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels) * weights / len(labels)
        back = (wrong[:, None] * p["out"] * (pooled > 0)).astype(np.float32)
        has_next = (top < steps.shape[1] - 1)[..., None]
        following = np.minimum(top + 1, steps.shape[1] - 1)
        near, far = inputs[rows, top], inputs[rows, following] * has_next
        embedding = np.zeros_like(p["embedding"])
        for weight, at, on in ((p["first"], top, 1.0), (p["second"], following, has_next)):
            slope = (back[..., None] * weight.T * on)[..., :-1].reshape(-1, CHANNELS)
            np.add.at(embedding, steps[rows, at].reshape(-1), slope)
        return {
            "embedding": embedding,
            "first": np.einsum("rf,rfi->if", back, near),
            "second": np.einsum("rf,rfi->if", back, far),
            "bias": back.sum(0),
            "out": wrong @ pooled,
            "offset": wrong.sum(keepdims=True),
        }


def train_quality(documents: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Fits the network to `quality` (0 or 1) on at most `sample_rows` labelled documents, eight
    evenly spaced stretches of each. Without labelled documents it stays as initialised."""
    sample = labelled_sample(documents, labels, "quality", held_out, sample_rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                steps, repeats = stretches_of(text.as_py().encode())
                picked = np.unique(np.linspace(0, len(steps) - 1, 8).astype(int))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([steps[k].tobytes() for k in picked]), pa.array([repeats[k].astype(np.uint8).tobytes() for k in picked]), pa.repeat(label, len(picked))], ["steps", "repeats", "label"]
                )

    rows = sample.mapInArrow(cut, "steps binary, repeats binary, label int").toArrow().to_pydict()
    order = sorted(range(len(rows["label"])), key=lambda k: (rows["steps"][k], rows["label"][k]))
    join = lambda name: np.frombuffer(b"".join(rows[name][k] for k in order), np.uint8)
    steps, repeats = join("steps").reshape(-1, STRETCH, STEP), join("repeats").reshape(-1, STRETCH, 1).astype(np.float32)
    return ByteNetwork().fit(steps, repeats, np.array([rows["label"][k] for k in order], np.float32))


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """`documents` with score (0 to 1, the probability of good quality) and predicted (1 from 0.7 on)
    behind its own columns. Every row is scored on its whole text, a null one as an empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.probability, na_action=None).astype(float)

    scored = documents.withColumn("score", probability(F.col("text").cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
