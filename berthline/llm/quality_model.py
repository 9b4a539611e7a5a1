"""A text quality classifier on random-indexing word vectors.

Every token gets a fixed sparse index vector with a few +1 and -1. A token's
word vector is the sum of the index vectors of itself and its neighbours over
the whole corpus, so tokens used alike point alike. A document is the mean of
its tokens' vectors, frequent tokens counting less, and a two-layer network
turns that into a probability, calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from berthline.llm.rolling import CODES, LOWER, SPACE, Rolling, Texts, chunks, mix
from berthline.llm.rows import packed, unpacked

#: Word vectors: tokens share ``SLOTS`` of them by hash; ``WIDTH`` dimensions, ``SIGNS`` of them non-zero in an index vector.
SLOTS = 1 << 14
WIDTH = 64
SIGNS = 4
REACH = 2
#: Labelled documents that the network learns from at most.
SAMPLE = 20_000
BLOCK = 512
#: The slot of a token equal to the one before it, whatever the token.
AGAIN = 0

#: Text bytes split into tokens at once, and tokens whose neighbours are added up at once.
CHUNK_BYTES = 250_000
TOGETHER = 400_000

KIND = np.full(256, 1, dtype=np.int8)
KIND[33:48] = KIND[58:65] = KIND[91:97] = KIND[123:127] = 2
KIND[SPACE] = 0


def token_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The vector slot of every token, and where each document's begin; runs of letters and of symbols are tokens."""
    kind = KIND[texts.data]
    new = np.ones(len(kind) + 1, dtype=bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[texts.offsets] = True
    edges = np.flatnonzero(new)
    own = kind[edges[:-1]] > 0 if len(kind) else np.zeros(0, dtype=bool)
    starts, ends = edges[:-1][own], edges[1:][own]
    hashes = Rolling(CODES[LOWER][texts.data]).spans(starts, ends)
    slots, bounds = (hashes % np.uint64(SLOTS - 1)).astype(np.int64) + 1, np.searchsorted(starts, texts.offsets)
    again = np.zeros(len(slots) + 1, dtype=bool)
    again[1:-1] = hashes[1:] == hashes[:-1]
    again[bounds] = False
    slots[again[:-1]] = AGAIN
    return slots, bounds


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The non-zero dimensions of every slot's index vector and their signs."""
    draws = mix(np.arange(1, SLOTS * SIGNS + 1, dtype=np.uint64)).reshape(SLOTS, SIGNS)
    return (draws % np.uint64(WIDTH)).astype(np.int64), 1.0 - 2.0 * ((draws >> np.uint64(40)) & np.uint64(1)).astype(np.float64)


def _slot_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The slots of some ``TOGETHER`` tokens at a time, with ``REACH`` times -1 after each document."""
    runs, size = [], 0
    for batch in batches:
        for texts in chunks(batch.column(0), CHUNK_BYTES):
            slots, bounds = token_slots(texts)
            runs.append(np.insert(slots, np.repeat(bounds[1:], REACH), -1).astype(np.int16))
            size += len(slots)
            if size >= TOGETHER:
                yield np.concatenate(runs)
                runs, size = [], 0
    if runs:
        yield np.concatenate(runs)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of one partition: a row of ``BLOCK`` slots' vectors and token counts each."""
    places, signs = _index_vectors()
    sums = np.zeros((SLOTS, WIDTH + 1))
    for slots in _slot_runs(batches):
        sums[:, WIDTH] += np.bincount(slots[slots >= 0], minlength=SLOTS)
        for step in range(REACH + 1):
            first, second = slots[: len(slots) - step], slots[step:]
            same = (first >= 0) & (second >= 0)
            first, second = first[same], second[same]
            for token, other in ((first, second), (second, first))[: 1 + (step > 0)]:
                for i in range(SIGNS):
                    added = np.bincount(token * np.int32(WIDTH) + places[other, i], signs[other, i], SLOTS * WIDTH)
                    sums[:, :WIDTH] += added.reshape(SLOTS, WIDTH)
    blocks = sums.astype(np.float32).reshape(-1, BLOCK * (WIDTH + 1))
    yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "sums"])


def _total(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks of all partitions, one at a time."""
    total = np.zeros(BLOCK * (WIDTH + 1))
    for batch in batches:
        for part in batch.column("sums"):
            total += np.frombuffer(part.as_buffer(), dtype=np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["block", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for every token slot, from all texts of ``docs``; a fixed size, whatever the corpus."""
    parts = docs.select("text").mapInArrow(_contexts, "block int, sums binary")
    blocks = parts.groupBy("block").applyInArrow(_total, "block int, sums binary").collect()
    sums = np.zeros((SLOTS, WIDTH + 1))
    for row in blocks:
        sums[row.block * BLOCK : (row.block + 1) * BLOCK] = np.frombuffer(row.sums, dtype=np.float32).reshape(BLOCK, WIDTH + 1)
    vectors, counts = sums[:, :WIDTH], sums[:, WIDTH]
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    rarity = 1e-3 / (1e-3 + counts / max(counts.sum(), 1))
    return (vectors / np.maximum(lengths, 1e-9) * rarity[:, None]).astype(np.float32)


def pooled(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """The mean token vector of every document; zeros without tokens."""
    slots, bounds = token_slots(texts)
    filled = np.diff(bounds) > 0
    out = np.zeros((len(texts), vectors.shape[1]), dtype=np.float32)
    if filled.any():
        out[filled] = np.add.reduceat(vectors[slots], bounds[:-1][filled], axis=0) / np.diff(bounds)[filled, None]
    return out


@dataclass
class QualityModel:
    """Word vectors, the scaling of pooled vectors, two layers of weights and a temperature."""

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((inputs - self.center) / self.scale @ first + bias) @ second + last

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def _train(vectors: np.ndarray, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 1500) -> QualityModel:
    """Fit the network by Adam on four fifths of the rows, and the temperature on the rest."""
    random = np.random.default_rng(7)
    rest = random.random(len(labels)) < 0.2
    model = QualityModel(vectors, inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, [])
    model.layers = [random.normal(0, WIDTH**-0.5, (WIDTH, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(())]
    x, y = (inputs[~rest] - model.center) / model.scale, labels[~rest]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.layers]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(y), 512)
        first, bias, second, last = model.layers
        middle = np.tanh(x[rows] @ first + bias)
        error = (1 / (1 + np.exp(-np.clip(middle @ second + last, -30, 30))) - y[rows]) / len(rows)
        back = np.outer(error, second) * (1 - middle**2)
        slopes = [x[rows].T @ back + 1e-4 * first, back.sum(axis=0), middle.T @ error + 1e-4 * second, error.sum()]
        for i, slope in enumerate(slopes):
            mean, square = moments[i] = (0.9 * moments[i][0] + 0.1 * slope, 0.999 * moments[i][1] + 0.001 * slope**2)
            model.layers[i] = model.layers[i] - 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if rest.any():
        logits, truth = model.logits(inputs[rest]), labels[rest]
        loss = lambda t: np.mean(np.logaddexp(0, logits / t) - truth * logits / t)
        model.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A model of ``labels (doc_id, quality)``: word vectors from all ``docs``, the network from ``sample`` labelled ones at most.

    Labels or texts that are null are left out. With labels of one kind or
    none, every text scores that kind's share, or one half.
    """
    vectors = word_vectors(docs)
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("_quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(0), CHUNK_BYTES):
                rows = [row.tobytes() for row in pooled(texts, vectors)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1).slice(texts.first, len(texts))], ["inputs", "label"])

    rows = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "_quality").mapInArrow(inputs, "inputs binary, label double").collect()
    truth = np.array([r.label for r in rows])
    if len(set(truth.tolist())) < 2:
        share = min(max(truth.mean(), 1e-6), 1 - 1e-6) if len(truth) else 0.5
        flat = [np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))]
        return QualityModel(vectors, np.zeros(WIDTH), np.ones(WIDTH), flat)
    return _train(vectors, np.stack([np.frombuffer(r.inputs, dtype=np.float32) for r in rows]).astype(np.float64), truth)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of good quality; a null text scores as an empty one."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.probabilities(pooled(texts, model.vectors)) for texts in chunks(batch.column("text"), CHUNK_BYTES)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(parts or [[]]), pa.float64())], [*batch.schema.names, "quality_score"])

    rows = packed(docs)
    scored = rows.mapInArrow(scores, StructType([*rows.schema.fields, StructField("quality_score", DoubleType())]))
    return unpacked(scored, docs.columns, "quality_score")
