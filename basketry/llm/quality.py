"""Quality score of whole texts by a small convolutional network over their UTF-8 bytes.

Filters of ``WIDTH`` bytes slide over the text. Chunks of 512 bytes, each half covered by
the next, take the strongest response of every filter, so the whole text counts, however
long it is. A hidden layer reads each chunk, its mean over the chunks gives one
probability. The network is plain numpy: it is fitted on the Spark driver from the whole
texts of a bounded number of examples, and applied in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from basketry.llm.batches import pieces

WIDTH = 4
FILTERS = 32
HIDDEN = 24
HALF = 256
SLICE_BYTES = 1 << 18
BATCH_TEXTS = 48


@dataclass
class ByteNetwork:
    """Weights: one value per filter, offset and byte, then the hidden and the output layer."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed).normal
        return cls(
            draw(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
            draw(0, 0.2, (FILTERS + 1, HIDDEN)).astype(np.float32),
            np.zeros(HIDDEN, np.float32),
            draw(0, 0.3, HIDDEN).astype(np.float32),
            np.zeros(1, np.float32),
        )

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Response of every filter at each position but the last ``WIDTH - 1``."""
        n = len(data) - WIDTH + 1
        total = np.take(self.filters[0], data[:n], axis=0)
        for at in range(1, WIDTH):
            total += np.take(self.filters[at], data[at : at + n], axis=0)
        return total

    def halves(self, text: bytes) -> np.ndarray:
        """Strongest responses in each half chunk of a text."""
        data = np.frombuffer(text + bytes(WIDTH), dtype=np.uint8)
        found = []
        for begin in range(0, max(1, len(text)), SLICE_BYTES):
            part = self.responses(data[begin : begin + SLICE_BYTES + WIDTH - 1])
            found.append(np.maximum.reduceat(part, np.arange(0, len(part), HALF)))
        return np.concatenate(found)

    def score(self, text: bytes) -> float:
        """Probability that the text has label 1."""
        halves = self.halves(text)
        chunks = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
        sizes = np.full(len(chunks), 2 * HALF)
        sizes[-1] = len(text) - HALF * (len(chunks) - 1)
        return float(_sigmoid(self.read(chunks, sizes)[1].mean(axis=0) @ self.output + self.output_bias[0]))

    def strongest(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For training: the bytes of all texts, and per chunk its strongest responses, their places, size and text."""
        lengths = np.array([len(text) for text in texts])
        room = -(-(lengths + WIDTH) // HALF)
        first = np.cumsum(room) - room
        data = np.zeros(room.sum() * HALF + WIDTH - 1, np.uint8)
        for text, at in zip(texts, first * HALF, strict=True):
            data[at : at + len(text)] = np.frombuffer(text, dtype=np.uint8)
        last = np.repeat(first * HALF + lengths, room)
        tops, places = [], []
        for begin in range(0, len(data) - WIDTH + 1, SLICE_BYTES):
            reach = self.responses(data[begin : begin + SLICE_BYTES + WIDTH - 1]).reshape(-1, HALF, FILTERS)
            place = begin + np.arange(len(reach) * HALF).reshape(-1, HALF)
            reach[place > last[begin // HALF :][: len(reach), None]] = -np.inf
            best = reach.argmax(axis=1)
            tops.append(np.take_along_axis(reach, best[:, None, :], axis=1)[:, 0])
            places.append(best + place[:, :1])
        top, place = np.concatenate(tops), np.concatenate(places)

        n_chunks = np.maximum(-(-(lengths + 1) // HALF) - 1, 1)
        text_of = np.repeat(np.arange(len(texts)), n_chunks)
        number = np.arange(n_chunks.sum()) - np.repeat(np.cumsum(n_chunks) - n_chunks, n_chunks)
        left = first[text_of] + number
        right = left + (lengths[text_of] >= HALF)
        sizes = np.where(number == n_chunks[text_of] - 1, lengths[text_of] - HALF * number, 2 * HALF)
        return data, np.maximum(top[left], top[right]), np.where(top[left] >= top[right], place[left], place[right]), sizes, text_of

    def read(self, chunks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and outputs of the hidden layer; how much text a chunk has is one of its inputs."""
        inputs = np.column_stack((chunks, np.log1p(sizes).astype(np.float32) / 3))
        return inputs, np.maximum(inputs @ self.hidden + self.hidden_bias, 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality(labelled: DataFrame, steps: int = 700, seed: int = 7) -> ByteNetwork:
    """Fit the network to rows (text, label 0 or 1) by gradient descent (Adam).

    The caller bounds the number of rows, whose whole texts come to the Spark driver. Rows
    without a label are left out. Without any row every text scores about 0.5.
    """
    rows = labelled.where("label is not null").select(F.col("label").cast("int"), F.col("text").cast("string"))
    sample = sorted((row.label, (row.text or "").encode()) for row in rows.collect())
    net, pick = ByteNetwork.random(seed), np.random.default_rng(seed)
    names = [f.name for f in fields(net)]
    first, second = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2))
    for step in range(1, steps + 1 if sample else 1):
        chosen = [sample[k] for k in pick.integers(0, len(sample), BATCH_TEXTS)]
        labels = np.array([label for label, _ in chosen], dtype=np.float32)
        data, pooled, spots, sizes, text_of = net.strongest([text for _, text in chosen])
        inputs, hidden = net.read(pooled, sizes)
        counts = np.bincount(text_of)
        mean = np.add.reduceat(hidden, np.cumsum(counts) - counts) / counts[:, None]
        error = (_sigmoid(mean @ net.output + net.output_bias[0]) - labels) / len(chosen)
        back = np.repeat(error / counts, counts)[:, None] * net.output * (hidden > 0)
        to_pooled = (back @ net.hidden.T)[:, :FILTERS]
        slopes = {
            "filters": np.zeros_like(net.filters),
            "hidden": inputs.T @ back,
            "hidden_bias": back.sum(axis=0),
            "output": mean.T @ error,
            "output_bias": error.sum(keepdims=True),
        }
        for at in range(WIDTH):
            after = data[spots + at]
            np.add.at(slopes["filters"][at], (after, np.arange(FILTERS)[None, :]), to_pooled)
        # The step width falls to nothing, so the last steps settle instead of jumping about.
        rate = 0.01 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for name in names:
            first[name] += 0.1 * (slopes[name] - first[name])
            second[name] += 0.01 * (slopes[name] ** 2 - second[name])
            setattr(net, name, getattr(net, name) - np.float32(rate) * first[name] / (np.sqrt(second[name]) + 1e-8))
    return net


def _score(batches: Iterator[pa.RecordBatch], net: ByteNetwork, text_index: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, text_index):
        texts = piece.column(text_index).cast(pa.binary()).to_pylist()
        scores = pa.array([net.score(text or b"") for text in texts], pa.float64())
        yield pa.RecordBatch.from_arrays([*piece.columns, scores], [*piece.schema.names, "score"])


def score_quality(docs: DataFrame, net: ByteNetwork, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability (0 to 1) that a text has label 1.

    The whole text counts. A null text scores as an empty one. A column that is named
    ``score`` already is replaced. Rows and repeated rows are kept as they are; an empty
    table gives an empty result.
    """
    docs = docs.drop("score")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(partial(_score, net=net, text_index=docs.columns.index(text_column)), schema)
