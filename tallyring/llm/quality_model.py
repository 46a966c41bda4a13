"""Quality classifier: a convolutional network over bytes, trained and run in numpy.

Filters look at overlapping 16-byte chunks that cover the whole text; each filter keeps
its strongest response, and these combine into one probability. The first byte of a
word that repeats the word before it is read as a symbol of its own, as filters can't
compare words.

Null and empty texts are scored like any other (as one chunk of padding). Without
labelled texts every score is 0.5. Null labels are not learned from; repeated rows and
extra columns don't matter, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.llm.words import byte_codes, not_space, split_words, text_slices
from tallyring.session import table

STEP = 8  # bytes between chunks; a chunk is two steps long
REPEAT, PADDING, SYMBOLS = 256, 257, 258
WIDTH, FILTERS = 8, 32
TRAIN_TEXTS = 2_000  # of each label, at most
TRAIN_BYTES = 16_000  # of a text to learn from, at most; longer ones are left to others
EPOCHS, BATCH, RATE = 12, 64, 0.01
SLICE_BYTES = 1_000_000

_CODES, _INSIDE = byte_codes(fold_case=True), not_space()


def _blocks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of some texts in rows of STEP, and each text's first row.

    Each text ends with a row of padding, so that no chunk reaches into the next.
    """
    symbols = data.astype(np.int16)
    words = split_words(data, bounds, _CODES, _INSIDE)
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    again = again[~np.isin(again, words.first)]
    symbols[words.starts[again]] = REPEAT
    sizes = np.diff(bounds)
    rows = np.maximum(-(-sizes // STEP), 1) + 1
    first = np.concatenate([[0], np.cumsum(rows)])
    padded = np.full(int(first[-1]) * STEP, PADDING, np.int16)
    padded[np.arange(len(data)) + np.repeat(first[:-1] * STEP - bounds[:-1], sizes)] = symbols
    return padded.reshape(-1, STEP), first


class Network:
    """Embeddings of symbols, filters over chunks, and the weights that combine them."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.5, (SYMBOLS, WIDTH)).astype(np.float32)
        self.embedding[PADDING] = 0
        self.filters = random.normal(0, 0.1, (2 * STEP * WIDTH, FILTERS)).astype(np.float32)
        self.shift = np.zeros(FILTERS, np.float32)
        self.weights = random.normal(0, 0.1, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _responses(self, blocks: np.ndarray) -> np.ndarray:
        inputs = self.embedding[blocks].reshape(len(blocks), -1)
        half = STEP * WIDTH
        responses = inputs @ self.filters[:half]
        responses[:-1] += inputs[1:] @ self.filters[half:]
        return responses

    def score(self, blocks: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of high quality for each text."""
        responses = self._responses(blocks)
        responses[first[1:] - 1] = -np.inf
        pooled = np.maximum(np.maximum.reduceat(responses, first[:-1]) + self.shift, 0)
        return 1 / (1 + np.exp(-(pooled @ self.weights + self.bias[0]).astype(np.float64)))

    def gradients(self, blocks: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the log loss. Only the chunk that won each maximum passes any on."""
        responses = self._responses(blocks)
        best = np.array([a + responses[a : b - 1].argmax(axis=0) for a, b in zip(first, first[1:])])
        pooled = np.maximum(np.take_along_axis(responses, best, 0) + self.shift, 0)
        score = 1 / (1 + np.exp(-(pooled @ self.weights + self.bias[0])))
        error = ((score - labels) / len(labels)).astype(np.float32)
        passed = error[:, None] * self.weights * (pooled > 0)
        text, kernel = np.nonzero(passed)
        chunk = best[text, kernel]
        symbols = np.concatenate([blocks[chunk], blocks[chunk + 1]], axis=1)
        amount = passed[text, kernel][:, None]
        filters = np.zeros_like(self.filters.T)
        np.add.at(filters, kernel, amount * self.embedding[symbols].reshape(len(text), -1))
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, symbols.ravel(), (amount * self.filters.T[kernel]).reshape(-1, WIDTH))
        embedding[PADDING] = 0
        return [embedding, filters.T, passed.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]


def train(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network | None:
    """Fit a network by Adam on some labelled texts (1: high quality)."""
    if len(texts) == 0:
        return None
    network, random = Network(seed), np.random.default_rng(seed)
    values = [network.embedding, network.filters, network.shift, network.weights, network.bias]
    means, squares = [np.zeros_like(value) for value in values], [np.zeros_like(value) for value in values]
    parts = []
    for _, data, bounds in text_slices(pa.array(texts, pa.string()), SLICE_BYTES):
        blocks, first = _blocks(data, bounds)
        parts += [blocks[a:b] for a, b in zip(first, first[1:])]
    steps, total = 0, epochs * -(-len(texts) // BATCH)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            first = np.concatenate([[0], np.cumsum([len(parts[row]) for row in chosen])])
            slopes = network.gradients(np.concatenate([parts[row] for row in chosen]), first, labels[chosen])
            steps += 1
            rate = RATE * (1 - steps / (total + 1))
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
    return network


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_TEXTS) -> tuple[list[str], np.ndarray]:
    """A bounded sample to learn from: up to ``limit`` texts of each label (doc_id, quality).

    Only the sample's ids are joined to the texts, and so no text is shuffled.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sizes = docs.where(F.octet_length("text").between(1, TRAIN_BYTES)).select("doc_id")
    known = known.join(sizes, "doc_id", "left_semi")
    order = F.xxhash64(F.lit("sample"), "doc_id")
    picked = [known.where(F.col("quality") == label).orderBy(order, "doc_id").limit(limit) for label in (0, 1)]
    rows = docs.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "quality").limit(2 * limit).toArrow()
    return rows.column("text").to_pylist(), rows.column("quality").to_numpy().astype(np.float32)


def score(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``score``, the probability of high quality (0 to 1)."""
    model = docs.sparkSession.sparkContext.broadcast(network)
    kept = [name for name in docs.columns if name != "score"]
    at = kept.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            for row, data, bounds in text_slices(batch.column(at), SLICE_BYTES) if model.value else ():
                scores[row : row + len(bounds) - 1] = model.value.score(*_blocks(data, bounds))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*kept, "score"])

    return docs.select(*kept).mapInArrow(run, docs.select(*kept).schema.add("score", "double"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = train(*labelled_texts(docs, labels.where(~held_out)))
    scored = score(docs.select("doc_id", "text"), network)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
