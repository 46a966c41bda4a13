"""Language model of the corpus: a hierarchical Pitman-Yor process over bytes.

Every context of preceding bytes is a restaurant whose customers are the bytes that
followed it. Customers who open a table send one customer to the restaurant of the
context without its first byte, so that rare contexts learn from shared parents. Gibbs
sampling reseats the customers several times; a text's probability comes from the
average of the predictive probabilities of those seatings.

Texts are read as words in lower case (A-Z only), each followed by a space, and one end
mark. A unigram model over words gives a base score to compare with.

Nothing is kept out of the model, and no process holds all of it. Texts are stored in
slices of bounded size, each with its distinct byte sequences. The sequences of all slices
are gathered by their last bytes, where the model is sampled and each gets its probability,
which goes back to the slices that hold it. Those that a good part of the slices hold are
few enough to be sent to all tasks instead.

Null and empty texts hold only the end mark. A very long text is a slice of its own. With
an empty table the result is empty; with nothing to learn from, scores rest on the uniform
prior. Repeated rows count each time. Columns named like an added one are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyring.llm.words import byte_codes, not_space, split_words, text_slices
from tallyring.session import new_run_dir, table

CONTEXT = 5  # preceding bytes at most
SHARED = 3  # contexts that agree on their last three bytes are sampled together
DISCOUNT, STRENGTH = 0.7, 1.0
BURN_IN, SAMPLES = 4, 4
GROUPS = 64  # tasks that sample contexts, at least
GROUP_SEQUENCES = 250_000  # byte sequences in each of them, on average at most
STORED_BYTES = 32_000_000  # text in a stored slice, and one longer text at most
SLICE_BYTES = 4_000_000  # text read at once
COMMON = 2_000_000  # what takes more than one in so many rows of the slices is sent to all tasks
WORD = np.uint64(2**63)  # set in the keys of words, and never in those of byte sequences
END = 10  # end mark; it also stands before a text's first word

_CODES, _INSIDE = byte_codes(fold_case=True), not_space()
_END_WORD = np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mask(context: int) -> np.uint64:
    return np.uint64(2 ** (8 * (context + 1)) - 1)


def read_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of some texts, each text's end mark among them, and each text's first."""
    words = split_words(data, bounds, _CODES, _INSIDE)
    hashes = np.insert(words.hashes, words.first[1:], _END_WORD)
    return hashes, words.first + np.arange(len(bounds))


def read_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one integer, the byte lowest, and each text's first."""
    words = split_words(data, bounds, _CODES, _INSIDE)
    keep = np.zeros(len(data) + 1, np.int8)
    np.add.at(keep, words.starts, 1)
    np.add.at(keep, words.ends, -1)
    inside = np.flatnonzero(np.cumsum(keep)[:-1])
    letters = _LOWER[data[inside]]
    closes = np.searchsorted(inside, words.ends)
    letters = np.insert(letters, closes, 32)
    # Each text: CONTEXT end marks, its words, an end mark.
    past = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])[words.first]
    marks = np.repeat(past, np.r_[CONTEXT, np.full(len(past) - 2, CONTEXT + 1), 1] if len(past) > 1 else 0)
    letters = np.insert(letters, marks, END).astype(np.uint64)
    grams = letters.copy()
    for back in range(1, CONTEXT + 1):
        grams[back:] |= letters[:-back] << np.uint64(8 * back)
    first = past + np.arange(len(past)) * (CONTEXT + 1)
    scored = np.ones(len(letters), bool)
    scored[(first[:-1, None] + np.arange(CONTEXT)).ravel()] = False
    return grams[scored], past + np.arange(len(past))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared work folder, tightly compressed, and return them as stored."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def store_slices(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """Store texts in slices of bounded size: (slice, learned, other, text).

    ``learned`` marks the texts to learn from, ``other`` holds the remaining columns by place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.binary_length(batch.column(2)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 100
            past = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([pa.array(first + past // STORED_BYTES), *batch.columns], ["slice", *batch.schema.names])

    other = [F.col(f"`{name}`").alias(f"c{at}") for at, name in enumerate(docs.columns) if name != text_col]
    rows = docs.select(
        F.coalesce(training, F.lit(False)).alias("learned"),
        F.struct(F.lit(True).alias("row"), *other).alias("other"),
        F.col(text_col).cast("string").alias("text"),
    )
    schema = StructType([StructField("slice", LongType()), *rows.schema.fields])
    return _stored(rows.mapInArrow(run, schema), "text-slices")


def count_slices(texts: DataFrame) -> DataFrame:
    """Distinct words and bytes in context of each slice: (slice, key, count).

    ``count`` is how often they occur in texts to learn from, and may be 0.
    """

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(values) for values in zip(*held))
        codes, unique = pd.factorize(keys)
        return unique, np.bincount(codes, counts, len(unique))

    def rows(number: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = merged(held)
        order = np.argsort(keys)  # neighbours share most of their bytes, which compresses well
        columns = [np.full(len(keys), number), keys[order].view(np.int64), counts[order].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["slice", "key", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        number, waiting = 0, 0
        for batch in batches:
            slices = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(slices)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if held and slices[start] != number:
                    yield rows(number, held)
                    held, waiting = [], 0
                number = int(slices[start])
                learned = batch.column(1).slice(start, stop - start).to_numpy(zero_copy_only=False).astype(float)
                for row, data, bounds in text_slices(batch.column(2).slice(start, stop - start), SLICE_BYTES):
                    for read, mark in ((read_words, WORD), (read_grams, np.uint64(0))):
                        values, first = read(data, bounds)
                        codes, unique = pd.factorize(values | mark)
                        weights = np.repeat(learned[row : row + len(bounds) - 1], np.diff(first))
                        held.append((unique, np.bincount(codes, weights, len(unique))))
                        waiting += len(unique)
                    if waiting > 4_000_000:
                        held, waiting = [merged(held)], 0
        if held:
            yield rows(number, held)

    return texts.select("slice", "learned", "text").mapInArrow(run, "slice long, key long, count long")


def seat(customers: np.ndarray, pull: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish open, one after the other.

    ``pull`` is the weight of a new table. The first customers are seated one by one,
    later ones in parties of an eighth of those seated, within which the chance of a new
    table hardly changes.
    """
    tables = np.ones(len(customers))
    at, seated = np.flatnonzero(customers > 1), 1
    while len(at):
        party = np.minimum(max(1, seated // 8), customers[at] - seated).astype(np.int64)
        chance = pull[at] / (seated - DISCOUNT * tables[at] + pull[at])
        tables[at] += random.random(len(at)) < chance if seated < 16 else random.binomial(party, chance)
        seated += max(1, seated // 8)
        at = at[customers[at] > seated]
    return tables


class Restaurants:
    """Restaurants of contexts of one length: dishes are (context, byte) keys, ascending."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.contexts, self.context = np.unique(keys >> np.uint64(8), return_inverse=True)
        self.customers = np.zeros(len(keys))
        self.tables = np.ones(len(keys))

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Customers and tables of each restaurant."""
        return tuple(np.bincount(self.context, values, len(self.contexts)) for values in (self.customers, self.tables))

    def back_off(self) -> np.ndarray:
        """Each restaurant's share of probability that comes from its parent."""
        customers, tables = self.sums()
        return (STRENGTH + DISCOUNT * tables) / (STRENGTH + customers)

    def predict(self, parent: np.ndarray) -> np.ndarray:
        total = self.sums()[0][self.context]
        return (self.customers - DISCOUNT * self.tables) / (STRENGTH + total) + self.back_off()[self.context] * parent

    def reseat(self, parent: np.ndarray, random: np.random.Generator) -> None:
        pull = (STRENGTH + DISCOUNT * self.sums()[1][self.context]) * parent
        self.tables = np.where(self.customers > 0, seat(self.customers, np.maximum(pull, 1e-12), random), 0)


def _shorten(keys: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts by context of ``length`` bytes, ascending."""
    codes, unique = pd.factorize(keys & _mask(length), sort=True)
    return unique, np.bincount(codes, counts, len(unique))


def sample(
    keys: np.ndarray, counts: np.ndarray, longest: int, shortest: int, prior: Callable[[np.ndarray], np.ndarray], seed: int
) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Gibbs sampling of the restaurants of contexts from ``longest`` to ``shortest`` bytes.

    ``prior(keys)`` is the predictive probability below the shortest contexts. Returns
    (context length, dishes, their probability, contexts, their back-off share), averaged
    over the samples.
    """
    random = np.random.default_rng(seed)
    keys, counts = _shorten(keys, counts, longest)
    levels = [Restaurants(keys)]
    levels += [Restaurants(np.unique(keys & _mask(length))) for length in range(longest - 1, shortest - 1, -1)]
    parents = [np.searchsorted(below.keys, above.keys & _mask(longest - at - 1)) for at, (above, below) in enumerate(zip(levels, levels[1:]))]
    base = prior(levels[-1].keys)
    sums = [(np.zeros(len(level.keys)), np.zeros(len(level.contexts))) for level in levels]
    for sweep in range(BURN_IN + SAMPLES):
        for at, level in enumerate(levels):  # the longest contexts serve the corpus, the others the tables above
            level.customers = np.bincount(parents[at - 1], levels[at - 1].tables, len(level.keys)) if at else counts
        below, known = base, []
        for at in range(len(levels) - 1, -1, -1):
            parent = below if at == len(levels) - 1 else below[parents[at]]
            known.append(parent)
            below = levels[at].predict(parent)
            if sweep >= BURN_IN:
                sums[at][0][:] += below / SAMPLES
                sums[at][1][:] += levels[at].back_off() / SAMPLES
        for level, parent in zip(levels, reversed(known)):
            level.reseat(parent, random)
    return [(longest - at, level.keys, chances, level.contexts, shares) for at, (level, (chances, shares)) in enumerate(zip(levels, sums))]


class Model:
    """Predictive probabilities by context length, for scoring bytes in context."""

    def __init__(self, levels: dict[int, tuple[np.ndarray, ...]] | None = None) -> None:
        self.levels = dict(levels or {})

    def add(self, length: int, keys: np.ndarray, chances: np.ndarray, contexts: np.ndarray, shares: np.ndarray) -> None:
        a, b = np.argsort(keys), np.argsort(contexts)
        self.levels[length] = (keys[a], chances[a].astype(np.float32), contexts[b], shares[b].astype(np.float32))

    def chances(self, grams: np.ndarray) -> np.ndarray:
        """Probability of each byte after its context, from the longest context that knows it."""
        chance, factor = np.zeros(len(grams)), np.ones(len(grams))
        left = np.arange(len(grams))
        for length in sorted(self.levels, reverse=True):
            keys, known, contexts, shares = self.levels[length]
            gram = grams[left] & _mask(length)
            at = np.minimum(np.searchsorted(keys, gram), max(len(keys) - 1, 0))
            hit = keys[at] == gram if len(keys) else np.zeros(len(left), bool)
            chance[left[hit]] = factor[left[hit]] * known[at[hit]]
            left, gram = left[~hit], gram[~hit] >> np.uint64(8)
            if len(contexts) and len(left):
                at = np.minimum(np.searchsorted(contexts, gram), len(contexts) - 1)
                factor[left] *= np.where(contexts[at] == gram, shares[at], 1)
        chance[left] = factor[left] / 256
        return chance


def predict(grams: DataFrame) -> DataFrame:
    """Log10 probability of bytes in context: stored (key, count, slices) rows to (key, value, slices).

    Learns from the counts; rows with the count 0 are only scored. Contexts of fewer than
    SHARED bytes have at most 256 ** SHARED dishes, whatever the corpus. They are sampled
    first and sent to the tasks that sample and score the longer ones.
    """
    short = grams.where("count > 0").groupBy(F.expr(f"key & {int(_mask(SHARED - 1))}").alias("key"))
    # One customer per distinct longer context: what the shared parents see of them.
    short = short.agg(F.count("*").alias("count")).toArrow()
    keys, counts = short.column("key").to_numpy().astype(np.uint64), short.column("count").to_numpy().astype(float)
    parents = Model()
    for level in sample(keys, counts, SHARED - 1, 0, lambda keys: np.full(len(keys), 1 / 256), 1):
        parents.add(*level)
    shared = grams.sparkSession.sparkContext.broadcast(parents)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = group["key"].to_numpy(np.int64).view(np.uint64), group["count"].to_numpy(float)
        model, learned = Model(shared.value.levels), counts > 0
        if learned.any():
            for level in sample(keys[learned], counts[learned], CONTEXT, SHARED, shared.value.chances, int(group["part"].iloc[0])):
                model.add(*level)
        return pd.DataFrame({"key": group["key"], "value": np.log10(model.chances(keys)), "slices": group["slices"]})

    groups = max(GROUPS, grams.count() // GROUP_SEQUENCES)
    part = F.pmod(F.xxhash64(F.expr(f"shiftright(key, 8) & {2 ** (8 * SHARED) - 1}")), F.lit(groups))
    return grams.withColumn("part", part).groupBy("part").applyInPandas(run, "key long, value double, slices long")


def score_slices(texts: DataFrame, known: DataFrame, common: pa.Table, below: float) -> DataFrame:
    """Scores of stored texts from the values of their words and bytes in context.

    A word's value is its count, a byte's is its log10 probability. ``known`` has them by
    (slice, key), ``common`` for all slices. ``below`` divides the smoothed word counts.
    """
    keys, values = common.column("key").to_numpy().view(np.uint64), common.column("value").to_numpy()
    order = np.argsort(keys)
    shared = texts.sparkSession.sparkContext.broadcast((keys[order], values[order]))

    def look_up(tokens: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        common, of_common = shared.value
        result = np.zeros(len(tokens))
        for held, of_held in ((common, of_common), (keys, values)):
            if len(held):
                at = np.minimum(np.searchsorted(held, tokens), len(held) - 1)
                result = np.where(held[at] == tokens, of_held[at], result)
        return result

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        keys, values = known.column("key").to_numpy().view(np.uint64), known.column("value").to_numpy()
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        parts: list[list[np.ndarray]] = [[], [], [], []]
        for _, data, bounds in text_slices(texts.column("text").combine_chunks(), SLICE_BYTES):
            words, first = read_words(data, bounds)
            codes, unique = pd.factorize(words)
            count = look_up(unique | WORD, keys, values)
            parts[0].append(np.diff(first))
            parts[1].append(np.add.reduceat((count > 0)[codes].astype(np.int64), first[:-1]))
            parts[2].append(np.add.reduceat(np.log10((count + 0.5) / below)[codes], first[:-1]))
            grams, first = read_grams(data, bounds)
            codes, unique = pd.factorize(grams)
            parts[3].append(np.add.reduceat(look_up(unique, keys, values)[codes], first[:-1]))
        columns = [pa.array(np.concatenate(part)) for part in parts]
        return pa.Table.from_arrays([texts.column("other"), *columns], ["other", "n_tokens", "n_known", "base_score", "score"])

    schema = StructType([texts.schema["other"]])
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    rows = texts.select("slice", "other", "text")
    return rows.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(run, schema)


def perplexity(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with model and base scores; learns from rows where ``training``.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed unigrams) and ``score``, both log10 probabilities.
    """
    texts = store_slices(docs, training, text_col)
    seen = _stored(count_slices(texts), "slice-counts")
    counts = _stored(seen.groupBy("key").agg(F.sum("count").alias("count"), F.count("*").alias("slices")), "corpus-counts")
    words, grams = counts.where("key < 0"), counts.where("key >= 0")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    values = words.select("key", F.col("count").cast("double").alias("value"), "slices").union(predict(grams))
    values = _stored(values, "corpus-values")
    # Fewer than COMMON keys can each take more than one in COMMON of all rows.
    is_common = F.col("slices") * COMMON > seen.count()
    common = values.where(is_common).select("key", "value")
    rare = seen.select("slice", "key").join(F.broadcast(common.select("key")), "key", "left_anti")
    known = rare.join(values.where(~is_common).select("key", "value"), "key")
    scored = score_slices(texts, known, common.toArrow(), total + 0.5 * (distinct + 1))
    added = {name: F.col(name) for name in ("n_tokens", "n_known", "base_score", "score")}
    added["train_tokens"] = F.lit(total).cast("long")
    kept = [F.col(f"other.c{at}").alias(name) for at, name in enumerate(docs.columns) if name not in (text_col, *added)]
    return scored.select(*kept, *(column.alias(name) for name, column in added.items()))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and base scores of every document, learned from four fifths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return perplexity(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
