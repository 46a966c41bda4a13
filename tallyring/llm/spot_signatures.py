"""Document fingerprints from spot signatures.

Wherever a common word (an anchor) stands, the next content words form a signature. The
set of signatures follows the prose and hardly notices menus, headers and other frames
around it. Two fingerprints are compared by the Jaccard similarity of their sets; sets
whose lengths already rule out the wanted similarity are never compared.

The start of a text counts as an anchor, so that every text with a content word has a
signature. So does every content word whose hash is a multiple of SPREAD: lists and texts in
other languages, which hold few of the common words, are covered from end to end too, and
one word more or less changes only the signatures around it. Null texts, empty texts and
texts without content words share the empty
fingerprint, which is like itself (1) and unlike others (0). Repeated rows get equal
fingerprints; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyring.llm.words import byte_codes, hash_spans, mix, sorted_distinct, split_words, text_slices

# Common function words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have in is it not of on or that the this to was were which with "
    "au aux ce dans de des du elle en est et il la le les ne ou par pas pour que qui se sur un une "
    "als auch auf aus das dem den der die ein eine im ist mit nicht sich sie und von war zu "
    "al como con del el era es los las lo más no para pero por su una y"
).split()
CHAIN = 2  # content words in a signature
SPREAD = 3  # one content word in so many is an anchor too

_CODES = byte_codes(fold_case=True)
_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _anchor_hashes() -> np.ndarray:
    data = np.frombuffer("".join(ANCHORS).encode(), np.uint8)
    ends = np.cumsum([len(word.encode()) for word in ANCHORS])
    return np.unique(hash_spans(data, np.concatenate([[0], ends[:-1]]), ends, _CODES))


_ANCHORS = _anchor_hashes()


def signatures(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct 32-bit signatures of each text of an Arrow column."""
    for _, data, bounds in text_slices(column):
        words = split_words(data, bounds, _CODES, _INSIDE)
        near = np.minimum(np.searchsorted(_ANCHORS, words.hashes), len(_ANCHORS) - 1)
        anchor = _ANCHORS[near] == words.hashes
        content = np.append(words.hashes[~anchor], np.uint64(0))
        before = np.concatenate([[0], np.cumsum(~anchor)])  # content words before each word
        first = before[words.first]
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
        filling = ~anchor & (mix(words.hashes) % np.uint64(SPREAD) == 0)
        opening = np.flatnonzero(np.diff(first))
        text = np.concatenate([owner[anchor], opening, owner[filling]])
        starts = np.concatenate([before[:-1][anchor], first[opening], before[:-1][filling]])
        seeds = np.concatenate([words.hashes[anchor], np.zeros(len(text) - anchor.sum(), np.uint64)])
        held = starts < first[text + 1]
        text, starts, seeds = text[held], starts[held], seeds[held]
        for step in range(CHAIN):  # a chain may end early with its text
            at = starts + step
            inside = at < first[text + 1]
            seeds = mix(seeds + np.where(inside, content[np.minimum(at, len(content) - 1)], np.uint64(0)))
        keys = sorted_distinct(text.astype(np.uint64) << np.uint64(32) | seeds >> np.uint64(32))
        edges = np.searchsorted(keys, np.arange(1, len(bounds) - 1, dtype=np.uint64) << np.uint64(32))
        yield from np.split(keys.astype(np.uint32), edges)


def likeness(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 without comparing if it can't reach ``least``."""
    small, large = sorted((len(left), len(right)))
    if large == 0:
        return 1.0
    if small < least * large or small == 0:
        return 0.0
    common = small + large - len(np.union1d(left, right))
    return common / (small + large - common)


def fingerprints(docs: DataFrame, columns: dict[str, str], compare: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps each text column to its new name.

    A fingerprint is the base64 text of the sorted signatures. ``compare`` adds columns
    with the likeness of two of the new columns.
    """
    compare = compare or {}
    kept = [name for name in docs.columns if name not in (*columns, *columns.values(), *compare)]
    names = list(columns.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {name: list(signatures(batch.column(len(kept) + at))) for at, name in enumerate(names)}
            prints = [pa.array([base64.b64encode(part.tobytes()).decode() for part in sets[name]], pa.string()) for name in names]
            values = [pa.array([likeness(*pair) for pair in zip(sets[a], sets[b])], pa.float64()) for a, b in compare.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *prints, *values], [*kept, *names, *compare])

    rows = docs.select(*kept, *(F.col(text).cast("string").alias(f"text of {name}") for text, name in columns.items()))
    schema = rows.select(*kept).schema
    for name in names:
        schema = schema.add(name, "string")
    for name in compare:
        schema = schema.add(name, "double")
    return rows.mapInArrow(run, schema)


def _length_class(size: Column, least: float) -> Column:
    """Sets that can reach the similarity ``least`` are in the same or in neighbouring classes."""
    return F.floor(F.log(size) / -math.log(least) + 1e-9).cast("int")


def similar_fingerprints(prints: DataFrame, least: float = 0.8, column: str = "fingerprint") -> DataFrame:
    """Pairs (left, right, likeness) of different fingerprints that are at least so alike.

    Equal fingerprints are joined once. Sets are partitioned by length. Two sets that are
    alike share one of their first signatures, and so only these are joined.
    """
    sets = prints.where(F.length(column) > 0).select(F.col(column).alias("print")).distinct()
    hexed = F.hex(F.unbase64("print"))
    size = (F.length(hexed) / 8).cast("int")
    leading = F.sequence(F.lit(0), size - F.ceil(size * least).cast("int"))
    keyed = sets.withColumn("size", size).withColumn("at", F.explode(leading)).select(
        "print", "size", hexed.substr(F.col("at") * 8 + 1, F.lit(8)).alias("signature"), _length_class(F.col("size"), least).alias("class")
    )
    other = keyed.select(
        F.col("print").alias("other"), F.col("size").alias("other_size"), "signature", F.explode(F.array("class", F.col("class") + 1)).alias("class")
    )
    ordered = (F.col("size") > F.col("other_size")) | (F.col("size") == F.col("other_size")) & (F.col("print") > F.col("other"))
    pairs = keyed.join(other, ["signature", "class"]).where(ordered & (F.col("other_size") >= least * F.col("size")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [[np.frombuffer(base64.b64decode(text), np.uint32) for text in part.to_pylist()] for part in batch.columns]
            found = pa.array([likeness(a, b, least) for a, b in zip(*decoded)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], ["left", "right", "likeness"])

    pairs = pairs.select(F.col("other").alias("left"), F.col("print").alias("right")).distinct()
    return pairs.mapInArrow(run, "left string, right string, likeness double").where(F.col("likeness") >= least)
