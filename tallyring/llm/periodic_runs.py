"""Periodic runs: stretches of a text whose words repeat with a fixed period.

Crawled pages often hold a menu, a log line or a sentence over and over. A run is a
longest stretch of words in which words ``period`` places apart are equal. Runs are found
from the suffix array of the words, without comparing places pair by pair:

1. Every interval of the suffix array whose suffixes share their first ``depth`` words is
   a place where a word sequence goes on in different ways. The suffixes of all but its
   largest part are looked up ``depth`` words further on and further back. If that suffix
   lies in the interval too, the sequence stands there twice in a row and ends a run.
2. Each such double is moved back word by word while it stays a double, which gives the
   whole run. Doubles of the same stretch are merged into one run with the least period.

Null texts, empty texts and texts without words have no runs and collapse to an empty
text. Repeated rows get equal results; an empty table gives an empty result. Existing
columns named like the new ones are replaced. Texts are never cut: a task needs memory for
its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyring.llm.words import Words, byte_codes, mix, not_space, small_batches, split_words, text_slices

LEAST_WORDS = 24
LEAST_REPEATS = 3
RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))

_CODES, _INSIDE = byte_codes(fold_case=False), not_space()


class Runs(NamedTuple):
    """Runs of some texts, by text and start: text number, first word, words and period."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def block_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of the blocks of 1, 2, 4, ... values from each place on; equal blocks share a rank.

    The last ranks are all different and order the suffixes.
    """
    _, inverse, count = np.unique(codes, return_inverse=True, return_counts=True)
    before = np.cumsum(count) - count
    ranks = [before[inverse]]
    shared, width = np.flatnonzero(count[inverse] > 1), 1
    while len(shared):
        rank = ranks[-1].copy()
        ahead = np.minimum(shared + width, len(codes) - 1)
        own = rank[shared]
        key = own * len(codes) + rank[ahead]
        order = np.argsort(key, kind="stable")
        shared, own, key = shared[order], own[order], key[order]
        place = np.arange(len(shared))
        new = np.diff(key, prepend=-1) != 0
        block = np.maximum.accumulate(np.where(new, place, 0))
        group = np.maximum.accumulate(np.where(np.diff(own, prepend=-1) != 0, place, 0))
        rank[shared] = own + block - group
        ranks.append(rank)
        alone = new & np.append(new[1:], True)
        shared, width = np.sort(shared[~alone]), 2 * width
    return ranks


def _smaller_before(values: np.ndarray) -> np.ndarray:
    """For each positive value the nearest place before it with a smaller one; ``values[0]`` is 0."""
    found = np.maximum(np.arange(len(values)) - 1, 0)
    open_ = np.flatnonzero(values)
    while len(open_):
        at = found[open_]
        further = values[at] >= values[open_]
        open_ = open_[further]
        found[open_] = found[at[further]]
    return found


def _shared_prefixes(ranks: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """Words that each suffix shares with the one before it in suffix order."""
    shared = np.zeros(len(suffixes), np.int64)
    at = np.flatnonzero(np.diff(ranks[0][suffixes], prepend=-1) == 0)
    left, right = suffixes[at - 1], suffixes[at]
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][left] == ranks[level][right]).astype(np.int64) << level
        left, right = left + step, right + step
        shared[at] += step
    return shared


def _smaller_parts(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """The places in suffix order that lie in all but the largest part of each interval.

    Returns them with the depth and the bounds of their interval.
    """
    inner = np.flatnonzero(shared)
    low = _smaller_before(shared)[inner]
    high = len(shared) - _smaller_before(np.append(shared, 0)[::-1])[len(shared) - inner]
    order = np.lexsort((inner, high, low))
    inner, low, high = inner[order], low[order], high[order]
    new = (np.diff(low, prepend=-1) != 0) | (np.diff(high, prepend=-1) != 0)
    last = np.append(new[1:], True)[: len(new)]
    interval = np.cumsum(new) - 1
    starts = np.concatenate([np.where(new, low, np.roll(inner, 1)), inner[last]])
    ends = np.concatenate([inner, high[last]])
    interval = np.concatenate([interval, interval[last]])
    by_size = np.lexsort((starts - ends, interval))
    rest = by_size[np.diff(interval[by_size], prepend=-1) == 0]
    size = ends[rest] - starts[rest]
    place = np.arange(size.sum()) + np.repeat(starts[rest] - np.cumsum(size) + size, size)
    of = np.repeat(interval[rest], size)
    return place, shared[inner[new]][of], low[new][of], high[new][of]


def find_runs(words: Words, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> Runs:
    """All runs of at least so many words and repeats (two or more)."""
    texts, total = len(words.first) - 1, len(words.hashes)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(texts), count)
    # One sequence of all texts, each closed by a value of its own. Words of different texts differ.
    codes = mix(np.arange(total + texts, dtype=np.uint64))
    at = np.arange(total) + owner
    codes[at] = mix(words.hashes + mix(owner.astype(np.uint64) + np.uint64(1 << 40)))
    ranks = block_ranks(codes)
    suffixes = np.empty(len(codes), np.int64)
    suffixes[ranks[-1]] = np.arange(len(codes))

    place, depth, low, high = _smaller_parts(_shared_prefixes(ranks, suffixes))
    here, end = suffixes[place], len(codes) - 1
    doubles = []
    for first in (here, here - depth):
        other = np.where(first == here, here + depth, first)
        rank = ranks[-1][np.clip(other, 0, end)]
        inside = (other >= 0) & (other <= end) & (rank >= low) & (rank < high)
        first, width = first[inside], depth[inside]
        closing = codes[first] != codes[first + 2 * width]
        doubles.append((first[closing], width[closing]))
    first, period = (np.concatenate(part) for part in zip(*doubles))

    start = first.copy()
    for level in range(len(ranks) - 1, -1, -1):
        back = start - (1 << level)
        inside = np.maximum(back, 0)
        start = np.where((back >= 0) & (ranks[level][inside] == ranks[level][inside + period]), back, start)
    length = first + 2 * period - start
    long = length >= np.maximum(least_words, least_repeats * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[new], length[new], period[new]
    text = np.searchsorted(words.first[1:] + np.arange(1, texts + 1), start, "right")
    start = start - words.first[text] - text
    order = np.lexsort((period, start, text))
    return Runs(text[order], start[order], length[order], period[order])


def _joined(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    starts, size = words.starts[kept], words.ends[kept] - words.starts[kept] + 1
    ends = np.cumsum(size)
    letters = np.arange(size.sum()) + np.repeat(starts - ends + size, size)
    letters = data[np.minimum(letters, max(len(data) - 1, 0))]
    letters[ends - 1] = 32
    before = np.concatenate([[0], np.cumsum(kept)])[words.first]
    bounds = np.concatenate([[0], ends])[before]
    last = bounds[1:][np.diff(before) > 0] - 1  # no space after a text's last word
    letters = np.delete(letters, last)
    bounds = bounds - np.concatenate([[0], np.cumsum(np.diff(before) > 0)])
    offsets, letters = (pa.py_buffer(np.ascontiguousarray(part)) for part in (bounds.astype(np.int64), letters))
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, offsets, letters]).cast(pa.string())


def _collapse(column: pa.Array, least_words: int, least_repeats: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """For each slice of a text column: the texts' runs, and the texts with each run's repeats dropped."""
    for _, data, bounds in text_slices(column):
        words = split_words(data, bounds, _CODES, _INSIDE)
        runs = find_runs(words, least_words, least_repeats)
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        first = words.first[runs.text] + runs.start
        np.add.at(cover, first + runs.period, 1)
        np.add.at(cover, first + runs.length, -1)
        offsets = np.searchsorted(runs.text, np.arange(len(bounds)))
        parts = [pa.array(part, pa.int64()) for part in (runs.start, runs.length, runs.period)]
        found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
        yield found, _joined(data, words, np.cumsum(cover)[:-1] == 0)


def collapse_runs(
    docs: DataFrame, text_col: str = "text", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS
) -> DataFrame:
    """Replace the text by ``runs`` (start, length and period in words, by start) and ``collapsed``.

    ``collapsed`` keeps of each run its first period only; words are joined by one space.
    """
    kept = [name for name in docs.columns if name not in (text_col, "runs", "collapsed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            row = 0
            for runs, collapsed in _collapse(batch.column(len(kept)), least_words, least_repeats):
                columns = [column.slice(row, len(runs)) for column in batch.columns[: len(kept)]]
                yield pa.RecordBatch.from_arrays([*columns, runs, collapsed], [*kept, "runs", "collapsed"])
                row += len(runs)

    rows = docs.select(*kept, F.col(text_col).cast("string").alias("text to collapse"))
    return rows.mapInArrow(run, rows.select(*kept).schema.add("runs", RUNS).add("collapsed", "string"))


def run_digests(runs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: its number of runs, its most repeated run, and digests of runs and collapsed text."""
    more = "x.length * y.period > y.length * x.period"
    less = "x.length * y.period < y.length * x.period"
    most = F.expr(f"""try_element_at(array_sort(runs, (x, y) -> CASE
        WHEN {more} THEN -1 WHEN {less} THEN 1 WHEN x.start < y.start THEN -1 WHEN x.start > y.start THEN 1
        WHEN x.period < y.period THEN -1 WHEN x.period > y.period THEN 1 ELSE 0 END), 1)""")
    lines = F.expr(r"array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\n')), '')")
    rows = runs.withColumn("most", most)
    return rows.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
