"""Collocations: phrases whose words occur together more often than their parts suggest.

Every task counts phrases in a trie of word ids. Below its first word, a phrase lies in a
hash container; a container that grows too large bursts into one per second word. When the
trie is full, its largest subtrees leave it whole, as sorted runs of counted phrases. The
runs are merged by the first two words of their phrases, which keeps a frequent first word
from gathering in one task.

Texts are lower-cased (A-Z), split into pieces at punctuation and line ends, and then into
words at spaces and tabs; a phrase never crosses a piece. Null and empty texts have no
phrases, a null language is ``und``, repeated rows count again, and an empty table gives an
empty result. Other columns are ignored. A text of any length is counted in slices.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyring.llm.joins import lookup
from tallyring.llm.words import small_batches
from tallyring.session import new_run_dir, table

LONGEST = 3  # words in a phrase
LEAST_COUNT = 10
COVERED_PERCENT = 50  # a phrase is dropped if a longer one has this share of its occurrences
TOP = 2_000
NO_LANGUAGE = "und"

TRIE_PHRASES = 1_000_000  # phrases that a task holds
VOCABULARY = 300_000  # words that a task holds
RANGE_BITS = 8  # a container starts with the phrases of 256 first words
BURST = 16_384  # phrases in a container before it bursts into one for each first word
BATCH_WORDS = 500_000
SALTS = 64

# A-Z to a-z, and the bytes that end a piece to a line feed.
_FOLD = bytes(10 if chr(at) in ".,;:!?\n\x0b\x0c\r" else at + 32 if 65 <= at <= 90 else at for at in range(256))


class PhraseTrie:
    """Counts of phrases. A phrase is one integer: the ids of its words, the first one highest.

    A container holds the phrases of a range of first words or, once it has burst, those of
    one first word. It is named by its lowest possible phrase.
    """

    def __init__(self, longest: int, burst: int = BURST):
        bits = 63 // longest
        self.word_shift = bits * (longest - 1)
        self.range_shift = self.word_shift + RANGE_BITS
        self.burst, self.burst_ranges = burst, np.zeros(1 << bits - RANGE_BITS, bool)
        self.containers: dict[int, Counter] = {}

    def __len__(self) -> int:
        return sum(map(len, self.containers.values()))

    def add(self, phrases: np.ndarray) -> None:
        """Count phrases, given in ascending order."""
        ranges = phrases >> self.range_shift
        shift = np.where(self.burst_ranges[ranges], self.word_shift, self.range_shift)
        names = phrases >> shift << shift
        edges = np.flatnonzero(np.diff(names, prepend=-1))
        names, ranges, edges = names[edges].tolist(), ranges[edges].tolist(), [*edges.tolist(), len(phrases)]
        phrases = phrases.tolist()
        for name, part, start, stop in zip(names, ranges, edges, edges[1:]):
            container = self.containers.setdefault(name, Counter())
            container.update(phrases[start:stop])
            if len(container) > self.burst and not self.burst_ranges[part]:
                self.burst_ranges[part] = True
                for phrase, number in self.containers.pop(name).items():
                    self.containers.setdefault(phrase >> self.word_shift << self.word_shift, Counter())[phrase] = number

    def spill(self, left: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out whole containers, the largest first, until at most ``left`` phrases stay."""
        size, taken = len(self), []
        for name in sorted(self.containers, key=lambda name: -len(self.containers[name])):
            if size <= left:
                break
            taken.append(self.containers.pop(name))
            size -= len(taken[-1])
        phrases = np.fromiter(chain.from_iterable(taken), np.int64)
        counts = np.fromiter(chain.from_iterable(part.values() for part in taken), np.int64)
        order = np.argsort(phrases)
        return phrases[order], counts[order]


class PhraseCounter:
    """Counts the phrases of texts, by language, and gives them out as sorted runs.

    A row of a run is a subtree: its ``root`` (the language and, on a line of its own, one
    word or the first two) and ``endings``, the words after these. Endings are lines; a
    count above 1 follows its ending after a tab.
    """

    def __init__(self, longest: int, capacity: int = TRIE_PHRASES, vocabulary: int = VOCABULARY):
        self.longest, self.capacity, self.vocabulary = longest, capacity, vocabulary
        self.bits = 63 // longest
        self.waiting: list[int] = []
        self._start()

    def _start(self) -> None:
        following = count(1).__next__
        self.ids = defaultdict(lambda: defaultdict(following))  # language to word to id; 0 is no word
        self.trie = PhraseTrie(self.longest)

    def read(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        ids = self.ids[lang]
        for piece in text.translate(_FOLD).split(b"\n"):
            self.waiting += map(ids.__getitem__, piece.split())
            self.waiting.append(0)
            if len(self.waiting) >= BATCH_WORDS:
                yield from self.count()
                ids = self.ids[lang]

    def count(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """Move the phrases of the waiting words to the trie, and give out what it can't hold."""
        words = np.array(self.waiting + [0] * self.longest, np.int64)
        self.waiting = []
        size = len(words) - self.longest
        phrases, whole, found = np.zeros(size, np.int64), np.ones(size, bool), []
        for at in range(self.longest):
            part = words[at : at + size]
            whole &= part > 0
            phrases |= part << self.bits * (self.longest - 1 - at)
            found.append(phrases[whole])
        self.trie.add(np.sort(np.concatenate(found)))
        full = last or sum(map(len, self.ids.values())) > self.vocabulary
        if full or len(self.trie) > self.capacity:
            yield from self._subtrees(*self.trie.spill(0 if full else self.capacity // 4))
        if full:  # no phrase is left that uses the ids
            self._start()

    def _subtrees(self, phrases: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = pa.array(np.argsort(np.concatenate([[0], *(list(ids.values()) for ids in self.ids.values())])))
        names = pa.array([None, *chain.from_iterable(self.ids.values())], pa.binary()).cast(pa.string()).take(order)
        langs = pa.array([None, *chain.from_iterable([lang] * len(ids) for lang, ids in self.ids.items())], pa.string()).take(order)
        pairs = phrases >> self.bits * (self.longest - 2)
        edges = np.flatnonzero(np.diff(pairs, prepend=-1))
        for start in range(0, len(edges), 50_000):
            first = edges[start : start + 50_000]
            stop = edges[start + 50_000] if start + 50_000 < len(edges) else len(phrases)
            part, number = phrases[first[0] : stop], counts[first[0] : stop]
            ids = [part >> self.bits * at & (1 << self.bits) - 1 for at in reversed(range(self.longest))]
            words = [names.take(pa.array(word)) for word in ids[2:]] or [pa.array([""] * len(part))]
            number = pc.if_else(pa.array(number > 1), pa.array(number).cast(pa.string()), None)
            ending = pc.binary_join_element_wise(words[0].fill_null(""), *words[1:], " ", null_handling="skip")
            ending = pc.binary_join_element_wise(ending, number, "\t", null_handling="skip")
            endings = pc.binary_join(pa.ListArray.from_arrays(pa.array([*first - first[0], len(part)], pa.int32()), ending), "\n")
            one, two = (word[first - first[0]] for word in ids[:2])
            prefix = pc.binary_join_element_wise(names.take(pa.array(one)), names.take(pa.array(two)), " ", null_handling="skip")
            root = pc.binary_join_element_wise(langs.take(pa.array(one)), prefix, "\n")
            yield pa.RecordBatch.from_arrays([root, endings], ["root", "endings"])


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, a``: how often each phrase of one to ``longest`` words (two or more) occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(longest)
        for batch in small_batches(batches, 100):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                yield from counter.read(lang, text)
        yield from counter.count(last=True)

    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    texts = docs.select(lang, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    runs = texts.mapInArrow(run, "root string, endings string").repartition("root")
    lines = runs.select("root", F.explode(F.split("endings", "\n")).alias("line"))
    number = F.when(F.instr("line", "\t") > 0, F.substring_index("line", "\t", -1).cast("long")).otherwise(1)
    counted = lines.select("root", F.substring_index("line", "\t", 1).alias("ending"), number.alias("a"))
    merged = counted.groupBy("root", "ending").agg(F.sum("a").alias("a")).withColumn("prefix", F.substring_index("root", "\n", -1))
    lang = F.left("root", F.length("root") - F.length("prefix") - 1)
    return merged.select(lang.alias("lang"), F.rtrim(F.concat("prefix", F.lit(" "), "ending")).alias("phrase"), "a")


def association(a: Column, left: Column, right: Column) -> Column:
    """A million times ``a * a / (left * right)``, rounded down exactly for counts below 10^15."""
    a, left, right = (part.cast("decimal(15,0)") for part in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
    least_count: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is a phrase's count and ``n`` that of all words. ``l`` and ``r`` are the counts of
    its two parts where it is cut so that ``score`` (see ``association``) is lowest. A phrase
    that mostly occurs inside a longer one is left out.
    """
    path = new_run_dir(docs.sparkSession, "phrases")
    single = F.instr("phrase", " ") == 0
    phrase_counts(docs, text_col, lang_col, longest).where(single | (F.col("a") >= least_count)).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    totals = counted.where(single).groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = counted.where(F.col("a") >= least_count)

    words = F.split("phrase", " ")
    candidates = frequent.where(~single).withColumn("words", words)
    parts = F.expr("""flatten(transform(sequence(2, size(words)), size -> transform(
        sequence(1, size(words) - size + 1), at -> array_join(slice(words, at, size), ' '))))""")
    inner = candidates.where("size(words) > 2").select("lang", F.explode(F.array_distinct(parts)).alias("part"), "phrase", "a")
    longer = inner.where("part != phrase").groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("longer"))
    free = candidates.join(longer, ["lang", "phrase"], "left")
    free = free.where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"),
    ).checkpoint()
    for side, name in (("left", "l"), ("right", "r")):
        cuts = lookup(cuts, frequent.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    lowest = F.min(F.struct(association(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*best)
    ahead = scored.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(table(spark, tables_dir, "documents").select("lang", "text"))
