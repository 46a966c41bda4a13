"""Similarity join of texts on word shingles by chosen paths.

Texts are sets of five-word shingles; two texts are linked if their sets have a
Jaccard similarity of at least 0.8. The join works in two steps:

1. Chosen-path join over min-hash sketches. Sampled sketch places split the texts
   recursively: a bucket holds the texts that agree on every place chosen on its path.
   Small buckets are compared by brute force. The runs repeat with other places until
   pairs at the threshold are found with the target recall. Tasks split the buckets that
   they can hold; only larger ones are split by further shuffles. This links texts into
   candidate groups.
2. Exact comparison inside each candidate group, in blocks of bounded size, so that a
   large group spreads over many tasks. No pair is ever written as a row.

Equal sets are joined once, whatever the number of copies. Texts of fewer than five
words are one shingle; null texts, empty texts and texts without words equal each
other. Repeated rows and repeated ids are copies. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.llm.words import byte_codes, mix, not_space, small_batches, sorted_distinct, split_words, text_slices
from tallyring.session import new_run_dir, table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
PLACES = 64  # values of a sketch
SKETCH = np.uint16
SLACK = 0.2  # sketches err by 0.05 at the threshold (one standard deviation)
BUCKET = 500  # texts compared by brute force at once
DEPTH = 5  # texts that agree on so many places sampled in a row are linked without comparing sketches
HELD = 50_000  # texts of a bucket that a task splits by itself
WIDE = 2  # places that a larger bucket is split on
SHUFFLES = 4  # splits of larger buckets until the rest is linked without comparing sketches
BLOCK_SHINGLES = 200_000
BLOCK_SETS = 3_000
TILE = 500  # sets compared at once

_CODES, _INSIDE = byte_codes(fold_case=False), not_space()
_RANDOM = np.random.default_rng(5_381)
_FACTORS = _RANDOM.integers(0, 2**31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _RANDOM.integers(0, 2**32, PLACES, dtype=np.uint32)


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of a text column: sorted distinct 32-bit shingles, and each text's first."""
    for _, data, bounds in text_slices(column):
        found = split_words(data, bounds, _CODES, _INSIDE)
        count = np.diff(found.first)
        sums = found.hashes.copy()
        for step in range(1, words):
            sums[:-step or None] = sums[:-step] * np.uint64(0x9E3779B97F4A7C15) + found.hashes[step:] if len(sums) > step else sums[:-step]
        text = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(text)) - found.first[:-1][text]
        whole = place <= np.maximum(count - words, 0)[text]
        short = np.flatnonzero((count > 0) & (count < words))
        for row in short:  # the window would run into the next text
            value = np.uint64(0)
            for part in found.hashes[found.first[row] : found.first[row + 1]]:
                value = np.uint64((int(value) * 0x9E3779B97F4A7C15 + int(part)) % 2**64)
            sums[found.first[row]] = value
        keys = sorted_distinct(text[whole].astype(np.uint64) << np.uint64(32) | mix(sums[whole]) >> np.uint64(32))
        yield keys.astype(np.uint32), np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(32))


def sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Min-hash sketch of each non-empty set: the least value under PLACES hash functions."""
    result = np.zeros((len(first) - 1, PLACES), SKETCH)
    full = np.flatnonzero(np.diff(first))
    for place in range(PLACES if len(full) else 0):
        values = shingles * _FACTORS[place] ^ _TERMS[place]
        values = values * np.uint32(0x85EBCA6B)
        result[full, place] = mix(np.minimum.reduceat(values, first[full]).astype(np.uint64))
    return result


def _read_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, key of its set, the set and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets, signs = [], []
            for shingles, first in shingle_sets(batch.column(1)):
                signs += [row.tobytes() for row in sketches(shingles, first)]
                sets += [shingles[a:b].tobytes() for a, b in zip(first, first[1:])]
            keys = [hashlib.blake2b(part, digest_size=16).digest() for part in sets]
            columns = [batch.column(0), *(pa.array(part, pa.binary()) for part in (keys, sets, signs))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "shingles", "sketch"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("id").schema.add("key", "binary").add("shingles", "binary").add("sketch", "binary")
    return rows.mapInArrow(run, schema)


def runs_needed(found: float, recall: float) -> int:
    """Runs until a pair is found with the target recall, if each run finds it with the chance ``found``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


TRIES = runs_needed(SIMILARITY**DEPTH, 0.9)  # ways in which a task splits a bucket
RUNS = runs_needed(SIMILARITY * 0.9, RECALL)


def _children(nodes: np.ndarray, signs: np.ndarray, run: int) -> np.ndarray:
    """The bucket below each text's bucket that it falls into in a run. Runs choose different places."""
    seeds = mix(nodes.view(np.uint64) + np.uint64(1))
    places = (seeds + np.uint64(11 * run)) % np.uint64(PLACES)
    return mix(seeds + (places << np.uint64(32)) + signs[np.arange(len(signs)), places.astype(np.int64)]).view(np.int64)


def _split(rows: DataFrame, runs: int) -> DataFrame:
    """Split buckets: (node, key, sketch) to the (node, key) rows of the buckets below."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, signs = batch.column(0).to_numpy(), _matrix(batch.column(2))
            for at in range(runs):
                yield pa.RecordBatch.from_arrays([pa.array(_children(nodes, signs, at)), batch.column(1)], ["node", "key"])

    return rows.mapInArrow(run, "node long, key binary")


def _matrix(column: pa.Array) -> np.ndarray:
    """Sketches of an Arrow column as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), SKETCH).reshape(len(column), PLACES)


def _groups(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[pa.Table]:
    """Runs of rows that agree on their first ``columns`` columns, from sorted batches."""
    held: list[pa.Table] = []
    for batch in batches:
        part = pa.Table.from_batches([batch])
        if part.num_rows == 0:
            continue
        edges = np.zeros(part.num_rows - 1, bool)
        for at in range(columns):
            values = part.column(at).to_numpy()
            edges |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(edges) + 1).tolist(), part.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            piece = part.slice(start, stop - start)
            if held and any(held[-1].column(at)[0] != piece.column(at)[0] for at in range(columns)):
                yield pa.concat_tables(held)
                held = []
            held.append(piece)
    if held:
        yield pa.concat_tables(held)


def _connected(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's group, from a symmetric matrix of links."""
    labels = np.arange(len(linked))
    while True:
        least = labels.copy()
        for start in range(0, len(linked), TILE):
            rows = slice(start, start + TILE)
            least[rows] = np.minimum(labels[rows], np.where(linked[rows], labels, len(linked)).min(axis=1))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def _joined(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The same from a list of links."""
    labels = np.arange(size)
    while True:
        least = labels.copy()
        np.minimum.at(least, left, labels[right])
        np.minimum.at(least, right, labels[left])
        np.minimum.at(least, labels, least)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def _link_bucket(node: int, signs: np.ndarray) -> np.ndarray:
    """The first member of each member's group among the texts of one bucket."""
    left, right = [], []
    waiting = [(np.arange(len(signs)), node, 0)]
    while waiting:
        members, name, depth = waiting.pop()
        if len(members) <= BUCKET:
            own = signs[members]
            same = np.zeros((len(own), len(own)), np.uint8)
            for place in range(PLACES):
                same += own[:, place, None] == own[None, :, place]
            first = _connected(same >= (SIMILARITY - SLACK) * PLACES)
        elif depth == DEPTH:
            first = np.zeros(len(members), np.int64)
        else:
            for run in range(1 if depth else TRIES):
                below = _children(np.full(len(members), name), signs[members], run)
                order = np.argsort(below, kind="stable")
                parts = np.split(order, np.flatnonzero(np.diff(below[order])) + 1)
                waiting += [(members[part], int(below[part[0]]), depth + 1) for part in parts if len(part) > 1]
            continue
        left.append(members)
        right.append(members[first])
    return _joined(len(signs), np.concatenate(left), np.concatenate(right)) if left else np.arange(len(signs))


def _link_buckets(rows: DataFrame) -> DataFrame:
    """Links (key, other) that connect the similar sketches of each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _groups(batches, 1):
            first = _link_bucket(bucket.column(0)[0].as_py(), _matrix(bucket.column(2).combine_chunks()))
            linked = np.flatnonzero(first != np.arange(len(first)))
            if len(linked):
                keys = bucket.column(1).combine_chunks()
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(linked)), keys.take(pa.array(first[linked]))], ["key", "other"])

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(run, "key binary, other binary")


def candidate_links(sets: DataFrame) -> DataFrame:
    """Chosen-path join of (key, sketch) rows: links that connect probable near duplicates."""
    spark = sets.sparkSession
    rows, links = _split(sets.select(F.lit(0).cast("long").alias("node"), "key", "sketch"), RUNS), None
    for level in range(SHUFFLES + 1):
        path = new_run_dir(spark, "chosen-paths")
        sizes = rows.groupBy("node").count().where("count > 1")
        # Most texts are alone in their buckets; only the others' sketches are shuffled.
        rows.join(sizes, "node").join(sets, "key").select("node", "key", "sketch", "count").write.parquet(path)
        stored = spark.read.parquet(path)
        found, large = _link_buckets(stored.where(F.col("count") <= HELD)), stored.where(F.col("count") > HELD)
        links = found if links is None else links.union(found)
        if large.isEmpty():
            break
        if level == SHUFFLES:
            first = large.groupBy("node").agg(F.min("key").alias("other"))
            links = links.union(large.join(first, "node").where("key != other").select("key", "other"))
        rows = _split(large, WIDE)
    return links.distinct()


def connect(links: DataFrame) -> DataFrame:
    """Groups of linked keys: (key, root), the root being the group's least key.

    Alternates between linking every key's greater neighbours to its least one and
    linking its lesser neighbours likewise, until nothing changes. Each round is a
    checkpoint in the shared folder.
    """
    pairs = links.select(F.greatest("key", "other").alias("key"), F.least("key", "other").alias("other"))
    pairs = pairs.where("key != other").distinct().checkpoint()
    seen = None
    while True:
        both = pairs.union(pairs.select(F.col("other").alias("key"), F.col("key").alias("other")))
        least = both.groupBy("key").agg(F.min("other").alias("least")).select("key", F.least("key", "least").alias("least"))
        pairs = both.join(least, "key").where("other > key").select(F.col("other").alias("key"), F.col("least").alias("other"))
        pairs = pairs.distinct()
        least = pairs.groupBy("key").agg(F.min("other").alias("least"))
        joined = pairs.join(least, "key")
        lower = joined.where("other != least").select(F.col("other").alias("key"), F.col("least").alias("other"))
        pairs = lower.union(least.select("key", F.col("least").alias("other"))).distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("key", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select("key", F.col("other").alias("root"))
        seen = state


def _compare_exactly(rows: DataFrame) -> DataFrame:
    """Exact comparison of (root, left, right, block, key, copies, shingles) rows by block pair.

    Returns the number of linked documents per key and block pair, and a key that it is
    connected to there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            if group.num_rows < 2:
                continue
            block, keys = group.column(3).to_numpy(), group.column(4).to_pylist()
            copies = group.column(5).to_numpy()
            sets = [np.frombuffer(part, np.uint32) for part in group.column(6).to_pylist()]
            linked = _similar(sets)
            if group.column(1)[0] != group.column(2)[0]:  # links within a block are counted with that block
                linked &= block[:, None] != block[None, :]
            links, first = linked @ copies, _connected(linked)
            at = np.flatnonzero(links)
            columns = [[keys[x] for x in at], [keys[x] for x in first[at]], links[at]]
            kinds = [pa.binary(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["key", "other", "links"])

    parts = ["root", "left", "right"]
    return rows.repartition(*parts).sortWithinPartitions(*parts).mapInArrow(run, "key binary, other binary, links long")


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which of some sets are similar, each pair compared exactly."""
    sizes = np.array([len(part) for part in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    owner, code = owner[shared], code[shared]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    code = np.cumsum(np.diff(code, prepend=code[:1]) != 0)
    values = int(code[-1]) + 1 if len(code) else 0
    width = max(256, 4_000_000 // len(sets))
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, values, width):
        a, b = np.searchsorted(code, [start, start + width])
        held = np.zeros((len(sets), min(width, values - start)), np.float32)
        held[owner[a:b], code[a:b] - start] = 1
        for top in range(0, len(sets), TILE):
            common[top : top + TILE] += held[top : top + TILE] @ held.T
    linked = np.zeros(common.shape, bool)
    for top in range(0, len(sets), TILE):
        rows = slice(top, top + TILE)
        linked[rows] = common[rows] >= SIMILARITY * (sizes[rows, None] + sizes[None, :] - common[rows]) - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``class_id`` and ``n_links``.

    Linked documents, directly or through others, share a class, which is named by its
    least id. ``n_links`` is the number of other documents that a document is linked to,
    its exact copies included.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "shingle-sets")
    _read_sets(docs, id_col, text_col).write.parquet(path)
    stored = spark.read.parquet(path)
    path = new_run_dir(spark, "distinct-sets")
    distinct = stored.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("least_id"), F.min("sketch").alias("sketch"))
    distinct.write.parquet(path)
    distinct = spark.read.parquet(path)
    groups = connect(candidate_links(distinct.where(F.col("key") != _key(b"")).select("key", "sketch")))
    members = groups.union(groups.select(F.col("root").alias("key"), "root").distinct())
    members = members.join(distinct.select("key", "copies"), "key")
    shingles = stored.select("key", "shingles").join(members.select("key"), "key", "left_semi").dropDuplicates(["key"])
    members = members.join(shingles, "key").withColumn("size", F.octet_length("shingles") / 4)
    blocks = F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int")
    blocks = members.groupBy("root").agg(blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    spread = (
        members.join(blocks, "root")
        .withColumn("block", own)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("root").alias("root"), F.least("block", "partner").alias("left"),
            F.greatest("block", "partner").alias("right"), "block", "key", "copies", "shingles",
        )
    )
    path = new_run_dir(spark, "exact-links")
    _compare_exactly(spread).write.parquet(path)
    links = spark.read.parquet(path)
    classes = connect(links.select("key", "other"))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    named = (
        distinct.select("key", "copies", "least_id").join(classes, "key", "left").join(counted, "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    least = named.groupBy("root").agg(F.min("least_id").alias("class_id"))
    named = named.join(least, "root").select(
        "key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return stored.select("id", "key").join(named, "key").select(F.col("id").alias(id_col), "class_id", "n_links")


def _key(shingles: bytes) -> Column:
    return F.lit(hashlib.blake2b(shingles, digest_size=16).digest())


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))
