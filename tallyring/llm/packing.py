"""Packs tokenized documents into training sequences of a fixed length.

Bounded-space online best-fit: each task keeps a fixed number of open sequences and
puts every piece into the fullest one that still has room. A bitset keyed by free
space finds it at once. When no open sequence has room and all places are taken, the
fullest is closed and a new one opened. Only documents longer than a sequence are
cut; their full pieces fill sequences of their own.

Null and empty texts hold just the end token. An empty table gives an empty result.
Repeated rows are packed each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.llm.bpe import encoder, read_tokenizer
from tallyring.llm.words import small_batches
from tallyring.session import table

SEQUENCE_TOKENS = 4_096
OPEN_SEQUENCES = 512
END_ID = 1
ADDED = ("piece", "start", "length", "ids", "sequence_id", "offset")


class Packer:
    """Places pieces into at most ``places`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, places: int, first_sequence: int = 0):
        self.capacity, self.places, self.next_sequence = capacity, places, first_sequence
        self.open = 0
        self.free = 0  # bit n is set if some open sequence has room for exactly n tokens
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset there."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.open == self.places:
                self._take((self.free & -self.free).bit_length() - 1)
            room, sequence = self.capacity, self.next_sequence
            self.next_sequence += 1
        left = room - length
        if left:
            self.by_room[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - room

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.free ^= 1 << room
        self.open -= 1
        return sequence


def pack(
    docs: DataFrame,
    text_col: str = "text",
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    places: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row per piece: the columns of ``docs`` but the text, and ADDED.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers. Columns
    of ``docs`` named like an added one are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    kept = [name for name in docs.columns if name not in (text_col, *ADDED)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(model.value), np.array([END_ID], np.uint32)
        packer = Packer(capacity, places, TaskContext.get().partitionId() << 40)
        for batch in small_batches(batches):
            rows, pieces = [], []
            for row, ids in enumerate(coder.encode(batch.column(batch.num_columns - 1))):
                ids = np.concatenate([ids, end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append(row)
                    pieces.append((piece, start, len(part), part.tobytes(), *packer.add(len(part))))
            columns = [column.take(pa.array(rows, pa.int64())) for column in batch.columns[:-1]]
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            values = zip(*pieces) if pieces else [()] * len(kinds)
            columns += [pa.array(list(value), kind) for value, kind in zip(values, kinds)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *ADDED])

    rows = docs.select(*kept, F.col(text_col).cast("string").alias("text to pack"))
    schema = rows.select(*kept).schema
    for name, kind in zip(ADDED, ("integer", "long", "long", "binary", "long", "long")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pack(docs).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
