"""Exact BPE encoding and decoding of whole texts with a public tokenizer file.

A text falls apart into units that the tokenizer never merges across (words, single
digits, runs of punctuation). Each distinct unit is encoded once per task and the
texts' ids are put together from them. A unit too long to encode at once, such as
prose without spaces, is encoded as a tree: its halves are encoded in parallel, and
around each join growing windows are encoded again until they agree with both sides.

Null and empty texts have no ids and decode to an empty text. Special-token strings
inside a text become special tokens, as the tokenizer has it. The order of rows,
repeated rows and extra columns do not matter; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from tallyring.llm.words import byte_codes, hash_spans, small_batches, text_slices
from tallyring.session import table

TOKENIZER_FILE = "word_bpe_49k.json"
SLICE_BYTES = 1_000_000
LEAF_CHARS = 1_024
WINDOW_CHARS = 16
KNOWN_UNITS = 2_000_000

_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_BREAK = "\x01"


def _byte_kinds() -> np.ndarray:
    """Kind of each byte; apostrophes, controls and most non-ASCII bytes are _OTHER."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[33:127] = _SIGN
    kinds[[*range(65, 91), *range(97, 123)]] = _LETTER
    kinds[48:58] = _DIGIT
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    kinds[ord("'")] = _OTHER
    return kinds


_KINDS, _CODES = _byte_kinds(), byte_codes(fold_case=True)


def _unit_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the units. No merge and no normalisation crosses their edges."""
    kinds = _KINDS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # accented Latin letters, but for two signs
    lead = lead[~np.isin(data[lead + 1], (0x97, 0xB7))]
    kinds[lead] = kinds[lead + 1] = _LETTER
    before = np.empty_like(kinds)
    before[:1], before[1:] = _SPACE, kinds[:-1]
    before[bounds[bounds < len(data)]] = _SPACE
    plain = (kinds != _OTHER) & (before != _OTHER)
    begins = (kinds != _SPACE) & ((before == _SPACE) | plain & ((kinds != before) | (kinds == _DIGIT)))
    starts = np.flatnonzero(begins)
    # A unit ends where the next begins, at a space, or at its text's end.
    stops = begins | (kinds == _SPACE)
    stops[bounds[bounds < len(data)]] = True
    stops = np.append(np.flatnonzero(stops), len(data))
    return starts, stops[np.searchsorted(stops, starts, "right")]


class Encoder:
    """A tokenizer with the units it has encoded so far."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.break_id = self._ids(_BREAK)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        """Encode new units: short ones together with a break between them, others alone."""
        alone = [len(unit) > LEAF_CHARS or _BREAK in unit for unit in units]
        joined = f" {_BREAK} ".join(unit for unit, apart in zip(units, alone) if not apart)
        ids = np.array(self._ids(joined), np.uint32)
        parts = iter(np.split(ids, np.flatnonzero(ids == self.break_id[0])) if len(self.break_id) == 1 else ())
        found, opened = [], False
        for unit, apart in zip(units, alone):
            if apart:
                found.append(np.array(self.encode_unsplit(unit), np.uint32))
            else:
                part = next(parts)
                found.append(part[1:] if opened else part)
                opened = True
        count = np.array([len(part) for part in found], np.int64)
        first = np.cumsum(count) - count + len(self.ids)
        self.ids = np.concatenate([self.ids, *found])
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.first, self.count = np.insert(self.first, at, first[order]), np.insert(self.count, at, count[order])

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    @staticmethod
    def _groups(encoded: Encoding, at: int = 0) -> list[tuple[int, int, tuple[int, ...]]]:
        """(start, stop, ids) of the least pieces of a text that the ids tell apart."""
        groups: list[tuple[int, int, tuple[int, ...]]] = []
        for token, (start, stop) in zip(encoded.ids, encoded.offsets):
            if groups and start + at < groups[-1][1]:
                last = groups.pop()
                groups.append((last[0], max(last[1], stop + at), (*last[2], token)))
            else:
                groups.append((start + at, stop + at, (token,)))
        return groups

    def encode_unsplit(self, text: str) -> list[int]:
        """Encode a long text as a tree of halves, each join mended by re-encoding."""
        cuts, places = [0], [(0, len(text))]
        while places:
            start, stop = places.pop()
            middle = (start + stop) // 2
            near = [at for at in range(middle, min(middle + WINDOW_CHARS, stop)) if _may_cut(text, at)]
            if stop - start > LEAF_CHARS and near:
                cuts.append(near[0])
                places += [(start, near[0]), (near[0], stop)]
        if len(cuts) == 1 or "'" in text:  # contractions depend on what stands before them
            return self._ids(text)
        cuts = sorted(cuts) + [len(text)]
        parts = self.tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        leaves = [self._groups(part, start) for part, start in zip(parts, cuts)]
        while len(leaves) > 1:
            pairs = [leaves[at : at + 2] for at in range(0, len(leaves), 2)]
            leaves = [self._join(text, *pair) if len(pair) == 2 else pair[0] for pair in pairs]
        return [token for _, _, ids in leaves[0] for token in ids]

    def _join(self, text: str, left: list, right: list) -> list:
        start, middle, stop = left[0][0], right[0][0], right[-1][1]
        reach = WINDOW_CHARS
        while True:
            begin = max((group[0] for group in left if group[0] <= middle - reach), default=start)
            end = min((group[1] for group in right if group[1] >= middle + reach), default=stop)
            window = self._groups(self.tokenizer.encode(text[begin:end], add_special_tokens=False), begin)
            if begin == start and end == stop:
                return window
            places = {group: at for at, group in enumerate(window)}
            # The last piece of the left side and the first of the right side that the window has too.
            head = next((at for at in range(len(left) - 1, -1, -1) if left[at] in places), None) if begin > start else -1
            tail = next((at for at, group in enumerate(right) if group in places and group[1] < end), None) if end < stop else len(right)
            if head is not None and tail is not None:
                since = places[left[head]] + 1 if head >= 0 else 0
                until = places[right[tail]] if tail < len(right) else len(window)
                if since <= until:
                    return left[: head + 1] + window[since:until] + right[tail:]
            reach *= 2

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of an Arrow column, in order."""
        for _, data, bounds in text_slices(column, SLICE_BYTES):
            starts, ends = _unit_spans(data, bounds)
            codes, keys = pd.factorize(hash_spans(data, starts, ends, _CODES))
            keys = keys.astype(np.uint64)
            if len(self.keys) + len(keys) > KNOWN_UNITS:
                self._forget()
            known = np.isin(keys, self.keys, assume_unique=True)
            if not known.all():
                sample = np.zeros(len(keys), np.int64)
                sample[codes[::-1]] = np.arange(len(codes))[::-1]
                raw, fresh = data.tobytes(), sample[~known]
                units = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist())]
                self._learn(keys[~known], units)
            at = np.searchsorted(self.keys, keys)
            count, first = self.count[at][codes], self.first[at][codes]
            past = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.arange(past[-1]) + np.repeat(first - past[:-1], count)]
            edges = past[np.searchsorted(starts, bounds)]
            special = self._special_rows(data, bounds)
            for row in range(len(bounds) - 1):
                if row in special:
                    text = data[bounds[row] : bounds[row + 1]].tobytes().decode("utf-8", "replace")
                    yield np.array(self._ids(text), np.uint32)
                else:
                    yield ids[edges[row] : edges[row + 1]]

    def _special_rows(self, data: np.ndarray, bounds: np.ndarray) -> set[int]:
        raw, rows = data.tobytes(), set()
        for token in map(str.encode, self.special):
            at = raw.find(token)
            while at >= 0:
                rows.add(int(np.searchsorted(bounds, at, "right")) - 1)
                at = raw.find(token, at + 1)
        return rows


def _may_cut(text: str, at: int) -> bool:
    """Whether both neighbours are letters that normalisation leaves alone."""
    pair = text[at - 1 : at + 1]
    return len(pair) == 2 and all(
        unicodedata.category(char) in ("Ll", "Lo") and unicodedata.decomposition(char) == "" and not "ᄀ" <= char <= "ᇿ"
        for char in pair
    )


_ENCODERS: dict[str, Encoder] = {}


def encoder(model: str) -> Encoder:
    """This Python process's encoder for a tokenizer's JSON; it keeps the units it knows."""
    if model not in _ENCODERS:
        _ENCODERS[model] = Encoder(model)
    return _ENCODERS[model]


def read_tokenizer(path: str | None = None) -> str:
    """JSON of a tokenizer file; by default TOKENIZER_FILE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None, decode: bool = False) -> DataFrame:
    """``docs`` without the text, with ``ids`` (little-endian unsigned 32-bit integers).

    ``tokenizer`` is the path of a tokenizer file, read by the driver alone. With
    ``decode``, a column ``decoded`` has the ids' text. Columns of ``docs`` with these
    names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    added = ["ids", "decoded"][: 1 + decode]
    kept = [name for name in docs.columns if name not in (text_col, *added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model.value)
        for batch in small_batches(batches):
            ids = list(coder.encode(batch.column(batch.num_columns - 1)))
            columns = [pa.array([part.tobytes() for part in ids], pa.binary())]
            if decode:
                columns.append(pa.array([coder.decode(part) for part in ids], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*kept, *added])

    rows = docs.select(*kept, F.col(text_col).cast("string").alias("text to encode"))
    schema = rows.select(*kept).schema.add("ids", "binary")
    return rows.mapInArrow(run, schema.add("decoded", "string") if decode else schema)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their decoded text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode(docs, decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
