"""Language identification by compression.

Each language has a dictionary of raw text. A text is compressed with every dictionary,
and the one that makes it smallest names its language. Long texts are compressed in
blocks, so that the dictionary counts throughout and not just at the start. A narrow
margin between the two best languages rejects the text.

Null texts and texts without a letter have the language ``und``. A tie goes to the
language with more examples. Repeated rows and extra columns don't matter; an empty table
gives an empty result, and without examples every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.session import table

UNKNOWN = "und"
EXAMPLES = 1_024  # texts of each language in its dictionary
DICTIONARY_BYTES = 262_144
BLOCK_BYTES = 4_096
LEVEL = 6
MARGIN = 0.02  # least saving over the next best language, as a share of the size


# ASCII letters in lower case; any other ASCII byte is a space.
_LETTERS = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else 32 for byte in range(256))


def plain(text: bytes) -> bytes:
    """Lower-case words with single spaces: signs and digits tell nothing of the language."""
    return b" ".join(text.translate(_LETTERS).split())


def dictionaries(examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Raw text of each language, the most common first: parts of EXAMPLES texts, chosen by the hash of their id."""
    rows = examples.where(F.col(lang_col).isNotNull() & (F.octet_length(text_col) > 0))
    rows = rows.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("order"), F.col(text_col).alias("text"))
    picked = rows.groupBy("lang", F.pmod("order", F.lit(EXAMPLES)).alias("part")).agg(F.min("order").alias("order"))
    share = DICTIONARY_BYTES // EXAMPLES
    texts = rows.join(F.broadcast(picked.select("lang", "order")), ["lang", "order"])
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    found: dict[str, list[bytes]] = {row["lang"]: [] for row in common}
    middle = F.expr(f"substring(text, greatest(1, (length(text) - {share}) div 2), {share})")
    for row in texts.select("lang", middle.alias("text")).orderBy("lang", "order").collect():
        found[row["lang"]].append(plain(row["text"].encode()))
    return {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in found.items()}


class Sizes:
    """Compressed sizes of texts under each language's dictionary."""

    def __init__(self, raw: dict[str, bytes]):
        self.languages = list(raw)
        self.compressors = []
        for lang in self.languages:
            held = zstandard.ZstdCompressionDict(raw[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False, write_checksum=False)
            )

    def of(self, text: bytes) -> np.ndarray:
        text = plain(text)
        blocks = [text[at : at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
        return np.array([sum(len(each.compress(block)) for block in blocks) for each in self.compressors])


def identify(docs: DataFrame, raw: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    ``lang_pred`` is the best language even where the margin is too narrow to trust.
    """
    model = docs.sparkSession.sparkContext.broadcast(raw)
    added = ("lang_pred", "score", "rejected")
    kept = [name for name in docs.columns if name not in (text_col, *added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Sizes(model.value)
        for batch in batches:
            found = []
            for text in batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist():
                if text is None or not sizes.languages:
                    found.append((UNKNOWN, 0.0, True))
                    continue
                size = sizes.of(text)
                best = int(size.argmin())
                others = np.delete(size, best)
                margin = (others.min() - size[best]) / size[best] if len(others) else 1.0
                found.append((sizes.languages[best], float(1 / np.exp2(8.0 * (size[best] - size)).sum()), bool(margin < MARGIN)))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*kept, *added])

    letters = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    rows = docs.select(*kept, letters.alias("text to identify"))
    schema = rows.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known language."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    raw = dictionaries(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), raw)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
