"""Rebuilds conversations from their event log and renders them as training text.

A log row is an event of a turn: ``start`` opens it with a role, ``delta`` adds streamed
text, ``edit`` replaces its text, ``regenerate`` clears it for new deltas. An edit or a
regeneration also discards the later turns that it was made after. What remains is
rendered with marks around each turn; control strings inside texts are escaped, and so
the rendered text can be read back exactly.

Null texts and roles are empty. A turn without a ``start`` keeps its deltas and has an
empty role. Events with equal sequence numbers are ordered by their text. A null
conversation id is one more conversation. An empty log gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
# Strings that chat templates give a meaning to.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|")
TRAINED_ROLE = "assistant"

_CONTROL = r"([<\[])(?=/?s>|/?INST\]|</?SYS>>|\|)"


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of a log (conv_id, seq, turn, op, role, text)."""
    turn = Window.partitionBy("conv_id", "turn")
    renews = F.col("op").isin("start", "edit", "regenerate")
    rows = log.withColumn("renewed", F.max(F.when(renews, F.col("seq"))).over(turn))
    live = F.col("renewed").isNull() | (F.col("seq") >= F.col("renewed"))
    parts = F.sort_array(F.collect_list(F.when(live, F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))))
    turns = rows.groupBy("conv_id", "turn").agg(
        F.coalesce(F.max_by("role", F.when(F.col("op") == "start", F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, lambda part: part["text"]), "").alias("text"),
        F.coalesce(F.max("renewed"), F.min("seq")).alias("renewed"),
        F.max(F.when(F.col("op").isin("edit", "regenerate"), F.col("seq"))).alias("changed"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    cut = F.max("changed").over(earlier)
    return turns.withColumn("cut", cut).where("cut is null or cut < renewed").select("conv_id", "turn", "role", "text")


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and double those that were there."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame) -> DataFrame:
    """One row per turn: ``formatted``, and the span of it that is trained on, in code points.

    A conversation's training text is its turns' ``formatted`` in order. Only what the
    assistant says is trained on; the span of other turns is empty.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    head, body = F.concat(F.lit(OPEN), role, F.lit("\n")), escape(F.col("text"))
    start = F.length(head)
    stop = F.when(F.col("role") == TRAINED_ROLE, start + F.length(body)).otherwise(start)
    return messages.select(
        "conv_id", "turn", F.concat(head, body, F.lit(CLOSE)).alias("formatted"), start.alias("loss_start"), stop.alias("loss_stop")
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """Roles, texts and trained texts (``loss_text``) of rendered turns."""
    head = rf"(?s)^{OPEN}((?:[^\\\n]|\\.)*)\n"
    role = F.regexp_extract("formatted", head, 1)
    start = F.length(role) + len(OPEN) + 2
    text = F.substring("formatted", start, F.length("formatted") - start + 1 - len(CLOSE))
    trained = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_stop") - F.col("loss_start"))
    return rendered.withColumns({"role": unescape(role), "text": unescape(text), "loss_text": unescape(trained)})


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Sizes and digests per conversation of turns read back from rendered text.

    Turns stream through the task that holds their conversation, so that a long one needs
    no more memory than a short one.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: object = names  # equal to no id
        counts, said, trained = [0, 0, 0], hashlib.sha256(), hashlib.sha256()

        def row() -> list:
            return [current, counts[0], said.hexdigest(), counts[1], trained.hexdigest(), counts[2]]

        for batch in batches:
            done = []
            for conv_id, role, text, loss, size in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current:
                    if current is not names:
                        done.append(row())
                    current, counts, said, trained = conv_id, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                said.update(f"{role}\n{text}\n".encode())
                trained.update(loss.encode())
                counts = [counts[0] + 1, counts[1] + len(loss), counts[2] + size]
            yield from batch_of(done)
        if current is not names:
            yield from batch_of([row()])

    def batch_of(rows: list[list]) -> Iterator[pa.RecordBatch]:
        kinds = [id_kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)

    id_kind = pa.int64()
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text", "loss_text", F.length("formatted").alias("size"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn").drop("turn")
    return rows.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
