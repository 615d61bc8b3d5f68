"""Chat formatting with a loss mask that is aligned by offsets.

A conversation is rendered as one string and encoded once.  The tokenizer tells
where each token lies in the string, so the turns' spans and the tokens' spans,
both in order, meet by binary search.  The strings that mark turns are tokens of
their own; inside a text they are escaped, so nobody can forge a turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.llm.common import ship_package
from sitegraph.llm.tokens import TOKENIZER, read_file, tokenizer

TURN, TEXT, END = CONTROL = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    r"""``text`` without control strings: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, spans``: each conversation as one string.

    ``turns`` has ``conv_id, turn, role, text``.  Turns follow their number, equal
    numbers role and text; repeated rows are turns of their own.  A null role or
    text is empty, rows without ``conv_id`` form one conversation.  ``spans`` are the
    places of the texts to train on, in code points, end exclusive.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    parts = F.transform(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))), lambda t: (
        F.struct(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"), escaped(t["text"]).alias("text"),
                 (t["role"] == TRAINED_ROLE).alias("trained"))))
    whole = F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END)))

    def place(done: Column, part: Column) -> Column:
        start = done["end"] + F.length(part["head"])
        stop = start + F.length(part["text"])
        span = F.array(F.struct(start.alias("start"), stop.alias("end")))
        return F.struct((stop + len(END)).alias("end"),
                        F.when(part["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate("parts", F.struct(F.lit(0).alias("end"), none.alias("spans")), place, lambda d: d["spans"])
    return turns.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id", F.array_join(whole, "").alias("formatted"), spans.alias("spans")
    )


def masked_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """First and last token (exclusive) of each span; both inputs are in order."""
    return np.stack([np.searchsorted(offsets[:, 1], spans[:, 0], "right"), np.searchsorted(offsets[:, 0], spans[:, 1])], 1)


def encode_conversations(formatted: DataFrame, tokenizer_file: bytes) -> DataFrame:
    """Add ``ids`` and the loss mask to formatted conversations.

    ``loss`` holds runs of tokens to train on: ``first, last`` (exclusive) tokens and
    the ``start, end`` of the text that they cover.  Empty texts have no run.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_file, CONTROL)
        for batch in batches:
            ids, loss = [], []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["spans"].to_pylist()):
                found = encoder.encode(text, add_special_tokens=False)
                offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
                wanted = np.array([(s["start"], s["end"]) for s in spans if s["end"] > s["start"]], np.int64)
                ids.append(found.ids)
                loss.append([
                    {"first": a, "last": b, "start": offsets[a, 0], "end": offsets[b - 1, 1]}
                    for a, b in masked_tokens(offsets, wanted.reshape(-1, 2))
                ])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["formatted"], pa.array(ids, pa.list_(pa.int32())), pa.array(loss, runs)],
                names=["conv_id", "formatted", "ids", "loss"],
            )

    runs = pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")]))
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        encode,
        f"conv_id {kind}, formatted string, ids array<int>, loss array<struct<first:int,last:int,start:int,end:int>>",
    )


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation."""
    bodies = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(bodies, 2, F.size(bodies)), lambda body: F.struct(
        unescaped(F.substring_index(body, TEXT, 1)).alias("role"),
        unescaped(F.regexp_extract(body, r"(?s)<\|text\|>(.*)<\|end\|>$", 1)).alias("text"),
    ))


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """What can be read back from each formatted conversation and its loss mask."""
    spark: SparkSession = turns.sparkSession
    ship_package(spark)
    encoded = encode_conversations(formatted_conversations(turns), read_file(spark, TOKENIZER, tokenizer_dir))
    back = encoded.select(
        "conv_id", "formatted", "ids", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss", lambda r: unescaped(
            F.substring("formatted", r["start"] + 1, r["end"] - r["start"]))), "").alias("loss_text"),
    )
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("ids").cast("long").alias("n_tokens"),
    )
