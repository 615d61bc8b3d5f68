"""Packing documents into training sequences of fixed length.

Bounded-space online packing: each task tokenizes its documents as they come
and keeps a fixed number of open windows.  Full stretches of a long document
leave at once; what remains goes into the open window that it fills best.
When none has room, the fullest one leaves.  The windows still open at the
end of the tasks are merged in a second, small step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.llm.common import read, saved
from sitegraph.llm.tokens import RANKS, TOKENIZER, encoder, read_file

OPEN_WINDOWS = 32
# A window with at most this many free places leaves as it is; a larger gap is
# filled with the head of the piece that found no room.
PADDING_ALLOWED = 8
# Closed windows that a task gathers before it hands them on.
WINDOWS_AT_ONCE = 1024
TASKS_PER_MERGE = 64
MERGED = 1 << 62

PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)
ARROW_PIECE = pa.schema(
    [(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in PIECE.split(", ")]
    + [("open", pa.bool_())]
)


@dataclass
class Piece:
    """A stretch of a document's ids, which ends the document or not."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[:length], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[length:], self.doc_tokens),
        )


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def put(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece.ids)


class Packer:
    """Places pieces into windows of ``size`` ids; see the module's text."""

    def __init__(self, size: int, open_windows: int = OPEN_WINDOWS):
        self.size, self.most = size, open_windows
        self.open: list[Window] = []

    def add(self, piece: Piece) -> Iterator[Window]:
        """Place ``piece``; yields the windows that leave meanwhile."""
        while len(piece.ids):
            if len(piece.ids) >= self.size:
                head, piece = piece.cut(self.size)
                yield Window([head], self.size)
                continue
            room = [w for w in self.open if w.used + len(piece.ids) <= self.size]
            if room:
                best = max(room, key=lambda w: w.used)
                best.put(piece)
                if best.used == self.size:
                    self.open.remove(best)
                    yield best
                return
            if len(self.open) < self.most:
                self.open.append(Window([piece], len(piece.ids)))
                return
            fullest = max(self.open, key=lambda w: w.used)
            self.open.remove(fullest)
            if (gap := self.size - fullest.used) > PADDING_ALLOWED:
                head, piece = piece.cut(gap)
                fullest.put(head)
            yield fullest


def merged(windows: list[Window], size: int) -> Iterator[Window]:
    """Fill the fuller windows with what the emptier ones hold.

    All windows returned are full or nearly so, except the last.
    """
    windows = sorted(windows, key=lambda w: w.used)
    while windows:
        window = windows.pop()
        while windows and (gap := size - window.used) > PADDING_ALLOWED:
            piece = windows[0].pieces.pop()
            windows[0].used -= len(piece.ids)
            if len(piece.ids) > gap:
                piece, rest = piece.cut(gap)
                windows[0].put(rest)
            window.put(piece)
            if not windows[0].pieces:
                windows.pop(0)
        yield window


def _rows(windows: list[tuple[int, Window]], still_open: bool, with_ids: bool) -> pa.RecordBatch:
    rows = []
    for sequence, window in windows:
        offset = 0
        for p in window.pieces:
            raw = p.ids.tobytes()
            rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(raw), p.doc_tokens, sequence, offset,
                         raw if with_ids else None, still_open))
            offset += len(p.ids)
    columns = zip(*rows) if rows else [[] for _ in ARROW_PIECE]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_PIECE)], schema=ARROW_PIECE)


def pack_documents(
    docs: DataFrame, ranks: bytes, tokenizer: bytes, size: int = 1024, end_id: int = 0, with_ids: bool = True,
    control: bool = False,
) -> DataFrame:
    """One row per piece of a document: its place in the document and in a sequence.

    ``ranks`` and ``tokenizer`` are the rank file and the JSON file of one vocabulary.
    ``docs`` needs ``doc_id`` and ``text``; each text's ids are followed by
    ``end_id``.  Every id lies in exactly one piece.  Within a sequence the
    pieces follow each other from offset 0 without gaps; the rest of the
    sequence, if any, is padding.  A null or empty text is the end id alone; a
    null ``doc_id`` stays null, repeated rows are packed each.  ``ids`` holds a
    piece's ids as little-endian unsigned 32-bit integers, null if ``with_ids``
    is off.  A special token's string inside a text is ordinary text unless ``control`` is on.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(ranks, tokenizer, control), Packer(size)
        sequence = TaskContext.get().partitionId() << 32
        done = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for window in packer.add(Piece(doc_id, 0, ids, len(ids))):
                    done.append((sequence, window))
                    sequence += 1
                if len(done) > WINDOWS_AT_ONCE:
                    yield _rows(done, False, with_ids)
                    done = []
        yield _rows(done, False, with_ids)
        yield _rows([(sequence + i, w) for i, w in enumerate(packer.open)], True, True)

    def merge(key: tuple, pieces: pa.Table) -> pa.Table:
        windows: dict[int, Window] = {}
        for row in pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            piece = Piece(row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"])
            windows.setdefault(row["sequence_id"], Window()).put(piece)
        first = MERGED + (key[0].as_py() << 32)
        done = [(first + i, w) for i, w in enumerate(merged(list(windows.values()), size))]
        return pa.Table.from_batches([_rows(done, False, with_ids)])

    packed = saved(docs.select("doc_id", "text").mapInArrow(pack, f"{PIECE}, open boolean"), "packed")
    group = F.shiftright("sequence_id", 32) / TASKS_PER_MERGE
    rest = packed.where("open").groupBy(group.cast("long").alias("tasks")).applyInArrow(merge, f"{PIECE}, open boolean")
    return packed.where("not open").unionByName(rest).drop("open")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    docs = read(spark, tables_dir, "documents")
    files = (read_file(spark, name, tokenizer_dir) for name in (RANKS, TOKENIZER))
    return pack_documents(docs, *files, with_ids=False, control=True).drop("ids")
