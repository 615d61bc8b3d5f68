"""Removal of passages that an earlier document already holds.

A byte goes if it lies in a 50-byte string that also starts in a document with a
smaller id; the first document keeps it.  How long a match is beyond 50 bytes does not
matter, so suffixes are compared by their first 50 bytes only.

No task could sort the suffixes of a whole corpus.  But equal strings of 50 bytes
hold the same *mark*, the 16-byte piece with the smallest hash, so suffixes only need
to meet those with the same mark.

1. Marks of all documents are dealt into buckets as packed arrays.  Those found in
   one document only are dropped, with the text around them.
2. The text around the shared marks is dealt by mark.  In each bucket equal stretches
   are told at once, and the suffixes of those that differ are sorted.
3. The places found are removed from the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegraph.llm.common import read

LENGTH, MARK = 50, 16
# Text whose marks make up one bucket.
BUCKET_BYTES = 16 << 20
# Documents are searched for marks in stretches that fit the processor's cache.
STRETCH_BYTES = 1 << 18
# Text that a task gathers before it sends it on.
PACKET_BYTES = 32 << 20
# Text whose suffixes are sorted at once, unless more has the same mark.
BYTES_AT_ONCE = 1 << 21
# Longer pieces are searched for equal strings first.
LONG_PIECE = 1 << 16
HOME = "home long, packet binary"
LAST = 2**63 - 1


def _words(text: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes from each place of ``text`` as one number."""
    return np.ndarray(max(0, len(text) - 7), kind, text, strides=(1,))


def marked_runs(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``mark, start, length`` of the runs of 50-byte strings with the same mark.

    ``text`` holds documents one after the other, up to each of ``ends``; no string
    crosses an end.  Every such string starts in exactly one run.
    """
    if len(text) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    word = _words(text, "<u8")
    least = word[:-8] * np.uint64(0x9E3779B97F4A7C15)
    least ^= least >> np.uint64(32)
    least += word[8:]
    least *= np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xC2B2AE3D27D4EB4F)
    width = 1
    while width < LENGTH - MARK + 1:
        step = min(width, LENGTH - MARK + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    valid = np.ones(len(least) + 1, bool)
    for end in ends:
        valid[max(0, end - LENGTH + 1) : end] = False
    valid[-1] = False
    new = valid[:-1].copy()
    new[1:] &= ~valid[:-2] | (least[1:] != least[:-1])
    start = np.flatnonzero(new)
    stop = np.flatnonzero(valid[:-1] & (np.append(new[1:], True) | ~valid[1:])) + 1
    # The smallest of many hashes is small; the product spreads them evenly again.
    return least[start] * np.uint64(0x9E3779B97F4A7C15), start, stop - start


def _stretches(text: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """First and last document (exclusive) and text of stretches of whole documents."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + STRETCH_BYTES, "right")) - 1)
        yield first, last, text[offsets[first] : offsets[last]]
        first = last


def _text_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each value starts and the last ends."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def _bucket(marks: np.ndarray, buckets: int) -> np.ndarray:
    return ((marks >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _sorted_groups(values: np.ndarray) -> np.ndarray:
    """Starts of the groups of equal values in a sorted array."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)


def _sent_home(place: np.ndarray, digest: np.ndarray, doc: np.ndarray, values: np.ndarray, homes: int) -> pa.Table:
    """``values`` of documents, packed by the home at which each document gathers its own.

    ``doc`` tells the document of each value by its position in ``place`` and ``digest``.
    """
    mixed = (place.view("<u8") ^ digest.view("<u8")) * np.uint64(0x9E3779B97F4A7C15)
    home = _bucket(mixed, homes)[doc]
    order = np.argsort(home, kind="stable")
    starts = _sorted_groups(home[order])
    names, packets = [], []
    for part in np.split(order, starts[1:]) if len(order) else ():
        used, at = np.unique(doc[part], return_inverse=True)
        fields = (np.array([len(used), len(part)], "<i8"), place[used], digest[used], at.astype("<i8"), values[part])
        names.append(int(home[part[0]]))
        packets.append(zstandard.compress(b"".join(f.astype("<i8").tobytes() for f in fields)))
    return pa.table({"home": pa.array(names, pa.int64()), "packet": pa.array(packets, pa.binary())})


def _gathered(packets: DataFrame) -> DataFrame:
    """``place, digest, found``: one row per document with all values sent to it."""

    def gather(rows: pa.Table) -> pa.Table:
        columns = []
        for packet in rows["packet"].to_pylist():
            data = np.frombuffer(zstandard.decompress(packet), "<i8")
            docs, n = data[:2]
            place, digest, at, values = np.split(data[2:], np.cumsum([docs, docs, n]))
            columns.append((place[at], digest[at], values))
        place, digest, values = map(np.concatenate, zip(*columns))
        order = np.lexsort([digest, place])
        place, digest, values = place[order], digest[order], values[order]
        new = np.append(True, (place[1:] != place[:-1]) | (digest[1:] != digest[:-1]))
        starts = np.flatnonzero(new)
        found = [values[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(values)))]
        return pa.table({"place": place[starts], "digest": digest[starts], "found": pa.array(found, pa.binary())})

    return packets.groupBy("home").applyInArrow(gather, "place long, digest long, found binary")


def _shared_marks(docs: DataFrame, buckets: int) -> DataFrame:
    """``place, digest, found``: each document's marks that other documents hold too."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = _text_of(batch["text"])
            marks, owners = [], []
            for first, last, part in _stretches(text, offsets):
                ends = offsets[first + 1 : last + 1] - offsets[first]
                found, start, _ = marked_runs(part, ends)
                marks.append(found)
                owners.append(first + np.searchsorted(ends, start, "right"))
            if not marks:
                continue
            mark, owner = np.concatenate(marks), np.concatenate(owners)
            order = np.argsort(mark)
            mark, owner = mark[order], owner[order]
            place, digest = batch["place"].to_numpy(), batch["digest"].to_numpy()
            bucket = _bucket(mark, buckets)
            starts = _sorted_groups(bucket)
            rows = []
            for a, b in zip(starts, np.append(starts[1:], len(bucket))):
                used, at = np.unique(owner[a:b], return_inverse=True)
                low = (mark[a:b] & np.uint64(0xFFFFFFFF)).astype("<u4")
                rows.append((bucket[a], low.tobytes(), at.astype("<u4").tobytes(), place[used].tobytes(),
                             digest[used].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows)], names=["bucket", "low", "at", "place", "digest"])

    def share(key: tuple, rows: pa.Table) -> pa.Table:
        joined = {c: [np.frombuffer(x, k) for x in rows[c].to_pylist()]
                  for c, k in (("low", "<u4"), ("at", "<u4"), ("place", "<i8"), ("digest", "<i8"))}
        shift = np.cumsum([0, *map(len, joined["place"][:-1])])
        low, doc = np.concatenate(joined["low"]), np.concatenate([a + s for a, s in zip(joined["at"], shift)])
        place, digest = np.concatenate(joined["place"]), np.concatenate(joined["digest"])
        order = np.argsort(low)
        low, doc = low[order], doc[order]
        starts = _sorted_groups(low)
        least, most = (f.reduceat(place[doc], starts) for f in (np.minimum, np.maximum))
        shared = np.repeat(least != most, np.diff(np.append(starts, len(low))))
        marks = (np.int64(key[0].as_py()) << np.int64(32)) + low[shared]
        return _sent_home(place, digest, doc[shared], marks, buckets)

    dealt = docs.mapInArrow(deal, "bucket long, low binary, at binary, place binary, digest binary")
    return _gathered(dealt.groupBy("bucket").applyInArrow(share, HOME))


def earlier_strings(pieces: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each place of each piece that starts a 50-byte string: does that string
    start in a piece of a smaller document?

    Suffixes are sorted by their first 50 bytes, equal ones by document, and each is
    held against the first of its equals.
    """
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"".join(pieces), np.uint8)
    counts = sizes - LENGTH + 1
    firsts = np.cumsum(sizes) - sizes
    at = np.arange(counts.sum()) + np.repeat(firsts - (np.cumsum(counts) - counts), counts)
    doc = np.repeat(docs, counts)
    word = _words(text, ">u8")
    keys = [word[at + shift].astype(np.uint64) for shift in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
    order = np.lexsort([doc, *reversed(keys)])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    previous = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    found = np.empty(len(order), bool)
    found[order] = doc[order[previous]] < doc[order]
    return np.split(found, np.cumsum(counts)[:-1])


def _distinct_strings(piece: bytes) -> tuple[list[bytes], np.ndarray]:
    """The different 50-byte strings of ``piece``, and which of them starts at each place."""
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(piece, np.uint8), LENGTH)
    numbers: dict[bytes, int] = {}
    starting = []
    for part in range(0, len(windows), LONG_PIECE):
        rows = np.ascontiguousarray(windows[part : part + LONG_PIECE]).view(f"V{LENGTH}").ravel()
        values, places = np.unique(rows, return_inverse=True)
        own = np.array([numbers.setdefault(v.tobytes(), len(numbers)) for v in values], np.int32)
        starting.append(own[places])
    return list(numbers), np.concatenate(starting)


def repeated_strings(pieces: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """Like :func:`earlier_strings`, in little memory where a piece is long.

    A long piece with one mark repeats itself, so its few different strings stand for all.
    """
    parts = [_distinct_strings(p) if len(p) > LONG_PIECE else ([p], None) for p in pieces]
    owners = np.repeat(docs, [len(own) for own, _ in parts])
    flags = iter(earlier_strings([string for own, _ in parts for string in own], owners))
    return [next(flags) if places is None else np.concatenate([next(flags) for _ in own])[places] for own, places in parts]


def _packed(docs: list[tuple]) -> pa.RecordBatch:
    """One compressed packet for each bucket: near copies in it hardly take space."""
    places, digests, marks, starts, lengths, pieces = zip(*docs) if docs else [()] * 6
    doc = np.repeat(np.arange(len(docs)), [len(m) for m in marks]).astype("<u4")
    mark, start, length = (np.concatenate([np.empty(0, np.int64), *x]).astype("<i8") for x in (marks, starts, lengths))
    texts = [piece for own in pieces for piece in own]
    order = np.argsort(mark >> 32, kind="stable")
    bucket = mark[order] >> 32
    edges = _sorted_groups(bucket)
    buckets, packets = [], []
    for part in np.split(order, edges[1:]) if len(order) else ():
        used, at = np.unique(doc[part], return_inverse=True)
        head = np.array([len(used), len(part)], "<i8")
        fields = (head, np.array(places, "<i8")[used], np.array(digests, "<i8")[used], at.astype("<u4"),
                  mark[part].astype("<u4"), start[part].astype("<i8"), length[part].astype("<i8"))
        packet = b"".join([*(f.tobytes() for f in fields), *(texts[i] for i in part.tolist())])
        packets.append(zstandard.compress(packet))
        buckets.append(int(mark[part[0]] >> 32))
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(packets, pa.binary())],
                                      names=["bucket", "pieces"])


def _unpacked(packet: bytes) -> tuple:
    """What :func:`_packed` put in: places and digests of the documents, then for each
    piece its document, mark, start and length, and the text of all pieces."""
    data = zstandard.decompress(packet)
    docs, pieces = np.frombuffer(data, "<i8", 2).tolist()
    fields, at = [], 16
    for kind, n in (("<i8", docs), ("<i8", docs), ("<u4", pieces), ("<u4", pieces), ("<i8", pieces), ("<i8", pieces)):
        fields.append(np.frombuffer(data, kind, n, at))
        at += fields[-1].nbytes
    return *fields, data[at:]


def _repeated_places(marked: DataFrame, buckets: int) -> DataFrame:
    """``place, digest, found``: starts and ends of what stands in an earlier document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, size = [], 0
            for place, digest, text, found in zip(*(batch[c].to_pylist() for c in ("place", "digest", "text", "found"))):
                mark, start, length = marked_runs(np.frombuffer(text, np.uint8), np.array([len(text)]))
                mark = (_bucket(mark, buckets).astype(np.uint64) << np.uint64(32)) + (mark & np.uint64(0xFFFFFFFF))
                chosen = np.isin(mark, np.frombuffer(found, "<u8"))
                start, length = start[chosen], length[chosen]
                pieces = [text[a:b] for a, b in zip(start.tolist(), (start + length + LENGTH - 1).tolist())]
                own.append((place, digest, mark[chosen].astype("<i8"), start, length, pieces))
                size += sum(map(len, pieces))
                if size > PACKET_BYTES:
                    yield _packed(own)
                    own, size = [], 0
            yield _packed(own)

    def match(rows: pa.Table) -> pa.Table:
        first: dict[bytes, int] = {}
        contents: dict[int, list[bytes]] = {}
        found, places, digests = [], [], []
        for packet in rows["pieces"].to_pylist():
            place, digest, doc, marks, starts, lengths, text = _unpacked(packet)
            at, shift = 0, len(places)
            places.extend(place.tolist())
            digests.extend(digest.tolist())
            for row, mark, start, length in zip(*(x.tolist() for x in (doc + shift, marks, starts, lengths))):
                piece = text[at : at + length + LENGTH - 1]
                at += length + LENGTH - 1
                if piece not in first:
                    contents.setdefault(mark, []).append(piece)
                first[piece] = min(first.get(piece, LAST), places[row])
                found.append((row, start, length, piece))
        # A stretch that stands whole in an earlier document needs no search, nor does
        # the only one with its mark.
        partly: dict[bytes, np.ndarray] = {}
        differing: list[bytes] = []
        size = 0
        groups = [pieces for pieces in contents.values() if len(pieces) > 1]
        for n, pieces in enumerate(groups, 1):
            differing += pieces
            size += sum(map(len, pieces))
            if n == len(groups) or size > BYTES_AT_ONCE:
                flags = repeated_strings(differing, np.array([first[p] for p in differing]))
                partly.update((p, f) for p, f in zip(differing, flags) if f.any())
                differing, size = [], 0
        spans: dict[int, list[int]] = {}
        for row, start, length, piece in found:
            if places[row] > first[piece]:
                spans.setdefault(row, []).extend((start, start + length + LENGTH - 1))
            elif piece in partly:
                edges = np.flatnonzero(np.diff(partly[piece], prepend=False, append=False)).reshape(-1, 2)
                edges = edges + [start, start + LENGTH - 1]
                spans.setdefault(row, []).extend(edges.ravel().tolist())
        doc = np.repeat(np.array(list(spans), np.int64), [len(x) for x in spans.values()])
        values = np.array([edge for x in spans.values() for edge in x], np.int64)
        return _sent_home(np.array(places, np.int64), np.array(digests, np.int64), doc, values, buckets)

    pieces = marked.mapInArrow(cut, "bucket long, pieces binary")
    return _gathered(pieces.groupBy("bucket").applyInArrow(match, HOME))


def merged_spans(found: bytes | None) -> np.ndarray:
    """Starts and ends of the maximal runs that the spans cover, in order."""
    spans = np.frombuffer(found or b"", "<i8").reshape(-1, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1]) if len(spans) else spans[:, 1]
    new = np.append(True, spans[1:, 0] > reach[:-1])[: len(spans)]
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]], 1) if len(spans) else spans


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` for every row of ``docs`` (``doc_id``, ``text``).

    ``kept`` are the UTF-8 bytes that stay, which may begin or end inside a character;
    ``removed`` lists the ``start, end`` of the runs that went.  Texts are judged as
    they came, not by what is left of earlier ones.  A null text is empty, a null id
    comes after all others, and rows with the same id do not count as earlier.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    text = F.coalesce("text", F.lit(""))
    # Rows with the same id and text get the same result, so these two tell them apart.
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("place"), F.xxhash64(text).alias("digest"),
                       text.cast("binary").alias("text"))
    keys = ["place", "digest"]
    marks = _shared_marks(rows.select(*keys, "text"), buckets)
    spans = _repeated_places(rows.join(marks, keys), buckets)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(batch["text"], batch["found"].to_pylist()):
                text, runs = text.as_py(), merged_spans(found)
                edges = [0, *runs.ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in runs.tolist()])
            sizes = pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64())
            pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(kept, pa.binary()), pa.array(removed, pairs)],
                                             names=["doc_id", "n_bytes", "kept", "removed"])

    return rows.join(spans, keys, "left").mapInArrow(
        remove, "doc_id long, n_bytes long, kept binary, removed array<struct<start:bigint,end:bigint>>")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in earlier ones, and a digest of the rest."""
    return without_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
