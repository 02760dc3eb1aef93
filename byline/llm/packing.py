"""Packing tokenized documents into training sequences of a fixed length without padding.

Every partition keeps a bounded number of open windows. A document goes into the window where
it leaves the least room; when it fits nowhere, its start fills up the fullest window, which is
then complete. What stays open at the end is merged, first within and then across partitions.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.llm.token_counts import read_file
from byline.session import cut

WIDTH = 4096
OPEN_WINDOWS = 32
# Partitions whose leftovers, less than a window each, are merged by one task.
FAN_IN = 1024
# Encoded words that a worker remembers; then it starts afresh.
REMEMBERED = 600_000

ID_BYTES = 4
COUNTS = ("start", "length", "ids_crc32", "doc_tokens", "part", "sequence", "offset")

# A piece is (document id, ids of the document before it, its own ids as bytes, ids of the document).
Piece = tuple[object, int, bytes, int]


class _Words(dict):
    """Ids of words as little-endian bytes, encoded when first met."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(content.decode("utf-8"))
        self.model.no_truncation()
        self.model.no_padding()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,")
        # Letters and punctuation never share a token; further letters may turn into other marks when normalised.
        if len(core) < len(word) and core.isalpha() and max(core) < "\u0130":
            return self[core] + self[word[len(core):]]
        if word.isascii() and word.isalpha() and not word.islower():
            return self[word.lower()]
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.model.encode(word, add_special_tokens=False).ids
        self[word] = np.array(ids, dtype="<u4").tobytes()
        return self[word]


@functools.lru_cache(maxsize=1)
def word_encoder(content: bytes) -> Callable[[str], bytes]:
    """Encodes texts word by word, for vocabularies that fold case and drop white space.

    Their tokens never reach over white space, so each word is encoded once. Python also splits
    at four control characters that are no white space to the tokenizer; texts with these are
    encoded whole.
    """
    words = _Words(content)
    controls = set("\x1c\x1d\x1e\x1f")

    def encode(text: str) -> bytes:
        if not controls.isdisjoint(text):
            return np.array(words.model.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(words.__getitem__, text.split()))

    return encode


def _split(piece: Piece, n: int) -> tuple[Piece, Piece]:
    """The first ``n`` ids of a piece, and the rest."""
    doc, start, ids, total = piece
    return (doc, start, ids[:n * ID_BYTES], total), (doc, start + n, ids[n * ID_BYTES:], total)


def _length(piece: Piece) -> int:
    return len(piece[2]) // ID_BYTES


class Windows:
    """The open windows of one partition, each as [free ids, pieces], and the sequences completed so far."""

    def __init__(self, part: int, width: int, limit: int):
        self.part, self.width, self.limit = part, width, limit
        self.open: list[list] = []
        self.rows: list[tuple] = []
        self.sequences = 0

    def add(self, doc: object, ids: bytes) -> None:
        """Packs a whole document; what fills whole windows needs none of the open ones."""
        rest: Piece = (doc, 0, ids, len(ids) // ID_BYTES)
        while _length(rest) >= self.width:
            full, rest = _split(rest, self.width)
            self.complete([full])
        self.place(rest, self.limit)

    def place(self, piece: Piece, limit: int) -> None:
        while n := _length(piece):
            window = min((w for w in self.open if w[0] >= n), key=lambda w: w[0], default=None)
            if window is None and len(self.open) < limit:
                window = [self.width, []]
                self.open.append(window)
            if window is None:
                window = min(self.open, key=lambda w: w[0])
            here, piece = _split(piece, min(n, window[0]))
            window[0] -= _length(here)
            window[1].append(here)
            if not window[0]:
                self.open.remove(window)
                self.complete(window[1])

    def complete(self, pieces: Iterable[Piece]) -> None:
        """Emits one finished sequence."""
        offset = 0
        for piece in pieces:
            doc, start, ids, total = piece
            self.rows.append((doc, start, _length(piece), zlib.crc32(ids), total, self.part, self.sequences, offset, None))
            offset += _length(piece)
        self.sequences += 1

    def merge(self) -> None:
        """Pours the emptiest windows into the others until at most one is open."""
        while len(self.open) > 1:
            emptiest = max(self.open, key=lambda w: w[0])
            self.open.remove(emptiest)
            limit = len(self.open)
            for piece in emptiest[1]:
                self.place(piece, limit)

    def leave(self) -> None:
        """Emits the open pieces together with their ids, to be packed elsewhere."""
        for _, pieces in self.open:
            for doc, start, ids, total in pieces:
                self.rows.append((doc, start, len(ids) // ID_BYTES, None, total, self.part, None, None, ids))

    def finish(self) -> None:
        """Cuts the last window into sequences whose lengths are powers of two, which need no padding."""
        for free, pieces in self.open:
            left, size = self.width - free, self.width
            while left:
                size //= 2
                if left < size:
                    continue
                left, room, sequence = left - size, size, []
                while room:
                    here, rest = _split(pieces[0], min(room, _length(pieces[0])))
                    sequence.append(here)
                    room -= _length(here)
                    pieces = [rest, *pieces[1:]] if _length(rest) else pieces[1:]
                self.complete(sequence)

    def drain(self, id_type: pa.DataType) -> pa.RecordBatch:
        """The rows gathered since the last call."""
        columns = list(zip(*self.rows)) or [()] * (len(COUNTS) + 2)
        self.rows = []
        types = [id_type, *[pa.int64()] * len(COUNTS), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", *COUNTS, "ids"])


def pack(
    df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    width: int = WIDTH,
    open_windows: int = OPEN_WINDOWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where every part of every document stands in the packed sequences.

    One row per piece: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset). Each
    document is encoded with a word vocabulary of the tokenizers library and ends with
    ``end_id``; ``width`` is a power of two. All sequences are full but for the last few, whose
    lengths are smaller powers of two. Null texts count as empty, so they consist of the end id
    alone. Every row is a document of its own, also when it repeats an id or has none. An empty
    table gives no rows.
    """
    content = df.sparkSession.sparkContext.broadcast(read_file(df.sparkSession, tokenizer_path))  # one tokenizer file
    end = int(end_id).to_bytes(ID_BYTES, "little")
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, ids binary"

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(content.value)
        windows, kind = Windows(TaskContext.get().partitionId(), width, open_windows), None
        for batch in batches:
            kind = batch.schema.field("id").type
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                windows.add(doc, encode(text.as_py()) + end)
            yield windows.drain(kind)
        if kind is not None:
            windows.merge()
            windows.leave()
            yield windows.drain(kind)

    packed = cut(texts.mapInArrow(pack_partition, schema))
    done, left = packed.where("ids IS NULL"), packed.where("ids IS NOT NULL")
    # Leftovers of many partitions are merged by one task, theirs again, until one window is left.
    first, parts = 0, (left.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        tasks = -(-parts // FAN_IN)
        merged = cut(left.groupBy(F.floor((F.col("part") - first) / FAN_IN).alias("task")).applyInArrow(
            _merging(first + parts, tasks == 1, width, open_windows), schema
        ))
        done = done.union(merged.where("ids IS NULL"))
        if tasks == 1:
            break
        left, first, parts = merged.where("ids IS NOT NULL"), first + parts, tasks
    sequence_id = (F.shiftleft("part", 33) + F.col("sequence")).alias("sequence_id")
    return done.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", sequence_id, "offset")


def _merging(first: int, last: bool, width: int, open_windows: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Packs the leftovers of some partitions; the last task finishes what remains."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        windows = Windows(first + key[0].as_py(), width, open_windows)
        columns = [table.column(c).to_pylist() for c in ("id", "start", "ids", "doc_tokens")]
        for piece in sorted(zip(*columns), key=_length, reverse=True):
            windows.place(piece, open_windows)
        windows.merge()
        if last:
            windows.finish()
        else:
            windows.leave()
        return pa.Table.from_batches([windows.drain(table.schema.field("id").type)])

    return merge
