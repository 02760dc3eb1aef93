"""Byte-level BPE: encoding with a perfect hash over the vocabulary and a merge heap, and decoding."""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pre-tokens, and distinct words, that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
REMEMBERED_WORDS = 500_000
_MASK = (1 << 64) - 1
_GONE = (1 << 32) - 1  # marks a byte that was merged into its left neighbour


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token, space, id on each line)."""
    lines = spark.read.text(path if "://" in path else f"file://{path}").collect()  # one row a token of the vocabulary
    pairs = (row[0].split() for row in lines if row[0].strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class PerfectHash:
    """A minimal perfect hash of the vocabulary: every token has its own slot, none is empty.

    Tokens fall into small buckets; each bucket has a displacement that sends its tokens to
    free slots. A lookup costs one hash, one displacement and one comparison.
    """

    def __init__(self, ids: dict[bytes, int]):
        self.size = max(1, len(ids))
        self.buckets = self.size // 3 + 1
        self.displacement = [0] * self.buckets
        self.slots: list[tuple[bytes, int] | None] = [None] * self.size
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for token in ids:
            h = hash64(token)
            groups.setdefault(h % self.buckets, []).append((h, token))
        free = 0
        for bucket, members in sorted(groups.items(), key=lambda g: (-len(g[1]), g[0])):
            if len(members) == 1:
                # The last tokens take the free slots one by one: a negative displacement names the slot.
                while self.slots[free] is not None:
                    free += 1
                self.displacement[bucket] = -free - 1
                self.slots[free] = (members[0][1], ids[members[0][1]])
                continue
            d = 1
            while True:
                places = {self._place(h, d) for h, _ in members}
                if len(places) == len(members) and all(self.slots[p] is None for p in places):
                    break
                d += 1
            self.displacement[bucket] = d
            for h, token in members:
                self.slots[self._place(h, d)] = (token, ids[token])

    def _place(self, h: int, d: int) -> int:
        return ((h ^ (d * 0x9E3779B97F4A7C15 & _MASK)) * 0xBF58476D1CE4E5B9 & _MASK) % self.size

    def get(self, token: bytes) -> int | None:
        h = hash64(token)
        d = self.displacement[h % self.buckets]
        slot = self.slots[-d - 1 if d < 0 else self._place(h, d)]
        return slot[1] if slot is not None and slot[0] == token else None


def hash64(token: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(token, digest_size=8).digest(), "little")


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = PerfectHash(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.gap = regex.compile(r"\s\s").search
        self.words = regex.compile(r"(?<=\S) (?=\S)").split
        self.single = [ranks[bytes([b])] for b in range(256)]
        # The tokens' bytes in a row, with the start and length of each id.
        tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.frombuffer(b"".join(tokens.values()), dtype=np.uint8)
        self.length = np.zeros(max(tokens) + 1, dtype=np.int64)
        self.length[list(tokens)] = [len(token) for token in tokens.values()]
        self.start = np.zeros(len(self.length), dtype=np.int64)
        self.start[list(tokens)] = np.cumsum([0, *map(len, tokens.values())])[:-1]
        # Every way to cut a token into two tokens is a possible merge of that pair.
        self.merge = {
            ranks[t[:i]] << 32 | ranks[t[i:]]: r
            for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        self.seen = _Remembered(self._piece, REMEMBERED)
        self.seen_words = _Remembered(lambda word: self._pieces(f" {word}"), REMEMBERED_WORDS)

    def _merged(self, piece: bytes) -> tuple[int, ...]:
        """Lowest rank first, leftmost first: a heap of merges over a linked list of bytes.

        A heap entry holds rank and position in one integer; it is stale when the pair that
        now starts at the position has another rank.
        """
        single, merge = self.single, self.merge.get
        ids = [single[b] for b in piece]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [
            rank << 40 | i for i, pair in enumerate(zip(ids, ids[1:]))
            if (rank := merge(pair[0] << 32 | pair[1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i, rank = entry & 0xFFFFFFFFFF, entry >> 40
            j = after[i]
            if j >= n or merge(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j] = rank, _GONE
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                follow = merge(rank << 32 | ids[k])
                if follow is not None:
                    heappush(heap, follow << 40 | i)
            h = before[i]
            if h >= 0:
                lead = merge(ids[h] << 32 | rank)
                if lead is not None:
                    heappush(heap, lead << 40 | h)
        return tuple([x for x in ids if x != _GONE])

    def _piece(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        rank = self.whole.get(raw)
        return array("I", (rank,) if rank is not None else self._merged(raw)).tobytes()

    def pack(self, text: str) -> bytes:
        """Token ids of ``text`` as unsigned 32-bit integers in native order; no special tokens.

        A lone space always starts a pre-token, so the text is cut there and each distinct word
        is matched with the split pattern once.
        """
        first, *words = self.words(text) if self.gap(text) else text.split(" ")
        return self._pieces(first) + b"".join(map(self.seen_words.__getitem__, words))

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.seen.__getitem__, self.split(text)))

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; no special tokens."""
        return np.frombuffer(self.pack(text), dtype=np.uint32).tolist()

    def decode(self, ids: Sequence[int] | np.ndarray) -> bytes:
        """The bytes behind ``ids``."""
        ids = np.asarray(ids, dtype=np.int64)
        length = self.length[ids]
        ends = np.cumsum(length)
        shift = np.repeat(self.start[ids] - ends + length, length)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


class _Remembered(dict):
    """Packed ids of the strings met so far; computes those it lacks and stays bounded."""

    def __init__(self, compute: Callable[[str], bytes], limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, piece: str) -> bytes:
        packed = self.compute(piece)
        if len(piece) < 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = packed
        return packed


_codecs: dict[str, ByteBpe] = {}


def _codec(name: str, ranks: dict[bytes, int]) -> ByteBpe:
    """One codec in each worker process."""
    if name not in _codecs:
        _codecs.clear()
        _codecs[name] = ByteBpe(ranks)
    return _codecs[name]


def encode_texts(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of every whole text; a null or empty text has an empty array."""
    return _apply(df, ranks_path, id_col, text_col, "ids array<int>", lambda codec, text: (codec.encode(text),), forget=True)


def round_trip(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every whole text, decodes the ids again and returns digests of both.

    (id, n_tokens, ids_sha256 of the ids as little-endian 32-bit integers, decoded_sha256 of
    the decoded bytes). Null counts as the empty text.
    """
    def digests(codec: ByteBpe, text: str) -> tuple:
        ids = np.frombuffer(codec.pack(text), dtype=np.uint32)
        packed = ids.astype("<u4").tobytes()
        return len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    return _apply(df, ranks_path, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _apply(df: DataFrame, ranks_path: str, id_col: str, text_col: str, fields: str, work, forget: bool = False) -> DataFrame:
    """``work`` on every text. Worker processes outlive their task: with ``forget`` they give the words met back, for jobs that go on."""
    spark = df.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))  # the vocabulary: its size is fixed
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(ranks_path, ranks.value)
        for pdf in batches:
            rows = [work(codec, text or "") for text in pdf["text"]]
            yield pd.DataFrame({"id": pdf["id"], **{n: [r[i] for r in rows] for i, n in enumerate(names)}})
        if forget:
            codec.seen.clear()
            codec.seen_words.clear()

    source = df.selectExpr(f"`{id_col}` AS id", f"CAST(`{text_col}` AS STRING) AS text")
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(run, f"id {id_type}, {fields}").withColumnRenamed("id", id_col)
