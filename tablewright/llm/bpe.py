"""Byte-level BPE encoding and decoding of whole texts.

A text splits into short words; each word starts as single bytes and its parts
are merged in rank order.  The state of a word is one array of part boundaries and one of
the ranks of adjacent parts: find the smallest rank, delete the boundary between
its two parts, refresh the ranks on either side, and repeat.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space and what follows it up to the next white space: every word lies inside one piece.
_SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
SCAN_LIMIT = 256          # longer words, in bytes, use a heap, since each scan reads the whole array
CACHED_PIECES = 300_000   # distinct pieces remembered; the memory starts afresh beyond it
_NONE = 1 << 60           # rank of a pair that never merges


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from code point 256.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one vocabulary file (the JSON that the tokenizers library saves)."""

    def __init__(self, model_json: bytes):
        saved = json.loads(model_json)
        letters = byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.ids = {raw(token): i for token, i in saved["model"]["vocab"].items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in saved["model"]["merges"])
        halves = [(raw(a), raw(b)) for a, b in merges]
        self.ranks = {a + b: rank for rank, (a, b) in enumerate(halves)}     # by what a merge makes
        self.left = [len(a) for a, _ in halves]                             # a merge needs these halves
        self.special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        self.tokens = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in self.ids.items():
            self.tokens[i] = token
        for text, i in self.special.items():
            self.tokens[i] = text.encode()
        self.decimals = [str(i) for i in range(len(self.tokens))]
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, marks)) + ")") if marks else None
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        if len(word) > SCAN_LIMIT:
            return self.merge_long(word)
        found, left = self.ranks.get, self.left
        edges = list(range(len(word) + 1))
        ranks = [found(word[i:i + 2], _NONE) for i in range(len(word) - 1)]
        while ranks:
            least = min(ranks)
            if least == _NONE:
                break
            i = ranks.index(least)
            del edges[i + 1], ranks[i]
            for k in (i - 1, i):
                if 0 <= k < len(ranks):
                    rank = found(word[edges[k]:edges[k + 2]], _NONE)
                    ranks[k] = rank if rank == _NONE or left[rank] == edges[k + 1] - edges[k] else _NONE
        return [self.ids[word[a:b]] for a, b in zip(edges, edges[1:])]

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges in the same order, with the pairs in a heap."""
        size = len(word)
        after, before = list(range(1, size + 2)), list(range(-1, size))   # neighbouring edges
        heap: list[tuple[int, int, int, int]] = []

        def push(start: int) -> None:
            middle = after[start]
            if middle < size:
                end = after[middle]
                rank = self.ranks.get(word[start:end])
                if rank is not None and self.left[rank] == middle - start:
                    heapq.heappush(heap, (rank, start, middle, end))

        alive = bytearray(b"\x01") * size
        for i in range(size - 1):
            push(i)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if not (alive[start] and alive[middle] and after[start] == middle and after[middle] == end):
                continue
            alive[middle] = 0
            after[start] = end
            if end < size:
                before[end] = start
                push(start)
            if start:
                push(before[start])
        edges = [i for i in range(size) if alive[i]] + [size]
        return [self.ids[word[a:b]] for a, b in zip(edges, edges[1:])]

    def _learn(self, piece: str) -> tuple[int, ...]:
        """Ids of a piece not met before."""
        ids = tuple(i for word in WORD.findall(piece) for i in self.merge(word.encode()))
        if len(self.known) >= CACHED_PIECES:
            self.known.clear()
        if len(piece) <= SCAN_LIMIT:
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the marks of special tokens become their own ids."""
        ids: list[int] = []
        for part in self.marks.split(text) if self.marks else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            known = self.known.get
            for piece in PIECE.findall(part):
                ids += known(piece) or self._learn(piece)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")

    def listed(self, ids: Iterable[int]) -> str:
        """Decimal ids joined by commas."""
        return ",".join(map(self.decimals.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(model_json: bytes) -> Codec:
    """One codec, with its remembered words, for each vocabulary and worker process."""
    return Codec(model_json)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_documents(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Encode every document and decode the result again.

    Returns one row per input row: the key, ``n_tokens``, the ``ids`` (unless
    ``with_ids`` is off), the SHA-256 of the decimal ids joined by commas, and
    that of the decoded text.  A null text counts as empty and has no ids.
    Repeated rows and null keys are encoded like any other; other columns are
    ignored.  ``model_path`` is read once, where the job is planned, and sent to
    the workers; a vocabulary has a few megabytes.
    """
    source = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = f"key {source.schema['key'].dataType.simpleString()}, n_tokens long" + (
        ", ids array<int>" if with_ids else "") + ", ids_sha256 string, decoded_sha256 string"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):      # bounds the ids held at once
                part = batch.slice(start, 256)
                ids = [bpe.encode(value or "") for value in part.column("text").to_pylist()]
                columns = {"key": part.column("key"), "n_tokens": pa.array(map(len, ids), pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                columns["ids_sha256"] = pa.array(map(_digest, map(bpe.listed, ids)), pa.string())
                columns["decoded_sha256"] = pa.array(map(_digest, map(bpe.decode, ids)), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return source.mapInArrow(encoded, fields).withColumnRenamed("key", key)
