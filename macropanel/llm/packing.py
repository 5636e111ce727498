"""Packing of tokenised documents into training sequences of several context sizes.

Each document is encoded and ends with a separator id.  Whole windows of the
longest size are cut off first; what is left of the document goes to the tier
of the smallest window that holds it.  A tier's windows are opened by its
longest texts, gaps are filled with the longest fitting texts of the same or a
shorter tier, and the last gap by cutting a text, so that windows come out
full.  Full windows need no padding.  Tasks pack their own documents, so
nothing is shuffled and a lost task is packed again in the same way.
"""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.token_counts import tokenizer_path
from macropanel.llm.words import slices
from macropanel.sources.tables import read_table

TIERS = (256, 512, 1024)
STEP_TOKENS = 8192
POOL = 2048
#: Split pattern of byte-level vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(path: str) -> Callable[[str], list[int]]:
    """A function from text to ids with the vocabulary and special tokens of a byte-level tokenizer file.

    Such files write each byte as one printable character: printable Latin-1
    bytes as themselves, the others as the characters from 256 on.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    as_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("stored", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # its splitter gives up on runs of about a million spaces
            from tokenizers import Tokenizer

            return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids

    return encode


class _Packer:
    """Fills windows with pieces; a piece is (length, serial, row, start, ids)."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, task: int):
        self.tiers, self.step_tokens, self.next_id = tiers, step_tokens, task << 32
        self.pool: list[tuple] = []
        self.serial = 0
        self.made = dict.fromkeys(tiers, 0)
        self.task = task
        self.out: list[tuple] = []

    def add(self, row: tuple, ids: np.ndarray) -> None:
        longest, at = self.tiers[-1], 0
        while len(ids) - at >= longest:
            self._close([(longest, 0, row, at, ids[at:at + longest])], longest)
            at += longest
        if at < len(ids):
            self._hold(row, at, ids[at:])
        if len(self.pool) >= POOL:
            self._pack(POOL // 4)

    def _hold(self, row: tuple, start: int, ids: np.ndarray) -> None:
        self.serial += 1
        insort(self.pool, (len(ids), self.serial, row, start, ids))

    def _close(self, pieces: list[tuple], tier: int) -> None:
        step = self.made.setdefault(tier, 0) * tier // self.step_tokens
        self.made[tier] += 1
        offset = 0
        for length, _, row, start, ids in pieces:
            self.out.append((*row, start, length, ids.tobytes(), self.next_id, offset, tier, f"{self.task}-{tier}-{step}"))
            offset += length
        self.next_id += 1

    def _pack(self, keep: int) -> None:
        """Fill windows, longest texts first, while more than ``keep`` texts wait."""
        while len(self.pool) > keep:
            window = [self.pool.pop()]
            tier = next(t for t in self.tiers if t >= window[0][0])
            room = tier - window[0][0]
            while room and self.pool:
                at = bisect_right(self.pool, room, key=lambda piece: piece[0])
                if at:
                    window.append(self.pool.pop(at - 1))
                    room -= window[-1][0]
                else:  # all that wait are longer than the gap: cut the shortest
                    length, serial, row, start, ids = self.pool.pop(0)
                    window.append((room, serial, row, start, ids[:room]))
                    self._hold(row, start + room, ids[room:])
                    room = 0
            if room:
                self._last(window)
            else:
                self._close(window, tier)

    def _last(self, window: list[tuple]) -> None:
        """Deal the texts of a window that can't be filled to windows of falling powers of two."""
        left = sum(piece[0] for piece in window)
        while left:
            size = 1 << (left.bit_length() - 1)
            taken, room = [], size
            while room:
                length, serial, row, start, ids = window.pop(0)
                cut = min(room, length)
                taken.append((cut, serial, row, start, ids[:cut]))
                if cut < length:
                    window.insert(0, (length - cut, serial, row, start + cut, ids[cut:]))
                room -= cut
            self._close(taken, size)
            left -= size

    def take(self) -> list[tuple]:
        out, self.out = self.out, []
        return out


def pack_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None,
                   tiers: tuple[int, ...] = TIERS, separator: int = 0, step_tokens: int = STEP_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document, its
    ids (little-endian unsigned 32-bit), its sequence and its place there.

    ``window`` is the sequence's length and ``step_group`` names sequences of
    one window size that together hold ``step_tokens``, so that steps cost the
    same.  Null and empty texts are a lone separator; repeated rows are packed
    each; other columns are ignored; an empty table gives no rows.
    """
    tiers = tuple(sorted(tiers))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer_path(tokenizer, folder))
        packer = _Packer(tiers, step_tokens, TaskContext.get().partitionId())
        names = [f.name for f in schema]

        def rows() -> pa.RecordBatch:
            made = packer.take()
            columns = zip(*made) if made else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], names)

        for batch in batches:
            for part in slices(batch):
                for key, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array([*encode(text or ""), separator], "<u4")
                    packer.add((key, len(ids)), ids)
                yield rows()
        packer._pack(0)
        yield rows()

    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([
        ("id", to_arrow_type(given.schema["id"].dataType)), ("doc_tokens", pa.int64()), ("start", pa.int64()),
        ("length", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
        ("window", pa.int32()), ("step_group", pa.string())])
    packed = given.mapInArrow(pack, f"id {given.schema['id'].dataType.simpleString()}, doc_tokens long, start long, "
                              "length long, ids binary, sequence_id long, offset long, window int, step_group string")
    return packed.withColumnRenamed("id", id_column)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed for training; the ids are given by their checksum."""
    packed = pack_documents(read_table(spark, root, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "window", "step_group")
