"""Packing tokenized documents into training sequences of a fixed length.

Each task keeps a fixed number of sequences open. The end of a document goes
where it fits best; when it fits nowhere, the fullest sequence is topped up with
the document's head and closed. What is still open at the end of the tasks is
merged: few tasks join these rests to full sequences, and the last ids of each
make sequences whose lengths are powers of two. So no id is lost and no
sequence needs padding, while a task holds a few open sequences at any size.

Sequences are numbered in the order of the tasks' rows. Merged ones come after
those of the last task whose rests they hold.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, materialize, tokenizer_text
from wordloom.llm.token_counts import Remembered, blank_separated

ID_BYTES = 4
# Open sequences of a task, and how many tasks' rests one merging task joins.
OPEN_SEQUENCES = 32
TASKS_PER_MERGE = 128

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")
PIECES_ARROW = pa.schema([(part.split()[0], pa.binary() if part.endswith("binary") else pa.int64())
                          for part in PIECES.split(", ")])


class TokenIds:
    """The ids of a text as little-endian 32-bit integers, by the ``tokenizers`` library.

    No token reaches across white space, so the ids of a text are those of its
    parts in turn; parts met before are remembered.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.of_part = Remembered(self._encode)

    def _encode(self, part: str) -> bytes:
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.of_part.__getitem__, blank_separated(text))) if text else b""


@lru_cache(maxsize=2)
def ids_for(tokenizer_json: str) -> TokenIds:
    return TokenIds(tokenizer_json)


class Packer:
    """Places pieces of documents into sequences and hands out the finished ones as rows."""

    def __init__(self, size: int, first_id: int, max_open: int = OPEN_SEQUENCES):
        self.size, self.next_id, self.max_open = size, first_id, max_open
        self.open: list[tuple[int, list[tuple]]] = []  # ids so far, pieces
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        at = 0
        for doc_id, start, doc_tokens, ids in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((doc_id, start, length, zlib.crc32(ids), doc_tokens, self.next_id, at, None))
            at += length
        self.next_id += 1

    def add(self, doc_id: int | None, start: int, doc_tokens: int, ids: bytes) -> None:
        whole = self.size * ID_BYTES
        while ids:
            left = len(ids) // ID_BYTES
            if left >= self.size:
                cut = self.size
                self._close([(doc_id, start, doc_tokens, ids[:whole])])
            else:
                cut = self._place(doc_id, start, doc_tokens, ids, left)
            start, ids = start + cut, ids[cut * ID_BYTES:]

    def _place(self, doc_id, start: int, doc_tokens: int, ids: bytes, left: int) -> int:
        """Put the piece, or its head if it fits nowhere, into a sequence; how many ids were placed."""
        fitting = [(filled, i) for i, (filled, _) in enumerate(self.open) if filled + left <= self.size]
        if not fitting and len(self.open) < self.max_open:
            self.open.append((left, [(doc_id, start, doc_tokens, ids)]))
            return left
        filled, i = max(fitting or [(filled, i) for i, (filled, _) in enumerate(self.open)])
        taken = min(left, self.size - filled)
        pieces = self.open[i][1]
        pieces.append((doc_id, start, doc_tokens, ids[:taken * ID_BYTES]))
        self.open[i] = (filled + taken, pieces)
        if filled + taken == self.size:
            self._close(pieces)
            del self.open[i]
        return taken

    def hand_over(self) -> None:
        """Rows of the open sequences' pieces for the merge: with their ids, the next free number and their order."""
        pieces = [piece for _, pieces in self.open for piece in pieces]
        for at, (doc_id, start, doc_tokens, ids) in enumerate(pieces):
            self.rows.append((doc_id, start, len(ids) // ID_BYTES, zlib.crc32(ids), doc_tokens, self.next_id, at, ids))
        self.open = []

    def close_in_powers(self) -> None:
        """Close what is open as sequences whose lengths are powers of two."""
        pieces = [piece for _, pieces in self.open for piece in pieces]
        left = sum(filled for filled, _ in self.open)
        self.open = []
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            inside = []
            while size:
                doc_id, start, doc_tokens, ids = pieces.pop(0)
                n = min(size, len(ids) // ID_BYTES)
                inside.append((doc_id, start, doc_tokens, ids[:n * ID_BYTES]))
                if n * ID_BYTES < len(ids):
                    pieces.insert(0, (doc_id, start + n, doc_tokens, ids[n * ID_BYTES:]))
                size -= n
            self._close(inside)

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [[] for _ in PIECES_ARROW]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, PIECES_ARROW)], schema=PIECES_ARROW)


def pack_documents(docs: DataFrame, tokenizer_json: str, size: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts there, and where it lies in which sequence.

    Each document is its token ids (null and empty texts have none) and
    ``end_id``. The rows of a sequence fill it from offset 0 without gaps, and a
    sequence has ``size`` ids or a power of two. Rows with equal or null ids
    are packed like any other, each on its own.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = array("I", [end_id]).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ids_for(vocabulary.value)
        packer = Packer(size, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                packer.add(doc_id, 0, len(ids) // ID_BYTES, ids)
            yield packer.take()
        packer.hand_over()
        yield packer.take()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, 0, max_open=1)
        for batch in batches:
            for row in batch.to_pylist():
                packer.next_id = max(packer.next_id, row["sequence_id"])
                packer.add(row["doc_id"], row["start"], row["doc_tokens"], row["ids"])
            yield packer.take()
        packer.close_in_powers()
        yield packer.take()

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    packed = materialize(source.mapInArrow(pack, PIECES), "packed")
    last_task = packed.agg(F.max(F.shiftright("sequence_id", 32))).first()[0] or 0
    # All rests of a task have the same number, so they stay together.
    merged = (packed.where("ids IS NOT NULL").repartitionByRange(last_task // TASKS_PER_MERGE + 1, "sequence_id")
              .sortWithinPartitions("sequence_id", "offset").mapInArrow(merge, PIECES))
    return packed.where("ids IS NULL").unionByName(merged).drop("ids")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Every document packed into sequences of at most 2048 ids."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"), tokenizer_text(tokenizer))
