"""Documents packed into rows of token ids of one length by best-fit decreasing.

Documents longer than a row are cut into full rows and a rest, losslessly.
Pieces are placed from the longest to the shortest, each into the open row
with the least room that still takes it, found by a segment tree over the
possible capacities. Tasks pack what they have read group by group, so no
shuffle is needed and memory doesn't depend on the size of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import slices
from salesmart.llm.vocabulary import Vocabulary, encoder
from salesmart.session import let_workers_import

SCHEMA = (
    "shard int, row long, ids binary, n_tokens int, doc_ids array<long>, doc_starts array<long>, "
    "segment_ends array<int>, position_resets array<int>"
)
_ARROW = [pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]


class Capacities:
    """Open rows by free room; finds the least room of at least n in logarithmic time."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.open = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.open[at] += by
            at >>= 1

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """(room, row) of the tightest row with at least this room, which is then closed."""
        at = least + self.size
        while not self.open[at]:
            while at & 1:  # a right child: everything larger lies further up
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.size
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Pieces of each row; every length is at most ``width`` and every piece is placed once."""
    rows: list[list[int]] = []
    rooms = Capacities(width)
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        found = rooms.take(n) if n < width else None
        if found:
            room, row = found
            rows[row].append(i)
        else:
            room, row = width, len(rows)
            rows.append([i])
        if room > n:
            rooms.add(room - n, row)
    return rows


def _pack(keys: list, ids: list[np.ndarray], width: int, pad: int, shard: int, first: int) -> Iterator[pa.RecordBatch]:
    """The packed rows of one group of documents, at most 4096 to a batch."""
    pieces = [(k, at) for k, x in enumerate(ids) for at in range(0, len(x), width)]
    lengths = np.array([min(width, len(ids[k]) - at) for k, at in pieces], np.int64)
    rows = best_fit(lengths, width)
    for lo in range(0, len(rows), 4096):
        out: list[tuple] = []
        for row in rows[lo : lo + 4096]:
            ends = np.cumsum(lengths[row])
            matrix = np.full(width, pad, ids[0].dtype)
            matrix[: ends[-1]] = np.concatenate([ids[pieces[i][0]][pieces[i][1] : pieces[i][1] + width] for i in row])
            out.append((shard, first + lo + len(out), matrix.tobytes(), ends[-1], [keys[pieces[i][0]] for i in row], [pieces[i][1] for i in row], ends, np.concatenate([[0], ends[:-1]])))
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _ARROW, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in SCHEMA.split(", ")])


def pack(documents: DataFrame, vocabulary: Vocabulary, width: int = 2048, group_tokens: int = 4_000_000, pad: int = 0) -> DataFrame:
    """Packed rows of all documents (doc_id, text); together they hold every token once.

    shard and row name a packed row. ids holds ``width`` little-endian token
    ids (2 bytes each for vocabularies of up to 65,536, else 4), of which the
    first n_tokens count and the rest is ``pad``. For each segment of the row:
    doc_ids its document, doc_starts its first token's place in the document,
    segment_ends the cumulative lengths, position_resets where positions
    start again at 0. Texts that are null or empty have no tokens and so no
    segment; a null doc_id stays null.
    """
    let_workers_import(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encode = encoder(shared.value)
        shard, row, total = TaskContext.get().partitionId(), 0, 0
        keys: list = []
        ids: list[np.ndarray] = []

        def flush():
            nonlocal row, total
            if keys:
                for batch in _pack(keys, ids, width, pad, shard, row):
                    row += batch.num_rows
                    yield batch
            total = 0
            keys.clear()
            ids.clear()

        for batch in batches:
            for part in slices(batch.column(1)):
                found = encode.encode(batch.column(1)[part.lo : part.hi].fill_null("").to_pylist())
                for key, x in zip(batch.column(0)[part.lo : part.hi].to_pylist(), found, strict=True):
                    if x:
                        keys.append(key)
                        ids.append(np.frombuffer(x, encode.dtype))
                        total += len(ids[-1])
                if total >= group_tokens:
                    yield from flush()
        yield from flush()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def unpack(packed: DataFrame, bytes_per_id: int = 2) -> DataFrame:
    """(doc_id, ids) of every packed document, its token ids joined again in order."""
    segments = packed.select("ids", F.explode(F.arrays_zip("doc_ids", "doc_starts", "segment_ends", "position_resets")).alias("s"))
    size = F.lit(bytes_per_id)
    piece = F.substring("ids", F.col("s.position_resets") * size + 1, (F.col("s.segment_ends") - F.col("s.position_resets")) * size)
    parts = segments.select(F.col("s.doc_ids").alias("doc_id"), F.struct(F.col("s.doc_starts").alias("at"), F.hex(piece).alias("ids")).alias("part"))
    ordered = F.transform(F.array_sort(F.collect_list("part")), lambda p: p["ids"])
    return parts.groupBy("doc_id").agg(F.unhex(F.array_join(ordered, "")).alias("ids"))
