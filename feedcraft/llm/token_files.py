"""Token ids of a corpus as entropy-coded files that can be decoded in parallel.

The ids are coded by a static range asymmetric numeral system.  One frequency table, counted over the whole
corpus, is shared by all blocks; each block is otherwise independent.  Within a block the ids are dealt to
interleaved lanes, so that numpy advances all lanes at once.  Checkpoints hold the lanes' states at regular
places, from which a reader can start, and a checksum guards each block's ids.

The files are a folder with two Parquet tables: ``frequencies`` and ``blocks``, one row per block, ordered by
``part`` and ``block``.  Spark writes and commits them, so they work on any storage and survive lost executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.llm.storage import Stored, read_table
from feedcraft.llm.tokens import encoder, send_vocabulary
from feedcraft.workspace import scratch_dir

#: Id written after each document.
END = 2
#: Ids after which a block ends with the next document, and steps of all lanes between two checkpoints.
BLOCK, CHECKPOINT = 1 << 19, 128
#: Lanes that are coded side by side.
LANES = 2048

_BITS = 20  # the frequencies add up to 2 ** _BITS
_LOW = np.uint64(1 << 31)  # states stay from here up to 2 ** 63
_WORD = np.uint64(32)
_PLACE = [("part", pa.int32()), ("block", pa.int64()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]
_PLACE_ROW = "part int, block long, start long, doc_ids array<long>, sizes array<long>"
_BLOCK_ROW = f"{_PLACE_ROW}, words binary, checkpoints binary, marks array<long>, checksum long"


class Frequencies:
    """Shared coding table: each id's share of 2 ** 20 slots, at least one for an id that occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        total = 1 << _BITS
        if len(ids) > total:
            raise ValueError(f"more than {total} different ids")
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.uint32), counts[order].astype(np.float64)
        share = 1 + np.floor(counts / max(counts.sum(), 1) * (total - len(ids))).astype(np.int64)
        if len(share):
            share[np.argmax(share)] += total - share.sum()
        self.share = share.astype(np.uint64)
        self.before = (np.cumsum(share) - share).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(ids)), share)  # of each slot
        self.number = np.zeros(int(self.ids.max()) + 1 if len(ids) else 0, np.int64)
        self.number[self.ids] = np.arange(len(ids))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, checkpoint states and, for each checkpoint, the words that lie before it."""
        steps = -(-len(ids) // LANES)
        symbols = np.zeros(steps * LANES, np.int64)  # the last step is filled up with the first symbol
        symbols[: len(ids)] = self.number[ids]
        state = np.full(LANES, _LOW)
        words, states, marks, written = [], [], [], 0
        for step in range(steps - 1, -1, -1):
            symbol = symbols[step * LANES : (step + 1) * LANES]
            share = self.share[symbol]
            full = state >= share << np.uint64(63 - _BITS)
            words.append(state[full].astype(np.uint32))
            written += len(words[-1])
            state = np.where(full, state >> _WORD, state)
            high, rest = np.divmod(state, share)
            state = (high << np.uint64(_BITS)) + rest + self.before[symbol]
            if step % CHECKPOINT == 0:
                states.append(state)
                marks.append(written)
        join = lambda parts, kind: np.concatenate(parts[::-1]) if parts else np.zeros(0, kind)
        return join(words, np.uint32), join(states, np.uint64), written - np.array(marks[::-1], np.int64)

    def decode(self, words: np.ndarray, states: np.ndarray, marks: np.ndarray, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` (without it) of a block, read from the checkpoint before them."""
        if first >= last:
            return np.zeros(0, np.uint32)
        mark = first // (LANES * CHECKPOINT)
        state, at = states[mark * LANES : (mark + 1) * LANES].copy(), int(marks[mark])
        begin = mark * CHECKPOINT
        steps = -(-last // LANES) - begin
        out = np.empty(steps * LANES, np.uint32)
        slots = np.uint64((1 << _BITS) - 1)
        for step in range(steps):
            slot = state & slots
            symbol = self.symbol[slot]
            out[step * LANES : (step + 1) * LANES] = self.ids[symbol]
            state = self.share[symbol] * (state >> np.uint64(_BITS)) + slot - self.before[symbol]
            low = np.flatnonzero(state < _LOW)
            state[low] = (state[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
        return out[first - begin * LANES : last - begin * LANES]


@lru_cache(maxsize=2)
def _shared(ids: bytes, counts: bytes) -> Frequencies:
    return Frequencies(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.int64))


def _send_frequencies(table: DataFrame):
    """Send the table of counts, which has at most one row for each id of the vocabulary, to all workers."""
    rows = np.array(table.select("id", "count").collect(), np.int64).reshape(-1, 2)
    return table.sparkSession.sparkContext.broadcast((rows[:, 0].tobytes(), rows[:, 1].tobytes()))


def _plain_blocks(documents: DataFrame, vocabulary: str | None) -> DataFrame:
    """The ids of all documents in order, in blocks that end with a document.

    The texts are brought in order before they are encoded, so ids are never shuffled.  They take two bytes each if the
    vocabulary allows it.
    """
    sent = send_vocabulary(documents.sparkSession, vocabulary)
    kind = np.dtype("<u2" if encoder(sent).greatest < 1 << 16 else "<u4")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(sent).packed_ids, TaskContext.get().partitionId()
        docs, texts, size, start, number = [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4").astype(kind).tobytes()
            row = {"part": part, "block": number, "start": start, "doc_ids": docs, "sizes": [len(t) // 4 for t in texts], "ids": ids}
            return pa.RecordBatch.from_pylist([row | {"width": kind.itemsize}], schema)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                docs.append(doc)
                texts.append(encode(text) + END.to_bytes(4, "little"))
                size += len(texts[-1]) // 4
                if size >= BLOCK:
                    yield block()
                    docs, texts, size, start, number = [], [], 0, start + size, number + 1
        if docs:
            yield block()

    schema = pa.schema([*_PLACE, ("ids", pa.binary()), ("width", pa.int32())])
    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(work, f"{_PLACE_ROW}, ids binary, width int")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids, width in zip(batch.column("ids"), batch.column("width").to_pylist()):
            more = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "count"])


def write_token_files(documents: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Write the token ids of all documents, in ascending order of ``doc_id``, to the new folder ``path``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Every document ends with ``END``,
    so null and empty texts have one id.  Documents that share an id stand side by side, those without one first.  An
    empty table gives files without blocks.
    """
    spark = documents.sparkSession
    plain = Stored(_plain_blocks(documents.select(F.col("doc_id").cast("long"), "text"), vocabulary), "token_ids")
    counts = plain.rows.select("ids", "width").mapInArrow(_count_ids, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    counts.write.parquet(f"{path}/frequencies")
    table = _send_frequencies(spark.read.parquet(f"{path}/frequencies"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _shared(*table.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row.pop("ids"), f"<u{row.pop('width')}").astype("<u4")
                words, states, marks = coder.encode(ids)
                row |= {"words": words.tobytes(), "checkpoints": states.tobytes(), "marks": marks.tolist(), "checksum": crc32(ids.tobytes())}
                yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([*_PLACE, ("words", pa.binary()), ("checkpoints", pa.binary()), ("marks", pa.list_(pa.int64())), ("checksum", pa.int64())])
    plain.rows.mapInArrow(work, _BLOCK_ROW).write.option("compression", "none").parquet(f"{path}/blocks")
    plain.remove()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (packed 32-bit) of every document.

    Blocks are decoded in parallel; one whose ids do not match its checksum stops the job.
    """
    blocks = spark.read.schema(_BLOCK_ROW).parquet(f"{path}/blocks")
    table = _send_frequencies(spark.read.parquet(f"{path}/frequencies"))
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, size: n + size))).collect()
    first, before = {}, 0  # one number for each task that wrote
    for part, size in sorted(sizes):
        first[part], before = before, before + size

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _shared(*table.value)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                words, states = np.frombuffer(row["words"], np.uint32), np.frombuffer(row["checkpoints"], np.uint64)
                packed = coder.decode(words, states, np.array(row["marks"]), 0, int(ends[-1])).tobytes()
                if crc32(packed) != row["checksum"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                starts = first[row["part"]] + row["start"] + ends - sizes
                ids = [packed[4 * (end - size) : 4 * end] for size, end in zip(sizes.tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return blocks.mapInArrow(work, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and tell each document's place, size and checksum."""
    path = scratch_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path)
    ids = read_token_files(spark, path)
    size = (F.length("ids") / 4).cast("long")
    return ids.select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
