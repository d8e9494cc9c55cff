"""Packing tokenized documents into sequences of a fixed length by best fit.

Documents and the gaps left in open sequences are kept sorted by size.  In each superstep all waiting
documents of the greatest length look for their successor among the gaps, the smallest gap that holds them.
Where more documents want a gap than it can take, those of lower rank get it and the others go on to the
next gap, or open new sequences.  Then the gaps are updated and the next length follows.

Documents of equal length are interchangeable, so a superstep moves runs of equal documents and of equal
gaps.  The runs are few, however large the corpus: there are as many lengths as tokens in a sequence.  They
are matched on the driver, from one count per length.  Measuring, ranking and placing the documents, which
is the work that grows with them, is spread over the cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcraft.llm.storage import read_table, stored
from feedcraft.llm.tokens import encoder, send_vocabulary

#: Tokens in a sequence.
CAPACITY = 2048
#: Id written after each document.
END = 0
#: Parts in which the documents of one length are ranked, so that a very common length is no single task.
_RANKING_PARTS = 1024


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents of each length go, when there are ``counts[length]`` of them.

    Each row places a run: length, first rank, first sequence, documents in each sequence, first offset.
    The run ends where the next row of the length begins.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: runs of sequences, as first and number
    sizes: list[int] = []  # of the gaps there are, ascending
    placed, opened = [], 0

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            successor = bisect_left(sizes, length)
            if successor < len(sizes):
                size = sizes[successor]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del sizes[successor]
            else:
                size, first = capacity, opened
                number = -(-waiting // (capacity // length))
                opened += number
            each = min(size // length, waiting)
            used = min(number, waiting // each)
            placed.append((length, rank, first, each, capacity - size))
            leave(size - each * length, first, used)
            leave(size, first + used, number - used)
            rank, waiting = rank + used * each, waiting - used * each
    return np.array(sorted(placed), np.int64).reshape(-1, 5)


def token_pieces(documents: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """The token ids of each document and ``END``, cut where they exceed a sequence.

    Only longer documents are cut, into full pieces behind a first one that takes the rest.  Returns
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    sent = send_vocabulary(documents.sparkSession, vocabulary)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(sent).packed_ids
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encode(text.as_py()) + END.to_bytes(4, "little"))
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size, capacity), size]
                rows += [(doc, i, a, b - a, crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(work, ", ".join(f"{name} long" for name in names))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    All other columns stay; they also order rows of equal length, and equal rows are interchangeable.
    """
    names = pieces.columns
    parted = stored(pieces.withColumn("_part", F.pmod(F.xxhash64(*names), F.lit(_RANKING_PARTS))), "pieces")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    parts = stored(parted.groupBy("length", "_part").agg(F.count("*").alias("n")).withColumn("_before", before), "ranks")
    counts = {int(length): n for length, n in parts.groupBy("length").agg(F.sum("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))

    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*names)) - 1
    ranked = parted.withColumn("_rank", within).join(parts.drop("n"), ["length", "_part"])
    ranked = ranked.select(*names, (F.col("_rank") + F.col("_before")).alias("_rank"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, first_sequence, each, first_offset = plan.value.T
        starts = (length << 40) + first_rank
        for batch in batches:
            size, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_rank"))
            run = np.searchsorted(starts, (size << 40) + rank, side="right") - 1
            over, place = np.divmod(rank - first_rank[run], each[run])
            found = [first_sequence[run] + over, first_offset[run] + place * size]
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found)], [*names, "sequence_id", "offset"])

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(work, schema)


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts take the
    one token that ends them, repeated rows are packed each for itself, and an empty table gives no rows.
    """
    return pack(token_pieces(documents, CAPACITY, vocabulary)).withColumn("piece", F.col("piece").cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents in sequences of 2,048 tokens."""
    return pack_documents(docs)
