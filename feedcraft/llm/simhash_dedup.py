"""Near duplicates by SimHash fingerprints that meet in the middle.

Two fingerprints within three bits of each other, of 64 bits in three blocks, differ in at most two bits
outside one of the blocks.  With that block set aside, each of them reaches the point between both by
changing one bit.  So every fingerprint emits its one-bit variants for each block set aside, equal variants
are brought together by a shuffle, and the pairs that meet are verified.

Where very many different fingerprints meet in one variant, comparing all pairs would grow with the square
of their number.  Those fingerprints emit variants of all 64 bits instead: within one bit for an even number
of set bits, within two for an odd one.  Any two at a distance of three, which differ in parity, still meet,
at most 2,081 fingerprints can share such a variant, and whoever shares it is linked with the member
closest to it, so one link for each member suffices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedcraft.llm.components import connected_components
from feedcraft.llm.storage import by_row, numbered, only, read_table, stored

#: Bit distance up to which fingerprints are linked; the variants are laid out for this distance.
MAX_DISTANCE = 3
#: Words in a shingle.
SHINGLE = 3
#: Different fingerprints in one variant of which all pairs are compared.
COMPARED = 32

_BLOCKS = ((0, 21), (21, 42), (42, 64))
_LANES = np.uint64(0x0101010101010101)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for bit in range(8):  # the same bit of all eight bytes at once; up to 255 of them add up within a byte
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, np.arange(0, len(hashes), 255))
        counts[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(hashes)))


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: letters A-Z in lower case, words cut at ASCII blanks.

    Every run of ``shingle`` words counts, repeats included; a shorter text counts as one run.  No words
    give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    return _majority(np.fromiter((xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64))


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every document's whole text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_signed(fingerprint(text.as_py(), shingle)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(work, "doc_id long, fingerprint long")


def _variants(source: DataFrame, changes: list[tuple[int, int]], extra: F.Column) -> DataFrame:
    """Each fingerprint with every change: the bits that stay, then the bits that flip."""
    table = ", ".join(f"named_struct('keep', {_signed(keep)}L, 'flip', {_signed(flip)}L)" for keep, flip in changes)
    change = F.explode(F.expr(f"array({table})")).alias("change")
    return source.select("doc_id", "fingerprint", change).select(
        F.col("fingerprint").bitwiseAND(F.col("change.keep")).bitwiseXOR(F.col("change.flip")).alias("variant"),
        "fingerprint", "doc_id", extra.alias("far"),
    )


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    parts = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
    return [np.concatenate(column) for column in zip(*parts)]


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    pairs = np.unique(np.stack([a, b], axis=1), axis=0) if len(a) else np.empty((0, 2), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verified pairs that share a variant; a member of a crowded variant comes as a link with itself."""
    columns = _columns(batches)
    if not columns:
        return
    variant, bits, doc = (c[order] for order in [np.argsort(columns[0], kind="stable")] for c in columns[:3])
    first = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
    size = np.repeat(sizes := np.diff(np.r_[first, len(variant)]), sizes)
    crowded = size > COMPARED
    left, right = [doc[crowded]], [doc[crowded]]
    for step in range(1, COMPARED):
        near = np.flatnonzero((variant[step:] == variant[:-step]) & ~crowded[step:])
        if not len(near):
            break
        near = near[np.bitwise_count((bits[near] ^ bits[near + step]).view(np.uint64)) <= MAX_DISTANCE]
        left.append(doc[near])
        right.append(doc[near + step])
    yield _links(np.concatenate(left), np.concatenate(right))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the members of each variant to its first close member."""
    columns = _columns(batches)
    if not columns:
        return
    order = np.lexsort((columns[2], columns[3], columns[0]))
    variant, doc, far = columns[0][order], columns[2][order], columns[3][order]
    first = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
    centre = np.repeat(first, np.diff(np.r_[first, len(variant)]))
    linked = (far[centre] == 0) & (centre != np.arange(len(variant)))
    yield _links(doc[centre][linked], doc[linked])


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` between documents whose fingerprints lie within three bits, enough to connect them all.

    ``distinct`` holds ``doc_id`` and ``fingerprint``, each fingerprint once.
    """
    every = (1 << 64) - 1
    aside = []
    for number, (low, high) in enumerate(_BLOCKS):
        block = (1 << high) - (1 << low)
        mark = number << low  # keeps the variants of different blocks apart
        aside += [(every ^ block, mark | flip) for flip in [0, *(1 << i for i in range(64) if not low <= i < high)]]
    met = _variants(distinct, aside, F.lit(0)).repartition("variant").mapInArrow(_compare, "a long, b long")
    met = stored(met.distinct(), "fingerprint_links")

    crowded = distinct.join(met.where("a = b").select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
    odd = F.bit_count("fingerprint") % 2 == 1
    near = [(every, flip) for flip in [0, *(1 << i for i in range(64))]]
    two = [(every, (1 << i) | (1 << j)) for i, j in combinations(range(64), 2)]
    balls = _variants(crowded, near, F.lit(0)).union(_variants(crowded.where(odd), two, F.lit(1)))
    return met.where("a <> b").union(balls.repartition("variant").mapInArrow(_gather, "a long, b long").distinct())


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most three bits.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored, null text counts as empty, and
    all empty texts share the fingerprint zero.  Returns ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id of the group, one row per document; an empty table gives none.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    groups = connected_components(near_links(distinct)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id").alias("component_id")
    named = stored(distinct.join(groups, "doc_id", "left").select("fingerprint", component), "fingerprint_groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and the smallest id of its group."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the first in the table; ids may repeat or be missing."""
    rows = numbered(docs)
    return only(rows, near_duplicates(by_row(rows, "text")).where("doc_id = component_id"))
