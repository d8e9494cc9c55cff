"""Near-duplicate vectors by lattice hashing.

Each table projects a vector at random onto two times eight dimensions and rounds both parts to the nearest
point of the E8 lattice, the densest packing of balls in eight dimensions.  The vector also visits the
neighbouring cell of each part, the one it would fall into next, so that two close vectors on either side of a
border still meet.  Vectors that share a cell and a label are compared by cosine, and those that are close
are joined to candidate groups.  Within each group all members are compared once more, in double precision,
which gives the exact links, also of pairs that never shared a cell.

Equal vectors are one class and are compared once.  The members of a large cell or group are dealt to blocks, and
every two blocks meet in a task of their own, so that no task holds a whole group.  Members are compared by matrix
products where they lie; what leaves a task is one row per member, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcraft.llm.components import connected_components
from feedcraft.llm.storage import read_table, stored

#: Vectors are linked from this cosine on.
THRESHOLD = 0.93
#: Hash tables, and the length of a unit vector's projection in units of the lattice.  With these values two
#: vectors at the threshold share a cell with a probability over 0.999.
TABLES, SCALE = 10, 0.9
SEED = 42

_TILE = 256  # members compared with a block at a time
_ROOT = 5  # a group has one block more for each time that this goes into the root of its size


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Twice the nearest E8 lattice point of each row of eight numbers (twice, to keep them whole)."""

    def even(y: np.ndarray) -> np.ndarray:
        """Nearest whole numbers with an even sum: if it is odd, the worst rounding goes the other way."""
        near = np.rint(y)
        off = y - near
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(near.sum(axis=1) % 2)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] < 0, -1, 1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return (2 * np.where(closer[:, None], whole, half)).astype(np.int64)


def _next_e8(x: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Twice the lattice point whose cell lies next in the direction from ``point`` to ``x``."""
    away = x - point / 2
    length = np.maximum(np.sqrt((away**2).sum(axis=1, keepdims=True)), 1e-12)
    return nearest_e8(x + away / length * 0.75)


def cells(unit: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """Numbers of the four cells of each unit vector in each table, as rows by table by cell."""
    rng = np.random.default_rng([SEED, unit.shape[1]])
    mix = rng.integers(1, 1 << 62, size=(tables, 2, 8), dtype=np.int64) | 1
    found = np.empty((len(unit), tables, 4), np.int64)
    for t in range(tables):
        basis = np.linalg.qr(rng.standard_normal((max(unit.shape[1], 16), 16)))[0][: unit.shape[1]]
        shadow = unit @ basis * (scale * np.sqrt(unit.shape[1] / 8))
        own = []
        for part in range(2):
            x = shadow[:, 8 * part : 8 * part + 8]
            point = nearest_e8(x)
            own.append([(p * mix[t, part]).sum(axis=1) for p in (point, _next_e8(x, point))])
        for i in range(4):
            found[:, t, i] = (own[0][i // 2] * 31 + own[1][i % 2]) ^ t
    return found


def _unit(vector: list | None) -> np.ndarray | None:
    if not vector or None in vector:
        return None
    x = np.array(vector, np.float64)
    length = np.sqrt((x / (top := np.abs(x).max() or 1)) @ (x / top)) * top if np.isfinite(x).all() else 0
    return x / length if length else None


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key of label and vector, and the unit vector; both null where the vector links with nothing."""
    for batch in batches:
        keys, units = [], []
        for label, vector in zip(batch.column("label").to_pylist(), batch.column("embedding").to_pylist()):
            unit = None if label is None else _unit(vector)
            units.append(None if unit is None else unit.tobytes())
            keys.append(None if unit is None else blake2b(f"{label} ".encode() + units[-1], digest_size=16).digest())
        columns = [batch.column("vec_id"), batch.column("label"), pa.array(keys, pa.binary()), pa.array(units, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "key", "unit"])


def _in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each class, with its unit vector in single precision."""
    for batch in batches:
        rows = sorted(batch.to_pylist(), key=lambda row: len(row["unit"]))
        for _, same_length in groupby(rows, key=lambda row: len(row["unit"])):
            same_length = list(same_length)
            for start in range(0, len(same_length), 512):
                part = same_length[start : start + 512]
                units = np.stack([np.frombuffer(row["unit"]) for row in part])
                label = [int.from_bytes(blake2b(row["label"].encode(), digest_size=8).digest(), "little", signed=True) for row in part]
                found = cells(units).reshape(len(part), -1) ^ np.array(label)[:, None]  # only under one label
                columns = [
                    pa.array([row["vec_id"] for row in part], pa.int64()),
                    pa.array([list(set(own)) for own in found.tolist()], pa.list_(pa.int64())),
                    pa.array([unit.tobytes() for unit in units.astype(np.float32)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cells", "unit"])


def _dealt(members: DataFrame, sizes: DataFrame, group: str) -> DataFrame:
    """Bring every two members of a group together in one run of rows of one task.

    ``sizes`` has the number of ``members`` of each ``group``.  Both the number of blocks and their size grow with
    the root of a group's size, and a member goes to as many tasks as its group has blocks.
    """
    blocks = (1 + F.floor(F.sqrt("members") / _ROOT)).alias("blocks")
    large = stored(sizes.select(group, blocks).where("blocks > 1"), "large_groups")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = members.join(large, group, "left").withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    run = [group, "low", "high", "dimension"]
    rest = [c for c in members.columns if c not in (group, "vec_id")]
    met = placed.select(group, low, high, F.length("unit").alias("dimension"), "vec_id", "block", *rest)
    return met.repartition(group, "low", "high").sortWithinPartitions(*run, "vec_id")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The columns of each run of rows that :func:`_dealt` has brought together: ids, places in either block, and others."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (_, low, high, _), run in groupby(rows, key=lambda row: row[:4]):
        ids, block, units, *rest = list(zip(*run))[4:]
        block = np.array(block)
        yield np.array(ids), np.flatnonzero(block == low), np.flatnonzero(block == high), b"".join(units), *rest


def _compare(
    units: np.ndarray, first: np.ndarray, second: np.ndarray, weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the members at the places ``first`` with those at ``second``, which are the same or all others.

    Returns the weight of the other members within the threshold, and the first place reachable by such links.
    """
    size, one_block = len(units), np.array_equal(first, second)
    links, root = np.zeros(size, np.int64), np.arange(size)
    counted = False
    while True:
        before = root.copy()
        for start in range(0, len(first), _TILE):
            rows = first[start : start + _TILE]
            near = units[rows] @ units[second].T >= threshold
            if one_block:
                near[np.arange(len(rows)), start + np.arange(len(rows))] = True
            if not counted:
                links[rows] += near @ weights[second] - (weights[rows] if one_block else 0)
                if not one_block:
                    links[second] += weights[rows] @ near
            root[rows] = np.minimum(root[rows], np.where(near, root[second], size).min(axis=1, initial=size))
            root[second] = np.minimum(root[second], np.where(near, root[rows][:, None], size).min(axis=0, initial=size))
        counted = True
        root = root[root]
        if (root == before).all():
            return links, root


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each member of a cell with the one that stands for its group there."""
    for ids, first, second, units in _runs(batches):
        if len(ids) > 1:
            units = np.frombuffer(units, np.float32).reshape(len(ids), -1)
            _, root = _compare(units, first, second, np.ones(len(ids), np.int64), THRESHOLD - 1e-5)
            some = root < np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[root[some]])], ["vec_id", "root"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links of each member of a candidate group to those it meets, and the smallest id they lead to."""
    for ids, first, second, units, weights in _runs(batches):
        links, root = _compare(np.frombuffer(units).reshape(len(ids), -1), first, second, np.array(weights), THRESHOLD)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, links, ids[root])], ["vec_id", "links", "root"])


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links between vectors of equal label with a cosine of 0.93 or more.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are ignored.  A vector that is null,
    empty or zero, that holds nulls or non-finite numbers, or that has no label, links with nothing; so do
    vectors of different lengths.  Returns ``vec_id``, ``n_links`` and ``component_id``, the smallest id
    reachable by links, one row per vector; an empty table gives none.
    """
    wanted = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    known = stored(wanted.mapInArrow(_classes, "vec_id long, label string, key binary, unit binary"), "vectors")
    classes = known.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("unit").alias("unit"), F.count("*").alias("n")
    )
    classes = stored(classes, "vector_classes")
    placed = stored(classes.mapInArrow(_in_cells, "vec_id long, cells array<long>, unit binary"), "vector_cells")
    sizes = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("members"))
    near = _dealt(placed.select(F.explode("cells").alias("cell"), "vec_id", "unit"), sizes, "cell")
    candidates = connected_components(near.mapInArrow(_meet, "vec_id long, root long").distinct())

    members = classes.join(candidates.withColumnRenamed("node", "vec_id"), "vec_id").select("component", "vec_id", "unit", "n")
    sizes = candidates.groupBy("component").agg(F.count("*").alias("members"))
    met = stored(_dealt(members, sizes, "component").mapInArrow(_settle, "vec_id long, links long, root long"), "vector_links")
    # A group that was dealt to several tasks has a root in each of them.
    groups = connected_components(met.select("vec_id", "root").distinct()).withColumnRenamed("node", "vec_id")
    links = met.groupBy("vec_id").agg(F.sum("links").alias("links")).join(groups, "vec_id", "left")
    found = classes.select("key", "vec_id", "n").join(links, "vec_id", "left").select(
        "key",
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    return known.select("vec_id", "key").join(stored(found, "vector_groups"), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links, its group and whether it is the one of the group to keep."""
    return near_vectors(read_table(spark, folder, "embeddings")).withColumn("kept", F.expr("vec_id = component_id"))
