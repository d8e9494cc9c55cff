"""Passages that stand in a corpus more than once, wherever they begin.

A window of 35 words is repeated if the same words stand somewhere else.  Comparing all windows would mean shuffling a
hash for every word.  Instead, shorter anchors are hashed at those places of each document that belong to a difference
cover: five of every 21 places, such that for any two places some common step from both leads into the cover.  So two
equal windows always hold equal anchors at the same distance from their starts, whatever their places, and only windows
around anchors that recur need hashes of their own.

Both times the hashes met once are reported back rather than those met often: a group of any size shrinks to a count
before it is shuffled, and what is left is one row for a lone place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedcraft.llm.storage import Stored, read_table

#: Words in a window.
WINDOW = 35
#: Places modulo the period at which anchors begin; every number below the period is a difference of two of them.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
#: Words whose hashes a worker remembers; when full, it starts afresh.
REMEMBERED = 1_000_000

_KEY = ["doc_id", "mark"]
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_KEPT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


@lru_cache(maxsize=1)
def _remembered() -> _Hashes:
    return _Hashes()


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # bytes split at ASCII blanks alone


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_remembered().__getitem__, words), np.uint64, len(words))


def _runs(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of ``length`` words from every place on, put together from runs that double in length."""
    size, run, factor = 0, np.zeros(len(words) + 1, np.uint64), base
    part, span = words, 1
    while True:
        if length & span:
            starts = len(words) - size - span + 1
            run = run[:starts] * np.uint64(factor) + part[size : size + starts]
            size += span
        if size == length:
            return run ^ run >> np.uint64(29)
        part, span = part[:-span] * np.uint64(factor) + part[span:], span * 2
        factor = factor * factor % (1 << 64)


def _anchor_places(n_words: int, anchor: int) -> np.ndarray:
    """Where the anchors of a document begin."""
    places = (np.arange(0, n_words, PERIOD)[:, None] + COVER).ravel()
    return places[: np.searchsorted(places, n_words - anchor, "right")]


def _suspects(n_words: int, window: int, lone: list[dict] | None) -> np.ndarray:
    """Marks the windows that hold an anchor which recurs; ``lone`` has the bits of those that do not."""
    anchor = window - PERIOD + 1
    places = _anchor_places(n_words, anchor)
    bits = np.zeros(len(places) // 64 + 1, np.int64)
    for page in lone or ():
        bits[page["page"]] = page["bits"]
    recurs = places[np.unpackbits(bits.view(np.uint8), bitorder="little")[: len(places)] == 0]
    change = np.zeros(n_words + 2, np.int64)
    np.add.at(change, np.maximum(recurs - PERIOD + 1, 0), 1)
    np.add.at(change, recurs + 1, -1)
    return np.cumsum(change)[: n_words - window + 1] > 0


def _anchors(documents: DataFrame, window: int) -> DataFrame:
    anchor = window - PERIOD + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, mark, text in zip(batch["doc_id"], batch["mark"], batch["text"].to_pylist()):
                words = _words(text)
                if len(words) < window:
                    continue
                places = _anchor_places(len(words), anchor)
                found = _runs(_hashed(words), anchor, _BASES[0])[places].view(np.int64)
                yield pa.record_batch([pa.repeat(doc, len(found)), pa.repeat(mark, len(found)), np.arange(len(found)), found], names=names)

    names = [*_KEY, "anchor", "hash"]
    return documents.mapInArrow(work, "doc_id long, mark long, anchor long, hash long")


def _suspect_windows(documents: DataFrame, window: int) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, mark, text, lone in zip(batch["doc_id"], batch["mark"], batch["text"].to_pylist(), batch["lone"].to_pylist()):
                words = _words(text)
                if len(words) < window:
                    continue
                places = np.flatnonzero(_suspects(len(words), window, lone))
                if len(places):
                    hashed = _hashed(words)
                    runs = [_runs(hashed, window, base)[places].view(np.int64) for base in _BASES]
                    yield pa.record_batch([pa.repeat(doc, len(places)), pa.repeat(mark, len(places)), places, *runs], names=names)

    names = [*_KEY, "place", "hash", "check"]
    return documents.mapInArrow(work, "doc_id long, mark long, place long, hash long, check long")


def _met_once(hashes: DataFrame, keys: list[str], place: str) -> DataFrame:
    """The places whose hash no other place has."""
    once = hashes.groupBy(*keys).agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in (*_KEY, place)])
    return once.where("n = 1").select(*_KEY, place)


def _with(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Join what was found out about each document, if anything."""
    other = found.withColumnsRenamed({c: f"_{c}" for c in _KEY})
    same = documents["doc_id"].eqNullSafe(other["_doc_id"]) & (documents["mark"] == other["_mark"])
    return documents.join(other, same, "left").drop("_doc_id", "_mark")


def without_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a window of words which also begins somewhere else.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Words are what stands between ASCII
    blanks, unchanged.  All occurrences go, the first included, and windows are judged on the texts as given.  Returns
    ``doc_id``, ``text`` (the words that stay, joined by single blanks), ``n_words`` and ``n_removed``, one row per
    document.  Null texts are empty.  Rows that repeat a document, with its id or another or none, are copies of each
    other and lose their windows like any.  An empty table gives no rows.  ``window`` must be 21 words or more.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # An id that is not repeated tells a document apart; otherwise its text must help, at eight more bytes for every hash.
    unclear = texts.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    texts = texts.withColumn("mark", F.lit(0).cast("long") if unclear.isEmpty() else F.xxhash64("text"))
    lone = _met_once(_anchors(texts, window), ["hash"], "anchor").groupBy(*_KEY, F.expr("anchor div 64").alias("page"))
    pages = lone.agg(F.expr("bit_or(shiftleft(1L, cast(anchor % 64 as int)))").alias("bits"))
    anchors = Stored(pages.groupBy(*_KEY).agg(F.collect_list(F.struct("page", "bits")).alias("lone")), "lone_anchors").rows
    suspects = _with(texts, anchors)
    single = _met_once(_suspect_windows(suspects, window), ["hash", "check"], "place")
    windows = Stored(single.groupBy(*_KEY).agg(F.collect_list("place").alias("single")), "single_windows").rows

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, lone, single in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "lone", "single"))):
                words = _words(text)
                stays = np.ones(len(words), bool)
                if len(words) >= window:
                    repeated = _suspects(len(words), window, lone)
                    repeated[single or []] = False
                    begins = np.append(repeated.astype(np.int64), np.zeros(window, np.int64))
                    covered = np.cumsum(begins - np.append(np.zeros(window, np.int64), begins[:-window]))
                    stays = covered[: len(words)] == 0
                kept = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
                rows.append((doc, b" ".join(kept), len(words), len(words) - len(kept)))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _KEPT.types)], schema=_KEPT)

    return _with(suspects, windows).mapInArrow(work, "doc_id long, text string, n_words long, n_removed long")


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages leave of every document, as sizes and a digest."""
    left = without_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
