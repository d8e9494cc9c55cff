"""Phrases whose words keep company more often than chance would have it.

Counting every phrase of a corpus costs far more than counting those that can be frequent.  So those frequent in a sample
are proposed first.  A full pass then counts them and their border: every phrase that is not proposed itself while both
phrases one word shorter inside it are.  Most of the border is rare, so short hashes are counted there instead of texts; they
take less room and never come out below the phrases' own counts.  If a hash on the border proves frequent, the sample has
missed a phrase, and a further pass counts the texts of such phrases and of the longer ones that hold them.  Every frequent
phrase is then counted: the least part of it that was not proposed lies on the border.  So all counts are exact, whatever the
sample held.

What is proposed or missed goes to the tasks as a bitmap of fixed size.  Phrases that share a bit with such a one are
counted for nothing, but none is lost, so a corpus that outgrows the bitmap takes longer and gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedcraft.llm.storage import Stored, read_table

#: Occurrences that make a phrase frequent, its greatest number of words, and phrases returned for each language.
FREQUENT, LONGEST, TOP = 100, 5, 2000
#: Share of the documents in the sample, and of the expected occurrences that it takes to propose a phrase.
SAMPLE, EASED = 0.1, 0.3
#: The bitmap of proposed phrases has two to this power bits (8 MB).
BITS = 26
#: Bits of the hashes that stand for phrases on the border.
SHORT = 40
#: Words that a task counts at a time.
CHUNK = 1_000_000

_COUNTS = "lang string, words int, phrase string, f long"
_SCHEMA = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("f", pa.int64()), ("hash", pa.int64())])
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PAGE = 15  # Spark's bitmaps hold two to this power bits each


class _Words(dict):
    """Numbers for the words met so far; 0 ends a piece of text, 1 is no word."""

    def __init__(self):
        super().__init__({b"\n": 0, b"": 1})
        self.said, self.hashes = [b"", b""], [0, 0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.said)
        self.said.append(word)
        self.hashes.append(xxh64_intdigest(word))
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        """The words of a text and the ends of its pieces."""
        parts = f"{text or ''}\n".encode().lower().translate(_ENDS).replace(b"\n", b" \n ").split(b" ")
        found = np.fromiter(map(self.__getitem__, parts), np.int64, len(parts))
        return found[found != 1]


def _grown(shorter: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are one word longer."""
    return (shorter ^ words) * _ODD


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = _bit(hashes)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _both(chosen: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where a phrase and the one that begins with its second word are both ``chosen``."""
    return chosen & np.append(chosen[1:], False) & np.append(at[1:] == at[:-1] + 1, False)


def _tally_hashes(lang: str, numbers: np.ndarray, words: _Words, proposed, counted) -> Iterator[pa.RecordBatch]:
    """Count the short hashes on the border of the proposed phrases in a run of words of one language.

    ``proposed`` and ``counted`` are bitmaps; an earlier pass has counted the border of the latter.
    """
    hashes = np.array(words.hashes, np.uint64)[numbers]
    at = np.flatnonzero(numbers)  # where the phrases of this length begin
    phrase, old = np.full(len(at), xxh64_intdigest(lang.encode()), np.uint64), np.full(len(at), counted is not None)
    for length in range(1, LONGEST + 1):
        phrase = _grown(phrase, hashes[at + length - 1])
        known = _holds(proposed, phrase)
        short, times = np.unique(phrase[~(known | old)] >> np.uint64(64 - SHORT), return_counts=True)
        text = [pa.nulls(len(short), kind) for kind in _SCHEMA.types[:3]]
        yield pa.record_batch([*text, pa.array(times, pa.int64()), pa.array(short.astype(np.int64))], schema=_SCHEMA)
        # A phrase one word longer matters if both phrases of the present length in it are proposed.
        both = _both(known, at)
        if counted is None:
            old = old[both]
        else:
            old = _both(_holds(counted, phrase) & old, at)[both]
        at, phrase = at[both], phrase[both]


def _tally(lang: str, numbers: np.ndarray, words: _Words, proposed, missed) -> Iterator[pa.RecordBatch]:
    """Count the proposed phrases in a run of words of one language, or with ``missed`` only those that hold a missed one."""
    said, hashes = np.array(words.said, object), np.array(words.hashes, np.uint64)[numbers]
    at = np.flatnonzero(numbers)
    phrase, key = np.full(len(at), xxh64_intdigest(lang.encode()), np.uint64), np.zeros(len(at), np.int64)
    holds_missed = np.zeros(len(at), bool)
    if missed is None:
        yield pa.record_batch([[lang], [0], [""], [len(at)], [None]], schema=_SCHEMA)
    for length in range(1, LONGEST + 1):
        phrase = _grown(phrase, hashes[at + length - 1])
        if missed is not None:
            holds_missed |= _holds(missed, phrase)
        chosen = _holds(proposed, phrase) | holds_missed
        at, phrase, key, holds_missed = at[chosen], phrase[chosen], key[chosen], holds_missed[chosen]
        _, first, key, times = np.unique(
            key << 32 | numbers[at + length - 1], return_index=True, return_inverse=True, return_counts=True
        )
        if missed is not None:
            first, times = first[holds_missed[first]], times[holds_missed[first]]
        text = said[numbers[at[first]]]
        for step in range(1, length):
            text = text + b" " + said[numbers[at[first] + step]]
        for i in range(0, len(text), 100_000):
            part = text[i : i + 100_000]
            yield pa.record_batch(
                [pa.array([lang] * len(part)), pa.array([length] * len(part), pa.int32()), pa.array(part, pa.string()),
                 pa.array(times[i : i + 100_000], pa.int64()), pa.nulls(len(part), pa.int64())], schema=_SCHEMA)
        # Both phrases one word shorter inside a frequent phrase are frequent, so they are proposed or hold a missed one.
        both = _both(np.ones(len(at), bool), at)
        holds_missed = (holds_missed | np.append(holds_missed[1:], False))[both]
        at, phrase, key = at[both], phrase[both], key[both]


def _tally_all(lang: str, numbers: np.ndarray, words: _Words, proposed) -> Iterator[pa.RecordBatch]:
    """Count the proposed phrases by their texts and their border by short hashes."""
    yield from _tally(lang, numbers, words, proposed, None)
    yield from _tally_hashes(lang, numbers, words, proposed, None)


def _frequent(documents: DataFrame, least: int, tally, *maps: Broadcast | None) -> DataFrame:
    """What ``tally`` finds ``least`` times or more with the bitmaps ``maps``: phrases, hashes, and words of a language."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [b and np.frombuffer(b.value, np.uint8) for b in maps]
        words, waiting, size = _Words(), {}, 0

        def rest() -> Iterator[pa.RecordBatch]:
            for lang, runs in waiting.items():
                yield from tally(lang, np.concatenate(runs), words, *bits)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                numbers = words.numbers(text)
                waiting.setdefault(lang, []).append(numbers)
                size += len(numbers)
                if size >= CHUNK:
                    yield from rest()
                    words, waiting, size = _Words(), {}, 0
        yield from rest()

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = texts.mapInArrow(work, f"{_COUNTS}, hash long").groupBy("lang", "words", "phrase", "hash").agg(F.sum("f").alias("f"))
    return Stored(found.where((F.col("f") >= least) | (F.col("words") == 0)), "phrases").rows


def _bitmap(found: DataFrame) -> bytes:
    """The bits of all hashes in ``found``, gathered in pieces of 4 KB; at most ``2 ** BITS`` bits in all."""
    bits = found.where("hash IS NOT NULL").select(F.shiftright("hash", SHORT - BITS).alias("bit"))
    pages = bits.groupBy(F.shiftright("bit", _PAGE).alias("page")).agg(F.expr(f"bitmap_construct_agg(bit & {(1 << _PAGE) - 1})").alias("bits"))
    whole = bytearray(1 << BITS - 3)
    for page, bits in pages.collect():
        whole[page << _PAGE - 3 : page + 1 << _PAGE - 3] = bits
    return bytes(whole)


def _proposals(sample: DataFrame, least: int) -> bytes:
    """The bits of all phrases that occur ``least`` times in the sample, found one length after the other."""
    proposed, counted = bytes(1 << BITS - 3), None
    for _ in range(LONGEST):
        now = sample.sparkSession.sparkContext.broadcast(proposed)
        found = np.frombuffer(_bitmap(_frequent(sample, least, _tally_hashes, now, counted)), np.uint8)
        wider = (found | np.frombuffer(proposed, np.uint8)).tobytes()
        if wider == proposed:
            break
        proposed, counted = wider, now
    return proposed


def frequent_phrases(documents: DataFrame, least: int = FREQUENT, sample: float = SAMPLE) -> DataFrame:
    """Every phrase of up to five words that occurs ``least`` times or more in its language, with the exact number.

    ``documents`` needs ``lang`` and ``text``; other columns are ignored.  Null languages are ``und``, null texts
    empty.  A to Z are lower-cased; phrases lie within pieces of text that punctuation and line breaks end.  Returns
    ``lang, words, phrase, f`` and for each language a row of zero words with the number of all its words.
    """
    texts, send = documents.select("lang", "text"), documents.sparkSession.sparkContext.broadcast
    eased = max(2, round(EASED * sample * least))  # few phrases should be missed, since they cost another pass
    proposed = send(_proposals(Stored(texts.sample(sample, seed=42), "phrase_sample").rows, eased))
    found = _frequent(texts, least, _tally_all, proposed)
    phrases, missed = found.where("hash IS NULL").drop("hash"), _bitmap(found)
    if any(missed):
        phrases = phrases.union(_frequent(texts, least, _tally, proposed, send(missed)).drop("hash"))
    return phrases.select("lang", "words", "phrase", "f")


def collocations(documents: DataFrame, least: int = FREQUENT, top: int = TOP, sample: float = SAMPLE) -> DataFrame:
    """The phrases of two to five words whose parts meet most above chance, ranked within each language.

    Cutting a phrase in two gives the occurrences ``l`` and ``r`` of its parts; ``score`` is a thousand times the ratio
    of its own occurrences ``a`` to those that parts scattered over all ``n`` words would give.  The lowest cut counts.
    Phrases that never occur outside one longer phrase are left out.  Equal scores are ordered by ``a``, then by the
    phrase's bytes.  See :func:`frequent_phrases` for ``documents``; an empty table gives no rows.
    """
    counts = frequent_phrases(documents, least, sample)
    phrases = counts.where("words > 0").select("lang", "words", "phrase", "f")
    first, rest = F.expr("substring_index(phrase, ' ', k)"), F.expr("substring_index(phrase, ' ', k - words)")
    cuts = phrases.where("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.select("lang", "phrase", "words", F.col("f").alias("a"), "k", first.alias("first"), rest.alias("rest"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    sizes = counts.where("words = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    cut = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    wide = {c: F.col(c).cast("decimal(38,0)").alias(c) for c in "alrn"}
    score = F.expr("(1000 * wide.a * wide.n) div (wide.l * wide.r)")  # beyond 64 bits before the division
    scored = cut.withColumn("wide", F.struct(*wide.values())).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase that is always part of a longer one is always part of one that has just one word more.
    longer = phrases.where("words > 2")
    inner = [longer.select("lang", F.expr(f"substring_index(phrase, ' ', {n})").alias("phrase"), F.col("f").alias("a")) for n in ("words - 1", "1 - words")]
    own = lowest.join(inner[0].union(inner[1]).distinct(), ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of each language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
