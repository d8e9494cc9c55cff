"""Document quality from a text classifier and the record of the site a document comes from.

The classifier sees the make-up of a text: how often each kind of character follows each other kind, and
how many lines repeat.  Its evidence is averaged for every site and for every section of a site.  Small
groups say little about themselves, so a section is shrunk toward its site and a site toward the whole
corpus, by as much as the spread between the groups warrants (empirical Bayes).  A document's quality is its
own evidence on top of what its section lets expect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from feedcraft.llm.storage import ROW, by_row, numbered, only, read_table, stored

#: Documents below this probability of being good are rejected.
THRESHOLD = 0.5

_KINDS = 8
#: Evidence is held this far from 0 and 1, so that a site's record can still weigh in.
_EDGE = 1e-4


def _kinds() -> np.ndarray:
    """Kind of each UTF-8 byte: other control and blank, lower case, upper case, digit, blank, sentence mark, symbol, beyond ASCII."""
    kinds = np.zeros(256, np.uint8)
    kinds[0x21:0x7F] = 6
    kinds[ord("a") : ord("z") + 1] = 1
    kinds[ord("A") : ord("Z") + 1] = 2
    kinds[ord("0") : ord("9") + 1] = 3
    kinds[ord(" ")] = 4
    kinds[[ord(c) for c in ".,;:?'\"()-"]] = 5
    kinds[0x80:] = 7
    return kinds


_KIND = _kinds()


def make_up(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of neighbouring character kinds, and the share of repeated lines."""
    features = np.zeros(_KINDS * _KINDS + 1)
    if text and len(text) > 1:
        kinds = _KIND[np.frombuffer(text, np.uint8)]
        pairs = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS * _KINDS)
        features[:-1] = np.sqrt(pairs / (len(text) - 1))
        lines = [line for line in text.split(b"\n") if line]
        features[-1] = 1 - len(set(lines)) / len(lines) if lines else 0
    return features


def text_features(documents: DataFrame, *site: str) -> DataFrame:
    """``doc_id``, the columns that name the site and ``features`` of every document's whole text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [make_up(text.as_py()).astype(np.float32) for text in batch.column("text")]
            kept = [batch.column(c) for c in ("doc_id", *site)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.list_(pa.float32()))], ["doc_id", *site, "features"])

    texts = documents.select("doc_id", *[F.col(c).cast("string") for c in site], F.col("text").cast("binary"))
    schema = texts.drop("text").schema.add("features", ArrayType(FloatType()))
    return texts.mapInArrow(work, schema)


def _evidence(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability by the text alone that a document is good; without labels of both kinds, one half."""
    known = features.join(labels.where("good is not null").groupBy("doc_id").agg(F.max("good").alias("good")), "doc_id")
    known = stored(known.select(array_to_vector("features").alias("x"), F.col("good").cast("double")), "labelled_features")
    if known.agg(F.countDistinct("good")).first()[0] < 2:
        return features.drop("features").withColumn("evidence", F.lit(0.5))
    model = LogisticRegression(featuresCol="x", labelCol="good", probabilityCol="p", maxIter=40, regParam=1e-4).fit(known)
    scored = model.transform(features.withColumn("x", array_to_vector("features")))
    share = F.greatest(F.lit(_EDGE), F.least(F.lit(1 - _EDGE), vector_to_array("p")[1]))
    return scored.withColumn("evidence", share).drop("x", "p", "rawPrediction", "prediction", "features")


def _shrunk(groups: DataFrame, toward: Column, spread: Column) -> Column:
    """Posterior mean of a group of ``n`` documents with sum ``total``, whose prior is worth ``1 / spread`` of them."""
    return (F.col("total") * spread + toward) / (F.col("n") * spread + 1)


def _spread(groups: DataFrame, mean: float, around: Column | None = None, centres: int = 1) -> float:
    """Variance of the groups' true means over the variance of documents, by the method of moments.

    The variance is taken around the common ``mean`` or, for groups within larger ones, ``around`` the mean of the
    larger group that each is in, of which there are ``centres``.
    """
    off = F.col("total") / F.col("n") - (F.lit(mean) if around is None else around)
    size, square, count = groups.agg(F.sum("n"), F.sum(F.col("n") * off**2), F.count("*")).first()
    within = mean * (1 - mean)
    return max(0.0, square - within * (count - centres)) / size / within


def score(documents: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Quality of every document, from 0 to 1.

    ``documents`` needs ``doc_id``, ``text`` and the columns ``site`` and ``section``; null sites and sections
    are groups of their own, and null or empty texts are judged by the classifier as texts without characters.
    ``labels`` holds ``doc_id`` and ``good`` (1 or 0, null ignored; of repeated labels the best counts).
    Returns ``doc_id``, ``site``, ``section``, ``evidence``, ``expected`` (its section's posterior mean) and
    ``quality``, one row per document; an empty table gives an empty result.
    """
    features = stored(text_features(documents, site, section), "text_features")
    judged = stored(_evidence(features, labels), "evidence")
    sections = stored(judged.groupBy(site, section).agg(F.count("*").alias("n"), F.sum("evidence").alias("total")), "sections")
    sites = sections.groupBy(site).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    size, total = sites.agg(F.sum("n"), F.sum("total")).first()
    mean = total / size if size else 0.5
    between_sites = between_sections = 0.0
    if size:
        between_sites = _spread(sites, mean)
        own = sites.select(F.col(site).alias("s"), (F.col("total") / F.col("n")).alias("site_mean"))
        nested = sections.join(own, F.col(site).eqNullSafe(F.col("s")))
        between_sections = _spread(nested, mean, F.col("site_mean"), sites.count())

    prior = sites.select(F.col(site).alias("s"), _shrunk(sites, F.lit(mean), F.lit(between_sites)).alias("prior"))
    expected = sections.join(prior, F.col(site).eqNullSafe(F.col("s"))).select(
        F.col(site).alias("s"), F.col(section).alias("t"),
        _shrunk(sections, F.col("prior"), F.lit(between_sections)).alias("expected"),
    )
    odds = lambda p: p / (1 - p)
    both = odds(F.col("evidence")) * odds(F.col("expected")) / odds(F.lit(mean))
    same = F.col(site).eqNullSafe(F.col("s")) & F.col(section).eqNullSafe(F.col("t"))
    return judged.join(stored(expected, "expected_quality"), same).select(
        "doc_id", site, section, "evidence", "expected", (both / (1 + both)).alias("quality")
    )


def _good(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.col("quality").alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality and whether it is good enough to keep."""
    scored = score(read_table(spark, folder, "documents"), _good(read_table(spark, folder, "labels")))
    return scored.withColumn("kept", F.col("quality") >= THRESHOLD)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier does not reject; each row is judged by itself, also if ids repeat or are missing."""
    rows = numbered(docs)
    labels = _good(read_table(spark, folder, "labels")).withColumnRenamed("doc_id", "labelled")
    labels = rows.select("doc_id", ROW).join(labels, F.col("doc_id") == F.col("labelled")).select(F.col(ROW).alias("doc_id"), "good")
    return only(rows, score(by_row(rows, "source", "lang", "text"), labels).where(F.col("quality") >= THRESHOLD))
