"""From raw documents to packed training sequences.

Each stage takes what the stage before it has kept: documents that the quality classifier rejects go, of
exact and of near copies one stays, the sources are mixed to their target weights, and the result is packed
into sequences.  Every stage's result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedcraft.llm.exact_dedup import without_exact_duplicates
from feedcraft.llm.mixing import mixed_documents
from feedcraft.llm.packing import packed
from feedcraft.llm.quality import good_documents
from feedcraft.llm.simhash_dedup import without_near_duplicates
from feedcraft.llm.storage import read_table, stored

STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_exact_duplicates),
    ("SimHash near-dedup", without_near_duplicates),
    ("mixing sources to target weights", mixed_documents),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; returns the places of its texts in sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
