"""The stages that turn documents into a training corpus, on odd rows: none is lost or kept twice."""

import os
import re
from collections import Counter

import corpus_pipeline
from feedcraft.llm.exact_dedup import without_exact_duplicates
from feedcraft.llm.mixing import mixed_documents
from feedcraft.llm.packing import packed
from feedcraft.llm.quality import good_documents
from feedcraft.llm.simhash_dedup import without_near_duplicates
from feedcraft.llm.storage import ROW, numbered

# Made-up documents: ids repeat or are missing, and the last columns have names that stages use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, copy string"


def odd_documents(spark):
    said = [" ".join(f"{word}{n}" for word in "some words that no other text has in it".split()) for n in range(30)]
    rows = [(i, text, "en", f"s{i % 3}", 1, "x", None) for i, text in enumerate(said)]
    rows += [(None, said[0], "en", "s0", 1, "x", "y"), (None, "no id", None, None, 1, None, None), (None, "no  id", None, None, 1, None, None)]
    rows += [rows[5], rows[5], (5, "another text of number five", "en", "s1", 1, "x", None), (90, None, "de", "s1", None, None, None), (91, "", "de", "s1", 0, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


def test_rows_of_files_are_numbered_without_a_copy(spark, tmp_path):
    odd_documents(spark).repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    rows = numbered(docs)
    assert set(rows.inputFiles()) >= set(docs.inputFiles())
    assert sorted(r[ROW] for r in rows.collect()) == list(range(docs.count())) and rows.drop(ROW).columns == docs.columns
    for others in (docs.union(docs), docs.crossJoin(spark.range(2).toDF("again")), docs.where("lang = 'en'"), docs.limit(3)):
        assert len({r[ROW] for r in numbered(others).collect()}) == others.count()


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_one_of_each_group_of_equal_texts_stays(spark, sf_small):
    docs = odd_documents(spark)
    kept = without_exact_duplicates(spark, docs, sf_small)
    assert kept.columns == docs.columns
    assert Counter(plain(r.text) for r in kept.collect()) == Counter({plain(r.text) for r in docs.collect()})
    assert {r.doc_id for r in kept.collect() if r.text and r.text.startswith("some0 ")} == {0}


def test_one_of_each_group_of_near_copies_stays(spark, sf_small):
    docs = odd_documents(spark)
    kept = without_near_duplicates(spark, docs, sf_small)
    assert kept.columns == docs.columns
    assert Counter(plain(r.text) for r in kept.collect()) == Counter({plain(r.text) for r in docs.collect()})


def test_every_row_is_judged_by_itself(spark, sf_small):
    given = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    kept = good_documents(spark, given, sf_small)
    nameless = good_documents(spark, given.selectExpr("cast(null as long) as doc_id", "text", "lang", "source", "n_chars").union(given), sf_small)
    counts = Counter(r.doc_id for r in nameless.collect())
    assert kept.columns == given.columns and 0.5 * given.count() < kept.count() < given.count()
    assert counts[None] > 0.5 * given.count() and max(n for i, n in counts.items() if i is not None) == 1


def test_mix_and_packing_use_whole_rows(spark, sf_small):
    docs = odd_documents(spark)
    mixed = mixed_documents(spark, docs, sf_small)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    assert mixed_documents(spark, docs.limit(0), sf_small).isEmpty()
    places = packed(spark, mixed, sf_small).collect()
    assert len(places) >= mixed.count() > 0


def test_pipeline_ends_with_gapless_sequences(spark, data_root):
    places = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).collect()
    filled = {}
    for r in sorted(places, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048 and len(places) > 50
