"""Repeated passages and collocations, compared with plain loops over small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedcraft.llm import collocations, passage_dedup

DOCS = "doc_id long, text string, mark string, lone string"  # the last two clash with names used inside


def without_repeats(texts, window):
    """What stays of each text when every repeated window goes."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    spans = lambda w: [(p, tuple(w[p : p + window])) for p in range(len(w) - window + 1)]
    seen = Counter(span for w in words for _, span in spans(w))
    gone = [{i for p, span in spans(w) if seen[span] > 1 for i in range(p, p + window)} for w in words]
    return [(" ".join(x for i, x in enumerate(w) if i not in g), len(w), len(g)) for w, g in zip(words, gone)]


def test_difference_cover_takes_in_every_distance():
    steps = {(a - b) % passage_dedup.PERIOD for a in passage_dedup.COVER for b in passage_dedup.COVER}
    assert steps == set(range(passage_dedup.PERIOD))


@pytest.mark.parametrize("window", [21, 35, 50])
def test_repeated_windows_go_wherever_they_begin(spark, window):
    rng = random.Random(window)
    words = lambda n: [f"{rng.choice('abcdé')}{rng.randrange(900)}" for _ in range(n)]
    shared = [words(n) for n in (window - 1, window, window + 1, window + 20, 400)]
    texts = [None, "", " \n\t", "one", " ".join(words(window)), "x " * 200, " ".join(words(60)), " ".join(words(5000))]
    for passage in shared:  # at odd places, twice in one text, and cut at either end
        texts += [" ".join(words(rng.randrange(90)) + passage + words(rng.randrange(90))) for _ in range(3)]
        texts.append("\n".join(passage + words(7) + passage))
        texts += [" ".join(words(3) + passage[cut:] + words(4)) for cut in (1, 5, 22)]
    texts += texts[-6:] + [" ".join(["a", "b"] * 60)]
    rows = [(i % 40 if i % 11 else None, text, "x", None) for i, text in enumerate(texts)]  # ids repeat or are missing
    got = passage_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCS), window).collect()
    want = [(row[0], *left) for row, left in zip(rows, without_repeats(texts, window))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_no_documents_give_no_passages(spark):
    assert passage_dedup.without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def plain_collocations(rows, least, top):
    f, n, best = Counter(), Counter(), {}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    f = {key: times for key, times in f.items() if times >= least}
    inner = {(lang, p[i:j]) for (lang, p), a in f.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
             if j - i < len(p) and f[lang, p[i:j]] == a}
    for (lang, p), a in f.items():
        if len(p) > 1 and (lang, p) not in inner:
            cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            row = (-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], n[lang])
            best.setdefault(lang, []).append(row)
    return {(lang, i, p.decode(), -a, l, r, n, -score) for lang, found in best.items()
            for i, (score, a, p, l, r, n) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])  # without a sample, every phrase is found by expansion
def test_collocations_equal_plain_counts_whatever_the_sample(spark, sample, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", 900)  # many runs for each task
    rng = random.Random(9)
    phrases = ["new york city", "Ärger im Büro heute früh", "a a a a a a", "of the", "the end", "x\x1fy z", "to be or not to be"]
    rows = [(None, None, 1), ("en", "", 1), ("en", ".,;", 1), ("", "New York", 1)]
    for _ in range(300):
        parts = rng.choices(phrases + [f"w{n}" for n in range(12)], k=rng.randrange(1, 30))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), "".join(p + rng.choice("  \t,.\n\r:") for p in parts), 1))
    docs = spark.createDataFrame(rows, "lang string, text string, f int")
    got = {tuple(r) for r in collocations.collocations(docs, least=12, top=9, sample=sample).collect()}
    assert got == plain_collocations([row[:2] for row in rows], 12, 9) and len(got) > 25


def test_texts_of_rare_phrases_are_not_counted():
    words, none = collocations._Words(), np.zeros(1 << collocations.BITS - 3, np.uint8)
    batches = collocations._tally_all("en", words.numbers("to be or not to be"), words, none)
    rows = [row for batch in batches for row in batch.to_pylist()]
    assert [(row["phrase"], row["f"]) for row in rows if row["hash"] is None] == [("", 6)]
    assert sorted(row["f"] for row in rows if row["hash"] is not None) == [1, 1, 2, 2]


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    counts = [("en", 0, "", 4_000_000_000_000_000), ("en", 1, "a", 3_000_000_001), ("en", 1, "b", 2_999_999_999), ("en", 2, "a b", 2_999_999_998)]
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: spark.createDataFrame(counts, collocations._COUNTS))
    row = collocations.collocations(None).first()
    assert row.score == 1000 * row.a * row.n // (row.l * row.r)


def test_no_documents_give_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_single_ids_suffice_to_tell_documents_apart(spark):
    words = [f"w{n}" for n in range(60)]
    texts = [" ".join(words), " ".join(words[20:] + ["x"]), "other " * 10, None]
    rows = [(i or None, text, "x", None) for i, text in enumerate(texts)]
    got = passage_dedup.without_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i or None: left for i, left in enumerate(without_repeats(texts, 35))}
