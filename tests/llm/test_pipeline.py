"""The corpus pipeline on a small table made up for the test: every stage's decisions hold, odd rows included."""

import random
import tempfile
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, copy_number int, digest string"
NO_LETTERS = [(900, None), (901, ""), (902, " \n\t"), (903, "12 34 !?")]


def stored(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def row(doc_id, text, source="web", lang="en"):
    # the last columns only clash with names that the stages use themselves
    return doc_id, text, lang, source, len(text or ""), "extra", doc_id % 7, "extra"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = {i: " ".join(rng.choices(words, k=300)) for i in range(60)}
    texts[60] = " ".join(rng.choices(words, k=60_000))
    return texts


def run_stages(spark, folder):
    """The rows after each stage."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        out.append(docs)
    return out


def test_each_stage_decides_on_what_the_one_before_kept(spark, texts):
    rows = [row(i, text, "web" if i % 3 else "books") for i, text in texts.items()]
    rows += [row(i, text) for i, text in NO_LETTERS]
    rows += [row(100, texts[5].replace(" ", "\n")), row(101, texts[5]), row(102, texts[60] + " one more"), row(7, texts[7]), row(7, texts[7])]
    folder = stored(spark, rows)
    known, single, apart, mixed, encoded = run_stages(spark, folder)
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    assert all(docs.columns == columns for docs in (known, single, apart, mixed))
    ids = [Counter(r.doc_id for r in docs.select("doc_id").collect()) for docs in (known, single, apart, mixed, encoded)]
    assert ids[0] == Counter(r[0] for r in rows if r[0] < 900)
    assert ids[1] == Counter([*texts, 102])
    assert ids[2] == Counter(texts.keys())
    assert set(ids[3]) <= set(texts) and max(ids[3].values()) <= 3 and ids[4] == ids[3]
    assert all(r.copy_number == r.doc_id % 7 and r.copies == "extra" for r in mixed.collect())
    for r in encoded.collect():
        assert r.text == texts[r.doc_id] and r.n_tokens == len(np.frombuffer(r.ids, "<u4"))

    # the stored run gives the same rows, and gives them again
    stored_run = corpus_pipeline.run(spark, folder)
    assert Counter(r.doc_id for r in stored_run.select("doc_id").collect()) == ids[4]


def test_unlabelled_documents_stay(spark, texts):
    rows = [row(i, texts[i], lang=None) for i in range(5)] + [row(i, text, lang=None) for i, text in NO_LETTERS] + [row(6, "日本", lang=None)]
    folder = stored(spark, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, folder).collect()} == {0, 1, 2, 3, 4, 6}


def test_an_empty_table_gives_no_rows(spark):
    assert corpus_pipeline.run(spark, stored(spark, [])).count() == 0
