"""Quality scores: accuracy on texts not learnt from, and odd rows."""

import random

import pytest

from chargeflow.llm import quality

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def written(seed: int) -> tuple[str, int]:
    """A made-up text of random words; bad ones repeat words, shout or hold junk."""
    own = random.Random(seed)
    words = own.choices(WORDS, k=own.randrange(20, 200))
    spoiled = {0: lambda w: f"{w} {w}", 1: lambda w: f"{w.upper()}!!", 2: lambda w: f"{w}%%%"}.get(seed % 9)
    return " ".join(map(spoiled, words) if spoiled else words), int(spoiled is None)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, written(k)[0], "x", "y") for k in range(1200)]
    rows += [(None, "text", "x", "y"), (5000, None, "x", "y"), (5001, "", "x", "y"), (5002, "word " * 200_000, "x", "y"), rows[0]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, places string, quality string").repartition(3).cache()


def test_held_out_texts_are_told_apart(spark, docs):
    labels = [(k, written(k)[1]) for k in range(800)] + [(3, None), (None, 1), (9999, 1)]
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == 1205 and all(r.places == "x" and 0 <= r.quality <= 1 for r in rows)
    new = [(r.quality >= 0.5) == bool(written(r.doc_id)[1]) for r in rows if r.doc_id is not None and 800 <= r.doc_id < 1200]
    assert sum(new) / len(new) > 0.95
    by_id = {r.doc_id: r.quality for r in rows}
    assert by_id[5000] == by_id[5001]
    assert by_id[5002] < 0.5  # one word over and over


def test_without_labels_or_texts(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    model = quality.train(docs, labels)
    assert {r.quality for r in quality.score_quality(docs, model).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0


def test_an_id_is_good_only_if_all_labels_say_so(spark, docs):
    labels = [(k, written(k)[1]) for k in range(300)]
    both = quality.train(docs, spark.createDataFrame(labels + [(k, 1) for k, _ in labels], "doc_id bigint, quality int"))
    once = quality.train(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
    assert (both.weights == once.weights).all()
