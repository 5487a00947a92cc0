"""The preparation pipeline over small folders of tables."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "lmnrst"]
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, head int, leaks int"
QUESTION = "A slow train leaves the harbour at noon and a fast boat follows it after some hours, so when do both of them meet again?"
SHARED = "This made-up line stands in many documents"


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def folder_of(spark, path, documents, labels, questions) -> str:
    def write(name, rows, columns):
        spark.createDataFrame(rows, columns).repartition(2).write.parquet(f"{path}/{name}.parquet")

    write("documents", [(k, t, "x", "y", len(t or ""), "own", 1, 2) for k, t in documents], COLUMNS)
    write("labels", labels, "doc_id bigint, quality int, toxic int")
    write("benchmark", questions, "item_id bigint, text string")
    return str(path)


def test_each_stage_takes_its_documents_out(spark, tmp_path):
    documents = [(k, f"{prose(k)}\n{SHARED}" if k < 12 else prose(k)) for k in range(40)]
    toxic = [(k, f"{prose(k)} you idiot {prose(k + 1)}") for k in range(100, 110)]  # an insult of the lexicon
    copies = [(200, documents[20][1]), (201, documents[20][1] + " more")]
    leaks = [(300, f"{prose(300)} {QUESTION} {prose(301)}")]
    odd = [(None, prose(400)), (401, None), (402, ""), (403, "word " * 30_000), documents[30]]
    labels = [(k, 1, int(k >= 100)) for k, _ in documents + toxic] + [(None, None, None), (5, None, None)]
    questions = [(1, QUESTION), (2, None), (None, "")]
    folder = folder_of(spark, tmp_path, documents + toxic + copies + leaks + odd, labels, questions)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {*range(40), None, 401, 402, 403}
    # Every sequence is filled without gaps, from its beginning.
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        place = 0
        for offset, length in sorted(pieces):
            assert offset == place
            place += length
        assert place <= 4096


def test_stages_keep_the_columns(spark, tmp_path):
    folder = folder_of(spark, tmp_path, [(k, prose(k)) for k in range(5)], [(1, 1, 0)], [(1, QUESTION)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_empty_documents(spark, tmp_path, labels):
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_path, [], labels, [])).isEmpty()
