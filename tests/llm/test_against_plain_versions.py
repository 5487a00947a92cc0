"""Operators on whole tables against plain, slow versions of what they find."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chargeflow.llm import jaccard_join, line_dedup, personal_data, token_counts

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("doc_id", "text").cache()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_personal_data(text: str) -> list[tuple]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text) if holds(m[0])]


def test_personal_data(docs):
    found = personal_data.find_personal_data(docs).select("doc_id", "base").collect()
    want = Counter((r.doc_id, tuple(plain_personal_data(r.text or ""))) for r in docs.collect())
    assert sum(len(spans) for _, spans in want) > 50
    assert Counter((r.doc_id, tuple((s.kind, s.start, s.end) for s in r.base)) for r in found) == want


def test_line_dedup(docs):
    rows = docs.collect()
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    lines = {k: (r.text or "").split("\n") for k, r in enumerate(rows)}
    holders = Counter(k for own in lines.values() for k in {key(line) for line in own})
    common = {k for k, n in holders.items() if k and n >= 10}
    want = Counter((rows[k].doc_id, "\n".join(x for x in own if key(x) not in common)) for k, own in lines.items())
    found = line_dedup.drop_repeated_lines(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    assert common and Counter(map(tuple, found)) == want


def test_similar_documents(docs):
    def shingles(text: str) -> frozenset:
        words = re.findall(f"[^{SPACE}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()

    rows = [(r.doc_id, shingles(r.text or "")) for r in docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).collect()]
    head = {k: k for k, _ in rows}

    def top(k):
        while head[k] != k:
            k = head[k]
        return k

    for n, (a, left) in enumerate(rows):
        for b, right in rows[:n]:
            smaller, larger = sorted((len(left), len(right)))
            if 100 * smaller >= 80 * larger and smaller and 100 * len(left & right) >= 80 * len(left | right):
                low, high = sorted((top(a), top(b)))
                head[high] = low
    one_row = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(one_row).collect()}
    assert found == {k: (len(own), top(k)) for k, own in rows}


def test_long_texts_with_many_numbers(spark):
    numbers = " ".join(f"n{k} {k}@example.org" for k in range(10_000))
    found = personal_data.find_personal_data(spark.createDataFrame([(1, numbers)], "doc_id bigint, text string")).first()
    assert [(s.start, s.end) for s in found.base] == [m.span() for m in re.finditer(r"\S+@\S+", numbers)]


def test_long_text_without_white_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    transducer = token_counts.TokenTransducer(path)
    once = "abcdefg" * 100
    assert transducer.count(once * 4000) < 4000 * transducer.count(once) + 4000
