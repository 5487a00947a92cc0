"""Operators on small tables with odd rows: nulls, empty texts, repeats, clashing columns."""

import os
import re
from collections import Counter

import pytest

from chargeflow.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    page_wrappers,
    personal_data,
    piecewise_hash,
    secret_scan,
    token_counts,
    toxicity,
)

WORDS = [f"w{k}" for k in range(60)]
SHARED = "A Line That Many have"
# Invented texts; the address, the number and the token belong to nobody.
TEXTS = [
    None,
    "",
    " ".join(WORDS),
    " ".join(WORDS),
    " ".join([*WORDS[:-1], "other"]),
    "mail me@example.com or 4111 1111 1111 1111",
    'token = "0123456789abcdef0123"',
    "long " * 40_000,
    *(f"  {SHARED.upper()}\t\nown {k}" for k in range(10)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k if k != 5 else None, t, "own", "x", k) for k, t in enumerate(TEXTS)]
    rows.append(rows[2])
    return spark.createDataFrame(rows, "doc_id bigint, text string, doc string, dropped string, host int").repartition(3).cache()


def test_line_dedup(docs):
    rows = line_dedup.drop_repeated_lines(docs).collect()
    assert len(rows) == len(TEXTS) + 1 and all(r.doc == "own" and r.dropped == "x" for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].text is None and (by_id[0].n_lines, by_id[0].n_dropped) == (1, 0)
    assert (by_id[8].text, by_id[8].n_lines, by_id[8].n_dropped) == ("own 0", 2, 1)
    assert by_id[2].text == TEXTS[2]
    assert all(r.n_dropped == 0 for r in line_dedup.drop_repeated_lines(docs, min_docs=11).collect())


def test_similar_documents(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found[0] == (0, 0) and found[1] == (0, 1)
    assert found[2] == found[3] == found[4] == (56, 2)
    assert found[7] == (1, 7)


def test_similar_documents_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 3)
    texts = [" ".join([*WORDS[:-1], f"end{k}"]) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in jaccard_join.similar_documents(docs).collect()} == {0}


def test_personal_data(docs):
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in found[None].base] == [("email", 5, 19), ("card", 23, 42)]
    assert found[0].base == found[1].base == found[0].learnt == []


def test_patterns_take_in_unseen_identifiers(spark):
    # Made-up contacts: one is written so that no fixed format matches it.
    texts = [f"note {k} contact address: person{k}@example.com thanks" for k in range(12)]
    texts.append("note 99 contact address: someone77(at)example thanks")
    texts += [f"we saw that of the {x} today" for x in ("a1@example.com", "10.0.0.1", "b22", "c33")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    learnt = {r.doc_id: [(s.kind, s.value) for s in r.learnt] for r in personal_data.find_personal_data(docs).collect()}
    assert learnt.pop(12) == [("email", "someone77(at)example")]
    assert not any(learnt.values())


def test_learnt_numbers_are_whole(spark):
    # Made-up phone numbers.
    texts = [f"note contact phone: +1 555 000 00{k} thanks" for k in range(10, 20)] + ["note contact phone: (555) 123-4567, thanks"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    learnt = {r.doc_id: [(s.kind, s.value) for s in r.learnt] for r in personal_data.find_personal_data(docs).collect()}
    assert learnt[10] == [("phone", "(555) 123-4567")]


def test_identifiers_are_reached_over_long_chains_of_patterns(spark):
    # Made-up identifiers: each step's patterns stand before five known ones and two new ones.
    known, texts = [f"me{k}@example.com" for k in range(5)], []
    for step in "abcde":
        new = [f"{step}{k}" for k in range(6)]
        for k, name in enumerate("xyz"):
            texts += [f"so {step}{step} {name}{name}: {word} end" for word in known[:5] + new[2 * k : 2 * k + 2]]
        known = new
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    learnt = {s.value for r in personal_data.find_personal_data(docs).collect() for s in r.learnt}
    assert learnt == {f"{step}{k}" for step in "abcde" for k in range(6)}


def test_row_wise_operators_keep_every_row(docs, spark):
    folder = os.environ["TOKENIZER_DIR"]
    benchmark = spark.createDataFrame([(1, " ".join(["plain"] + ["words"] * 3 + TEXTS[7].split()[:20])), (2, None)], "item_id int, text string")
    results = [
        secret_scan.find_secrets(docs, spans="host"),
        token_counts.count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), tokens="host"),
        piecewise_hash.add_fingerprints(docs, {"text": "host"}),
        decontamination.mark_leaks(docs, benchmark, leaks="host"),
    ]
    for result in results:
        rows = result.collect()
        assert Counter(r.text for r in rows) == Counter([*TEXTS, TEXTS[2]])
        assert all(r.doc == "own" and r.host is not None for r in rows)


def test_packing(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, 2, window=64).collect()
    placed, pieces = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    for parts in placed.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert sum(length for _, length, _ in pieces[7]) == pieces[7][0][2] == 40_001
    assert pieces[0] == pieces[1] == [(0, 1, 1)]


def test_page_texts(spark):
    page = "<body><nav>menu</nav><div class=ad>buy</div><article><p>{}</article><footer>f</footer>"
    rows = [(k, f"http://h{k % 2}.example.com/a", page.format(f"text {k}")) for k in range(6)]
    rows += [(6, None, None), (7, "odd", ""), rows[0]]
    pages = spark.createDataFrame(rows, "host int, url string, html string")
    found = sorted((r.host, r.text) for r in page_wrappers.extract_text(pages).collect())
    assert found == sorted([*((k, f"text {k}") for k in range(6)), (0, "text 0"), (6, ""), (7, "")])


def test_each_layout_of_a_host_has_its_article(spark):
    layouts = ["<article><p>{}</article>", "<main><p>{}</main>", "<div class=content><p>{}</div>", "<div><p>{}</div>"]
    rows = [(k, "http://h.example.com", f"<nav>menu</nav>{layouts[k % 4].format(f'text {k}')}<footer>f</footer>") for k in range(12)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in page_wrappers.extract_text(pages).collect()} == {k: f"text {k}" for k in range(12)}


def test_texts_that_most_pages_share_are_template(spark):
    page = "<div class=c1><p>Home</p><p>Contact</p></div><div class=c2><h1>Title {0}</h1><p>Text {0}</p><p>Ask us</p></div><div class=c7>Buy now</div>"
    rows = [(k, "http://h.example.com", page.format(k)) for k in range(8)] + [(8, "http://one.example.com", page.format(8))]
    rows += [(k, "http://copies.example.com", "<p>One text</p>") for k in range(9, 14)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r.page_id: r.text for r in page_wrappers.extract_text(pages).collect()}
    assert [found[k] for k in range(8)] == [f"Title {k}\nText {k}" for k in range(8)]
    assert found[8] == "Home\nContact\nTitle 8\nText 8\nAsk us\nBuy now"  # nothing to compare it with
    assert {found[k] for k in range(9, 14)} == {"One text"}


def test_texts_inside_an_article_stay_though_pages_share_them(spark):
    page = "<div class=c1>Home</div><article><h1>Summary</h1><p>Text {}</p><h2>Sources</h2><p>See above</p></article>"
    pages = spark.createDataFrame([(k, "http://h.example.com", page.format(k)) for k in range(8)], "page_id int, url string, html string")
    found = {r.page_id: r.text for r in page_wrappers.extract_text(pages).collect()}
    assert found == {k: f"Summary\nText {k}\nSources\nSee above" for k in range(8)}


def test_template_texts_do_not_depend_on_how_pages_are_dealt(spark):
    page = "<div class=c1><p>Home</p></div><div class=c2><p>Text {0}</p><p>{1}</p></div>"
    rows = [(k, "http://h.example.com", page.format(k, "Most say this" if k % 40 < 21 else f"Own {k}")) for k in range(120)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    want = {k: f"Text {k}" + ("" if k % 40 < 21 else f"\nOwn {k}") for k in range(120)}
    for parts in (1, 7):
        assert {r.page_id: r.text for r in page_wrappers.extract_text(pages.repartition(parts)).collect()} == want


def test_toxicity_learns_from_labels(spark):
    # Invented insults: the labels alone tell that "gromf..." is one.
    texts = [f"plain words {k} " + ("gromf" + "abcdefgh"[k % 8] if k % 4 == 0 else "fine") for k in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (900, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(None, 1), (399, None)], "doc_id bigint, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    assert all((r.toxicity >= 0.5) == bool(re.search("gromf", r.text or "")) for r in rows)
    lexicon = toxicity.train(docs, labels.limit(0))
    assert lexicon.score("you idiot") > 0.5 > lexicon.score(None)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert line_dedup.drop_repeated_lines(docs).isEmpty()
    assert jaccard_join.similar_documents(docs).isEmpty()
    assert personal_data.find_personal_data(docs).isEmpty()
    assert packing.pack_documents(docs, path, 2).isEmpty()
    assert page_wrappers.extract_text(docs.selectExpr("text AS url", "text AS html")).isEmpty()
    assert decontamination.mark_leaks(docs, docs.withColumnRenamed("doc_id", "item_id")).isEmpty()


def test_rare_and_busy_shared_lines_both_go(spark):
    """One line in all documents, many in exactly ten or nine of them."""
    rows = [(i, f"all\nten {i // 10}\nnine {i // 9}\nown {i}\nALL ") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {i: (f"nine {i // 9}\nown {i}", 3) for i in range(900)}
    kept = line_dedup.drop_repeated_lines(docs.where("doc_id < 9")).collect()
    assert all(r.n_dropped == 0 for r in kept)
