"""The operators' own algorithms against plain versions of the same."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from chargeflow.llm import jaccard_join, packing, page_wrappers, piecewise_hash, secret_scan, token_counts
from chargeflow.llm.decontamination import Templates
from chargeflow.llm.text_hash import shingle_set, word_hashes
from chargeflow.llm.toxicity import fit_linear, label_posteriors


def made_up(parts, count, longest, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, longest))) for _ in range(count)]


def test_word_hashes_depend_on_words_only(monkeypatch):
    assert (word_hashes(b"ab  cd\n\tab") == word_hashes(b" ab cd ab ")).all()
    whole = word_hashes(b"one two three " * 50)
    monkeypatch.setattr("chargeflow.llm.text_hash.CHUNK_BYTES", 16)
    assert (word_hashes(b"one two three " * 50) == whole).all()
    assert len(shingle_set("a b")) == 1 and len(shingle_set(" \n")) == len(shingle_set(None)) == 0


# The credentials are invented.
SECRET_PARTS = ["token", "api_key", "Password", "=", ":", " ", '"', "abcdef0123", "AKIA", "ABC123XYZ9", "é", "0", ".", "passwd", "\n", "deadbeefdeadbeef"]


def test_secrets_are_the_matches_of_the_plain_expressions():
    scanner = secret_scan.SecretScanner()
    rules = [(re.compile(r.pattern, re.A | (re.I if r.ignore_case else 0)), r) for r in secret_scan.BASE_RULES]
    rules[2] = (re.compile("[0-9a-f]+"), secret_scan.Rule("hex", "", least=16))
    for text in made_up(SECRET_PARTS, 5000, 12, 1):
        want = sorted(
            (m.start(), m.end(), k) for k, (p, r) in enumerate(rules) for m in p.finditer(text) if len(m[r.group]) >= r.least
        )
        assert [s for s in scanner.spans(text) if s[2] < 3] == want, text


TOKEN_PARTS = ["'", "s", "re", "ve", "ll", " ", "  ", "\n", "é", "the", "ing", "1", "23", "!?", "<|endoftext|>", "日本", "🙂", "\x1c", "　"]


def test_token_counts_equal_the_library(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    transducer, library = token_counts.TokenTransducer(path), Tokenizer.from_file(path)
    texts = made_up(TOKEN_PARTS, 4000, 14, 2)
    want = [len(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [transducer.count(t) for t in texts] == want
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 5)  # composed from chunks
    assert [transducer.count(t) for t in texts] == want
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)  # made anew again and again
    transducer.stretches.clear()
    assert [transducer.count(t) for t in texts] == want


def test_packed_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, library = packing._Encoder(path), Tokenizer.from_file(path)
    texts = made_up([*TOKEN_PARTS, "É", "ß", "²", "Œ", "Σας", "é"], 3000, 10, 3)
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == found.ids, text


def test_fill_comes_closest():
    rng = random.Random(4)
    for _ in range(300):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(1, 60)
        taken = packing.fill(room, {n: lengths.count(n) for n in lengths})
        assert all(k <= lengths.count(n) for n, k in taken.items())
        sums = {sum(c) for size in range(len(lengths) + 1) for c in itertools.combinations(lengths, size)}
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)


def test_overlaps_equal_the_counted_ones(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 7)
    rng = random.Random(5)
    sets = [np.array(sorted(rng.sample(range(30), rng.randint(1, 25)))) for _ in range(60)]
    sides = [(len(s), s) for s in sets]
    found = jaccard_join.overlaps(sides[:25], sides[25:], 60)
    for (i, a), (j, b) in itertools.product(enumerate(sets[:25]), enumerate(sets[25:])):
        shared = len(set(a) & set(b))
        assert found[i, j] == (100 * shared >= 60 * (len(a) + len(b) - shared))


def test_packed_shingles_keep_every_bit():
    hashes = np.array([0, 1, 2**16 + 1, 2**63 + 5, 2**64 - 1], np.uint64)
    once = jaccard_join._unpack(jaccard_join._pack(hashes))
    assert once.tolist() == jaccard_join._unpack(jaccard_join._pack(once)).tolist() == hashes.tolist()


def test_likeness_follows_the_edit():
    rng = random.Random(6)
    text = " ".join(str(rng.random()) for _ in range(400))
    other = " ".join(str(rng.random()) for _ in range(400))
    half = text[: len(text) // 2] + other[len(text) // 2 :]
    prints = [piecewise_hash.fingerprint(t) for t in (text, text, half, other)]
    assert prints[0] == prints[1] and piecewise_hash.likeness(prints[0], prints[1]) == 1
    assert 0.3 < piecewise_hash.likeness(prints[0], prints[2]) < 0.7
    assert piecewise_hash.likeness(prints[0], prints[3]) < 0.1
    assert piecewise_hash.fingerprint(None) == piecewise_hash.fingerprint("") == "0::"


PAGE = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Top</header><nav><ul><li><a>m</a></ul></nav>"
    "<div class='cookie-notice'>We use</div><article><h1>A &amp; B</h1><p>one\n <b>two</b><br>three<p>four"
    "<aside>see also</aside><div id=comments><p>me too</p></div></article><form>mail</form><footer>end</footer></body></html>"
)


def test_page_slots_and_wrapper():
    wrapper = [[g, False] for g in page_wrappers.fold([path for path, _ in page_wrappers.slots(PAGE)])]
    article = page_wrappers.article_slots(wrapper)
    assert [text for path, text in page_wrappers.slots(PAGE) if path in article] == ["A & B", "one two three", "four"]


def test_alignment_finds_groups_and_options():
    assert page_wrappers.fold(["h", "p", "p", "p", "x", "y", "x", "y"]) == [("h",), ("p",), ("x", "y")]
    left, right = ([[g, False] for g in page_wrappers.fold(s)] for s in (["h", "p", "p"], ["h", "ad", "p"]))
    assert page_wrappers.align(left, right) == [[["h"], False], [["ad"], True], [["p"], False]]


QUESTION = "A train leaves Paris at 40 km per hour and after 3 hours it meets the slow train that left Lyon before noon."


@pytest.mark.parametrize(
    "text, found",
    [
        (f"Intro words. {QUESTION} More.", [(7, False)]),
        (QUESTION.replace("40", "55").replace("Paris", "Berlin"), [(7, True)]),
        (QUESTION.replace("train", "boat"), []),
        ("A train leaves for hours.", []),
        (None, []),
    ],
)
def test_questions_are_found_with_other_values(text, found):
    assert [(x["item_id"], x["changed_slots"]) for x in Templates([(7, QUESTION), (8, None)]).leaks(text)] == found


@pytest.mark.parametrize(
    "question, text, found",
    [
        ("Who painted the Mona Lisa?", "Quiz: who painted the  Mona Lisa? Leonardo.", True),
        ("Who painted the Mona Lisa?", "Who painted the Mona?", False),
        ("12 * 7 + 3 = ?", "Sum: 12*7 + 3 = 87", True),
        ("12 * 7 + 3 = ?", "12, 7, 3 and 12 * 7 - 3 = 81", False),
        ("What is love?", "They asked. What is love? Nobody knew.", True),
        ("What is love?", "I know what is love and what is not", False),
        ("山有多高？", "问题：山有多高？很高。", True),
        ("世界上最高的山是什么？", "请问世界上最高的山是什么？谢谢", True),
        ("Paris, Lyon, Nice, Metz, Brest, Nantes, Lille, Tours, Dijon", "In Paris, Lyon, Nice, Metz, Brest, Nantes, Lille, Tours, Dijon.", True),
    ],
)
def test_questions_without_a_telling_window_are_found_as_written(question, text, found):
    assert bool(Templates([(1, question), (2, QUESTION)]).leaks(text)) == found


def test_a_value_must_stand_for_one_value():
    question = "add 5 apples to the other 5 apples and then count what is in the basket"
    templates = Templates([(1, question)])
    assert templates.leaks(question.replace("5", "9"))
    assert not templates.leaks(question.replace("5", "9", 1))


def test_label_model_corrects_wrong_labels():
    rng = np.random.default_rng(7)
    truth = rng.random(3000) < 0.2
    votes = np.column_stack([rng.random(3000) < np.where(truth, 0.7, 0.02) for _ in range(6)]).astype(np.float32)
    noisy = np.where(rng.random(3000) < 0.05, ~truth, truth)
    posterior = label_posteriors(votes, noisy)
    weights, intercept = fit_linear(votes, posterior)
    assert ((posterior > 0.5) == truth).mean() > 0.99
    assert ((votes @ weights + intercept > 0) == truth).mean() > 0.99
