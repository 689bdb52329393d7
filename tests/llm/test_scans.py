"""Operators that judge each text by itself, against plain versions of the same rules."""

import hashlib
import os
import re

import numpy as np
import pytest

from panelcast.llm import contamination, secrets, token_counts
from panelcast.llm.vocabulary import TokenCounts, WordIds, tokenizer_path

ODD = [None, "", " ", "\n", "É à ß", "a\x1cb", "x" * 5000]

# Credentials below are made up for the test.
KEY = "AKIA" + "Q7RT2MNB5WXC8ZLK"
DIGEST = "9f86d081884c7d659a2feaa0c55ad015"


def test_known_shapes_and_positions(documents):
    texts = [f"user token: '{DIGEST}' end", f"é {KEY}", "secret=abc token=abcdefgh", "secret=token:abcdefgh", *ODD]
    rows = {r["doc_id"]: r["secrets"] for r in secrets.scan_secrets(documents(texts)).collect()}
    assert rows[0]["base"] == "assign:5:45,hex:13:45"
    assert rows[1]["base"] == "access:2:22"
    assert rows[2]["base"] == "assign:11:25"  # the first value is too short
    assert rows[3]["n_assign"] == 0  # the short value takes the second key word with it
    assert all(rows[i]["base"] == "" for i in range(4, len(texts)))


def test_entropy_finds_random_strings_but_not_words_or_allowed_ones(documents):
    random = "q9Zx7Lm2Vt4Kp8Rw3Ys6Nb1Hd5Gf0Jc"
    uuid = "123e4567-e89b-42d3-a456-426614174000"
    texts = [f"see {random} here", f"id {uuid} here", "internationalisationprogramme wide", "11112222333344445555666677778888"]
    rows = {r["doc_id"]: r["secrets"] for r in secrets.scan_secrets(documents(texts)).collect()}
    assert [rows[i]["n_entropy"] for i in range(4)] == [1, 0, 0, 0]
    assert rows[0]["spans"] == f"entropy_mixed:4:{4 + len(random)}" and rows[0]["base"] == ""


def test_strings_between_many_known_shapes_are_found():
    # Digests and a key made up for the test.
    text = " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(3000))
    key = "Zq7Lk2Xw9Vb4Nm8Rt5Yc3Hd6Jf1Gs0P"
    known, extra = secrets.find_secrets(f"{text} {key} {text}", re.compile("(?!)"))
    assert len(known) == 6000 and [(a, b) for a, _, b in extra] == [(len(text) + 1, len(text) + 1 + len(key))]


@pytest.mark.parametrize("alphabet", ["abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
                                      "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])
def test_random_keys_of_small_alphabets_are_found(alphabet):
    rng = np.random.default_rng(4)
    keys = ["".join(rng.choice(list(alphabet), 24)) for _ in range(1000)]  # made up for the test
    for prefix in ("", "key-"):
        assert sum(bool(secrets.find_secrets(f"see {prefix}{key} here", re.compile("(?!)"))[1]) for key in keys) > 950


def test_a_key_beside_a_known_shape_is_listed():
    secret = "wJ4rXUtnF3MI/K7MDENG/bPxRfiCYzR9kQe2Lh8V"  # made up for the test
    known, extra = secrets.find_secrets(f"use {KEY}/{secret} now", re.compile("(?!)"))
    assert known == [(4, 1, 24)] and [(a, b) for a, _, b in extra] == [(24, 25 + len(secret))]
    assert secrets.find_secrets("class SimpleRequestHandlerWithLongName", re.compile("(?!)")) == ([], [])


def test_incremental_entropy_equals_direct():
    rng = np.random.default_rng(1)
    text = "".join(rng.choice(list("aabbcdef0123"), 200))
    direct = set()
    for start in range(len(text) - 23):
        _, n = np.unique(list(text[start:start + 24]), return_counts=True)
        if -(n / 24 * np.log2(n / 24)).sum() >= 3.0:
            direct |= set(range(start, start + 24))
    found = {i for a, b in secrets.random_stretches(text, 3.0) for i in range(a, b)}
    assert found == direct


@pytest.mark.parametrize("name,memory", [("byte_bpe_50k.json", TokenCounts), ("word_bpe_49k.json", WordIds)])
def test_pieces_encode_like_the_library(name, memory):
    known = memory(tokenizer_path(name))
    texts = [t for t in ODD if t is not None] + [
        "It's  the end.\nNew LINE, don't!!  \t tabs here <|endoftext|>now", "Über naïve Σίσυφος 日本語 123.45 $$$ a's",
        "é combining, finı Å", "trailing  ", "The the THE the*** the%%%"]
    for text in texts:
        ids = known.tokenizer.encode(text, add_special_tokens=False).ids
        if memory is TokenCounts:
            assert token_counts.count_tokens(text, known) == len(ids), text
        else:
            assert np.frombuffer(known.encode(text), known.dtype).tolist() == ids, text


def test_chunks_splice_to_the_whole(word_maker):
    known = TokenCounts(tokenizer_path("byte_bpe_50k.json"))
    rng = np.random.default_rng(2)
    text = " ".join(word_maker(rng, 300)) + "  \n\n" + "z" * 700 + " " + "\n".join(word_maker(rng, 100))
    whole = len(known.tokenizer.encode(text, add_special_tokens=False).ids)
    for chunk, overlap in ((50, 4), (64, 16), (333, 1), (5000, 8)):
        assert token_counts.count_tokens(text, known, chunk, overlap) == whole


def windows(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_search_equals_brute_force(documents, spark, word_maker, monkeypatch):
    rng = np.random.default_rng(3)
    make = lambda n: " ".join(word_maker(rng, n, 6))  # few words, so that windows nearly match
    items = [(0, make(20)), (1, make(15)), (2, "Short ONE"), (3, None), (4, "?!"), (5, make(13)), (None, make(13)), (0, make(14))]
    texts = [f"{make(30)} {items[k][1] or ''}! {make(5)}" for k in range(6)] + ["a short, one", items[6][1], *ODD]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(contamination, "TABLE_BYTES", 300)  # more than one search table
    rows = {r["doc_id"]: r["overlap"] for r in contamination.find_benchmark(documents(texts), benchmark).collect()}
    for doc, text in enumerate(texts):
        words, hit, found = windows(text), set(), set()
        for item, body in items:
            own = windows(body)
            size = min(13, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == own[i:i + size]:
                        hit |= set(range(j, j + size))
                        found |= {item} - {None}
        row = rows[doc]
        assert (row["n_words"], row["n_hit"], sorted(row["items"])) == (len(words), len(hit), sorted(found))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_decontaminated_documents_keep_their_columns(documents, spark):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = documents(["one two three", "clean", None]).withColumnRenamed("spans", "overlap")
    left = contamination.without_benchmark(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2]


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_path("x.json", "/some/folder") == os.path.join("/some/folder", "x.json")
