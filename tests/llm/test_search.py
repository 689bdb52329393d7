"""Ranked search against scores of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def ranked(texts, ids, queries, k=10):
    """Each query's best documents from the sum over all its words, for every document."""
    held = [Counter(words(t)) for t in texts]
    lengths = [sum(c.values()) for c in held]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    holders = Counter(t for c in held for t in c)
    rows = []
    for item, query in queries:
        scores = []
        for i, counts, length in zip(ids, held, lengths):
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * (25 + 75 * length * n // total)))
                        for t in words(query) if t in counts)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.fixture
def found(spark, tmp_path):
    def search(documents, queries, **block):
        ranked_search.write_index(documents, str(tmp_path / "index"), **block)
        table = spark.createDataFrame(queries, "item_id long, text string")
        return sorted(tuple(r) for r in ranked_search.search(spark, str(tmp_path / "index"), table).collect())
    return search


def test_best_documents_are_those_of_a_full_scan(documents, found, word_maker):
    rng = np.random.default_rng(3)
    texts = [" ".join(word_maker(rng, int(rng.integers(0, 60)), 150)) for _ in range(900)]
    texts += texts[:40] + ["W5X w5x, w7x"] * 30 + [None, "", "-- ++", "ÄPFEL äpfel Äpfel", "a\x1cb"]
    queries = [(i, " ".join(word_maker(rng, 12, 150))) for i in range(25)]
    queries += [(100, "w5x W5X w7x w7x"), (101, None), (102, ""), (103, "absent"), (104, "ÄPFEL"), (105, "a b"), (106, "w1x")]
    ids = list(range(len(texts)))[::-1]
    assert found(documents(texts, ids), queries, block_terms=3000) == ranked(texts, ids, queries)


def test_empty_tables(documents, found):
    assert found(documents([]), [(1, "word")]) == []


def test_no_queries(documents, found):
    assert found(documents(["word"]), []) == []


def test_documents_from_the_table_match(spark, mid_root):
    documents = spark.read.parquet(f"{mid_root}/documents.parquet").select("doc_id", "text").toPandas()
    queries = spark.read.parquet(f"{mid_root}/benchmark.parquet").select("item_id", "text").collect()
    got = ranked_search.ranked_search_report(spark, mid_root).collect()
    assert sorted(map(tuple, got)) == ranked(documents["text"], documents["doc_id"], queries)


def test_long_texts_are_split_between_terms():
    text = "Some words " * 1000
    assert [t for part in ranked_search.terms(text, size=64) for t in part] == [b"some", b"words"] * 1000
