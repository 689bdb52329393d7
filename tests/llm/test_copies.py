"""Operators that compare documents with each other, against brute force on small tables."""

import hashlib
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from panelcast.llm import exact_copies, fuse_filter, line_copies, near_copies, signature_tree
from panelcast.llm.components import components
from panelcast.llm.id_filter import matching

BLANK = "[\x20\x09-\x0D]"


def test_filter_holds_all_its_keys_and_few_others():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 3, 50, 20_000):
        keys = rng.integers(0, 2**64, n, dtype=np.uint64)
        data = fuse_filter.build(np.concatenate((keys, keys[:1])))
        assert fuse_filter.maybe_in(data, keys).all()
        assert fuse_filter.maybe_in(data, rng.integers(0, 2**64, 20_000, dtype=np.uint64)).mean() < 0.01


def exact_groups(texts, ids):
    groups = defaultdict(list)
    for i, t in zip(ids, texts):
        groups[re.sub(BLANK, "", t or "")].append((-len(t or ""), i))
    return {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}


def test_exact_copies(spark, tmp_path, documents):
    rng = np.random.default_rng(4)
    texts = [" ".join(["ab", "c\tD", "é"][k] for k in rng.integers(0, 3, rng.integers(0, 4))) + "\n" * int(rng.integers(0, 3))
             for _ in range(200)] + [None, "", "same" * 3000, "same " * 3000]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = exact_copies.exact_copy_report(spark, str(tmp_path)).collect()
    expected = exact_groups(texts, range(len(texts)))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in rows} == expected and len(rows) == len(texts)
    for r in rows:
        bare = re.sub(BLANK, "", texts[r["doc_id"]] or "")
        assert r["text_sha256"] == hashlib.sha256(bare.encode()).hexdigest() and r["kept"] == (r["doc_id"] == r["keep_id"])


def test_repeated_lines(documents):
    common, other = "This line stands in very many of the documents", "another long line that only four documents hold"
    texts = [f"own {i}\n  {common.upper() if i % 2 else common}\t\n{common}" + (f"\n{other}" if i < 4 else "") for i in range(7)]
    texts += [None, "", "\n", "short\nshort"]
    rows = {r["doc_id"]: r for r in line_copies.without_repeated_lines(documents(texts)).collect()}
    for i in range(6):
        assert rows[i]["text"] == f"own {i}" + (f"\n{other}" if i < 4 else "") and rows[i]["n_dropped"] == 2
    assert rows[6]["text"] == texts[6] and rows[6]["n_dropped"] == 0 and rows[6]["spans"] == "own"
    assert [(rows[i]["n_lines"], rows[i]["text"]) for i in (7, 8, 9, 10)] == [(1, ""), (1, ""), (2, "\n"), (2, "short\nshort")]


def brute_lines(texts, min_length, min_documents):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(line_copies.BLANKS))
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = {k: max(h) for k, h in holders.items() if len(k) >= min_length and len(h) >= min_documents}
    return {i: "\n".join(x for x in (t or "").split("\n") if gone.get(key(x), i) == i) for i, t in enumerate(texts)}


@pytest.mark.parametrize("frequent", [1000, 3])
def test_repeated_lines_equal_brute_force(documents, monkeypatch, frequent):
    monkeypatch.setattr(line_copies, "FREQUENT", frequent)  # 3: few lines count as frequent
    rng = np.random.default_rng(6)
    lines = ["", "\r", "ÀÉ x", *[f"{'Ab' if k % 2 else 'é'} line {k} " + "\t" * (k % 3) for k in range(60)]]
    weights = 1 / np.arange(1, len(lines) + 1)
    texts = [None, *["\n".join(rng.choice(lines, rng.integers(0, 12), p=weights / weights.sum())) for _ in range(80)]]
    long = "\n".join(f"line {k} of a text that others repeat" for k in range(20_000))
    texts += [long, long.upper(), long + "\nown", long]
    left = line_copies.without_repeated_lines(documents(texts), min_length=4, min_documents=4)
    assert {r["doc_id"]: r["text"] for r in left.select("doc_id", "text").collect()} == brute_lines(texts, 4, 4)


def brute_components(texts, size, p, q):
    def shingles(t):
        w = [x for x in re.split(f"{BLANK}+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    sets = [shingles(t) for t in texts]
    groups = signature_tree.Components(np.arange(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and q * len(a & b) >= p * len(a | b):
                groups.join(i, j)
    return {i: (len(s), groups.find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [4096, 7])
def test_near_copies_equal_brute_force(documents, word_maker, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)  # 7: large buckets are cut into blocks
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "one", "ONE", "one two", "Two one"]
    for _ in range(12):
        base = word_maker(rng, int(rng.integers(10, 120)))
        for _ in range(8):
            words = list(base)
            for _ in range(int(rng.integers(0, 4))):
                words[int(rng.integers(len(words)))] = "changed"
            texts.append(" ".join(words))
    base = word_maker(rng, 400)
    texts += [" ".join([*base[:k], "x", *base[k + 1:]]) for k in range(40)]  # one large group
    found = near_copies.near_copies(documents(texts), 4, Fraction(85, 100)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(texts, 4, 85, 100)


def test_one_of_each_keeps_columns_and_wordless_rows(documents):
    docs = documents(["a b c d e f", "A b c  d e f", None, "", "z"], [5, 3, 1, None, 9])
    left = near_copies.one_of_each(docs)
    assert left.columns == docs.columns and sorted(str(r["doc_id"]) for r in left.collect()) == ["1", "3", "9", "None"]


def test_empty_tables(documents):
    none = documents(["x"]).where("false")
    assert near_copies.near_copies(none).count() == 0
    assert line_copies.without_repeated_lines(none).count() == 0
    assert exact_copies.groups(exact_copies.digests(none)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(60)] + [(100, 101), (7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_matching_rows(spark):
    rows = spark.range(5000).selectExpr("id as k", "id * 2 as v")
    keys = spark.range(0, 9000, 7).withColumnRenamed("id", "k")
    assert sorted(r["k"] for r in matching(rows, keys, "k").collect()) == list(range(0, 5000, 7))
