"""Token alignment against offsets that the two libraries' own output gives."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from panelcast.llm import token_alignment
from panelcast.llm.vocabulary import tokenizer_path

TEXTS = ["Plain words, twice: plain words.", "", None, " leading and trailing ", "a  b   c\n\n d\t e \n", "\n", " ", "   ",
         "Größe ﬁ ½ é é 数据处理 данные 🙂🙂", "a piece ▁ mark", "<|endoftext|> and <s> are text", "nul \0 byte\x1c\x1d",
         "<0x41>", "x" * 5000, "abcdefghij" * 300, "Plain words, twice: plain words.", "\r\n\r\n  \r\n", "don't we'll I'm"]


def by_hand(texts):
    """The rows that a direct reading of both tokenizers' offsets gives."""
    a_model = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    letters = token_alignment.byte_letters()

    def cuts(ids, spell):
        ends, size = [], 0
        for i in ids:
            size += len(spell(i))
            ends.append(size)
        return ends, b"".join(map(spell, ids))

    def spell_b(i):
        return bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) \
            else b_model.id_to_piece(i).replace("▁", " ").encode()

    parsed, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        ends_a, bytes_a = cuts(a, lambda i: bytes(letters[c] for c in a_model.id_to_token(i)))
        ends_b, bytes_b = cuts(b, spell_b)
        if not text or not bytes_a == bytes_b == (" " + text).encode():
            parsed.append(([], [], [], []))
            continue
        common = sorted(set(ends_a) & set(ends_b))
        links = [(a[ends_a.index(e)], b[ends_b.index(e)]) for e in common]
        counts.update(links)
        groups, start = [], 0
        for e in common:
            groups.append("|".join(",".join(str(i) for i, end in zip(ids, ends) if start < end <= e)
                                   for ids, ends in ((a, ends_a), (b, ends_b))))
            start = e
        parsed.append((a, b, links, groups))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
            for a, b, links, groups in parsed]


def report(spark, tmp_path, documents):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    rows = token_alignment.token_alignment_report(spark, str(tmp_path)).collect()
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_groups_and_links_match_the_libraries_offsets(spark, documents, tmp_path):
    assert report(spark, tmp_path, documents(TEXTS)) == by_hand(TEXTS)


def test_an_empty_table_gives_no_rows(spark, documents, tmp_path):
    assert report(spark, tmp_path, documents([]).coalesce(1)) == []


def test_rows_that_share_an_id_or_lack_one_are_aligned_each(spark, documents):
    aligned = token_alignment.align_tokens(documents(["one two", "three", "four"], [1, 1, None]),
                                           tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    assert sorted((r["doc_id"] or 0, r["n_groups"]) for r in aligned.collect()) == [(0, 1), (1, 1), (1, 2)]


def test_pointers_reach_the_last_token_over_a_long_chain():
    # Tokens of both sides overlap like bricks up to the very end.
    a, b = np.append(np.arange(2, 4000, 2), 4001), np.append(np.arange(1, 4000, 2), 4001)
    assert set(token_alignment.last_tokens(a, b)) == {len(b) - 1}
    assert token_alignment.last_tokens(np.array([2, 5, 6]), np.array([1, 5, 6])).tolist() == [1, 1, 2, 1, 1, 2]


def test_long_texts_are_cut_only_where_no_token_crosses():
    vocabulary = token_alignment.SpacedPieces(tokenizer_path("piece_bpe_32k.model"))
    text = " a  word\n   and more,  " * 50
    parts = list(vocabulary.parts(text, size=7))
    assert "".join(parts) == text and len(parts) > 100
    assert [i for p in parts for i in vocabulary.model.encode(p[1:]) or vocabulary.space] == vocabulary.encode(text).tolist()


def test_documents_from_the_table_match(spark, mid_root, tmp_path):
    documents = spark.read.parquet(f"{mid_root}/documents.parquet").orderBy("doc_id")
    texts = [r["text"] for r in documents.select("text").collect()][:150]
    assert report(spark, tmp_path, documents.limit(150)) == by_hand(texts)
