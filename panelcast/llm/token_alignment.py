"""Align the tokens of two vocabularies over the same text.

Two tokenizers cut a text at different places.  Where both cut, a group of tokens
of the one covers exactly what a group of the other covers.  Groups are found by
pointer jumping over all tokens of many documents at once: each token points to
the overlapping token that reaches farthest to the right; following two pointers
at a time, every token soon knows the last token of its group.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import corpus
from panelcast.llm.recent import Recent
from panelcast.llm.vocabulary import PIECE, PLAIN_WORD, TokenCounts, tokenizer_path

#: Tokens aligned in one step, and tokens after which a block of documents is closed.
STEP_TOKENS, BLOCK_TOKENS = 1 << 19, 1 << 22
#: Encoded pieces of text that a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 1 << 19, 64
#: Characters after which a text is cut for the vocabulary that is applied to whole texts.
CHUNK = 1 << 16
#: The start of a run of spaces inside a text.
SPACES = re.compile("(?<=[^ ]) ")

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, block long, links binary"

def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable Latin-1 letters stand
    for their own byte, those from 256 on for the other bytes in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePieces(Recent):
    """A byte-level vocabulary; its split pattern starts anew at every run of white space, so the
    ids of pieces are remembered, packed as 32-bit integers."""

    def __init__(self, path: str):
        super().__init__(REMEMBERED)
        self.encoder = TokenCounts(path)
        self.encoder.tokenizer.encode_special_tokens = True
        letters, vocabulary = byte_letters(), self.encoder.tokenizer.get_vocab(with_added_tokens=False)
        self.spelling = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            self.spelling[i] = bytes(map(letters.__getitem__, entry)) if letters.keys() >= set(entry) else entry.encode()

    def __missing__(self, piece: str) -> bytes:
        return super().__missing__(piece) if len(piece) <= LONGEST else self.answer(piece)

    def answer(self, piece: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(piece)
        if plain and plain[2]:
            return self[plain[1]] + self[plain[2]]
        ids = self.encoder.word_ids(piece) if plain else self.encoder.library_ids(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, which begins with a space."""
        return np.frombuffer(b"".join(map(self.__getitem__, PIECE.findall(text))), "<u4")


class SpacedPieces:
    """A sentence-piece vocabulary that puts a space before each text.

    If no entry has a space behind another character, no token crosses the start
    of a run of spaces, and long texts are cut there.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        entries = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.spelling = [bytes([int(e[3:5], 16)]) if self.model.is_byte(i) else e.replace("▁", " ").encode()
                         for i, e in enumerate(entries)]
        self.apart = not any("▁" in e.lstrip("▁") for e in entries)
        self.space = [self.model.piece_to_id("▁")]

    def parts(self, text: str, size: int = CHUNK):
        start = 0
        while self.apart and (cut := SPACES.search(text, start + size)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, which begins with a space."""
        ids = [self.model.encode(part[1:]) or self.space for part in self.parts(text)]
        return np.asarray(ids[0] if len(ids) == 1 else [i for part in ids for i in part], "<u4")


@lru_cache(maxsize=1)
def vocabularies(byte_level: str, spaced: str) -> tuple[BytePieces, SpacedPieces]:
    """The process's memory of both vocabularies; Python workers keep it between tasks."""
    return BytePieces(byte_level), SpacedPieces(spaced)


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token, first those of A, then of B, the number of the last B token of its group.

    ``ends_a`` and ``ends_b`` are rising offsets at which tokens end; the last ones are equal.
    """
    n = len(ends_a)
    # The token of the other side that holds a token's last byte reaches at least as far.
    of_a, of_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    ends_group = ends_a[of_b] == ends_b
    farthest = np.concatenate([of_a + n, np.where(ends_group, np.arange(n, n + len(ends_b)), of_b)])
    while True:
        further = farthest[farthest]
        if np.array_equal(further, farthest):
            return farthest - n
        farthest = further


def spelt(ids: np.ndarray, spelling: list[bytes]) -> bytes:
    return b"".join(map(spelling.__getitem__, ids.tolist()))


def sizes(spelling: list[bytes]) -> np.ndarray:
    return np.array([len(s) for s in spelling], "int64")


def written_ids(n: int) -> np.ndarray:
    """Decimal ids below ``n``, each before a comma, a bar and a semicolon."""
    return np.array([f"{i}{mark}" for i in range(n) for mark in ",|;"], "S")


class Aligner:
    """Aligns lists of encoded texts."""

    def __init__(self, a: BytePieces, b: SpacedPieces):
        self.size_a, self.size_b, self.base = sizes(a.spelling), sizes(b.spelling), len(b.spelling)
        self.text = written_ids(max(len(self.size_a), len(self.size_b)))

    def align(self, a: list[np.ndarray], b: list[np.ndarray]) -> tuple[np.ndarray, list[str], list[bytes]]:
        """Groups of each text: their number, their ids in text form, and the packed pairs that end them."""
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        ids_a, ids_b = np.concatenate(a), np.concatenate(b)
        last = last_tokens(np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b]))
        of_a, of_b = last[:len(ids_a)], last[len(ids_a):]
        ends_b = np.flatnonzero(of_b == np.arange(len(ids_b)))
        group = np.zeros(len(ids_b), "int64")
        group[ends_b] = np.arange(len(ends_b))
        of_a, of_b = group[of_a], group[of_b]
        ends_a = np.flatnonzero(np.diff(of_a, append=len(ends_b)))

        # Each group's A tokens come before its B tokens.
        line = np.empty(len(ids_a) + len(ids_b), "int64")
        mark_a, mark_b = np.zeros(len(ids_a), "int64"), np.zeros(len(ids_b), "int64")
        mark_a[ends_a], mark_b[ends_b] = 1, 2
        line[np.arange(len(ids_a)) + np.concatenate([[0], ends_b + 1])[of_a]] = 3 * ids_a.astype("int64") + mark_a
        line[np.arange(len(ids_b)) + (ends_a + 1)[of_b]] = 3 * ids_b.astype("int64") + mark_b
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)])
        groups = [self.text[line[x:y]].tobytes().translate(None, b"\0")[:-1].decode() for x, y in zip(cuts, cuts[1:])]

        pairs = (ids_a[ends_a].astype("<i8") * self.base + ids_b[ends_b])
        ends = np.concatenate([[0], np.searchsorted(ends_b, np.cumsum(n_b))])
        return np.diff(ends), groups, [pairs[x:y].tobytes() for x, y in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def aligner(byte_level: str, spaced: str) -> Aligner:
    return Aligner(*vocabularies(byte_level, spaced))


def align_tokens(documents: DataFrame, byte_level: str, spaced: str) -> DataFrame:
    """Tokens of every ``text``, with a space before it, under two vocabulary files, in groups that cover the same bytes.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups.  ``groups``
    lists them as ``a1,a2|b1;a3|b2,b3``.  ``links`` holds for each group the two
    tokens that end it, as packed 64-bit numbers ``a * size of B + b``.  Special
    strings in a text are plain text.  Null and empty texts, and those that either
    vocabulary doesn't spell exactly, have no tokens.  Rows that share a
    ``doc_id`` are aligned each by itself; other columns are dropped.
    """
    def run(batches):
        a, b = vocabularies(byte_level, spaced)
        by, task, number, size = aligner(byte_level, spaced), TaskContext.get().partitionId() << 32, count(), 0
        block = task + next(number)

        def aligned(held):
            n_groups, groups, links = by.align([x for _, x, _ in held], [y for _, _, y in held])
            return pd.DataFrame({"doc_id": pd.array([d for d, _, _ in held], "Int64"), "n_a": [len(x) for _, x, _ in held],
                                 "n_b": [len(y) for _, _, y in held], "n_groups": n_groups, "groups": groups,
                                 "block": block, "links": links})

        for batch in batches:
            held, tokens = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                x = y = np.zeros(0, "<u4")
                if text:
                    x, y = a.encode(" " + text), b.encode(" " + text)
                    if not spelt(x, a.spelling) == spelt(y, b.spelling) == (" " + text).encode():
                        x = y = x[:0]
                held.append((None if pd.isna(doc_id) else int(doc_id), x, y))
                tokens += len(x) + len(y)
                if tokens >= STEP_TOKENS:
                    yield aligned(held)
                    size, held, tokens = size + tokens, [], 0
                    if size >= BLOCK_TOKENS:
                        block, size = task + next(number), 0
            if held:
                yield aligned(held)
                size += tokens

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, ALIGNED)


def links_by_block(aligned: DataFrame) -> DataFrame:
    """How often a pair of ids ends a group in a block of documents: block, pair, n."""
    def counted(batches):
        for batch in batches:
            for block, links in batch.groupby("block")["links"]:
                pairs, n = np.unique(np.frombuffer(b"".join(links), "<i8"), return_counts=True)
                yield pd.DataFrame({"block": block, "pair": pairs, "n": n})

    return aligned.select("block", "links").mapInPandas(counted, "block long, pair long, n long")


def pair_counts(links: DataFrame, base: int) -> DataFrame:
    """Over all documents: pair, its count ``n``, and whether no other pair with the same B id has more (``best``)."""
    counts = links.groupBy("pair").agg(F.sum("n").alias("n"))
    same_b = Window.partitionBy(F.col("pair") % base)
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_b))


def with_link_scores(aligned: DataFrame, links: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with their number, how many of them are the best of their B id, and
    the sum of their counts.

    Each block of documents gets the counts of its own pairs only.
    """
    kept = [f for f in aligned.schema if f.name not in ("block", "links")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)

    def scored(docs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("pair")
        links = [np.frombuffer(x, "<i8") for x in docs["links"]]
        at = np.searchsorted(pairs["pair"], np.concatenate(links))
        ends = np.concatenate([[0], np.cumsum([len(x) for x in links])])

        def total(column: str) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(pairs[column].to_numpy("int64")[at])])[ends])

        return docs[[f.name for f in kept]].assign(n_links=np.diff(ends), n_best=total("best"), count_sum=total("n"))

    own = links.select("block", "pair").join(counts, "pair").groupBy("block")
    return aligned.groupBy("block").cogroup(own).applyInPandas(
        scored, schema + ", n_links long, n_best long, count_sum long")


def token_alignment_report(spark: SparkSession, root: str, byte_level: str | None = None,
                           spaced: str | None = None) -> DataFrame:
    """Per document: tokens of both vocabularies, groups, and how usual their links are in the whole corpus."""
    byte_level, spaced = byte_level or tokenizer_path("byte_bpe_50k.json"), spaced or tokenizer_path("piece_bpe_32k.model")
    base = sentencepiece.SentencePieceProcessor(model_file=spaced).get_piece_size()
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_tokens(corpus.read(spark, root, "documents"), byte_level, spaced)
    aligned = corpus.written(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "block", "links"), "aligned")
    links = corpus.written(links_by_block(aligned), "links")
    scored = with_link_scores(aligned, links, pair_counts(links, base))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
