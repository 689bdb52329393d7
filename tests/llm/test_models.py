"""Trained operators on held-out rows, and token files on exact round trips."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm import corpus, language, mixture, near_copies, quality, token_shards
from panelcast.llm.vocabulary import tokenizer_path
from panelcast.llm.wavelet import WaveletMatrix


def test_language_of_held_out_documents(spark, mid_root):
    docs = corpus.read(spark, mid_root, "documents").select("doc_id", "lang")
    rows = language.language_report(spark, mid_root).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_have_no_language(documents):
    model = language.train(documents(["the cat and the dog"] * 8, lang="en"))
    rows = language.with_language(documents([None, "", "12 ?!", "a word"]), model).orderBy("doc_id").collect()
    assert [r["language"]["lang_pred"] for r in rows] == ["und", "und", "und", "en"]
    assert language.train(documents(["no label"])) is None
    assert language.with_language(documents(["a word"]), None).first()["language"]["lang_pred"] == "und"


def test_quality_of_held_out_documents(spark, mid_root):
    labels = corpus.read(spark, mid_root, "labels")
    rows = quality.quality_report(spark, mid_root).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9


def test_quality_without_labels_keeps_everything(documents, spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(["x y", None, "", "word " * 20_000], [1, 1, None, 2])
    assert quality.good_documents(docs, none).count() == 4


def test_rates_bring_expected_tokens_to_their_targets(spark):
    rng = np.random.default_rng(6)
    p = rng.dirichlet((2, 0.3, 0.3), 400)
    tokens = rng.integers(1, 500, 400)
    judged = spark.createDataFrame([(int(n), x.tolist()) for n, x in zip(tokens, p)], "n_tokens long, posteriors array<double>")
    targets = np.asarray([0.8, 0.15, 0.05])
    rates = mixture.replayed(p, mixture.fit_rates(judged, targets, 4.0), 4.0)
    expected = (rates * tokens) @ p
    assert rates.min() >= 0 and np.abs(expected / expected.sum() - targets).max() < 0.01


def test_unwanted_domain_goes_and_the_main_one_stays(documents, spark, word_maker):
    rng = np.random.default_rng(6)
    kinds = ["plain", "plain", "plain", "rare"] * 60
    texts = [" ".join([*word_maker(rng, 30, 200), *(["marker"] * (k == "rare"))]) for k in kinds]
    docs = documents([*texts, None, ""])
    labelled = spark.createDataFrame(list(enumerate(kinds)), "doc_id long, domain string")
    rates = {r["doc_id"]: r["rate"] for r in mixture.mixing_rates(docs, labelled, {"plain": 1.0, "rare": 0.0}).collect()}
    assert len(rates) == len(texts) + 2
    assert np.mean([rates[i] for i, k in enumerate(kinds) if k == "plain"]) > 0.95
    assert np.mean([rates[i] for i, k in enumerate(kinds) if k == "rare"]) < 0.05
    assert mixture.mixed_documents(docs, labelled.where("false"), {"plain": 1.0}).count() == len(texts) + 2


def test_a_scarce_domain_is_repeated_until_it_reaches_its_share(documents, spark, word_maker):
    rng = np.random.default_rng(8)
    kinds = (["plain"] * 9 + ["rare"]) * 40
    docs = documents([" ".join([*word_maker(rng, 30, 200), *(["marker"] * 3 * (k == "rare"))]) for k in kinds])
    targets = {"plain": 0.75, "rare": 0.25}
    rates = mixture.mixing_rates(docs, spark.createDataFrame(list(enumerate(kinds)), "doc_id long, domain string"), targets)
    shares = {r["domain"]: r for r in mixture.reached_shares(rates, targets).collect()}
    assert shares["rare"]["share_before"] < 0.2 and shares["rare"]["share_wanted"] == 0.25
    assert abs(shares["rare"]["share_reached"] - 0.25) < 0.01


def test_filters_keep_columns_whatever_their_names(documents, spark):
    docs = documents(["one two three four five six"] * 2 + ["other words"])
    for name in ("bad", "extra", "of", "copies", "__bad"):
        docs = docs.withColumn(name, F.lit("own"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.good_documents(docs, labels).columns == docs.columns
    assert near_copies.one_of_each(docs).columns == docs.columns and near_copies.one_of_each(docs).count() == 2
    assert mixture.mixed_documents(docs, mixture.labelled_domains(labels), {"standard": 1.0}).columns == docs.columns


def test_wavelet_matrix_answers_like_the_sequence():
    rng = np.random.default_rng(7)
    for n, top in ((0, 4), (1, 4), (3000, 40), (700, 49408)):
        ids = rng.integers(0, top, n).astype("<u2")
        held = WaveletMatrix.from_bytes(WaveletMatrix.of(ids, 16).to_bytes())
        assert held.all().tolist() == ids.tolist()
        for i in rng.integers(0, n, 20) if n else ():
            token = int(ids[i])
            places = np.flatnonzero(ids == token)
            assert held[int(i)] == token and held.count(token) == len(places)
            assert held.count(token, 5, int(i)) == ((places >= 5) & (places < i)).sum() if i >= 5 else True
            assert held.position(token, len(places) - 1) == places[-1]


def test_token_files_give_back_every_document(documents, spark, tmp_path):
    texts = ["The end.", None, "", "twice", "twice", "long words " * 3000, "no id"]
    ids = [30, 2, 11, 7, 7, 2**60 + 1, None]
    path, name = f"{tmp_path}/shards", tokenizer_path("word_bpe_49k.json")
    token_shards.write_shards(documents(texts, ids), path, name, shard_tokens=50)
    rows = token_shards.read_shards(spark, path).withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 2, 7, 7, 11, 30, 2**60 + 1]
    tokenizer = token_shards.word_ids(name).tokenizer
    at = 0
    for r in rows:
        text = texts[ids.index(r["doc_id"])] or ""
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected and r["start"] == at and r["n_tokens"] == len(expected)
        assert r["crc"] == zlib.crc32(np.asarray(expected, "<u4").tobytes())
        at += len(expected)
