"""BPE, toxicity, vector search, fixity and URL verdicts on small rows, all made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import bpe, fixity, host_trust, neighbours, toxicity
from tablewright.llm.host_trust import Rule

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_bpe_equals_the_tokenizers_library(spark):
    parts = ["the", " walking", "  ", "\n\n", "<|endoftext|>", "a" * 700, "é", "🎉🎉", "12345", "'s", "　", " ab" * 90]
    rng = random.Random(1)
    rows = [(None, None), (1, ""), *((i, "".join(rng.choices(parts, k=i % 9))) for i in range(2, 60))]
    library = Tokenizer.from_file(MODEL)
    for row in bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), MODEL).collect():
        text = dict(rows)[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["n_tokens"] == len(row["ids"]) and row["decoded_sha256"] == bpe._digest(text)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 8))) for _ in range(400)]
    rude = ["zugwarp", "blefkin", "quaddle"]                       # stand-ins for insults
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=rng.randrange(20, 150))
        for _ in range(3 * (i % 4 == 0)):
            words[rng.randrange(len(words))] = rng.choice(rude)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (1000, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    got = toxicity.score_toxicity(docs, model, keep=["toxic"]).where(
        toxicity.held_out(F.col("doc_id"))).collect()
    assert len(got) > 100 and sum(row["predicted"] == row["toxic"] for row in got) >= 0.95 * len(got)
    unlabelled = toxicity.fit_toxicity(docs, docs.limit(0))
    assert {row["score"] < 1e-9 for row in toxicity.score_toxicity(docs, unlabelled).collect()} == {True}


@pytest.mark.parametrize("insult", ["zug", "river stone under glass"])      # a short word; a phrase of ordinary words
def test_toxic_short_words_and_phrases_count(insult):
    rng = random.Random(5)
    plain = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 8))) for _ in range(400)]
    plain += ["river", "stone", "under", "glass"] * 10
    labels = [int(i % 4 == 0) for i in range(1200)]
    texts = []
    for label in labels:
        words = rng.choices(plain, k=rng.randrange(20, 100))
        for _ in range(2 * label):
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    model = toxicity.fit_from_texts(texts[:800], labels[:800])
    pair = [toxicity._compressor(content) for content in (model.ordinary, model.toxic)]
    scores = model.scores(np.array([toxicity.features_of(text, *pair) for text in texts[800:]]))
    assert ((scores >= toxicity.THRESHOLD) == np.array(labels[800:])).mean() >= 0.95


def test_toxic_passages_late_in_long_texts_are_learnt(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 8))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(plain, k=4500) + ["zugwarp", *rng.choices(plain, k=3)] * (5 * (i % 3 == 0))),
             int(i % 3 == 0)) for i in range(150)]                  # over 20,000 characters before the insults
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    got = toxicity.score_toxicity(docs, model, keep=["toxic"]).collect()
    assert sum(row["predicted"] == row["toxic"] for row in got) >= 0.95 * len(got)


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((500, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]                                # ties go to the smaller id
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list[int]] = {}
    for row in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    exact = vectors.astype(float)
    hits = 0
    for query, ids in found.items():
        scores = np.round(exact @ exact[query], 9)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(500), -scores))[:10].tolist()
        hits += len({*best} & {*ids})
    assert sorted(found) == list(range(0, 500, 20)) and hits >= 0.9 * 250
    assert found[100] == list(range(101, 111))


def test_audit_finds_exactly_the_damaged_records(spark):
    records = [("a", i * 70_000, f"record {i}".encode()) for i in range(400)] + [("b", 0, b"one"), ("c", 0, None)]
    damaged = [row for row in records if row != ("a", 70_000 * 7, b"record 7")]
    damaged[200] = (*damaged[200][:2], b"flipped")
    schema = "file string, offset long, record binary"
    original = spark.createDataFrame(records, schema)
    replica = spark.createDataFrame([*damaged, ("d", 5, b"new")], schema)
    got = {(row["file"], row["offset"], row["status"]) for row in fixity.audit_replicas(original, replica).collect()}
    assert got == {("a", 490_000, "missing"), ("a", damaged[200][1], "changed"), ("d", 5, "extra")}
    assert fixity.audit_replicas(original, original).isEmpty()


RULES = [Rule("good.org", "/", "allow"), Rule("bad.net", "/", "block"), Rule("good.org", "/spam/", "block")]


def test_rules_and_spread_of_distrust(spark):
    link = '<a href="{}">x</a>'
    rows = [
        (1, "http://www.Good.org/page?q=1", link.format("http://friend.com/")),
        (2, "http://good.org/spam/1", None), (3, "http://bad.net/x#y", ""),
        (4, "https://accomplice.com/", link.format("//bad.net/x") + link.format("/own")),
        (5, "http://friend.com", link.format("http://bad.net/")), (6, None, None), (7, "mailto:a@b", ""),
        (8, "http://xbad.net/", "")]
    got = {row["page_id"]: row for row in host_trust.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    assert [got[i]["verdict"] for i in range(1, 9)] == [
        "allow", "block", "block", "block", "allow", "allow", "allow", "allow"]
    assert (got[1]["host"], got[1]["path"], got[1]["rule"]) == ("www.good.org", "/page", "good.org/")
    assert got[2]["rule"] == "good.org/spam/" and got[4]["rule"] is None and got[7]["host"] == ""
    assert got[4]["distrust"] > got[5]["distrust"] * 0.9 and got[5]["trust"] > 0


def test_links_between_other_hosts_change_no_verdict(spark):
    pages = [(i, f"http://mixed.com/{i}", "") for i in range(9)] + [(9, "http://mixed.com/bad/", "")]
    others = [(10, "http://one.com/", '<a href="http://two.com/">x</a>'), (11, "http://two.com/", "")]
    rules = [Rule("mixed.com", "/bad/", "block")]
    schema = "page_id long, url string, html string"
    alone, linked = ({tuple(row) for row in host_trust.judge_urls(spark.createDataFrame(rows, schema), rules)
                      .where("host = 'mixed.com'").select("page_id", "verdict", "distrust").collect()}
                     for rows in (pages, pages + others))
    assert alone == linked == {(i, "block", 0.1) for i in range(10)}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert neighbours.nearest(table, table).collect() == []
