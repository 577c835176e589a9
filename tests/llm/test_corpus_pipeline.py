"""Stages of the corpus pipeline on small rows, all made up for the tests."""

from collections import Counter

import corpus_pipeline
from tablewright.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_copies_that_are_eighty_percent_similar_go(spark):
    words = [f"w{i}" for i in range(104)]                          # 100 shingles
    changed = [*words[:30], "new", *words[31:70], "other", *words[71:]]    # 90 of 110 are shared: 82 %
    rows = [(i, " ".join(text), "en", "web", 0) for i, text in enumerate([words, changed])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert [row["doc_id"] for row in kept.collect()] == [0]


def test_rows_without_or_with_repeated_ids_stay_single(spark):
    ids = [None, None, 1, 1, 1, 2]
    rows = [(key, f"{i} " + " ".join(f"word{i}{k}" for k in range(12)), "en", "web" if i % 2 else None, 0) for i, key in enumerate(ids)]
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert Counter((row["doc_id"], row["text"], row["source"]) for row in cut) == Counter(
        (key, text, source) for key, text, _, source, _ in rows)
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    expected = Counter()
    for row in mixing.mix_sources(docs).collect():
        expected[row["doc_id"], row["source"]] += row["copies"]
    assert Counter((row["doc_id"], row["source"]) for row in mixed) == +expected
    assert None in {row["doc_id"] for row in mixed}
