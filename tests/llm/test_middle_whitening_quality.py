"""Fill-in-middle texts, whitening and quality ranking on small rows, all made up for the tests."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import fill_middle, jobs, quality, whitening

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^\s]*[ \t\r\f\v]*\n|[^\s]*[ \t\r\f\v]+|[^\s]+",
    "character": r"(?s).",
}


def rearranged(key, text, unit):
    """What ``fill_in_middle`` returns, by regular expressions."""
    units = re.findall(UNIT_PATTERNS[unit], text or "")
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text or ""
    if draws[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_fill_in_middle_equals_regular_expressions(spark, unit):
    rng = random.Random(3)
    parts = ["a", "bc ", "\n", "\n\n", "é", "🎉", " ", "\t", "<S", "S>", "<", "<M>" if unit == "line" else "M>", "\r\n", "word"]
    rows = [(i, "".join(rng.choices(parts, k=i % 23))) for i in range(400)]
    rows += [(None, "x\ny"), (401, None), (402, ""), (403, "one line\n" * 70_000), (404, "z" * 200_000), (405, "\n"), (405, "\n")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n long")     # a column named as a result
    out = fill_middle.fill_in_middle(docs, unit=unit)
    got = out.withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for row, (key, text) in zip(sorted(got, key=lambda r: (str(r["doc_id"]), r["restored"])),
                                sorted(rows, key=lambda r: (str(r[0]), r[1] or ""))):
        assert tuple(row) == (key, *rearranged(key, text, unit), text or "")
    assert {row["form"] for row in got} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_wavelet_matrix_counts_and_finds():
    codes = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, places = fill_middle.WaveletMatrix(codes, 2), np.arange(1001)
    for code in range(4):
        counts = np.concatenate([[0], np.cumsum(codes >= code)])
        assert (matrix.rank_from(code, places) == counts).all()
        found = matrix.place_of(code, counts, np.zeros(1001, np.int64), np.full(1001, 1000))
        assert (found == np.searchsorted(counts, counts)).all()


def test_cross_products_are_exact():
    rng = np.random.default_rng(2)
    for rows, width, size in ((1, 1, 5), (63, 3, 2**44), (130, 5, 100), (64, 2, 1)):
        steps = rng.integers(-size, size, (rows, width))
        whole = np.c_[steps, np.ones(rows, np.int64)].astype(object)
        assert (whitening.cross_products(steps) == whole.T @ whole).all()


def test_whitening_is_exact_and_uncorrelated(spark):
    rng = np.random.default_rng(3)
    values = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(values)] + [(7, [float(x) for x in values[7]])]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    model = whitening.fit_whitening(vectors)
    got = whitening.whiten(vectors, model).collect()
    steps = {key: [int(np.floor(np.float64(x) * 64)) for x in row] for key, row in rows}
    fitted = [steps[key] for key, _ in rows]
    sums = [sum(column) for column in zip(*fitted)]
    assert model.count == len(rows) == len(got) and model.sums == sums
    for row in got:
        assert row["deviation"] == sum((len(rows) * x - s) ** 2 for x, s in zip(steps[row["vec_id"]], sums))
    white = np.array([row["whitened"] for row in got])
    assert np.abs(white.T @ white / len(rows) - np.eye(6)).max() < 1e-9 and np.abs(white.mean(0)).max() < 1e-9
    assert whitening.identity_error(vectors, model) < 1e-9
    exact = [[float(Fraction(sum(len(rows) * a[i] * a[j] for a in fitted) - sums[i] * sums[j], len(rows) ** 2))
              for j in range(6)] for i in range(6)]
    assert np.allclose(model.explained, np.linalg.eigvalsh(exact)[::-1] / np.trace(exact))


def test_whitening_without_variance(spark):
    equal = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(5)] + [(9, [0.5])], "vec_id long, embedding array<float>")
    assert whitening.fit_whitening(equal.where("vec_id < 9")).projection.shape == (2, 0)
    assert whitening.fit_whitening(equal).projection.shape == (2, 1)               # the short vector counts as [0.5, 0]
    for none in (equal.limit(0), equal.select("vec_id", F.array().cast("array<float>").alias("embedding"))):
        model = whitening.fit_whitening(none)
        assert whitening.identity_error(none, model) == 0 and whitening.whiten(none, model).count() == none.count()


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(300)]
    rows = [(None, "a null key", 1, 0), (9000, None, 1, 0), (9001, "", 0, 0)]
    for i in range(900):
        text = rng.choices(words, k=rng.randrange(30, 200))
        if i % 5 == 0:                                           # a stretch of symbols, or of one word
            at = rng.randrange(len(text) - 20)
            text[at:at + 20] = [word + "$$" for word in text[at:at + 20]] if i % 2 else text[at:at + 1] * 20
        rows.append((i, " ".join(text), int(i % 5 != 0), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score int")
    model = quality.fit_quality(docs, docs)
    scored = quality.score_quality(docs, model, keep=["quality"])
    got = scored.where(quality.held_out(F.col("doc_id"))).where("doc_id < 9000").collect()
    assert len(got) > 200 and sum(row["predicted"] == row["quality"] for row in got) >= 0.97 * len(got)
    assert scored.where("score IS NULL OR isnan(score)").count() == 0 and scored.count() == len(rows)
    swapped = docs.withColumn("quality", F.when(quality.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    again = quality.fit_quality(docs.repartition(7), swapped)    # held-out labels and the order of rows change nothing
    assert (again.weights == model.weights).all() and again.cut == model.cut


def test_quality_with_one_class_or_none(spark):
    docs = spark.createDataFrame([(i, "some words", 1) for i in range(9)], "doc_id long, text string, quality int")
    for labels, expected in ((docs, 1), (docs.withColumn("quality", F.lit(0)), 0), (docs.limit(0), 0)):
        model = quality.fit_quality(docs, labels)
        assert {row["predicted"] for row in quality.score_quality(docs, model).collect()} == {expected}


def test_jobs_cover_every_row(spark, odd_dir):
    docs = jobs.table(spark, odd_dir, "documents")
    middle = jobs.fill_middle_report(spark, odd_dir)
    assert middle.count() == docs.count()
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
    assert texts.exceptAll(middle.select("doc_id", "restored_sha256")).count() == 0
    white = jobs.whitened_vectors(spark, odd_dir)
    counts = white.groupBy("component").count().collect()
    assert len(counts) == 32 and len({row["count"] for row in counts}) == 1
    assert white.where("identity_error > 0.0001 OR identity_error IS NULL").count() == 0
    assert jobs.quality_report(spark, odd_dir).count() == docs.count()
