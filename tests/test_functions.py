import pytest
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    char_pad, delay_slot, hashtags_joined, int_text_is_valid, int_to_text, parse_int32, strip_trailing_cr,
    text_to_int,
)

INT_CASES = [
    ("12", 12, True), (" 12 ", 12, True), ("+7", 7, True), ("-19", -19, True), ("007", 7, True),
    ("2147483647", 2147483647, True), ("-2147483648", -2147483648, True),
    ("2147483648", None, False), ("12.0", None, False), ("1e3", None, False), ("12x", None, False),
    ("", None, True), ("   ", None, True), (None, None, True), ("NA", None, True), ("+-1", None, False),
    ("12\r", None, False), ("1 2", None, False),
]


def test_parse_int32(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in INT_CASES], "t string")
    got = df.select(parse_int32("t").alias("v"), int_text_is_valid("t").alias("ok")).collect()
    assert [(r.v, r.ok) for r in got] == [(v, ok) for _, v, ok in INT_CASES]


def test_delay_slot(spark):
    df = spark.createDataFrame([(9,), (-19,), (25,), (None,), (0,), (-2147483648,), (2147483647,)], "d int")
    assert [r[0] for r in df.select(delay_slot("d")).collect()] == [0, 1, 2, 0, 0, 214748364, 214748364]


def test_char_pad(spark):
    df = spark.createDataFrame([("AA",), ("UT    ",), ("TK1     ",), ("",), (None,), ("ABCDEF",)], "c string")
    assert [r[0] for r in df.select(char_pad("c", 6)).collect()] == [
        "AA    ", "UT    ", "TK1   ", "      ", None, "ABCDEF"]
    with pytest.raises(Exception, match="longer than CHAR"):
        spark.createDataFrame([("ABCDEFG",)], "c string").select(char_pad("c", 6)).collect()


def test_int_text_round_trip(spark):
    df = spark.createDataFrame([(0,), (-5,), (2147483647,), (-2147483648,), (None,)], "n int")
    rows = df.select("n", int_to_text("n").alias("t")).select("n", "t", text_to_int("t").alias("b")).collect()
    assert [r.t for r in rows] == ["0", "-5", "2147483647", "-2147483648", None]
    assert all(r.n == r.b for r in rows)


def test_hashtags_joined(spark):
    schema = "e struct<hashtags: array<struct<text: string>>>"
    rows = [({"hashtags": [{"text": "travel"}, {"text": "Café"}]},), ({"hashtags": []},), (None,),
            ({"hashtags": None},), ({"hashtags": [{"text": "a,b"}, {"text": None}, {"text": "😀"}]},)]
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(hashtags_joined("e")).collect()]
    assert got == ["travel,Café", "", "", "", "a,b,😀"]


def test_strip_trailing_cr_removes_one(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",), ("a",)], "s string")
    assert [r[0] for r in df.select(strip_trailing_cr("s")).collect()] == ["a", "a\r", "a\rb", "a"]


def test_functions_stay_in_codegen(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("t"))
    plan = df.select(parse_int32("t"), delay_slot(F.lit(5))).__getattribute__("_jdf").queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
