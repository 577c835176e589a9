"""Delimited text lines into typed rows, with a quarantine for bad lines.

The input is a DataFrame of landed lines keyed by ``(source_file, line_no)``.
Lines are split on one character with no quoting, fields are typed by
position, and every line ends in exactly one of three states: skipped
(blank or header), accepted (a typed row) or rejected (a reason).  All of it
is expressed with built-in functions, so parsing runs in generated JVM code
and scales with the number of input partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import parse_int32, strip_trailing_cr


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "int" or "string"


@dataclass(frozen=True)
class LineLayout:
    """How a delimited line maps to columns.

    ``header_token`` is the first field of a header line; ``required`` is the
    number of leading fields that may not be NULL; ``null_tokens`` are the
    texts read as NULL in integer fields (string fields keep them as text).
    """
    fields: tuple[Field, ...]
    separator: str = ","
    header_token: str = ""
    required: int = 0
    null_tokens: tuple[str, ...] = ("NA",)


def parse_lines(lines: DataFrame, layout: LineLayout, line_col: str = "line") -> DataFrame:
    """Classify and parse lines.

    Returns the input columns plus ``reason`` (NULL when accepted), one
    typed column per layout field and ``status`` (``accepted`` or
    ``rejected``).  Blank and header lines are left out.

    The work is staged: split, then trimmed field text, then typed values,
    then the verdict, which only compares a field's text with its typed
    value.  Outcome counts are observed on the result (visible in the
    query's observed metrics); the observation also keeps a later filter on
    ``status`` above the verdict, so the verdict is computed once per line
    instead of being inlined into the scan's filter.
    """
    n = len(layout.fields)
    keep = [F.col(f"`{c}`") for c in lines.columns]
    parts = F.split(strip_trailing_cr(F.col(line_col)), _regex_literal(layout.separator), -1)
    split = lines.select(*keep, parts.alias("__parts"))
    split = split.filter(~((F.trim(F.array_join(F.col("__parts"), layout.separator)) == "")
                           | (F.get(F.col("__parts"), 0) == F.lit(layout.header_token))))
    raw = []
    for i, f in enumerate(layout.fields):
        piece = F.get(F.col("__parts"), i)
        raw.append((F.trim(piece) if f.kind == "int" else piece).alias(f"__raw{i}"))
    texts = split.select(*keep, F.size("__parts").alias("__n"), *raw)
    typed_cols = []
    for i, f in enumerate(layout.fields):
        r = F.col(f"__raw{i}")
        typed_cols.append((parse_int32(r, layout.null_tokens) if f.kind == "int" else r).alias(f.name))
    typed = texts.select("*", *typed_cols)
    checks: list[Column] = [F.when(F.col("__n") > n, F.lit(f"more than {n} fields"))]
    for i, f in enumerate(layout.fields):
        if f.kind == "int":
            r = F.col(f"__raw{i}")
            present = r.isNotNull() & ~r.isin("", *layout.null_tokens)
            checks.append(F.when(present & F.col(f.name).isNull(),
                                 F.concat(F.lit(f"bad integer in {f.name}: "), r)))
    for f in layout.fields[:layout.required]:
        checks.append(F.when(F.col(f.name).isNull(), F.lit(f"missing required {f.name}")))
    judged = typed.select(*keep, F.coalesce(*checks).alias("reason"), *[F.col(f.name) for f in layout.fields])
    judged = judged.withColumn("status", F.when(F.col("reason").isNull(), F.lit("accepted"))
                               .otherwise(F.lit("rejected")))
    return judged.observe(f"line_outcomes_{uuid.uuid4().hex[:8]}",
                          F.count_if(F.col("status") == "accepted").alias("accepted"),
                          F.count_if(F.col("status") == "rejected").alias("rejected"))


def accepted_rows(parsed: DataFrame, keys: Sequence[str], layout: LineLayout) -> DataFrame:
    """Typed rows of accepted lines: the keys and the layout's columns."""
    return (parsed.filter(F.col("status") == "accepted")
            .select(*keys, *[f.name for f in layout.fields]))


def rejected_lines(parsed: DataFrame, keys: Sequence[str], line_col: str = "line") -> DataFrame:
    """Rejected lines exactly as stored, with the reason."""
    return parsed.filter(F.col("status") == "rejected").select(*keys, line_col, "reason")


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)
