"""Repetition, near duplicates, repeated passages, mixing, licences: against brute force on small rows.

All texts here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import licenses, mixing, near_duplicates, repetition
from tablewright.llm.suffixes import common_prefix, suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, key string, size int"     # the last two clash with inner names


def texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["tree", "río", "Fish", "of", "a", "stone;", "#mark", "blue", "walks", "über"]
    out: list[str | None] = [None, "", " \n\t ", "one", "same same same same", "a b c d e"]
    for _ in range(30):
        out.append(" ".join(rng.choices(vocabulary, k=rng.randrange(3, 200))))
    passage = " ".join(rng.choices(vocabulary, k=30))
    base = [f"w{rng.randrange(1000)}" for _ in range(120)]
    for place in range(12):                                    # near copies that differ in one to four words
        changed = list(base)
        for _ in range(1 + place % 4):
            changed[rng.randrange(120)] = f"new{rng.randrange(1000)}"
        out.append(" ".join(changed))
    out += [out[10], out[10].upper(), f"start {passage} end", f"{passage}\n{passage}\n{passage}", "x" * 3000, "x" * 200]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "k", i) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def repeated(words: list[str], width: int) -> int:
    runs = Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    return len({k for i in range(len(words) - width + 1) if runs[tuple(words[i:i + width])] > 1
                for k in range(i, i + width)})


def test_suffix_array_sorts_all_suffixes():
    data = np.frombuffer(b"banana bandana banana", np.uint8)
    order, _, levels = suffix_array(data.astype(np.int64))
    raw = data.tobytes()
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    assert common_prefix(levels, np.array([0]), np.array([15])).tolist() == [6]


def longest_repeat(words: list[str]) -> int:
    """The most words that occur twice in a row of the same order, or 0 below eight."""
    best = 0
    for size in range(8, len(words)):
        found = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
        if max(found.values()) < 2:
            break
        best = size
    return best


def test_repetition_verdict(spark):
    rng = random.Random(6)
    rows = []
    for i in range(80):                                              # one passage twice, in texts of many lengths
        passage = [f"p{rng.randrange(10**6)}" for _ in range(rng.choice([7, 8, 12, 49, 50, 51, 70]))]
        rest = [f"r{rng.randrange(10**6)}" for _ in range(rng.choice([10, 60, 300, 480, 700]))]
        rows.append((i, " ".join([*passage, *rest, *passage])))
    got = {row["doc_id"]: row for row in repetition.judge_repetition(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    reasons = Counter()
    for i, text in rows:
        words = text.split()
        longest, covered = longest_repeat(words), repeated(words, 8) / len(words)
        assert got[i]["longest_repeat"] == longest
        too_long, too_much = longest > 50 and longest > 0.1 * len(words), covered > 0.25
        assert got[i]["kept"] == (not got[i]["base_failed"] and not too_long and not too_much)
        reasons[got[i]["base_failed"], too_much, too_long] += 1
    assert {(False, False, False), (False, True, False), (False, False, True), (True, True, True)} <= set(reasons)


def test_repetition_counts(docs):
    got = {row["doc_id"]: row for row in repetition.judge_repetition(docs).collect()}
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), repeated(words, 8))
        assert tuple(got[i][name] for name in repetition.COLUMNS[:5]) == expected
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * expected[4] > 30 * len(words))
        assert not (got[i]["kept"] and got[i]["base_failed"])


@pytest.mark.parametrize("percent", [85, 80, 60])
def test_near_duplicates_match_all_pairs(docs, percent):
    sets = {}
    for i, text in enumerate(texts()):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    got = near_duplicates.find_near_duplicates(docs, least_percent=percent).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in got} == {
        i: (len(sets[i]), first[i]) for i in sets}
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in got)


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(row) for row in near_duplicates.find_near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "CLUSTER_ROWS", 3)
    assert {tuple(row) for row in near_duplicates.find_near_duplicates(docs).collect()} == whole


def test_mix_reaches_targets(docs):
    got = mixing.mix_sources(docs).collect()
    words = {i: len(WORD.findall(text or "")) for i, text in enumerate(texts())}
    assert {row["doc_id"]: row["size"] for row in got} == words
    assert sum(row["target"] for row in {row["source"]: row for row in got}.values()) == pytest.approx(sum(words.values()))
    for source in {row["source"] for row in got}:
        rows = [row for row in got if row["source"] == source]
        assert rows[0]["source_size"] == sum(row["size"] for row in rows)
        assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max(row["size"] for row in rows) / 2 + 1
        assert all(row["taken"] <= 3 * row["size"] and 0 <= row["copies"] <= 3 for row in rows)


def test_documents_without_words_stay_within_the_most_repeats(spark):
    rows = [(i, "" if i % 2 else "a few words", "small" if i < 40 else "large") for i in range(2000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 50)).collect()
    assert {row["copies"] for row in got if row["source"] == "small"} == {3}
    assert all(row["copies"] <= 3 for row in got)


def test_full_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500)], "source string, source_size long")
    targets = {row["source"]: row["target"] for row in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 30                                     # three times its size, short of five parts
    assert targets["b"] == pytest.approx(1480 * 2 / 3) and targets[None] == pytest.approx(1480 / 3)


def test_license_notices(spark):
    notice = licenses.TEMPLATES["Apache-2.0"]
    grant = licenses.TEMPLATES["MIT (grant)"].replace(", ", ",\n", 3)
    rows = [(1, f"Some text.\n{notice}\nMore."), (2, notice.upper()), (3, grant), (4, None), (5, ""),
            (6, "Licensed under nothing at all, as far as anyone knows.")]
    got = {(row["doc_id"], row["license"]): row["dice"] for row in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "Apache-2.0"): 1.0, (2, "Apache-2.0"): 1.0, (3, "MIT (grant)"): 1.0}


def test_license_notices_inside_lines_and_whole_texts(spark):
    gpl = "This work is licensed under the GNU General Public License, version {}."
    bsd = licenses.TEMPLATES["BSD-3-Clause (text)"]
    rows = [(1, "This project is released under the MIT License."), (2, gpl.format(2)), (3, gpl.format(3)),
            (4, gpl.format(9)), (5, f"Copyright someone.\n\n{bsd}\nint main;"), (6, licenses.TEMPLATES["GPL-2.0 (text)"]),
            (7, "Released under the MIT License.\n" * 3), (8, "Terms of the Mozilla Public License, v. 2.0.")]
    got = {(row["doc_id"], row["license"], row["passages"]) for row in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT", 1), (2, "GPL-2.0", 1), (3, "GPL-3.0", 1), (5, "BSD-3-Clause (text)", 1),
                   (6, "GPL-2.0 (text)", 1), (7, "MIT", 3)}


def dice_of(words: list[str], grams: Counter, least: float) -> float:
    """The best Dice coefficient of any window of words, by trying them all."""
    pairs, size, best = list(zip(words, words[1:])), sum(grams.values()), 0.0
    for start in range(len(pairs)):
        held, shared = Counter(), 0
        for end in range(start, min(len(pairs), start + int(size * (2 - least) / least) + 1)):
            held[pairs[end]] += 1
            shared += held[pairs[end]] <= grams[pairs[end]]
            best = max(best, 2 * shared / (size + end - start + 1))
    return best


def test_license_windows_of_every_width(spark):
    rng = random.Random(8)
    template = [rng.choice(["grant", "terms", "copy", "notice", "holder", "liable", "work"]) + str(rng.randrange(30)) for _ in range(150)]
    grams, rows = Counter(zip(template, template[1:])), []
    for i in range(150):                                         # words dropped, and others put in, around the limit
        words = [word for word in template if rng.random() > 0.04 * (i % 5)]
        for _ in range(rng.randrange(60)):
            words.insert(rng.randrange(len(words)), f"filler{rng.randrange(9)}")
        rows.append((i, " ".join(["before"] * (i % 7) + words + ["after"] * (i % 11))))
    got = {row["doc_id"]: row["dice"] for row in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), {"made up": " ".join(template)}).collect()}
    best = {i: dice_of(text.split(), grams, 0.8) for i, text in rows}
    assert set(got) == {i for i, dice in best.items() if dice >= 0.8} and 20 < len(got) < 130
    assert any(best[i] < 0.81 for i in got) and all(0.8 <= dice <= best[i] + 1e-9 for i, dice in got.items())
