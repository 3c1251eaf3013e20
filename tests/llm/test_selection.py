"""Near duplicates, hard negatives and importance resampling against brute force, on small and odd tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import hard_negatives, near_duplicates, resampling
from martkit.llm.batches import parts

DOCS = "doc_id long, text string, set_id string, row string"
# Texts made up for the tests: missing, empty, blank, repeated, very short, very long; columns named like internal ones.
ODD = [(1, None, "x", ""), (2, "", "x", ""), (3, " \n ", None, ""), (4, "One two", "x", None), (4, "one TWO", "x", None),
       (5, "one two", None, None), (None, "one two", None, None), (None, "alone here", None, None), (6, "w " * 200_000, "", "")]


def _components(rows):
    """Components by comparing all pairs, as plain sets of word runs."""
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    least = {g: min([r[0] for r, h in zip(rows, group) if h == g and r[0] is not None], default=None) for g in set(group)}
    return Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


def _edited(seed, copies, words, edits):
    random = np.random.default_rng(seed)
    base = random.integers(0, 5000, words)
    for _ in range(copies):
        text = base.copy()
        text[random.integers(0, words, random.integers(0, edits + 1))] = random.integers(0, 5000)
        yield " ".join(f"w{x}" for x in text)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    # Copies of three texts with more or fewer words changed: many pairs lie close to the threshold.
    texts = [*_edited(1, 60, 200, 9), *_edited(2, 40, 12, 1), *_edited(3, 30, 60, 3)]
    rows = ODD + [(1000 - i, t, "", "") for i, t in enumerate(texts)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == _components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def _mined(rows, positives, negatives):
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        best = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for score, positive, _ in [x for x in best if x[2] == label][:positives]:
            near = [(s, i) for s, i, other in best if other != label and 50 * -score <= 100 * -s <= 95 * -score][:negatives]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("held", [2, hard_negatives.MOST_HELD])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, held):
    for name, value in (("VECTORS", 64), ("ANCHORS", 8), ("CELL", 2), ("MOST_HELD", held)):
        monkeypatch.setattr(hard_negatives, name, value)
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 12)).round(2)
    vectors[40:120] = vectors[5]  # many copies, so ties are decided by id
    rows = [(i, int(random.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, 1, [0.5] * 5), (901, 1, [0.25] * 5), (902, 2, [0.4] * 5), (910, 1, [0.0] * 12)]
    odd = [(920, None, [1.0] * 12), (930, 1, None), (940, 1, [float("nan")] * 12), (950, 1, [1.0, None] * 6), (960, 1, [float("inf")] * 12), (970, 1, [])]
    table = spark.createDataFrame([(*r, "") for r in rows + odd], "k long, label int, v array<double>, id string")
    usable = hard_negatives.usable(table, "k", "v", "label")
    got = sorted(map(tuple, hard_negatives.mine(usable.where("id % 10 = 0"), usable, 4, 2).collect()))
    assert got == _mined([(i, label, np.floor(256 * np.array(v))) for i, label, v in rows], 4, 2)
    assert hard_negatives.mine(usable.where("false"), usable.where("false")).count() == 0


def test_no_row_holds_a_pair_of_blocks(spark, capsys):
    table = hard_negatives.usable(spark.createDataFrame([(i, i % 2, [1.0, float(i)]) for i in range(9)], "k long, n int, v array<double>"), "k", "v", "n")
    windows = table.selectExpr("*", "array(double('-Infinity')) low", "array(double('Infinity')) high")
    best = hard_negatives.best_in_windows(windows, table, 2, True)
    best.explain()
    assert "Join" not in capsys.readouterr().out and best.count() == 18


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_run_hashes_are_those_of_the_joined_words():
    texts = ["Hello, World! ABC def", "", None, "é ü9 \x7f x\u0085y", "a", "one_two-three four " * 3, "long" * 5000 + " tail"]
    hashes, owner, counts = resampling.run_hashes(texts, 3)
    want = [(i, zlib.crc32(" ".join(w[k:k + n]).encode())) for i, w in enumerate(map(_words, texts)) for n in (1, 2, 3)
            for k in range(len(w) - n + 1)]
    assert list(zip(owner.tolist(), hashes.tolist(), strict=True)) == want
    assert counts.tolist() == [len(_words(t)) for t in texts]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, longest):
    random = np.random.default_rng(4)
    rows = [(i, " ".join(f"v{x}" for x in random.zipf(1.5, random.integers(0, 60)) % 50), "", "") for i in range(400)] + ODD
    target = ["v1 v2 v3", "V4 v4", None, ""]
    found = resampling.resample(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(t,) for t in target], "text string"),
                                20, longest, 100, 15).collect()

    def features(text):
        words = _words(text)
        return [zlib.crc32(" ".join(words[k:k + n]).encode()) % 100 for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    own, wanted = Counter(x for r in rows for x in features(r[1])), Counter(x for t in target for x in features(t))
    s, t = own.total() + 100, wanted.total() + 100
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in range(100)]
    want, order = [], []
    for doc_id, text, *_ in rows:
        weight, h = sum(gain[b] for b in features(text)), int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((doc_id, len(features(text)), weight, score))
        if len(_words(text)) >= 15:
            order.append((-score, doc_id))
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(want)
    drawn = sorted((r.rank, -r.score, r.doc_id) for r in found if r["rank"])
    assert [(x, i) for _, x, i in drawn] == sorted(order)[:len(order) // 5] and [r for r, *_ in drawn] == list(range(1, len(drawn) + 1))
    empty = spark.createDataFrame([], DOCS)
    assert resampling.resample(empty, empty).count() == 0


def test_parts_keep_all_rows(spark):
    batch = spark.createDataFrame([(i, "x" * i) for i in range(300)], "i long, t string").toArrow().combine_chunks().to_batches()[0]
    cut = list(parts([batch], 2000))
    assert [i for b in cut for i in b["i"].to_pylist()] == list(range(300)) and max(b.num_rows for b in cut) < 300
