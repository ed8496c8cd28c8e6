"""Repeated passages, periodic runs and hard negatives against brute force, with odd rows among the input."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutlake.llm import hard_negatives, periodic_runs, repeated_passages

SCHEMA = "doc_id long, text string, row string, kept string"  # two names that the operators use themselves


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


def without_repeats(rows, length=20):
    seen, out = set(), []
    for _, text in rows:
        own = (text or "").encode().split()
        dropped = set()
        for k in range(len(own) - length + 1):
            window = tuple(own[k:k + length])
            if window in seen:
                dropped.update(range(k, k + length))
            seen.add(window)
        out.append((len(own), len(dropped), b" ".join(w for i, w in enumerate(own) if i not in dropped).decode()))
    return out


def some_texts():
    rng = random.Random(4)
    text = lambda n, kinds=2000: " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))
    shared, long = text(70), text(30_000)
    texts = [None, "", " \n", text(19), shared, f"{text(5)} {shared}\n{text(30)}", shared, " ".join(shared.split()[:20]),
             " ".join(shared.split()[:19]), "a " * 60, "a\t" * 45, f"{text(50)} {text(30, 2)} {shared} {shared}", long, long[:50_000],
             "é ü x " * 30]
    return list(enumerate(texts))


def test_earlier_passages_are_removed_like_by_hand(spark):
    rows = some_texts()
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    found = {r["row"]["doc_id"]: (r["n_words"], r["n_removed"], r["kept"])
             for r in repeated_passages.remove_repeats(table(spark, shuffled).repartition(5)).collect()}
    assert [found[i] for i, _ in rows] == without_repeats(rows)


def test_rows_without_an_own_id_still_keep_one_copy(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(None, passage), (None, passage), (3, passage), (3, f"{passage} end"), (3, passage)]
    found = repeated_passages.remove_repeats(table(spark, rows)).collect()
    assert sorted(r["n_removed"] for r in found) == [0, 40, 40, 40, 40]
    assert [r["row"]["doc_id"] for r in found if not r["n_removed"]] == [None]


def runs_by_hand(own, least=24, times=3):
    found = {}
    for q in range(1, len(own) // times + 1):
        start = 0
        for i in range(len(own) - q + 1):
            if i == len(own) - q or own[i] != own[i + q]:
                if i + q - start >= max(least, times * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_those_found_by_hand(spark):
    rng = random.Random(8)
    texts = [None, "", "a " * 23, "a " * 24, "a b c " * 8 + "a", "a b " * 30 + "c " * 30 + "b a " * 30]
    for _ in range(60):
        own = []
        while len(own) < rng.choice([10, 60, 400]):
            own += [rng.choice("abcdefgh"[:rng.choice([2, 3, 8])]) for _ in range(rng.randint(1, 15))] * rng.choice([1, 2, 3, 7])
        texts.append(" ".join(own))
    found = {r["row"]["doc_id"]: r for r in periodic_runs.collapse_runs(table(spark, enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        own = (text or "").split()
        runs = runs_by_hand(own)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(own) if k not in dropped)


def test_a_very_long_periodic_text_is_one_run(spark):
    text = " ".join(f"u{i % 700}" for i in range(200_000))
    found = periodic_runs.collapse_runs(table(spark, [(1, text)])).first()
    assert [tuple(r) for r in found["runs"]] == [(0, 200_000, 700)] and len(found["collapsed"].split()) == 700


@pytest.mark.parametrize("spread", [3, 40])  # few different values make many ties
def test_hard_negatives_equal_those_found_by_hand(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (400, 20)).astype(float)
    vectors[50:150] = vectors[50]
    rows = [(i, int(rng.integers(4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None, [1.0] * 20), (901, 1, None), (902, 1, [float("nan")] * 20), (None, 1, [9.0] * 20), (903, 1, []), (904, 9, [1.0] * 20)]
    data = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>").repartition(4)
    found = {tuple(r) for r in hard_negatives.hard_negatives(data, F.col("id") % 10 == 0).collect()}
    rows.append(odd[-1])
    expected = set()
    for a, label, v in rows:
        if a % 10:
            continue
        ranked = sorted((-float(np.dot(v, w)), i, own) for i, own, w in rows if i != a)
        for score, p, _ in [x for x in ranked if x[2] == label][:5]:
            near = [x for x in ranked if x[2] != label and -50 * score <= -100 * x[0] <= -95 * score][:3]
            expected |= {(a, p, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near)}
    assert found == expected and found


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, [])
    assert repeated_passages.remove_repeats(empty).count() == periodic_runs.collapse_runs(empty).count() == 0
    vectors = spark.createDataFrame([], "id long, label int, vector array<double>")
    assert hard_negatives.hard_negatives(vectors, F.lit(True)).count() == 0


def test_anchors_are_not_copied_for_each_block(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 4)
    vectors = spark.createDataFrame([(i, i % 2, [float(i), 1.0]) for i in range(40)], "id long, label long, vector array<double>")
    blocks = hard_negatives._packed(vectors.selectExpr("id", "label", "CAST(array() AS array<double>) AS scores", "vector"))
    found = hard_negatives._searched(blocks, blocks, True, (50, 95), 5)
    assert "explode" not in found._jdf.queryExecution().toString()
    assert found.select("anchor").distinct().count() == 40
