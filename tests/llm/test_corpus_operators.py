"""Corpus operators on small rows with odd ones among them: nulls, empty texts, repeats, clashing names."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoutlake.llm import (decontamination, importance_resampling, language_id, language_model, license_scan,
                           near_duplicates, piece_codec, quality_rules, secret_scan, sharding)

SCHEMA = "doc_id long, text string, words string, row string"  # two names that operators use themselves


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)


def test_quality_counts_match_a_plain_count(spark):
    line = " ".join(words(1, 9))
    texts = [None, "", " \n\t ", "a  b c # $$", f"{line}\n{line}\n\n x {line}", "the cat of a house is in " * 9, " ".join(words(2, 40)) + " the of and in"]
    found = {r["row"]["doc_id"]: r for r in quality_rules.judge(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(own[k:k + 8]) for k in range(len(own) - 7)]
        again = {k + j for k, run in enumerate(runs) if Counter(runs)[run] > 1 for j in range(8)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(own), sum(map(len, own)), len(again))
    assert [i for i, r in found.items() if r["kept"]] == [6]
    assert quality_rules.keep_good(table(spark, texts)).columns == ["doc_id", "text", "words", "row"]


def test_secrets_are_found_and_redacted(spark):
    # Credentials made up for the test.
    hidden = "kJ8+sQ2/xV9zLm4Tq7Wb1Yc6Ue3Rd5Pg"
    texts = [None, "", "é token: abc token = 'abcdef12'; secret: token:abcdefgh", f"see {hidden} here", "an internationalization_of_everything here", "AKIA" + "Q7" * 9]
    samples = table(spark, [" ".join(words(3, 3000)) + " internationalization of everything"])
    model = secret_scan.train(secret_scan.samples(samples))
    found = {r["row"]["doc_id"]: [texts[r["row"]["doc_id"]][s["start"]:s["end"]] for s in r["spans"]] for r in secret_scan.scan(table(spark, texts), model).collect()}
    assert found == {0: [], 1: [], 2: ["token = 'abcdef12"], 3: [hidden], 4: [], 5: ["AKIA" + "Q7" * 9]}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(table(spark, texts), model).collect()}
    assert clean[0] is None and clean[3] == "see [SECRET] here" and clean[4] == texts[4]


def test_known_formats_are_counted_by_kind(spark, tmp_path):
    # Credentials made up for the test.
    texts = [None, "", "password=abcdef; token: " + "0a" * 12 + " " + "0b" * 12, "é AKIA" + "Z" * 16 + " api_key = x", "secret: 'abc-def' " + "ab1" * 9]
    table(spark, texts).select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"]) for r in secret_scan.secret_report(spark, str(tmp_path)).collect()}
    assert found == {0: (0, 0, 0), 1: (0, 0, 0), 2: (2, 0, 2), 3: (0, 1, 0), 4: (1, 0, 1)}


def test_dividers_dates_and_repeated_letters_are_no_secrets(spark):
    texts = ["-" * 20, "_" * 30, "/" * 24, f"+{'-' * 12}+{'-' * 8}+", "2024-01-01/2024-12-31", "A" * 40, "abcdefghijklmnopqrstuvwxyz"]
    model = secret_scan.train(secret_scan.samples(table(spark, [" ".join(words(5, 2000))])))
    assert [r["text"] for r in secret_scan.redact(table(spark, texts), model).orderBy("doc_id").collect()] == texts


def test_number_signs_are_no_letters():
    assert language_id._letters("\u00bd \u00b2 \u2460 12 a\u00df_x") == ["a\u00df", "x"]
    text = "\u00bdab\u00b2\u2460c d\u00e9_7e\u00b2 \u00b9 plain words"
    assert language_id._letters(text) == "".join(c if c.isalpha() else " " for c in text).split()


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_shards_are_bounded_and_slots_gapless(spark, slack):
    rows = spark.range(1000).selectExpr("IF(id % 50 = 0, NULL, id) AS doc_id", "id AS n")
    found = sharding.assign(rows, rows["doc_id"], 7, ["doc_id", "n"], slack).collect()
    assert sorted(r["row"]["n"] for r in found) == list(range(1000))
    slots = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(7)]
    assert all(own == list(range(len(own))) for own in slots)
    assert max(map(len, slots)) <= max(143, 1000 * (1 + slack) / 7)
    assert sharding.assign(rows.limit(0), rows["doc_id"], 7, ["n"]).count() == 0


def test_growing_a_ring_with_slack_moves_few_keys():
    counts = {cell: 10 for cell in range(0, 8192, 8)}
    place = lambda shards: {(r["cell"], k): r["shard"] for r in sharding.ring_plan(counts, shards, 0.5) for k in range(r["first"], r["past"])}
    before, after = place(8), place(9)
    assert sum(before[k] != after[k] for k in before) < len(before) * 0.3


def test_near_duplicates_share_a_class(spark):
    text = words(5, 300)
    near = text[:100] + ["changed"] + text[101:]
    swapped = text[150:] + text[:150]
    texts = [" ".join(text), " ".join(near), " ".join(text).upper() + "!", " ".join(swapped), " ".join(words(6, 300)), None, "", None, "short one", "short one"]
    root = {r["row"]["doc_id"]: r["root"] for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert root[0] == root[1] == root[2] and root[8] == root[9]
    assert len(set(root.values())) == 7
    assert near_duplicates.deduplicate(table(spark, texts)).count() == 7
    assert near_duplicates.deduplicate(table(spark, []).limit(0)).count() == 0


def test_near_duplicates_hold_when_files_are_cut_anew(spark, scratch):
    texts = [" ".join(words(i // 2, 40)) for i in range(80)]
    table(spark, texts).repartition(8).write.parquet(f"{scratch}/docs")
    found = near_duplicates.near_duplicates(spark.read.parquet(f"{scratch}/docs"))
    cuts = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}  # all files in one partition
    before = {name: spark.conf.get(name, None) for name in cuts}
    try:
        for name, value in cuts.items():
            spark.conf.set(name, value)
        root = {r["row"]["doc_id"]: r["root"] for r in found.collect()}
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(root) == 80 and len(set(root.values())) == 40
    assert all(root[i] == root[i + 1] for i in range(0, 80, 2))


def test_alignment_counts_changed_words_once():
    base = words(31, 200)
    for changes in (0, 1, 7, 15):  # half of all shingles stay whole
        other = [f"new{i}" if i % 9 == 4 and i // 9 < changes else w for i, w in enumerate(base)]
        found = near_duplicates.alignment(*near_duplicates.sequences(pa.array([" ".join(base), " ".join(other)])))
        assert found == pytest.approx((200 - changes) / (200 + changes))


def test_the_longest_rise_is_found():
    for seed in range(40):
        values = random.Random(seed).sample(range(12), 9)
        rise = near_duplicates.longest_rise(values)
        longest = max(n for n in range(10) for c in combinations(values, n) if list(c) == sorted(c))
        assert [values[i] for i in rise] == sorted(values[i] for i in rise) and rise == sorted(rise) and len(rise) == longest


def test_copies_with_scattered_changes_are_found(spark):
    rng, texts = random.Random(2), []
    for k in range(40):  # every copy has another 5 % of its words changed
        own = words(100 + k, 250)
        texts += [" ".join(own), " ".join(rng.choice(own)[::-1] + "x" if rng.random() < 0.05 else w for w in own)]
    root = {r["row"]["doc_id"]: r["root"] for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert len(set(root.values())) == 40 and all(root[i] == root[i + 1] for i in range(0, 80, 2))


def test_benchmark_items_are_found_in_texts(spark):
    items = [" ".join(words(s, 20)) + ". " + " ".join(words(s + 50, 6)) + "." for s in range(40)]
    texts = [None, "", " ".join(words(90, 500) + [items[7].upper()] + words(91, 500)), " ".join(words(92, 800)), " ".join(items[3].split()[:12])]
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, "yes")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table(spark, texts), bench).collect()] == [(2, 7)]
    assert sorted(r["doc_id"] for r in decontamination.remove_leaks(table(spark, texts), bench).collect()) == [0, 1, 3, 4]


def test_block_max_search_equals_scoring_every_item():
    items = [" ".join(random.Random(s).choices(words(1, 60), k=15)) for s in range(90)]
    index = decontamination.Index(list(range(90)), items)
    for seed in range(20):
        terms = random.Random(seed).sample(range(len(index.terms)), 25)
        scores = Counter()
        for t in terms:
            scores.update(dict(index.postings[t]))
        found = index.search(terms, 0.45)
        assert sorted(i for i, _ in found) == sorted(i for i, s in scores.items() if s >= 0.45)


def test_near_duplicates_of_a_family_agree_with_all_comparisons(spark):
    rng, base = random.Random(11), words(12, 120)
    texts = []
    for _ in range(60):  # each copy changes other words; some are near each other only through a third one
        copy = list(base)
        for at in rng.sample(range(120), rng.choice([0, 2, 4, 16, 22])):
            copy[at] = words(rng.random(), 1)[0]
        texts.append(" ".join(copy))
    lists = near_duplicates.sequences(pa.array(texts))
    found = {r["row"]["doc_id"]: r["root"] for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    linked = list(range(60))
    for a in range(60):
        for b in range(a):
            shared = len(np.intersect1d(lists[a][0], lists[b][0]))
            if near_duplicates.alignment(lists[a], lists[b]) >= 0.8 - 1e-9:
                linked = [linked[b] if r == linked[a] else r for r in linked]
                if shared / (len(lists[a][0]) + len(lists[b][0]) - shared) >= 0.8:  # no such link may be lost
                    assert found[a] == found[b]
    assert all(linked[a] == linked[b] for a in range(60) for b in range(a) if found[a] == found[b])
    assert len(set(found.values())) > 1


def test_pieces_restore_every_text(spark):
    vocabulary = piece_codec.Pieces.load(piece_codec.default_model())
    texts = [None, "", " ", "a  b\n\n c ", "▁x▁ y", "日本語 🙂 naïve", "x" * 3000]
    encoded = piece_codec.encode(table(spark, texts), vocabulary)
    found = {r["doc_id"]: r for r in piece_codec.decode(encoded, vocabulary).collect()}
    assert [found[i]["restored"] for i in range(len(texts))] == texts


def test_long_words_without_a_common_boundary_come_back():
    vocabulary = piece_codec.Pieces.load(piece_codec.default_model())
    texts = ["a" * 200_000, "-" * 50_000 + "ab" * 50_000, "x" * 63 + " " + "x" * 64]
    restored = piece_codec.decoder(vocabulary)
    assert [restored(np.frombuffer(ids, np.int32).tolist()) for ids in piece_codec.Encoder(vocabulary).encode(texts)] == texts


def test_streamed_segmentation_is_the_best_one():
    rng = random.Random(4)
    pieces = {p: (i, -rng.random() * 5) for i, p in enumerate({"".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(40)} | {"a", "b"})}
    vocabulary = piece_codec.Pieces(pieces, list(range(1000, 1256)))
    scores = dict(pieces.values())
    for _ in range(20):
        text = "".join(rng.choices("ab", k=60))
        best = [0.0]
        for end in range(1, 61):
            best.append(max(best[at] + pieces[text[at:end]][1] for at in range(max(0, end - 4), end) if text[at:end] in pieces))
        assert sum(scores[i] for i in piece_codec.segment(text, vocabulary)) == pytest.approx(best[-1])
        side_by_side = piece_codec.segment_short([text, text[:3], "a?" + text], vocabulary)
        assert [np.frombuffer(ids, np.int32).tolist() for ids in side_by_side] == [
            list(piece_codec.segment(t, vocabulary)) for t in (text, text[:3], "a?" + text)]


def test_posteriors_equal_a_plain_forward_backward():
    rng = np.random.default_rng(2)
    first = np.array([0, 1, 1, 101, 140])
    emitted, changes = rng.random((140, 3)) + 0.01, rng.random((3, 3)) + 0.01
    found = language_id.posteriors(emitted, first, changes)
    for a, b in zip(first[:-1], first[1:]):
        ahead, behind = [np.ones(3)], [np.ones(3)]
        for e in emitted[a:b]:
            ahead.append((ahead[-1] @ changes) * e)
            ahead[-1] /= ahead[-1].sum()
        for e in emitted[a:b][::-1]:
            behind.append(changes @ (e * behind[-1]))
            behind[-1] /= behind[-1].sum()
        for i in range(b - a):
            both = ahead[i + 1] * behind[b - a - 1 - i]
            assert np.allclose(found[a + i], both / both.sum())


def test_language_of_held_out_documents(spark, data_dir):
    found = language_id.languages(spark, str(data_dir / "sf0.01")).where("held_out")
    truth = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).select("doc_id", "lang")
    right = found.join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.95
    assert [r["lang_pred"] for r in language_id.identify(table(spark, [None, "12"]), None, ["doc_id"]).collect()] == ["und", "und"]


def test_license_notices_are_found(spark):
    texts = [None, "", " ".join([*words(1, 90), "Released under the MIT License.", *words(2, 90)]), " ".join(words(3, 300)), "under the license of the MIT"]
    assert [(r["doc_id"], r["license"]) for r in license_scan.scan(table(spark, texts)).collect()] == [(2, "MIT")]


def test_resampling_prefers_documents_like_the_target(spark):
    good, bad = words(1, 50), words(2, 50)
    texts = [" ".join(random.Random(i).choices(good if i % 2 else bad, k=80)) for i in range(200)] + [None]
    docs = table(spark, texts).selectExpr("doc_id AS id", "text")
    found = importance_resampling.resample(docs, docs.where("id % 2 = 1 AND id < 100"), 0.5).collect()
    kept = [r["id"] for r in found if r["kept"]]
    assert len(found) == 201 and abs(len(kept) - 100) <= 1 and sum(i % 2 for i in kept) > 95


def test_language_model_slope_and_base_score(spark, data_dir):
    rng = np.random.default_rng(0)
    lexicon = language_model.Lexicon({bytes([i]): i for i in range(256)})
    tree = language_model.Tree(rng.integers(0, 50, 257))
    flat = language_model.initial(tree).astype(float)
    flat += rng.normal(0, 0.2, flat.shape)
    x, y, _ = language_model.windows(lexicon.read([[w.encode() for w in words(i, n)] + [b"\n"] for i, n in ((1, 70), (2, 5))]))
    rows, slopes = language_model.gradient(flat, tree, lexicon, x, y)
    assert len(set(rows)) == len(rows)

    def chance(flat):
        p = language_model._split(flat)
        vectors = np.array([p["embed"][lexicon.ids[a:b]].sum(axis=0) for a, b in zip(lexicon.starts, lexicon.starts[1:])])
        return language_model._choose(p, tree, language_model._attend(p, vectors[x], x >= 0)[0][y >= 0], lexicon.first[y[y >= 0]])[0].sum()

    for row, column in [*zip(rng.integers(0, len(flat), 30), rng.integers(0, 16, 30)), *((r, 3) for r in rows[::9])]:
        step = np.zeros(flat.shape)
        step[row, column] = 1e-4
        slope = slopes[rows == row, column].sum()
        assert slope == pytest.approx((chance(flat + step) - chance(flat - step)) / 2e-4, rel=0.02, abs=1e-5)
    found = language_model.scored_documents(spark, str(data_dir / "sf0.001")).toPandas().set_index("doc_id")
    texts = {r["doc_id"]: language_model.tokens(r["text"]) for r in spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).collect()}
    counts = Counter(w for i, own in texts.items() if not found.held_out[i] for w in own)
    whole = np.log10(sum(counts.values()) + len(counts) + 1)
    for i, own in texts.items():
        assert found.base_score[i] == pytest.approx(sum(np.log10(counts[w] + 1) - whole for w in own))
        assert found.n_known[i] == sum(counts[w] > 0 for w in own)


def test_language_model_beats_word_frequencies_on_held_out_documents(spark, data_dir):
    found = language_model.scored_documents(spark, str(data_dir / "sf0.01")).where("held_out")
    base, model = found.selectExpr("sum(base_score)", "sum(score)").first()
    assert model > base


def chances_of_subwords(tree, flat, hidden):
    p, every = language_model._split(flat), np.arange(len(tree.place))
    return np.exp(language_model._choose(p, tree, np.full((len(every), 16), hidden, np.float32), every)[0])


def test_shares_of_words_in_their_unit_add_up_to_one():
    counts = np.random.default_rng(3).integers(0, 50, 400)
    tree = language_model.Tree(counts)
    found = chances_of_subwords(tree, language_model.initial(tree), 1)
    assert np.allclose(found, (counts + 1) / (counts + 1).sum(), rtol=1e-4)
    assert np.allclose(np.bincount(tree.place, found), np.exp(tree.shares), rtol=1e-4) and np.exp(tree.shares).sum() == pytest.approx(1, rel=1e-4)


def test_every_subword_has_its_own_probability():
    tree = language_model.Tree(np.random.default_rng(3).integers(0, 50, 400))
    flat = language_model.initial(tree)
    flat += np.random.default_rng(4).normal(0, 0.2, flat.shape).astype(np.float32)
    one, other = chances_of_subwords(tree, flat, 1), chances_of_subwords(tree, flat, -1)
    assert one.sum() == pytest.approx(1, rel=1e-4) and other.sum() == pytest.approx(1, rel=1e-4)
    assert len(np.unique(np.round(np.log(one / other), 5))) > 390  # what came before tells rare subwords apart, too


@pytest.mark.parametrize("texts", [[], [None, "", "a " * 40 + "b" * 3000, "é\u00a0ü A"]])
def test_language_model_scores_odd_texts(spark, scratch, texts):
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = language_model.scored_documents(spark, scratch).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [len((t or "").encode().split()) + 1 for t in texts]
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in found)


def test_attention_learns_from_every_training_document(spark, data_dir, monkeypatch):
    given = []
    monkeypatch.setattr(language_model, "train", lambda sample, ranks, tree: given.append(sample) or language_model.initial(tree))
    found = language_model.scored_documents(spark, str(data_dir / "sf0.001"))
    used = given[0].where(given[0]["round"].between(0, language_model.ROUNDS - 1))
    assert used.count() == found.where("NOT held_out").count() > 0


def test_copies_take_one_place_in_the_sample_of_ordinary_words(spark):
    texts = table(spark, [" ".join(words(i, 12)) for i in range(250)])
    early = texts.orderBy(F.xxhash64("text")).first()["text"]
    copied = texts.unionByName(table(spark, [early] * 300 + [None] * 300))
    names = lambda docs: sorted(r["value"] for r in secret_scan.samples(docs).where("NOT is_random").collect())
    assert names(copied) == names(texts)


def test_copies_take_one_place_in_the_sample_of_a_language(spark):
    texts = table(spark, [" ".join(words(i, 12)) for i in range(250)]).selectExpr("text", "IF(doc_id < 220, 'aa', 'bb') AS lang")
    early = texts.where("lang = 'aa'").orderBy(F.xxhash64("text")).limit(1)
    copied = texts.unionByName(early.crossJoin(spark.range(300)).select("text", "lang"))
    found = language_id._samples(copied)
    assert Counter(lang for _, lang in set(found)) == {"aa": language_id.SAMPLE, "bb": 30}
    assert sorted(found) == sorted(language_id._samples(texts))


def test_an_item_without_question_is_found_when_its_end_is_changed(spark):
    item = " ".join(words(7, 20)) + ". " + " ".join(words(8, 2)) + "."
    asked = " ".join(words(9, 20)) + "? " + " ".join(words(10, 2))
    bench = spark.createDataFrame([(1, item), (2, asked)], "item_id long, text string")
    around = lambda text: " ".join([*words(90, 100), text, *words(91, 100)])
    texts = [around(item.rsplit(" ", 1)[0] + " changed"), around(item.rsplit(" ", 2)[0]), around(asked.rsplit(" ", 2)[0]), around(asked)]
    found = decontamination.find_leaks(table(spark, texts), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (1, 1), (3, 2)]


@pytest.mark.parametrize("notice, names", [
    ("licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("Licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("licensed under the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
    ("licensed under the GNU General Public License, version 3", ["GPL-3.0"]),
    ("Creative Commons Attribution-NonCommercial 4.0 International License", ["CC-BY-NC-4.0"]),
    ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ("The contents of this file are subject to the Mozilla Public License Version 1.1", ["MPL-1.1"]),
    ("Licensed under the MIT License or the Apache License, Version 2.0", ["Apache-2.0", "MIT"]),
])
def test_licenses_are_told_apart_by_name_and_version(notice, names):
    text = " ".join([*words(1, 40), notice, *words(2, 40)]).lower()
    found = license_scan.find(pa.array([None, "", text]), license_scan.Templates(license_scan.NOTICES))
    assert sorted(found) == [(2, name) for name in names]
