"""Deduplication, quality, language, sharding and search against plain versions on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest

from cardsentry.llm import language_id, line_dedup, near_duplicates, perplexity, shards, vantage_trees

WORDS = "the of and river stone light over under walks seven green house little wind paper north".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"


def _text(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unique ones, exact copies, copies with changed words, and odd ones."""
    rng = random.Random(5)
    base = [_text(rng, rng.randint(5, 80)) for _ in range(12)]
    out = base + base[:4] + [None, "", " \n ", "two words", "Two WORDS", "!!! 123"]
    for text in base[:6] * 5:
        words = text.split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "clash") for i, t in enumerate(texts)], SCHEMA)


def _least_reachable(n, linked):
    least = list(range(n))
    for _ in range(n):
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    return least


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_sets(docs).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, _least_reachable(len(sets), linked)))}
    assert near_duplicates.similar_sets(docs.limit(0)).count() == 0


def test_repeated_and_null_ids(spark):
    rng = random.Random(11)
    one, two, three = (_text(rng, 40) for _ in range(3))
    rows = [(7, one), (7, one), (8, one), (7, two), (None, two), (None, three), (None, three), (9, ""), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "") for i, t in rows], SCHEMA)
    kept = Counter((r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(docs).collect())
    assert kept == {(7, one): 1, (7, two): 1, (None, three): 1, (9, ""): 2}
    assert Counter(r.doc_id for r in perplexity.keep_good(docs).collect()) == {7: 3, 8: 1, None: 3}


def test_split_buckets_lose_no_link(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.similar_sets(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    assert {tuple(r) for r in near_duplicates.similar_sets(docs).collect()} == whole


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_banded_edit_distance():
    rng = random.Random(2)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 8))) for _ in range(2))
        assert all(line_dedup.within_edits(a, b, e) == (_edits(a, b) <= e) for e in range(4))


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    lines = [_text(rng, rng.randint(1, 9)) for _ in range(25)]
    texts = []
    for _ in range(40):
        own = []
        for _ in range(rng.randint(0, 4)):
            line = list(rng.choice(lines))
            for _ in range(rng.randint(0, 3)):
                line[rng.randrange(len(line))] = rng.choice("xyz")
            own.append("".join(line))
        texts.append("\n".join(own))
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    places = [(i, k, line.strip().lower()) for i, t in enumerate(texts) for k, line in enumerate(t.split("\n")) if line.strip()]
    near = lambda a, b: a == b or min(len(a), len(b)) >= line_dedup.MIN_FUZZY_CHARS and _edits(a, b) <= 2
    least = _least_reachable(len(places), [(x, y) for x in range(len(places)) for y in range(x) if near(places[x][2], places[y][2])])
    copies = Counter(least)
    want = {(i, k, *places[c][:2], copies[c]) for (i, k, _), c in zip(places, least) if copies[c] > 1}
    found = line_dedup.repeated_lines(docs).collect()
    assert {(r.doc_id, r.line, r.first_id, r.first_line, r.copies) for r in found} == want


def test_outer_white_space_costs_no_edits(spark):
    line = _text(random.Random(12), 9)
    docs = spark.createDataFrame([(0, f"\t\t{line}\r\n"), (1, "#" + line[1:-1] + "#")], "doc_id long, text string")
    assert {(r.doc_id, r.first_id, r.copies) for r in line_dedup.repeated_lines(docs).collect()} == {(0, 0, 2), (1, 0, 2)}


def test_no_repeated_line_outlasts_both_stages(spark):
    rng = random.Random(9)
    lines = [_text(rng, 12) for _ in range(60)]
    rows = [lines[:20], lines[20:40], lines[3:6], [*lines[:2], *lines[20:22]], [*lines[:17], *lines[40:43]], [*lines[20:39], lines[50]]]
    docs = spark.createDataFrame([(i, "\n".join(t), "en", "s", 0, "") for i, t in enumerate(rows)], SCHEMA)
    kept = near_duplicates.keep_one_of_each(line_dedup.drop_repeated_lines(docs)).collect()
    assert {r.doc_id: r.text for r in kept} == {0: "\n".join(rows[0]), 1: "\n".join(rows[1]), 2: "", 3: "", 4: "\n".join(lines[40:43])}


def test_rows_of_one_id_keep_their_own_lines(spark):
    rng = random.Random(13)
    shared, own = _text(rng, 12), [_text(rng, 12) for _ in range(6)]
    rows = [(1, f"{own[0]}\n{shared}"), (7, f"{own[1]}\n{shared}\n{own[2]}"), (7, f"{own[3]}\n{own[4]}\n{shared}"), (None, f"{shared}\n{own[5]}")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "") for i, t in rows], SCHEMA)
    kept = {r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {rows[0][1], f"{own[1]}\n{own[2]}", f"{own[3]}\n{own[4]}", own[5]}


def test_boilerplate_goes_from_copies_too(spark):
    rng = random.Random(4)
    shared, own = _text(rng, 20), [_text(rng, 60) for _ in range(3)]
    rows = [(0, f"{shared}\n{own[0]}"), (1, f"{own[1]}\n{shared}"), (2, f"{own[1]}\n{shared}"), (3, own[2]), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "clash") for i, t in rows], SCHEMA)
    kept = {r.doc_id: (r.text, r.n_chars) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {0: (rows[0][1], len(rows[0][1])), 1: (own[1], len(own[1])), 2: (own[1], len(own[1])), 3: (own[2], len(own[2])), 4: (None, 0)}


def test_quality_statistics_equal_plain_counts(docs, texts):
    texts = [*texts]
    found = {r.doc_id: r for r in perplexity.judged(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert found[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (found[i].base_failed and found[i].kept)


def test_copies_do_not_narrow_the_band(spark):
    rows = [(i, "en", 900, 5000, 0, 2.0 + i / 50, i) for i in range(20)] + [(100 + i, "en", 900, 5000, 0, 2.2, 10) for i in range(80)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, word_chars long, n_repeat_words long, entropy double, text_hash long")
    assert perplexity.judge(measured).where("not kept").count() == 0


def test_kneser_ney_is_a_distribution():
    rng = np.random.default_rng(1)
    keys, counts = np.unique(rng.zipf(1.3, 5000) % perplexity.CLASSES**perplexity.ORDER, return_counts=True)
    model = perplexity.kneser_ney(keys, counts)
    for context in [int(keys[0]) // perplexity.CLASSES, 77]:
        total = np.exp(model.log_prob(context * perplexity.CLASSES + np.arange(perplexity.CLASSES))).sum()
        assert total == pytest.approx(1, abs=1e-6)


def test_language_is_learned_from_text(spark):
    rng = random.Random(6)
    rows = [(i, " ".join("".join(rng.choice("abcde" if i % 2 else "vwxyz") for _ in range(5)) for _ in range(9)), "one" if i % 2 else "two") for i in range(80)]
    train = spark.createDataFrame(rows[:60], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([*rows[60:], (100, None, "one"), (101, "12 !?", "one"), (102, "", None)], train.schema)
    found = {r.doc_id: r for r in language_id.predict(asked, language_id.fit(train)).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[60:])
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert {r.lang_pred for r in language_id.predict(asked, language_id.fit(train.limit(0))).collect()} == {"und"}


def test_text_of_no_learned_language_goes(spark):
    rng = random.Random(10)
    rows = [(i, _text(rng, rng.randint(5, 90)), "en" if i % 3 else None) for i in range(60)]
    junk = ["asdf jkl; qwzx vbnm " * 9, "if (k[i] != 0) { x->q = fn(&y, 0x1F); }\n" * 6, "Жил на свете один добрый человек. " * 6]  # made up for the test
    docs = spark.createDataFrame([*rows, (None, rows[0][1], "en"), *((100 + i, t, None) for i, t in enumerate(junk))], "doc_id long, text string, lang string")
    assert {r.doc_id for r in language_id.keep_identified(docs).collect()} == {None, *range(60)}


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(7)
    rows = [(i, "copy " * 30 if i % 3 == 0 else _text(rng, rng.randint(1, 60))) for i in range(900)] + [(900, None)]
    placed = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    size = Counter()
    for r in placed:
        size[r.shard] += r["size"]
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in placed) + 0.02 * sum(size.values()) / 7
    for shard in range(7):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == 901 and shards.assign_shards(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "SHARD_ROWS", 900)
    rng = np.random.default_rng(8)
    vectors = rng.integers(-3, 4, (2000, 6)).astype(float)  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 6), (9003, [float("nan")] + [1.0] * 5), (9004, [1.0, None, 1.0, 1.0, 1.0, 1.0])]
    usable = vantage_trees.usable_vectors(spark.createDataFrame(rows, "vec_id long, e array<double>"), "vec_id", "e")
    found = {}
    for r in sorted(vantage_trees.search(vantage_trees.build_index(usable), usable.where("id % 100 = 0"), 10).collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.id)
    held = np.flatnonzero(vectors.any(axis=1))
    for q in held[held % 100 == 0].tolist():
        d = np.sqrt(((vectors[held] - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in held[np.lexsort((held, d))].tolist() if i != q][:10]
        assert found[q] == order
