"""Spelling variants, decontamination and ranked search against plain versions on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest

from cardsentry.llm import decontamination, ranked_search, spelling

WORDS = "stone river harbour window candle meadow lantern orchard".split()
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, row string, words string"  # the last two clash with columns in use
ITEMS = "item_id long, text string, number string"


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("symbols", [2, 8])
def test_variants_equal_brute_force(spark, monkeypatch, symbols):
    monkeypatch.setattr(spelling, "SYMBOLS", symbols)
    rng = random.Random(symbols)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.choice([1, 2, 3, 8, 20]) for _ in range(250)}
    counts |= {"a" * 3000: 9, "a" * 3001: 4, "b" + "a" * 2999: 1}
    near = {a: [b for b in counts if a != b and abs(len(a) - len(b)) < 2 and (len(a) > 9) == (len(b) > 9) and (len(a) > 9 or _edits(a, b) == 1)] for a in counts}
    near["a" * 3001], near["b" + "a" * 2999] = ["a" * 3000], ["a" * 3000]
    near["a" * 3000] = ["a" * 3001, "b" + "a" * 2999]
    form = {a: b for a in counts if near[a] and counts[b := min(near[a], key=lambda w: (-counts[w], w))] >= 2 * counts[a]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    vocabulary = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")
    assert {tuple(r) for r in spelling.group_variants(vocabulary).collect()} == want
    assert spelling.group_variants(vocabulary.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Stone stone STONE", "stonE-élan élan", None, "", "tiny " * 9, "Élan elan", "stone " * 20000, "élan1élan"]
    found = spelling.count_words(spark.createDataFrame([(t, "x") for t in texts], "text string, word string"))
    assert {r.word: r.n for r in found.where("n > 3").collect()} == {"stone": 20004}
    assert {r.word: r.n for r in spelling.count_words(found.sparkSession.createDataFrame([(t,) for t in texts], "text string"), min_chars=4).collect()} == {
        "stone": 20004, "élan": 4, "tiny": 9}


@pytest.fixture(scope="module")
def passages():
    """Made-up items, and documents that hold parts of them; with odd, repeated and long ones."""
    rng = random.Random(4)
    line = lambda n: " ".join(rng.choice(WORDS) + rng.choice("abcdef") for _ in range(n))
    items = [(i, line(rng.randint(8, 25))) for i in range(12)] + [(12, "two WORDS"), (13, "solo"), (14, None), (15, "?!"), (None, line(12))]
    items += [items[0], (16, items[0][1]), (0, line(11)), (17, "again and again and again and again and again and again")]
    docs = []
    for i in range(60):
        words = line(rng.randint(0, 60)).split()
        if i % 3 == 0:
            part = _terms(rng.choice(items)[1])
            at = rng.randint(0, len(words))
            words[at:at] = part[rng.randint(0, 4):][: rng.randint(6, 30)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words).title()))
    docs += [(60, None), (61, ""), (62, "..."), (63, "so Two words, solo"), (64, "again and " * 30), docs[3], (None, docs[3][1]), (3, docs[6][1]), (65, line(40000) + " " + items[1][1])]
    return docs, items


def test_contamination_equals_brute_force(spark, passages):
    docs, items = passages
    windows = {}
    for i, text in items:
        words = _terms(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(i)
    want = Counter()
    for i, text in docs:
        words, hit, held = _terms(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    held |= windows[tuple(words[k : k + size])]
        want[i, len(words), len(hit), tuple(sorted(str(x) for x in held if x is not None))] += 1
    tables = spark.createDataFrame([(*d, "", "") for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in decontamination.contamination(*tables).collect()) == want
    assert decontamination.contamination(tables[0].limit(0), tables[1]).count() == 0
    assert {r.n_hit for r in decontamination.contamination(tables[0], tables[1].limit(0)).collect()} == {0}


def _ranked(docs, items, k):
    """All documents scored for each item, by the formula alone."""
    held = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    rows = Counter()
    for item, text in set(items):
        scores = []
        for i, have in held:
            m = 25 + 75 * sum(have.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in held) + 1)))
            scores.append((-sum(weight(t) * (10**9 * have[t] // (1000 * have[t] + 8 * m)) for t in _terms(text) if have[t]), i is None, i))
        for rank, (score, _, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            rows[item, rank, i, -score] += 1
    return rows


def test_search_equals_brute_force(spark, passages, monkeypatch):
    docs, items = passages[0][:-1], passages[1]
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 1500)  # several blocks of queries
    tables = spark.createDataFrame([(*d, "", "") for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS)
    assert Counter(tuple(r) for r in ranked_search.search(*tables, k=4).collect()) == _ranked(docs, items, 4)
    assert ranked_search.search(tables[0].limit(0), tables[1]).count() == 0
    assert ranked_search.search(tables[0], tables[1].limit(0)).count() == 0


def test_bounds_hold_in_small_blocks(spark, passages, monkeypatch):
    docs, items = passages
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 5)
    monkeypatch.setattr(ranked_search, "ROOM", 1)  # crowded signatures show many documents in vain, and lose none
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items[:3], "item_id long, text string")
    assert Counter(tuple(r) for r in ranked_search.search(*tables).collect()) == _ranked(docs, items[:3], 10)
