"""Phrase mining, exact product search and the filter audit against plain versions, on made-up rows."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from retail_insights.llm import filter_audit, phrase_mining, product_search, quotient_filter

ODD_TEXTS = [None, "", " ", "\n\n", "a", "...", "Ünï 字 🙂\x01x. a\tb", "word " * 3000]


def plain_phrases(rows, least, most):
    """The definition, phrase by phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in often.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and p in (q[:2], q[1:]) for q, b in often.items()):
                continue
            cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("most_words", [500_000, 7, 0])
def test_phrases_equal_the_plain_version(spark, most_words):
    rng = random.Random(11)
    words = [*"abcdefgh", "New", "york", "Ünï", "x\x01", "long" * 30]
    rows = [(t, lang) for t in ODD_TEXTS for lang in ("en", None)]
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, 60)))
        rows.append((text + " New York city" * (i % 3), rng.choice(["en", "fr", None])))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, count int, phrase string").repartition(5)
    for most in (2000, 20):
        got = phrase_mining.mine_phrases(docs, most=most, most_words=most_words).collect()
        assert sorted(map(tuple, got)) == plain_phrases(rows, 10, most)


def test_phrases_of_an_empty_table(spark):
    assert phrase_mining.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_quotient_filters_keep_every_key_and_count():
    rng = np.random.default_rng(12)
    for bits in (1, 7, 33, 57):
        for size in (0, 1, 1000):
            parts = [np.unique(rng.integers(0, 1 << bits, size, np.uint64)) for _ in range(3)]
            counts = [rng.choice([1, 2, 254, 255, 256, 10**12], len(p)) for p in parts]
            want = Counter()
            for keys, n in zip(parts, counts):
                want.update(dict(zip(keys.tolist(), n.tolist())))
                assert (quotient_filter.unscramble(quotient_filter.scramble(keys, bits), bits) == keys).all()
            filters = [quotient_filter.pack_filter(*part, bits) for part in zip(parts, counts)]
            keys, n = quotient_filter.merge_counts(quotient_filter.unpack_filter(f, bits) for f in filters)
            assert list(zip(keys.tolist(), n.tolist())) == sorted(want.items())


def test_products_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(product_search, "BLOCK_ROWS", 150)
    monkeypatch.setattr(product_search, "FIRST_LOOK", 10)
    rng = np.random.default_rng(13)
    vectors = np.vstack([rng.integers(-9, 9, (300, 6)), rng.integers(90, 99, (99, 6)), np.zeros((1, 6), int)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 6), (902, []), (None, [1] * 6), rows[0], rows[350]]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<int>")
    got = product_search.highest_products(table.where("vec_id % 50 = 0"), table).collect()
    want = []
    for query in range(0, 400, 50):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        want += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert product_search.highest_products(table.limit(0), table.limit(0)).count() == 0
    assert product_search.highest_products(table.where("vec_id = 1"), table.where("vec_id < 3")).count() == 2


def test_bounds_spare_far_vectors():
    near, far = np.full((20, 2), 100), np.full((5000, 2), -100)
    vectors, looked = np.vstack([near, far]), []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            looked.append(len(at))
            return np.asarray(self)[at]

    bounds = (vectors @ np.array([1, 1])).astype(float)
    places, scores = product_search.best_products(np.array([1, 1]), vectors.view(Watched), bounds, 5)
    assert places.tolist() == [0, 1, 2, 3, 4] and set(scores) == {200} and sum(looked) == product_search.FIRST_LOOK


def plain_audit(docs, labels):
    """Run the filters one after another, in every order."""
    text_of = {i: t or "" for i, t, _ in docs}
    fails = {}
    for i, text in text_of.items():
        words = re.findall("[^\x20\x09-\x0d]+", text)
        tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search("[#$%&*|]", text)), any(j < i and t == text for j, t in text_of.items())]
        fails[i] = {f for f, failed in zip("ABCDE", tests) if failed}
    found = {}
    for part in {s or "" for *_, s in docs}:
        ids = {i for i, _, s in docs if (s or "") == part}
        removed_in_all = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, f in enumerate(order, 1):
                failing = {i for i in ids if f in fails[i]}
                gone, left = left & failing, left - failing
                removed_in_all[f] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[which] == 1 for i in gone) for which in (0, 1)]
                found[part, order, step] = [len(left), len(gone), len(failing - gone), sum(fails[i] == {f} for i in ids), *lost]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(removed_in_all[order[step - 1]])
    return {key: tuple(row) for key, row in found.items()}


def test_audit_equals_running_every_order(spark):
    rng = random.Random(14)
    docs = [(i * 7 - 50, t, ["web", None, ""][i % 3]) for i, t in enumerate(ODD_TEXTS * 2)]
    for i in range(300):
        words = [rng.choice("abcdefgh") + str(rng.randint(0, rng.choice([3, 400]))) for _ in range(rng.randint(30, 90))]
        text = " ".join(w.upper() if rng.random() < 0.03 else w for w in words) + rng.choice(["", "", " #"])
        docs += [(1000 + 3 * i + copy, text, rng.choice(["web", "web", "book"])) for copy in range(rng.choice([1, 1, 2]))]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in docs if rng.random() < 0.7} | {-9: (1, 1)}
    table = spark.createDataFrame([(*d, 1) for d in docs] + [(None, "x", "none", 1)], "doc_id long, text string, source string, fails int").repartition(4)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(table, marks).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == plain_audit(docs, labels)
    assert len(got) == 600 * 3
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0


def test_merges_of_sorted_lists():
    rng = random.Random(15)
    for _ in range(200):
        lists = [sorted(rng.sample(range(60), rng.choice([0, 1, 5, 40]))) for _ in range(4)]
        want = Counter(sum(1 << j for j, ids in enumerate(lists) if i in ids) for i in range(60))
        want.pop(0, None)
        assert filter_audit.shared_counts(lists) == want
        assert filter_audit.without(lists[0], lists[1]) == [i for i in lists[0] if i not in lists[1]]
