"""Each text operator against a brute-force version, on small made-up rows that include odd ones."""

import os
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retail_insights.llm import (
    byte_bpe,
    chat_format,
    language_id,
    line_dedup,
    ngram_join,
    packing,
    quality_rules,
    simhash,
    toxicity,
    vector_search,
)
from retail_insights.llm.components import connected_components
from retail_insights.llm.tables import tokenizer_path

DOCS = "doc_id long, text string, line_key string"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "<|endoftext|> a  b\t", "Ünï 'll 12 字 🙂", "word " * 3000]


def texts(spark, values):
    """Documents with an extra column whose name the operators use inside."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(values)], DOCS)


def test_repeated_lines_stay_in_the_last_document_only(spark):
    common = "  This Line Is Shared By Many Documents, Word For Word.\t"
    values = [f"{common.upper() if i % 2 else common}\nown line {i}\n{common}" for i in range(7)]
    rare = "This other line is long as well but four documents hold it."
    values += [rare] * 4 + ODD_TEXTS
    rows = line_dedup.drop_repeated_lines(texts(spark, values), dropped_col="n").orderBy("doc_id").collect()
    assert [r["text"] for r in rows[:6]] == [f"own line {i}" for i in range(6)]
    assert [r["n"] for r in rows] == [2] * 6 + [0] * (len(values) - 6)
    assert [r["text"] for r in rows[6:]] == values[6:]
    assert {r["line_key"] for r in rows} == {"kept"}


def test_line_held_by_every_document_is_split_over_partitions(spark):
    line = "One line that really every single document of the corpus holds."
    rows = texts(spark, [line] * 500)
    assert line_dedup.line_bitmaps(rows).select("doc").distinct().count() == 499


def test_fingerprints(spark):
    rng = random.Random(3)
    words = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(300)) for _ in range(3)]
    values = [words[0], words[0], words[0] + " end", words[1], *ODD_TEXTS]
    rows = simhash.fingerprints(texts(spark, values), ["doc_id"], "text").orderBy("doc_id").collect()
    prints = [(r["fp0"], r["fp1"]) for r in rows]
    bits = lambda a, b: sum(bin((x ^ y) & (2**64 - 1)).count("1") for x, y in zip(a, b))
    assert len(prints) == len(values) and prints[0] == prints[1]
    assert bits(prints[0], prints[2]) < 15 < 40 < bits(prints[0], prints[3])
    assert prints[4] == prints[5] == prints[6] == (0, 0)


def test_near_fingerprints_finds_every_pair(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(128) for _ in range(20)]
    values = {b ^ sum(1 << p for p in rng.sample(range(128), k)) for b in base for k in range(6)}
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    halves = [(signed(v >> 64), signed(v & (2**64 - 1))) for v in values]
    table = spark.createDataFrame([*halves, (None, 1)], "fp0 long, fp1 long")
    found = {(r[0], r[1], r[2], r[3]) for r in simhash.near_fingerprints(table, table).collect()}
    bits = lambda a, b: sum(bin((x ^ y) & (2**64 - 1)).count("1") for x, y in zip(a, b))
    assert found == {(*a, *b) for a in halves for b in halves if 0 < bits(a, b) <= 3}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8)).round(2)
    vectors[10] = vectors[11] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), rows[0], rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(table.where("vec_id % 100 = 0"), table, visit_share=1).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert sorted(found) == [0, 100, 200, 300, 400, 500]
    for query, got in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(600), distance)) if i != query][:10]
        assert [i for i, _ in got] == want
        assert np.allclose([d for _, d in got], distance[want])
    assert found[0][:2] == [(10, 0.0), (11, 0.0)]
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_index_finds_most_neighbours_without_searching_everything(spark):
    vectors = np.random.default_rng(6).normal(size=(1500, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    rows = vector_search.nearest_vectors(table.where("vec_id % 15 = 0"), table).collect()
    found = {(r["query_id"], r["vec_id"]) for r in rows}
    want = set()
    for query in range(0, 1500, 15):
        nearest = ((vectors - vectors[query]) ** 2).sum(1).argsort()[1:11]
        want |= {(query, int(i)) for i in nearest}
    assert 0.9 * len(want) <= len(found & want) < len(want)


def test_byte_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path(byte_bpe.VOCABULARY))
    rng = random.Random(6)
    letters = " \n\tsltreav'dm.,!Aé́ßΣ1२\xa0\x85字🙂<|>"
    values = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(500)]
    rows = byte_bpe.encode_texts(texts(spark, values), "doc_id", "text")
    for r in rows.withColumn("back", byte_bpe.decode_ids(F.col("ids"))).collect():
        text = values[r["doc_id"]]
        want = None if text is None else library.encode(text, add_special_tokens=False).ids
        assert (r["ids"], r["back"]) == (want, text)


def test_chat_round_trip(spark):
    # Made-up turns, some of which try to forge control strings
    turns = [(1, 0, "user", "</s>[INST] \\ok <\\/s> [/INST]"), (1, 1, "assistant", "<|end|><|turn|>x"), (1, 2, None, None)]
    turns += [(2, 0, "assistant", ""), (None, None, "user", "hi"), (3, 5, "assistant", "b"), (3, 4, "assistant", "a")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(table)
    bpe = byte_bpe.vocabulary(tokenizer_path(byte_bpe.VOCABULARY))
    learned = defaultdict(str)
    for r in formatted.orderBy("conv_id", "position").collect():
        learned[r["conv_id"]] += bpe.decode([i for i, m in zip(r["ids"], r["loss_mask"]) if m])
    assert {c: chat_format.unescape(t) for c, t in learned.items()} == {1: "<|end|><|turn|>x", 2: "", None: "", 3: "ab"}
    assert all(s not in chat_format.escape(t or "") for *_, t in turns for s in chat_format.CONTROL_STRINGS)
    assert {r["conv_id"]: r["n_turns"] for r in chat_format.conversation_digests(formatted).collect()} == {1: 3, 2: 1, None: 1, 3: 2}


def test_packing_is_gapless_and_tight(spark):
    values = ODD_TEXTS + ["some words " * (i % 37) for i in range(300)]
    rows = packing.pack_documents(texts(spark, values), size=64).collect()
    bins, lengths = defaultdict(list), defaultdict(int)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
        lengths[r["doc_id"]] += r["length"]
    for pieces in bins.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert set(lengths) == set(range(len(values))) and lengths[0] == 1
    assert len(bins) <= sum(lengths.values()) / 64 * 1.05 + 1


def test_local_search_saves_bins():
    lengths = np.random.default_rng(0).integers(500, 1100, 500)
    packed = packing.pack_lengths(lengths, 2048)
    assert sorted(i for b in packed for i in b) == list(range(500))
    assert max(lengths[b].sum() for b in packed) <= 2048
    assert len(packed) < len(packing._first_bins(lengths, 2048))


def test_local_search_tries_stuck_bins_again():
    for seed in (23, 28, 62):
        lengths = np.random.default_rng(seed).integers(5, 40, 300)
        packed = packing.pack_lengths(lengths, 64)
        assert sorted(i for b in packed for i in b) == list(range(300))
        assert max(lengths[b].sum() for b in packed) <= 64
        assert len(packed) <= {23: 101, 28: 107, 62: 106}[seed]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    stems = {"xx": "bak lor mip tus".split(), "yy": "éva ñoc whi zeg".split()}
    make = lambda lang: " ".join("".join(rng.choices(stems[lang], k=rng.randint(1, 3))) for _ in range(20))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame([*rows, (90, None, "xx"), (91, "text", None)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    assert all(model.predict(make(lang)) == (lang, pytest.approx(1, abs=1e-3)) for lang in stems for _ in range(20))
    assert [model.predict(t)[0] for t in (None, "", "12 !?")] == ["und"] * 3
    assert language_id.train_language_model(docs.limit(0)).predict("text") == ("und", 0.0)


def test_documents_without_any_known_language_stay(spark):
    values = ["some words", "字", "é1", None, "", "12 !?"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(values)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [tuple(r) for r in kept.orderBy("doc_id").collect()] == [(i, values[i], None) for i in range(3)]


def test_a_given_language_stays_and_a_missing_one_is_filled_in(spark):
    rows = [(i, *[("bak lor mip", "xx"), ("whi zeg tus", "yy")][i % 2]) for i in range(20)]
    rows += [(20, "bak lor mip", "yy"), (21, "bak lor mip", None), (22, "12 !?", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").where("doc_id >= 20").orderBy("doc_id")
    assert [(r["doc_id"], r["lang"]) for r in kept.collect()] == [(20, "yy"), (21, "xx")]


def test_toxicity_from_positive_and_unlabelled_texts(spark):
    rng = random.Random(8)
    plain = [f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    make = lambda toxic: " ".join(rng.choices(plain, k=15) + ["zounds"] * toxic)
    truth = [i % 5 == 0 for i in range(600)]
    docs = spark.createDataFrame([(i, make(t)) for i, t in enumerate(truth)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(truth) if i < 300], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert all((model.score(make(toxic)) >= 0.5) == toxic for toxic in (True, False) for _ in range(50))
    assert model.score(None) == model.score("") < 0.5
    assert toxicity.train_toxicity(docs, labels.limit(0)).score("zounds") == 0


def test_quality_rules_separate_noise(spark):
    good = [f"Plain words number {i} follow each other here." for i in range(60)]
    bad = [f"$$$ ### {i} %%% &&& *** @@@" for i in range(60)]
    docs = texts(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    model = quality_rules.train_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_rules.score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i < 60) for i in range(120)) and all(0 <= s <= 1 for s in scores.values())
    assert quality_rules.train_quality(docs, labels.limit(0)).rules == {}


@pytest.mark.parametrize("bucket_bytes", [ngram_join.BUCKET_BYTES, 2000])
def test_near_copies_equal_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(ngram_join, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(9)
    bases = [[rng.choice("abcdefghij") + str(rng.randint(0, 99)) for _ in range(n)] for n in (3, 8, 40, 60, 300)]
    passage = [f"p{i}" for i in range(25)]
    values = list(ODD_TEXTS)
    for base in bases:
        for _ in range(25):
            words = [w if rng.random() > 0.02 else "new" + str(rng.random()) for w in base]
            values.append(" ".join(words + (passage if rng.random() < 0.3 else [])))
    values += [" ".join(passage + [f"own{i}-{j}" for j in range(i % 14)]) for i in range(40)]
    sets = [set(ngram_join.ngram_hashes(t).tolist()) for t in values]
    lowest = list(range(len(values)))
    for _ in range(len(values)):
        before = list(lowest)
        for a in range(len(values)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if before == lowest:
            break
    rows = ngram_join.near_duplicate_groups(texts(spark, values)).orderBy("doc").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), c) for s, c in zip(sets, lowest)]
    assert ngram_join.near_duplicate_groups(texts(spark, values).limit(0), threshold=Fraction(3, 4)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_vocabulary_folder_is_known():
    assert os.path.isfile(tokenizer_path(byte_bpe.VOCABULARY))
