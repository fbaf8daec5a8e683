"""The whole pipeline and the registered form of each operator, over small made-up tables."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from retail_insights.llm import byte_bpe, language_id, line_dedup, ngram_join, packing, quality_rules, toxicity
from retail_insights.llm.tables import tokenizer_path

SHARED = "This line stands in many documents and is long enough to count."
WORDS = "river stone garden winter letter market window silver bridge morning paper travel".split()


def make_documents(count=160):
    """Readable texts, every fourth of them noise, with a shared line and a near copy of document 1."""
    rng = random.Random(21)
    rows = []
    for i in range(count):
        text = "\n".join(" ".join(rng.choice(WORDS) + rng.choice(["", "", "s"]) for _ in range(12)) + "." for _ in range(6))
        rows.append([i, f"{SHARED}\n{text}" if i % 3 == 0 else text, "en", "web"])
    for i in range(0, count, 4):
        rows[i][1] = "$$$ %%% ### *** " * rng.randint(3, 9)
    rows[2][1] = rows[1][1] + " more"
    rows[5][1], rows[6][1] = None, ""
    return [(*r, len(r[1] or ""), "kept") for r in rows]


@pytest.fixture()
def folder(spark, scratch):
    def write(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _found string")
        docs.write.mode("overwrite").parquet(os.path.join(scratch, "documents.parquet"))
        labels = [(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(160)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(os.path.join(scratch, "labels.parquet"))
        return scratch

    return write


def test_pipeline_packs_clean_documents_once(spark, folder):
    rows = make_documents()
    packed = corpus_pipeline.run(spark, folder(rows)).collect()
    kept = {r["doc_id"] for r in packed}
    noise = {i for i in range(160) if i % 4 == 0}
    assert kept == set(range(160)) - noise - {2, 5, 6}
    tokens = packing.word_tokens(tokenizer_path(packing.VOCABULARY)).tokenizer
    keeper = max(i for i in kept if i % 3 == 0)
    for r in packed:
        text = rows[r["doc_id"]][1]
        text = text if r["doc_id"] == keeper else text.removeprefix(SHARED + "\n")
        ids = np.array([*tokens.encode(text, add_special_tokens=False).ids, packing.SEPARATOR], "<u4")
        assert (r["length"], r["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))


def test_every_operator_takes_an_empty_table(spark, folder):
    path = folder([])
    assert corpus_pipeline.run(spark, path).count() == 0
    for run in (
        byte_bpe.run_encode_documents, language_id.run_predict_languages, line_dedup.run_drop_repeated_lines, ngram_join.run_near_duplicates,
        packing.run_pack_documents, quality_rules.run_score_quality, toxicity.run_score_toxicity,
    ):
        assert run(spark, path).count() == 0


def test_kept_lines_equal_the_plain_version(spark, folder):
    rng = random.Random(22)
    lines = [f"{'Some Line' if i % 2 else 'some line'} that is repeated across documents {i // 2}" for i in range(8)] + ["short", "", "\t\x0b", "ünï" * 14]
    rows = [(i, rng.choice([None, "", *["\n".join(rng.choices(lines, k=rng.randint(1, 6)))] * 8]), "en", "web", 0, "") for i in range(60)]
    blank = "".join(map(chr, [32, *range(9, 14)]))
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(blank))
    holders = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    want = []
    for i, text, *_ in rows:
        every = (text or "").split("\n")
        kept = [s for s in every if len(key(s)) < 40 or len(holders[key(s)]) < 5 or i == max(holders[key(s)])]
        want.append((i, len(every), len(every) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert sorted(map(tuple, line_dedup.run_drop_repeated_lines(spark, folder(rows)).collect())) == want
