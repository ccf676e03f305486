"""Token counts, benchmark passages and vector search against plain definitions on small made-up inputs."""

import json
import os
import random
import re
import string

import numpy as np
import pytest
from tokenizers import Tokenizer

from bedside.llm.decontamination import FmIndex, benchmark_hits, document_contamination
from bedside.llm.tokens import BytePairCounter, document_tokens
from bedside.llm.topk import embedding_neighbours, top_matches


def test_tokens_match_the_library(spark, save):
    rng = random.Random(3)
    texts = [None, "", " ", "aaaaaaaaaaaaaaa", "<|endoftext|>", "x<|endoftext|> y<|endoftext|>", "We'll\t\t go  12345",
             "日本語 🤣🤣 ñandú", "\r\n \r\n", "word " * 9000, *("".join(rng.choices(" \nabcé1'st!", k=80)) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for r in document_tokens(spark, save(documents=docs), path).collect():
        text = texts[r.doc_id] or ""
        count = len(plain.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), count, count > 512), text[:40]


@pytest.mark.parametrize("rule", [{"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": {"type": "Whitespace"}},
                                  {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": True}}, {"pre_tokenizer": None}])
def test_vocabularies_with_other_rules_are_refused(tmp_path, rule):
    spec = {"normalizer": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False}, "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []}}
    (tmp_path / "other.json").write_text(json.dumps(spec | rule))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        BytePairCounter.from_file(str(tmp_path / "other.json"))


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 30):
        sequence = rng.integers(0, letters, 300)
        patterns = rng.integers(0, letters + 1, (40, 3))
        which, at = FmIndex(sequence).find(patterns)
        assert sorted(zip(which.tolist(), at.tolist())) == [
            (p, i) for p in range(40) for i in range(298) if (sequence[i:i + 3] == patterns[p]).all()]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall((text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


def _hits(text, items, window=13):
    words, hit, found = _words(text), set(), set()
    for item, phrase in items:
        parts = _words(phrase)
        width = min(window, len(parts))
        for i in range(len(parts) - width + 1) if width else ():
            for at in range(len(words) - width + 1):
                if words[at:at + width] == parts[i:i + width]:
                    hit |= set(range(at, at + width))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("most_bytes", [4_000_000, 300])
def test_benchmark_hits_match_plain_search(spark, most_bytes):
    rng = random.Random(6)
    vocabulary = ["one", "two", "É", "é", "x9", "zz"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 5, 20])))) for i in range(12)]
    items += [(None, "one two one two"), (50, None), (51, " ?! "), (10, items[3][1]), (52, "lonely")]
    texts = [None, "", "Lonely?"]
    for _ in range(60):
        text = " ".join(rng.choices([*vocabulary, "other"], k=rng.randint(0, 40)))
        texts.append(text + rng.choice(["", ", ", "\n"]) + (rng.choice(items)[1] or "").upper())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_hits(docs, benchmark, most_bytes=most_bytes).select("doc_id", "hits.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == _hits(texts[r.doc_id], items)
        assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_contamination_of_odd_and_empty_tables(spark, odd_documents, save, tmp_path):
    empty = spark.createDataFrame([], "item_id long, text string")
    rows = document_contamination(spark, save(documents=odd_documents, benchmark=empty)).collect()
    assert len(rows) == odd_documents.count() and not any(r.contaminated or r.n_hit or r.n_items for r in rows)


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(8)
    codes = rng.integers(-3, 4, (900, 6))
    codes[100:400] = codes[0]
    rows = [(i, v.tolist()) for i, v in enumerate(codes)]
    df = spark.createDataFrame([*rows, rows[5], (None, [1] * 6), (1000, None)], "vec_id long, codes array<long>")
    got = {}
    for r in top_matches(df, df.where("vec_id % 50 = 0"), batch=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 900, 50))
    for query, found in got.items():
        scores = codes @ codes[query]
        best = [i for i in np.lexsort([np.arange(900), -scores]) if i != query][:5]
        assert [found[k + 1] for k in range(5)] == [(i, scores[i]) for i in best]


def test_queries_need_not_be_among_the_vectors(spark):
    rng = np.random.default_rng(2)
    codes, asked = rng.integers(-9, 10, (700, 4)), rng.integers(-9, 10, (25, 4)) * 5
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(codes)], "vec_id long, codes array<long>")
    queries = spark.createDataFrame([(5000 + i, v.tolist()) for i, v in enumerate(asked)], vectors.schema)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_matches(vectors, queries, k=3, batch=10).collect()}
    best = {i: np.lexsort([np.arange(700), -codes @ q])[:3] for i, q in enumerate(asked)}
    assert got == {(5000 + i, k + 1): (v, codes[v] @ asked[i]) for i, top in best.items() for k, v in enumerate(top)}


def test_odd_embeddings(spark, save):
    rows = [(0, [0.5, -0.5]), (1, [1.0, 0.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (50, [0.1, 0.1]), (None, [1.0, 1.0])]
    base = save(embeddings=spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in embedding_neighbours(spark, base).collect())
    assert got == [(0, 1, 1, 128 * 256), (0, 2, 50, 128 * 25 - 128 * 25), (50, 1, 1, 25 * 256), (50, 2, 0, 0)]


def test_no_embeddings(spark, save):
    base = save(embeddings=spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert embedding_neighbours(spark, base).count() == 0
