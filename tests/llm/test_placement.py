"""Sharding, source mixing and the pipeline: their laws on small made-up corpora and odd rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from bedside.llm.mixing import document_mix, mix_sources, mixed_documents
from bedside.llm.sharding import document_shards, rendezvous_shard


def test_new_shard_only_takes_records(spark):
    keys = spark.range(20000).select(
        "id", rendezvous_shard(F.col("id"), [1.0, 2.0, 1.0]).alias("old"),
        rendezvous_shard(F.col("id"), [1.0, 2.0, 1.0, 1.0]).alias("new")).collect()
    assert all(r.new in (r.old, 3) for r in keys)
    shares = Counter(r.old for r in keys)
    assert shares[1] / 20000 == pytest.approx(0.5, abs=0.02)
    assert sum(r.new == 3 for r in keys) / 20000 == pytest.approx(0.2, abs=0.02)


def test_shards_match_plain_draws(spark):
    weights = [1.0, 0.0, 2.5, 0.5]
    keys = [0, 1, -1, 2**63 - 1, -2**63, *range(100, 400)]

    def draw(key, shard):
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        bits = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 11
        return -math.log((bits + 0.5) / 2**53) / weights[shard]

    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.shard for r in df.select("k", rendezvous_shard(F.col("k"), weights).alias("shard")).collect()}
    assert got == {k: min((0, 2, 3), key=lambda shard: draw(k, shard)) for k in keys}


def test_document_shards_have_gapless_slots(spark, odd_documents, no_documents, save, tmp_path):
    rows = document_shards(spark, save(documents=odd_documents)).collect()
    assert len(rows) == odd_documents.count()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = {r.doc_id: (r.size, r.text_crc32) for r in rows}
    assert sizes[0] == (1, None) and sizes[1] == (1, 0)
    no_documents.write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    assert document_shards(spark, str(tmp_path / "empty")).count() == 0


def _targets(sizes):
    """Share all sizes by weights 1, 2, 3 and reshare what exceeds three times a source, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    targets, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return targets | {s: level * weight[s] for s in free}
        targets |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(targets[s] for s in over)
        free -= over
    return targets


def test_mix_meets_its_targets(spark, save):
    rng = random.Random(4)
    sources = ["a", "b", "c", "d", "é", None]
    docs = [(i, " ".join(["w"] * rng.randint(0, 60)), None, sources[min(int(rng.expovariate(0.7)), 5)], 0)
            for i in range(1500)]
    base = save(documents=spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"))
    rows = document_mix(spark, base).collect()
    source = {d[0]: d[3] for d in docs}
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.size == len(docs[r.doc_id][1].split()) and r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    expected = _targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(expected[source[r.doc_id]])
        assert r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - t) <= 5 for s, t in expected.items())
    assert sorted(rows) == sorted(document_mix(spark, base).collect())


def test_mix_goes_on_after_a_giant_document(spark):
    sizes = [(i, f"s{i // 50:02}", 700 if i % 50 == 0 else 10 + i % 23) for i in range(1000)]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, words long")
    rows = mix_sources(docs, F.col("words"), F.lit(1.0)).collect()
    taken, target = Counter(), {r.source: r.target for r in rows}
    for r in rows:
        taken[r.source] += r.size * r.repeats
    assert len(target) == 20 and all(abs(taken[s] - t) < 33 for s, t in target.items())


def test_mixing_odd_documents(odd_documents, no_documents):
    mixed = mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns and mixed.count() > 0
    assert mixed_documents(no_documents).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, prose, save):
    rng = random.Random(9)
    texts = [prose(rng, "the an on er ing th ed and", rng.randint(40, 90)) for _ in range(150)]
    exam = prose(rng, "the an on er ing th ed and", 30)
    junk = [" ".join(w + "###" for w in t.split()) for t in texts[:40]]
    rows = [*texts, *junk, texts[0], texts[0].upper(), exam + " " + texts[1]]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(not 150 <= i < 190), 0) for i in range(190)],
                                   "doc_id long, quality int, toxic int")
    base = save(documents=docs, labels=labels,
                benchmark=spark.createDataFrame([(1, exam)], "item_id long, text string"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, base)
        assert kept.columns == docs.columns, name
    assert sorted(r.doc_id for r in kept.collect()) == list(range(150))
    out = corpus_pipeline.run(spark, base)
    assert set(r.doc_id for r in out.collect()) <= set(range(150)) and out.where("shard between 0 and 15").count() > 100


def test_stages_take_odd_and_empty_documents(spark, odd_documents, no_documents, save):
    base = save(labels=spark.createDataFrame([(4, 1, 0)], "doc_id long, quality int, toxic int"),
                benchmark=spark.createDataFrame([(None, None), (1, "")], "item_id long, text string"))
    for docs in (odd_documents, no_documents):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, base)
            assert set(docs.columns) <= set(kept.columns), name
            assert kept.count() <= 3 * docs.count()
