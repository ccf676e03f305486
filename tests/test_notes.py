"""Note cleaning, vocabulary, bag of words, TF-IDF and coherence: exact small cases and reference SQL."""

import pytest
from pyspark.sql import functions as F

from bedside.functions.text import clean_text, clean_tokens, long_terms
from bedside.operators.text import ROW_KEY, bag_of_words, counted_terms, fit_idf, known_terms, term_counts, tfidf_weights, \
    umass_coherence, vocabulary
from bedside.plans import notes
from tests.conftest import umass_direct, assert_same_rows, duck_query, spark_rows

NOTES = [(1, 1, 0, "The pulse is weak, pulse 2"), (2, 1, 1, "the pulse is strong"), (3, 1, 0, None),
         (4, 0, 0, "Weak café")]


def _notes(spark):
    df = spark.createDataFrame(NOTES, "icustay_id bigint, train int, mort_icu int, chartext string")
    return df.withColumn("_file", F.lit(0).cast("bigint")).withColumn("_row", F.col("icustay_id"))


def test_two_cleanings(spark):
    rows = _notes(spark).select(clean_text("chartext", False).alias("c"),
                                clean_tokens("chartext", True).alias("t")).collect()
    assert [r.c for r in rows] == ["The pulse weak pulse 2", "pulse strong", "", "Weak café"]
    assert [r.t for r in rows] == [["pulse", "weak", "pulse", "2"], ["pulse", "strong"], [], ["weak", "café"]]


def test_small_tfidf(spark):
    docs = _notes(spark).withColumn("terms", long_terms(clean_text("chartext", False)))
    idf = {r.term: r.idf for r in fit_idf(docs.where("train = 1"), "terms").collect()}
    assert idf["pulse"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["the"] == pytest.approx(1.693147, abs=1e-6)
    idf_df = fit_idf(docs.where("train = 1"), "terms")
    got = {(r.icustay_id, r.term): r.weight for r in tfidf_weights(docs, "terms", idf_df, ["icustay_id"]).collect()}
    assert got[(1, "pulse")] == pytest.approx(0.732359, abs=1e-6)
    assert got[(1, "the")] == pytest.approx(0.481482, abs=1e-6)
    assert got[(2, "strong")] == pytest.approx(0.795961, abs=1e-6)
    assert got[(4, "weak")] == pytest.approx(1.0)
    assert not any(k[0] == 3 for k in got)


def test_small_coherence(spark):
    docs = _notes(spark).withColumn("tokens", clean_tokens("chartext", True))
    doc_terms = docs.select(*ROW_KEY, F.explode(F.array_distinct("tokens")).alias("term"))
    ranked = spark.createDataFrame([(0, 0, "pulse"), (0, 1, "weak"), (0, 2, "strong")], "topic int, rank int, term string")
    got = umass_coherence(doc_terms, ranked, 4).first().coherence
    sets = [set(r.tokens) for r in docs.collect()]
    assert got == pytest.approx(umass_direct(sets, ["pulse", "weak", "strong"]), abs=1e-9)
    assert got == pytest.approx(-9.441389, abs=1e-6)


def test_vocabulary_and_bag(spark):
    docs = _notes(spark).withColumn("tokens", clean_tokens("chartext", True))
    vocab = {r.term: (r.term_id, r.df, r.cf) for r in vocabulary(docs, "tokens").collect()}
    assert vocab == {"2": (0, 1, 1), "café": (1, 1, 1), "pulse": (2, 2, 3), "strong": (3, 1, 1), "weak": (4, 2, 2)}
    bag = sorted((r.icustay_id, r.term, r["count"]) for r in bag_of_words(docs, "tokens", ["icustay_id"]).collect())
    assert (1, "pulse", 2) in bag and not any(b[0] == 3 for b in bag)


SQL_CASES = [
    (notes.topic_note_tokens, notes.TOPIC_NOTE_TOKENS_SQL),
    (notes.noteevents_topic_tokens, notes.NOTEEVENTS_TOPIC_TOKENS_SQL),
    (notes.classifier_note_cleaning, notes.CLASSIFIER_NOTE_CLEANING_SQL),
    (notes.note_bag_of_words, notes.NOTE_BAG_OF_WORDS_SQL),
    (notes.note_vocabulary, notes.NOTE_VOCABULARY_SQL),
    (notes.tfidf_idf, notes.TFIDF_IDF_SQL),
    (notes.tfidf_vectors, notes.TFIDF_VECTORS_SQL),
    (notes.keyword_umass_coherence, notes.KEYWORD_UMASS_COHERENCE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_query(sf001, sql), rel=1e-9, abs_tol=1e-12)


def test_terms_are_counted_where_their_note_is_read(spark, tmp_path):
    texts = [["b", "a", "b"], [], ["c", "b"], None, ["\U00010000", "\uffff", "a"]]
    docs = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "_file long, _row long, tokens array<string>")
    counts = term_counts(docs, "tokens")
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    expected = sorted((i, t, texts[i].count(t)) for i in (0, 2, 4) for t in set(texts[i]))
    assert sorted((r._row, r.term, r["count"]) for r in counts.collect()) == expected
    counted_terms(docs, "tokens", ROW_KEY, most=2).write.parquet(str(tmp_path / "counted"))
    counted = spark.read.parquet(str(tmp_path / "counted"))
    known = known_terms(counted, spark.createDataFrame([("b", 7), ("z", 8)], "term string, id int")).collect()
    assert {r._row: [(e.known.id, e["count"]) for e in r.entries] for r in known} == {0: [(7, 2)], 1: [], 2: [(7, 1)], 3: [], 4: []}
