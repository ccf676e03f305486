"""Note cleaning and corpus jobs: token tables, vocabulary, bag of words, TF-IDF and coherence.

Two cleanings exist on purpose. The mortality text model removes stop words
from the case-kept text (so a capitalised 'The' survives) and lower-cases only
when it vectorises; topic modelling lower-cases first and then removes stop
words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.functions.text import clean_text, clean_tokens, long_terms
from bedside.operators.text import ROW_KEY, bag_of_words, fit_idf, tfidf_weights, umass_coherence, vocabulary, \
    with_row_key
from bedside.presets import STOP_WORDS, TOPIC_KEYWORDS
from bedside.session import work_path
from bedside.sources.sinks import write_table
from bedside.sources.tables import read_table


def classifier_note_cleaning(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Clean every adult note for the mortality text model and write the cleaned table."""
    notes = read_table(spark, base_dir, "adult_notes").withColumn("_tokens", clean_tokens("chartext", lowercase=False))
    out = notes.select("icustay_id", "train", "mort_icu", F.array_join("_tokens", " ").alias("clean_text"),
                       F.size("_tokens").alias("n_tokens"))
    return write_table(out, output_path or work_path(spark, "classifier_note_cleaning"))


def topic_tokens(notes: DataFrame, text: str = "chartext") -> DataFrame:
    """Adds lower-cased, stop-word-free ``tokens`` to each note row."""
    return notes.withColumn("tokens", clean_tokens(text, lowercase=True))


def topic_note_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token lists of every adult note for topic modelling (repeats kept, no split)."""
    return topic_tokens(read_table(spark, base_dir, "adult_notes")).select("icustay_id", "tokens")


def noteevents_topic_tokens(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Token lists of every clinical note, keyed by row id; written as a token table."""
    notes = read_table(spark, base_dir, "noteevents")
    out = topic_tokens(notes, "text").select("row_id", "subject_id", "hadm_id", "category", "tokens",
                                             F.size("tokens").alias("n_tokens"))
    return write_table(out, output_path or work_path(spark, "noteevents_topic_tokens"))


def note_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary of the topic corpus with document and corpus frequencies and code-point ids."""
    return vocabulary(topic_tokens(with_row_key(read_table(spark, base_dir, "adult_notes"))), "tokens")


def note_bag_of_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts per adult note row of the topic corpus."""
    return bag_of_words(topic_tokens(with_row_key(read_table(spark, base_dir, "adult_notes"))), "tokens",
                        ["icustay_id"])


def tfidf_documents(notes: DataFrame) -> DataFrame:
    """Adds the classifier ``terms`` (lower-cased cleaned tokens of two or more characters)."""
    return notes.withColumn("terms", long_terms(clean_text("chartext", lowercase=False)))


def fit_note_idf(notes: DataFrame) -> DataFrame:
    """Idf of the classifier terms learned from the training notes only."""
    return fit_idf(tfidf_documents(notes.where(F.col("train") == 1)), "terms")


def tfidf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverse document frequencies learned from the training notes."""
    return fit_note_idf(read_table(spark, base_dir, "adult_notes"))


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights per note row and known term, with training idf."""
    notes = read_table(spark, base_dir, "adult_notes")
    idf = fit_note_idf(notes)
    docs = tfidf_documents(with_row_key(notes).where(F.col("train").isin(0, 1)))
    return tfidf_weights(docs, "terms", idf, ["icustay_id", "train"]).drop(*ROW_KEY)


def keyword_umass_coherence(spark: SparkSession, base_dir: str) -> DataFrame:
    """UMass coherence of the four search keywords, in their ranked order, over all adult notes."""
    docs = topic_tokens(with_row_key(read_table(spark, base_dir, "adult_notes")))
    n_docs = docs.count()
    doc_terms = docs.select(*ROW_KEY, F.explode(F.array_distinct("tokens")).alias("term")).where(
        F.col("term").isin(TOPIC_KEYWORDS))
    ranked = spark.createDataFrame([(0, r, w) for r, w in enumerate(TOPIC_KEYWORDS)], "topic int, rank int, term string")
    scores = umass_coherence(doc_terms, ranked, n_docs)
    return scores.select(F.lit(n_docs).cast("bigint").alias("n_docs"), "coherence")


_PATTERN = r"'[\p{L}\p{N}_]+'"
_STOP = "[" + ", ".join("'" + w + "'" for w in STOP_WORDS) + "]"


def _sql_tokens(text: str, lower: bool) -> str:
    src = f"coalesce({text}, '')"
    if lower:
        src = f"lower({src})"
    return f"list_filter(regexp_extract_all({src}, {_PATTERN}), lambda t: NOT list_contains({_STOP}, t))"


TOPIC_NOTE_TOKENS_SQL = f"SELECT icustay_id, {_sql_tokens('chartext', True)} AS tokens FROM adult_notes"

NOTEEVENTS_TOPIC_TOKENS_SQL = f"""
SELECT row_id, subject_id, hadm_id, category, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens
FROM (SELECT *, {_sql_tokens('text', True)} AS tokens FROM noteevents)
"""

CLASSIFIER_NOTE_CLEANING_SQL = f"""
SELECT icustay_id, train, mort_icu, array_to_string(tokens, ' ') AS clean_text, CAST(len(tokens) AS INTEGER) AS n_tokens
FROM (SELECT *, {_sql_tokens('chartext', False)} AS tokens FROM adult_notes)
"""

_TOPIC_ROWS = f"SELECT row_number() OVER () AS rid, icustay_id, {_sql_tokens('chartext', True)} AS tokens FROM adult_notes"

NOTE_BAG_OF_WORDS_SQL = f"""
WITH d AS ({_TOPIC_ROWS}), u AS (SELECT rid, icustay_id, unnest(tokens) AS term FROM d)
SELECT icustay_id, term, CAST(count(*) AS INTEGER) AS count FROM u GROUP BY rid, icustay_id, term
"""

NOTE_VOCABULARY_SQL = f"""
WITH d AS ({_TOPIC_ROWS}), u AS (SELECT rid, unnest(tokens) AS term FROM d),
c AS (SELECT term, count(DISTINCT rid) AS df, count(*) AS cf FROM u GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, df, CAST(cf AS BIGINT) AS cf FROM c
"""

_CLASSIFIER_TERMS = (f"list_filter(regexp_extract_all(lower(array_to_string({_sql_tokens('chartext', False)}, ' ')),"
                     f" {_PATTERN}), lambda t: length(t) >= 2)")

TFIDF_IDF_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS rid, {_CLASSIFIER_TERMS} AS terms FROM adult_notes WHERE train = 1),
n AS (SELECT count(*) AS n FROM d),
u AS (SELECT DISTINCT rid, unnest(terms) AS term FROM d)
SELECT term, count(*) AS df, ln((1 + n.n) / (1.0 + count(*))) + 1 AS idf FROM u, n GROUP BY term, n.n
"""

TFIDF_VECTORS_SQL = f"""
WITH i AS ({TFIDF_IDF_SQL}),
d AS (SELECT row_number() OVER () AS rid, icustay_id, train, {_CLASSIFIER_TERMS} AS terms
      FROM adult_notes WHERE train IN (0, 1)),
u AS (SELECT rid, icustay_id, train, unnest(terms) AS term FROM d),
c AS (SELECT rid, icustay_id, train, term, count(*) AS cnt FROM u GROUP BY rid, icustay_id, train, term),
w AS (SELECT c.*, c.cnt * i.idf AS raw FROM c JOIN i ON c.term = i.term)
SELECT icustay_id, train, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY rid)) AS weight FROM w
"""


def _keyword_sql() -> str:
    kws = TOPIC_KEYWORDS
    has = ", ".join(f"list_contains(tokens, '{w}') AS h{i}" for i, w in enumerate(kws))
    terms = []
    for i in range(1, len(kws)):
        for j in range(i):
            terms.append(f"CASE WHEN sum(h{j}::INT) > 0 THEN ln((sum((h{i} AND h{j})::INT) / count(*) + 1e-12)"
                         f" / (sum(h{j}::INT) / count(*))) END")
    return (f"WITH d AS (SELECT {has} FROM ({_TOPIC_ROWS}))\n"
            f"SELECT count(*) AS n_docs, ({' + '.join(terms)}) / {len(terms)} AS coherence FROM d")


KEYWORD_UMASS_COHERENCE_SQL = _keyword_sql()
