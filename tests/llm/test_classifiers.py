"""Quality, language and toxicity: accuracy on unseen made-up texts, disguised words, and odd rows."""

import itertools
import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedside.llm.language import document_languages, fit_languages
from bedside.llm.quality import STATISTICS, document_quality, fit_quality, keep_good_documents, text_statistics
from bedside.llm.toxicity import SYMBOLS, ToxicWords, _meanings, character_model, decode, document_toxicity, restore

EN, DE = "the an on er ing th ed and", "sch ein ung ü der ß keit ich"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark, prose):
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(600):
        lang = rng.choice(["en", "de"])
        text = prose(rng, EN if lang == "en" else DE, rng.randint(30, 120))
        bad, toxic = i % 5 == 0, i % 4 == 0
        if toxic:
            words = text.split()
            for _ in range(3):
                # Made-up insults for the test, some of them in disguise.
                words.insert(rng.randrange(len(words)), rng.choice(["zorgface", "blurghead", "zorgface", "z0rgface"]))
            text = " ".join(words)
        if bad:
            text = " ".join(f"{w}{rng.choice(['###', '$$$'])}" for w in text.split())
        docs.append((i, text, lang, "s", len(text)))
        labels.append((i, int(not bad), int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"), \
        spark.createDataFrame(labels, LABELS)


@pytest.fixture(scope="module")
def folder(labelled, tmp_path_factory):
    path = tmp_path_factory.mktemp("labelled")
    for name, df in zip(("documents", "labels"), labelled):
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def _accuracy(rows, labels, column):
    truth = {r.doc_id: r[column] for r in labels.collect()}
    unseen = [r for r in rows if r.held_out]
    assert len(unseen) > 50
    return np.mean([r.predicted == truth[r.doc_id] for r in unseen])


def test_quality_of_unseen_documents(spark, labelled, folder):
    rows = document_quality(spark, folder).collect()
    assert len(rows) == 600 and all(0 <= r.score <= 1 for r in rows)
    assert _accuracy(rows, labelled[1], "quality") > 0.98


def test_quality_equals_the_ratio_of_two_densities(labelled):
    docs, labels = labelled
    pooled, ridge = 0.2, 0.01
    model = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")), pooled, ridge)
    truth = {r.doc_id: r.quality for r in labels.collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    x = np.array([text_statistics(texts[i].encode()) for i in texts])
    y = np.array([truth[i] for i in texts])
    variances = np.diag(x.var(axis=0))
    # Each class has one more document, at the mean of all and as widely spread.
    own = [np.vstack([x[y == k], x.mean(axis=0)]) for k in (0, 1)]
    covariances = [np.cov(rows.T, bias=True) + variances / len(rows) for rows in own]
    common = sum(len(rows) * c for rows, c in zip(own, covariances)) / sum(map(len, own))
    logs = []
    for rows, covariance in zip(own, covariances):
        shrunk = (1 - pooled) * covariance + pooled * common + ridge * variances
        away = x - rows.mean(axis=0)
        distance = np.einsum("ij,ij->i", away, np.linalg.solve(shrunk, away.T).T)
        logs.append(np.log(len(rows)) - 0.5 * (distance + np.linalg.slogdet(shrunk)[1]))
    expected = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score("text").alias("score")).collect()}
    assert np.allclose([scores[i] for i in texts], expected, atol=1e-6)


def test_language_is_that_of_the_nearest_centroid(spark, labelled):
    model = fit_languages(labelled[0], clusters=2)
    assert sorted(model.languages) == ["de", "de", "en", "en"]
    texts = [r.text for r in labelled[0].limit(40).collect()] + ["a", "Zz zz", "the 12 schüng", "日本語"]

    def cosines(text):
        # Bytes of " text " with every mark and digit as a space, in threes around a letter.
        raw = f" {text.lower()} ".encode()
        raw = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in raw)
        cells = [(int.from_bytes(raw[i:i + 3], "big") * 2654435761 % 2**32) >> 20
                 for i in range(len(raw) - 2) if raw[i + 1] != 32]
        weights = {c: n * float(model.idf[c]) for c, n in Counter(cells).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return [sum(w * float(centroid[c]) for c, w in weights.items()) / length for centroid in model.centroids]

    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in df.select("i", model.predict("text").alias("p")).collect():
        expected = cosines(texts[r.i])
        assert r.p.score == pytest.approx(max(expected), abs=1e-5)
        assert max(c for c, lang in zip(expected, model.languages) if lang == r.p.lang) > max(expected) - 1e-5


def test_toxicity_of_unseen_documents(spark, labelled, folder):
    rows = document_toxicity(spark, folder).collect()
    assert len(rows) == 600 and all(0 <= r.score <= 1 for r in rows)
    assert _accuracy(rows, labelled[1], "toxic") > 0.98


def test_languages_of_unseen_documents(spark, labelled, folder):
    truth = {r.doc_id: r.lang for r in labelled[0].collect()}
    rows = document_languages(spark, folder).collect()
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]) > 0.98


def test_statistics_of_any_text_are_finite():
    for text in (None, b"", b"\n", b"A" * 100000, "ß日".encode()):
        assert len(text_statistics(text)) == len(STATISTICS) and np.isfinite(text_statistics(text)).all()


def test_disguised_words_are_restored(labelled):
    model = character_model(labelled[0])
    assert decode("z0rgface", model) == decode("z o r g f a c e", model) == "zorgface"
    assert decode("zzorrgface", model) == "zorgface"
    words = ToxicWords({("zorgface", 1): 0.9, ("blurg", 2): 0.8}, model)
    pattern = words.pattern()
    for text in ("The Z0RGFACE!", "a z-o-r-g-f-a-c-e", "zorrrgface", "(zorgface)"):
        assert words.probability(text, pattern) == pytest.approx(0.9), text
    for text in (None, "", "the zorg face", "one blurghead only", "ing " * 3000 + "blurgone blurgtwo"):
        assert words.probability(text, pattern) == 0.0, text
    assert words.probability("blurghead blurgface", pattern) == pytest.approx(0.8)


def test_words_split_in_some_places_are_found(labelled):
    words = ToxicWords({("zorgface", 1): 0.9, ("zorg", 3): 0.5}, character_model(labelled[0]))
    pattern = words.pattern()
    # Made-up insults, split by marks and blanks and with repeated letters.
    for text in ("a zorg-face", "zo.rgface", "the zo r g f a c e", "z z o r g f a c e", "is z-0rg_faace", "zz oo rr gg f ace"):
        assert words.probability(text, pattern) == pytest.approx(0.9), text
    for text in ("the zorg face", "zorg. Face", "a zo on", "the\nzorg\nface", "...", "ing z"):
        assert words.probability(text, pattern) == 0.0, text


def test_long_stretches_are_restored(labelled):
    model = character_model(labelled[0])
    words = ToxicWords({("zorgface", 1): 0.9}, model)
    # Made-up insults, drawn out or in a sentence spelled letter by letter.
    for text in ("z" + "o" * 90 + "rgface", "z" + " o" * 90 + " r g f a c e", "zorgf" + "4" * 5000 + "ce"):
        assert words.probability(text, words.pattern()) == pytest.approx(0.9), text
        assert "zorgface" in restore(text, model), text
    assert restore(" ".join("zorgface" * 10), model).count("zorgface") == 10


def test_long_unbroken_strings_take_little_time(labelled):
    model, rng = character_model(labelled[0]), random.Random(3)
    digits, codes = ["".join(rng.choices(letters, k=100_000)) for letters in ("0123456789", "0123456789abcdef")]
    began = time.process_time()
    assert restore(digits, model) == digits and restore(digits + "é", model) == digits + "é"
    assert len(restore(codes + "a", model)) > 50_000
    assert time.process_time() - began < 5


def test_any_white_space_separates_words(labelled):
    # Made-up insults, too few for the length of the text unless a passage is full of them.
    words = ToxicWords({("zorgface", 3): 0.9}, character_model(labelled[0]))
    for text in ("ing " * 6000 + "zorgface " * 2, "zorgface " * 4):
        scores = {words.probability(text.replace(" ", blank), words.pattern()) for blank in " \n\t"}
        assert len(scores) == 1


def _likeliest(written, model):
    """The best reading among all that the look-alikes, repeats and separators allow, by trying each."""
    best = (-math.inf, "")
    for choice in itertools.product(*[_meanings(written, at) for at in range(len(written))]):
        text, state, score = "".join(s for s, _ in choice), (0, 0, 0), sum(c for _, c in choice)
        for symbol in text + " ":
            code = SYMBOLS.index(symbol)
            score, state = score + float(model[(*state, code)]), (*state[1:], code)
        best = max(best, (score, text))
    return best[1].strip()


@pytest.mark.parametrize("written", ["z0rg", "1ng", "z o r g", "t#e", "s-c-h", "3in", "a11ee", "k.e!t"])
def test_decoding_equals_an_exhaustive_search(labelled, written):
    model = character_model(labelled[0])
    assert decode(written, model) == _likeliest(written, model)


def test_toxic_passage_of_a_long_text_counts(labelled):
    insults = [f"{a}{b}" for a in ("zorg", "blurg") for b in ("face", "head", "nose", "toe", "ear")]
    words = ToxicWords({(w, k): 0.9 for w in insults for k in (1, 4)}, character_model(labelled[0]))
    clean = "ing " * 10000
    # Made-up insults in one passage, and the same number of one of them spread over the text.
    assert words.probability(clean + " ".join(insults * 10) + " " + clean, words.pattern()) > 0.99
    assert words.probability(("ing " * 2000 + "zorgface ") * 10, words.pattern()) == 0.0


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents, tmp_path):
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 0), (5, 0, 1), (5, 1, 0), (None, 1, 1), (6, None, None)], LABELS)
    for name, docs, marks in (("odd", odd_documents, labels), ("none", no_documents, labels.limit(0)),
                              ("unlabelled", odd_documents, labels.limit(0))):
        base = str(tmp_path / name)
        docs.write.parquet(f"{base}/documents.parquet")
        marks.write.parquet(f"{base}/labels.parquet")
        for job in (document_quality, document_toxicity, document_languages):
            rows = job(spark, base).collect()
            assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert keep_good_documents(docs, marks).columns == docs.columns
    rows = {r.doc_id: r.lang_pred for r in document_languages(spark, str(tmp_path / "odd")).collect()}
    assert [rows[i] for i in (0, 1, 2, 3)] == ["und"] * 4 and rows[4] == "en"


def test_no_known_language_gives_no_model(no_documents):
    assert fit_languages(no_documents) is None
