"""Toxicity scores of texts whose words may be disguised by look-alike marks, spacing and repetition.

A noisy channel turned the words that were meant into the characters that were
written. Wherever written characters could stand for a toxic word, the lattice
of their possible meanings is decoded with the Viterbi algorithm under a
character model counted over the whole corpus, and the restored words are
scored. What makes a text toxic is learned from labelled documents as rules: at
least so many words that begin in a certain way, for each thousand of the text
or in its worst stretch.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside.llm.corpus import corpus_table, fold, one_label_per_document

#: Marks and digits that stand for letters, with the letters they can mean.
LOOKALIKES = {"0": "o", "1": "il", "!": "il", "|": "il", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s",
              "7": "t", "+": "t", "8": "b", "9": "g", "6": "g", "2": "z"}
SYMBOLS = " abcdefghijklmnopqrstuvwxyz~"
_N = len(SYMBOLS)
_CODE = np.zeros(256, dtype=np.int64)
_CODE[128:] = _N - 1
for _i, _c in enumerate(SYMBOLS[1:-1], start=1):
    _CODE[[ord(_c), ord(_c.upper())]] = _i
#: Costs, as log probabilities, of a look-alike, of a repeated and of a separating character.
LOOKALIKE, REPEAT, SEPARATOR = -1.0, -4.0, -1.0


def _one_letter(char: str) -> str:
    """A letter for each set of characters that can stand for each other, else a space."""
    low = LOOKALIKES.get(char.lower(), char.lower())[0]
    return "i" if low == "l" else low if low.isascii() and low.isalpha() else " "


_MERGED = np.array([ord(_one_letter(chr(c))) for c in range(128)], dtype="<u4")


def character_model(texts: DataFrame) -> np.ndarray:
    """Log probability of each symbol after the three before it, from every text of the column ``text``."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_N ** 4, dtype=np.int64)
        for batch in batches:
            rows = [t or b"" for t in batch["text"]]
            for at in range(0, len(rows), 500):
                s = _CODE[np.frombuffer(b"   ".join([b"", *rows[at:at + 500], b""]), dtype=np.uint8)]
                total += np.bincount(((s[:-3] * _N + s[1:-2]) * _N + s[2:-1]) * _N + s[3:], minlength=_N ** 4)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    counts = np.zeros(_N ** 4)
    grams = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(partial, "gram int, n long")
    for batch in [grams.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()]:
        counts[batch["gram"].to_numpy()] = batch["n"].to_numpy()
    table = counts.reshape([_N] * 4)
    chance = np.full(_N, 1.0 / _N)
    for order in (3, 2, 1, 0):
        seen = table.sum(axis=tuple(range(order)))
        chance = (seen + 4.0 * chance) / (seen.sum(axis=-1, keepdims=True) + 4.0)
    return np.log(chance).astype(np.float32)


#: A character three times or more, in one piece or with separators.
_DRAWN_OUT = re.compile(r"(.)([\W_]{0,3}\1){2,}")


def _meanings(written: str, at: int) -> list[tuple[str, float]]:
    """What the character at a place of a suspicious stretch can mean, with costs."""
    char = written[at]
    before = written[max(0, at - 20):at].rstrip(" .,;:-_*/\\")[-1:]
    letters = LOOKALIKES.get(char, char if char.isalpha() else "")
    out = [(c, LOOKALIKE if char in LOOKALIKES else 0.0) for c in letters]
    if not letters:
        out = [("", SEPARATOR), (" ", 0.0)]
    elif before == char:
        out.append(("", REPEAT))
    return out


def decode(written: str, model: np.ndarray) -> str:
    """The likeliest meaning of a stretch of characters, taken as whole words.

    A character repeated more than twice says no more than one written twice.
    Paths share their beginnings, so the work grows with the length only.
    """
    written = _DRAWN_OUT.sub(r"\1\2", written)
    paths: dict[tuple, tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
    for at in range(len(written) + 1):
        options = _meanings(written, at) if at < len(written) else [(" ", 0.0)]
        ahead: dict[tuple, tuple[float, tuple | None]] = {}
        for state, (score, path) in paths.items():
            for symbol, cost in options:
                code = None if not symbol else SYMBOLS.index(symbol) if symbol.isascii() else _N - 1
                to = state if code is None else (*state[1:], code)
                total = score + cost + (0.0 if code is None else float(model[(*state, code)]))
                if to not in ahead or total > ahead[to][0]:
                    ahead[to] = (total, (path, symbol) if symbol else path)
        paths = ahead
    path, symbols = max(paths.values(), key=lambda p: p[0])[1], []
    while path:
        path, symbol = path
        symbols.append(symbol)
    return "".join(reversed(symbols)).strip()


_MARK = "a-z0-9@$!|+"
#: Single characters with separators between them, or everything that is written without one.
_STRETCH = re.compile(rf"(?<![^\W\d_])(?:((?:[{_MARK}][ .*_-](?=[{_MARK}](?![^\W_]))){{3,}}+[{_MARK}])|[{_MARK}]++)")
#: The part of a stretch that ends with a letter, and what shows that it is disguised.
_WORD, _ODD = re.compile(r".*[a-z](?![a-z0-9])"), re.compile(r"[0-9@$!|+]")
_TRIPLED = re.compile(r"([a-z])\1\1")


#: What is written without a separator, from its first letter on.
_PIECE = re.compile("[^" + re.escape("".join(chr(c) for c in range(128) if _MERGED[c] == ord(" "))) + "]*")


def _plain(text: str | None) -> str:
    """The text in lower case with a blank for each character of white space."""
    return re.sub(r"\s", " ", (text or "").lower())


def restore(text: str | None, model: np.ndarray) -> str:
    """The text in lower case with every stretch that looks disguised decoded; long runs of digits stay.

    The work grows with the length of the text, whatever it holds.
    """

    def meant(stretch: re.Match) -> str:
        written = stretch[0]
        if not stretch[1] and stretch.string[stretch.end():stretch.end() + 1].isalnum():
            return written
        if stretch[1] or _TRIPLED.search(written):
            return decode(written, model)
        word = _WORD.match(written)
        if word and _ODD.search(word[0]):
            return decode(word[0], model) + written[word.end():]
        return written

    return _STRETCH.sub(meant, _plain(text))


def _squeeze(letters: str) -> str:
    return re.sub(r"(.)\1+", r"\1", letters)


def outline(plain: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The merged letters of a text without repeats and separators, with the places they were written at.

    A blank or a dot stands before each letter that begins a piece. At a dot the
    piece can go on with the word before it: nothing but marks is between them,
    or one of the two is a single letter. At a blank a new word begins. The
    second and third result are, for every character, where its letter is
    written first and where the last piece that begins with it starts.
    """
    codes = np.frombuffer(plain.encode("utf-32-le"), dtype="<u4")
    merged = np.where(codes < 128, _MERGED[np.minimum(codes, 127)], codes)
    at = np.flatnonzero(merged != ord(" "))
    if not len(at):
        return "", at, at
    letters, gap = merged[at], np.diff(at) - 1
    changed, begins = letters[1:] != letters[:-1], np.r_[True, gap > 0]
    piece = np.cumsum(begins) - 1
    single = (np.bincount(piece[1:][changed & (gap == 0)], minlength=piece[-1] + 1) == 0)[piece]
    blanks = np.cumsum((codes == 32) | ((codes >= 9) & (codes <= 13)))[at]
    apart = np.r_[True, (gap > 3) | ((blanks[1:] > blanks[:-1]) & ~single[1:] & ~single[:-1])]
    first = np.flatnonzero(apart | np.r_[True, changed])
    start = np.maximum.reduceat(np.where(begins, at, -1), first)
    marked = start >= 0
    place = np.arange(len(first)) + np.cumsum(marked)
    out = np.zeros(place[-1] + 1, dtype="<u4")
    out[place] = letters[first]
    out[place[marked] - 1] = np.where(apart[first[marked]], ord(" "), ord("."))
    written = np.zeros((2, len(out)), dtype=np.int64)
    written[:, place] = at[first], start
    return out.tobytes().decode("utf-32-le"), written[0], written[1]


@dataclass
class ToxicWords:
    """Rules (beginning, times) with the share of toxic texts among those that meet them, and the character model."""

    rules: dict[tuple[str, int], float]
    model: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def pattern(self) -> re.Pattern | None:
        """Finds, in the outline of a text, words that can begin in a toxic way, in one piece or in several."""
        forms = {_squeeze("".join(_one_letter(c) if c.isascii() else c for c in b)) for b, _ in self.rules}
        either = "|".join(r"\.?".join(map(re.escape, f)) for f in sorted(forms, key=lambda f: (-len(f), f)))
        return re.compile(f"[ .](?=({either}))") if forms else None

    def found(self, text: str | None, pattern: re.Pattern) -> list[tuple[str, int]]:
        """Words of one whole text, restored from disguise, that begin in a toxic way, and the blanks before each."""
        plain = _plain(text)
        letters, first, start = outline(plain)
        beginnings = tuple({b for b, _ in self.rules})
        words, end, blanks, counted = [], 0, 0, 0
        for match in pattern.finditer(letters):
            begin = start[match.end()]
            if begin < end:
                continue
            last = first[match.end(1) - 1]
            written = plain[begin:last] + _PIECE.match(plain, last)[0]
            if written not in self.known:
                if len(self.known) > 100_000:
                    self.known.clear()
                clear = written.isalpha() and written.startswith(beginnings)
                self.known[written] = written if clear else decode(written, self.model)
            if self.known[written].startswith(beginnings):
                blanks, counted = blanks + plain.count(" ", counted, begin), begin
                words.append((self.known[written], blanks))
                end = begin + len(written)
        return words

    def probability(self, text: str | None, pattern: re.Pattern | None) -> float:
        """Chance that at least one rule that the text meets is right about it."""
        words = self.found(text, pattern) if pattern else []
        size = _plain(text).count(" ") if words else 0
        clean = 1.0
        for (beginning, times), share in self.rules.items() if words else ():
            if times <= density([at for w, at in words if w.startswith(beginning)], size):
                clean *= 1.0 - share
        return 1.0 - clean

    def score(self, text: str) -> Column:
        """Probability, for a text column, that a text is toxic."""
        words = self

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            pattern = words.pattern()
            for texts in batches:
                yield pd.Series([words.probability(t, pattern) for t in texts], dtype="float64")

        return probability(F.col(text))


def thousands(words: int) -> float:
    return max(1.0, words / 1000)


def density(places: list[int], words: int) -> float:
    """How often something stands in each thousand words, from its ascending places in a text of so many words.

    This is the mean over the text or, if higher, the number in the fullest
    stretch of a thousand words. The more stretches a text has, the likelier one
    is full by accident, so each doubling of the text takes one off that number.
    """
    unit = thousands(words)
    mean, off = len(places) / unit, log2(unit)
    if len(places) - off <= mean:
        return mean
    return max(mean, max(bisect_left(places, at + 1000) - i for i, at in enumerate(places)) - off)


def _beginnings(word: str) -> list[str]:
    return [word[:size] for size in range(3, min(len(word), 12) + 1)]


def _met(text: str, known: set[str], most: int = 4) -> set[tuple[str, int]]:
    """Rules with ``known`` beginnings that the words of a text meet, for up to ``most`` times."""
    words, places = defaultdict(list), defaultdict(list)
    for at, word in enumerate(text.split()):
        words[word].append(at)
    for word, found in words.items():
        for beginning in _beginnings(word):
            if beginning in known:
                places[beginning] += found
    size = sum(map(len, words.values()))
    often = {b: most if len(p) >= most * thousands(size) else density(sorted(p), size) for b, p in places.items()}
    return {(b, k) for b, n in often.items() for k in range(1, most + 1) if n >= k}


def choose_rules(toxic: list[str], clean: list[str], scale: float) -> dict[tuple[str, int], float]:
    """Rules that explain the toxic texts, with how likely a text that meets each is toxic.

    The rule that tells most of the unexplained toxic texts from clean ones is
    taken, and so on, until every text is explained by two rules where it can
    be; beginnings that merely come along with toxic ones, as in copies of one
    text, are hardly ever taken. ``scale`` is how many clean texts each sampled
    one stands for.
    """
    least = max(2, 0.01 * len(toxic))
    common = Counter(b for text in toxic for b in {b for w in set(text.split()) for b in _beginnings(w)})
    common = {b for b, n in common.items() if n >= least}
    met = [_met(text, common) for text in toxic]
    in_toxic = Counter(rule for rules in met for rule in rules)
    usable = {rule for rule, n in in_toxic.items() if n >= least}
    in_clean = Counter(rule for text in clean for rule in _met(text, common) & usable)
    usable = {rule for rule in usable if in_clean[rule] * scale < 0.1 * in_toxic[rule]}
    left = [(rules & usable, 2) for rules in met]
    chosen: dict[tuple[str, int], float] = {}
    while counts := Counter(rule for rules, _ in left for rule in rules):
        rule = max(counts, key=lambda r: (counts[r] - 10 * in_clean[r] * scale, -r[1], len(r[0]), r[0]))
        if counts[rule] < least:
            break
        chosen[rule] = in_toxic[rule] / (in_toxic[rule] + in_clean[rule] * scale + 1.0)
        akin = {r for r in counts if r[0].startswith(rule[0]) or rule[0].startswith(r[0])}
        left = [(rules - akin, open_ - (rule in rules)) for rules, open_ in left]
        left = [(rules, open_) for rules, open_ in left if open_ and rules]
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 1500, most_bytes: int = 32_000_000) -> ToxicWords:
    """Fit on ``docs`` (doc_id, text): the character model on all rows, the rules on labelled ones.

    The rules come from about ``sample`` toxic and twice as many clean
    documents of ``labels`` (doc_id, label), picked by a hash of their ids. Of
    each kind, those that together hold more than ``most_bytes`` of text are
    left out, so the driver holds no more.
    """
    model = character_model(docs)
    sizes = {r.label: r.n for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    rates = {1: min(1.0, sample / max(sizes.get(1, 0), 1)), 0: min(1.0, 2 * sample / max(sizes.get(0, 0), 1))}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    picked = labels.where(draw < F.when(F.col("label") == 1, rates[1]).otherwise(rates[0]))

    @F.pandas_udf("string")
    def restored_words(texts: pd.Series) -> pd.Series:
        return pd.Series([" ".join(re.findall(r"[^\W\d_]+", restore(t, model))) for t in texts])

    sampled = docs.join(F.broadcast(picked), on="doc_id").select("doc_id", "label", restored_words("text").alias("words"))
    up_to = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    held = F.sum(F.octet_length("words")).over(up_to)
    rows = sampled.withColumn("held", held).where(F.col("held") <= most_bytes).select("label", "words").collect()
    texts = {label: [r.words for r in rows if r.label == label] for label in (0, 1)}
    return ToxicWords(choose_rules(texts[1], texts[0], rates[1] / rates[0]), model)


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score of every document: ``doc_id, held_out, score, predicted``.

    The toxic words are learned outside fold 1 of 3. NULL and empty texts score
    as texts without toxic words.
    """
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = one_label_per_document(corpus_table(spark, base_dir, "labels"), "toxic").where(fold("doc_id", 3) != 1)
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                         fit_toxicity(docs, labels).score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
