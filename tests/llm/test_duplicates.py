"""Line repeats and near-duplicate groups against brute force over small made-up corpora."""

import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from bedside.llm.components import connected_components
from bedside.llm.lines import repeated_lines, without_repeated_lines
from bedside.llm.simhash import document_near_duplicates, fingerprint, keep_one_per_group, near_duplicate_groups


def _within_one(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _repeats(docs, edited_from):
    lines = [(d, i, x) for d, t in docs for i, x in enumerate((t or "").split("\n")) if x.strip()]
    first, found = {}, {}
    for d, i, line in sorted(lines, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        if line in first:
            found[d, i] = (0, *first[line])
            continue
        near = next((place for other, place in first.items() if min(len(other), len(line)) >= edited_from
                     and _within_one(other, line)), None)
        first[line] = (d, i)
        if near:
            found[d, i] = (1, *near)
    return found


@pytest.mark.parametrize("edited_from", [1, 5])
def test_line_repeats_match_brute_force(spark, edited_from):
    rng = random.Random(2)
    base = ["".join(rng.choices("abñ ", k=rng.choice([1, 2, 3, 5, 8, 40, 2100]))) for _ in range(40)]
    docs = []
    for d in range(250):
        lines = []
        for _ in range(rng.randint(0, 4)):
            line = list(rng.choice(base))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(line) + 1)
                line[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "ñ"])
            lines.append("".join(line))
        docs.append((d, "\n".join(lines)))
    docs += [(1000, None), (1001, ""), (None, "ab\nab\n\n \n"), (1002, "\t\r\n\t\r\n")]
    tables = spark.catalog.listTables()
    rows = repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), edited_from).collect()
    assert spark.catalog.listTables() == tables
    expected = _repeats(docs, edited_from)
    assert {(r.doc_id, r.line_no): (r.edits, r.kept_doc_id, r.kept_line_no) for r in rows} == expected
    assert {e[0] for e in expected.values()} == {0, 1}


def test_texts_lose_their_repeated_lines(spark):
    texts = ["one line of some length\nother\ntotal 10", "one lime of some length\nown words\ntotal 11", None, "other"]
    docs = spark.createDataFrame([(i, t, -i, "g") for i, t in enumerate(texts)], "doc_id long, text string, id long, gone string")
    got = {r.doc_id: (r.text, r.id, r.gone) for r in without_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0, "g"), 1: ("own words\ntotal 11", -1, "g"), 2: (None, -2, "g"), 3: ("", -3, "g")}


def _plain_fingerprint(text, words=3):
    parts = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not parts:
        return 0
    shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "a B", "É é a b c", "x y z " * 9000, "the cat sat on the mat " * 3])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text and text.encode()) % (1 << 64) == _plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("crowd", [0, 400])
def test_groups_match_all_pairs(spark, distance, crowd):
    rng = random.Random(distance)
    prints = {0, -1}
    while len(prints) < 300:
        prints.add(random.Random(rng.random()).getrandbits(64) - (1 << 63))
    for p in rng.sample(sorted(prints), 60):
        for _ in range(3):
            p ^= 1 << rng.randrange(63)
            prints.add(p)
    # Many fingerprints that share most of their bits meet in one value of every partition.
    prints |= {(1 << 40) | rng.getrandbits(7) << 3 for _ in range(crowd)}
    prints = sorted(prints)
    root = {p: p for p in prints}
    for p in prints:
        for q in prints:
            if q < p and ((p ^ q) % (1 << 64)).bit_count() <= distance and root[p] != root[q]:
                old, new = sorted((root[p], root[q]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    members = defaultdict(list)
    for doc, p in enumerate(prints):
        members[root[p]].append(doc)
    df = spark.createDataFrame(list(enumerate(prints)), "doc_id long, print long")
    got = {r.print: r.component_id for r in near_duplicate_groups(df, distance).collect()}
    assert got == {p: min(members[root[p]]) for p in prints}


def test_every_group_keeps_one_row_whatever_its_ids(spark, prose):
    rng = random.Random(12)
    texts = [prose(rng, "the an on er ing th ed and", 40) for _ in range(12)]
    # Groups without ids, groups that share their smallest id, and a group with and without ids.
    rows = [(None, t) for t in texts[:6]] + [(None, texts[0])] + [(7, t) for t in texts[6:10]]
    rows += [(8, texts[6]), (9, texts[7]), (None, texts[10]), (20, texts[10]), (21, texts[10]), (7, texts[11])]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    ids = {r.text: r.doc_id for r in kept}
    assert [ids[t] for t in texts] == [None] * 6 + [7] * 4 + [20, 7]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100), (200, 201), (201, 200)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).groupBy("component").count().collect()
    assert {r.component: r["count"] for r in got} == {0: 61, 100: 1, 200: 2}


def test_odd_documents(spark, odd_documents, no_documents, save):
    rows = document_near_duplicates(spark, save(documents=odd_documents)).collect()
    assert len(rows) == odd_documents.count()
    zero = {r.component_id for r in rows if r.fingerprint == "0" * 16}
    assert zero == {0}
    kept = keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect() if r.doc_id is not None) == sorted(
        {r.component_id for r in rows if r.component_id is not None})
    assert keep_one_per_group(no_documents).count() == 0 and repeated_lines(no_documents).count() == 0
    assert repeated_lines(odd_documents).where(F.col("edits") == 0).count() == 1
