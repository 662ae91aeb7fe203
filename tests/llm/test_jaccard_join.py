"""Near-duplicate groups against a comparison of all pairs of small made-up collections."""
import random
import re

import pytest

from tablewright.llm.components import connected_components
from tablewright.llm.jaccard_join import similar_groups
from tablewright.llm.scratch import Scratch
from tablewright.sources.tables import read_table


def shingles(text, size=5):
    w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute(rows):
    """(set size, smallest linked id) per id, from all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for at, a in enumerate(ids):
        for b in ids[at + 1:]:
            same = len(sets[a] & sets[b])
            if same and 100 * same >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def groups(spark, rows):
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return {r.doc_id: (r.n_shingles, r.component_id) for r in got}


def edited(r, words, edits):
    words = list(words)
    for _ in range(edits):
        at = r.randrange(len(words))
        words[at:at + r.randrange(2)] = [f"new{r.randrange(9999)}"]
    return " ".join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_edited_copies_match_all_pairs(spark, seed):
    """Families of edited copies near the threshold, with passages that all documents share."""
    r = random.Random(seed)
    common = [f"c{i}" for i in range(30)]
    rows = []
    for family in range(8):
        base = common[:r.choice([0, 12, 30])] + [f"w{r.randrange(60)}" for _ in range(r.choice([6, 20, 60, 150]))]
        rows += [(1000 * seed + 37 * family + k, edited(r, base, r.randrange(max(2, len(base) // 15)))) for k in range(25)]
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "one two"), (5004, "One\ttwo "), (5005, "two one")]
    r.shuffle(rows)
    want = brute(rows)
    assert len({c for _, c in want.values()}) > 12 and groups(spark, rows) == want


def test_longer_versions_match_all_pairs(spark):
    """Texts whose only partner is the same text with more words at its end, down to a similarity of exactly 0.8."""
    rows = []
    for pair, (short, long) in enumerate([(9, 10), (44, 52), (104, 124), (104, 129), (104, 130)] * 12):
        words = [f"p{pair}w{i}" for i in range(long)]
        rows += [(2 * pair, " ".join(words[:short])), (2 * pair + 1, " ".join(words))]
    want = brute(rows)
    assert len({c for _, c in want.values()}) == 60 + 12 and groups(spark, rows) == want


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    got = similar_groups(spark.createDataFrame([(3, text), (3, text), (None, text), (None, "x y"), (7, text + " z")], "doc_id long, text string"))
    assert sorted(((r.doc_id, r.component_id) for r in got.collect()), key=str) == [(3, 3), (3, 3), (7, 3), (None, 3), (None, None)]
    assert groups(spark, []) == {}


def test_table_matches_all_pairs(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    assert groups(spark, [(r.doc_id, r.text) for r in docs.collect()]) == brute([(r.doc_id, r.text) for r in docs.collect()])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 80), (80, 90), (70, 70)], "a long, b long")
    got = {r.id: r.root for r in connected_components(links, Scratch(spark, "chain")).collect()}
    assert got == {i: 0 for i in range(41)} | {80: 80, 90: 80, 70: 70}
