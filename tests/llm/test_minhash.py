"""Near-duplicate groups from signatures against a comparison of all pairs of small made-up collections."""
import random
import re

import numpy as np
import pytest

from tablewright.llm import minhash
from tablewright.sources.tables import read_table

DOCS = "doc_id long, text string, kept string"


def plain(rows, size=4):
    """``(doc_id, set size, smallest linked id, kept)`` of each row ``(doc_id, text)``, from all pairs."""
    sets = []
    for _, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            same = len(sets[a] & sets[b])
            if group[a] != group[b] and same and 100 * same >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc), doc)
    return sorted((doc, len(s), least[g], doc == least[g]) for (doc, _), s, g in zip(rows, sets, group))


def groups(spark, rows):
    got = minhash.near_duplicate_groups(spark.createDataFrame([(*r, "own") for r in rows], DOCS))
    return sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got.collect())


def edited(r, words, edits):
    words = list(words)
    for _ in range(edits):
        at = r.randrange(len(words))
        words[at:at + r.randrange(2)] = [f"new{r.randrange(9999)}"]
    return " ".join(words)


def test_families_match_all_pairs(spark):
    """Edited copies near the threshold, longer versions down to exactly 0.8, and passages that all documents share."""
    r = random.Random(11)
    common, rows = [f"c{i}" for i in range(30)], []
    for family in range(10):
        base = common[:r.choice([0, 12, 30])] + [f"w{r.randrange(60)}" for _ in range(r.choice([6, 20, 60, 150]))]
        rows += [(100 * family + k, edited(r, base, r.randrange(max(2, len(base) // 15)))) for k in range(30)]
    for pair, (short, long) in enumerate([(7, 8), (43, 53), (103, 128), (103, 129)] * 5):
        words = [f"p{pair}w{i}" for i in range(long)]
        rows += [(5000 + 2 * pair, " ".join(words[:short])), (5001 + 2 * pair, " ".join(words))]
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, "one two"), (9004, "One\ttwo "), (9005, "two one"), (3, rows[40][1]), (9003, "one two"), (9006, "x " * 9000)]
    r.shuffle(rows)
    want = plain(rows)
    assert len({c for *_, c, _ in want}) > 30 and groups(spark, rows) == want


def test_large_family_is_compared_in_proportion_to_its_size(spark, monkeypatch):
    """Made-up versions of one text, about half of them too far from it: nearly all pairs are alike, but less than 0.8."""
    r, compared, likely = random.Random(5), [], minhash._likely

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return likely(pairs, *rest)

    monkeypatch.setattr(minhash, "_likely", counted)
    base = [f"w{i}" for i in range(150)]
    rows = [(k, edited(r, base, r.randrange(12))) for k in range(600)]
    want = plain(rows)
    assert 100 < len({c for *_, c, _ in want}) < 500 and groups(spark, rows) == want
    assert sum(compared) < 10 * len(rows)


def test_missing_ids_and_empty_table(spark):
    got = minhash.near_duplicate_groups(spark.createDataFrame([(None, "a b", ""), (4, "a b", ""), (None, "c", ""), (None, None, "")], DOCS)).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == [(4, 4, True), (None, 4, False), (None, None, True), (None, None, True)]
    assert groups(spark, []) == []


def test_table_matches_all_pairs(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, data_dir, "documents").collect()]
    assert [tuple(r) for r in minhash.distinct_documents(spark, data_dir).orderBy("doc_id").collect()] == plain(rows)


@pytest.mark.parametrize("alike", [0.5, 0.8, 0.95])
def test_signatures_agree_as_often_as_sets_do(alike):
    r = np.random.default_rng(5)
    shares = []
    for _ in range(60):
        words = r.integers(0, 1 << 63, 200, dtype=np.uint64)
        inner = int(200 * alike)
        a, b = words[:inner + (200 - inner) // 2], np.concatenate([words[:inner], words[inner + (200 - inner) // 2:]])
        one, two = minhash.signatures([np.sort(a), np.sort(b)])
        shares.append((one == two).mean())
    assert abs(np.mean(shares) - alike) < 0.02


def test_pairs_at_the_threshold_are_hardly_ever_dropped():
    least = minhash.least_agreements(80)
    agreed = np.random.default_rng(3).random((200_000, minhash.COMPARED)) < 0.8
    for look, needed in enumerate(least, 1):
        assert (agreed[:, :look * minhash.BATCH].sum(1) >= needed).all()
    assert least[-1] > 0.5 * minhash.COMPARED
