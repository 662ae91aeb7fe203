"""Benchmark passages against a search for every window in every text."""
import hashlib
import random
import re

from tablewright.llm import decontaminate
from tablewright.sources.tables import read_table

DOCS = "doc_id long, text string, lang string"
ITEMS = "item_id long, text string"


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size=10):
    """(n_words, hit words, items) per document, by comparing every window everywhere."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out[doc] = (len(w), len(hit), sorted(found - {"None"}))
    return out


def found(spark, docs, items, **options):
    df = decontaminate.find_overlaps(spark.createDataFrame([(*d, None) for d in docs], DOCS), spark.createDataFrame(items, ITEMS), **options)
    return {r.doc_id: (r.overlap_words, r.n, r.overlap_items) for r in df.withColumn("n", decontaminate.hit_words()).collect()}


def random_case(seed):
    r = random.Random(seed)
    text = lambda n: " ".join(r.choice(["a", "B", "c", "é"]) for _ in range(n))
    items = [(i, text(r.choice([2, 4, 5, 7, 9]))) for i in range(8)] + [(8, None), (None, "a a a a b"), (3, text(6)), (9, "")]
    docs = [(i, text(r.randrange(60))) for i in range(60)] + [(60, None), (61, ""), (62, ", .")]
    return docs, items


def test_random_texts_match_brute_force(spark):
    for seed in range(3):
        docs, items = random_case(seed)
        assert found(spark, docs, items, window=5) == brute(docs, items, 5)


def test_items_in_several_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 40)
    docs, items = random_case(7)
    assert found(spark, docs, items, window=5) == brute(docs, items, 5)


def test_passages_in_several_blocks_have_their_places(spark, monkeypatch):
    """Equal to the search in one block, places in the text included."""
    docs, items = random_case(11)
    docs = [(i, t and f"Ünder, {t}. É {t}") for i, t in docs]
    search = lambda: {r.doc_id: r for r in decontaminate.find_overlaps(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, row string"),
                                                                      spark.createDataFrame(items + items, ITEMS), window=5).collect()}
    once = search()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 30)
    several = search()
    covered = lambda r: {w for h in r.overlap_hits for w in range(h.first, h.last + 1)}
    for doc, text in docs:
        assert covered(several[doc]) == covered(once[doc]) and several[doc].row == "x" and several[doc].overlap_items == once[doc].overlap_items
        for h in several[doc].overlap_hits:
            assert words(text[h.start:h.end]) == words(text)[h.first:h.last + 1]


def test_one_word_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 3)
    assert found(spark, [(1, "x Stop y go"), (2, "none"), (3, None)], [(4, "stop"), (5, "go"), (5, "go"), (6, "a b c")]) == {1: (4, 2, ["4", "5"]), 2: (1, 0, []), 3: (0, 0, [])}


def test_one_word_item_and_no_items(spark):
    assert found(spark, [(1, "x Stop y stop")], [(4, "stop")]) == {1: (4, 2, ["4"])}
    assert found(spark, [(1, "x y")], []) == {1: (2, 0, [])}


def test_cut_and_removed_documents(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Ünder the roof, {item}. And then some more words follow here until the end of it.", "x"), (2, f"{item}!", "x"),
            (3, "clean", "x"), (4, None, "x"), (5, "", "x"), (3, "clean", "x")]
    got = decontaminate.remove_overlaps(spark.createDataFrame(rows, "doc_id long, text string, overlap_hits string"),
                                        spark.createDataFrame([(1, item)], ITEMS))
    assert got.columns == ["doc_id", "text", "overlap_hits"]
    assert sorted(((r.doc_id, r.text, r.overlap_hits) for r in got.collect()), key=str) == [
        (1, "Ünder the roof, . And then some more words follow here until the end of it.", "x"), (3, "clean", "x"), (3, "clean", "x"),
        (4, None, "x"), (5, "", "x")]


def test_tables_match_brute_force(spark, data_dir):
    docs = [tuple(r) for r in read_table(spark, data_dir, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, data_dir, "benchmark").select("item_id", "text").collect()]
    want = brute(docs, items)
    got = decontaminate.benchmark_overlap(spark, data_dir).collect()
    assert len(got) == len(docs) and any(r.contaminated for r in got)
    for r in got:
        n, hit, own = want[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(own), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(own).encode()).hexdigest()
