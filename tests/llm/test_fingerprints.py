"""Anchors against a plain search, and likeness against the true overlap of texts."""
import random
from collections import Counter

from pyspark.sql import functions as F

from tablewright.llm.fingerprints import WINDOW, anchors, as_text, overlap


def read_back(written):
    """Hashes and places that a fingerprint holds."""
    found, at = [], 0
    for i in range(0, len(written), 9):
        at += int(written[i])
        found.append((int.from_bytes(bytes.fromhex(written[i + 1:i + 9]), "big", signed=True), at))
    return found


def test_anchors_are_windows_with_the_smallest_word_at_an_edge(spark):
    r = random.Random(3)
    texts = [" ".join(f"w{r.randrange(80)}" for _ in range(n)) for n in (4, 5, 40, 300)]
    words = sorted({w for t in texts for w in t.split(" ")})
    order = {x.w: x.h for x in spark.createDataFrame([(w,) for w in words], "w string").select("w", F.xxhash64("w").alias("h")).collect()}
    for row in spark.createDataFrame([(t,) for t in texts], "text string").select("text", anchors(F.col("text")).alias("a")).collect():
        h = [order[w] for w in row.text.split(" ")]
        closed = [i for i in range(len(h) - WINDOW + 1) if min(h[i:i + WINDOW]) in (h[i], h[i + WINDOW - 1])]
        assert [x.at for x in row.a] == (closed or [0])  # a text without any is one anchor


def test_shared_passages_have_the_same_anchors_in_other_places(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    one, two = (set(x.a) for x in spark.createDataFrame([(passage,), ("other words before it " + passage,)], "t string").select(anchors(F.col("t")).alias("a")).collect())
    assert {(h, at + 4) for h, at in one} <= two


def test_short_texts_differ_from_each_other_and_from_none(spark):
    texts = [" ".join(f"t{i}n{n}w{k}" for k in range(n)) for i in range(40) for n in (1, 3, 4, 5, 6)]
    prints = [tuple(h for h, _ in x.f) for x in spark.createDataFrame([(t,) for t in texts], "t string").select(anchors(F.col("t")).alias("f")).collect()]
    assert () not in prints and len(set(prints)) == len(texts)


def test_likeness(spark):
    r = random.Random(1)
    words = [f"w{r.randrange(10**6)}" for _ in range(3000)]
    base = " ".join(words)
    cases = [(base, base, 1.0), (base, " ".join(words[:2250] + [f"x{i}" for i in range(750)]), 0.6), (base, " ".join(f"y{i}" for i in range(900)), 0.0),
             ("", "", 1.0), (None, "", 1.0), ("", "a b", 0.0), ("a b", "a b", 1.0), ("a b", "a c", 0.0)]
    df = spark.createDataFrame(cases, "a string, b string, want double").select("want", anchors(F.col("a")).alias("a"), anchors(F.col("b")).alias("b"))
    for row in df.select("*", overlap(F.col("a"), F.col("b"))["likeness"].alias("got"), as_text(F.col("a")).alias("written")).collect():
        assert abs(row.got - row.want) <= (0.02 if row.want == 0.6 else 0), row
        assert read_back(row.written) == [tuple(x) for x in row.a]


def test_overlap_counts_all_anchors_and_finds_moved_passages(spark):
    """One changed sentence and one shared passage in long texts, against sets and a count of moves."""
    r = random.Random(5)
    long, other = ([f"{c}{r.randrange(5000)}" for _ in range(8000)] for c in "ab")
    changed = long[:4000] + [f"x{i}" for i in range(12)] + long[4012:]
    cases = [(long, changed), (long, other[:6000] + long[1000:1100] + other[6000:]), (long[3000:], long), (long, other), (long, long), (long, []), ([], []), (["a"], ["a"])]
    df = spark.createDataFrame([(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(cases)], "i int, a string, b string")
    df = df.select("i", anchors(F.col("a")).alias("a"), anchors(F.col("b")).alias("b"))
    got = {}
    for row in df.select("*", overlap(F.col("a"), F.col("b")).alias("got")).collect():
        a, b = ({h: at for h, at in reversed(x)} for x in (row.a, row.b))
        moves = Counter(b[h] - a[h] for h in a.keys() & b.keys())
        assert row.got.likeness == (len(a.keys() & b.keys()) / len(a.keys() | b.keys()) if a or b else 1)
        assert row.got.passage == max(moves.values(), default=0)
        got[row.i] = row.got
    assert 0.99 < got[0].likeness < 1 and got[1].passage > 20 and got[3].passage == 0
