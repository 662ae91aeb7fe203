"""Resampling against a plain version of the same formulas."""
import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tablewright.llm import importance
from tablewright.sources.tables import read_table

DOCS = "doc_id long, text string, score string"


def plain(docs, target):
    """``(n_features, weight, score, rank)`` by row of ``docs``, rows ``(doc_id, text)``."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    buckets = lambda w: [zlib.crc32(x.encode()) % 10000 for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]
    s, t = (Counter(b for text in texts for b in buckets(words(text))) for texts in ([x for _, x in docs], target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    out, fit = [], []
    for i, (doc, text) in enumerate(docs):
        own = buckets(words(text))
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
        if len(words(text)) >= 20:
            fit.append(i)
    for rank, i in enumerate(sorted(fit, key=lambda i: (-out[i][3], docs[i][0]))[:25 * len(fit) // 100], 1):
        out[i][4] = rank
    return [tuple(x) for x in out]


def test_small_collection(spark, monkeypatch):
    monkeypatch.setattr(importance, "PIECE_BYTES", 300)
    texts = [" ".join(f"W{(i * k) % 11}é-x{k % 3}" for k in range(i)) for i in range(40)]
    docs = [*enumerate(texts), (7, texts[30]), (90, None), (91, ""), (92, "...!"), (93, "\x00a b\x7fc"), (94, "x " * 5000)]
    target = ["w1é x1 W2é", None, "  a b"]
    for made, aimed in ((docs, target), (docs, []), ([], target)):
        got = importance.resample(spark.createDataFrame([(*r, "own") for r in made], DOCS), spark.createDataFrame([(x,) for x in aimed], "text string"))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(plain(made, aimed), key=str)
    assert importance.resample(spark.createDataFrame([(None, texts[30], "")] * 8, DOCS), spark.createDataFrame([], "text string")).where("rank is not null").count() == 2


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_documents(spark, data_dir, folder):
    data_dir = data_dir.replace("sf0.001", folder)
    docs = [(r.doc_id, r.text) for r in read_table(spark, data_dir, "documents").collect()]
    want = plain(docs, [r.text for r in read_table(spark, data_dir, "benchmark").collect()])
    assert sorted(map(tuple, importance.documents_like_benchmark(spark, data_dir).collect())) == sorted(want)
