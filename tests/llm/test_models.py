"""Toxicity, quality and language models on small made-up collections and on held-out rows."""
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import labelled, language_id, quality, toxicity
from tablewright.sources.tables import read_table


def segments_by_definition(scores):
    """Maximal segments found by taking the best one and searching left and right of it."""
    best = None
    for i in range(len(scores)):
        for j in range(i, len(scores)):
            s = sum(scores[i:j + 1])
            if s > 0 and (best is None or s > best[2]):
                best = (i, j, s)
    if best is None:
        return []
    i, j, _ = best
    right = [(a + j + 1, b + j + 1, s) for a, b, s in segments_by_definition(scores[j + 1:])]
    return segments_by_definition(scores[:i]) + [best] + right


def test_maximal_segments():
    r = random.Random(4)
    for _ in range(150):
        scores = [r.choice([-1, 1]) * (2.0 ** -r.randrange(1, 5) + r.random()) for _ in range(r.randrange(14))]
        got = toxicity.maximal_segments(np.array(scores))
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in segments_by_definition(scores)]


def held_out(spark, data_dir, query, label):
    rows = query(spark, data_dir).join(read_table(spark, data_dir, "labels"), "doc_id").where(F.col("held_out") & F.col(label).isNotNull())
    return [(r.score, r.predicted, r[label]) for r in rows.collect()]


@pytest.mark.parametrize("query, label, least", [(toxicity.document_toxicity, "toxic", 0.93), (quality.document_quality, "quality", 0.96)])
def test_held_out_accuracy(spark, data_dir, query, label, least):
    rows = held_out(spark, data_dir.replace("sf0.001", "sf0.1"), query, label)
    assert all(0 <= s <= 1 for s, *_ in rows)
    assert np.mean([p == y for _, p, y in rows]) >= least
    assert np.mean([s for s, _, y in rows if y]) > np.mean([s for s, _, y in rows if not y]) + 0.3


def test_toxic_passage_has_its_place(spark):
    """The insults are made up for the test."""
    r = random.Random(2)
    plain = lambda n: " ".join(f"wörd{r.randrange(40)}" for _ in range(n))
    texts = [(plain(50), 0) for _ in range(200)] + [(f"{plain(20)} you grumblewit snorkface {plain(20)}", 1) for _ in range(60)]
    model = toxicity.fit(spark.createDataFrame(texts, "text string, label int"))
    rows = [(1, f"{plain(30)} you grumblewit snorkface {plain(9)}", "x"), (2, plain(60), "x"), (3, None, "x"), (3, "", "x")]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxicity string"), model).collect()
    assert got[0].toxicity > 0.5 > max(r.toxicity for r in got[1:]) and not any(r.toxic_passages for r in got[1:])
    start, end, _ = got[0].toxic_passages[0]
    assert rows[0][1][start:end] == "you grumblewit snorkface"


def test_quality_by_words_alone(spark):
    """Good and bad texts are made up of the same letters in words of the same lengths."""
    r = random.Random(5)
    said = {1: ["listen", "night", "state", "below"], 0: ["silent", "thing", "taste", "elbow"]}
    text = lambda label: " ".join(r.choice(said[label] if r.random() < 0.4 else ["one", "of", "many"]) for _ in range(30))
    model = quality.fit(spark.createDataFrame([(text(i % 2), i % 2) for i in range(400)], "text string, label int"))
    fresh = [(i, text(i % 2)) for i in range(100)] + [(100, None), (101, "")]
    got = {x.doc_id: x.quality for x in quality.score_quality(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()}
    assert np.mean([(got[i] >= quality.CUT) == i % 2 for i in range(100)]) > 0.95 and got[100] == got[101]


def test_all_pairs_count(spark):
    """Slopes from the spread of worths against those of every pair of a good and a bad text; the features are made up."""
    r = np.random.default_rng(6)
    x, label = r.normal(size=(60, 3)), np.arange(60) % 3 // 2
    rows = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, label)], "x array<double>, label int")
    w, pairs = np.array([0.5, -1.0, 0.2]), (x[label == 1][:, None] - x[label == 0]).reshape(-1, 3)
    p = 1 / (1 + np.exp(pairs @ w))
    gradient, curvature = quality._pair_slopes(rows, np.zeros(3), np.ones(3), w, np.array([40, 20]))
    assert np.allclose(gradient, -(pairs * p[:, None]).mean(0), atol=2e-3)
    assert np.allclose(curvature, (pairs * (p * (1 - p))[:, None]).T @ pairs / len(pairs), atol=3e-2)


def test_every_labelled_text_is_learned_from(spark):
    ids = spark.range(30_000).select(F.col("id").alias("doc_id"))
    texts = labelled.training_texts(ids.withColumn("text", F.lit("a")), ids.withColumn("quality", F.lit(1)), "quality")
    assert texts.count() == 30_000


def test_word_evidence_by_definition(spark):
    texts = [("a b b", 1), ("A c", 1), ("b c", 0), ("b d", 0), ("b", 0), ("", 0)]
    counts = labelled.word_counts(spark.createDataFrame(texts, "text string, label int"), [0, 1])
    have = lambda w, label: sum(w in t.lower().split() for t, y in texts if y == label)
    total = [sum(have(w, y) for w in "abcd") for y in (0, 1)]
    share = [(t + 1) / (sum(total) + 2) for t in total]
    gain = lambda w: np.log((have(w, 1) / share[1] + quality.DOUBT) / (have(w, 0) / share[0] + quality.DOUBT))
    got = quality.word_evidence(pa.array(["a b, B d", None, "new", "c"]), quality.word_gains(counts))
    assert np.allclose(got, [(gain("a") + 2 * gain("b") + gain("d")) / 4, 0, 0, gain("c")], atol=1e-5)


@pytest.mark.parametrize("module", [toxicity, quality])
def test_one_kind_of_label_or_none(spark, module):
    score = toxicity.score_toxicity if module is toxicity else quality.score_quality
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for rows in ([], [("a", 1)]):
        assert score(docs, module.fit(spark.createDataFrame(rows, "text string, label int"))).count() == 2


def test_training_rows_are_bounded(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(50)], "doc_id long, toxic int")
    assert labelled.training_texts(docs, labels, "toxic", max_rows=7).count() == 7


def test_evidence_of_short_texts(spark):
    """Known words decide; a text without any follows its declaration and its host."""
    word = {"en": "the and of", "fr": "le et une"}
    rows = [(i, word[c] + f" w{i}", c, f"www.{c}.example") for i in range(60) for c in ("en", "fr")]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)] + [(900, "le et une", "en", None), (901, "", "fr", None), (902, None, None, "www.fr.example"), (902, None, None, "www.fr.example")]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == 123 and [got[i].language for i in (900, 901, 902)] == ["fr"] * 3 and got[902].accepted
    nothing = spark.createDataFrame([(1, "a", None, None)], "doc_id long, text string, lang string, source string")
    assert [r.accepted for r in language_id.identify_languages(nothing).collect()] == [False]


def test_every_declared_language_is_known(spark):
    """Seventy made-up languages, from 4 to 73 texts each, with a few words that all of them use."""
    codes = [f"{a}{b}" for a in "abcdefg" for b in "qrstuvwxyz"]
    rows = [(c, " ".join(f"{c}{(7 * i + k) % 20}" for k in range(6)) + " radio 2000") for at, c in enumerate(codes) for i in range(at + 4)]
    rows = [(i, text, c, "mixed") for i, (c, text) in enumerate(rows)] + [(10**6 + i, f"{c}1 {c}3 {c}4 {c}9 radio", None, None) for i, c in enumerate(codes)]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i].language == c and got[i].accepted for i, _, c, _ in rows if c)
    assert [got[10**6 + i].language for i in range(len(codes))] == codes


def test_pages_by_markup_address_and_text(spark, data_dir):
    folder = data_dir.replace("sf0.001", "sf0.01")
    pages = language_id.page_evidence(read_table(spark, folder, "pages"))
    got = language_id.page_languages(spark, folder).join(pages.select("page_id", "lang"), "page_id").collect()
    assert np.mean([r.language == r.lang for r in got if r.lang]) > 0.9
