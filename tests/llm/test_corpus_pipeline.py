"""Every stage takes odd rows, and the whole chain keeps clean documents."""
import corpus_pipeline
from tablewright.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_odd_rows(spark, data_dir):
    words = " ".join(f"word{i}" for i in range(50))
    # The password is made up for the test.
    rows = [(1, words, "en", "a", 1), (2, words + " more", "en", "a", 2), (2, words + " more", "en", "a", 2), (3, None, None, None, None), (4, "", "en", "b", 0),
            (5, "password = abcdefghijklmn", "en", "b", 25), (5, "password = abcdefghijklmn", "en", "b", 25)]
    for made in (rows, []):
        docs = spark.createDataFrame(made, DOCS)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, data_dir)
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept = {r.doc_id: r.text for r in docs.collect()}
        assert kept == ({1: words, 3: None, 4: "", 5: "[secret]"} if made else {})
        assert corpus_pipeline.tokenize(spark, docs, data_dir).count() == len(kept)


def test_different_texts_under_one_id(spark, data_dir):
    first, second = (" ".join(f"{word}{i}" for i in range(40)) for word in ("one", "two"))
    rows = [(6, first), (6, second), (6, first), (6, None), (7, second + " more"), (8, "alone"), (9, "twice"), (9, "twice"), (None, "a"), (None, "b")]
    docs = spark.createDataFrame([(i, text, "en", "a", 1) for i, text in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, data_dir).collect()]
    assert sorted(kept, key=str) == sorted([(6, first), (6, None), (7, second + " more"), (8, "alone"), (9, "twice"), (None, "a"), (None, "b")], key=str)


def test_whole_chain(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    total = read_table(spark, data_dir, "documents").count()
    assert result.columns == ["doc_id", "lang", "source", "token_ids"] and 0.8 * total < result.count() < total
