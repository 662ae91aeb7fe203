"""Shards fit their limit, split no further than needed and hold every row once."""
from collections import defaultdict

from tablewright.llm.sharding import assign_shards, document_shards

DOCS = "doc_id long, text string"


def shards(rows):
    out = defaultdict(int)
    for r in rows:
        out[r.shard] += r.n_bytes
    return out


def check(rows, limit):
    sizes = shards(rows)
    assert all(sizes[r.shard] == r.shard_bytes for r in rows)
    names = [(int(s.split("-")[0]), s.split("-")[1]) for s in sizes]
    bits = sorted(b if n else "" for n, b in names)
    assert all(not b.startswith(a) for a, b in zip(bits, bits[1:]))  # no shard lies inside another
    return sizes


def test_hot_key_and_large_text(spark):
    rows = [(7, f"text {i} " * 20) for i in range(600)] + [(i, "x" * (i % 50)) for i in range(600)] + [(9999, "y" * 30_000), (None, None), (1, "")]
    got = assign_shards(spark.createDataFrame(rows, DOCS), max_bytes=5000).collect()
    sizes = check(got, 5000)
    assert len(got) == len(rows) and sum(s > 5000 for s in sizes.values()) == 1
    large = next(r for r in got if r.n_bytes == 30_000)
    assert sum(r.n_bytes for r in got if r.shard == large.shard) == 30_000
    # Two neighbours that would fit together were not split, except at the first directory.
    first = (sum(sizes.values()) // 5000).bit_length() - 1
    for name, size in sizes.items():
        depth, prefix = int(name.split("-")[0]), name.split("-")[1]
        if depth > first:
            parent = sum(s for n, s in sizes.items() if n.split("-")[1].startswith(prefix[:-1]))
            assert parent > 5000


def test_empty_and_repeated(spark):
    assert assign_shards(spark.createDataFrame([], DOCS)).count() == 0
    got = assign_shards(spark.createDataFrame([(1, "abcdef")] * 5, DOCS), max_bytes=10).collect()
    assert len(got) == 5 and len(shards(got)) == 1


def test_table(spark, data_dir):
    got = document_shards(spark, data_dir).collect()
    assert len(got) == 200 and len(shards(got)) == 1
