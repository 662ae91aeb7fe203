"""Token ids and decoded texts against the tokenizers library."""
import hashlib
import random
import struct
import unicodedata

import pytest
from tokenizers import Tokenizer

from tablewright.llm.bpe import WordEncoder, encode_texts, token_digests, vocabulary_path
from tablewright.sources.tables import read_table


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    with open(vocabulary_path(), encoding="utf-8") as file:
        return WordEncoder(file.read())


def check(encoder, library, texts):
    for text, ids in zip(texts, encoder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == want, repr(text[:200])
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_words_special_tokens_and_white_space(encoder, library):
    check(encoder, library, ["", " ", "Hello worlds' it's DON'T we'll 1234 x<|endoftext|>Y <|startoftext|><|endoftext|", "ΑΣ ΣΑΣ İstanbul ǅ ß ﬁ é Å",
                             "a" * 3000, "ab" * 999, "!?" * 500, "\x1c\x85​　x\x00y", "\U0001f600\U0001f468‍\U0001f469 日本語 हिन्दी"])


def test_random_letters(encoder, library):
    r = random.Random(5)
    check(encoder, library, [" ".join("".join(r.choice("aaeinrstthoulé's") for _ in range(r.randrange(1, 25))) for _ in range(60)) for _ in range(300)])


def test_every_assigned_character(encoder, library):
    """Each between letters, so that its class and its normal form show."""
    known = [chr(c) for c in range(0x2FFFF) if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) not in ("Cn", "Co")]
    check(encoder, library, ["x".join(known[i:i + 7]) for i in range(0, len(known), 7 * 5)])


def test_rows(spark):
    rows = [(1, "Hello there", "x"), (1, "Hello there", "x"), (None, None, None), (3, "", "y")]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, token_ids string"), decode=True).collect()
    assert sorted(((r.doc_id, r.token_ids, r.decoded_text) for r in got), key=str) == [
        (1, [3306, 997], "hello</w> there</w>"), (1, [3306, 997], "hello</w> there</w>"), (3, [], ""), (None, [], "")]
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_table(spark, data_dir, library):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, data_dir, "documents").collect()}
    got = token_digests(spark, data_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                                                                hashlib.sha256(decoded.encode()).hexdigest())
