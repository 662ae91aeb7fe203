"""Byte-pair encoding and decoding with a public vocabulary of word-final tokens.

The text is normalised and cut into words as the vocabulary file states; each distinct word of a
batch is then encoded once. Sorted, the words are a trie in depth-first order: a stack holds, for
every prefix of the current word, the last token of that prefix's encoding, and the next word
starts from the prefix that both share. The last token of a longer prefix follows from the ones
before it: it is the only token that ends there and that no merge joins with the token before it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.tables import read_table

#: Characters of words whose encoding is kept for the next texts of a task.
KEPT_CHARS = 2_000_000
#: Pairs of tokens for which it is remembered whether a merge joins them.
KEPT_PAIRS = 500_000
#: Characters of text encoded at a time; a longer text is taken alone.
PIECE_CHARS = 1 << 21
NEVER = 1 << 60


def _byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is visible, else the next free one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b if b in visible else next(free)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with the vocabulary in the text of a tokenizer file."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        model = file["model"]
        steps = [x["type"] for x in file["normalizer"]["normalizers"]]
        split, as_bytes = file["pre_tokenizer"]["pretokenizers"]
        if (model["type"], steps, as_bytes["type"], file["decoder"]) != ("BPE", ["NFC", "Replace", "Lowercase"], "ByteLevel", None) or not model["end_of_word_suffix"]:
            raise ValueError("not a lower-case BPE vocabulary with word-final tokens")
        self.end = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.names = {i: t for t, i in (self.vocabulary | self.special).items()}
        self.to_characters = str.maketrans(dict(enumerate(_byte_characters())))
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = self.vocabulary
        #: Rank of the merge that joins two tokens, and the two parts of each merged token.
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for (a, b), rank in self.ranks.items():
            self.parts.setdefault(ids[self.names[a] + self.names[b]], (a, b, rank))
        self.edges: tuple[dict[int, list[tuple[int, int]]], ...] = ({}, {})
        self.whole = {t: i for t, i in ids.items() if i not in self.parts or self._meets(*self.parts[i][:2]) == self.parts[i][:2]}
        #: Every ending of a token; the search for the last token stops where none fits.
        self.endings = {t[i:] for t in self.whole for i in range(len(t.removesuffix(self.end)))}
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.kept = 0

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at the left (0) or right (1) edge of a token while it is built up from
        single characters, each with the rank of the merge that takes it up."""
        if (edge := self.edges[side].get(token)) is None:
            edge, taken, part = [], NEVER, token
            while True:
                edge.append((part, taken))
                if part not in self.parts:
                    break
                taken = self.parts[part][2]
                part = self.parts[part][side]
            edge.reverse()
            self.edges[side][token] = edge
        return edge

    def _meets(self, left: int, right: int) -> tuple[int, int] | None:
        """The first pieces that a merge joins across the border of two neighbouring tokens.

        Merges run by rank, leftmost first among equals. A joining merge happens if it comes
        before either piece at the border is taken up by its own token.
        """
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_taken), (y, y_taken) = a[i], b[j]
            rank = self.ranks.get((x, y), NEVER)
            if rank < x_taken and rank <= y_taken and rank < NEVER:
                return x, y
            if x_taken == y_taken == NEVER:
                return None
            if x_taken <= y_taken:
                i += 1
            else:
                j += 1

    def _stays_apart(self, left: int, right: int) -> bool:
        if (apart := self.apart.get((left, right))) is None:
            if len(self.apart) > KEPT_PAIRS:
                self.apart.clear()
            apart = self.apart[left, right] = self._meets(left, right) is None
        return apart

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of every distinct word, as 32-bit integers."""
        out, before = {}, ""
        last: list[tuple[int, int]] = [(-1, 0)]  # by prefix length: last token of its encoding, and the token's length
        spelled = sorted((w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.to_characters), w) for w in words)
        for word, written in spelled:
            shared = len(os.path.commonprefix((before, word)))
            del last[min(shared, len(word) - 1) + 1:]
            for end in range(len(last), len(word)):
                last.append(self._last(word, end, "", last))
            ids, (token, length) = array("I"), self._last(word, len(word), self.end, last)
            at = len(word)
            while token >= 0:
                ids.append(token)
                at -= length
                token, length = last[at]
            ids.reverse()
            out[written] = ids.tobytes()
            before = word[:-1]
        return out

    def _last(self, word: str, end: int, suffix: str, last: list[tuple[int, int]]) -> tuple[int, int]:
        """The last token of the encoding of ``word[:end]``, and its length."""
        for start in range(end - 1, -1, -1):
            ending = word[start:end] + suffix
            if ending not in self.endings:
                break
            token = self.whole.get(ending)
            if token is not None and (not start or self._stays_apart(last[start][0], token)):
                return token, end - start
        raise ValueError("a character is missing from the vocabulary")

    def _words(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # sigma has no final form here
        return self.pattern.findall(text.lower())

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text, as 32-bit integers; null is empty."""
        at = 0
        while at < len(texts):
            piece, size = [], 0
            while at < len(texts) and (not piece or size + len(texts[at] or "") <= PIECE_CHARS):
                text = texts[at] or ""
                special = self.specials and any(s in text for s in self.special)
                parts = self.specials.split(text) if special else [text]
                piece.append([(p, None) if i % 2 else (p, self._words(p)) for i, p in enumerate(parts)])
                size += len(text)
                at += 1
            words = {w for doc in piece for _, found in doc if found for w in found}
            if self.kept > KEPT_CHARS:
                self.known, self.kept = {}, 0
            new = words.difference(self.known)
            self.known.update(self.encode_words(new))
            self.kept += sum(map(len, new))
            for doc in piece:
                yield b"".join(b"".join(map(self.known.__getitem__, found)) if found is not None else array("I", [self.special[p]]).tobytes() for p, found in doc)

    def decode(self, ids: bytes) -> str:
        """The tokens as text, set apart by spaces, special ones included."""
        return " ".join(map(self.names.__getitem__, array("I", ids)))


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, text: str = "text", vocabulary: str | None = None, decode: bool = False, packed: bool = False) -> DataFrame:
    """``docs`` without ``text`` and with ``token_ids``: an array of int, or if ``packed`` one
    binary value of little-endian 32-bit integers. ``decode`` adds ``decoded_text``, decoded from
    those ids.

    A null or empty text has no tokens. Every row is encoded by itself, so repeated rows get
    equal results. Columns of ``docs`` named like the added ones are replaced. ``vocabulary`` is
    the path of a tokenizer file on the machine that plans the job.
    """
    with open(vocabulary or vocabulary_path(), encoding="utf-8") as file:
        definition = file.read()
    added = [T.StructField("token_ids", T.BinaryType() if packed else T.ArrayType(T.IntegerType()))] + [T.StructField("decoded_text", T.StringType())] * decode
    kept = [c for c in docs.columns if c not in {text, *(f.name for f in added)}]
    rows = docs.select(F.col(text).alias("_text"), *kept)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        for batch in batches:
            at = 0
            while at < len(batch):  # ids and decoded text take several times the room of the text
                part = batch.slice(at, max(1, sum(1 for _ in _fitting(batch.column(0), at))))
                ids = list(encoder.encode(part.column(0).to_pylist()))
                new = [pa.array(ids, pa.binary()) if packed else _lists(ids)] + ([pa.array(map(encoder.decode, ids), pa.string())] if decode else [])
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *new], names=[*kept, *(f.name for f in added)])
                at += len(part)

    return rows.mapInArrow(encode, T.StructType([*(docs.schema[c] for c in kept), *added]))


def _lists(ids: list[bytes]) -> pa.ListArray:
    """The 32-bit integers of each value (all below 2**31)."""
    bounds = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _fitting(texts: pa.Array, at: int) -> Iterator[int]:
    """Rows from ``at`` on whose texts together have at most ``PIECE_CHARS`` bytes."""
    size = 0
    while at < len(texts):
        size += len(texts[at].as_buffer() or b"") if texts[at].is_valid else 0
        if size > PIECE_CHARS:
            return
        yield at
        at += 1


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    docs = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), decode=True, packed=True)
    return docs.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded_text", 256).alias("decoded_sha256"))
