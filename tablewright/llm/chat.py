"""Conversations as packed prefix trees.

Many conversations begin alike. Sorted by their turns, those that share first turns are neighbours,
so one pass writes each shared turn once, depth first, as marked text and as tokens. Every written
turn carries the position that its first token has in the conversation and the stretches of tokens
before it that belong to its own conversation, which is what attention may see. The text can be read
back exactly, which the tokens of a lower-case vocabulary cannot. A pack is bounded; turns shared by
more conversations than fit in one pack are written once in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.bpe import WordEncoder, vocabulary_path

#: Characters and conversations after which a pack ends.
PACK_CHARS, PACK_CONVERSATIONS = 1 << 20, 5000
#: The role whose texts are learned.
LEARNED = "assistant"

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
TURN = pa.struct([("parent", pa.int32()), ("written", SPAN), ("said", SPAN), ("tokens", SPAN), ("learned", SPAN), ("position", pa.int64()), ("sees", pa.list_(SPAN))])
CONVERSATION = pa.struct([("conv_id", pa.int64()), ("last", pa.int32())])
_SPAN = "struct<start: bigint, end: bigint>"
#: A pack: its marked text and its tokens; for each turn the turn before it (-1: none), where it and what it says are in the
#: text, its tokens and those to learn (null: none), the position of the first, and the earlier tokens that it may see; and
#: the last turn of every conversation.
PACKED = f"""text string, token_ids array<int>, turns array<struct<parent: int, written: {_SPAN}, said: {_SPAN}, tokens: {_SPAN}, learned: {_SPAN},
    position: bigint, sees: array<{_SPAN}>>>, conversations array<struct<conv_id: bigint, last: int>>"""


def escape(text: str) -> str:
    """``text`` without the characters that open and close a mark."""
    return text.replace("\\", "\\\\").replace("<", "\\l").replace(">", "\\g")


def unescape(text: str) -> str:
    out = text.split("\\\\")
    return "\\".join(part.replace("\\l", "<").replace("\\g", ">") for part in out)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where its text begins and ends in it."""
    head, body = f"<turn {escape(role)}>", escape(text)
    return f"{head}{body}</turn>", len(head), len(head) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split("</turn>")[:-1]:
        head, _, body = part.partition(">")
        turns.append((unescape(head.removeprefix("<turn ")), unescape(body)))
    return turns


class _Pack:
    """The tree being written; ``path`` holds the turns of the last conversation."""

    def __init__(self):
        self.pieces: list[str] = []
        self.size = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conversation: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            written, low, high = format_turn(role, text)
            parent = self.path[-1][1] if self.path else -1
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"parent": parent, "written": _span(self.size, len(written)), "said": _span(self.size + low, high - low), "learned": role == LEARNED})
            self.pieces += written[:low], written[low:high], written[high:]
            self.size += len(written)
        self.conversations.append({"conv_id": conversation, "last": self.path[-1][1]})

    def batch(self, encoder: WordEncoder) -> pa.RecordBatch:
        """The pack as one row. Marks and texts are encoded apart, so that no token reaches over the border."""
        ids = list(encoder.encode(self.pieces))
        at = 0
        for number, turn in enumerate(self.turns):
            mark, said, end = (len(x) // 4 for x in ids[3 * number:3 * number + 3])
            turn["tokens"] = _span(at, mark + said + end)
            turn["learned"] = _span(at + mark, said) if turn["learned"] else None
            turn["position"], turn["sees"] = 0, []
            if turn["parent"] >= 0:
                above = self.turns[turn["parent"]]
                turn["position"] = above["position"] + above["tokens"]["end"] - above["tokens"]["start"]
                turn["sees"] = _seen_after(above)
            at += mark + said + end
        tokens = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return pa.RecordBatch.from_arrays([pa.array(["".join(self.pieces)]), pa.ListArray.from_arrays(pa.array([0, at], pa.int32()), tokens),
                                           pa.array([self.turns], pa.list_(TURN)), pa.array([self.conversations], pa.list_(CONVERSATION))],
                                          names=["text", "token_ids", "turns", "conversations"])


def _span(start: int, size: int) -> dict[str, int]:
    return {"start": start, "end": start + size}


def _seen_after(turn: dict) -> list[dict[str, int]]:
    """What the next turn sees: what ``turn`` sees, and its own tokens."""
    sees, own = list(turn["sees"]), turn["tokens"]
    if sees and sees[-1]["end"] == own["start"]:
        own = {"start": sees.pop()["start"], "end": own["end"]}
    return [*sees, own]


def pack_conversations(rows: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack rows ``(conv_id, turn, role, text)`` into prefix trees, see ``PACKED``.

    Turns go by ``turn``, a null one first, then by role and text; null roles and texts are empty.
    Every row is a turn, repeated rows too. Other columns are left out. A conversation is held
    whole by one task, and nothing larger. ``vocabulary`` is the path of a tokenizer file on the
    machine that plans the job.
    """
    with open(vocabulary or vocabulary_path(), encoding="utf-8") as file:
        definition = file.read()
    turns = rows.select(F.col("conv_id").cast("long"), F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("x"))
    whole = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("x")).alias("x"))
             .select("conv_id", F.transform("x", lambda t: t["role"]).alias("roles"), F.transform("x", lambda t: t["text"]).alias("texts"),
                     F.transform("x", lambda t: F.xxhash64(t["role"], t["text"])).alias("path")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, encoder = _Pack(), None
        for batch in batches:
            encoder = encoder or WordEncoder(definition)
            for i in range(len(batch)):
                conversation = list(zip(batch.column("roles")[i].as_py(), batch.column("texts")[i].as_py()))
                apart = tree.path and tree.path[0][0] != conversation[0]
                if apart or tree.size > PACK_CHARS or len(tree.conversations) >= PACK_CONVERSATIONS:
                    yield tree.batch(encoder)
                    tree = _Pack()
                tree.add(batch.column("conv_id")[i].as_py(), conversation)
        if tree.conversations:
            yield tree.batch(encoder)

    return whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(pack, PACKED)


def unpack_conversations(packed: DataFrame) -> DataFrame:
    """Every conversation as a model sees it: ``(conv_id, formatted, roles, texts, learned, token_ids, learned_ids)``,
    ``learned`` being the texts under the loss mask and ``learned_ids`` their tokens."""
    strings, ids = pa.list_(pa.string()), pa.list_(pa.int32())
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("roles", strings), ("texts", strings), ("learned", strings), ("token_ids", ids), ("learned_ids", ids)])

    def read(text: str, tokens: np.ndarray, turns: list[dict], last: int) -> tuple:
        path, at = [], last
        while at >= 0:
            path.append(turns[at])
            at = turns[at]["parent"]
        path.reverse()
        part = lambda of, span: of[span["start"]:span["end"]]
        formatted = "".join(part(text, turn["written"]) for turn in path)
        parsed, learned = parse_turns(formatted), [turn for turn in path if turn["learned"]]
        return (formatted, [r for r, _ in parsed], [t for _, t in parsed], [unescape(part(text, turn["said"])) for turn in learned],
                np.concatenate([part(tokens, span) for span in _seen_after(path[-1])]),
                np.concatenate([tokens[:0], *(part(tokens, turn["learned"]) for turn in learned)]))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text, tokens, turns, conversations = (column[row] for column in batch.columns)
                text, tokens, turns, conversations = text.as_py(), np.asarray(tokens.values), turns.as_py(), conversations.as_py()
                for at in range(0, len(conversations), 100):
                    out = [(x["conv_id"], *read(text, tokens, turns, x["last"])) for x in conversations[at:at + 100]]
                    yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*out), schema)], schema=schema)

    return packed.mapInArrow(unpack, """conv_id long, formatted string, roles array<string>, texts array<string>, learned array<string>,
        token_ids array<int>, learned_ids array<int>""")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Pack conversations, read them back, and digest what each says and what is learned from it."""
    back = unpack_conversations(pack_conversations(rows))
    said = F.array_join(F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    count = lambda column: F.size(column).cast("long")
    return back.select("conv_id", count("roles").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                       F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
                       count("token_ids").alias("n_tokens"), count("learned_ids").alias("loss_tokens"))
