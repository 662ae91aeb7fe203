"""Packed conversations read back as they were; all turns here are made up for the test."""
import hashlib
import random
from collections import defaultdict

from tokenizers import Tokenizer

from tablewright.llm import chat
from tablewright.llm.bpe import vocabulary_path
from tablewright.sources.tables import read_table

ROWS = "conv_id long, turn long, role string, text string"


def back(df):
    return {r.conv_id: r for r in chat.unpack_conversations(chat.pack_conversations(df)).collect()}


def check(rows, got):
    want = defaultdict(list)
    for conv, turn, role, text in rows:
        want[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert set(got) == set(want)
    for conv, turns in want.items():
        turns.sort()
        assert list(zip(got[conv].roles, got[conv].texts)) == [t[2:] for t in turns]
        assert got[conv].learned == [t[3] for t in turns if t[2] == "assistant"]
        assert got[conv].formatted == "".join(chat.format_turn(r, t)[0] for _, _, r, t in turns)


def test_shared_turns_marks_and_odd_rows(spark):
    r = random.Random(1)
    texts = ["hi", "</turn>", "\\l <turn user>", "\\\\g\\", "", None, "é\U0001f600\n", "\\### Assistant: </turn> ok"]
    rows = [(c, t, ("user", "assistant", None)[t % 3 if c % 9 == 0 else t % 2], texts[r.randrange(3 if t < 2 else 8)]) for c in range(200) for t in range(r.randrange(1, 6))]
    rows += [(500, 0, "user", "hi"), (500, 0, "user", "hi"), (500, None, "assistant", "first")]
    check(rows, back(spark.createDataFrame(rows, ROWS)))
    assert back(spark.createDataFrame([], ROWS)) == {}


def test_shared_turn_is_written_once_with_its_places(spark):
    rows = [(c, t, ("user", "assistant")[t % 2], x) for c, said in enumerate((("hello", "a"), ("hello", "bb", "more"), ("hello", "bb", "less"))) for t, x in enumerate(said)]
    packs = chat.pack_conversations(spark.createDataFrame(rows, ROWS).coalesce(1)).collect()
    if len(packs) == 1:
        assert packs[0].text.count("hello") == 1 and packs[0].text.count("bb") == 1
    for pack in packs:
        for turn in pack.turns:
            assert turn.position == sum(s.end - s.start for s in turn.sees) and all(s.end <= turn.tokens.start for s in turn.sees)


def test_tokens_are_those_of_the_conversation_alone(spark):
    """Whatever others share with it, a conversation has the tokens of its own marks and texts."""
    library = Tokenizer.from_file(vocabulary_path())
    encode = lambda text: library.encode(text, add_special_tokens=False).ids
    r = random.Random(8)
    rows = [(c, t, ("user", "assistant")[t % 2], r.choice(["Good day", "Où?", "", "a < b", None])) for c in range(60) for t in range(r.randrange(1, 6))]
    for got in back(spark.createDataFrame(rows, ROWS)).values():
        want, learned = [], []
        for role, text in zip(got.roles, got.texts):
            written, low, high = chat.format_turn(role, text)
            own = encode(written[low:high])
            want += encode(written[:low]) + own + encode(written[high:])
            learned += own if role == "assistant" else []
        assert (got.token_ids, got.learned_ids) == (want, learned)


def test_digests_by_definition(spark, data_dir):
    df = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    turns = defaultdict(list)
    for conv, turn, role, text in df.collect():
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = chat.conversation_digests(df).collect()
    assert len(got) == len(turns)
    for r in got:
        said = sorted(turns[r.conv_id])
        learned = "".join(text for *_, role, text in said if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said), digest("".join(f"{role}\n{text}\n" for *_, role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


def test_table(spark, data_dir):
    df = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    check([tuple(r) for r in df.collect()], back(df))
