import random
from hashlib import sha256

from pyspark.sql import functions as F

from landfall.llm.chat import chat_digests, final_messages, format_chats, read_turns

EVENTS = "conversation long, seq long, message long, kind string, role string, text string, extra int"


def test_events_fold_into_messages(spark):
    # Made-up chat events.
    log = [
        (1, 1, 1, "message", "user", "Hi"),
        (1, 2, 2, "message", "assistant", None),
        (1, 3, 2, "delta", None, "Hel"),
        (1, 4, 2, "delta", None, "lo"),
        (1, 5, 2, "regenerate", None, None),
        (1, 6, 2, "delta", None, "Good "),
        (1, 7, 1, "edit", None, "Hi there"),
        (1, 8, 2, "delta", None, "day"),
        (1, 9, 3, "message", "user", "oops"),
        (1, 10, 3, "delete", None, None),
        (2, 1, 1, "delta", "tool", "late start"),
        (2, 1, 1, "delta", "tool", "!"),
    ]
    events = spark.createDataFrame([(*e, 0) for e in random.Random(1).sample(log, len(log))], EVENTS).repartition(3)
    got = sorted((r.conversation, r.seq, r.role, r.text) for r in final_messages(events).collect())
    assert got == [(1, 1, "user", "Hi there"), (1, 2, "assistant", "Good day"), (2, 1, "tool", "!late start")]
    assert format_chats(events.limit(0)).count() == 0


def test_round_trip(spark):
    rng = random.Random(6)
    parts = ["</s>", "<s>", "[INST]", " [/INST]", "[ROLE x] ", " [/ROLE]", "\\", "\n", " ", "é🙂", "]", "a", "$1", "\\[INST]"]
    say = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(8)))
    chats = {c: [(rng.choice(["user", "assistant", "system", "", "[ROLE a]\\", None]), rng.choice([say(), None])) for _ in range(rng.randrange(1, 6))] for c in range(150)}
    rows = [(c, n, n, "message", role, text, 0) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    events = spark.createDataFrame(rows, EVENTS).repartition(4)
    read = format_chats(events).select("conversation", read_turns(F.col("formatted")).alias("turns"))
    assert {r.conversation: [(t.role, t.text) for t in r.turns] for r in read.collect()} == {c: [(r or "", t or "") for r, t in turns] for c, turns in chats.items()}
    for r in chat_digests(events).collect():
        turns = [(a or "", b or "") for a, b in chats[r.conv_id]]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), sha256(loss.encode()).hexdigest())
