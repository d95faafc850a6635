"""Chat formatting: windows, masks and exact reading back."""

from __future__ import annotations

import hashlib
import random

from storelens.llm.chat import TURN, conversation_digests, escape, format_conversations, unescape, windows

SCHEMA = "conv_id long, turn long, role string, text string, window string, loss int"
MARKS = ["</s>", "<s>", "[INST]", "[/INST]", "<\\s>", "[\\\\/ROLE]", "<<SYS>>", "<|im_end|>", "[ROLE]", "\\", "<", "\n"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaping_is_reversible():
    draw = random.Random(1)
    for _ in range(2000):
        text = "".join(draw.choices([*MARKS, "a", "s>", "/"], k=draw.randrange(9)))
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ["<s>", "</s>", "[INST]", "[/INST]", "[/ROLE]", "<|im_end|>"])


def test_long_system_turn_is_repeated_where_it_fits():
    turns = [("system", "rules", 70), ("user", "a", 20), ("assistant", "b", 25), ("user", "c", 40), ("assistant", "d", 30)]
    found = [[text for _, text in TURN.findall(w[0])] for w in windows(iter(turns), budget=100, history=0)]  # made-up turns
    assert found == [["rules", "a"], ["rules", "b"], ["c", "d"]]


def test_windows_read_back(spark):
    draw = random.Random(2)
    rows = []  # turns made up for this test
    for conv in [-1, *range(30)]:
        for turn in range(draw.choice([1, 2, 9, 60])):
            role = "system" if turn == 0 and conv % 2 else draw.choice(["user", "assistant"])
            length = draw.choice([0, 5] if role == "system" else [0, 5, 40, 300])
            rows.append((conv, turn, role, " ".join(draw.choices(["word", *MARKS], k=length)), "x", 1))
    rows += [(90, None, None, None, None, None), (90, 1, "assistant", "ok", "x", 1), (90, 1, "assistant", "ok", "x", 1)]
    shuffled = draw.sample(rows, len(rows))
    formatted = format_conversations(spark.createDataFrame(shuffled, SCHEMA), budget=400, history=80)
    seen = formatted.collect()
    for w in seen:
        assert w.n_tokens <= 400 or len(TURN.findall(w.text)) == 1
        assert w.window == 0 or w.conv_id % 2 == 0 or w.n_tokens > 300 or w.text.startswith("<s>[ROLE]system")
    assert any(w.repeated_turns > 1 for w in seen)
    expected = {}
    for conv, _, role, text, *_ in rows:
        expected.setdefault(conv, []).append((role or "", text or ""))
    found = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert found.keys() == expected.keys()
    for conv, turns in expected.items():
        trained = "".join(t for role, t in turns if role == "assistant")
        assert found[conv][1:5] == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), sha(trained))
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
