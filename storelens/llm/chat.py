"""Format conversations as training texts of limited length, with a loss mask.

A turn is written as ``<s>[ROLE]role[/ROLE]text</s>``. Control strings that
occur in roles or texts get a backslash after their first character (one more
if they have some), so only the template's own marks act as marks, and
``unescape`` gives the text back.

Long conversations are cut into windows of whole turns: running sums of the
turns' tokens decide where the next window begins. Each window repeats the
system turn, wherever that fits beside the new turn, and as many of the preceding
turns as ``history`` tokens hold.
Only assistant turns that are new in their window are open to the loss.

Turns are read in order within sorted partitions, so a conversation of any
length needs the memory of one window.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from storelens.llm.sentencepiece_codec import Vocabulary, default_model, encode, load_vocabulary
from storelens.session import ship_package

BUDGET = 2048
HISTORY = 256
CONTROL = r"(?:/?s>|</?SYS>>|\|\w+\|>|/?INST\]|/?ROLE\])"
ESCAPE = re.compile(rf"([<\[]\\*)(?={CONTROL})")
UNESCAPE = re.compile(rf"([<\[]\\*)\\(?={CONTROL})")
TURN = re.compile(r"<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.DOTALL)
ROWS_AT_ONCE = 256

WINDOWS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int32()),
        ("text", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("repeated_turns", pa.int32()),
        ("n_tokens", pa.int64()),
    ]
)
WINDOWS_SQL = (
    "conv_id long, window int, text string, loss array<struct<start: int, end: int>>, repeated_turns int, n_tokens long"
)


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1" + "\\\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


def windows(turns: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple]:
    """Cut (role, text, tokens) turns into (text, loss spans, repeated turns, tokens)."""
    system, context, new, used = None, [], [], 0

    def written() -> tuple:
        parts, loss, at = [], [], 0
        for i, (role, text, _) in enumerate([*context, *new]):
            head, body = f"<s>[ROLE]{escape(role)}[/ROLE]", escape(text)
            if role == "assistant" and i >= len(context):
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts.append(f"{head}{body}</s>")
            at += len(parts[-1])
        return "".join(parts), loss, len(context), used

    for number, turn in enumerate(turns):
        if number == 0 and turn[0] == "system":
            system = turn
        if new and used + turn[2] > budget:
            yield written()
            past = [old for old in [*context, *new] if old is not system]
            context, new = ([system] if system and system[2] + turn[2] <= budget else []), []
            used = sum(old[2] for old in context)
            at, room = len(context), min(history, budget - used - turn[2])
            while past and past[-1][2] <= room:  # the new turn comes first; history fills what is left
                old = past.pop()
                context.insert(at, old)
                room -= old[2]
                used += old[2]
        new.append(turn)
        used += turn[2]
    if new:
        yield written()


def _by_conversation(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Runs of rows with the same first column, each to be read before the next."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
    ahead = next(rows, None)

    def run(key) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == key:
            row, ahead = ahead, next(rows, None)
            yield row[1:]

    while ahead is not None:
        key = ahead[0]
        group = run(key)
        yield key, group
        for _ in group:
            pass


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _formatter(vocabulary: Vocabulary, budget: int, history: int):
    def turns(group: Iterator[tuple]) -> Iterator[tuple[str, str, int]]:
        for role, text in group:
            role, text = role or "", text or ""
            yield role, text, len(encode(f"<s>[ROLE]{escape(role)}[/ROLE]{escape(text)}</s>", vocabulary)) // 4

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, group in _by_conversation(batches, ["conv_id", "role", "text"]):
            for i, (text, loss, repeated, tokens) in enumerate(windows(turns(group), budget, history)):
                yield {"conv_id": conv_id, "window": i, "text": text, "loss": loss, "repeated_turns": repeated, "n_tokens": tokens}

    return lambda batches: _batched(rows(batches), WINDOWS)


def format_conversations(
    conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, model_file: str | None = None
) -> DataFrame:
    """Training windows of all conversations (conv_id, turn, role, text).

    Returns conv_id, window (counted from 0), text, loss (spans of ``text`` in
    characters), repeated_turns (leading turns that earlier windows have too)
    and n_tokens. A window holds more than ``budget`` tokens only if its single
    new turn does.

    NULL roles and texts count as empty; rows without a conv_id form one
    conversation. Turns with equal numbers are ordered by role and text, and
    repeated rows are repeated turns. Extra columns are ignored.
    """
    ship_package(conversations.sparkSession)
    return (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_formatter(load_vocabulary(model_file or default_model()), budget, history), WINDOWS_SQL)
    )


DIGESTS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for conv_id, group in _by_conversation(batches, ["conv_id", "text", "loss", "repeated_turns"]):
            n_turns = loss_chars = formatted = 0
            turns, trained = hashlib.sha256(), hashlib.sha256()
            for text, loss, repeated in group:
                for role, body in TURN.findall(text)[repeated:]:
                    turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                    n_turns += 1
                for span in loss:
                    part = unescape(text[span["start"] : span["end"]])
                    trained.update(part.encode())
                    loss_chars += len(part)
                formatted += len(text)
            yield dict(
                zip(DIGESTS.names, [conv_id, n_turns, turns.hexdigest(), loss_chars, trained.hexdigest(), formatted], strict=True)
            )

    yield from _batched(rows(), DIGESTS)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted windows back and condense each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    per turn), loss_chars and loss_sha256 (the unescaped text open to the loss)
    and formatted_chars.
    """
    return (
        formatted.select("conv_id", "window", "text", "loss", "repeated_turns")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "window")
        .mapInArrow(
            _digest,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
