"""Format conversations as training windows with a token budget.

Turns are marked by control strings; where a text contains one, it is escaped so that it can be
restored. A long conversation becomes several windows. Running sums of the turns' tokens choose
how many whole turns fit. Each window starts with the system turn and repeats some of the turns
before it, and only assistant texts that are new in a window count towards the loss.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.llm import common
from clusterlab.llm.byte_bpe import ByteBpe, read_ranks

BUDGET = 1024
HISTORY = 256
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The template's own marks and those of other common templates: their first character, any
# number of backslashes that escape them, and the rest.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>)")
_HELD_TURNS = 4096


def escape(text: str) -> str:
    """Break up control strings with a backslash; one that has backslashes gets another."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}" for role, text in turns)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    found = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(TURN).partition(TEXT)
        found.append((unescape(role), unescape(text)))
    return found


class Conversation:
    """Cuts the turns of one conversation, given as role, text and tokens, into windows while they arrive."""

    def __init__(self, conversation, budget: int, history: int):
        self.id, self.budget, self.history = conversation, budget, history
        self.system: list[tuple[str, str, int]] = []
        self.before: list[tuple[str, str, int]] = []  # the last turns, as many as the share for history holds
        self.new: list[tuple[str, str, int]] = []
        self.window = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        self.new.append((role, text, tokens))
        if len(self.new) >= _HELD_TURNS:
            yield from self.cut(final=False)

    def cut(self, final: bool) -> Iterator[tuple]:
        """Windows of whole turns; without ``final`` the last one waits for more turns."""
        sums, start = [0, *accumulate(t[2] for t in self.new)], 0
        while start < len(self.new):
            room = self.budget - sum(t[2] for t in [*self.system, *self.before])
            stop = max(start + 1, bisect_right(sums, sums[start] + room) - 1)  # a turn is never cut
            if stop >= len(self.new) and not final:
                break
            yield self.format(self.before, self.new[start:stop])
            if self.window == 1 and self.new[0][0] == "system":
                self.system = [self.new[0]]
            past = [t for t in [*self.before, *self.new[start:stop]] if t not in self.system]
            held = list(accumulate(t[2] for t in reversed(past)))
            self.before = past[len(past) - bisect_right(held, self.history):]
            start = stop
        self.new = self.new[start:]

    def format(self, old: list[tuple[str, str, int]], new: list[tuple[str, str, int]]) -> tuple:
        text = render([(role, said) for role, said, _ in [*self.system, *old]])
        repeated, spans = len(text), []
        for role, said, _ in new:
            head = f"{TURN}{escape(role)}{TEXT}"
            body = escape(said)
            if role == "assistant":
                spans.append({"start": len(text) + len(head), "end": len(text) + len(head) + len(body)})
            text += head + body + END
        self.window += 1
        return self.id, self.window - 1, text, repeated, spans


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def turn_tokens(encoder: ByteBpe, turns: list[tuple[str, str]]) -> Iterator[int]:
    """The tokens of each turn as it is written, marks included."""
    written = [render([turn]) for turn in turns]
    for a, b in common.runs_by_size([len(t) for t in written], 1 << 20):
        for ids in encoder.encode(written[a:b]):
            yield sum(map(len, ids))


def format_conversations(df: DataFrame, ranks: dict[bytes, int], budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of the conversations in ``conv_id``, ``turn``, ``role``, ``text`` rows.

    ``budget`` and ``history``, the share of it for repeated turns, count tokens of the byte-level
    vocabulary in ``ranks``. A turn that is longer than the budget gets a window of its own.

    Returns ``conv_id``, ``window``, ``formatted``, ``repeated`` (the characters taken up by the
    system turn and history) and ``loss`` (spans of ``formatted`` to learn from). Null roles and
    texts count as empty; null ids are one conversation; turns that share a number follow in an
    order set by role and text. A conversation's windows come in order within one task, which
    holds no more than a few thousand turns of it at a time.
    """
    id_type = df.schema["conv_id"].dataType.simpleString()
    rows = df.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    names = ["conv_id", "window", "formatted", "repeated", "loss"]
    shared, key = df.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex  # one vocabulary, a few MB

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, id_kind = None, None
        encoder = common.kept_in_worker("byte_bpe", key, lambda: ByteBpe(shared.value))

        def out(windows: list[tuple]) -> pa.RecordBatch:
            ids, numbers, texts, repeated, spans = zip(*windows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(ids, id_kind), pa.array(numbers, pa.int64()), pa.array(texts), pa.array(repeated, pa.int64()),
                                               pa.array(spans, _SPANS)], names)

        for batch in batches:
            id_kind, windows = batch.column(0).type, []
            turns = list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True))
            for conversation, turn, tokens in zip(batch.column(0).to_pylist(), turns, turn_tokens(encoder, turns), strict=True):
                if current is None or current.id != conversation:
                    windows += current.cut(final=True) if current else []
                    current = Conversation(conversation, budget, history)
                windows += current.add(*turn, tokens)
            if windows:
                yield out(windows)
        if current and (windows := list(current.cut(final=True))):
            yield out(windows)

    return ordered.mapInArrow(write, f"conv_id {id_type}, window long, formatted string, repeated long, loss array<struct<start:long,end:long>>")


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows hold of each conversation, as counts and digests.

    Takes the windows as ``format_conversations`` orders them within its tasks.
    """
    id_type = windows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_kind, open_, rows = None, None, []

        def close() -> None:
            conversation, turns, said, loss, learned, size = open_
            rows.append((conversation, turns, said.hexdigest(), loss, learned.hexdigest(), size))

        for batch in batches:
            id_kind = batch.column(0).type
            for conversation, number, text, repeated, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number == 0:
                    if open_:
                        close()
                    open_ = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text[repeated:]):
                    open_[1] += 1
                    open_[2].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    open_[3] += len(learned)
                    open_[4].update(learned.encode())
                open_[5] += len(text)
        if open_:
            close()
            values = [pa.array(x) for x in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([values[0].cast(id_kind), *values[1:]], names)

    return windows.select("conv_id", "window", "formatted", "repeated", "loss").mapInArrow(
        read, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations and report what can be read back from the output."""
    ranks = read_ranks(common.tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return read_back(format_conversations(conversations, ranks))
