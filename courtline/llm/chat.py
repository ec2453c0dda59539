"""Chats as training sequences in which shared opening turns stand once.

Conversations that begin with the same turns form a tree.  A sequence is that
tree written depth-first: each turn stands once, however many conversations
pass through it.  For every turn the sequence tells its position id, which
counts on from its parent turn, and the intervals that it may attend to, which
are those of its ancestors and itself.  ``sequences`` counts in characters;
``tokenize`` turns its rows into token ids with positions, intervals and loss
mask in tokens, ready for training.

Template: ``<|turn|>role<|text|>text<|end|>``.  A backslash in a role or text is
doubled, and ``<|`` becomes ``<\\|``, so a text never holds a mark and the
original can be read back.

A sequence holds up to ``capacity`` characters; then the next one starts and
repeats the turns it shares.  So a first turn common to a large share of all
conversations is dealt over many sequences and tasks.  A longer conversation has
a sequence of its own and is never cut.

Odd input: null roles and texts count as empty; turns with equal numbers are
ordered by role and text; repeated rows stay; an empty table gives no
sequences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tokens import PartEncoder, read_tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The role whose texts are learned.
LEARNED = "assistant"

SEQUENCE = (
    "sequence_id long, text string,"
    " turns array<struct<start: int, end: int, position: int, parent: int, learn_start: int, learn_end: int,"
    " attends: array<struct<start: int, end: int>>>>,"
    " chats array<struct<conv_id: long, last: int>>"
)
TOKENS = (
    "sequence_id long, ids array<int>, positions array<int>, learned array<boolean>,"
    " turns array<struct<start: int, end: int, parent: int, attends: array<struct<start: int, end: int>>>>,"
    " chats array<struct<conv_id: long, last: int>>"
)
_SPAN = ("start", "end")
_TURN = ("start", "end", "position", "parent", "learn_start", "learn_end", "attends")
_CHAT = ("conv_id", "last")
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


class _Sequence:
    """One tree, written while conversations arrive in the order of their turns."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.size = 0
        self.turns: list[tuple] = []
        self.chats: list[tuple[int, int]] = []
        self.path: list[tuple[str, str, int]] = []  # turns of the last conversation

    def shared(self, chat: list[tuple[str, str]]) -> int:
        n = 0
        for (role, text, _), turn in zip(self.path, chat):
            if (role, text) != turn:
                break
            n += 1
        return n

    def add(self, conv_id: int, chat: list[tuple[str, str]]) -> None:
        del self.path[self.shared(chat) :]
        for role, text in chat[len(self.path) :]:
            parent = self.path[-1][2] if self.path else -1
            head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
            start = self.size
            learn = start + len(head)
            self.size = learn + len(body) + len(END)
            self.texts += (head, body, END)
            above = self.turns[parent] if self.path else None
            position = above[2] + above[1] - above[0] if above else 0
            attends = above[6] if above else []
            # A turn right behind its parent lengthens the last interval.
            joined = attends and attends[-1][1] == start
            attends = [*attends[:-1], (attends[-1][0], self.size)] if joined else [*attends, (start, self.size)]
            learned = (learn, learn + len(body)) if role == LEARNED else (learn, learn)
            self.turns.append((start, self.size, position, parent, *learned, attends))
            self.path.append((role, text, len(self.turns) - 1))
        self.chats.append((conv_id, self.path[-1][2]))

    def row(self, number: int) -> dict:
        turns = [dict(zip(_TURN, t)) | {"attends": [dict(zip(_SPAN, s)) for s in t[6]]} for t in self.turns]
        return {"sequence_id": number, "text": "".join(self.texts), "turns": turns, "chats": [dict(zip(_CHAT, c)) for c in self.chats]}


def sequences(turns: DataFrame, capacity: int = 65_536) -> DataFrame:
    """The sequences (see ``SEQUENCE``) of all conversations in ``turns``
    (``conv_id, turn, role, text``).

    Conversations are sorted across the cluster by the hashes of their turns,
    so those that share opening turns arrive one after another and each task
    writes its trees as it reads."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        span = pa.list_(pa.struct([(n, pa.int32()) for n in _SPAN]))
        turn = pa.struct([*((n, pa.int32()) for n in _TURN[:-1]), (_TURN[-1], span)])
        chat = pa.struct([("conv_id", pa.int64()), ("last", pa.int32())])
        schema = pa.schema([("sequence_id", pa.int64()), ("text", pa.string()), ("turns", pa.list_(turn)), ("chats", pa.list_(chat))])
        now = _Sequence()
        for batch in batches:
            for conv_id, given in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = [(t["role"], t["text"]) for t in given]
                more = sum(len(role) + len(text) for role, text in own[now.shared(own) :])
                if now.chats and now.size + more > capacity:
                    yield pa.RecordBatch.from_pylist([now.row(number)], schema)
                    now, number = _Sequence(), number + 1
                now.add(conv_id, own)
        if now.chats:
            yield pa.RecordBatch.from_pylist([now.row(number)], schema)

    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    sorted_chats = (
        chats.withColumn("path", F.transform("said", lambda t: F.xxhash64(t["role"], t["text"])))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    return sorted_chats.select(F.col("conv_id").cast("long"), "said").mapInArrow(run, SEQUENCE)


def read_chats(written: DataFrame) -> DataFrame:
    """The conversations in ``written`` sequences, read back from their text:
    ``conv_id``, ``turns`` (role and text of each), ``learned`` (the texts
    under the loss mask) and ``n_chars`` of the formatted conversation."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(turn)), ("learned", pa.list_(pa.string())), ("n_chars", pa.int64())])
        for batch in batches:
            for text, turns, chats in zip(*(batch.column(i).to_pylist() for i in range(3))):
                rows = []
                for chat in chats:
                    path, at = [], chat["last"]
                    while at >= 0:
                        path.append(turns[at])
                        at = turns[at]["parent"]
                    path.reverse()
                    formatted = "".join([text[t["start"] : t["end"]] for t in path])
                    said = [part.split(TEXT, 1) for part in formatted.split(TURN)[1:]]
                    rows.append(
                        {
                            "conv_id": chat["conv_id"],
                            "turns": [{"role": unescape(r), "text": unescape(t.removesuffix(END))} for r, t in said],
                            "learned": [unescape(text[t["learn_start"] : t["learn_end"]]) for t in path if t["learn_end"] > t["learn_start"]],
                            "n_chars": len(formatted),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = "conv_id long, turns array<struct<role: string, text: string>>, learned array<string>, n_chars long"
    return written.select("text", "turns", "chats").mapInArrow(run, schema)


def tokenize(written: DataFrame, tokenizer: str, spaced: bool = True) -> DataFrame:
    """``written`` sequences in tokens (see ``TOKENS``): every token's id, its
    position in its own conversations, and whether it is learned.

    Each turn's opening, text and end mark are encoded on their own, so a token
    never spans two turns and a shared turn has the same ids in every sequence.
    The end mark of a learned turn is learned too, for a model has to stop.
    ``spaced`` tells that the vocabulary keeps the blank before a word."""
    model = read_tokenizer(written.sparkSession, tokenizer)

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        span = pa.list_(pa.struct([(n, pa.int32()) for n in _SPAN]))
        turn = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("attends", span)])
        chat = pa.struct([("conv_id", pa.int64()), ("last", pa.int32())])
        numbers = pa.list_(pa.int32())
        schema = pa.schema(
            [("sequence_id", pa.int64()), ("ids", numbers), ("positions", numbers), ("learned", pa.list_(pa.bool_())), ("turns", pa.list_(turn)), ("chats", pa.list_(chat))]
        )
        encoder = PartEncoder.of(model, spaced)
        for batch in batches:
            for number, text, turns, chats in zip(*(c.to_pylist() for c in batch.columns)):
                parts, mask = [], []
                for t in turns:
                    head, body = text[t["start"] : t["end"] - len(END)].split(TEXT, 1)
                    parts += (head + TEXT, body, END)
                    mask += (False, *[unescape(head.removeprefix(TURN)) == LEARNED] * 2)
                encoded = encoder.encode(parts)
                sizes = np.array([len(e) // 4 for e in encoded], dtype=np.int64).reshape(-1, 3)
                ends = sizes.sum(axis=1).cumsum()
                starts = ends - sizes.sum(axis=1)
                # Intervals begin and end where turns do.
                token_at = {t["start"]: int(a) for t, a in zip(turns, starts)} | {turns[-1]["end"]: int(ends[-1])}
                before = np.zeros(len(turns), dtype=np.int64)
                for i, t in enumerate(turns):
                    if t["parent"] >= 0:
                        before[i] = before[t["parent"]] + ends[t["parent"]] - starts[t["parent"]]
                row = {
                    "sequence_id": number,
                    "ids": np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int32),
                    "positions": (np.arange(ends[-1]) + np.repeat(before - starts, ends - starts)).astype(np.int32),
                    "learned": np.repeat(mask, sizes.ravel()),
                    "turns": [
                        {"start": int(a), "end": int(b), "parent": t["parent"], "attends": [{e: token_at[s[e]] for e in _SPAN} for s in t["attends"]]}
                        for t, a, b in zip(turns, starts, ends)
                    ],
                    "chats": chats,
                }
                yield pa.RecordBatch.from_pylist([row], schema)

    return written.select("sequence_id", "text", "turns", "chats").mapInArrow(run, TOKENS)
