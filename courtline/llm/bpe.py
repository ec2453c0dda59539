"""Byte-level BPE by relational steps: encoding and decoding in DuckDB.

Each Spark task holds the vocabulary as tables.  A word is a set of rows
(position, token, next token).  A recursive query joins these to the merge
table and contracts each word's leftmost pair of least rank, until no pair is
left to merge.  In long words all places of that pair are contracted in one
step: a merge never has a lower rank than the tokens it joins, so the result
is the same.  Decoding joins ids to their bytes and puts these together in
order.

Words repeat, so a Python worker runs the query on words it hasn't met before
(see ``tokens``).

Odd input: null and empty texts have no tokens and decode to no bytes;
repeated rows are encoded each on its own; an empty table stays empty; a column
that has the name of a new one is replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from courtline.llm.tokens import PartEncoder, read_tokenizer

#: Splits text into words; merges never cross them.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words contracted by one query.
WORDS_PER_QUERY = 20_000

#: Words longer than this are contracted by ``CONTRACT_LONG_SQL``.
LONG_WORD = 500

#: Each word's leftmost pair of least rank becomes one token, until none is left.
CONTRACT_SQL = """
WITH RECURSIVE state(word, pos, token, next_pos, next_token, step) AS (
    SELECT word, pos, token, pos + 1, lead(token) OVER (PARTITION BY word ORDER BY pos), 0 FROM letters
    UNION ALL (
        WITH best AS (
            SELECT word, min((m.merged::BIGINT << 32) | pos) AS place, arg_min(next_pos, (m.merged::BIGINT << 32) | pos) AS gone
            FROM state JOIN merges m ON m.first = token AND m.second = next_token
            GROUP BY word
        ), merge AS MATERIALIZED (
            SELECT word, (place & 4294967295)::INT AS place, (place >> 32)::INT AS merged, gone, next_pos AS after_pos, next_token AS after_token
            FROM state JOIN best USING (word) WHERE pos = gone
        )
        SELECT word, pos,
            CASE WHEN pos = place THEN merged ELSE token END,
            CASE WHEN pos = place THEN after_pos ELSE next_pos END,
            CASE WHEN pos = place THEN after_token WHEN next_pos = place THEN merged ELSE next_token END,
            step + 1
        FROM state JOIN merge USING (word) WHERE pos <> gone
    )
)
SELECT word, token FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
ORDER BY word, pos
"""

#: The same for long words: all places of the pair of least rank in one step,
#: but for pairs that share a token with the one taken before them.
CONTRACT_LONG_SQL = """
WITH RECURSIVE state(word, pos, token, size, step) AS (
    SELECT word, pos, token, 1, 0 FROM letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT a.word, a.pos, b.pos AS next_pos, b.size AS more, m.merged
            FROM state a
            JOIN state b ON b.word = a.word AND b.pos = a.pos + a.size
            JOIN merges m ON m.first = a.token AND m.second = b.token
        ), least AS (
            SELECT word, min(merged) AS merged FROM pairs GROUP BY word
        ), places AS (
            SELECT *, row_number() OVER w AS nth, lag(next_pos) OVER w IS NOT DISTINCT FROM pos AS follows
            FROM pairs JOIN least USING (word, merged) WINDOW w AS (PARTITION BY word ORDER BY pos)
        ), taken AS MATERIALIZED (
            SELECT * FROM (
                SELECT *, nth - max(CASE WHEN NOT follows THEN nth END) OVER (PARTITION BY word ORDER BY pos) AS in_row FROM places
            ) WHERE in_row % 2 = 0
        )
        SELECT s.word, s.pos, coalesce(t.merged, token), size + coalesce(more, 0), step + 1
        FROM state s JOIN least USING (word) LEFT JOIN taken t ON t.word = s.word AND t.pos = s.pos
        WHERE NOT EXISTS (SELECT 1 FROM taken x WHERE x.word = s.word AND x.next_pos = s.pos)
    )
)
SELECT word, token FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
ORDER BY word, pos
"""

DECODE_SQL = """
SELECT doc, unhex(string_agg(bytes, '' ORDER BY pos)) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY doc
"""


class BpeTables(PartEncoder):
    """A vocabulary of ranks as DuckDB tables, and its encoder and decoder."""

    max_parts = 250_000  # the tables take memory too

    def __init__(self, model: str, spaced: bool) -> None:
        import duckdb
        import pyarrow as pa
        import regex

        self.spaced, self.known, self.earlier = spaced, {}, {}
        self.words = regex.compile(WORDS).findall
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in model.splitlines() if line)}
        pairs = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self.db = duckdb.connect(config={"threads": 1})
        first, second, merged = (pa.array(c, pa.int32()) for c in zip(*pairs))
        given = pa.table({"first": first, "second": second, "merged": merged})
        self.db.register("given", given)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")
        given = pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "bytes": [t.hex() for t in self.ranks]})
        self.db.register("given", given)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")

    def _contract(self, words: list[bytes], query: str = CONTRACT_SQL) -> list[bytes]:
        import numpy as np
        import pyarrow as pa

        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letter = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        letters = pa.table(
            {
                "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
                "pos": (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32),
                "token": letter[np.frombuffer(b"".join(words), dtype=np.uint8)],
            }
        )
        self.db.register("letters", letters)
        found = self.db.sql(query).to_arrow_table()
        tokens = found["token"].to_numpy().astype("<u4")
        ends = np.searchsorted(found["word"].to_numpy(), np.arange(len(words)), side="right")
        return [tokens[a:b].tobytes() for a, b in zip([0, *ends], ends)]

    def _encode(self, parts: list[str]) -> list[bytes]:
        split = [[w.encode("utf-8", "surrogatepass") for w in self.words(p)] for p in parts]
        done = {w: self.ranks[w].to_bytes(4, "little") for words in split for w in words if w in self.ranks}
        new = list({w for words in split for w in words if w not in done})
        if long := [w for w in new if len(w) > LONG_WORD]:
            done.update(zip(long, self._contract(long, CONTRACT_LONG_SQL)))
            new = [w for w in new if len(w) <= LONG_WORD]
        for i in range(0, len(new), WORDS_PER_QUERY):
            done.update(zip(new[i : i + WORDS_PER_QUERY], self._contract(new[i : i + WORDS_PER_QUERY])))
        return [b"".join([done[w] for w in words]) for words in split]

    def decode(self, texts: list[bytes | None]) -> list[bytes]:
        """The bytes of each text, given its little-endian 32-bit ids."""
        import numpy as np
        import pyarrow as pa

        texts = [t or b"" for t in texts]
        sizes = np.array([len(t) // 4 for t in texts], dtype=np.int64)
        tokens = np.frombuffer(b"".join(texts), dtype="<u4").astype(np.int32)
        self.db.register("tokens", pa.table({"doc": np.repeat(np.arange(len(texts)), sizes), "pos": np.arange(len(tokens)), "token": tokens}))
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        by_doc = dict(zip(found["doc"].to_pylist(), found["bytes"].to_pylist()))
        return [by_doc.get(i, b"") for i in range(len(texts))]


def _columns(docs: DataFrame, ranks: str, given: str, steps: list[tuple[str, Callable]]) -> DataFrame:
    """``docs`` with a binary column for each step, worked out from the one
    before it (from ``given`` at first) in blocks of rows by one worker."""
    model = read_tokenizer(docs.sparkSession, ranks)

    def convert(batches: Iterator) -> Iterator:
        import pyarrow as pa

        tables = BpeTables.of(model, True)
        for batch in batches:
            for low in range(0, batch.num_rows, 250):
                some = batch.slice(low, 250)
                values, made = some.column(place).to_pylist(), []
                for _, run in steps:
                    values = run(tables, values)
                    made.append(pa.array(values, pa.binary()))
                yield pa.RecordBatch.from_arrays([*(some.column(i) for i in kept), *made], schema.names)

    new = {name.lower() for name, _ in steps}
    place, kept = docs.columns.index(given), [i for i, name in enumerate(docs.columns) if name.lower() not in new]
    schema = StructType([*(docs.schema.fields[i] for i in kept), *(StructField(name, BinaryType()) for name, _ in steps)])
    return docs.mapInArrow(convert, schema)


def encode(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` (little-endian unsigned 32-bit)."""
    return _columns(docs, ranks, text, [(ids, BpeTables.encode)])


def decode(docs: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids`` stand for."""
    return _columns(docs, ranks, ids, [(decoded, BpeTables.decode)])


def round_trip(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encode`` and ``decode`` in one pass."""
    return _columns(docs, ranks, text, [(ids, BpeTables.encode), (decoded, BpeTables.decode)])
