"""Ranked word search over documents with an inverted index.

``build_index`` writes the index: blocks of documents, each with its terms and,
for each term, the documents that hold it and how often.  ``search`` finds the
``k`` best documents for every query text.  A term adds its weight, which is
higher the fewer documents hold it, times a share that grows with its frequency
in the document and falls with the document's length.  All of it is integer
arithmetic, so scores don't depend on how the work is split.

Within a block a query is answered in two ways at once.  The short posting lists
are gone through term by term and summed into accumulators.  These then count as
one more list, with a bound like any other, beside the long lists.  Documents
are taken only from lists that could lift them above the worst score still
wanted; the other lists are skipped through, looked up only for documents that
are still in the race.  The best scores so far are kept from block to block, so a
task skips more the further it gets.

Queries go to the tasks in blocks of bounded size, and each task returns ``k``
rows a query at most, so memory and shuffle don't grow with the documents.

Terms are known by 64-bit hashes.

Odd input: null and empty texts have no terms, match nothing and don't count as
documents; rows without an id are left out; documents with equal ids are ranked
each on its own; query texts with equal ids are one query; a query without a
known term has no result; empty tables give none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.llm.importance import batches_of
from courtline.llm.near_copies import word_hashes

#: Letters and digits in lower case and everything outside ASCII make terms.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(256))
#: Terms of a block of documents; a longer document is a block of its own.
BLOCK_TERMS = 1 << 19
#: Bytes of query texts that are sent to the tasks at once.
QUERY_BYTES = 8 << 20
#: Lists of at most this share of a block's documents are summed term by term.
SHORT = 1 / 32

_INDEX = "n_docs long, n_terms long, ids binary, sizes binary, terms binary, holders binary, places binary, counts binary"


def terms_of(texts: list[bytes]):
    """Hashes of the terms of all texts, and how many each text has."""
    return word_hashes([t.translate(_TERM_BYTES) for t in texts])


def _block(ids: list, hashed: list, sizes: list) -> dict:
    """One row of the index: ``terms`` in ascending order, each with the number
    of its ``holders``, and for every holder its place and the count."""
    import numpy as np

    own, terms = np.concatenate(sizes), np.concatenate(hashed)
    ids, full = np.array(ids, dtype=np.int64), own > 0
    owner = np.repeat(np.arange(int(full.sum())), own[full])
    order = np.argsort(terms, kind="stable")
    terms, owner = terms[order], owner[order]
    new_term = np.concatenate([[True], terms[1:] != terms[:-1]])
    first = np.flatnonzero(new_term | np.concatenate([[True], owner[1:] != owner[:-1]]))
    starts = np.flatnonzero(new_term[first])
    return {
        "n_docs": int(full.sum()),
        "n_terms": len(terms),
        "ids": ids[full].tobytes(),
        "sizes": own[full].astype(np.int64).tobytes(),
        "terms": terms[first[starts]].tobytes(),
        "holders": np.diff(np.append(starts, len(first))).astype(np.int32).tobytes(),
        "places": owner[first].astype(np.int32).tobytes(),
        "counts": np.diff(np.append(first, len(terms))).astype(np.int32).tobytes(),
    }


def build_index(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the index of all ``docs`` to ``folder``, which must be new."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        types = {"n_docs": pa.int64(), "n_terms": pa.int64()}
        ids: list = []
        hashed: list = []
        sizes: list = []

        def row() -> pa.RecordBatch:
            values = _block(ids, hashed, sizes)
            return pa.RecordBatch.from_arrays([pa.array([v], types.get(c, pa.binary())) for c, v in values.items()], list(values))

        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for texts in batches_of(batch.column(1).to_pylist()):
                terms, n = terms_of(texts)
                if hashed and sum(map(len, hashed)) + len(terms) > BLOCK_TERMS:
                    yield row()
                    ids, hashed, sizes = [], [], []
                own = [next(keys) for _ in texts]
                if len(terms):
                    ids, hashed, sizes = ids + own, [*hashed, terms], [*sizes, n]
        if hashed:
            yield row()

    given = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("binary"))
    given.mapInArrow(run, _INDEX).write.parquet(folder)


class Queries:
    """A block of queries: ``terms``, all of theirs in ascending order, and for
    each query the places of its terms and how often it has them."""

    def __init__(self, texts: dict[int, list[bytes]]) -> None:
        import numpy as np

        self.ids = list(texts)
        hashed = [terms_of([b" ".join(t)])[0] for t in texts.values()]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashed]))
        self.parts = [np.unique(np.searchsorted(self.terms, h), return_counts=True) for h in hashed]


def _frequencies(index: DataFrame, terms) -> list[int]:
    """How many documents hold each of ``terms``."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for own, holders in zip(batch.column(0), batch.column(1)):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                total += np.where(own[at] == terms, np.frombuffer(holders.as_buffer(), np.int32)[at], 0)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    counted = index.select("terms", "holders").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = [0] * len(terms)
    for row in counted.collect():
        found[row["term"]] = row["n"]
    return found


def term_weight(n_docs: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))


class _Postings:
    """What a block of documents holds of the queries' terms: for each term its
    documents' places and their shares, before the term's weight."""

    def __init__(self, row: dict, terms, n_docs: int, n_terms: int) -> None:
        import numpy as np

        self.ids, sizes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
        own, holders = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["holders"], np.int32)
        places, counts = np.frombuffer(row["places"], np.int32), np.frombuffer(row["counts"], np.int32)
        length = 100 - 25 + (25 * sizes * n_docs) // n_terms
        at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
        ends = np.cumsum(holders, dtype=np.int64)
        self.lists: dict = {}
        for i in np.flatnonzero(own[at] == terms).tolist():
            part = slice(int(ends[at[i]] - holders[at[i]]), int(ends[at[i]]))
            n = counts[part].astype(np.int64)
            share = (1_000_000_000 * n) // (1000 * n + 12 * length[places[part]])
            self.lists[i] = (places[part], share, int(share.max()))


def best_of_block(postings: _Postings, parts, weights, k: int, floor: int):
    """``(scores, ids)`` of the documents of a block that may be among the
    ``k`` best of a query and reach ``floor``.  ``parts`` are the places of the
    query's terms and their repeats."""
    import numpy as np

    lists = []  # places, scores, bound
    short_places, short_scores = [], []
    few = SHORT * len(postings.ids)
    for term, repeats in zip(*(p.tolist() for p in parts)):
        weight = weights[term] * repeats
        if weight and term in postings.lists:
            places, share, most = postings.lists[term]
            if len(places) <= few:
                short_places.append(places)
                short_scores.append(share * weight)
            else:
                lists.append((places, share * weight, most * weight))
    if short_places:
        places, at = np.unique(np.concatenate(short_places), return_inverse=True)
        sums = np.zeros(len(places), dtype=np.int64)
        np.add.at(sums, at, np.concatenate(short_scores))
        lists.append((places, sums, int(sums.max())))
        if len(sums) > k:
            floor = max(floor, int(np.partition(sums, -k)[-k]))
    if not lists:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lists.sort(key=lambda x: x[2])
    reach = np.cumsum([bound for _, _, bound in lists])  # of a list and all with lower bounds
    leading = int(np.searchsorted(reach, floor))
    if leading == len(lists):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    racing = np.unique(np.concatenate([places for places, _, _ in lists[leading:]]))
    scores = np.zeros(len(racing), dtype=np.int64)
    for i in range(len(lists) - 1, -1, -1):
        places, own, _ = lists[i]
        at = np.minimum(np.searchsorted(places, racing), len(places) - 1)
        scores += np.where(places[at] == racing, own[at], 0)
        if i:
            if len(scores) > k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            alive = scores + reach[i - 1] >= floor
            racing, scores = racing[alive], scores[alive]
    wanted = scores >= max(floor, 1)
    return scores[wanted], postings.ids[racing[wanted]]


def _answers(index: DataFrame, queries: Queries, weights: list[int], n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every query."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        none = np.zeros(0, np.int64)
        best = [(none, none) for _ in queries.ids]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_buffer() for c in ("ids", "sizes", "terms", "holders", "places", "counts")}
                postings = _Postings(row, queries.terms, n_docs, n_terms)
                for q, parts in enumerate(queries.parts):
                    scores, ids = best[q]
                    more, own = best_of_block(postings, parts, weights, k, int(scores[-1]) if len(scores) == k else 1)
                    if len(more):
                        scores, ids = np.concatenate([scores, more]), np.concatenate([ids, own])
                        order = np.lexsort((ids, -scores))[:k]
                        best[q] = scores[order], ids[order]
        for query, (scores, ids) in zip(queries.ids, best):
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    return index.mapInArrow(run, "query long, id long, score long")


def search(
    spark: SparkSession, folder: str, queries: DataFrame, k: int = 20, item: str = "item_id", text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``<item>, rank, <key>, score``: the ``k`` documents of the index at
    ``folder`` with the highest scores above 0 for each query, ties by id."""
    index = spark.read.parquet(folder)
    size = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    asked = queries.where(F.col(item).isNotNull() & F.col(text).isNotNull()).select(F.col(item).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = spark.createDataFrame([], "query long, id long, score long")
    for block in range(blocks if size["docs"] else 0):
        texts: dict[int, list[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            texts.setdefault(row["id"], []).append(bytes(row["text"]))
        own = Queries(texts)
        weights = [term_weight(size["docs"], n) if n else 0 for n in _frequencies(index, own.terms)]
        found = found.union(_answers(index, own, weights, size["docs"], size["terms"], k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(item), "rank", F.col("id").alias(key), "score")
