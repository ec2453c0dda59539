"""Quality rules as a ledger of measurements and failure bits.

Every rule is evaluated once per document.  The ledger keeps what was
measured and one bit per failed rule, so that a policy (a versioned set of
rules) is a bit mask: changing it, or asking what one rule costs, never reads
a text again.

Odd input: a null or empty text has no words and so fails ``few_words``;
repeated rows are judged each on its own; an empty table gives an empty
ledger.  The caller's columns are carried in one struct, so their names never
clash with the ledger's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: space and the ASCII controls tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8

#: Rules by bit position.  A rule's position never changes; new ones follow.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

#: A policy names the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbol_heavy", "repeated_lines", "odd_word_length"),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _window_hashes(words: Column) -> Column:
    """One hash per window of ``WINDOW`` words.

    Hashes of single words are joined to pairs, the pairs to fours, the fours
    to eights, so a window costs three steps instead of eight.  Each step is
    bound to a name by a one-element array and so computed once."""

    def widen(width: int):
        return lambda s: F.transform(s, lambda h, i: F.xxhash64(h, F.get(s, i + width)))

    bound = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    for width in (1, 2, 4):
        bound = F.transform(bound, widen(width))
    return F.slice(F.get(bound, F.lit(0)), 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more.

    ``hashes`` holds one hash per window start.  Sorting them with their
    positions puts equal windows side by side; the covered words are the
    union of the windows that start at those positions."""
    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        twin = lambda e, i: (e["h"] == F.get(s, i - 1)["h"]) | (e["h"] == F.get(s, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(s, lambda e, i: F.coalesce(twin(e, i), F.lit(False))), lambda e: e["i"]))

    def covered(p: Column) -> Column:
        # The last start has no next one; least() then gives the whole window.
        steps = F.zip_with(F.slice(p, 2, F.size(p)), p, lambda b, a: F.least(b - a, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # A one-element array binds each step to a name, so that it is computed
    # once per document and not once per element of the lambda that reads it.
    bound = F.transform(F.transform(F.array(by_hash), starts), covered)
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.get(bound, F.lit(0))).otherwise(0)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``doc`` (the row as given), the measurements
    ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``
    (long) and ``failed`` (long, one bit per rule of ``RULES``)."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.filter(F.split(body, WORD_GAP), lambda w: w != "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
        F.length(F.regexp_replace(body, SYMBOLS, "")).alias("n_symbols"),
    )
    measured = rows.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes(F.col("words")).alias("hashes"),
    )
    counted = measured.withColumn("n_repeat_words", _repeated_words(F.col("hashes")).cast("long")).drop("hashes")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return counted.withColumn("failed", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_good(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that pass ``policy``, with their own columns only."""
    return ledger(docs, text).where(passes(policy)).select("doc.*")


def ablation(led: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of ``policy`` does: ``rule``, ``n_failed`` documents that
    fail it, and ``n_only`` that no other rule of the policy rejects.

    The ledger is first counted by its failure bits, so at most one row per
    combination of rules is left to take apart."""
    mask = policy_mask(policy)
    combos = led.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy]])
    return (
        combos.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )
