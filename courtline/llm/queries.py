"""The training-data operators applied to the tables of a data folder.

Each function takes ``(spark, sf_dir)``.  The operators return whole texts,
ids and sequences; where a digest of them tells as much, it is returned
instead, worked out from what the operator returned.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import bpe, html, importance, lines, near_copies, neighbours, packing, quality, records, search, url_filter
from courtline.llm.chat import read_chats
from courtline.plans.workspace import run_folder
from courtline.sources.tables import read_table


#: Parts of the sites whose pages are wanted, or not, whatever else is known of them.
SITE_RULES = (
    url_filter.SiteRule("block", "net", "/"),
    url_filter.SiteRule("allow", "example.net", "/en/"),
    url_filter.SiteRule("block", "example.com", "/de/"),
    url_filter.SiteRule("allow", "org", "/fr/"),
)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _decimals(ids: pd.Series) -> pd.Series:
    """Token ids as decimal numbers, joined by one space."""
    digits = [str(i) for i in range(1 << 16)]

    def text(own: bytes) -> str:
        return " ".join([digits[i] if i < 1 << 16 else str(i) for i in np.frombuffer(own, dtype="<u4").tolist()])

    return ids.map(text)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return lines.drop_boilerplate(docs).select("page.doc_id", F.col("clean").alias("text"), "n_dropped")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict of every document."""
    led = quality.ledger(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return led.select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"),
        quality.passes("v1").alias("kept"),
        "failed",
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page."""
    found = html.extract(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 4096 tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    packed = packing.pack(docs, _tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token ids, written to record files and read back."""
    folder = run_folder(spark, "records")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    records.write_records(docs, folder, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return records.read_records(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decimals = F.pandas_udf(_decimals, "string")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(decimals("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of equal and nearly equal documents that each one belongs to."""
    return near_copies.classes(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def chat_digests(written: DataFrame) -> DataFrame:
    """What written chat sequences hold of each conversation, read back."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_chats(written).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to use words as the benchmark does."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    drawn = importance.resample(docs, read_table(spark, sf_dir, "benchmark").select("text"), percent=10, order=1, buckets=10_000)
    return drawn.select("doc.doc_id", "n_features", "weight", "score", "rank")


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages are wanted, by their addresses."""
    judged = url_filter.judge(read_table(spark, sf_dir, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark text best."""
    folder = f"{run_folder(spark, 'search')}/index"
    search.build_index(read_table(spark, sf_dir, "documents").select("doc_id", "text"), folder)
    return search.search(spark, folder, read_table(spark, sf_dir, "benchmark").select("item_id", "text"), k=20)
