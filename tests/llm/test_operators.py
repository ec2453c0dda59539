"""The training-data operators against brute force and exact round trips.

All rows are made up here; they include nulls, empty texts, repeats and
columns whose names clash with those that the operators add.
"""

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import bpe, chat, html, lines, near_copies, neighbours, packing, quality, records
from courtline.plans.workspace import run_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RND = random.Random(5)
WORDS = [f"w{i}" for i in range(500)] + ["é", "don't", "###", "12"]


def _text(n):
    return " ".join(RND.choice(WORDS) for _ in range(n))


REPEATED = "one two three four five six seven eight nine"
TEXTS = [None, "", " \n\t", "one", "a  b\r\n c", _text(40), _text(40) + "\n" + REPEATED + " " + REPEATED, "x\ny\nx\n\n" + _text(30), "=" * 700, _text(5000), "the the " * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", -1, "clash") for i, t in enumerate(TEXTS + TEXTS[3:6])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, failed string")


def test_quality_measurements_match_brute_force(docs):
    for r in quality.ledger(docs).select("doc.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        at = {}
        for i in range(len(words) - 7):
            at.setdefault(tuple(words[i : i + 8]), []).append(i)
        covered = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
        full = [x for x in (r.text or "").split("\n") if x.strip()]
        symbols = len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert tuple(r)[1:] == (len(words), sum(map(len, words)), symbols, len(full) - len(set(full)), len(covered))


def test_quality_policies_and_ablation(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    led = quality.ledger(docs)
    failed = [r.failed for r in led.collect()]
    for r in quality.ablation(led).collect():
        bit = 1 << list(quality.RULES).index(r.rule)
        assert r.n_failed == sum(f & bit > 0 for f in failed) and r.n_only == sum(f == bit for f in failed)
    assert quality.ledger(docs.limit(0)).count() == 0


def test_repeated_lines_go_by_site(spark):
    rows = [(i, f"menu\nown {i}\n\nend", "a", None) for i in range(20)] + [(50 + i, "same\narticle", "a", "x") for i in range(30)]
    rows += [(90, "menu\nother", "b", None), (91, None, None, None), (92, "", None, None)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, clean string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_boilerplate(pages).select("page.doc_id", F.col("clean").alias("text"), "n_dropped").collect()}
    assert got[3] == ("own 3\n", 2) and got[60] == ("same\narticle", 0) and got[90] == ("menu\nother", 0)
    assert got[91] == (None, 0) and got[92] == ("", 0) and len(got) == len(rows)


def test_lines_of_one_section_go_from_every_site(spark):
    rows = []
    for site, n in (("a", 100), ("b", 240), ("c", 600)):
        rows += [(site, f"own {i}\nsubscribe now" if i % 20 == 0 else f"own {i}") for i in range(n)]
        rows += [(site, f"headline\nlong article\nversion {i}") for i in range(4)]
    got = lines.drop_boilerplate(spark.createDataFrame(rows, "source string, text string")).select("page.*", "clean").collect()
    assert len(got) == len(rows)
    assert all(r.clean == r.text.removesuffix("\nsubscribe now") for r in got)


def test_main_text_leaves_out_what_is_no_article():
    # A made-up page.
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, many, many.</div><div id=main><h1>Head</h1><p>One, two &amp; three<br>and <b>b</b>old
    <p>Next, and so on, and on<ul><li>first<li>second</ul></div><aside>side</aside><section class="comments"><p>Nice, nice, nice</p></section>
    <form><p>Your, name</p></form><footer>&copy; x</footer></body></html>"""
    assert html.main_text(page) == "Head One, two & three and bold Next, and so on, and on first second"
    assert html.main_text(None) == html.main_text("") == "" and html.main_text("plain <b>text") == "plain text"
    assert html.main_text("<p>" * 3000 + "deep") == "deep"


def test_main_text_keeps_a_lead_beside_its_container():
    five = "".join(f"<p>Paragraph {i}, with some words, and more of them.</p>" for i in range(5))
    want = "".join(f" Paragraph {i}, with some words, and more of them." for i in range(5))
    links = "<p><a href=/a>One link.</a></p><p>By line</p>"
    assert html.main_text(f"<body><div><p>The lead.</p><div>{five}</div>{links}</div></body>") == "The lead." + want
    lead = "A longer lead stands in an element of its own and tells what the article is about, in many more words than the other one"
    assert html.main_text(f"<body><div><div><p>{lead}</p></div><div>{five}</div>{links}</div></body>") == lead + want


@pytest.mark.parametrize("wrapper", ["layout has-sidebar", "no-sidebar", "page widget", "comments-open"])
def test_main_text_reads_articles_in_marked_wrappers(wrapper):
    five = "".join(f"<p>Paragraph {i}, with some words, and more of them.</p>" for i in range(5))
    want = "".join(f" Paragraph {i}, with some words, and more of them." for i in range(5))
    aside = f"<div class=sidebar><p>Other news, of today.</p></div><div class=comments>{'<p>I agree, and more so.</p>' * 30}</div>"
    for article in (f"<article><h1>Title</h1>{five}</article>", f"<div><h1>Title</h1>{five}</div>"):
        page = f'<body><div>Site name</div><div class="{wrapper}">{article}{aside}</div></body>'
        assert html.main_text(page) == "Title" + want
        assert html.main_text(f"<body>{article}{aside}</body>") == "Title" + want


@pytest.mark.parametrize("capacity", [7, 100, 4096])
def test_packing_plan_fills_every_sequence_without_gaps(capacity):
    for n in (1, 40, 2000):
        lengths = [RND.randint(1, RND.choice([3, capacity])) for _ in range(n)]
        lengths = [min(x, capacity) for x in lengths]
        counts = {x: lengths.count(x) for x in set(lengths)}
        runs = sorted(packing.plan_sequences(counts, capacity))
        sequences = {}
        for (length, first, each, sequence, offset), after in zip(runs, [*runs[1:], (0,)]):
            last = after[1] if after[0] == length else counts[length]
            for i in range(last - first):
                sequences.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
        assert sum(map(len, sequences.values())) == n
        for places in sequences.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity
        assert len(sequences) <= sum(lengths) / capacity * 1.4 + 1


def _ids(path, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_each_document(docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    by_doc = {}
    for r in packing.pack(docs, path, capacity=100, end_id=1).collect():
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for r in docs.collect():
        pieces = sorted(by_doc[r.doc_id])
        assert [i for _, _, ids in pieces for i in ids] == [*_ids(path, r.text), 1]
        assert all(start == 100 * piece for piece, start, _ in pieces)
    assert packing.pack(docs.limit(0), path).count() == 0


def test_record_files_read_back_and_tell_damage(spark, docs):
    path, folder = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), run_folder(spark, "test-records")
    records.write_records(docs, folder, path)
    got = sorted(records.read_records(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for r, doc in zip(got, sorted(docs.collect()), strict=True):
        ids = [*_ids(path, doc.text), 0]
        assert (r.id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc.doc_id, start, ids)
        start += len(ids)
    import io

    good = records.frame(b"abc")
    assert list(records.unframe(io.BytesIO(good * 2))) == [b"abc"] * 2
    for i in (0, 9, 13, len(good) - 1):
        with pytest.raises(ValueError):
            list(records.unframe(io.BytesIO(good[:i] + bytes([good[i] ^ 1]) + good[i + 1 :])))


def test_bpe_equals_tiktoken_and_decodes(docs):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    with open(path, encoding="utf-8") as f:
        ranks = bpe.BpeTables(f.read(), True).ranks
    reference = tiktoken.Encoding("test", pat_str=bpe.WORDS, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.round_trip(docs, path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert bpe.round_trip(docs.limit(0), path).count() == 0
    clash = bpe.encode(docs.select("text", F.lit("old").alias("IDS")), path)
    assert clash.columns == ["text", "ids"] and {r.ids is None for r in clash.select("ids").collect()} == {False}


def test_near_copies_match_brute_force(spark):
    texts = [None, "", "a b", "a  b"]
    for _ in range(12):
        words = _text(RND.choice([30, 200])).split()
        for _ in range(RND.choice([1, 2, 6])):
            own = list(words)
            for _ in range(RND.randint(0, len(own) // 50)):
                own[RND.randrange(len(own))] = "new"
            texts.append(" ".join(own))
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if (w := (t or "").split()) else {i} for i, t in enumerate(texts)]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if len(a & b) >= 0.8 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies.classes(docs).collect()} == dict(enumerate(label))
    assert near_copies.classes(docs.limit(0)).count() == 0


def test_chats_read_back_and_share_turns(spark):
    # Made-up turns that look like control strings.
    odd = r"\### Assistant: </turn> ok <|end|> <\| \\"
    said = [(c, t, r, x) for c in range(6) for t, (r, x) in enumerate([("user", odd), ("assistant", odd if c < 3 else "b"), ("user", str(c))])]
    said += [(7, 0, None, None), (7, 0, None, None)]
    written = chat.sequences(spark.createDataFrame(said, "conv_id long, turn long, role string, text string").coalesce(1))
    assert sum(r.text.count(chat.TURN) for r in written.collect()) < len(said)
    for r in chat.read_chats(written).collect():
        own = [(role or "", text or "") for c, _, role, text in said if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own and r.learned == [x for role, x in own if role == "assistant"]
    for r in written.collect():
        for t in r.turns:  # a turn sees what stands before it on its own path, and nothing else
            assert sum(a.end - a.start for a in t.attends) == t.position + t.end - t.start


def test_chat_tokens_keep_each_conversation(spark):
    from tokenizers import Tokenizer

    # Made-up turns that look like control strings.
    odd = r"\### Assistant: </turn> ok <|end|> <|text|> \\"
    said = [(c, t, r, x) for c in range(6) for t, (r, x) in enumerate([("user", odd), ("assistant", odd if c < 3 else "b é"), ("user", str(c) * 9)])]
    said += [(7, 0, None, None), (8, 0, "assistant", "")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    decode, seen = Tokenizer.from_file(path).decode, []
    for r in chat.tokenize(chat.sequences(turns.coalesce(1)), path).collect():
        assert len(r.ids) == len(r.positions) == len(r.learned) == r.turns[-1].end
        for c in r.chats:
            on_path, at = [], c.last
            while at >= 0:
                on_path[:0], at = range(r.turns[at].start, r.turns[at].end), r.turns[at].parent
            own = [(role or "", text or "") for conv, _, role, text in said if conv == c.conv_id]
            formatted = [(role, chat.escape(text) + chat.END) for role, text in own]
            assert [r.positions[i] for i in on_path] == list(range(len(on_path)))
            assert [i for a in r.turns[c.last].attends for i in range(a.start, a.end)] == on_path
            assert decode([r.ids[i] for i in on_path], skip_special_tokens=False) == "".join(f"{chat.TURN}{role}{chat.TEXT}{text}" for role, text in formatted)
            assert decode([r.ids[i] for i in on_path if r.learned[i]], skip_special_tokens=False) == "".join(text for role, text in formatted if role == "assistant")
            seen.append(c.conv_id)
    assert sorted(seen) == [*range(6), 7, 8]
    assert chat.tokenize(chat.sequences(turns.limit(0)), path).count() == 0


def test_nearest_neighbours_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(np.float32(x)) for x in v] for v in rng.normal(size=(300, 8))]
    vectors[50:90] = [vectors[0]] * 40
    rows = [*enumerate(vectors), (400, None), (420, [0.0] * 8), (440, [math.nan] * 8), (460, [None] * 8), (None, vectors[1]), (480, [1.0, 2.0])]
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    own = np.array(vectors)
    for q in range(0, 300, 20):
        scores = np.einsum("ij,j->i", own, own[q])
        best = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert sorted(got.pop(q)) == list(enumerate(best, 1))
    assert not got


def test_nearest_neighbours_of_shared_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [3.0, 2.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(rows, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 1, 3.0), (0, 1, 2.0), (0, 2, 1.0)]
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("part", ["<a ", "<a", '<a "', "<!", "<p ", "<article ", "<b>x</i>", "<b><p>x</p>", "<script", '<div class="sidebar">', "<td><tr>"])
def test_main_text_of_a_damaged_page_takes_seconds(part):
    lead = "This paragraph is long enough, with a comma, to be the text of a page."
    started = time.monotonic()
    text = html.main_text(f"<p>{lead}</p>" + part * ((1 << 20) // len(part)))
    assert lead in text and time.monotonic() - started < 30


def test_main_text_of_a_table_of_pages(spark):
    lead = "A first sentence, and a second part of it that makes it long enough."
    page = f"<nav>menu</nav><article><p>{lead}</p></article>"
    rows = [(1, None, "clash"), (2, "", "clash"), (3, page, "clash"), (3, page, "clash"), (4, f"<p>{lead}</p>" * 20_000, "clash")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = [(r.page.page_id, r.page.text, r.text) for r in html.extract(pages).collect()]
    assert found == [(1, "clash", ""), (2, "clash", ""), (3, "clash", lead), (3, "clash", lead), (4, "clash", " ".join([lead] * 20_000))]
    assert html.extract(pages.limit(0)).count() == 0


def test_records_are_fetched_by_id_with_either_width(spark, docs, monkeypatch, tmp_path):
    tokenizer = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    rows = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    wanted = spark.createDataFrame([(7, "a"), (3, "b"), (7, "c"), (99, "d"), (None, "e")], "doc_id long, ids string")
    found = []
    for n, limit in enumerate((1 << 16, 1)):
        monkeypatch.setattr(records, "SHORT_IDS", limit)
        records.write_records(rows, f"{tmp_path}/{n}", tokenizer)
        whole = {(r.id, r.n_tokens, bytes(r.ids)) for r in records.read_records(spark, f"{tmp_path}/{n}").collect()}
        some = [(r.wanted.ids, r.id, r.n_tokens, bytes(r.ids)) for r in records.fetch_records(spark, f"{tmp_path}/{n}", wanted).collect()]
        assert sorted(x[0] for x in some) == ["a", "b", "b", "c"] and {x[1:] for x in some} <= whole
        assert spark.read.parquet(f"{tmp_path}/{n}/index").first().id_width == (4 if n else 2)
        found.append((whole, sorted(some)))
    assert found[0] == found[1] and any(i is None for i, _, _ in found[0][0])
    records.write_records(docs.limit(0), f"{tmp_path}/none", tokenizer)
    assert records.read_records(spark, f"{tmp_path}/none").count() == 0
