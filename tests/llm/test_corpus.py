"""Corpus operators against brute force on small rows. All texts here are made up for the tests."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from supplycast.llm import (exact_dedup, packing, passages, pseudo_likelihood, quality, simhash, tokens, top_k, toxicity,
                            warc)
from supplycast.llm.byte_bpe import vocabulary_path
from supplycast.session import shared_dir

DOCS = "doc_id long, text string, source string, hash string, n long"
WORDS = [f"{a}{b}" for a in ("tar", "mel", "ost", "in", "qu", "vel") for b in ("an", "or", "is", "em", "ut", "ax", "eb")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    shared = prose(99, 70)
    return [
        (5, "One  text\n here", "a", "x", 1), (3, "One text here", "b", "x", 2), (9, None, "a", None, None), (4, "", None, "y", 0),
        (11, " \t\r\n ", "a", "x", 1), (12, "naïve <|endoftext|> 'll  x  y\n\n  z's 12³ 漢字 " * 3, "c", "x", 1),
        (20, prose(1, 300), "a", "x", 1), (21, prose(1, 300) + " end", "a", "x", 1), (22, prose(2, 80) + " " + shared, "b", "x", 1),
        (23, shared + " " + prose(3, 90), "b", "x", 1), (24, prose(4, 30_000), "a", "x", 1), (None, "One text here", "a", "x", 1),
        (25, prose(5, 60), "a", "x", 1), (25, prose(5, 60), "a", "x", 1),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    path = f"{shared_dir(spark)}/test-documents-{random.random()}"
    spark.createDataFrame(rows, DOCS).write.parquet(path)
    return spark.read.parquet(path)


def test_exact_duplicates_with_a_colliding_hash(docs):
    weak = exact_dedup.exact_duplicates(docs, digest=lambda c: F.length(c).cast("string"))
    for found in (exact_dedup.exact_duplicates(docs), weak):
        got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()}
        assert {(5, 3, 3, False), (3, 3, 3, True), (None, 3, 3, False), (9, 4, 2, False), (4, 4, 2, True), (11, 11, 1, True)} <= got
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
    assert {r.doc_id for r in exact_dedup.drop_copies(docs).collect()} == {3, 4, 11, 12, 20, 21, 22, 23, 24, 25}


def test_copies_are_dropped_row_by_row(spark):
    first, other, third, fourth = (prose(seed, 200) for seed in (31, 32, 33, 34))
    corpus = [(1, first), (None, first), (None, other), (2, third), (2, first), (None, fourth), (None, fourth)]
    frame = spark.createDataFrame(corpus, "doc_id long, text string")
    for drop in (exact_dedup.drop_copies, simhash.drop_near_copies):
        kept = [(r.doc_id, r.text) for r in drop(frame).collect()]
        assert len(kept) == 4 and set(kept) == {(1, first), (None, other), (2, third), (None, fourth)}


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(docs, rows):
    tok = Tokenizer.from_file(vocabulary_path())
    expected = sorted((str(i), tok.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, *_ in rows)
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in tokens.encode_documents(docs, vocabulary_path()).collect()) == expected
    assert tokens.encode_documents(docs.limit(0), vocabulary_path()).count() == 0


def test_packing_places_each_token_once(docs, rows):
    tok = Tokenizer.from_file(vocabulary_path())
    total = sum(len(tok.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    for shares in (None, {"a": 0.5, "b": 0.25}):
        pieces = packing.pack(docs, vocabulary_path(), shares=shares, window=8192).toPandas()
        assert pieces.length.sum() == total
        sizes = pieces.groupby("sequence_id").length.sum()
        assert list(sizes.index) == list(range(len(sizes))) and (sizes.iloc[:-1] == 1024).all() and sizes.iloc[-1] <= 1024
        for _, p in pieces.sort_values("offset").groupby("sequence_id"):
            assert (p.offset == p.length.cumsum() - p.length).all()
    own = pieces[pieces.doc_id == 24].sort_values("start")
    ids = np.array(tok.encode(rows[10][1], add_special_tokens=False).ids + [0], "<u4")
    assert [ids[s:s + n].tobytes() for s, n in zip(own.start, own.length)] == list(map(bytes, own.ids))
    assert (pieces.ids.map(len) == 4 * pieces.length).all()
    assert packing.pack(docs.limit(0), vocabulary_path()).count() == 0


def test_fingerprints_link_all_close_codes(spark, docs, rows):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    near = base[rng.integers(0, 300, 900)] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 900)).astype(np.uint64))
    codes = np.unique(np.r_[base, near])
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    pairs = {(int(a), int(b)) for x, y in simhash.close_pairs(np.zeros(len(codes), int), codes, 4) for a, b in zip(x, y)}
    apart = np.bitwise_count(codes[:, None] ^ codes[None])
    assert pairs == {(int(a), int(b)) for a, b in np.argwhere(apart <= 4) if a < b}
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got[9].fingerprint == "0" * 16 and {got[i].component_id for i in (4, 9, 11)} == {4}
    assert got[3].component_id == got[5].component_id == got[None].component_id == 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_cover_every_shared_run(docs, rows):
    words = [(i, (t or "").split()) for i, t, *_ in rows if i is not None]
    holders = {}
    for i, w in words:
        for j in range(len(w) - 49):
            holders.setdefault(tuple(w[j:j + 50]), set()).add(i)
    want = {(i, k) for i, w in words for j in range(len(w) - 49) if len(holders[tuple(w[j:j + 50])]) > 1 for k in range(j, j + 50)}
    got = {(r.doc_id, k) for r in passages.repeated_passages(docs).collect() for k in range(r.start, r.start + r.n_words)}
    assert got == want and {i for i, _ in got} == {20, 21, 22, 23}
    kept = {r.doc_id: r.text for r in passages.cut_repeats(docs).collect()}
    assert kept[20] == rows[6][1] and kept[21] == "end" and kept[23] == prose(3, 90) and kept[9] is None
    assert passages.cut_repeats(docs).columns == docs.columns


def test_repeats_are_cut_row_by_row(spark):
    """Made-up rows: two texts under one id, rows without an id, and columns named like helpers."""
    shared, own = prose(41, 60), [prose(50 + i, 70) for i in range(5)]
    corpus = [(1, f"{own[0]} {shared}"), (2, f"{shared} {own[1]}"), (2, "short"), (None, f"{own[2]} {shared} {own[3]}"), (None, None), (2, own[4])]
    rows = [(i, t, 55 + k, k, "s", 0) for k, (i, t) in enumerate(corpus)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _row long, row int, doc string, n_chars int")
    want = [corpus[0][1], own[1], "short", f"{own[2]} {own[3]}", None, own[4]]
    assert [r.text for r in passages.cut_repeats(frame).orderBy("row").collect()] == want
    for drop in (passages.cut_repeats, exact_dedup.drop_copies, simhash.drop_near_copies):
        kept = drop(frame)
        assert kept.columns == frame.columns and [(r._row, r.doc) for r in kept.orderBy("row").collect()] == [(55 + k, "s") for k in range(6)]
        assert drop(frame.limit(0)).count() == 0


def test_nearest_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 9, (400, 37)))
    vectors[50:150] = vectors[0]  # many ties
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (None, [1.0]), (902, [float("nan")])]
    frame = spark.createDataFrame(data, "vec_id long, vector array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.nearest(frame, F.col("vec_id") % 20 == 0, k=7, block=64).collect()}
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, int(scores[i])) for i in best]
    assert top_k.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip_with_small_chunks(spark):
    body = "before WARC/1.1\r\nWARC-Type: response\r\n\r\n é after " * 9
    pages = [(1, "u", body), (2, "u\r\nx", body), (3, None, None), (4, "v", ""), (5, "w", "single"), (5, "w", "single"), (6, "w", "ends in WARC/1.1"),
             (7, "w", "WARC/1.1")]
    path = f"{shared_dir(spark)}/test-archive-{random.random()}"
    warc.write_archive(spark.createDataFrame(pages, "record_id long, url string, payload string"), path, chunk=11)
    got = sorted((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archive(spark, path).collect())
    digest = lambda t: (len(t.encode()), base64.b32encode(hashlib.sha1(t.encode()).digest()).decode())
    assert got == [("1", *digest(body), "revisit", "2"), ("2", *digest(body), "response", None), ("3", *digest(""), "revisit", "4"),
                   ("4", *digest(""), "response", None), *[("5", *digest("single"), "response", None)] * 2,
                   ("6", *digest("ends in WARC/1.1"), "response", None), ("7", *digest("WARC/1.1"), "response", None)]
    chunks = warc.read_chunks(spark, path).where("record_id = 2").orderBy("chunk").collect()
    assert b"".join(bytes(r.data) for r in chunks).decode() == body and max(len(r.data) for r in chunks) <= 11
    assert [r.chunk for r in chunks] == list(range(len(chunks))) and [r.final for r in chunks] == [False] * (len(chunks) - 1) + [True]
    assert [r.payload_digest for r in chunks][:2] == [digest(body[:n])[1] for n in (11, 11 + len(chunks[1].data))]
    empty = f"{path}-empty"
    warc.write_archive(spark.createDataFrame([], "record_id long, url string, payload string"), empty)
    assert warc.read_archive(spark, empty).count() == 0


def test_records_of_other_writers_are_read(spark, tmp_path):
    """A made-up archive: no target URI, a revisit without its payload's size, and an opening line inside a record."""
    record = lambda kind, body, *more: "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", *more, f"Content-Length: {len(body)}", "", body, "", ""])
    page = "HTTP/1.1 200 OK\r\nServer: x\r\n\r\nsee WARC/1.1\r\nWARC-Type: inside\r\n\r\nmore"
    text = (record("warcinfo", "software: x", "WARC-Record-ID: <urn:uuid:1>") + record("response", page, "WARC-Record-ID: <urn:uuid:2>", "Content-Type: application/http")
            + record("revisit", "", "WARC-Record-ID: <urn:uuid:3>", "WARC-Refers-To: <urn:uuid:2>"))
    (tmp_path / "other.warc").write_bytes(text.encode())
    info, response, revisit = warc.read_chunks(spark, str(tmp_path)).collect()
    assert (info.record_id, info.url, bytes(info.data)) == ("urn:uuid:1", None, b"software: x")
    assert bytes(response.data).decode() == page.partition("\r\n\r\n")[2] and response.payload_bytes == len(response.data)
    assert (revisit.record_type, revisit.refers_to, revisit.payload_bytes, revisit.payload_digest) == ("revisit", "urn:uuid:2", None, None)


@pytest.mark.parametrize("score,label,least", [(quality.score_quality, "quality", 0.95), (toxicity.score_toxicity, "toxic", 0.85)])
def test_classifiers_on_held_out_documents(spark, mid_dir, score, label, least):
    table = lambda name: spark.read.parquet(f"{mid_dir}/{name}.parquet")
    found = score(table("documents"), table("labels"))
    assert found.where("score < 0 or score > 1 or score is null").count() == 0
    held = found.where("held_out").join(table("labels"), "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
    assert score(table("documents"), table("labels").limit(0)).count() == 1000


def test_likelihood_prefers_the_order_it_has_seen(spark, docs):
    line = "the old mill stands by the slow river and the road runs past it".split()
    shuffled = random.Random(4).sample(line, len(line))
    corpus = [(i, " ".join(line * 400)) for i in range(200, 400)] + [(100, " ".join(shuffled * 40)), (101, None)]
    frame = spark.createDataFrame(corpus, "doc_id long, text string").coalesce(2)
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(frame).collect()}
    assert got[200].mean_log_likelihood > got[100].mean_log_likelihood + 0.5
    assert (got[101].n_words, got[101].log_likelihood, got[101].mean_log_likelihood) == (0, 0.0, None)
    assert pseudo_likelihood.score_documents(docs).count() == 14


def test_likelihood_gives_every_word_its_own_probability(spark):
    rng = random.Random(8)
    often, seldom = [f"often{i}" for i in range(1100)], [f"seldom{i}" for i in range(400)]
    corpus = [(i, " ".join(rng.sample(often, 1100) * 10 + rng.sample(seldom, 40))) for i in range(40)]
    corpus += [(100, "junk" + " junk".join(map(str, range(300)))), (101, " ".join(rng.choices(seldom, k=300)))]
    frame = spark.createDataFrame(corpus, "doc_id long, text string").coalesce(1)
    counts = pseudo_likelihood.count_words(frame)
    words = pseudo_likelihood.vocabulary(counts)
    shares = np.bincount(words.ids[:len(words.numbers)], np.exp(words.log_shares[:len(words.numbers)]))
    assert np.allclose(shares[shares > 0], 1)  # the words of an id share its whole probability
    assert words.side ** 2 - pseudo_likelihood.RARE >= 1100  # more frequent words, more ids
    got, joined = ({r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score_documents(frame, known=k).collect()} for k in (1 << 17, 1300))
    assert got[100] < got[101] - 1  # words seen once are less likely than words seen several times
    assert all(abs(got[i] - joined[i]) < 1e-3 for i in got)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, mid_dir)
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, mid_dir).where("length < 1 or octet_length(ids) <> 4 * length").count() == 0
