"""Fill-in-the-middle texts: exact round trips. All texts are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from supplycast.llm import fill_in_middle as middle

TEXTS = ["One text here", "", None, "é", "漢字🙂 and more " * 300, "has <S> a mark", "last"]


def test_texts_are_cut_arranged_and_restored(spark):
    rows = [(i if i % 9 else None, TEXTS[i % len(TEXTS)], "own", i) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, form string, place long").repartition(3)
    found = middle.fill_in_middle(frame, size=7)  # many frames a text
    assert found.columns == ["doc_id", "place", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = found.withColumns({"written": middle.read_text(F.col("output")), "digest": middle.text_sha256(F.col("output")),
                             "back": middle.read_text(middle.restore(F.col("output"), F.col("form")))}).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        body = rows[r.place][1] or ""
        assert r.n == len(body) and r.back == body and r.digest == hashlib.sha256(r.written.encode()).hexdigest()
        if r.form == "plain":
            assert r.written == body and r.prefix_chars is None and r.middle_chars is None
        else:
            assert body and "<S>" not in body
            first, second = r.prefix_chars, r.prefix_chars + r.middle_chars
            prefix, suffix, gap = f"<P>{body[:first]}", f"<S>{body[second:]}", f"<M>{body[first:second]}"
            assert r.written == (prefix + suffix if r.form == "psm" else suffix + prefix) + gap
    assert middle.fill_in_middle(frame.limit(0)).count() == 0


def test_frames_between_the_cuts_are_not_compressed_again():
    codec = middle.Codec()
    frames = codec.frames("abcdefghij", 2)
    parts = list(codec.part(frames, 1, 8))
    assert [n for n, _ in parts] == [1, 2, 2, 2] and [d for _, d in parts[1:]] == [f["data"] for f in frames[1:4]]
