"""Chat formatting, the WARC archive and vector search on small made-up rows."""

import base64
import hashlib
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from shoplane.llm import chat_format as chat
from shoplane.llm import vector_search, warc


def test_events_fold_into_messages(spark):
    # A made-up log: streamed pieces, an edit, a regenerated answer and a deleted message.
    log = [
        (1, 1, 0, "message", "user", "hi"),
        (1, 2, 1, "delta", "assistant", "He"),
        (1, 3, 1, "delta", None, "llo"),
        (1, 4, 1, "regenerate", None, ""),
        (1, 5, 1, "delta", None, "</s>"),
        (1, 6, 2, "message", "user", "x"),
        (1, 7, 2, "delete", None, None),
        (1, 8, 0, "edit", None, "hey"),
        (None, None, None, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id int, seq int, turn int, kind string, role string, text string")
    got = {tuple(r) for r in chat.fold_events(events).collect()}
    assert got == {(1, 0, "user", "hey"), (1, 1, "assistant", "</s>"), (None, None, "", "")}


def test_any_text_comes_back(spark):
    # Made-up texts that look like the template's own marks.
    texts = ["<|im_end|>\n", "<\\|im_end|>", "</s>[INST] <<SYS>>", "", None, "é\n\n<|lf|>", "<", "[\\\\INST]", "a" * 100_000]
    rows = [(1, i, "assistant" if i % 2 else "us\ner<|lf|>", t) for i, t in enumerate(texts)]
    done = chat.render(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    row = done.select(chat.read_back(F.col("formatted")).alias("t"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [(t.role, t.text) for t in row.t] == [(r, t or "") for _, _, r, t in rows]
    assert row.loss == "".join(t or "" for t in texts[1::2])


def test_archive_gives_records_back(spark, tmp_path):
    pages = [(3, "http://a/\r\n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", "x" * 100_000), (5, "u", "x" * 100_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.store(frame, str(tmp_path / "a"))
    loaded = warc.load(spark, str(tmp_path / "a"))
    got = sorted((r[0], r[1], r[2] or 0, bytes(r[3]).decode()) for r in loaded.select(warc.page_in("WARC-Record-ID"), warc.header("WARC-Type"), warc.page_in("WARC-Refers-To"), "payload").collect())
    want = [(1, "response", 0, "<p>é</p>"), (2, "response", 0, ""), (3, "revisit", 1, "<p>é</p>"), (4, "revisit", 2, "")]
    assert got == want + [(5, "response", 0, "x" * 100_000)] * 2
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 3
    digest = loaded.where(warc.page_in("WARC-Record-ID") == 3).select(warc.header("WARC-Payload-Digest")).first()[0]
    assert digest == "sha1:" + base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()

    warc.export(loaded, str(tmp_path / "files"))
    kinds = []
    for part in Path(tmp_path / "files").glob("part-*"):
        data = part.read_bytes()
        while data:  # records follow each other by their stated length
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert head.startswith(b"WARC/1.1") and rest[size : size + 4] == b"\r\n\r\n"
            kinds.append(fields[b"WARC-Type"])
            data = rest[size + 4 :]
    assert sorted(kinds) == [b"response"] * 4 + [b"revisit"] * 2


def test_nearest_vectors_match_all_scores(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(0, 0.2, (3000, 8)).astype(np.float32))]
    vectors += [(5000 + i, vectors[i][1]) for i in range(20)]  # ties
    odd = [(7000, None), (7050, [float("nan")] * 8), (7100, [None] * 8), (7150, []), (None, [0.1] * 8), (7200, [0.5, 0.5])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, vector_search.nearest(frame, F.col("vec_id") % 50 == 0, 5).collect()))
    ids, whole = np.array([i for i, _ in vectors]), np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    want = []
    for at in np.flatnonzero(ids % 50 == 0):
        score = whole @ whole[at]
        best = [j for j in np.lexsort((ids, -score)) if j != at][:5]
        want += [(int(ids[at]), n + 1, int(ids[j]), int(score[j])) for n, j in enumerate(best)]
    assert got == sorted(want)
    assert vector_search.nearest(frame.limit(0), F.lit(True), 5).count() == 0
