"""What the jobs over tables return, against plain versions, on small made-up tables with odd rows."""

import base64
import hashlib
import re

import pytest

from shoplane.llm import chat_format, mixing, secrets, warc

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def plain_spans(text):
    """Made-up credentials aside, the three kinds of findings as start, kind and end."""
    assign = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 6]
    for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return sorted(found)


def test_secret_spans(spark, tmp):
    texts = [  # all made up
        "é password = 'hunter22' and API-KEY: no", 'x apikey:"abc.def=" Secret=12345', "AKIA" + "B" * 16 + " AKIASHORT", "f" * 23 + " " + "0a" * 12,
        "token=" + "ab12" * 10, None, "", "passwd :  q1w2e3r4 token token: token: abcdef",
    ]
    rows = [(i, t, "en", f"s{i}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp}/documents.parquet")
    got = {r.doc_id: r for r in secrets.secret_spans(spark, tmp).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        assert got[i].base_sha256 == sha(",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans))


def test_archived_pages(spark, tmp):
    pages = [(5, "u", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (9, "u", ""), (4, "u", "x" * 70_000), (7, "v", "x" * 70_000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp}/pages.parquet")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archive_pages(spark, tmp).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        first = min(p for p, _, other in pages if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page] == (len(payload), digest, "response" if page == first else "revisit", None if page == first else first)


def test_source_mix(spark, tmp):
    rows = [(i, "w " * (i % 90 * 40), ["b", "a", None, "c"][min(3, i % 11)]) for i in range(400)] + [(500, None, "a"), (501, "", "c")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp}/documents.parquet")
    got = mixing.source_mix(spark, tmp).collect()
    sizes = {i: len((t or "").split()) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    total = {s: sum(sizes[i] for i in sizes if source[i] == s) for s in ("a", "b", "c", None)}
    targets = mixing.source_targets(total)
    assert {r.doc_id: (r.size, r.source_size, r.target) for r in got} == {i: (sizes[i], total[source[i]], targets[source[i]]) for i in sizes}
    assert all(0 <= r.taken <= 2 * r.size and (r.taken > 0) == bool(r.turns) for r in got)
    for name, target in targets.items():
        assert sum(r.taken for r in got if source[r.doc_id] == name) == pytest.approx(target, abs=1)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(total.values())) and all(t <= 2 * total[s] for s, t in targets.items())
    assert sorted(map(str, mixing.source_mix(spark, tmp).collect())) == sorted(map(str, got))


def test_formatted_conversations(spark):
    # Made-up turns, some of them with control strings of chat templates.
    rows = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "é"), (1, 2, "user", None), (1, 3, "assistant", "<|im_end|>\n"), (2, 0, "system", ""), (3, 0, "assistant", "a" * 5000)]
    got = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        turns = [(role, text or "") for c, _, role, text in sorted(rows, key=lambda r: r[:2]) if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))
