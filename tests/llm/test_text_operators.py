"""The operators on documents, against plain versions over small made-up texts."""

from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from shoplane.llm import language_id, mixing, packing, secrets, simhash, sketch, substring_dedup
from shoplane.llm.components import connected

# Made up for the tests: clashing extra columns, nulls, repeated rows and repeated ids.
SCHEMA = "doc_id long, text string, lang string, source string, id int, size int, start int, spans string, findings string"


def numbered(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    shared = numbered("s", 60)
    texts = [
        (1, shared, "en", "a"),
        (2, f"before {shared} after", "en", "a"),
        (3, numbered("x", 40), "en", "b"),
        (3, numbered("y", 40), "en", "b"),
        (4, None, None, None),
        (5, "", "en", "b"),
        (6, " \n\t", "en", None),
        (7, "la la " * 50, "fr", "c"),
        (8, numbered("x", 40), "en", "b"),
        (8, numbered("x", 40), "en", "b"),
        (None, "one two", "en", "b"),
        (9, numbered("long", 20_000), "en", "c"),
        (10, 'password = "made-up-1" token', "en", "a"),
    ]
    return spark.createDataFrame([(*t, 1, 2, 3, "x", "y") for t in texts], SCHEMA)


def key(row):
    return tuple((x is not None, x) for x in row)


def test_repeated_passages_go(docs):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for doc_id, words in rows:
        gone = set()
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                gone |= set(range(i, i + 35))
        want.append((doc_id, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    got = substring_dedup.remove_repeats(docs).select("doc_id", "text", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_repeated_passages_with_crowded_prefixes(docs, monkeypatch):
    want = sorted(map(tuple, substring_dedup.remove_repeats(docs).collect()), key=key)
    monkeypatch.setattr(substring_dedup, "GROUP", 0)
    assert sorted(map(tuple, substring_dedup.remove_repeats(docs).collect()), key=key) == want


def test_passage_that_all_share_is_not_one_group(spark, monkeypatch):
    grow = substring_dedup._grow_subtrees

    def limited(width):
        inner = grow(width)

        def run(batches):
            held = list(batches)
            sizes = Counter(p for b in held for p in b.column("prefix").to_pylist())
            assert max(sizes.values(), default=0) <= 5
            yield from inner(iter(held))

        return run

    monkeypatch.setattr(substring_dedup, "_grow_subtrees", limited)
    monkeypatch.setattr(substring_dedup, "GROUP", 5)
    passage = numbered("p", 50)
    rows = [(i, f"{numbered(f'a{i}x', 40)} {passage} {numbered(f'b{i}x', 40)}") for i in range(20)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: " ".join(text.replace(passage, "").split()) for i, text in rows}


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    rows = [(r.doc_id, plain_simhash(r.text)) for r in docs.collect()]
    parent = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if (a ^ b).bit_count() <= 4:
                    parent[i] = parent[j] = min(parent[i], parent[j])
    names = {p: min((r[0] for r, q in zip(rows, parent) if q == p and r[0] is not None), default=None) for p in parent}
    want = [(doc_id, f"{f:016x}", names[p]) for (doc_id, f), p in zip(rows, parent)]
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=key) == sorted(want, key=key)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(parent))


@pytest.mark.parametrize("bucket", [2048, 40])
def test_bucket_links_match_all_pairs(monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    draw = np.random.default_rng(3)
    values = [int(x) for x in draw.integers(0, 2**63, 8)]
    for center in list(values):
        values += [center ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 9), replace=False)) for _ in range(60)]
    values = np.array(sorted(set(values)), dtype=np.uint64)
    place = {int(v): i for i, v in enumerate(values)}
    want = got = np.arange(len(values))
    for i in range(len(values)):
        near = np.flatnonzero(np.bitwise_count(values[i] ^ values) <= 4)
        want = simhash.merge(want, np.full(len(near), i), near)
    for mask in simhash.block_masks(4, list(range(64))):
        for bits in np.unique(values & mask):
            a, b = simhash.bucket_links(values[values & mask == bits], 4, int(mask))
            got = simhash.merge(got, np.array([place[int(x)] for x in a], dtype=int), np.array([place[int(x)] for x in b], dtype=int))
    assert (want == got).all()


def test_connected_groups_of_chains(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 250), (7, 7), (None, 3)]
    roots = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 0 for i in range(101)} | {200: 200, 250: 200, 300: 200}


def test_secrets(spark):
    # Made up: none of these is a credential.
    hexed, token = "0123456789abcdef01234567", "Zz9Yy8Xx7Ww6Vv5Uu4Tt3"
    texts = [f"é API_KEY: 'abc123' secret=short {hexed}", f"AKIA{'A1' * 8} {token}", None, "", "no: secrets = here"]
    copied = "Copied1Example2Token3Value4"
    rows = [(i, t, "o") for i, t in enumerate(texts)] + [(100 + i, f"see {copied}", f"o{i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: [(secrets.KINDS[f.rank], f.start, f.stop) for f in r.findings] for r in secrets.scan(docs).collect()}
    first = texts[0]
    assert found[0] == [("assign", 2, first.index("'abc") + 7), ("hex", first.index(hexed), len(first))]
    assert found[1] == [("access", 0, 20), ("owned", 21, 21 + len(token))]
    assert all(found[i] == [] for i in (2, 3, 4, 100, 104))
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean[1] == "[access] [owned]" and clean[2] is None and clean[100] == f"see {copied}"


def test_secret_repeated_by_one_owner_is_live(spark):
    # Made up: not a credential.
    token = "Hot1Source2Token3Value4"
    docs = spark.createDataFrame([(i, f"use {token}", "o") for i in range(12)], "doc_id long, text string, source string")
    found = [f for r in secrets.scan(docs).collect() for f in r.findings]
    assert [(f.value, f.owners, f.repositories, f.copied) for f in found] == [(token, 1, 12, False)] * 12
    assert {r.text for r in secrets.redact(docs).collect()} == {"use [owned]"}


def test_spans_tell_copied_secrets(spark, tmp):
    # Made up: neither is a credential.
    rows = [(i, "password=example1", f"o{i}") for i in range(4)] + [(9, "password=private1", "o9")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp}/documents.parquet")
    got = {r.doc_id: (r.spans, r.copied_spans) for r in secrets.secret_spans(spark, tmp).collect()}
    assert got == {i: ("assign:0:17", "assign:0:17") for i in range(4)} | {9: ("assign:0:17", "")}


def test_languages(spark):
    english, french = "the cat and the dog were here with them ", "le chat et le chien sont ici avec nous "
    model = language_id.learn({"en": english * 5, "fr": french * 5})
    rows = [(1, "THE DOG and the cat " * 400), (2, "le chien, le chat!"), (3, None), (4, ""), (5, "12 + 34"), (6, "漢字")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.predict(docs, model, ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "fr", "und", "und", "und"]
    assert got[6].lang_pred in ("en", "fr") and all(0 <= r.score <= 1 for r in got.values())
    assert language_id.predict(docs, language_id.learn({}), ["doc_id"]).first().lang_pred == "und"


def test_languages_with_long_texts_only_are_learned(spark):
    english, french = "the cat and the dog were here with them ", "le chat et le chien sont ici avec nous "
    rows = [(1, "7 " * 15_000 + english * 1000, "en"), (2, french * 5, "fr"), (3, "the dog and the cat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert model.languages == ["en", "fr"]
    assert {r.doc_id: r.lang_pred for r in language_id.predict(docs, model, ["doc_id"]).collect()} == {1: "en", 2: "fr", 3: "en"}


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the cat", None), (2, "12 + 34", None), (3, None, None), (4, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_phrases_are_longest_matches():
    model = language_id.learn({"x": "abcde"})
    # abcde ab x de; z z; then one text of two blocks, which ends a phrase.
    got = language_id.phrases(model, [b"abcdeabxde", b"zz", b"", b"abcd" * 129])
    assert got.ravel().tolist() == [4, 2, 0, 129]


def test_targets_stop_at_twice_the_size():
    got = mixing.source_targets({"b": 100, "a": 10, None: 40})
    assert got["a"] == 20 and sum(got.values()) == pytest.approx(225)
    assert all(got[s] <= 2 * n for s, n in {"b": 100, "a": 10, None: 40}.items())
    assert mixing.source_targets({}) == {}


def test_mix_takes_each_target(docs):
    rows = mixing.taken_words(*mixing.mix(docs)).collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert sum(r["size"] for r in own) == own[0].source_size
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_packing_loses_nothing(docs):
    rows = packing.pack(docs).collect()
    assert sum(r.n_tokens for r in rows) == sum(len((r.text or "").split()) for r in docs.collect())
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.n_tokens <= r.capacity
        ends[r.sequence_id] = r.offset + r.n_tokens
    place, _, capacity = packing.pack_sizes([5, 3, 3, 2, 1], [4, 8])
    assert sum(capacity) <= 16 and len(place) == 5


def test_sketches(spark):
    import pyarrow as pa

    text = numbered("w", 4000)
    a, part, other, none, same = sketch.sketch(pa.array([text, numbered("w", 1000), numbered("v", 900), None, text.replace(" ", "\n")]))
    assert a == same and none == ""
    assert sketch.contained(part, a) == 1 and sketch.contained(a, other) == 0 and sketch.contained(none, a) == 0
    assert sketch.contained(none, "") == 1
    assert sketch.contained(sketch.merged(a, other), other) == 1


def test_short_texts_have_sketches_of_their_own():
    import pyarrow as pa

    short = sketch.sketch(pa.array([f"w{i}" for i in range(100)]))
    assert "" not in short and len(set(short)) == 100
    assert sketch.contained(short[0], short[1]) == 0 and sketch.contained(short[0], short[0]) == 1
    above = sorted(s for s in short if int(s, 16) >= 2**62)
    long = sketch.sketch(pa.array([numbered("v", 900)]))[0]
    assert sketch.merged(above[0], long) == long == sketch.merged(long, above[0])
    assert sketch.merged(above[1], above[0]) == above[0] == sketch.merged(above[0], "")


@pytest.mark.parametrize(
    "job",
    [
        substring_dedup.remove_repeats, simhash.near_duplicates, simhash.one_of_each, secrets.scan, secrets.redact,
        packing.pack, mixing.mixed_documents, lambda d: language_id.predict(d, language_id.fit(d), ["doc_id"]),
    ],
)
def test_no_documents(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_addresses_and_names_are_no_secrets():
    """Made-up texts, the last three with a made-up credential."""
    plain = ["see example.org/blog/2024/01/15/how-to-bake-bread", "id 123e4567-e89b-12d3-a456-426614174000", "photo_20240115_holiday_in_norway_2",
             "https://v.example/watch/a8Kd93jfLq02Zm47XcVb", "internationalization2024conference", "call +49-170-1234567890123456789"]
    assert [secrets.findings(t) for t in plain] == [[]] * len(plain)
    token = "x9Kd93jfLq02Zm47XcVbT1"
    for text in (f"use {token}", f"https://a.example {token}", f"a/{token}"):
        assert [text[a:b].endswith(token) for a, kind, b, _ in secrets.findings(text)] == [True]


def test_owners_are_counted_in_the_whole_corpus(spark):
    token = "x9Kd93jfLq02Zm47XcVbT1"  # made up
    corpus = spark.createDataFrame([(i, f"use {token}", f"s{i}", "kept") for i in range(3)], "doc_id long, text string, source string, findings string")
    left = corpus.where("doc_id = 0")
    assert [tuple(r) for r in secrets.redact(left).collect()] == [(0, "use [owned]", "s0", "kept")]
    assert [tuple(r) for r in secrets.redact(left, corpus=corpus).collect()] == [(0, f"use {token}", "s0", "kept")]


def test_every_beginning_of_the_mix_is_near_its_weights(spark):
    sizes = {"a": 400, "b": 300, "c": 300}
    docs = spark.createDataFrame([(i * 10 + ord(s), "w " * 500, s) for s, n in sizes.items() for i in range(n)], "doc_id long, text string, source string")
    laid, pieces = mixing.mix(docs)
    names = {r.number: r.source for r in laid.select("number", "source").distinct().collect()}
    slots = sorted((r.slot, names[r.number]) for r in pieces.select("slot", "number").distinct().collect())
    goal = mixing.source_targets({s: n * 500 for s, n in sizes.items()})
    for end in range(20, len(slots), 7):
        for source, words in goal.items():
            share = sum(s == source for _, s in slots[:end]) / end
            assert abs(share - words / sum(goal.values())) < 4 / end
    order = [r.source for r in mixing.mixed_documents(docs).collect()]
    for end in range(100, len(order), 50):
        assert all(abs(order[:end].count(s) / end - order.count(s) / len(order)) < 8 / end + 0.02 for s in sizes)


def test_pipeline_keeps_columns_and_ordinary_texts(spark, tmp):
    """Made-up documents with columns that the operators use as well."""
    words = "the quick brown fox jumps over a lazy dog while seven wizards mix potions in old towers near the river".split()
    draw = np.random.default_rng(7)
    texts = [" ".join(draw.choice(words, 60)) + f" see example.org/blog/2024/01/15/how-to-bake-bread-{i}" for i in range(40)]
    rows = [(i, t, "en" if i % 2 else None, "one", len(t or ""), 0.5, "x", "y") for i, t in enumerate([*texts, texts[0], "123 456", None])]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, findings string"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{tmp}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp)
        assert docs.columns == [c.split()[0] for c in columns.split(", ")], name
    got = docs.distinct().collect()
    assert {r.text for r in got} == set(texts) and {r.lang for r in got} == {"en"} and {(r.score, r.lang_pred, r.findings) for r in got} == {(0.5, "x", "y")}
    assert corpus_pipeline.run(spark, tmp).select("doc_id").distinct().count() == 40


def test_stored_moves_are_those_of_the_automaton():
    text = ("the cat sat on the mat, the rat ate the hat; " * 3 + "zebra quilt jumps vexing fjord").encode()
    codes = {c: i + 2 for i, c in enumerate(sorted(set(text)))}
    moves = language_id._automaton(bytes(codes[c] for c in text))
    base, owner, after = language_id._interlocked(moves, len(codes) + 2)
    stored = [{c: int(after[b + c]) for c in range(len(codes) + 2) if owner[b + c] == state} for state, b in enumerate(base)]
    assert stored == moves and len(owner) < 2 * sum(map(len, moves)) + 200


def test_model_stays_small_with_many_languages():
    """Texts of random letters, each standing for a language."""
    letters = np.random.default_rng(1).integers(97, 123, (3, language_id.SAMPLE)).astype(np.uint8)
    model = language_id.learn({str(i): bytes(row).decode() for i, row in enumerate(letters)})
    assert sum(a.nbytes for a in (model.base, model.owner, model.after)) < 3 * 1_000_000
