"""Tells the language of a text by how well it parses into pieces of known texts.

For each language, a suffix automaton holds all substrings of a bounded sample of
labelled texts. A text is parsed against each automaton into *phrases*: the longest
match with the sample, then the longest match from there, and so on. In the right
language few phrases are needed. The language with the fewest phrases per byte
wins; ties go to the first in alphabetical order. This estimates the cross entropy
of the text and the sample.

Whole texts are parsed, in blocks of ``BLOCK`` bytes, many blocks at a time. Letters
count as lower case and other ASCII characters as spaces.

A null text, and one without a letter, is ``und`` (undetermined) with score 0.
Repeated rows are judged alike. Other columns are ignored. Labels that are null,
and labelled texts that are null, teach nothing; without any labelled text all
documents are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.llm import words as W

UNKNOWN = "und"
#: The labelled sample: so many texts of a language, those up to this length first, and characters of them all.
TEXTS, LONGEST, SAMPLE = 60, 20_000, 24_000
BLOCK = 512
_END = 0  # code of what fills up a block


@dataclass
class Model:
    """Suffix automata of all languages.

    Only moves that exist are stored: that of a state with a code lies at the state's base
    plus the code, if the owner of that place is the state. Rows of different states interlock,
    so a language takes about half a megabyte.
    """

    languages: list[str]
    codes: np.ndarray  # of each byte
    base: np.ndarray  # of each state
    owner: np.ndarray  # state whose move lies at a place
    after: np.ndarray  # the state that it leads to
    roots: np.ndarray  # first state of each language

    def move(self, state: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and where there is none."""
        place = self.base.take(state)
        place += code
        return self.after.take(place), self.owner.take(place) != state


def _normal(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def _automaton(text: bytes) -> list[dict[int, int]]:
    """The moves of a suffix automaton; state 0 is the root."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            after = moves[at][c]
            if length[after] == length[at] + 1:
                link[new] = after
            else:
                copy = len(moves)
                moves.append(dict(moves[after]))
                length.append(length[at] + 1)
                link.append(link[after])
                while at >= 0 and moves[at].get(c) == after:
                    moves[at][c] = copy
                    at = link[at]
                link[after] = link[new] = copy
        last = new
    return moves


def _interlocked(moves: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, owner and after of an automaton; owner is -1 at unused places.

    States with many moves are placed first, each where its moves fall on free places;
    those with a single move fill the gaps.
    """
    total = sum(map(len, moves))
    base, window = np.zeros(len(moves), dtype=np.int32), 1024
    free = np.ones(2 * total + window + 2 * width, dtype=bool)
    several = sorted((s for s in range(len(moves)) if len(moves[s]) > 1), key=lambda s: -len(moves[s]))
    start, size = 0, 0
    for state in several:
        codes = list(moves[state])
        if len(codes) != size:
            start, size = 0, len(codes)
        while True:
            if start + window + width > len(free):
                free = np.concatenate([free, np.ones(len(free), dtype=bool)])
            fits = free[start + codes[0] : start + codes[0] + window].copy()
            for code in codes[1:]:
                fits &= free[start + code : start + code + window]
            if fits[at := int(fits.argmax())]:
                break
            start += window
        base[state] = start + at
        free[[start + at + code for code in codes]] = False
    single = np.array([s for s in range(len(moves)) if len(moves[s]) == 1], dtype=np.int64)
    codes = np.array([next(iter(moves[s])) for s in single], dtype=np.int64)
    gaps = np.flatnonzero(free[width:])[: len(single)] + width
    gaps = np.concatenate([gaps, len(free) + width + np.arange(len(single) - len(gaps))])
    base[single] = gaps - codes
    places = np.array([base[s] + c for s, out in enumerate(moves) for c in out], dtype=np.int64)
    owner = np.full(max(places.max(initial=0), base.max()) + width + 1, -1, dtype=np.int32)
    after = np.zeros(len(owner), dtype=np.int32)
    owner[places] = [s for s, out in enumerate(moves) for _ in out]
    after[places] = [to for out in moves for to in out.values()]
    return base, owner, after


def learn(samples: dict[str, str]) -> Model:
    """A model from a text per language."""
    languages = sorted(samples)
    space = ord(" ")
    plain = np.arange(256)
    plain[[i for i in range(128) if not chr(i).isalpha()]] = space
    texts = [bytes(plain[np.frombuffer(_normal(samples[x]), dtype=np.uint8)].astype(np.uint8)) for x in languages]
    seen = sorted(set(b"".join(texts)) | {space})
    codes = np.ones(256, dtype=np.uint8)  # 1: a byte that no sample has
    codes[seen] = np.arange(2, len(seen) + 2)
    codes = codes[plain]
    automata = [_automaton(bytes(codes[np.frombuffer(t, dtype=np.uint8)])) for t in texts]
    roots = 1 + np.concatenate([[0], np.cumsum([len(a) for a in automata])]).astype(np.int32)
    none = np.zeros(1, dtype=np.int32)
    bases, owners, afters, size = [none], [], [], 0
    for root, automaton in zip(roots, automata):
        base, owner, after = _interlocked(automaton, len(seen) + 2)
        bases.append(base + size)
        owners.append(np.where(owner < 0, -1, owner + root))
        afters.append(after + root)
        size += len(owner)
    parts = [[*bases, none], [*owners, np.full(len(seen) + 2, -1)], [*afters, none]]  # the last state has no moves
    return Model(languages, codes, *(np.concatenate(p).astype(np.int32) for p in parts), roots[:-1])


def phrases(model: Model, texts: list[bytes]) -> np.ndarray:
    """How many phrases each text needs in each language."""
    filled = [-(-len(t) // BLOCK) for t in texts]
    raw = np.frombuffer(b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, filled, strict=True)), dtype=np.uint8)
    codes = np.where(raw == 0, _END, model.codes[raw]).reshape(-1, BLOCK).T.astype(np.int32)
    roots = np.repeat(model.roots, codes.shape[1])
    last = len(model.base) - 1  # before the first phrase, and after a byte that the sample lacks
    state, count = np.full(len(roots), last, dtype=np.int32), np.zeros(len(roots), dtype=np.int32)
    for column in codes:
        code = np.tile(column, len(model.roots))
        state, stuck = model.move(state, code)
        if not column.all():
            stuck &= code != _END  # a block that has ended stays so
        ended = np.flatnonzero(stuck)
        count[ended] += 1
        fresh, unseen = model.move(roots[ended], code[ended])
        fresh[unseen] = last
        state[ended] = fresh
    by_text = np.concatenate([[0], np.cumsum(filled)])
    sums = np.concatenate([np.zeros((len(model.roots), 1), int), np.cumsum(count.reshape(len(model.roots), -1), axis=1)], axis=1)
    return (sums[:, by_text[1:]] - sums[:, by_text[:-1]]).T


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        for batch in batches:
            for part in W.pieces(batch, "_text"):
                texts = [_normal(t) if known else b"" for t, known in zip(part.column("_text").to_pylist(), part.column("_letters").to_pylist(), strict=True)]
                need = phrases(model, texts)
                best = need.argmin(axis=1)
                order = np.sort(need, axis=1)
                second = order[:, 1] if order.shape[1] > 1 else order[:, 0] * 2
                known = np.array([bool(t) for t in texts])
                score = np.where(known, 1 - order[:, 0] / np.maximum(second, 1), 0.0)
                names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                kept = part.drop_columns(["_text", "_letters"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.string()), pa.array(score)], [*kept.schema.names, "lang_pred", "score"])

    return run


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> Model:
    """Learns from at most TEXTS texts of each language, chosen by a hash of the text.

    Texts longer than LONGEST come after the others, so that one of them doesn't speak for a
    language that has more to show; of those, SAMPLE characters from the first letter on are read.
    Every language adds SAMPLE characters at most, so the model is small however large the table is.
    """
    rows = labelled.select(F.col(label_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw"))
    rows = rows.where("lang is not null and text rlike '\\\\p{L}'").withColumn("long", F.length("text") > LONGEST)
    excerpt = F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{SAMPLE - 1}}}", 0)
    rows = rows.withColumn("text", F.when(F.col("long"), excerpt).otherwise(F.col("text")))
    drawn = rows.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("long", "draw", "text"))).where(f"place <= {TEXTS}")
    samples: dict[str, str] = {}
    for row in drawn.orderBy("lang", "place").toLocalIterator():
        if len(have := samples.get(row["lang"], "")) < SAMPLE:
            samples[row["lang"]] = f"{have} {row['text']}"[:SAMPLE]
    return learn(samples)


def predict(docs: DataFrame, model: Model, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns keep of every document, lang_pred and score (how far ahead the winner is, 0 to 1)."""
    kept = docs.select(*keep)
    if not model.languages:
        return kept.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(*keep, F.col(text_col).alias("_text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = kept.schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)), schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the ids, by checksum: never learned from, so that they can measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them are held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", held_out())
    return predict(docs, fit(docs.where("not held_out")), ["doc_id", "held_out"])
