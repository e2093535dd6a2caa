"""Finds secrets in texts and tells live ones from examples by who else has them.

Three patterns give the base findings of each text: values assigned to names like
``password`` (kind assign), access key ids (access) and long hexadecimal strings (hex).
Beside them, any token of 20 characters or more that looks random is a *candidate*,
unless it overlaps a base finding or lies in a web address. Random means a run of 16 or
more letters and digits that often changes between small letters, capitals and digits;
paths, UUIDs, dates and words joined by dashes don't.

Candidates are judged over the whole corpus: their hashes are counted by distinct
owner (the source) and by distinct repository (the document). A token of at most
``OWNERS`` owners looks like a live credential and is added as a finding of kind
``owned``, in however many repositories they repeat it; one that more owners have is an
example that was copied around, and is left alone. Base findings stay in any case, and
are marked ``copied`` where more owners have their value. Both counts stand beside each
finding: they tell who has to replace a credential, and in how many places.

Null and empty texts have no findings. Repeated rows of an id are one repository. A
null owner is an owner of its own, and a null id a repository. Other columns are kept,
except that ``scan`` replaces a column findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shoplane.llm.storage import saved

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
ADDRESS = re.compile(r"\b[A-Za-z][A-Za-z0-9+.-]{1,15}://\S+|\bwww\.\S+")
#: Letters and digits in a row, and changes of their kind for each, that a random token has at least.
RUN, CHANGES = 16, 0.25
OWNERS = 2
KINDS = ["assign", "access", "hex", "owned"]

_FINDING = StructType(
    [StructField("start", IntegerType()), StructField("rank", IntegerType()), StructField("stop", IntegerType()), StructField("value", StringType())]
)


def looks_random(token: str) -> bool:
    run = max(re.split("[^A-Za-z0-9]", token), key=len)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" for c in run]
    changes = sum(a != b for a, b in pairwise(kinds))
    return len(run) >= RUN and "d" in kinds and len(set(kinds)) > 1 and changes >= CHANGES * len(run)


def findings(text: str | None) -> list[tuple[int, int, int, str]]:
    """start, kind (its place in KINDS), end and value of each finding and candidate.

    Places count characters. The value is the secret itself, without the name it is assigned to.
    """
    if not text:
        return []
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken, at = [(a, b) for a, _, b, _ in found], 0
    if "://" in text or "www." in text:
        taken += [m.span() for m in ADDRESS.finditer(text)]
    taken.sort()
    until = list(accumulate((b for _, b in taken), max))  # spans may lie in each other
    for m in TOKEN.finditer(text):
        while at < len(taken) and until[at] <= m.start():
            at += 1
        if (at == len(taken) or taken[at][0] >= m.end()) and looks_random(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


@F.pandas_udf(ArrayType(_FINDING))
def _findings(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(findings)


def _found(docs: DataFrame, id_col: str, text_col: str, owner_col: str) -> DataFrame:
    """One row per finding and candidate, with the id, owner and key of its document."""
    row = F.xxhash64(id_col, owner_col, text_col)
    found = docs.select(F.col(id_col).alias("id"), F.col(owner_col).alias("owner"), row.alias("row_key"), _findings(text_col).alias("found"))
    found = saved(found.where(F.size("found") > 0).distinct(), "secret-findings")
    return found.select("id", "owner", "row_key", F.explode("found").alias("f")).select("id", "owner", "row_key", "f.*", F.xxhash64("f.value").alias("hash"))


def scan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", corpus: DataFrame | None = None
) -> DataFrame:
    """All rows of docs with a column findings: start, rank, stop, value, owners, repositories and copied for each.

    corpus: more documents in which to look for owners, such as the copies that docs lacks by now.
    """
    docs = docs.drop("findings")
    each = _found(docs, id_col, text_col, owner_col)
    everywhere = each if corpus is None else each.union(_found(corpus, id_col, text_col, owner_col))
    # Distinct owners and repositories in two steps, so that a token that everyone has is counted in many tasks.
    holders = [
        everywhere.groupBy("hash", who).agg(F.lit(1).alias("n")).groupBy("hash").agg(F.count("*").alias(name))
        for who, name in (("owner", "owners"), ("id", "repositories"))
    ]
    holders = saved(holders[0].join(holders[1], "hash"), "secret-holders")
    judged = each.join(holders, "hash").withColumn("copied", F.col("owners") > OWNERS)
    kept = judged.where("rank < 3 or not copied").groupBy("row_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "rank", "stop", "value", "owners", "repositories", "copied"))).alias("findings")
    )
    keyed = docs.withColumn("_row_key", F.xxhash64(id_col, owner_col, text_col))
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,value:string,owners:bigint,repositories:bigint,copied:boolean>>")
    return keyed.join(kept.withColumnRenamed("row_key", "_row_key"), "_row_key", "left").drop("_row_key").withColumn("findings", F.coalesce("findings", none))


def listed(findings: Column) -> Column:
    """The findings as kind:start:end, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            findings, lambda f: F.concat_ws(":", F.get(kind, f["rank"]), f["start"].cast("string"), f["stop"].cast("string"))
        ),
        ",",
    )


def redact(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", corpus: DataFrame | None = None
) -> DataFrame:
    """The same rows, with every finding in the text replaced by its kind in brackets.

    Base findings are taken out whoever else has them: a copied password is a password still.
    """
    whole = docs.select(F.struct("*").alias("_document"), *{id_col, text_col, owner_col})
    masked = scan(whole, id_col, text_col, owner_col, corpus).withColumn("_document", F.col("_document").withField(f"`{text_col}`", _mask(text_col, "findings")))
    return masked.select("_document.*")


@F.pandas_udf(StringType())
def _mask(texts: pd.Series, found: pd.Series) -> pd.Series:
    def masked(text: str | None, findings) -> str | None:
        if text is None or not len(findings):
            return text
        out, at = [], 0
        for f in findings:
            if f["start"] >= at:
                out += [text[at : f["start"]], f"[{KINDS[f['rank']]}]"]
            at = max(at, f["stop"])
        return "".join([*out, text[at:]])

    return pd.Series([masked(t, f) for t, f in zip(texts, found, strict=True)], dtype=object)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the secrets of every document are, and which of them are copied around."""
    found = scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    ranks = F.transform("findings", lambda f: f["rank"])
    count = [F.size(F.filter(ranks, lambda x: x == KINDS.index(k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    base = F.filter("findings", lambda f: f["rank"] < 3)
    copied = F.filter("findings", lambda f: f["copied"])
    return found.select(
        "doc_id", *count, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"), listed(copied).alias("copied_spans")
    )
