"""Secrets in texts, and which of them look live by how the corpus shares them.

Fixed patterns find assignments to password-like names, cloud access keys and long
hexadecimal strings; these are always reported. Other long random-looking strings are only
reported if they look live. Every value of either sort is hashed and counted over the corpus by
distinct repositories and owners: an example key that many owners copied is harmless, one that
a single owner holds looks live. Each text says how many values of both kinds it has.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesketch.sources.storage import save_step

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{32,}")

MARK = "[secret]"

#: What one text holds: certain secrets as counts and spans, and a hash of every value; only possible secrets have a span there.
FOUND = T.StructType([
    *[T.StructField(c, T.LongType()) for c in ("n_assign", "n_access", "n_hex")],
    *[T.StructField(c, T.StringType()) for c in ("base_sha256", "base_spans")],
    T.StructField("values", T.ArrayType(T.StructType([
        T.StructField("span", T.StringType()), T.StructField("value", T.StringType()),
    ]))),
])

Span = tuple[int, int, int]


def certain_spans(text: str | None) -> list[Span]:
    """(start, end, kind number) of every fixed-pattern secret, in code points, end exclusive."""
    text = text or ""
    folded = text.lower()
    found: list[Span] = []
    if any(name in folded for name in _NAMES):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found)


def possible_spans(text: str | None, certain: list[Span]) -> list[Span]:
    """Random-looking strings outside the certain spans: long, with capitals, small letters and digits."""
    found = []
    for m in _RANDOM.finditer(text or ""):
        value = m.group()
        mixed = re.search("[0-9]", value) and re.search("[A-Z]", value) and re.search("[a-z]", value)
        if mixed and len(set(value)) >= 16 and all(m.end() <= a or m.start() >= b for a, b, _ in certain):
            found.append((m.start(), m.end(), 3))
    return found


def certain_values(text: str | None, certain: list[Span]) -> set[str]:
    """The distinct secrets in the certain spans; of an assignment only what is assigned."""
    return {_ASSIGN.fullmatch(text, a, b).group(1) if k == 0 else text[a:b] for a, b, k in certain}


def _hashed(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, comma-joined, by start and then kind."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2])))


@F.pandas_udf(FOUND)
def scan_text(texts: pd.Series) -> pd.DataFrame:
    """Certain spans of each text, and a hash of every certain or possible value."""
    rows = []
    for text in texts:
        certain = certain_spans(text)
        kinds = [k for *_, k in certain]
        listed = written(certain)
        values = [{"span": None, "value": _hashed(v)} for v in sorted(certain_values(text, certain))]
        values += [{"span": written([s]), "value": _hashed(text[s[0] : s[1]])} for s in possible_spans(text, certain)]
        rows.append((
            kinds.count(0), kinds.count(1), kinds.count(2),
            _hashed(listed), listed, values,
        ))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "base_spans", "values"])


@F.pandas_udf(T.StringType())
def merged_spans(base: pd.Series, added: pd.Series) -> pd.Series:
    """Both comma-joined lists as one, by start and then kind."""

    def merge(*parts: str) -> str:
        spans = [s.split(":") for p in parts for s in p.split(",") if s]
        return written([(int(a), int(b), KINDS.index(k)) for k, a, b in spans])

    return pd.Series([merge(x, y) for x, y in zip(base, added, strict=True)])


def value_ownership(candidates: DataFrame) -> DataFrame:
    """Per value of ``candidates`` (value, owner, repository): repositories and owners that hold it.

    Repeats inside a repository are combined first, so a value that fills the corpus is
    counted from one row per repository. A null owner or repository counts as one more.
    """
    held = candidates.groupBy("value", "owner", "repository").agg(F.count("*").alias("uses"))
    by_owner = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"), F.sum("uses").alias("uses"))
    return by_owner.groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("uses").alias("uses")
    )


def judged_values(found: DataFrame, key: str, max_owners: int = 1, max_repositories: int = 3) -> DataFrame:
    """Per ``key`` of texts with values: n_owned, n_copied and added.

    n_owned counts the distinct values that at most ``max_owners`` owners hold in at most
    ``max_repositories`` repositories, n_copied the others: what an owner puts everywhere is a
    template, like what many owners share. added lists the spans of random-looking strings among the first, null without any.
    ``found`` has ``key``, owner, repository and values, as :func:`scan_text` makes them.
    """
    held = found.select(key, "owner", "repository", F.inline("values"))
    specific = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    # Saved, so that both sides of the join are dealt anew and a value in very many texts can be split.
    owners = save_step(value_ownership(held).select("value", specific.alias("owned")), "secret-owners")
    return held.select(key, "span", "value").distinct().join(owners, "value").groupBy(key).agg(
        F.size(F.collect_set(F.when(F.col("owned"), F.col("value")))).cast("long").alias("n_owned"),
        F.size(F.collect_set(F.when(~F.col("owned"), F.col("value")))).cast("long").alias("n_copied"),
        F.nullif(F.array_join(F.collect_list(F.when(F.col("owned"), F.col("span"))), ","), F.lit("")).alias("added"),
    )


def _scanned(docs: DataFrame, owner: str, repository: list[str]) -> DataFrame:
    return save_step(
        docs.select(
            "doc_id",
            F.md5(F.coalesce("text", F.lit(""))).alias("text_key"),
            F.col(owner).alias("owner"),
            F.struct(*repository).alias("repository"),
            scan_text("text").alias("found"),
        ).select("doc_id", F.monotonically_increasing_id().alias("row"), "text_key", "owner", "repository", "found.*"),
        "secret-candidates",
    )


def find_secrets(docs: DataFrame, owner: str, repository: list[str], max_owners: int = 1) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_assign, n_access, n_hex, base_sha256, spans, n_live, n_owned and n_copied.

    n_live is the number of random-looking strings held by at most ``max_owners`` owners; they
    are part of spans beside the fixed patterns. n_owned is the number of distinct values, of
    fixed patterns too, that at most ``max_owners`` owners hold, n_copied that of all others.
    ``owner`` and ``repository`` name the columns
    that say who published a row and in which collection; null is an owner like any other.
    A null text counts as empty. Repeated rows are each returned.
    """
    found = _scanned(docs, owner, repository)
    spans = F.when(F.col("added").isNull(), F.col("base_spans")).otherwise(
        merged_spans("base_spans", F.coalesce("added", F.lit("")))
    )
    return found.join(judged_values(found, "row", max_owners), "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", spans.alias("spans"),
        F.when(F.col("added").isNull(), 0).otherwise(F.size(F.split("added", ","))).cast("long").alias("n_live"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_owned", "n_copied")],
    )


def masked(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with a mark in place of each run of overlapping spans."""
    if not spans:
        return text
    parts, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            parts += [text[at:start], MARK]
        at = max(at, end)
    return "".join(parts) + text[at:]


@F.pandas_udf(T.StringType())
def without_secrets(texts: pd.Series, added: pd.Series) -> pd.Series:
    """Each text with its fixed-pattern secrets and the ``added`` spans replaced by a mark."""
    out = []
    for text, more in zip(texts, added, strict=True):
        spans = certain_spans(text)
        spans += [(int(a), int(b), 3) for _, a, b in (s.split(":") for s in (more or "").split(",") if s)]
        out.append(masked(text, spans))
    return pd.Series(out, dtype=object)


def mask_secrets(docs: DataFrame, owner: str, repository: list[str], max_owners: int = 1) -> DataFrame:
    """``docs`` with every secret that :func:`find_secrets` reports replaced, and n_chars to match."""
    judged = judged_values(_scanned(docs, owner, repository), "text_key", max_owners)
    added = judged.where("added is not null").select("text_key", "added")
    # Under other names, the columns of docs cannot meet those made here.
    own = {c: f"own_{c}" for c in docs.columns}
    keyed = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in own.items()]).withColumn("text_key", F.md5(F.coalesce("own_text", F.lit(""))))
    masked = keyed.join(added, "text_key", "left").withColumn("own_text", without_secrets("own_text", "added"))
    masked = masked.withColumn("own_n_chars", F.length("own_text").cast("long"))
    return masked.select(*[F.col(f"`{name}`").alias(c) for c, name in own.items()])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; a source is an owner, its texts in one language a repository."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), "source", ["source", "lang"])
