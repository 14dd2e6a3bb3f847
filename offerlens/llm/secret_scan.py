"""Secrets in text: assigned passwords and keys, access keys, long hex strings and random strings.

Random strings show in how badly a tokenizer's vocabulary fits them: words and
identifiers give several characters per token, random characters fewer than
two or so. Digests of usual lengths, UUIDs and plain numbers are known
identifiers and not taken for random secrets.

A null text has no secrets; an empty table gives an empty result; repeated rows
each get a result.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts, tokenizers

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
STRING = re.compile(r"[A-Za-z0-9+/_-]{12,}")
#: Strings shorter than ``LEAST_STRING``, and parts of longer ones, must mix letters and digits or
#: change to capitals twice: rare words and names are as hard to tokenise as short keys.
PART = re.compile(r"[A-Za-z0-9]{12,}")
MIXED = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z][A-Z]*[a-z]+[A-Z]")
LEAST_STRING = 20
#: Digests of 128 to 512 bits, UUIDs, points in time and numbers.
KNOWN = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9-]+|[0-9]{8}T[0-9]{4,6}Z?|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})", re.I)
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18
#: Strings with fewer characters per token than this are random.
RANDOM_BELOW = 2.1
MEASURED = 4096
KINDS = ("assign", "access", "hex", "random")
FOUND = "array<struct<start:long,rank:int,end:long>>"


def secrets_in(text: str, encoding) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of each secret in code points, in that order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in STRING.finditer(text):
        if KNOWN.fullmatch(m[0]):
            continue
        if len(m[0]) >= LEAST_STRING and _random(m[0], encoding):
            found.append((m.start(), 3, m.end()))
        else:
            found += [(m.start() + x.start(), 3, m.start() + x.end()) for x in PART.finditer(m[0]) if MIXED.search(x[0]) and _random(x[0], encoding)]
    return sorted(found)


def _random(string: str, encoding) -> bool:
    if KNOWN.fullmatch(string):
        return False
    # Tokenisers need more than proportional time for strings of one piece, so long ones are measured bit by bit.
    tokens = sum(len(encoding.encode_ordinary(string[i : i + MEASURED])) for i in range(0, len(string), MEASURED))
    return len(string) < RANDOM_BELOW * tokens


def _encoding(tokenizer_dir: str | None):
    return tokenizers.byte_pairs(os.path.join(tokenizers.folder(tokenizer_dir), "byte_bpe_50k.tiktoken"))


def find_secrets(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its secrets as an array of (start, rank of the kind, end)."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())]))

    def run(batches):
        encoding = _encoding(tokenizer_dir)
        for part in texts.slices(batches):
            found = [[dict(zip(("start", "rank", "end"), x)) for x in secrets_in(text or "", encoding)] for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(found, kind)], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, found {FOUND}")


def redacted(docs: DataFrame, mark: str = "[secret]", tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with all columns, each secret in ``text`` replaced by ``mark``."""

    def clean(text: str | None, encoding) -> str | None:
        out, at = [], 0
        for start, _, end in secrets_in(text or "", encoding):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    def run(batches):
        encoding = _encoding(tokenizer_dir)
        for part in texts.slices(batches):
            i = part.schema.get_field_index("text")
            new = pa.array([clean(x, encoding) for x in part["text"].to_pylist()], part.schema.field(i).type)
            yield part.set_column(i, part.schema.field(i), new)

    return docs.mapInArrow(run, docs.schema)


def secret_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts by kind, all spans as text, and a digest of the spans found by pattern alone."""
    found = find_secrets(docs, tokenizer_dir)
    names = F.array(*map(F.lit, KINDS))
    spell = lambda x: F.concat_ws(":", F.get(names, x["rank"]), x["start"], x["end"])
    joined = lambda col: F.array_join(F.transform(col, spell), ",")
    n = lambda rank: F.size(F.filter("found", lambda x: x["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", n(0).alias("n_assign"), n(1).alias("n_access"), n(2).alias("n_hex"),
        F.sha2(joined(F.filter("found", lambda x: x["rank"] < 3)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"), n(3).alias("n_random"),
    )
