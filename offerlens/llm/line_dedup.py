"""Lines that many documents share, such as licence notes and menus, kept in one document only.

Every line is reduced to a key (white space at both ends stripped, A-Z lower-cased) and the key to
128 bits. A key found in ``LEAST_DOCUMENTS`` documents or more loses its lines everywhere but in the
document with the largest id. What is left of a document is put together again by position.

A key that a large share of all documents holds would pile up in one task of a join. Such keys are
few by their share alone, so they are broadcast, and only the others are joined by a shuffle.

Results for odd input: a null text stays null and counts as one empty line; rows that share a
``doc_id``, or have none, count as one document; repeated rows each get a result; an empty table
gives an empty one; further columns pass through whatever their names are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.session import stored

#: Shorter keys, in code points, never count as shared lines.
LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
#: At most so many keys are frequent enough to be broadcast, whatever the size of the corpus.
BROADCAST_KEYS = 20_000
SPACE = " \t\n\x0b\f\r"
KEY = ["high", "low"]
NO_ID = -(1 << 63)


def line_key(line: Column) -> Column:
    """What lines must have in common to count as the same."""
    return F.translate(F.btrim(line, F.lit(SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(docs: DataFrame) -> DataFrame:
    """The long lines of each document with their place and the hashes of their keys."""
    rows = docs.select("doc", "body", F.posexplode("lines").alias("place", "line")).withColumn("line", line_key(F.col("line")))
    return rows.where(F.length("line") >= LEAST_LENGTH).select(
        "doc", "body", "place", F.xxhash64("line").alias("high"), F.xxhash64(F.lit("low"), "line").alias("low"))


def shared_keys(lines: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The keys of lines that so many documents hold, with the document that keeps its lines."""
    return lines.groupBy(*KEY).agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper")).where(
        F.col("docs") >= least_documents)


def _dropped(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """For each document with lines to drop, their places."""
    total = shared.agg(F.sum("docs")).first()[0] or 0
    is_frequent = F.col("docs") * BROADCAST_KEYS > total
    frequent = shared.where(is_frequent).select(*KEY, F.col("keeper").alias("known"))
    found = lines.join(F.broadcast(frequent), KEY, "left")
    # A line with a known keeper meets nothing in the second join, and its document says which task it goes to.
    rest = shared.where(~is_frequent).select(*(F.col(c).alias(f"other_{c}") for c in KEY), "keeper")
    settled = F.col("known").isNotNull()
    same = [F.when(settled, F.col("doc")).otherwise(F.col("high")) == F.col("other_high"),
            F.when(settled, F.col("place")).otherwise(F.col("low")) == F.col("other_low")]
    return found.join(rest, same, "left").where(F.coalesce("known", "keeper") != F.col("doc")).groupBy("doc", "body").agg(
        F.collect_set("place").alias("dropped"))


def deduplicated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``kept`` text and the numbers of lines before and dropped."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("body"),
        F.split(text, "\n").alias("lines"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"),
        F.col("text").isNull().alias("absent"))
    lines = _lines(split)
    dropped = _dropped(lines, stored(shared_keys(lines, least_documents), "shared-lines"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(places, lambda i: F.get("lines", i)))
    return split.join(dropped, ["doc", "body"], "left").select(
        "row", F.when(~F.col("absent"), F.array_join(kept, "\n")).alias("kept"), F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def without_shared_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` with all columns, without the lines that other documents keep."""
    return deduplicated_lines(docs, least_documents).select(
        *(F.col("kept").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def line_report(docs: DataFrame) -> DataFrame:
    """Numbers of lines before and dropped, and a digest of what is left of each document."""
    return deduplicated_lines(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
