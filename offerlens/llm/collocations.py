"""Phrases of two to four words that occur together more often than their parts would suggest.

The counts are stripes: every prefix keys a counter of what follows it. Tasks count the stripes of the
texts that they read, and equal entries are added up over all tasks. An entry is a row of its own, so that
the stripe of a very common word spreads over many tasks. One structure then gives all figures:
entries are the counts of phrases, the stripes of shorter phrases give the totals of their parts, and the largest
entry around a phrase tells whether a longer one takes its place.

A phrase can only be frequent if both phrases that are one word shorter are. So lengths are counted one after
the other, and a bitmap of fixed size tells tasks which phrases may go on. Where the bitmap is crowded, more rows
are counted than needed, and the result stays the same.

Results for odd input: null and empty texts have no words; a null language counts as ``NO_LANGUAGE``;
repeated rows count each; further columns are not read; without frequent phrases the result is empty.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.session import stored

LEAST_COUNT = 30
LONGEST = 4
#: Phrases of each language in the result.
TOP = 2000
NO_LANGUAGE = "und"
#: A phrase goes where a longer one has at least this percentage of its count.
SUBSUMED = 80
SCALE = 2_000_000
#: Bytes that end a piece of text, and those that are part of words.
CUT = texts.byte_table(lambda b: b in b".,;:!?" or 10 <= b <= 13)
WORD = ~CUT & texts.byte_table(lambda b: b not in b"\t ")
SLICE = 4 << 20
#: The bitmap takes 2 ** BITMAP bits, 16 MB.
BITMAP = 27
SALTS = 64

_STEP = np.uint64(0x9E6C63D0876A9A47)


def joined_ids(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The id of a phrase from those of the phrases without its last and without its first word."""
    return texts.mixed(prefix * _STEP + following)


class Words:
    """The words of a slice of documents: their ids, which differ between languages, and their pieces."""

    def __init__(self, part: pa.RecordBatch):
        data, at = texts.laid_out(part["text"])
        self.data = texts.LOWER[data]
        self.starts, self.ends, rows = texts.spans(self.data, at, WORD)
        self.row = texts.row_of(rows)
        self.languages = pc.fill_null(part["lang"].cast(pa.string()), NO_LANGUAGE)
        names, name_at = texts.laid_out(self.languages)
        language = texts.span_hashes(names, name_at[:-1], name_at[1:])
        self.ids = joined_ids(language[self.row], texts.span_hashes(self.data, self.starts, self.ends))
        self.piece = np.cumsum(CUT[self.data], dtype=np.int64)[self.starts] + self.row

    def phrases(self, n: int) -> np.ndarray:
        """The ids of the ``n`` words from each word on, whether or not they lie in one piece."""
        return reduce(lambda ids, _: joined_ids(ids[:-1], ids[1:]), range(n - 1), self.ids)

    def spelled(self, which: np.ndarray) -> pa.Array:
        """The chosen words as text."""
        size = (self.ends - self.starts)[which]
        ends = np.append(0, np.cumsum(size))
        letters = self.data[np.repeat(self.starts[which] - ends[:-1], size) + np.arange(ends[-1])]
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(ends), pa.py_buffer(letters.tobytes())).cast(pa.string())


def _signed(ids: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(ids).view(np.int64))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language, and in a row without a word, how many words there are."""

    def run(batches):
        for part in texts.slices(batches, limit=SLICE):
            words = Words(part)
            ids, first, count = np.unique(words.ids, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [_signed(ids), words.languages.take(pa.array(words.row[first])), words.spelled(first), pa.array(count)], ["id", "lang", "word", "a"])
            total = pc.value_counts(words.languages.take(pa.array(words.row)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.zeros(len(total), np.int64)), total.field("values"), pa.nulls(len(total), pa.string()), total.field("counts")], ["id", "lang", "word", "a"])

    counted = docs.select("text", "lang").mapInArrow(run, "id long, lang string, word string, a long")
    return counted.groupBy("id", "lang", "word").agg(F.sum("a").alias("a"))


def bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for each value of the first ``BITMAP`` bits of the ids, in 64-bit words."""
    bit = F.shiftrightunsigned("id", 64 - BITMAP)
    rows = phrases.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(id >> %d & 63 as int))" % (64 - BITMAP)).alias("bit"))
    found = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (BITMAP - 6), np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def _marked(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids >> np.uint64(65 - (64 * len(bits)).bit_length())
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def stripes(docs: DataFrame, n: int, shorter: DataFrame) -> DataFrame:
    """Frequent phrases of ``n`` words: id, prefix (all but the last word), following (all but the first) and count."""
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(shorter))

    def run(batches):
        for part in texts.slices(batches, limit=SLICE):
            words = Words(part)
            ids = words.phrases(n - 1)
            may = _marked(bits.value, ids)
            at = np.flatnonzero(may[:-1] & may[1:] & (words.piece[: max(0, len(ids) - 1)] == words.piece[n - 1 :]))
            _, first, count = np.unique(joined_ids(ids[at], ids[at + 1]), return_index=True, return_counts=True)
            at = at[first]
            yield pa.RecordBatch.from_arrays([_signed(ids[at]), _signed(ids[at + 1]), pa.array(count)], ["prefix", "following", "a"])

    def named(batches):
        for part in batches:
            ids = [part[c].to_numpy().view(np.uint64) for c in ("prefix", "following")]
            yield pa.RecordBatch.from_arrays([_signed(joined_ids(*ids)), *part.columns], ["id", *part.schema.names])

    counted = docs.select("text", "lang").mapInArrow(run, "prefix long, following long, a long")
    frequent = counted.groupBy("prefix", "following").agg(F.sum("a").alias("a")).where(F.col("a") >= LEAST_COUNT)
    return frequent.mapInArrow(named, "id long, prefix long, following long, a long")


def _exact(count: Column) -> Column:
    return count.cast("decimal(19,0)")


def _longer_phrases(entries: DataFrame, shorter: DataFrame, n: int) -> DataFrame:
    """Stripe entries with their words, the totals of all their parts and the weakest place to cut them.

    ``heads`` holds the counts of the first word, the first two and so on, ``tails`` those of
    the whole phrase, the phrase without its first word and so on.
    """
    before = shorter.select(F.col("id").alias("prefix"), "lang", F.col("phrase").alias("begin"), F.col("heads").alias("left"))
    after = shorter.select(F.col("id").alias("following"), "last", F.col("tails").alias("right"))
    both = entries.join(before, "prefix").join(after, "following")

    def cut(k: int) -> Column:
        l, r = F.get("left", F.lit(k - 1)), F.get("right", F.lit(k - 1))
        score = F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * _exact(F.col("a")), _exact(l) + _exact(r))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r"))

    weakest = cut(1) if n == 2 else F.least(*map(cut, range(1, n)))
    return both.select(
        "id", "prefix", "following", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "a",
        F.array_append("left", F.col("a")).alias("heads"), F.array_prepend("right", F.col("a")).alias("tails"), weakest.alias("cut"))


def _not_subsumed(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases without those that mostly occur inside one that is a word longer.

    A phrase that is two words longer never counts more than one in between, so this covers it as well.
    """
    around = longer.select(F.col("prefix").alias("id"), "a").unionByName(longer.select(F.col("following").alias("id"), "a"))
    most = around.groupBy("id").agg(F.max("a").alias("most"))
    taken = F.coalesce(100 * _exact(F.col("most")) >= SUBSUMED * _exact(F.col("a")), F.lit(False))
    return phrases.join(most, "id", "left").where(~taken).select(*phrases.columns)


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language, best first.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all words of the language.
    """
    words = stored(word_counts(docs).where((F.col("a") >= LEAST_COUNT) | F.col("word").isNull()), "words")
    counts = F.array("a")
    levels = [words.where(F.col("word").isNotNull()).select(
        "id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a", counts.alias("heads"), counts.alias("tails"))]
    for n in range(2, LONGEST + 1):
        levels.append(stored(_longer_phrases(stripes(docs, n, levels[-1]), levels[-1], n), f"phrases-{n}"))
    kept = [_not_subsumed(*pair) for pair in zip(levels[1:], levels[2:])] + levels[-1:]
    found = reduce(DataFrame.unionByName, (x.select("id", "lang", "phrase", "a", "cut.l", "cut.r", "cut.score") for x in kept))

    def first(rows: DataFrame, *group: Column | str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        return rows.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)

    # First in parts of a language, so that no task sorts all phrases of a common one.
    best = first(first(found, "lang", F.pmod("id", F.lit(SALTS))), "lang")
    total = words.where(F.col("word").isNull()).select("lang", F.col("a").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
