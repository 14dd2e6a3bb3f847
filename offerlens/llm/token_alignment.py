"""How the tokens of two public vocabularies line up over the same bytes.

Each vocabulary cuts a text into tokens that cover its bytes without gaps. As matrices of tokens by
bytes, ``A`` and ``B`` hold a 1 where a token covers a byte, and the row products of ``A`` with the
transpose of ``B`` link every token of one to those of the other that it overlaps. Where tokens of both
end at the same byte, the text falls into groups; products of tokens by groups link all tokens of a group.

A space goes before each text, as the second tokenizer adds it anyway. Results for odd input: null and
empty texts have no tokens, nor have texts that tokens don't spell out exactly; repeated rows count
each; a null ``doc_id`` stays null; an empty table gives an empty result; further columns are not read.
"""

from __future__ import annotations

import functools
import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts, tokenizers
from offerlens.session import stored

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text that are aligned at a time, entries of a matrix that are multiplied and parts that are encoded at a time.
SLICE, BLOCK, ENCODED = 1 << 18, 1 << 18, 2048
#: Documents whose links are looked up at a time.
ROWS = 256
#: Stands for a part of a text that its tokens don't spell out.
UNSPELLED = -1
LINK_SCHEMA = "doc_id long, a_place long, b_place long, a_id int, b_id int, shared long"


class Incidence:
    """A sparse matrix of ones in compressed rows: row ``i`` has the columns ``columns[at[i]:at[i + 1]]``."""

    def __init__(self, at: np.ndarray, columns: np.ndarray, width: int):
        self.at, self.columns, self.width = at, columns, width

    def transposed(self) -> Incidence:
        rows = texts.row_of(self.at)
        order = np.argsort(self.columns, kind="stable") if (np.diff(self.columns) < 0).any() else slice(None)
        at = np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width)))
        return Incidence(at, rows[order], len(self.at) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product's entries, row by row.

        Each entry of a row here adds a whole row of ``other`` to the row of the product. Some
        rows are worked on at a time, so that memory depends on the result and not on the entries added up.
        """
        cuts = np.unique(np.append(np.searchsorted(self.at, np.arange(0, self.at[-1], BLOCK)), len(self.at) - 1))
        blocks = [self._rows_times(a, b, other) for a, b in zip(cuts, cuts[1:])]
        return tuple(np.concatenate(x) for x in zip(*blocks)) if blocks else (np.zeros(0, np.int64),) * 3

    def _rows_times(self, first: int, last: int, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = self.columns[self.at[first] : self.at[last]]
        size = np.diff(other.at)[columns]
        before = np.append(0, np.cumsum(size))
        added = other.columns[np.repeat(other.at[columns] - before[:-1], size) + np.arange(before[-1])]
        place = np.repeat(texts.row_of(self.at[first : last + 1]), size) * other.width + added
        if (np.diff(place) < 0).any():
            place.sort()
        start = np.flatnonzero(np.append(True, np.diff(place) != 0)[: len(place)])
        rows, columns = np.divmod(place[start], max(1, other.width))
        return rows + first, columns, np.diff(np.append(start, len(place)))


@functools.cache
def _byte_values() -> dict[str, int]:
    """The bytes behind the characters in which byte-level vocabularies are written.

    Visible characters of Latin-1 stand for themselves, the others for characters from 256 on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b and b != 0xAD]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokens:
    """One vocabulary: the bytes of each id and the ids of parts of texts, each part encoded once."""

    def __init__(self, spelling: list[bytes], encode):
        self.spelling, self.encode = spelling, encode
        self.size = np.array([*map(len, spelling), 0])
        self.known = texts.Vocabulary(self._ids, limit=100_000)

    def _ids(self, parts: list[str]) -> list:
        spelled = lambda ids: b"".join(self.spelling[i] for i in ids)
        found = (x for i in range(0, len(parts), ENCODED) for x in self.encode(parts[i : i + ENCODED]))
        return [ids if spelled(ids) == part.encode() else [UNSPELLED] for part, ids in zip(parts, found)]


def byte_level(path: str) -> Tokens:
    encoder = tokenizers.word_pairs(path)
    encoder.encode_special_tokens = True
    values = _byte_values()
    spelling = [bytes(values.get(c, 32) for c in encoder.id_to_token(i)) for i in range(encoder.get_vocab_size())]
    return Tokens(spelling, lambda parts: [x.ids for x in encoder.encode_batch(parts, add_special_tokens=False)])


def pieces(path: str) -> Tokens:
    encoder = tokenizers.pieces(path)
    text = lambda i: encoder.id_to_piece(i).replace("▁", " ").encode()
    spelling = [bytes([int(encoder.id_to_piece(i)[3:5], 16)]) if encoder.is_byte(i) else text(i) for i in range(encoder.get_piece_size())]
    # A line break joins with nothing. Behind it, a part gets no space of its own; the space and the break go.
    return Tokens(spelling, lambda parts: [ids[2:] for ids in encoder.encode(["\n" + x for x in parts], num_threads=1)])


@functools.lru_cache(maxsize=2)
def vocabularies(folder: str) -> tuple[Tokens, Tokens]:
    return byte_level(os.path.join(folder, BYTE_FILE)), pieces(os.path.join(folder, PIECE_FILE))


_SPACE = ~texts.SPACED
#: Some pieces end in a carriage return.
_BREAK = _SPACE & texts.byte_table(lambda b: b != 13)
_LETTER = texts.byte_table(lambda b: 65 <= b <= 90 or 97 <= b <= 122)
_SIGN = texts.byte_table(lambda b: 0x20 < b < 0x7F and not chr(b).isalpha())
#: Lead bytes of the characters that count as white space beyond ASCII.
_WIDE = texts.byte_table(lambda b: b in (0xC2, 0xE1, 0xE2, 0xE3))
_ALL = np.ones(256, bool)


def _parts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of parts across which no vocabulary here joins characters.

    A part begins with white space after anything else, or with a sign or digit after a letter.
    """
    begins = np.zeros(len(data), bool)
    before = data[:-1]
    begins[1:] = _BREAK[data[1:]] & ~_SPACE[before] | _SIGN[data[1:]] & _LETTER[before]
    for back in (2, 3):
        begins[back:] &= ~(_WIDE[data[:-back]] & (before[back - 1 :] >= 128))
    return texts.spans(data, at, _ALL, cuts=begins)


class Aligned:
    """The tokens of a slice of texts under both vocabularies, with their links."""

    def __init__(self, column: pa.Array, folder: str):
        self.vocabularies = vocabularies(folder)
        filled = pc.fill_null(column.cast(pa.large_string()), "")
        space = pc.if_else(pc.equal(filled, ""), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
        self._read(pc.binary_join_element_wise(space, filled, pa.scalar("", pa.large_string())))

    def _read(self, column: pa.Array) -> None:
        data, self.at = texts.laid_out(column)
        starts, ends, rows = _parts(data, self.at)
        hashes = texts.span_hashes(data, starts, ends)
        self.ids, self.ends, self.rows = [], [], []
        unspelled = np.zeros(len(column), bool)
        for tokens in self.vocabularies:
            ids, size = tokens.known(data, starts, ends, hashes)
            token_at = np.append(0, np.cumsum(size))[rows]
            unspelled |= texts.row_sums(ids == UNSPELLED, token_at) > 0
            self.ids.append(ids)
            self.ends.append(np.cumsum(tokens.size[ids]))
            self.rows.append(token_at)
        if unspelled.any():
            return self._read(pc.if_else(pa.array(unspelled), pa.scalar("", pa.large_string()), column))
        both = np.zeros(len(data) + 1, np.int64)
        both[self.ends[0]] = 1
        cuts = self.ends[1][both[self.ends[1]] == 1]
        both[:] = 0
        both[cuts] = 1
        before = np.cumsum(both)
        #: The group of each token, and for each text its range of groups.
        self.groups = [before[ends - self.vocabularies[k].size[self.ids[k]]] for k, ends in enumerate(self.ends)]
        self.group_at = before[self.at]

    def _product(self, a: Incidence, b: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return a.times(b.transposed())

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of tokens that share bytes, and how many."""
        n = int(self.at[-1])
        return self._product(*(Incidence(np.append(0, ends), np.arange(n), n) for ends in self.ends))

    def ending_together(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The overlaps of tokens that end at the same byte."""
        a, b, shared = self.overlaps()
        kept = self.ends[0][a] == self.ends[1][b]
        return a[kept], b[kept], shared[kept]

    def sharing_group(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of tokens in the same group."""
        n = int(self.group_at[-1])
        return self._product(*(Incidence(np.arange(len(groups) + 1), groups, n) for groups in self.groups))

    def spelled_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """All groups as text, ``a1,a2|b1;a3|b2,b3;``, as bytes and where each text of the slice starts."""
        # Tokens in the order of the text: those of the first vocabulary before those of the second in each group.
        number = [np.bincount(groups, minlength=int(self.group_at[-1])) for groups in self.groups]
        before = [np.append(0, np.cumsum(x)) for x in number]
        places = [np.arange(len(groups)) + before[1 - k][groups + k] for k, groups in enumerate(self.groups)]
        ids, signs = (np.empty(sum(map(len, places)), t) for t in (np.int64, np.uint8))
        for k, place in enumerate(places):
            last = np.append(np.diff(self.groups[k]) > 0, True)[: len(place)]
            ids[place], signs[place] = self.ids[k], np.where(last, ord("|;"[k]), ord(","))
        digits, size = _decimals()
        ends = np.append(0, np.cumsum(size[ids] + 1))
        text = np.empty(ends[-1], np.uint8)
        for i in range(digits.shape[1]):
            has = size[ids] > i
            text[ends[:-1][has] + i] = digits[ids[has], i]
        text[ends[1:] - 1] = signs
        return text, ends[self.rows[0] + self.rows[1]]


@functools.cache
def _decimals(upto: int = 100_000) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of small numbers, from the left, and how many they are."""
    text = np.arange(upto).astype("S5")
    return text.view(np.uint8).reshape(upto, 5), np.char.str_len(text)


def token_links(docs: DataFrame, kind: str = "overlaps", tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each link between tokens of a document, ``kind`` being one of the links of ``Aligned``.

    ``a_place`` and ``b_place`` count the document's tokens from 0; ``shared`` counts bytes or groups.
    """

    def run(batches):
        for part in texts.slices(batches, limit=SLICE):
            found = Aligned(part["text"], tokenizers.folder(tokenizer_dir))
            a, b, shared = getattr(found, kind)()
            row = np.searchsorted(found.rows[0], a, "right") - 1
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].cast(pa.int64()).take(pa.array(row)), pa.array(a - found.rows[0][row]), pa.array(b - found.rows[1][row]),
                pa.array(found.ids[0][a], pa.int32()), pa.array(found.ids[1][b], pa.int32()), pa.array(shared)], LINK_NAMES)

    return docs.select("doc_id", "text").mapInArrow(run, LINK_SCHEMA)


LINK_NAMES = [x.split()[0] for x in LINK_SCHEMA.split(", ")]


def _aligned_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    """Token and group counts, the groups' digest and the id pairs of the links of each document."""

    def run(batches):
        for part in texts.slices(batches, limit=SLICE):
            found = Aligned(part["text"], tokenizers.folder(tokenizer_dir))
            a, b, _ = found.ending_together()
            pairs = found.ids[0][a].astype(np.int64) << 32 | found.ids[1][b]
            text, at = found.spelled_groups()
            text = text.tobytes()
            digests = [hashlib.sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(at.tolist(), at[1:].tolist())]
            link_at = np.searchsorted(a, found.rows[0])
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].cast(pa.int64()), *(pa.array(np.diff(x)) for x in (*found.rows, found.group_at)), pa.array(digests),
                pa.ListArray.from_arrays(pa.array(link_at, pa.int32()), pa.array(pairs))], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>")


def alignment_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts of tokens, groups and links of each document, and how common its links are in all documents.

    Of two tokens that end together, one is the end of the other. So there are never more different pairs
    than ends of tokens, a few hundred thousand whatever the number of documents, and their counts are broadcast.
    """
    aligned = stored(_aligned_documents(docs, tokenizer_dir), "aligned")
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).orderBy("pair").toArrow()
    pairs, count = counted["pair"].to_numpy(), counted["n"].to_numpy()
    pieces_of = pairs & 0xFFFFFFFF
    highest = np.zeros(int(pieces_of.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pieces_of, count)
    known = docs.sparkSession.sparkContext.broadcast((pairs, count, count == highest[pieces_of]))

    def run(batches):
        pairs, count, best = known.value
        for part in (batch.slice(i, ROWS) for batch in batches for i in range(0, len(batch), ROWS)):
            links = part["pairs"]
            n_links = pc.list_value_length(links).to_numpy(zero_copy_only=False).astype(np.int64)
            place = np.searchsorted(pairs, links.flatten().to_numpy())
            sums = [n_links, *(texts.row_sums(x[place], np.append(0, np.cumsum(n_links))) for x in (best, count))]
            columns = [part[c] for c in ("doc_id", "n_a", "n_b", "n_groups")]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums), part["groups_sha256"]], REPORT_NAMES)

    return aligned.mapInArrow(run, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in REPORT_NAMES))


REPORT_NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
