"""Quality rules: word, line and repetition counts, and how well public tokenizers fit a text.

A tokenizer's fertility tells prose from junk. Ordinary text has two to six
characters per token, depending on its language and on how common its words are;
symbol litter and capitals fall below that, rows of one repeated sign lie above. Text of few different words has a low entropy of tokens, and text in an
encoding or script that the vocabulary lacks falls back to single bytes.

Results for odd input: a null text counts as empty and has no words; texts of
fewer than ``LEAST_WORDS`` words fail; a null or unknown language gets the
widest band of its script; repeated rows each get a result.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlens.llm import texts, tokenizers

LEAST_WORDS = 20
REPEAT_WINDOW = 8
#: Percent of words that may lie in repeated windows.
MOST_REPEATED = 30
SYMBOLS = texts.byte_table(lambda b: b in b"#*$%&|<>")
#: Characters per token of ordinary prose in Latin letters, by language; "" holds for all others. Plain
#: sentences of common words have up to twice as many as texts of rare words.
BANDS = {"de": (1.70, 8.00), "en": (1.70, 8.00), "es": (1.60, 8.00), "fr": (1.60, 8.00), "": (1.00, 8.00)}
#: Largest share of tokens that are single bytes.
MOST_BYTES = 0.10
#: Smallest entropy in bits of the tokens of a long text, and how it falls with the root of their number.
LEAST_ENTROPY, ENTROPY_FALL = 6.7, 14.0
#: What holds instead for a text mostly in another script: its letters' first bytes in UTF-8, the band of characters per token,
#: the share of bytes and the entropy. Vocabularies made for English spell such text letter by letter or in bytes.
SCRIPTS = (
    ("Greek", range(0xCE, 0xD0), (0.50, 6.00), 0.30, 3.3),
    ("Cyrillic", range(0xD0, 0xD4), (0.90, 8.00), 0.30, 4.5),
    ("Hebrew and Arabic", range(0xD6, 0xDC), (0.50, 6.00), 0.50, 3.3),
    ("scripts of South Asia and Thai", (0xE0,), (0.25, 6.00), 1.00, 3.3),
    ("Chinese and Japanese", range(0xE3, 0xEA), (0.25, 4.00), 0.90, 3.7),
    ("Korean", range(0xEA, 0xEE), (0.25, 4.00), 0.90, 3.7),
    ("others", (0xD4, 0xD5, 0xE1), (0.25, 8.00), 1.00, 3.3),
)

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, byte_share double, token_entropy double, base_failed boolean, kept boolean"
)

LATIN = texts.byte_table(lambda b: chr(b).isalpha() if b < 128 else 0xC3 <= b <= 0xCD)
#: The place in ``SCRIPTS`` of each first byte, from 1.
_SCRIPT = np.array([next((i for i, x in enumerate(SCRIPTS, 1) if b in x[1]), 0) for b in range(256)])
_LIMITS = np.array([(0, 0, MOST_BYTES, LEAST_ENTROPY), *((*band, share, entropy) for *_, band, share, entropy in SCRIPTS)])


def limits(data: np.ndarray, at: np.ndarray, languages: list[str | None]) -> np.ndarray:
    """For each text: least and most characters per token, largest share of bytes and least entropy."""
    kind = _SCRIPT[data]
    other = np.flatnonzero(kind)
    row = np.searchsorted(at, other, "right") - 1
    letters = np.bincount(row * len(_LIMITS) + kind[other], minlength=(len(at) - 1) * len(_LIMITS)).reshape(-1, len(_LIMITS))
    letters[:, 0] = texts.row_sums(LATIN[data], at)
    script = letters.argmax(axis=1)
    found = _LIMITS[script]
    latin = script == 0
    found[latin, :2] = np.array([BANDS.get(x or "", BANDS[""]) for x in languages]).reshape(-1, 2)[latin]
    return found


def measured(batch: pa.RecordBatch, vocabulary: texts.Vocabulary, byte_ids: np.ndarray) -> dict[str, np.ndarray]:
    """The counts and verdicts of a slice of documents, an array for each column."""
    data, at = texts.laid_out(batch["text"])
    starts, ends, rows = texts.spans(data, at)
    hashes = texts.span_hashes(data, starts, ends)
    begins = texts.characters(data)
    n_words = np.diff(rows)
    word_chars = texts.row_sums(begins & texts.SPACED[data], at)

    line_starts, line_ends, line_rows = texts.spans(data, at, texts.LINES)
    worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    owner = texts.row_of(line_rows)[worded]
    lines = texts.span_hashes(data, line_starts[worded], line_ends[worded]) ^ texts.mixed(owner.astype(np.uint64))
    distinct = np.bincount(owner[np.unique(lines, return_index=True)[1]], minlength=len(batch))

    whole = texts.window_starts(rows, REPEAT_WINDOW)
    windows = texts.window_hashes(hashes, REPEAT_WINDOW)[whole]
    first = np.flatnonzero(whole)
    again = first[texts.repeated(windows ^ texts.mixed(texts.row_of(rows)[first].astype(np.uint64)))]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    n_repeat = texts.row_sums(np.cumsum(cover)[:-1] > 0, rows)

    ids, sizes = vocabulary(data, starts, ends, hashes)
    tokens = np.append(0, np.cumsum(sizes))[rows]
    n_tokens = np.maximum(np.diff(tokens), 1)
    keyed = np.sort(np.repeat(np.arange(len(batch)), np.diff(tokens)) * len(byte_ids) + ids)
    heads = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1])) if len(keyed) else np.zeros(0, np.int64)
    doc = keyed[heads] // len(byte_ids)
    share = np.diff(np.append(heads, len(keyed))) / n_tokens[doc]
    entropy = np.bincount(doc, -share * np.log2(share), len(batch)) + 0.0
    per_token = word_chars / n_tokens
    byte_share = texts.row_sums(byte_ids[ids], tokens) / n_tokens

    least, most, most_bytes, least_entropy = limits(data, at, batch["lang"].to_pylist()).T
    failed = (n_words < LEAST_WORDS) | (100 * n_repeat > MOST_REPEATED * n_words)
    fits = (per_token >= least) & (per_token <= most) & (byte_share <= most_bytes) & (entropy >= least_entropy - ENTROPY_FALL / np.sqrt(n_tokens))
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": texts.row_sums(SYMBOLS[data], at),
        "n_dup_lines": np.bincount(owner, minlength=len(batch)) - distinct, "n_repeat_words": n_repeat,
        "chars_per_token": per_token, "byte_share": byte_share, "token_entropy": entropy,
        "base_failed": failed, "kept": ~failed & fits,
    }


@functools.lru_cache(maxsize=1)
def _judge(tokenizer_dir: str | None):
    """A function from a slice of documents to its measures; its vocabulary is kept from task to task."""
    model = tokenizers.pieces(os.path.join(tokenizers.folder(tokenizer_dir), "piece_bpe_32k.model"))
    byte_ids = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    vocabulary = texts.Vocabulary(lambda words: model.encode(words, num_threads=1))
    return lambda batch: measured(batch, vocabulary, byte_ids)


def quality_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, text, lang), read once without a shuffle."""

    def run(batches):
        judge = _judge(tokenizer_dir)
        for part in texts.slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"].cast(pa.int64())} | judge(part))

    return docs.select("doc_id", "text", "lang").mapInArrow(run, SCHEMA)


def good_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""

    def run(batches):
        judge = _judge(tokenizer_dir)
        for part in texts.slices(batches):
            yield part.filter(pa.array(judge(part)["kept"]))

    return docs.mapInArrow(run, docs.schema)
