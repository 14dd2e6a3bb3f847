"""Public tokenizers, loaded once per Python process from a folder or file that the caller names."""

from __future__ import annotations

import base64
import functools
import os

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def folder(path: str | None = None) -> str:
    """The folder with the vocabulary files: ``path``, or else the environment's TOKENIZER_DIR."""
    return path or os.environ["TOKENIZER_DIR"]


@functools.lru_cache(maxsize=4)
def byte_pairs(path: str):
    """A tiktoken encoding from a file of ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=4)
def word_pairs(path: str):
    """A tokenizer of the tokenizers library; it works in the calling thread alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.lru_cache(maxsize=4)
def pieces(path: str):
    """A sentencepiece model."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)
