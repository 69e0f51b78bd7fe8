"""Tokenize text and count tokens with a published byte-level BPE vocabulary."""

import base64
import os
import re
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from tillbook.llm.tasks import map_texts

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so text is encoded in chunks. Chunks end before a word's leading
# space, which leaves the tokens unchanged; only a run without spaces that exceeds the limit is split mid-word.
MAX_CHUNK_CHARS = 8192
_CHUNK_PATTERN = re.compile(
    rf".{{1,{MAX_CHUNK_CHARS}}}(?= \S|\Z)|.{{{MAX_CHUNK_CHARS}}}", re.DOTALL
)


class Tokenizer:
    """A BPE tokenizer loaded from a rank file, by default `DEFAULT_RANKS` in `TOKENIZER_DIR`.

    The file is read at construction and its contents are serialized to the tasks. Every text ends
    with an end-of-text token, so an empty or null text has one token.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass the path of a rank file, or set TOKENIZER_DIR to a folder with {DEFAULT_RANKS}."
            )
        self._rank_lines = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        ).read_bytes()
        self._encoding = None

    def encode(self, text: bytes) -> list[int]:
        """Return the token ids for the full text."""
        encoding = self._built()
        token_ids = []
        for chunk in _CHUNK_PATTERN.finditer(text.decode(errors="replace")):
            token_ids += encoding.encode_ordinary(chunk[0])
        return [*token_ids, encoding.n_vocab]

    def counted(self, df: DataFrame) -> DataFrame:
        """Replace the `text` column with its token count, `n_tokens`."""
        return map_texts(
            df, "text", lambda text: (len(self.encode(text)),), "n_tokens long"
        )

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None}

    def _built(self) -> tiktoken.Encoding:
        if self._encoding is None:
            pairs = map(bytes.split, self._rank_lines.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
            self._encoding = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encoding
