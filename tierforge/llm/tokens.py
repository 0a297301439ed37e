"""Token ids and counts from a byte-level BPE vocabulary in tiktoken's rank format."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierforge.llm.batches import iter_strings

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# GPT-2 pre-tokenization pattern, applied before BPE merges. The atomic group does not change what matches,
# but lets the regex engine evaluate all alternatives that have no lookahead in one step.
SPLIT_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# BPE merging is quadratic in the length of a pre-token, so long texts are encoded in chunks. Chunks end
# before a space where possible, which leaves the tokenization unchanged.
CHUNK_CHARS = 2**14


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer whose vocabulary is shipped with each job. Appends an end-of-text token to non-empty texts."""

    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        """Load a rank file. Defaults to ``DEFAULT_VOCABULARY`` in the ``$TOKENIZER_DIR`` directory."""
        return cls(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def count(self, text: Column) -> Column:
        @F.arrow_udf("long")
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            for texts in batches:
                yield pa.array(
                    [len(_encode(encoding, text)) for text in iter_strings(texts)],
                    pa.int64(),
                )

        return token_count(text)

    def ids(self, text: Column) -> Column:
        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            for texts in batches:
                ids = [
                    np.array(_encode(encoding, text), np.int32)
                    for text in iter_strings(texts)
                ]
                yield pa.array(ids, pa.list_(pa.int32()))

        return token_ids(text)


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    ids, start = [], 0
    while start < len(text):
        chunk = text[start : start + CHUNK_CHARS]
        if start + CHUNK_CHARS < len(text):
            chunk = chunk.rpartition(" ")[0].rstrip() or chunk
        ids += encoding.encode_ordinary(chunk)
        start += len(chunk)
    if ids:
        ids.append(encoding.eot_token)
    return ids
