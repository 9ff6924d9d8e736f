"""Byte-level BPE vocabularies in tiktoken's file format."""

from __future__ import annotations

import base64

# The pattern that splits a text into the pieces which the vocabulary's tokens make up.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The one special token. Its id follows those of the vocabulary file.
END_OF_TEXT = "<|endoftext|>"


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: base64 token and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]):
    import tiktoken
    return tiktoken.Encoding("byte_bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
