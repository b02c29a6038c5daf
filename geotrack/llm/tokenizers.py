"""Two kinds of public tokenizer files, read as encoders that know the bytes of each of their tokens."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

# How byte-level BPE splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """Byte-level BPE whose ids follow the order of its merges. The bytes of a text's tokens are always those of the text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        letters, special = _byte_letters(), {token["content"] for token in model["added_tokens"]}
        ids = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.tokens = [b""] * (max(model["model"]["vocab"].values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        self._encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), dtype=np.int64)


class Pieces:
    """A sentencepiece model. It puts a space before the text."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), dtype=np.int64)


@lru_cache
def load(path: str) -> ByteLevel | Pieces:
    """The tokenizer in a file, read once by each process."""
    return ByteLevel(path) if path.endswith(".json") else Pieces(path)
