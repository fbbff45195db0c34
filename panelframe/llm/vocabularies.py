"""Tokenizer files as functions from texts to ids, and the bytes that their tokens stand for.

Files are read by Spark's driver and sent to the workers as they are, so executors
need no folder of their own.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

import sentencepiece
import tiktoken

from panelframe.llm.bpe import SPLIT_PATTERN


class Vocabulary(NamedTuple):
    """A tokenizer: ``encode`` gives the ids of a text, ``tokens`` the bytes of each id."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies: visible
    Latin-1 characters for themselves, all others in order from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level(file: bytes, special: bool = False) -> Vocabulary:
    """A byte-level BPE vocabulary from a JSON file of the ``tokenizers`` library, whose
    ids follow its merges.  With ``special``, special tokens inside texts count as such."""
    content, signs = json.loads(file), _byte_signs()
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(map(signs.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in added}
    coder = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    names = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in added.items()}
    encode = (lambda text: coder.encode(text, allowed_special="all")) if special else coder.encode_ordinary
    return Vocabulary(encode, [names.get(i, b"") for i in range(max(names) + 1)])


def pieces(file: bytes) -> Vocabulary:
    """A SentencePiece model with byte fallback, which puts a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return Vocabulary(model.encode, tokens)
