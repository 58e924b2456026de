"""Tokenize each distinct word once, with results identical to tokenizing the full text.

A byte-level BPE tokenizer first splits text into *pre-tokens* (words, numbers, runs of punctuation
or whitespace) and then encodes each independently. Texts can therefore be split at byte offsets that are
guaranteed pre-token boundaries, and only the distinct *words* between those offsets need to be tokenized.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimloom.llm.batches import split_bytes, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Byte-level vocabularies map bytes with no visible Latin-1 character to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` file, defaulting to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.

    Raises ``ValueError`` if the tokenization of a word could depend on the surrounding text.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    required_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    if tokenizer.normalizer or any(
        config.get(option) != value for option, value in required_config.items()
    ):
        raise ValueError(
            "only byte-level tokenizers with the standard split and no normalizer are supported"
        )
    for token in tokenizer.get_added_tokens_decoder().values():
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(r"\s", token.content)
        ):
            raise ValueError(f"the added token {token.content!r} reaches across words")
    return tokenizer


class WordBlock(NamedTuple):
    """Dictionary-encoded words of a text block. Text ``i`` is ``distinct[j] for j in indices[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    indices: pa.Array
    bounds: np.ndarray


class WordTokenizer:
    """Per-task wrapper around a tokenizer returned by ``load_tokenizer``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._pieces = tokenizer.model.tokenize
        added_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        # Mark added tokens with a leading space, which never occurs in a byte-level encoded pre-token.
        self._added_ids = {
            f" {content}": token_id for content, token_id in added_tokens.items()
        }

        # Never split inside an added token, or between an added token and the preceding whitespace.
        added_token_bytes = {
            byte for content in added_tokens for byte in content.encode()
        }
        self._is_letter = _byte_mask_table(string.ascii_letters.encode())
        self._ends_letters = _byte_mask_table(
            set(f"{string.punctuation}\n".encode()) - added_token_bytes
        )
        self._starts_word = _byte_mask_table(
            set(range(256))
            - {
                *_WHITESPACE_LEAD_BYTES,
                *(content.encode()[0] for content in added_tokens),
            }
        )

    def words(self, texts: pa.Array) -> WordBlock:
        """Split texts before a word's leading space, after a run of letters, and after a line ending in a period."""
        data, offsets = text_bytes(texts)
        content = data.tobytes()
        mask_tables = (self._is_letter, self._ends_letters, self._starts_word)
        is_letter, ends_letters, starts_word = (
            np.frombuffer(content.translate(table), bool) for table in mask_tables
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ends_letters[1:]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & starts_word[1:]
        is_boundary[2:-1] |= (
            (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & starts_word[2:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = split_bytes(data, boundaries).dictionary_encode()
        return WordBlock(
            encoded.dictionary, encoded.indices, np.searchsorted(boundaries, offsets)
        )

    def pre_tokens(self, word: bytes) -> list[str]:
        """Return the pre-tokens of a word in the vocabulary's byte-level encoding."""
        parts = self._around_added(word.decode())
        if len(parts) == 1 and parts[0].removeprefix(" ").isalpha():
            return [word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)]
        pre_tokens = []
        for index, part in enumerate(parts):
            pre_tokens += (
                [f" {part}"]
                if index % 2
                else [pre_token for pre_token, _ in self._split(part)]
            )
        return pre_tokens

    def n_pieces(self, pre_token: str) -> int:
        return 1 if pre_token in self._added_ids else len(self._pieces(pre_token))

    def ids(self, pre_token: str) -> list[int]:
        if pre_token in self._added_ids:
            return [self._added_ids[pre_token]]
        return [token.id for token in self._pieces(pre_token)]


def _byte_mask_table(byte_values: Collection[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``byte_values`` to 1 and all other bytes to 0."""
    return bytes(byte in byte_values for byte in range(256))
