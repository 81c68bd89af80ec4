"""Token ids of texts by a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path() -> str:
    """The default vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """Encoder for a ``tokenizers`` JSON file with a byte-level BPE model, whose ids are in order of merging.

    It gives the ids that the ``tokenizers`` library gives by default, in a quarter of the time. The file's
    added tokens have their own ids wherever a text contains them.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    # Visible bytes stand for themselves, the others for the letters from code point 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(letters[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def slow_encoder(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, path: str, end: int) -> np.ndarray:
    """Ids of a text as unsigned 32-bit integers, closed by the id ``end``; a missing text counts as empty."""
    try:
        ids = encoder(path).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # a run of about a million spaces or line breaks is more than its pattern can take
        ids = np.array(slow_encoder(path).encode(text, add_special_tokens=False).ids)
    return np.append(ids.astype("<u4"), np.array([end], "<u4"))
