"""Token ids of whole texts under a byte-level vocabulary in tiktoken's format."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import tiktoken

# How byte-level vocabularies of this kind cut texts before merging.
PATTERN = (r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
# The pattern cuts white space before its last character.  Very long runs are cut
# there beforehand, since they would exhaust the matcher's stack.  Python alone
# counts U+001C to U+001F as white space.
_SPACE = r"[^\S\x1c-\x1f]"
LONG_GAP = re.compile(rf"(?<!{_SPACE})({_SPACE}{{10000,}})(?={_SPACE}[\S\x1c-\x1f])")


def rank_file(path: str | None = None) -> bytes:
    """The contents of a byte-level vocabulary in tiktoken's format.  ``path``
    defaults to ``byte_bpe_50k.tiktoken`` in the folder that the environment
    variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """One encoder per process, kept between tasks."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def token_ids(tool: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text; strings of special tokens in it are ordinary text."""
    return np.concatenate([tool.encode_to_numpy(part, disallowed_special=()) for part in LONG_GAP.split(text)])
