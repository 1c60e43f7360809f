"""Splitting whole texts into pre-tokens exactly as a tokenizers file does.

A pre-token is a stretch of text that byte-pair merges never cross.  The
files supported here normalize to NFC lower case and keep the matches of one
pattern, dropping white space.
"""

from __future__ import annotations

import functools
import json
import os

import regex
from tokenizers import Tokenizer

# Characters on which Unicode versions and libraries agree about case, white
# space and composition; any other character sends a text to the library.
_PLAIN = regex.compile(r"[\x00-\x1b\x20-ɏ‐-‧€]*+")


def tokenizer_spec(path: str | None = None) -> str:
    """The text of a tokenizers JSON file.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  It is read once, where the job
    is planned, and travels to the tasks as text.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as f:
        return f.read()


class PreTokenizer:
    """Cuts texts in two steps, so that callers can remember what each
    distinct word gives: ``words`` splits a normalized text at white space,
    which no pre-token crosses, and ``pretokens`` cuts one word.

    A special token found in the text becomes a word of its own, marked by a
    leading space, which no ordinary word has.
    """

    def __init__(self, spec: str):
        conf = json.loads(spec)
        steps = (conf.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        if steps[0].get("behavior") != "Removed" or not steps[0].get("invert"):
            raise ValueError("the tokenizer must keep the matches of a split pattern")
        library = Tokenizer.from_str(spec)
        self._normalize = library.normalizer.normalize_str
        self._pieces = library.pre_tokenizer.pre_tokenize_str
        self._matches = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.specials = {" " + t["content"]: t["id"] for t in conf["added_tokens"]}
        names = sorted((t["content"] for t in conf["added_tokens"]), key=len, reverse=True)
        self._names = names
        self._special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")")

    def words(self, text: str) -> list[str]:
        if not any(name in text for name in self._names):
            return self._ordinary(text)
        out: list[str] = []
        for part in self._special.split(text):
            out += [" " + part] if part in self._names else self._ordinary(part)
        return out

    def _ordinary(self, text: str) -> list[str]:
        if _PLAIN.fullmatch(text):
            return text.lower().split()
        return [w for w in self._normalize(text).split(" ") if w]

    def pretokens(self, word: str) -> list[str]:
        if word in self.specials:
            return [word]
        if _PLAIN.fullmatch(word):
            return self._matches(word)
        return [word[a:b] for _, (a, b) in self._pieces(word)]


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable, else the next one from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


_LETTERS = byte_alphabet()


def spelled(pretoken: str) -> str:
    """A pre-token in the vocabulary's byte alphabet."""
    return pretoken.encode().decode("latin-1").translate(_LETTERS)


@functools.lru_cache(maxsize=2)
def pre_tokenizer(spec: str) -> PreTokenizer:
    """One splitter per process and tokenizer, kept between tasks."""
    return PreTokenizer(spec)
