"""Split text into the words that a word-end BPE tokenizer merges one by one.

Such a tokenizer composes and lower-cases the text, drops white space, cuts the
rest into words by a pattern and encodes every word on its own. The ids of a
text are therefore the ids of its blank-separated pieces put together, and a
piece that occurs a million times needs to be encoded once. ``PieceEncoder``
does that, with a cache of bounded size, for any function from words to ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import chain

import regex
from tokenizers import Tokenizer

# Up to here, characters need no composition and every Unicode version classes them alike.
LATIN = re.compile("[\x00-\u024f]*").fullmatch


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordRules:
    """How a tokenizer file turns text into words; unsupported kinds of files raise ``ValueError``.

    Latin text is cut by the file's own pattern. Other text goes through the
    tokenizer library's own steps, whose Unicode tables may differ from Python's.
    """

    def __init__(self, data: bytes):
        spec = json.loads(data)
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (steps != ["NFC", "Replace", "Lowercase"] or split.get("type") != "Split" or not split.get("invert")
                or [r["type"] for r in rest] != ["ByteLevel"] or not spec["model"].get("end_of_word_suffix")):
            raise ValueError("this tokenizer file does not encode lower-cased words one by one")
        self.library = Tokenizer.from_str(data.decode())
        self._find = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", r"[^\t-\r \x85\xa0")).findall
        self._bytes = dict(enumerate(byte_characters()))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.special_parts = re.compile(f"({names})").split if names else lambda piece: [piece]

    def pieces(self, text: str) -> list[str]:
        """The text cut at blanks and line ends; lower-cased first where that changes no word."""
        if LATIN(text) and "<|" not in text:
            text = text.lower()
        return text.replace("\n", " ").split(" ")

    def words(self, piece: str) -> list[str]:
        """The piece's words, written with one character per UTF-8 byte."""
        if piece.isascii() and piece.isprintable():
            return [piece] if piece.isalpha() and piece.islower() else self._find(piece.lower())
        if LATIN(piece):
            return [w.encode().decode("latin-1").translate(self._bytes) for w in self._find(piece.lower())]
        plain = self.library.normalizer.normalize_str(piece)
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]


class PieceEncoder:
    """Encode batches of whole texts piece by piece, remembering up to ``cache`` pieces and as many words.

    ``encode_words`` gets the words of a batch that are not remembered, each
    once, and returns each word's ids as the bytes of a fixed-width array;
    ``special`` does the same for the id of a special token.
    """

    def __init__(self, rules: WordRules, encode_words: Callable[[list[str]], list[bytes]],
                 special: Callable[[int], bytes], cache: int = 400_000):
        self._rules, self._encode_words, self._limit = rules, encode_words, cache
        self._special = {name: special(i) for name, i in rules.special.items()}
        self._pieces, self._words = {"": b""}, dict(self._special)

    def forget(self) -> None:
        """Free the remembered pieces and words, so that an idle Python worker holds no more than the tokenizer."""
        self._pieces, self._words = {"": b""}, dict(self._special)

    def _learn(self, pieces: set[str]) -> None:
        rules, words = self._rules, self._words
        split = {}
        for piece in pieces:
            if "<|" in piece:
                parts = rules.special_parts(piece)
                split[piece] = [w for part in parts for w in ([part] if part in self._special else rules.words(part))]
            else:
                split[piece] = rules.words(piece)
        unseen = [w for w in set(chain.from_iterable(split.values())) if w not in words]
        words.update(zip(unseen, self._encode_words(unseen), strict=True))
        for piece, ws in split.items():
            self._pieces[piece] = words[ws[0]] if len(ws) == 1 else b"".join([words[w] for w in ws])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as the bytes of a fixed-width array."""
        cut = [self._rules.pieces(text) for text in texts]
        used = set().union(*cut)
        if len(self._pieces) > self._limit:
            self._pieces = {p: ids for p, ids in self._pieces.items() if p in used}
        if len(self._words) > self._limit:
            self._words = dict(self._special)
        self._learn(used.difference(self._pieces))
        known = self._pieces.__getitem__
        return [b"".join(map(known, pieces)) for pieces in cut]


def read_tokenizer_file(path: str) -> bytes:
    """The tokenizer file's bytes; tasks get these, since executors may not see the driver's files."""
    with open(path, "rb") as f:
        data = f.read()
    WordRules(data)
    return data
