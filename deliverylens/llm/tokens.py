"""Token ids of texts, exactly as the ``tokenizers`` library gives them, at several times its speed.

Byte-pair merges never cross the borders of pre-tokens, so the ids of a text are
the ids of its pre-tokens in a row. :class:`PieceEncoder` splits a text with the
tokenizer file's own pattern and keeps the ids of each pre-token it has seen, so
the library encodes a word once per worker instead of once per occurrence.

The shortcut serves texts in plain Latin characters, where splitting and lower
case are the same in Python as in the library. All others, and texts that may
hold special tokens, go through the library whole.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np

#: The pattern by which byte-level tokenizers split a text when the file names none.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that Python and the library classify, normalise and lower-case alike.
PLAIN_TEXT = re.compile("[\\t\\n\\r\\x20-\\x7e\\xa1-\\xff–—‘’“”…€]*")
#: Letters and digits among them.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
DIGITS = "0-9²³¹¼-¾"
#: Pre-tokens in each of the two generations that a worker remembers.
MAX_PIECES = 450_000
#: Characters given to one step, which bounds what a step holds in memory.
STEP_CHARS = 4_000_000

#: Byte-level vocabularies write a byte as the Latin-1 character of that number if it is visible, and the others,
#: in order, as the characters from 256 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: chr(256 + place) for place, byte in enumerate(_HIDDEN)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _split_rule(config: dict) -> tuple[str | None, bool]:
    """The pre-token pattern of a tokenizer file and whether it lower-cases; no pattern if unknown."""
    normalizer, splitter = config.get("normalizer"), config.get("pre_tokenizer") or {}
    steps = [step["type"] for step in normalizer["normalizers"]] if normalizer and "normalizers" in normalizer else []
    if normalizer and steps != ["NFC", "Replace", "Lowercase"]:
        return None, False
    if normalizer and normalizer["normalizers"][1]["pattern"] != {"Regex": "\\s+"}:
        return None, False
    if splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]:
        return (None if normalizer else BYTE_LEVEL_PATTERN), False
    parts = splitter.get("pretokenizers", [])
    if [part["type"] for part in parts] != ["Split", "ByteLevel"] or parts[1].get("use_regex", True):
        return None, False
    split = parts[0]
    if parts[1]["add_prefix_space"] or split["behavior"] != "Removed" or not split["invert"] or "Regex" not in split["pattern"]:
        return None, False
    return split["pattern"]["Regex"], bool(normalizer)


def _for_plain_text(pattern: str) -> re.Pattern:
    """The pattern with letter and digit classes spelled out, which Python's own engine runs fastest."""
    for name, members in ((r"\p{L}", LETTERS), (r"\p{N}", DIGITS)):
        pattern = pattern.replace(f"[{name}]", name)
        pattern = re.sub(rf"(\[[^\]]*){re.escape(name)}", lambda found, own=members: found[1] + own, pattern)
        pattern = pattern.replace(name, f"[{members}]")
    return re.compile(pattern)


class PieceEncoder:
    """Encodes texts with one tokenizer file, remembering the ids of pre-tokens."""

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        pattern, self.lowers = _split_rule(config)
        self.find = _for_plain_text(pattern).findall if pattern else None
        specials = [re.escape(token["content"]) for token in config.get("added_tokens", [])]
        self.specials = re.compile("|".join(specials) or "(?!)", re.IGNORECASE)
        self.merge = self.tokenizer.model.tokenize
        self.codes = [number.to_bytes(4, "little") for number in range(self.tokenizer.get_vocab_size())]
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str] | None:
        """The pre-tokens of a text, or None if only the library can tell them."""
        if self.find is None or not PLAIN_TEXT.fullmatch(text) or self.specials.search(text):
            return None
        return self.find(text.lower() if self.lowers else text)

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        """Token ids of whole texts by the library itself."""
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def piece_ids(self, piece: str) -> bytes:
        """Ids of one pre-token, by the tokenizer's merge rules alone."""
        if not piece.isascii():
            piece = piece.encode().decode("latin-1")
        return b"".join([self.codes[token.id] for token in self.merge(piece.translate(BYTE_LETTERS))])

    def learn(self, pieces: set[str]) -> None:
        """Make the ids of all these pre-tokens known."""
        new = pieces.difference(self.known)
        if len(self.known) > self.max_pieces:
            self.older, self.known = self.known, {}
            new = pieces
        back = new.intersection(self.older)
        self.known.update(zip(back, map(self.older.__getitem__, back), strict=True))
        for piece in new - back:
            self.known[piece] = self.piece_ids(piece)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        for step in steps(texts):
            split = [self.pieces(text or "") for text in step]
            self.learn(set(itertools.chain.from_iterable(filter(None, split))))
            known = self.known.__getitem__
            for text, pieces in zip(step, split, strict=True):
                if pieces is None:
                    yield np.array(self.ids_of([text or ""])[0], "<u4").tobytes()
                else:
                    yield b"".join(map(known, pieces))


def steps(texts: list[str | None], chars: int = STEP_CHARS) -> Iterator[list[str | None]]:
    """The texts in order, in runs of about so many characters."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text or "")
        if held >= chars:
            yield run
            run, held = [], 0
    if run:
        yield run


@functools.cache
def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file."""
    return PieceEncoder(path)
