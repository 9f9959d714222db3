"""Encoding whole texts with a tokenizer file.

A byte-level vocabulary whose ids follow the order of its merges is a table of ranks.
Texts are encoded by these ranks in one pass, which gives the tokenizers library's ids in
less time and keeps no state.

Other texts are cut at single spaces. Natural text repeats its words, while the library
encodes every occurrence anew, so every piece is looked up in a bounded cache and only those
not met before are encoded. The ids are those the library gives for the whole text:

* a tokenizer that keeps spaces in front of words (byte-level) never joins characters
  across the border between a piece and the space that starts the next one, unless white
  space stands on both sides of that space;
* a tokenizer that drops white space never joins characters across any space.

Where such a tokenizer knows lower-case words whose last letters are marked, the new pieces of
a Latin text are encoded together by the vocabulary's ranks, a spare character being the mark.

Texts that break the first condition are cut only where non-space characters stand on both
sides. Texts that contain one of the tokenizer's special strings, and tokenizers of any
other design, go to the library whole.
"""

from __future__ import annotations

import json
import re
import struct

import numpy as np

#: Pieces per generation of a Python worker's cache, and the longest piece worth keeping.
CACHE_PIECES = 600_000
CACHE_PIECE_CHARS = 64

_CLOSING = ".,;:!?"
#: Behind the Latin letters, whose classes and forms no Unicode version changes.
_LATIN_END = "\u0250"
#: Byte-level vocabularies write each byte as a visible character: itself where it is one,
#: else the next character from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}

#: How byte-level tokenizers split a text before they merge.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Marks the end of a word, where a vocabulary tells last letters from others.
_WORD_END = "\x7f"
_MARK = "</w>"
#: Stands between pieces that are encoded together; no Latin text holds it.
_BETWEEN = "\x01"
# Latin text without control characters. Other texts leave the choice of letters to the library.
_LATIN = [chr(c) for c in (*range(0x20, 0x7F), *range(0xA0, 0x250), *range(0x2010, 0x2028), 0x20AC) if chr(c).lower() < "\u0250" or c > 0x2000]
_LATIN.remove("\u0130")  # its lower-case form has two characters
_UNUSUAL = re.compile(f"[^\t\n\r{re.escape(''.join(_LATIN))}]")
_LETTERS = re.escape("".join(c for c in _LATIN if c.isalpha()))
_NUMBERS = re.escape("".join(c for c in _LATIN if c.isnumeric()))
_LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\\s{_LETTERS}{_NUMBERS}]+")
#: The same split as such a tokenizer states it.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPACE_RUN = re.compile(r"\s (?:\s|\Z)")
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Cache(dict):
    """Piece -> value in two generations, so a worker's memory stays bounded.

    A full generation becomes the old one, from which pieces that are met again come back;
    the rest of it goes when the next one is full.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.old: dict = {}

    def __missing__(self, piece):
        value = self.old.get(piece)
        if value is None:
            value = self.compute(piece)
        if len(piece) <= CACHE_PIECE_CHARS:
            self.keep(piece, value)
        return value

    def keep(self, piece, value):
        if len(self) >= CACHE_PIECES:
            self.old = dict(self)
            self.clear()
        self[piece] = value


class PieceEncoder:
    """Ids of whole texts as the tokenizers library gives them, without added tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        spec = json.loads(self.tokenizer.to_str())
        self.keeps_spaces, self.drops_spaces = _design(spec)
        self._ranked = _rank_encoding(spec["model"]) if self.keeps_spaces else None
        self._lowers = _lowers(spec)
        self._ranked_words = _word_rank_encoding(spec) if self.drops_spaces and self._lowers else None
        self._between = int.from_bytes(self._ranked_words(_BETWEEN), "little") if self._ranked_words else None
        lead = " " if self.keeps_spaces else ""
        self._first = _Cache(lambda piece: self._piece_ids("", piece))
        self._later = _Cache(lambda piece: self._piece_ids(lead, piece)) if lead else self._first
        self._later_length = _Cache(lambda piece: len(self._piece_ids(lead, piece)) // 4)

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _ids(self, text: str) -> bytes:
        return _packed(self._encode(text).ids)

    def _by_rank(self, text: str) -> bytes:
        try:
            return self._ranked(text)
        except ValueError:  # white space too long for the splitting pattern
            return self._ids(text)

    def _has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def _piece_ids(self, lead: str, piece: str) -> bytes:
        """Ids of a piece behind ``lead``, by the shortest way that gives the library's ids.

        Where white space is dropped, closing punctuation behind a letter begins a new token,
        and a word of Latin letters is a single unit whose merges are looked up directly.
        """
        if self._ranked:
            return self._by_rank(lead + piece)
        word = piece.rstrip(_CLOSING)
        if self.drops_spaces and self._lowers and word and word[-1].isalpha() and word[-1] < _LATIN_END:
            if word != piece:
                return self._first[word] + self._first[piece[len(word) :]]
            if word.isalpha() and max(word) < _LATIN_END and "\u0130" not in word:
                unit = word.lower()
                if not word.isascii():
                    unit = unit.encode().decode("latin-1").translate(_BYTE_LETTERS)
                return _packed([t.id for t in self.tokenizer.model.tokenize(unit)])
        return self._ids(lead + piece)

    def _pieces(self, text: str) -> list[str] | None:
        """The text cut at spaces that no token spans; None when it must stay whole."""
        if not (self.keeps_spaces or self.drops_spaces) or self._has_special(text):
            return None
        if self.keeps_spaces and _SPACE_RUN.search(text):
            return _INNER_SPACE.split(text)
        return text.split(" ")

    def _learn(self, pieces: list[str]) -> None:
        """Encode the Latin pieces that the cache lacks, all at once."""
        known, old = self._first, self._first.old
        new = [p for p in dict.fromkeys(pieces) if p not in known and p not in old and len(p) <= CACHE_PIECE_CHARS]
        if not new:
            return
        data = self._ranked_words(f" {_BETWEEN} ".join([*new, ""]))
        ends = np.flatnonzero(np.frombuffer(data, "<u4") == self._between) * 4
        for piece, start, end in zip(new, [0, *(ends[:-1] + 4).tolist()], ends.tolist()):
            known.keep(piece, data[start:end])

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if self._ranked and not self._has_special(text):
            return self._by_rank(text)
        pieces = self._pieces(text)
        if pieces is None:
            return self._ids(text)
        if self._ranked_words and not _UNUSUAL.search(text):
            self._learn(pieces)
        first = self._first[pieces[0]]
        return first + b"".join(map(self._later.__getitem__, pieces[1:]))

    def count(self, text: str | None, frequent: dict[str, int] | None = None) -> int:
        """Number of ids of ``encode``.

        ``frequent`` holds known counts of pieces that follow a space; the others come from
        this worker's cache.
        """
        if not text:
            return 0
        pieces = self._pieces(text)
        if pieces is None:
            return len(self._encode(text))
        first, later = pieces[0], pieces[1:]
        total = len(self._first[first]) // 4
        if frequent:
            known = [frequent.get(piece) for piece in later]
            return total + sum(self._later_length[p] if n is None else n for p, n in zip(later, known))
        return total + sum(map(self._later_length.__getitem__, later))


def _design(spec: dict) -> tuple[bool, bool]:
    """Whether the tokenizer (keeps, drops) spaces in a way that allows cutting at them."""
    pre = spec.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    first = steps[0] if steps else {}
    byte_level = first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space")
    keeps = bool(byte_level and len(steps) == 1 and not spec.get("normalizer"))
    pattern = (first.get("pattern") or {}).get("Regex", "")
    words_only = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    # Every alternative that could match freely excludes white space.
    drops = bool(words_only and "[^\\s" in pattern and " " not in pattern and "\\s+" not in pattern)
    return keeps, drops


def _rank_encoding(model: dict):
    """Text -> ids by a byte-level vocabulary's ranks; None when its ids don't follow its merges."""
    vocab = model["vocab"]
    made = [vocab["".join(pair)] for pair in model["merges"]]
    if model.get("ignore_merges") or made != sorted(made) or len(vocab) != len(made) + 256:
        return None
    import tiktoken

    letters = {chr(letter): byte for byte, letter in _BYTE_LETTERS.items()}
    ranks = {bytes(letters.get(c, ord(c)) for c in token): rank for token, rank in vocab.items()}
    own = tiktoken.Encoding("ranks", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    return lambda text: own.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


def _lowers(spec: dict) -> bool:
    """Whether the tokenizer lower-cases text and otherwise leaves Latin words as they are."""
    normalizer = spec.get("normalizer") or {}
    steps = normalizer.get("normalizers", [normalizer])
    spaces_only = all(step.get("pattern") == {"Regex": r"\s+"} for step in steps if step.get("type") == "Replace")
    kinds = {step.get("type") for step in steps}
    return "Lowercase" in kinds and kinds <= {"NFC", "Replace", "Lowercase"} and spaces_only


def _word_rank_encoding(spec: dict):
    """Latin text -> ids by the ranks of a vocabulary of marked words; None for other designs."""
    model = spec["model"]
    vocab, steps = model["vocab"], spec["pre_tokenizer"].get("pretokenizers", [{}])
    made = [vocab["".join(pair)] for pair in (tuple(m) if not isinstance(m, str) else m.split(" ") for m in model["merges"])]
    alike = steps[0].get("pattern") == {"Regex": _WORD_SPLIT} and model.get("end_of_word_suffix") == _MARK
    if not alike or model.get("ignore_merges") or made != sorted(made) or len(vocab) != len(made) + 512:
        return None
    import tiktoken

    letters = {chr(letter): byte for byte, letter in _BYTE_LETTERS.items()}

    def data(token: str) -> bytes:
        word = token.removesuffix(_MARK)
        return bytes(letters.get(c, ord(c)) for c in word) + (_WORD_END.encode() if word != token else b"")

    ranks = {data(token): rank for token, rank in vocab.items()}
    own = tiktoken.Encoding("words", pat_str=rf"[^\s{_WORD_END}]+{_WORD_END}", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        marked = _LATIN_WORDS.sub(rf"\g<0>{_WORD_END}", text.lower())
        return own.encode_to_numpy(marked, disallowed_special=()).astype("<u4", copy=False).tobytes()

    return encode


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker for ``path``; its cache outlives single tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
