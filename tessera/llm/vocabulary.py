"""Byte-pair tokenizer files: how a text falls into pieces, and what the ids of
its pieces are.

Documents of a corpus share most of their words, so each distinct word of a
block is encoded once. That is exact because no piece spans the white space
between two words; the one exception, a word that ends in non-ASCII white
space, makes ``whole`` true and its document is then treated as one word.
A full stop or comma after a word is taken apart from it, so that a word at the
end of a sentence is the same as elsewhere.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import regex

from tessera.llm import ragged

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
STOP = np.isin(np.arange(256), [ord("."), ord(",")])

#: The split pattern that byte-level tokenizer files imply but do not hold.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR.
    It is read once on the driver and travels with the job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: visible Latin-1
    characters stand for themselves, all others for U+0100 onwards."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def without_stops(data: np.ndarray, found: ragged.Spans) -> ragged.Spans:
    """The spans, with a full stop or comma after a last ASCII letter as a span of
    its own. No piece holds both."""
    last = found.end - 1
    at = np.flatnonzero((found.end - found.start > 1) & STOP[data[last]] & LETTER[data[last - 1]])
    return ragged.Spans(np.insert(found.start, at + 1, last[at]), np.insert(found.end, at, last[at]), found.first + np.searchsorted(at, found.first))


class Splitter:
    """Cuts texts into the pieces within which symbols may merge."""

    def __init__(self, spec: str):
        self.spec = json.loads(spec)
        kinds = {x["type"]: x for x in self._parts("pre_tokenizer", "pretokenizers")}
        split = kinds.get("Split")
        self.keeps_space = split is None
        self.find = regex.compile(split["pattern"]["Regex"] if split else BYTE_LEVEL).findall
        self.added = {x["content"]: x["id"] for x in self.spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.mark = os.path.commonprefix([*self.added]) if self.added else None
        self.cuts_stops = not any(regex.search("[A-Za-z][.,]", x) for x in self.added)

    def _parts(self, key: str, inner: str) -> list[dict]:
        part = self.spec[key]
        return [] if part is None else part.get(inner, [part])

    def pieces(self, text: str) -> list[str]:
        """Pieces in order; an added token inside the text is one piece."""
        word = text[1:] if text[:1] == " " else text
        if word.isalpha():
            return [text]
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            return [text[:-1], text[-1]]
        if self.mark is None or self.mark not in text:
            return self.find(text)
        return [p for part in self.special.split(text) for p in ([part] if part in self.added else self.find(part))]

    def spans(self, block: ragged.Texts) -> tuple[ragged.Spans, np.ndarray, np.ndarray, list[str]]:
        """The words of a block, the kind of each, and the text of each kind."""
        found = ragged.chunks(block) if self.keeps_space else ragged.words(block)
        if self.cuts_stops:
            found = without_stops(block.data, found)
        kind, first = ragged.distinct(ragged.hashes(block.data, found.start, found.end))
        kinds = ragged.strings(block.data, found.start[first], found.end[first])
        if self.keeps_space:
            whole = np.array([not x.isascii() and x[-1:].isspace() or "\x1c" <= x[-1:] <= "\x1f" for x in kinds], bool)
            if whole.any():
                return self._spans_with_whole_texts(block, found, whole[kind])
        return found, kind, first, kinds

    def _spans_with_whole_texts(self, block, found, whole):
        texts = ragged.sums(whole.astype(np.int64), found.first) > 0
        of = np.repeat(np.arange(len(texts)), np.diff(found.first))
        keep = ~texts[of]
        start = np.concatenate((found.start[keep], block.offsets[:-1][texts]))
        end = np.concatenate((found.end[keep], block.offsets[1:][texts]))
        order = np.argsort(start, kind="stable")
        start, end = start[order], end[order]
        found = ragged.Spans(start, end, np.searchsorted(start, block.offsets))
        kind, first = ragged.distinct(ragged.hashes(block.data, start, end))
        return found, kind, first, ragged.strings(block.data, start[first], end[first])


class Encoder(Splitter):
    """Ids as the tokenizers library gives them, without special tokens
    around the text."""

    #: Pieces whose ids are remembered between the blocks of a task.
    REMEMBERED = 400_000
    #: Bytes of text to encode together: the more, the fewer words are repeated.
    BLOCK_BYTES = 16 << 20
    #: Below this character Unicode versions agree on letters and their case;
    #: words beyond it, and added tokens, go to the library undivided.
    SETTLED = "\u0250"

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.lowers = any(x["type"] == "Lowercase" for x in self._parts("normalizer", "normalizers"))
        self.alphabet = dict(enumerate(byte_alphabet()))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _settled(self, text: str) -> bool:
        return (text.isascii() or max(text) < self.SETTLED) and (self.mark is None or self.mark not in text)

    def _learn(self, pieces: list[str]) -> None:
        letters = "\n".join(pieces).encode().decode("latin-1").translate(self.alphabet).split(self.alphabet[0x0A])
        if len(letters) != len(pieces):  # some piece holds a line feed itself
            letters = [p.encode().decode("latin-1").translate(self.alphabet) for p in pieces]
        tokenize, ids, ends, mark = self.model.tokenize, self.ids, self.ends, self.mark
        for piece, own in zip(pieces, letters, strict=True):
            if piece.isascii() and (mark is None or mark not in piece) or self._settled(piece):
                ids.extend([x.id for x in tokenize(own)])
            else:
                ids.extend(self.tokenizer.encode(piece, add_special_tokens=False).ids)
            ends.append(len(ids))
        self.known.update(zip(pieces, range(len(self.known), len(ends) - 1), strict=True))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the offsets of each text among them."""
        block = ragged.texts(column)
        clean = self.mark is None or self.mark.encode() not in block.data.tobytes()
        if self.lowers and clean:
            block = block._replace(data=ragged.LOWER[block.data])
        found, kind, _, kinds = self.spans(block)
        if len(self.known) > self.REMEMBERED:
            self._forget()
        settled = [x.isascii() or max(x) < self.SETTLED for x in kinds] if clean else [*map(self._settled, kinds)]
        if self.lowers:
            kinds = [x.lower() if s and not (clean and x.isascii()) else x for x, s in zip(kinds, settled, strict=True)]
        split = [[x] if not s or x.isalpha() else self.pieces(x) for x, s in zip(kinds, settled, strict=True)]
        pieces = [p for own in split for p in own]
        known = self.known
        self._learn([*dict.fromkeys(p for p in pieces if p not in known)])
        row = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
        at, offsets = ragged.expand(np.array(self.ends), row)
        of_kind = np.array(self.ids, np.uint32)[at]
        at, offsets = ragged.expand(offsets[np.cumsum([0, *map(len, split)])], kind)
        return of_kind[at], offsets[found.first]
