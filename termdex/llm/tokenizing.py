"""Token ids of whole texts with a Hugging Face ``tokenizers`` file.

Byte-pair merges seldom cross a space, so a text is cut at its single spaces and
every distinct piece is encoded once per task.  On prose this gives the ids of
encoding the text as a whole at a fraction of the time.  Where the vocabulary
has tokens across a space, texts that could hold them are encoded as a whole.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable, Iterator

# Pieces remembered per task before the memory is emptied.
REMEMBERED = 600_000
# Runs of these are tokens of their own; an apostrophe can belong to a word.
PUNCTUATION = "".join(c for c in string.punctuation if c != "'")
# Words that show how a tokenizer treats case and letters beyond ASCII.
PROBES = ("word", "Word", "WORD", "über", "Élan", "niño")
WHITE = [c for c in map(chr, range(0x3001)) if c.isspace()]


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


def joined_spaces(vocabulary: Iterable[str]) -> list[str]:
    """White space and the space after it, where a token of a byte-level vocabulary may hold both."""
    letters = byte_letters()
    across = [t for t in vocabulary if letters[32] in t[1:]]
    return [c + " " for c in WHITE if any(letters[c.encode()[-1]] + letters[32] in t for t in across)]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Pieces(dict):
    """Ids of text pieces that follow ``lead``, encoded when first asked for.

    A word of Latin-1 letters goes straight to the merge model where that
    agrees with the whole tokenizer.  Final punctuation and lines are encoded apart.
    """

    def __init__(self, tokenizer, lead: str, inner: Pieces | None = None):
        self.tokenizer, self.model, self.lead = tokenizer, tokenizer.model, lead
        self.inner = self if inner is None else inner  # pieces that follow no space
        self.letters = byte_letters()
        self.start, self.lower = "", False
        self.direct = any(self._agrees(start, lower) for start in (lead, "") for lower in (False, True))

    def _agrees(self, start: str, lower: bool) -> bool:
        self.start, self.lower = start.replace(" ", self.letters[32]), lower
        return all(self.word(w) == self.whole(self.lead + w) for w in PROBES)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(self.start + word)]).tobytes()

    def ends_in_letter(self, stem: str) -> bool:
        """Whether a letter comes last once the text is normalised; a mark after it may join the punctuation."""
        last = stem[-1:]
        if last > "\u007f" and self.tokenizer.normalizer:
            last = self.tokenizer.normalizer.normalize_str(last)
        return last[-1:].isalpha()

    def __missing__(self, piece: str) -> bytes:
        stem = piece.rstrip(PUNCTUATION)
        line, end, rest = piece.partition("\n")
        if self.direct and piece.isalpha() and max(piece) < "\u0100":
            ids = self.word(piece)
        elif stem != piece and self.ends_in_letter(stem):
            ids = self[stem] + self.inner[piece[len(stem):]]
        elif end and line and rest and not line[-1].isspace() and not rest[0].isspace():
            ids = self[line] + self.inner[end] + self.inner[rest]
        else:
            ids = self.whole(self.lead + piece)
        self[piece] = ids
        return ids


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = {"  ", *joined_spaces(self.tokenizer.get_vocab()), *special}
        self.first = Pieces(self.tokenizer, "")
        self.later = Pieces(self.tokenizer, " ", self.first)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as ``encode(text, add_special_tokens=False)`` gives them."""
        for known in (self.first, self.later):
            if len(known) > REMEMBERED:
                known.clear()
        return [self._encode(t) for t in texts]

    def _encode(self, text: str) -> bytes:
        if any(s in text for s in self.uncut):
            return self.first.whole(text)
        first, *later = text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


def slices(texts: list[str], characters: int = 300_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``characters`` each, so that memory doesn't follow the batch."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
