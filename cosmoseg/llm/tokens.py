"""Token ids of whole texts, by a given tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa

WHITE = r"\t-\r \x85\xa0  -     　"
#: Texts handled at once, and words whose ids each worker remembers (some 200 MB).
TEXTS, REMEMBERED = 200, 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as they are, others as letters from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in shown)}


class _Known(dict):
    """The ids of every word asked for so far."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    Most words recur, so this takes a fraction of the time of encoding whole texts. The ids are
    the same, since no token crosses the border between a word and the white space before it;
    texts in which white space follows white space are encoded whole. ``spaces`` says whether
    the tokenizer keeps white space (as part of the next word) or drops it and the case of
    letters. Texts that hold the name of a special token are encoded whole as well.
    """

    LETTERS = _byte_letters()

    def __init__(self, tokenizer: bytes, spaces: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.spaces = Tokenizer.from_buffer(tokenizer), spaces
        self.model = self.tokenizer.model
        self.names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unusual = re.compile(f"[{WHITE}][{WHITE}]|[\t\v\f\r]" if spaces else "[\x1c-\x1f]")
        self.known = _Known(self._word)
        self.space = chr(self.LETTERS[ord(" ")])
        self.marks = {x: self._whole(x) for x in ("", ".", ",", "\n")}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word after a space, or with the line break before it."""
        bare = word[:1] == "\n"
        core = word[1:] if bare else word
        mark = core[-1:] if core[-1:] in (".", ",") else ""
        core = core[:len(core) - len(mark)]
        text = core if self.spaces else core.lower()
        # one piece to the tokenizer's model, unless lower case brings a combining mark, as of "İ"
        if core.isalpha() and text.isalpha() and max(core) < "ɐ":
            if not text.isascii():
                text = text.encode().decode("latin-1").translate(self.LETTERS)
            if self.spaces and not bare:
                text = self.space + text
            found = self.model.tokenize(text)
            ids = array("I", [t.id for t in found]).tobytes() + self.marks[mark]
            return self.marks["\n"] + ids if bare else ids
        return self._whole(word if bare or not self.spaces else " " + word)

    def _text(self, text: str) -> bytes:
        first = "\n" + text if self.spaces else text
        if self.unusual.search(first) or any(name in text for name in self.names):
            return self._whole(text)
        words = first.replace("\n", " \n").split(" ")[1:] if self.spaces else text.split()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        ids = b"".join(map(self.known.__getitem__, words))
        return ids[len(self.marks["\n"]):] if self.spaces else ids

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """Each text's ids and then ``end``, as little-endian unsigned 32-bit integers."""
        last = array("I", [end]).tobytes()
        return [(self._text(t) if t else b"") + last for t in texts]


_encoders: dict[tuple, WordEncoder] = {}


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: bytes, spaces: bool,
            end: int) -> Iterator[tuple[list, list[bytes]]]:
    """(doc_ids, ids) of a few texts at a time from batches of (doc_id, text).

    A worker process keeps its encoder, and so the words it knows, from task to task.
    """
    key = (hash(tokenizer), spaces)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer, spaces)
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            yield part.column(0).to_pylist(), _encoders[key].encode(part.column(1).to_pylist(), end)
