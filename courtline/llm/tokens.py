"""Token ids of whole texts from a tokenizer file, with repeated words encoded once.

The tokenizers here never join characters across white space, so a text's ids
are those of its parts put one after another.  Words repeat, hence each
Python worker remembers the ids of the parts it has met.  The memory is
bounded: when it is full, parts not met since it was last full are forgotten,
which changes no result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

#: Parts after which a worker's memory is full, about 200 bytes each, and the
#: longest such part.  As many again are kept from before.
MAX_PARTS = 350_000
MAX_PART_CHARS = 64

#: Characters on which Python and the tokenizers disagree whether they are white space.
_UNCLEAR = re.compile("[\x1c-\x1f]")
_SPACED = re.compile(r"\s*\S+|\s+")
#: What stands between parts that are encoded together, and the parts that may be
#: (they don't hold it), for vocabularies with and without the blank before a word.
_BETWEEN = {True: ("\n", re.compile(r" ?\S+")), False: (" ^ ", re.compile(r"[^\s^]+"))}

_encoders: dict[tuple, "PartEncoder"] = {}


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, from any storage that Spark reads.

    A vocabulary is a few megabytes, whatever the corpus; tasks get it with
    their code, so executors need no copy of the file."""
    uri = path if "://" in path else "file://" + os.path.abspath(path)
    if uri.startswith("file://"):
        with open(uri.removeprefix("file://"), encoding="utf-8") as f:
            return f.read()
    return spark.read.text(uri, wholetext=True).first()[0]


class PartEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``spaced`` tells that the vocabulary keeps the blank before a word (as
    byte-level vocabularies do); otherwise white space leaves no ids."""

    max_parts = MAX_PARTS

    def __init__(self, model: str, spaced: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task owns one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.spaced = spaced
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.between, self.plain = _BETWEEN[spaced]
        self.mark = self.tokenizer.encode(self.between.strip(" "), add_special_tokens=False).ids

    @classmethod
    def of(cls, model: str, spaced: bool) -> "PartEncoder":
        """This worker's encoder for ``model``; it outlives the task."""
        key = (cls, hash(model), spaced)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = cls(model, spaced)
        return _encoders[key]

    def parts(self, text: str) -> list[str]:
        if _UNCLEAR.search(text):
            return [text]
        if not self.spaced:
            return text.split()
        if "\x00" in text or " ".join(text.split()) != text.replace("\n", " "):
            return _SPACED.findall(text)  # other white space than single blanks and line ends
        return text.replace(" ", "\x00 ").replace("\n", "\x00\n").split("\x00")

    def _encode_each(self, parts: list[str]) -> list[bytes]:
        import numpy as np

        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _encode_together(self, parts: list[str]) -> list[bytes]:
        """Ids of parts that are encoded as one text, with a mark between them.

        A call for each part costs as much as its ids.  If the marks don't come
        back one by one, the tokenizer joined one to a part, and each part is
        encoded on its own."""
        import numpy as np

        found = self.tokenizer.encode_batch_fast([self.between.join(parts)], add_special_tokens=False)
        ids = np.array(found[0].ids, dtype="<u4")
        marks = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else []
        if len(marks) != len(parts) - 1:
            return self._encode_each(parts)
        data, ends = ids.tobytes(), [4 * m for m in marks.tolist()]
        return [data[start:end] for start, end in zip([0, *[e + 4 for e in ends]], [*ends, len(data)])]

    def _encode(self, parts: list[str]) -> list[bytes]:
        plain = [p for p in parts if self.plain.fullmatch(p)]
        found = dict(zip(plain, self._encode_together(plain)))
        others = [p for p in parts if p not in found]
        found.update(zip(others, self._encode_each(others)))
        return [found[p] for p in parts]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text counts as empty."""
        split = [self.parts(t) if t else [] for t in texts]
        if len(self.known) > self.max_parts:
            self.earlier, self.known = self.known, {}
        known, new = self.known, []
        for part in set().union(*split).difference(known):
            if part in self.earlier:
                known[part] = self.earlier[part]
            else:
                new.append(part)
        long = {}
        for i in range(0, len(new), 10_000):
            for part, ids in zip(new[i : i + 10_000], self._encode(new[i : i + 10_000])):
                (known if len(part) <= MAX_PART_CHARS else long)[part] = ids
        if long:
            return [b"".join([known[p] if p in known else long[p] for p in parts]) for parts in split]
        return [b"".join([known[p] for p in parts]) for parts in split]
