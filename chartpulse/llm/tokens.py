"""Encode texts with a ``tokenizers`` file inside Spark tasks.

A byte-level BPE tokenizer never merges across a single space or line break
that stands between two other characters.  Texts are cut there, and each
distinct segment is encoded once per Python worker; most of a text repeats
segments that were seen before.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

# Distinct segments that a worker gathers before it forgets those not used since the last time.
REMEMBERED = 400_000
_MARKS = ".,;:!?"
_CUT = "\x00"


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids, as the tokenizer does without adding special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # A byte-level token has one character for each byte.
        self.sizes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, segments: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        return {s: np.array(e.ids, dtype="<u4").tobytes() for s, e in zip(segments, found)}

    def _ids_in_a_row(self, segments: list[str]) -> dict[str, bytes]:
        """Encode segments as one text, which takes less time; each has to start with a single space or line break."""
        if not segments:
            return {}
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(segments)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.cumsum([len(s.encode()) for s in segments])
        places = [0, *(4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)).tolist()]
        raw = ids.tobytes()
        return {s: raw[start:end] for s, start, end in zip(segments, places, places[1:])}

    def _recall(self, segments: set[str]) -> set[str]:
        """Take what was known before into ``known``; return the rest."""
        found = {s: self.older[s] for s in segments if s in self.older}
        self.known.update(found)
        return segments - found.keys()

    def _learn(self, segments: set[str]) -> None:
        """A mark after a letter is a token of its own, so words are encoded once for all marks."""
        marked = {s: s[:-1] for s in segments if s[-1] in _MARKS and len(s) > 2 and s[-2] < "\u0250" and s[-2].isalpha()}
        plain = (segments - marked.keys()) | set(_MARKS) | set(marked.values())
        new = self._recall({s for s in plain if s not in self.known})
        row = [s for s in new if s[0] in " \n"]
        self.known.update(self._ids_in_a_row(row))
        self.known.update(self._ids(list(new.difference(row))))
        self.known.update({s: self.known[word] + self.known[s[-1]] for s, word in marked.items()})

    def _odd(self, segments: set[str]) -> set[str]:
        """Segments at whose ends white space may touch white space, or that hold a special string."""
        odd = {s for s in segments if not s or s[-1].isspace() or s[1:2].isspace() or _CUT in s}
        everything = _CUT.join(segments)
        for special in self.special:
            if special in everything:
                odd |= {s for s in segments if special in s}
        return odd

    @staticmethod
    def _joined(segments: list[str]) -> list[str]:
        """Segments joined again wherever white space touches white space."""
        joined = segments[:1]
        for segment in segments[1:]:
            if not joined[-1] or joined[-1][-1].isspace() or not segment[1:] or segment[1].isspace():
                joined[-1] += segment
            else:
                joined.append(segment)
        return joined

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, the same as when it is encoded in one piece."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        known = self.known

        def unknown(cut: list[list[str]]) -> set[str]:
            return self._recall(set().union(*cut).difference(known))

        cut = [[text] if _CUT in text else text.replace(" ", _CUT + " ").replace("\n", _CUT + "\n").split(_CUT) for text in texts]
        new = unknown(cut)
        odd = self._odd(new)
        if odd:
            joined = [i for i, segments in enumerate(cut) if not odd.isdisjoint(segments)]
            for i in joined:
                cut[i] = self._joined(cut[i])
            new = (new - odd) | unknown([cut[i] for i in joined])
            odd = self._odd(new)
        self._learn(new - odd)
        # Odd segments are never remembered, so that they are noticed each time.
        known.update(self._ids(list(odd)))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, segments)), dtype="<u4") for segments in cut]
        for segment in odd:
            del known[segment]
        return ids


_encoders: dict[int, TextEncoder] = {}


def worker_encoder(definition) -> TextEncoder:
    """The encoder of this Python worker for a broadcast tokenizer definition."""
    key = hash(definition.value)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[key] = TextEncoder(definition.value)
    return _encoders[key]


def broadcast_tokenizer(spark, path: str):
    """Send a tokenizer file (a few MB) from the driver to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
