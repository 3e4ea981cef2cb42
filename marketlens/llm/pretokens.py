"""Split texts into pre-tokens, the pieces of text that a byte-level tokeniser never merges across.

A pre-token is a contraction such as ``'ll``, a run of letters, of digits or of
other marks, each with the space before it, or white space. The rule is applied
to whole arrays; which characters are letters, digits or white space is asked of
the tokeniser itself, once for each different character.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketlens.llm.textarrays import prefix_hashes, runs, span_hashes

SPACE, LETTER, DIGIT, MARK, UNKNOWN = range(5)
_SHORT, _LONG = b"stmd", (b"re", b"ve", b"ll")  # what may follow the apostrophe of a contraction


@dataclass
class Pretokens:
    """Pre-tokens of several texts, in order."""

    data: np.ndarray  # all texts as UTF-8
    starts: np.ndarray  # first byte of each pre-token
    ends: np.ndarray  # byte after each
    first: np.ndarray  # for each text the index of its first pre-token; then their number

    def hashes(self) -> np.ndarray:
        return span_hashes(prefix_hashes(self.data), self.starts, self.ends)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """One place of every different pre-token, and for each pre-token which of them it is."""
        _, at, which = np.unique(self.hashes(), return_index=True, return_inverse=True)
        return at, which

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The pre-tokens at the given places, as text."""
        bounds = np.empty(2 * len(self.starts), np.int64)
        bounds[0::2], bounds[1::2] = self.starts, self.ends
        places, first = runs(bounds, 2 * at)
        text = pa.py_buffer(self.data[places].tobytes())
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(first.astype(np.int64)), text])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as UTF-8 bytes, and the start of each (plus the total length); null is empty."""
    known = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, content = known.buffers()
    bounds = np.frombuffer(offsets, np.int64)[known.offset : known.offset + len(known) + 1] if len(known) else np.zeros(1, np.int64)
    if content is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The character that begins at each byte of ``at``."""
    lead = data[at].astype(np.int32)
    width = 1 + (lead >= 0xC0) + (lead >= 0xE0).astype(np.int32) + (lead >= 0xF0)
    code = np.where(width == 1, lead, lead & (0x7F >> width))
    for k in (1, 2, 3):
        more = np.flatnonzero(width > k)
        code[more] = code[more] << 6 | data[at[more] + k] & 0x3F
    return code


@dataclass
class Splitter:
    """Splits as the byte-level tokeniser in ``definition`` (the content of its JSON file) does."""

    definition: str
    kinds: np.ndarray = field(default_factory=lambda: np.full(0x110000, UNKNOWN, np.uint8))

    def __post_init__(self) -> None:
        self.rule = Tokenizer.from_str(self.definition).pre_tokenizer

    def _kinds_of(self, code: np.ndarray) -> np.ndarray:
        kinds = self.kinds[code]
        if (kinds == UNKNOWN).any():
            for c in np.unique(code[kinds == UNKNOWN]).tolist():
                joins = [kind for kind, known in ((LETTER, "a"), (DIGIT, "1"), (MARK, "!")) if len(self.rule.pre_tokenize_str(known + chr(c))) == 1]
                self.kinds[c] = joins[0] if joins else SPACE
            kinds = self.kinds[code]
        return kinds

    def split(self, texts: pa.Array) -> Pretokens:
        data, bounds = text_bytes(texts)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        kind = self._kinds_of(_code_points(data, at))
        begins = np.zeros(len(at) + 1, bool)  # of a text; the last entry stands for the end of all
        begins[np.searchsorted(at, bounds)] = True
        start = begins.copy()
        start[1:-1] |= kind[1:] != kind[:-1]
        # The last white space before a word leaves its run. A space joins the word, anything else stands alone.
        led = np.flatnonzero(~begins[1:-1] & (kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
        start[led - 1] = True
        start[led] = data[at[led - 1]] != 0x20
        for i in np.flatnonzero(start[:-1] & (data[at] == 0x27)).tolist():
            tail = data[at[i] + 1 : at[i] + 3].tobytes()
            width = 1 if tail[:1] and tail[:1] in _SHORT else 2 if tail in _LONG else 0
            if width and not begins[i + 1 : i + 1 + width].any():
                start[i + 1] = False
                start[i + 1 + width] = True
        starts = at[start[:-1]]
        return Pretokens(data, starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.searchsorted(starts, bounds))
