"""Token ids for batches of texts, by a BPE tokenizer with word ends.

Such a tokenizer never joins text across white space, so each distinct word of
a slice is encoded once and its ids are copied to all its places.  Words' ids are
kept from slice to slice, so slices can be small, which bounds memory.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from firmlake.llm.hashing import slices, words_of

WORD_TOKENIZER = "word_bpe_49k.json"
SLICE_BYTES = 1 << 19
KEPT_PIECES = 300_000
KEPT_WORDS = 300_000
_WORD_END = "</w>"
_BREAK = np.uint32((1 << 32) - 1)  # stands behind a word's ids; no token has this id

_loaded: dict[int, WordEncoder] = {}


def vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text, read on the driver and sent along with the tasks."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)).read_text()


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else the next from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(c): b for c, b in [*zip(shown, shown), *((256 + i, b) for i, b in enumerate(hidden))]}


class WordEncoder:
    """Encodes single words.

    Latin words go through a merge table in which byte 0xFF, which no UTF-8 text holds, stands for a
    word's end.  All others, and those that may hold a special token, go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        as_byte = _byte_characters()
        ranks = {}
        for token, number in parts["model"]["vocab"].items():
            end = token.endswith(_WORD_END)
            ranks[bytes(as_byte[c] for c in token.removesuffix(_WORD_END)) + b"\xff" * end] = number
        ranks[b"\xff"] = len(ranks)
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern + "|\n")
        self.encode_piece = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.known: dict[str, bytes] = {}  # ids as unsigned 32-bit integers
        self.forget()
        self.plain = regex.compile("[\x21-\x3b\x3d-\x7e¡-¬®-įı-ɏ]+\n")

    def forget(self) -> None:
        """Start without kept words: their hashes in order, and where each one's ids lie in `ids`."""
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def keep(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, given in order of their hashes."""
        begins, counts, ids = self(words)
        places = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begins, self.counts = (
            np.insert(kept, places, new) for kept, new in ((self.hashes, hashes), (self.begins, begins + len(self.ids)), (self.counts, counts)))
        self.ids = np.concatenate([self.ids, ids])

    def is_kept(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids begin in the third array, how many they are, and all ids."""
        simple = [i for i, w in enumerate(words) if w.isascii() and "<" not in w or self.plain.fullmatch(w + "\n")]
        text = unicodedata.normalize("NFC", "".join([words[i] + "\n" for i in simple])).lower()
        pieces, known = self.pieces.findall(text), self.known
        if len(known) > KEPT_PIECES:
            known.clear()
        known["\n"] = _BREAK.tobytes()
        for piece in set(pieces).difference(known):
            known[piece] = array("I", self.encode_piece(piece.encode() + b"\xff")).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.uint32)
        begins, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        ends = np.flatnonzero(ids == _BREAK)
        begins[simple] = np.append(0, ends + 1)[:-1]
        counts[simple] = ends - begins[simple]
        rest = sorted(set(range(len(words))) - set(simple))
        if rest:
            lists = [x.ids for x in self.tokenizer.encode_batch([words[i] for i in rest], add_special_tokens=False)]
            counts[rest] = list(map(len, lists))
            begins[rest] = len(ids) + np.cumsum(counts[rest]) - counts[rest]
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(lists), np.uint32)])
        return begins, counts, ids


def token_ids(texts: pa.Array, definition: str, end: int | None = None) -> Iterator[np.ndarray]:
    """Each text's ids as unsigned 32-bit integers, `end` behind the last one.  A null text has no words."""
    if hash(definition) not in _loaded:
        _loaded[hash(definition)] = WordEncoder(definition)
    encode = _loaded[hash(definition)]
    tail = [] if end is None else [end]
    for part in slices(texts, SLICE_BYTES):
        found = words_of(part)
        if len(encode.hashes) > KEPT_WORDS:
            encode.forget()
        # Each distinct word is looked up once.
        order = np.argsort(found.hashes)
        ordered = found.hashes[order]
        new = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
        distinct = np.zeros(len(order), np.int64)
        distinct[order] = np.cumsum(new) - 1
        hashes, one = ordered[new], order[new]
        unknown = ~encode.is_kept(hashes)
        if unknown.any():
            data = part.data.tobytes()
            spans = zip(found.starts[one[unknown]].tolist(), found.ends[one[unknown]].tolist(), strict=True)
            # Words hold no newline.
            encode.keep(hashes[unknown], b"\n".join([data[a:b] for a, b in spans]).decode("utf-8", "replace").split("\n"))
        place = np.searchsorted(encode.hashes, hashes)
        begins, lengths = encode.begins[place][distinct], encode.counts[place][distinct]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ids = encode.ids[np.arange(sums[-1]) + np.repeat(begins - sums[:-1], lengths)]
        edges = sums[found.bounds].tolist()
        for a, b in zip(edges, edges[1:]):
            yield np.append(ids[a:b], np.array(tail, np.uint32)) if tail else ids[a:b]
