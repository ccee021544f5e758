"""Token ids and token counts of whole texts, computed once per distinct pre-token.

A byte-level tokenizer first splits a text into pre-tokens (a word with the
space before it, a run of digits, of signs or of white space) and then cuts
each into tokens on its own.  The splitting is done here for a few megabytes of
text at a time; the tokenizer library sees every distinct pre-token once and its
tokens are joined back by hash.  Tokenizer files of other kinds get whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from tessera.llm.words import SLICE_BYTES, _power, _power_inverse, mix, slices, text_bytes

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)
#: Distinct pre-tokens kept by a worker; beyond that it starts anew.
MAX_KEPT = 1 << 19


def read_model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_ranks(model: dict) -> dict[bytes, int] | None:
    """Token bytes by id, if ids follow the order of the merges; else None."""
    merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    if model["type"] != "BPE" or any(model["vocab"].get("".join(m)) != 256 + i for i, m in enumerate(merges)):
        return None
    # Printable Latin-1 bytes stand for themselves in the file, the others for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if i < 256 + len(merges)}


class Encoder:
    """The tokenizer in a file's bytes, with the tokens of the pre-tokens seen so far."""

    def __init__(self, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core already
        if model[:1] == b"{":
            from tokenizers import Tokenizer

            library = Tokenizer.from_buffer(model)
            self.encode = lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
            self.encode_pieces = self.encode
            facts = json.loads(model)
            splitter = facts["pre_tokenizer"] or {}
            self.splits = facts["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
            self.special = [t["content"] for t in facts["added_tokens"]]
            self.parts = lambda text: len(library.pre_tokenizer.pre_tokenize_str(text))
            ranks = _byte_ranks(facts["model"]) if self.splits else None
            if ranks:
                import tiktoken

                # The same merges in the same order, several times faster on short pieces.
                quick = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
                self.encode_pieces = lambda texts: list(map(quick.encode_ordinary, texts))
        else:
            from sentencepiece import SentencePieceProcessor

            library = SentencePieceProcessor(model_proto=model)
            self.encode = lambda texts: library.encode(texts, num_threads=1)
            self.splits, self.special = False, []
            self.encode_pieces = self.encode
        self.kinds = np.full(0x110000, UNKNOWN, dtype=np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.slots = np.full(4 * MAX_KEPT, -1, dtype=np.int32)
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def _kinds(self, codes: np.ndarray) -> np.ndarray:
        """The kind of each character, found by which neighbours the tokenizer leaves it joined to."""
        kinds = self.kinds[codes]
        if (new := np.unique(codes[kinds == UNKNOWN])).size:
            for code in new.tolist():
                self.kinds[code] = next((kind for kind, mate in enumerate("a1!") if self.parts(mate + chr(code)) == 1), SPACE)
            kinds = self.kinds[codes]
        return kinds

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each known pre-token, or -1."""
        found = np.full(len(hashes), -1, dtype=np.int32)
        if not len(self.keys):
            return found
        mask, open_ = np.uint64(len(self.slots) - 1), np.arange(len(hashes))
        slot = hashes & mask
        while len(open_):
            here = self.slots[slot]
            hit = (here >= 0) & (self.keys[here] == hashes[open_])
            found[open_[hit]] = here[hit]
            on = (here >= 0) & ~hit
            open_, slot = open_[on], (slot[on] + np.uint64(1)) & mask
        return found

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        if len(self.keys) + len(texts) > MAX_KEPT:
            self._forget()
        ids = self.encode_pieces(texts)
        first = len(self.keys)
        self.keys = np.concatenate((self.keys, hashes))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum([len(x) for x in ids])))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), dtype=np.int32)))
        mask, open_ = np.uint64(len(self.slots) - 1), np.arange(first, len(self.keys), dtype=np.int32)
        slot = hashes & mask
        while len(open_):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = open_[free]  # of several for one slot, the last stays
            on = self.slots[slot] != open_
            open_, slot = open_[on], (slot[on] + np.uint64(1)) & mask

    def numbers(self, hashes: np.ndarray, text_of) -> np.ndarray:
        """The numbers of pre-tokens in the kept table; ``text_of`` gives the text of the one at a position."""
        found = self._find(hashes)
        if (missing := np.flatnonzero(found < 0)).size:
            new, at = np.unique(hashes[missing], return_index=True)
            if len(self.keys) + len(new) > MAX_KEPT and len(self.keys):
                self._forget()
                return self.numbers(hashes, text_of)
            self._learn(new, [text_of(i) for i in missing[at].tolist()])
            found[missing] = self._find(hashes[missing])
        return found


_encoders: dict[int, Encoder] = {}


def encoder(model: bytes) -> Encoder:
    """The encoder of a tokenizer file, one for each worker process."""
    key = hash(model)
    if key not in _encoders:
        _encoders[key] = Encoder(model)
    return _encoders[key]


def pretoken_starts(codes: np.ndarray, kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in texts laid end to end, text i from ``offsets[i]`` on.

    Runs of one kind stay together and take a space before them along; the last
    white space before a word is apart from those before it; 's, 't, 're, 've,
    'm, 'll and 'd are cut off unless a space or another sign precedes them.
    """
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    opens, closes = np.zeros(len(codes), dtype=bool), np.zeros(len(codes), dtype=bool)
    opens[offsets[:-1][filled]] = True
    closes[offsets[1:][filled] - 1] = True
    space = kinds == SPACE
    start = opens.copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    joined = start & ~space & ~opens
    joined[1:] &= codes[:-1] == 32
    before = space & ~closes
    before[:-1] &= ~space[1:]
    start |= before
    start[joined] = False
    for letters in ("s", "t", "re", "ve", "m", "ll", "d"):
        at = np.flatnonzero(start & (codes == 39))
        at = at[at + len(letters) < len(codes)]
        for k, letter in enumerate(letters, 1):
            at = at[(codes[at + k] == ord(letter)) & ~opens[at + k]]
        start[at + 1] = False
        after = at + 1 + len(letters)
        after = after[after < len(codes)]
        start[after[(kinds[after] == LETTER) & ~opens[after]]] = True
    return np.flatnonzero(start)


def _portions(text: str) -> list[str]:
    """A long text cut where white space begins, which no pre-token crosses; a part without such a place stays long."""
    parts, at = [], 0
    while len(text) - at > SLICE_BYTES:
        to = at + SLICE_BYTES
        while to < len(text) and not (text[to].isspace() and not text[to - 1].isspace()):
            to += 1
        parts.append(text[at:to])
        at = to
    return [*parts, text[at:]]


def _split(own: Encoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, str, np.ndarray]:
    """Hashes of all pre-tokens, the bounds of each text's, the texts end to end, and each pre-token's start in it."""
    data, offsets = text_bytes(texts)
    whole = data.tobytes().decode("utf-8")
    codes = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
    if len(codes) != len(data):
        offsets = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    if not len(codes):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), whole, np.zeros(0, dtype=np.int64)
    starts = pretoken_starts(codes, own._kinds(codes), offsets)
    sums = np.add.reduceat((codes.astype(np.uint64) + np.uint64(1)) * _power(len(codes)), starts)
    return mix(sums * _power_inverse(len(codes))[starts]), np.searchsorted(starts, offsets), whole, starts


def _batches(own: Encoder, texts: pa.Array) -> Iterator[tuple[int, pa.Array | None, str | None]]:
    """Rows that can be split together, or one that needs care by itself: (rows, texts, None) or (1, None, text)."""
    batch = pa.record_batch([texts], ["text"])
    for part in slices(batch, "text"):
        column = part.column(0)
        data, _ = text_bytes(column)
        raw = data.tobytes()
        if own.splits and len(raw) <= 2 * SLICE_BYTES and not any(s.encode() in raw for s in own.special):
            yield len(column), column, None
        else:
            for text in column.to_pylist():
                text = text or ""
                if own.splits and not any(s in text for s in own.special) and len(text) <= 2 * SLICE_BYTES:
                    yield 1, pa.array([text]), None
                else:
                    yield 1, None, text


def _care(own: Encoder, text: str) -> np.ndarray:
    """The ids of a very long text, or of one that holds a special string."""
    if not own.splits or any(s in text for s in own.special):
        return _whole(own, text)
    return np.concatenate([_whole(own, p) if len(p) > 2 * SLICE_BYTES else next(token_ids(own, pa.array([p]))) for p in _portions(text)])


def _whole(own: Encoder, text: str) -> np.ndarray:
    """The ids of a text that the tokenizer library gets as it is."""
    return np.array(own.encode([text])[0], dtype=np.int32)


def token_ids(own: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text."""
    for _, column, text in _batches(own, texts):
        if column is None:
            yield _care(own, text)
            continue
        hashes, bounds, whole, starts = _split(own, column)
        ends = np.append(starts[1:], len(whole))
        number = own.numbers(hashes, lambda i: whole[starts[i] : ends[i]])
        first, size = own.starts[number], own.starts[number + 1] - own.starts[number]
        after = np.concatenate(([0], np.cumsum(size)))
        ids = own.ids[np.repeat(first - after[:-1], size) + np.arange(after[-1])]
        cuts = after[bounds].tolist()
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield ids[begin:end]


def token_counts(own: Encoder, texts: pa.Array) -> Iterator[int]:
    """The number of tokens of each text: its distinct pre-tokens' frequencies times their token counts."""
    for _, column, text in _batches(own, texts):
        if column is None:
            yield sum(token_total for token_total in _long_counts(own, text))
            continue
        hashes, bounds, whole, starts = _split(own, column)
        ends = np.append(starts[1:], len(whole))
        own.numbers(hashes, lambda i: whole[starts[i] : ends[i]])
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            distinct, frequency = np.unique(hashes[begin:end], return_counts=True)
            number = own._find(distinct)
            yield int(((own.starts[number + 1] - own.starts[number]) * frequency).sum())


def _long_counts(own: Encoder, text: str) -> Iterator[int]:
    if not own.splits or any(s in text for s in own.special):
        yield len(_whole(own, text))
    else:
        for part in _portions(text):
            if len(part) > 2 * SLICE_BYTES:
                yield len(_whole(own, part))
            else:
                yield from token_counts(own, pa.array([part]))
