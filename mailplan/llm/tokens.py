"""Token ids of whole texts with the tokenizers library, which gets each distinct word once."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_UNITS = 1 << 19
SLICE_BYTES = 1 << 22
JOINED_UNITS = 50
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BLANK, MARK = 1, 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: TOKENIZER_DIR).  Only
    the driver needs the file; tasks get its text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_lengths(definition: str, tokenizer: Tokenizer) -> np.ndarray | None:
    """How many bytes of text each id stands for, if the tokenizer's ids keep every
    byte of a text as it is; else None."""
    parts = json.loads(definition)
    before, model = parts.get("pre_tokenizer") or {}, parts["model"]
    if (parts.get("normalizer") or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True)
            or model.get("type") != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))):
        return None
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        lengths[i] = len(token)
    return lengths


def word_ends(definition: str, tokenizer: Tokenizer) -> np.ndarray | None:
    """1 for each id that ends a word and 0 for others, if the tokenizer takes runs of
    letters as words and marks their ends; else None."""
    parts = json.loads(definition)
    steps, suffix = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}], parts["model"].get("end_of_word_suffix")
    if parts["model"].get("type") != "BPE" or parts["model"].get("dropout") or not suffix or steps[0].get("pattern") != {"Regex": WORDS}:
        return None
    ends = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        ends[i] = token.endswith(suffix)
    return ends


def _cut_tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes a text may be cut before (BLANK, MARK), and which of these cuts the two
    bytes before it allow: no white space before a blank, a letter or digit before a mark.
    Where two bytes leave a longer character open, there is no cut."""
    kinds, allowed = np.zeros(256, np.uint8), np.full((256, 256), BLANK, np.uint8)
    kinds[list(b" \n")], kinds[list(b",.;:!?)")] = BLANK, MARK
    for c in map(chr, range(0x3001)):
        *_, first, last = b"\0" + c.encode()
        at = (slice(None) if c.isascii() else first, last)
        if c.isspace():
            allowed[at] = 0
        elif c < "\u0530" and unicodedata.category(c.lower()[-1])[0] in "LN":
            allowed[at] |= MARK
    return kinds, allowed.ravel()


KINDS, ALLOWED = _cut_tables()


def _pairs(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The two bytes before each place, as one number."""
    return data.take(at - 2, mode="wrap").astype(np.uint16) << 8 | data.take(at - 1)


def _binary(offsets: np.ndarray, data: pa.Buffer) -> pa.LargeBinaryArray:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), data])


def _parts(values: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """Where each value begins and the last one ends, and the bytes they lie in."""
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1], data or pa.py_buffer(b"")


class Encoder:
    """Encodes texts as little-endian ids of 2 or, for large vocabularies, 4 bytes.

    A tokenizer never joins what stands before a blank with the word after it, so
    texts are cut before blanks that follow no white space, and each distinct piece is
    encoded once.  Where the tokenizer is known to part words from the marks behind them,
    texts are cut there, too.  Special tokens' strings in a text are ordinary text.

    The cache lists pieces and their ids.  Once it holds more than CACHED_UNITS,
    half as many stay, those that were met most often."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.lengths, self.ends = byte_lengths(definition, self.tokenizer), word_ends(definition, self.tokenizer)
        self.kinds = KINDS & (BLANK if self.lengths is None and self.ends is None else BLANK | MARK)
        self.units = self.ids = pa.array([], pa.large_binary())
        self.met = np.zeros(0, np.int64)

    def _cuts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where pieces begin in ``data``, the texts that begin at ``starts``."""
        kinds = np.frombuffer(data.tobytes().translate(self.kinds.tobytes()), np.uint8)
        at = np.flatnonzero(kinds[1:] > 0) + 1
        cut = np.zeros(len(data) + 1, bool)
        cut[at] = ALLOWED.take(_pairs(data, at)) & kinds.take(at) > 0
        cut[starts] = True
        return np.flatnonzero(cut[:-1])

    def _learn_joined(self, units: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """The ids of pieces that are encoded as parts of longer texts, which is faster, and which pieces
        they belong to.  The bytes or the words that ids stand for tell the pieces apart again;
        where a text's sum is not that of its pieces, these are left out."""
        offsets, data = _parts(units)
        starts = np.arange(0, len(units), JOINED_UNITS)
        bounds, text = [*offsets[starts].tolist(), int(offsets[-1])], memoryview(data)
        joined, rows = [str(text[a:b], "utf-8") for a, b in zip(bounds, bounds[1:])], []
        for low in range(0, len(joined), 100):  # the library's results take much memory
            found = self.tokenizer.encode_batch_fast(joined[low:low + 100], add_special_tokens=False)
            rows += [np.array(x.ids, self.dtype) for x in found]
        ids, tokens = np.concatenate(rows), np.array([len(r) for r in rows])
        weights, want = (self.ends, np.ones(len(units), np.int64)) if self.lengths is None else (self.lengths, np.diff(offsets))
        sure = np.add.reduceat(weights[ids], np.cumsum(tokens) - tokens) == np.add.reduceat(want, starts)
        ids, sure = ids[np.repeat(sure, tokens)], np.repeat(sure, JOINED_UNITS)[:len(units)]
        ends = np.searchsorted(np.cumsum(weights[ids]), np.cumsum(want[sure])) + 1
        return _binary(np.append(0, ends) * self.dtype.itemsize, pa.py_buffer(ids)), np.flatnonzero(sure)

    def _learn_apart(self, units: list[str]) -> pa.LargeBinaryArray:
        """The ids of pieces that are encoded each on its own."""
        found = self.tokenizer.encode(units, is_pretokenized=True, add_special_tokens=False)
        ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(units)))
        return _binary(np.append(0, ends) * self.dtype.itemsize, pa.py_buffer(np.array(found.ids, self.dtype)))

    def _learn(self, units: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """The ids of new pieces.  Only those that stand alone between blanks are joined."""
        offsets, data = _parts(units)
        data = np.frombuffer(data, np.uint8)
        joined = (KINDS[data[offsets[:-1]]] == BLANK) & (ALLOWED[_pairs(data, offsets[1:])] & BLANK > 0)
        if self.lengths is None:
            is_word = pc.utf8_is_alpha(pc.utf8_ltrim_whitespace(units.cast(pa.large_string())))
            joined &= self.ends is not None and is_word.to_numpy(zero_copy_only=False)
        places, found = np.flatnonzero(joined), []
        if len(places):
            ids, sure = self._learn_joined(units.take(pa.array(places)))
            places, found = places[sure], [ids]
        apart = np.setdiff1d(np.arange(len(units)), places, assume_unique=True)
        rest = units.take(pa.array(apart)).cast(pa.large_string()).to_pylist()
        found += [self._learn_apart(rest[low:low + 10_000]) for low in range(0, len(rest), 10_000)]
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate([places, apart]))))

    def _forget(self) -> None:
        kept = np.sort(np.argpartition(-self.met, CACHED_UNITS // 2)[:CACHED_UNITS // 2])
        self.units, self.ids, self.met = self.units.take(pa.array(kept)), self.ids.take(pa.array(kept)), self.met[kept] // 2

    def _encode(self, data: pa.Buffer, bounds: np.ndarray) -> Iterator[bytes]:
        cuts, known = self._cuts(np.frombuffer(data, np.uint8), bounds[:-1]), len(self.units)
        both = pa.concat_arrays([self.units, _binary(np.append(cuts, len(data)), data)]).dictionary_encode()
        codes = both.indices[known:]
        if len(both.dictionary) > known:
            self.ids = pa.concat_arrays([self.ids, self._learn(both.dictionary[known:])])
            self.units = both.dictionary
        ends, ids = _parts(self.ids.take(codes))
        ends, ids = ends[np.searchsorted(cuts, bounds)].tolist(), memoryview(ids)
        met = np.bincount(codes.to_numpy(), minlength=len(self.units))
        met[:known] += self.met
        self.met = met
        if len(self.units) > CACHED_UNITS:
            self._forget()
        return (bytes(ids[a:b]) for a, b in zip(ends, ends[1:]))

    def encode(self, texts: list[str] | pa.Array) -> Iterator[bytes]:
        """The ids of each text, about SLICE_BYTES of text at a time."""
        offsets, data = _parts(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()))
        low, last = 0, len(offsets) - 1
        while low < last:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
            start, end = int(offsets[low]), int(offsets[high])
            yield from self._encode(data[start:end], offsets[low:high + 1] - start) if end > start else [b""] * (high - low)
            low = high


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder, with its cache, for each worker and tokenizer."""
    return Encoder(definition)


def task_encoder(definition: str) -> Encoder:
    """The encoder of a task.  Tasks fill all cores, so the library starts no threads of its own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return encoder(definition)
