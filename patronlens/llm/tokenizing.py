"""Token ids of whole texts with the ``tokenizers`` library, at corpus speed.

Byte-level BPE never merges across a blank that precedes a word, so a text can
be cut there and every distinct piece needs encoding only once per worker. The
ids are those of the whole text. Tokenizers that split text by other rules
encode each text directly.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from patronlens.llm.bytewords import BYTE_VALUES, blocks, span_hashes

#: Distinct pieces a worker remembers from one block of texts to the next.
REMEMBERED = 500_000
#: New pieces are joined into strings of this many for encoding.
JOINED = 256
#: Strings encoded at once; the library's results take many times their size.
ENCODED = 64

# Bytes that begin a character which is certainly not white space.
_PLAIN = np.zeros(256, bool)
_PLAIN[0x21:0x7F] = True
_PLAIN[0xC3:0xE1] = True
_PLAIN[0xE4:0xF5] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True


def ship_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content for every executor, which needs no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def vocabulary_size(shipped: Broadcast) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(shipped.value).get_vocab_size()


_encoders: dict[int, Encoder] = {}


def encoder(shipped: Broadcast) -> Encoder:
    """This worker's encoder, kept between tasks."""
    key = hash(shipped.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(shipped.value)
    return _encoders[key]


class Encoder:
    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # special strings in a text are ordinary text
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not parts.get("normalizer")
                         and all(t.get("special") for t in parts.get("added_tokens") or []))
        # In a byte-level vocabulary each character of a token stands for one byte.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, at in vocabulary.items():
            self.token_bytes[at] = len(token)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.again = np.zeros(0, bool)  # met in a later block than the first
        self.pool = np.zeros(0, np.uint32)
        self.pooled = 0

    def forget_rare(self) -> None:
        """Keep the pieces that came again since the last time, unless they are too many as well."""
        kept = np.flatnonzero(self.again)
        if len(kept) > REMEMBERED // 2:
            return self.forget()
        length = self.length[kept]
        self.pool = self.pool[_runs(self.at[kept], length)]
        self.known, self.length, self.again = self.known[kept], length, np.zeros(len(kept), bool)
        self.at, self.pooled = np.cumsum(length) - length, len(self.pool)

    def encode(self, texts: pa.Array | pa.ChunkedArray):
        """Yield runs of texts: first, end, their ids, and the offsets between texts."""
        for first, end, data, offsets in blocks(texts):
            if self.by_piece:
                yield first, end, *self._by_piece(data, offsets)
            else:
                ids = self._encoded([data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])])
                yield first, end, np.concatenate([*ids, np.zeros(0, np.uint32)]), np.cumsum([0, *map(len, ids)])

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for i in range(0, len(texts), ENCODED)
                for e in self.tokenizer.encode_batch_fast(texts[i: i + ENCODED], add_special_tokens=False)]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of pieces among the known ones, and which are new."""
        place = np.searchsorted(self.known, hashes)
        return place, (np.append(self.known, np.uint64(0))[place] != hashes) | (place == len(self.known))

    def _by_piece(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & _PLAIN[data[1:]]
        cut[1:-2] |= (data[1:-1] == 0x0A) & _PLAIN[data[2:]] & _VISIBLE[data[:-2]]
        opening = np.zeros(len(data) + 1, bool)
        opening[offsets] = True
        starts = np.flatnonzero((cut | opening)[:-1])
        ends = np.append(starts[1:], len(data))
        hashes, sample, which = np.unique(span_hashes(BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True)
        place, new = self._find(hashes)
        if new.any():
            self.again[place[~new]] = True
            if len(self.known) + new.sum() > REMEMBERED:
                self.forget_rare()
                place, new = self._find(hashes)
            self._learn(hashes[new], data, starts[sample[new]], ends[sample[new]], opening)
            place = np.searchsorted(self.known, hashes)
        length = self.length[place][which]
        return self.pool[_runs(self.at[place][which], length)], np.append(0, np.cumsum(length))[np.searchsorted(starts, offsets)]

    def _learn(self, hashes, data, starts, ends, opening) -> None:
        """Encode new pieces, many in one string where each begins at a safe cut."""
        pieces = [data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
        alone = opening[starts]
        order = np.concatenate([np.flatnonzero(alone), np.flatnonzero(~alone)])
        joined = [pieces[i] for i in order[: alone.sum()]]
        rest = [pieces[i] for i in order[alone.sum():]]
        joined += [b"".join(rest[i: i + JOINED]) for i in range(0, len(rest), JOINED)]
        ids = np.concatenate(self._encoded([s.decode() for s in joined]))
        byte_ends = np.cumsum(self.token_bytes[ids])
        piece_ends = np.searchsorted(byte_ends, np.cumsum((ends - starts)[order]), "left") + 1
        at, length = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        at[order] = np.append(0, piece_ends[:-1]) + self.pooled
        length[order] = np.diff(piece_ends, prepend=0)
        if self.pooled + len(ids) > len(self.pool):
            self.pool = np.append(self.pool[: self.pooled], np.zeros(self.pooled + 2 * len(ids), np.uint32))
        self.pool[self.pooled: self.pooled + len(ids)] = ids
        self.pooled += len(ids)
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.at = np.insert(self.at, place, at)
        self.length = np.insert(self.length, place, length)
        self.again = np.insert(self.again, place, False)


def _runs(at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``at, at + 1, ...`` for each run, one after the other."""
    through = np.cumsum(length)
    return np.repeat(at - through + length, length) + np.arange(length.sum())
