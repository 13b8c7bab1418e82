"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into full sequences and a rest.  Rests are packed online with a
bounded number of open windows per task: a rest goes to the window that it fills
best; when none has room, the fullest window is completed with the beginning of the
rest and leaves.  Windows still open at the end of a task are merged in a second
round with fewer tasks, and what is open then is cut at powers of two, which need
no padding.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored, table

WINDOW = 4096
OPEN_WINDOWS = 64
END_OF_DOCUMENT = 2

#: Windows with less room than this leave as they are; a shorter piece is not worth a cut.
SMALLEST_CUT = 16

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: Open windows of this many tasks, when full, are merged by one.
MERGED = 16

#: Words whose ids are remembered; beyond that a task starts afresh.
CACHED_WORDS = 600_000


class _Words(dict):
    """The ids of words, found on first use."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


_kept: dict[str, _Words] = {}


def _byte_letters() -> dict[int, str]:
    """How byte-level tokenizers write bytes: printable ones as they are, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def word_encoder(tokenizer_file: str, keep_words: bool = True) -> Callable[[str], bytes]:
    """A function from text to its ids (little-endian unsigned 32-bit) by a ``tokenizers`` file.

    It is for byte-level tokenizers that lower-case, drop white space and never look
    across it, so each word between white space is encoded once and remembered.
    Plain words of Latin letters go straight to the merging model.  With
    ``keep_words`` later tasks of the same worker find the words too.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    model, letters = tokenizer.model, _byte_letters()
    # str.split also parts at these four, which are no white space to the tokenizer
    odd = ("\x1c", "\x1d", "\x1e", "\x1f")

    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def merged(part: str) -> list[int]:
        written = part if part.isascii() else "".join([letters[b] for b in part.encode()])
        return [t.id for t in model.tokenize(written)]

    def word(text: str) -> bytes:
        stem = text.rstrip(".,")
        lower = unicodedata.normalize("NFC", stem).lower()
        if lower.isalpha() and max(lower) < "\u0250":
            ids = merged(lower) + (merged(text[len(stem) :]) if len(stem) < len(text) else [])
        else:
            ids = whole(text)
        return np.array(ids, dtype="<u4").tobytes()

    ids_of = (_kept.setdefault(tokenizer_file, _Words(word)) if keep_words else _Words(word)).__getitem__

    def encode(text: str) -> bytes:
        if any(c in text for c in odd):
            return np.array(whole(text), dtype="<u4").tobytes()
        return b"".join(map(ids_of, text.split()))

    return encode


class _Packer:
    """Open windows of one task.  A piece is (doc_id, start, ids, doc_tokens), ids as bytes."""

    def __init__(self, window: int, open_windows: int, first_id: int):
        self.window, self.most, self.next_id = window, open_windows, first_id
        self.open: list[tuple[int, list[tuple]]] = []  # (room, pieces)

    def _emit(self, pieces: list[tuple]) -> list[tuple]:
        out, offset = [], 0
        for doc_id, start, ids, doc_tokens in pieces:
            out.append((doc_id, start, len(ids) // 4, ids, doc_tokens, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1
        return out

    def add(self, piece: tuple) -> list[tuple]:
        """Place a piece; returns the pieces of windows that leave."""
        doc_id, start, ids, doc_tokens = piece
        out, at = [], 0
        while len(ids) - at >= 4 * self.window:
            out += self._emit([(doc_id, start + at // 4, ids[at : at + 4 * self.window], doc_tokens)])
            at += 4 * self.window
        size = (len(ids) - at) // 4
        if not size:
            return out
        fits = [(room, i) for i, (room, _) in enumerate(self.open) if room >= size]
        if not fits and len(self.open) >= self.most:
            room, i = min((room, i) for i, (room, _) in enumerate(self.open))
            pieces = self.open.pop(i)[1]
            if room >= SMALLEST_CUT:
                pieces.append((doc_id, start + at // 4, ids[at : at + 4 * room], doc_tokens))
                at, size = at + 4 * room, size - room
            out += self._emit(pieces)
        room, pieces = self.open.pop(min(fits)[1]) if fits else (self.window, [])
        pieces.append((doc_id, start + at // 4, ids[at:], doc_tokens))
        if room == size:
            return out + self._emit(pieces)
        self.open.append((room - size, pieces))
        return out

    def close(self) -> list[tuple]:
        """Empty all windows: their pieces run on through full sequences, then ever smaller powers of two."""
        pieces = [p for _, held in self.open for p in held]
        left, out = sum(len(p[2]) // 4 for p in pieces), []
        self.open = []
        while left:
            size = min(self.window, 1 << left.bit_length() - 1)
            left, taken = left - size, []
            while size:
                doc_id, start, ids, doc_tokens = pieces.pop(0)
                taken.append((doc_id, start, ids[: 4 * size], doc_tokens))
                if len(ids) > 4 * size:
                    pieces.insert(0, (doc_id, start + size, ids[4 * size :], doc_tokens))
                size -= len(taken[-1][2]) // 4
            out += self._emit(taken)
        return out


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]).astype({"doc_id": "Int64"})


def pack(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS, keep_words: bool = True
) -> DataFrame:
    """Tokenise and pack ``docs`` (doc_id, text); one row per piece, with its ids.

    Returns doc_id, start (ids of the document before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the
    sequence.  Every document ends with an end-of-document id, so a null or empty
    text is a piece of one id.  A sequence is ``window`` long, up to
    ``SMALLEST_CUT - 1`` ids shorter, or a power of two.  Repeated rows are packed
    once each; other columns are ignored; an empty table gives no rows.

    ``keep_words`` saves encoding words again in later tasks, but leaves some 100 MB of
    words in every Python worker; turn it off where other work follows in the same session.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer_file, keep_words)
        packer = _Packer(window, open_windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = encode(text or "") + end
                out += packer.add((doc_id, 0, ids, len(ids) // 4))
                if len(out) >= 1000:
                    yield _frame(out)
                    out = []
            yield _frame(out)
        # a sequence_id of -1 marks what is left in open windows
        yield _frame([(d, s, len(ids) // 4, ids, n, -1, 0) for _, held in packer.open for d, s, ids, n in held])

    def second(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = _Packer(window, open_windows, 1 << 62 | TaskContext.get().partitionId() << 32)
        for batch in batches:
            rows = zip(batch["doc_id"].astype("Int64"), batch["start"], batch["ids"], batch["doc_tokens"], strict=True)
            while some := [*islice(rows, 1000)]:
                yield _frame([x for piece in some for x in packer.add(piece)])
        yield _frame(packer.close())

    packed = stored(docs.select("doc_id", "text").mapInPandas(first, PIECES), "packed")
    rest = packed.where("sequence_id = -1")
    # each task leaves up to open_windows windows; one later task merges what fills those of MERGED
    left = rest.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = 1 + left // (MERGED * open_windows * window)
    merged = stored(rest.repartition(tasks).mapInPandas(second, PIECES), "packed-rest")
    return packed.where("sequence_id != -1").unionByName(merged)


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 ids; the ids are described by a checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json")
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
