"""Byte-level BPE over a corpus: every distinct word is encoded once.

Texts are cut into pre-tokens by the vocabulary's split pattern.  A task gathers
some megabytes of text as a block: its distinct words, and for every document the
positions as word numbers.  The words move to the task that owns their hash, which
encodes each one once for all blocks; the ids move back to their block, where the
documents are put together by position.  Words and positions travel as compressed
arrays, which take a small part of the text's own size.

Decoding looks every id up in the table of token bytes, which has one entry for each
id of the vocabulary and so is small enough for every task.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import table

#: How texts are split before merging; matches are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A block is complete with so many distinct words, or so many words in all.
BLOCK_WORDS, BLOCK_LENGTH = 200_000, 2_500_000

PARCELS = "block long, owner int, words binary, places binary"


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative numbers below 2**32 + 255, best if most are small."""
    small = np.minimum(numbers, 255).astype(np.uint8)
    large = (numbers[numbers >= 255] - 255).astype("<u4").view(np.uint8).reshape(-1, 4)
    head = np.array([len(numbers)], dtype="<i8").tobytes()
    return zstandard.compress(head + small.tobytes() + large.T.tobytes(), 3)


def unpack_numbers(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    n = int(raw[:8].view("<i8")[0])
    large = np.ascontiguousarray(raw[8 + n :].reshape(4, -1).T).view("<u4").ravel()
    numbers = raw[8 : 8 + n].astype(np.int64 if large.max(initial=0) >= 2**31 - 255 else np.int32)
    numbers[numbers == 255] += large.astype(numbers.dtype)
    return numbers


def pack_strings(strings: list[bytes]) -> bytes:
    sizes = pack_numbers(np.fromiter(map(len, strings), np.int64, len(strings)))
    return len(sizes).to_bytes(4, "little") + sizes + zstandard.compress(b"".join(strings), 3)


def unpack_strings(packed: bytes) -> list[bytes]:
    at = 4 + int.from_bytes(packed[:4], "little")
    ends = np.cumsum(unpack_numbers(packed[4:at])).tolist()
    joined = zstandard.decompress(packed[at:])
    return [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class _Block:
    """Distinct words of some documents, and the documents as word numbers."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self.documents: list[tuple[int | None, np.ndarray]] = []
        self.length = 0

    def add(self, doc_id: int | None, words: list[str]) -> None:
        numbers = self.numbers
        found = [numbers.setdefault(w, len(numbers)) for w in words]
        self.documents.append((doc_id, np.array(found, dtype=np.int32)))
        self.length += len(words)

    def parcels(self, block: int, owners: int) -> Iterator[tuple]:
        """The block's words by owner, and (with owner -1) its documents."""
        every = np.concatenate([d[1] for d in self.documents])
        common_first = np.argsort(-np.bincount(every, minlength=len(self.numbers)), kind="stable")
        rank = np.empty(len(common_first), np.int32)
        rank[common_first] = np.arange(len(common_first))
        words = [w.encode() for w in self.numbers]
        owned: list[list[int]] = [[] for _ in range(owners)]
        for i in common_first.tolist():
            owned[zlib.crc32(words[i]) % owners].append(i)
        for owner, mine in enumerate(owned):
            if mine:
                steps = np.diff(rank[mine], prepend=0)
                yield block, owner, pack_strings([words[i] for i in mine]), pack_numbers(steps)
        ids = pd.array([d[0] for d in self.documents], dtype="Int64")
        head = pack_strings([b"" if pd.isna(i) else str(i).encode() for i in ids])
        lengths = pack_numbers(np.array([len(d[1]) for d in self.documents]))
        parts = pack_strings([head, lengths])
        yield block, -1, parts, pack_numbers(rank[every])


def _word_encoder(ranks: dict[bytes, int]) -> Callable[[bytes], list[int]]:
    import tiktoken

    # words are split already, so each one is a single match
    whole = tiktoken.Encoding("corpus", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
    return lambda word: whole.encode_ordinary(word.decode())


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode doc_id and text; one row per row of ``docs``: doc_id and ids (little-endian unsigned 32-bit).

    A null or empty text has no ids.  Repeated rows are encoded like any others,
    other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_file))  # one entry for each id of the vocabulary

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = regex.compile(SPLIT_PATTERN).findall
        columns = ["block", "owner", "words", "places"]
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                block.add(doc_id, split(text or ""))
                if len(block.numbers) >= BLOCK_WORDS or block.length >= BLOCK_LENGTH:
                    yield pd.DataFrame(block.parcels(number, owners), columns=columns)
                    number, block = number + 1, _Block()
        if block.documents:
            yield pd.DataFrame(block.parcels(number, owners), columns=columns)

    def encode_owned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_word, known = _word_encoder(ranks.value), {}
        for batch in batches:
            for i in np.flatnonzero(batch["owner"] >= 0):
                words = unpack_strings(batch["words"].iloc[i])
                for word in words:
                    if word not in known:
                        known[word] = np.array(encode_word(word), dtype="<u4").tobytes()
                batch.iat[i, 2] = pack_strings([known[w] for w in words])
            yield batch

    def assemble(parcels: pd.DataFrame) -> pd.DataFrame:
        own = parcels["owner"] < 0
        found: dict[int, bytes] = {}
        for words, steps in zip(parcels["words"][~own], parcels["places"][~own], strict=True):
            found.update(zip(np.cumsum(unpack_numbers(steps)).tolist(), unpack_strings(words), strict=True))
        head, lengths = unpack_strings(parcels["words"][own].iloc[0])
        places, at, out = unpack_numbers(parcels["places"][own].iloc[0]), 0, []
        for doc_id, length in zip(unpack_strings(head), unpack_numbers(lengths).tolist(), strict=True):
            ids = b"".join([found[p] for p in places[at : at + length].tolist()])
            out.append((int(doc_id) if doc_id else None, ids))
            at += length
        return pd.DataFrame(out, columns=["doc_id", "ids"]).astype({"doc_id": "Int64"})

    # a block's documents pass by the owners on their way, spread by block
    route = F.when(F.col("owner") >= 0, F.col("owner")).otherwise(F.hash("block"))
    encoded = docs.select("doc_id", "text").mapInPandas(gather, PARCELS).repartition(owners, route).mapInPandas(encode_owned, PARCELS)
    return encoded.groupBy("block").applyInPandas(assemble, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the output of :func:`encode`."""
    by_rank = {rank: token for token, rank in read_ranks(ranks_file).items()}
    tokens = encoded.sparkSession.sparkContext.broadcast([by_rank.get(i, b"") for i in range(max(by_rank) + 1)])

    @F.pandas_udf("binary")
    def look_up(ids: pd.Series) -> pd.Series:
        table = tokens.value
        return pd.Series([b"".join([table[i] for i in np.frombuffer(x, "<u4").tolist()]) for x in ids], dtype=object)

    return encoded.withColumn("decoded", look_up("ids"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, described by a count and digests."""
    ranks_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"

    @F.pandas_udf("string")
    def digest(ids: pd.Series) -> pd.Series:
        written = (" ".join(map(str, np.frombuffer(x, "<u4").tolist())) for x in ids)
        return pd.Series([hashlib.sha256(x.encode()).hexdigest() for x in written], dtype=object)

    decoded = decode(encode(table(spark, tables_dir, "documents"), ranks_file), ranks_file)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
