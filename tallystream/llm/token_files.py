"""Token ids of whole texts in compact binary files, and the way back.

A file holds documents in ascending ``doc_id`` order. Its ids stand in blocks of 512,
coded by a patched frame of reference: the block's least id is subtracted, the rest is
packed with as many bits as nine tenths of the ids need, and the few that need more are
listed behind the packed part. All numbers are little-endian:

    header      4s magic, u32 shard, u32 number in shard, u32 documents, u32 ids, u32 blocks
    documents   i64 doc_id each, then u32 number of ids each
    blocks      u32 start in the body, u32 least id, u8 bits, u16 exceptions, for each block
    body        per block the packed bits, u16 place and u32 value of each exception

Files are ordered by shard, then number. Spark writes and reads them, so they can lie on any
file system it knows; a line feed that its writer appends ends each file.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.saved import saved
from tallystream.llm.words import NO_ID, id_and_text, rows

BLOCK = 512
_MAGIC = b"TSI1"
_HEADER = struct.Struct("<4s5I")
_INDEX = np.dtype([("start", "<u4"), ("least", "<u4"), ("bits", "u1"), ("exceptions", "<u2")])
_PATCH = np.dtype([("place", "<u2"), ("value", "<u4")])
_IDS_PER_FILE = 1_000_000
# Bytes of pieces, with their ids, that a process remembers.
_MOST_BYTES = 96 << 20
# What Python needs for a remembered piece besides its characters and ids.
_PIECE_BYTES = 180
# White space other than single blanks and line feeds; a null character marks the ends of pieces.
_UNUSUAL = [
    *("  ", " \n", "\n ", "\n\n", "\0"),
    *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"),
]
# Letters up to here are the same in every version of Unicode's tables since 2014.
_LAST_LETTER = "\u052f"
# Punctuation behind a word. An apostrophe isn't listed: it can start a piece like 's.
_TAIL = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class _Pieces(dict):
    """Asks ``find`` for what it doesn't hold."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, piece: str) -> bytes:
        return self.find(piece)


def _byte_letters() -> str:
    """The character that stands for each byte in the byte-level model."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


_BYTE_LETTERS = _byte_letters()
_id = attrgetter("id")


def _is_plain(word: str) -> bool:
    return word.isalpha() and (word.isascii() or max(word) <= _LAST_LETTER)


def _is_unusual(text: str) -> bool:
    """True for white space other than single blanks and line feeds between words."""
    return text[0] in " \n" or text[-1] in " \n" or any(x in text for x in _UNUSUAL)


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Block index and body of an array of unsigned 32-bit ids."""
    n = -(-len(ids) // BLOCK)
    padded = np.full(n * BLOCK, ids[-1] if len(ids) else 0, dtype="<u4")
    padded[: len(ids)] = ids
    blocks = padded.reshape(n, BLOCK)
    index = np.zeros(n, dtype=_INDEX)
    index["least"] = blocks.min(axis=1) if n else 0
    rest = blocks - index["least"][:, None]
    usual = np.partition(rest, BLOCK * 9 // 10, axis=1)[:, BLOCK * 9 // 10] if n else rest[:, :0]
    index["bits"] = np.ceil(np.log2(usual.astype(np.float64) + 1)).reshape(n)
    body: list[bytes] = [b""] * n
    for bits in np.unique(index["bits"]).tolist():
        for at in np.array_split(own := np.flatnonzero(index["bits"] == bits), len(own) // 512 + 1):
            values = rest[at]
            unpacked = np.unpackbits(values.view(np.uint8), axis=1, bitorder="little")
            unpacked = unpacked.reshape(len(at), BLOCK, 32)[:, :, :bits]
            packed = np.packbits(unpacked.reshape(len(at), -1), axis=1, bitorder="little")
            over = values.astype(np.uint64) >> np.uint64(bits) > 0
            for k, i in enumerate(at.tolist()):
                places = np.flatnonzero(over[k])
                patches = np.empty(len(places), dtype=_PATCH)
                patches["place"], patches["value"] = places, values[k][places]
                index["exceptions"][i] = len(places)
                body[i] = packed[k].tobytes() + patches.tobytes()
    sizes = np.fromiter(map(len, body), dtype=np.int64, count=n)
    index["start"] = np.cumsum(sizes) - sizes
    return index, b"".join(body)


def decode_blocks(index: np.ndarray, body: bytes, n_ids: int) -> np.ndarray:
    out = np.zeros((len(index), BLOCK), dtype="<u4")
    data = np.frombuffer(body, dtype=np.uint8)
    for bits in np.unique(index["bits"]).tolist():
        own = np.flatnonzero(index["bits"] == bits)
        for at in np.array_split(own, len(own) // 512 + 1):
            if bits:
                width = BLOCK * bits // 8
                packed = data[index["start"][at].astype(np.int64)[:, None] + np.arange(width)]
                unpacked = np.zeros((len(at), BLOCK, 32), dtype=np.uint8)
                unpacked[:, :, :bits] = np.unpackbits(packed, axis=1, bitorder="little").reshape(
                    len(at), BLOCK, bits
                )
                whole = np.packbits(unpacked.reshape(len(at), -1), axis=1, bitorder="little")
                out[at] = whole.view("<u4")
    for i in np.flatnonzero(index["exceptions"]).tolist():
        start = int(index["start"][i]) + BLOCK * int(index["bits"][i]) // 8
        patches = np.frombuffer(body, _PATCH, int(index["exceptions"][i]), start)
        out[i][patches["place"]] = patches["value"]
    return (out + index["least"][:, None]).reshape(-1)[:n_ids]


def encode_file(shard: int, number: int, docs: list[tuple[int | None, np.ndarray]]) -> bytes:
    """The bytes of one file of (doc_id, ids)."""
    ids = np.concatenate([x for _, x in docs])
    index, body = encode_blocks(ids)
    names = np.array([NO_ID if d is None else d for d, _ in docs], dtype="<i8")
    sizes = np.array([len(x) for _, x in docs], dtype="<u4")
    header = _HEADER.pack(_MAGIC, shard, number, len(docs), len(ids), len(index))
    return b"".join([header, names.tobytes(), sizes.tobytes(), index.tobytes(), body])


def decode_file(data: bytes) -> tuple[int, int, list[tuple[int | None, np.ndarray]]]:
    """(shard, number in shard, documents) of one file."""
    magic, shard, number, n_docs, n_ids, n_blocks = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a file of token ids")
    at = _HEADER.size
    names = np.frombuffer(data, "<i8", n_docs, at)
    sizes = np.frombuffer(data, "<u4", n_docs, at := at + 8 * n_docs)
    index = np.frombuffer(data, _INDEX, n_blocks, at := at + 4 * n_docs)
    ids = decode_blocks(index, data[at + n_blocks * _INDEX.itemsize :], n_ids)
    ends = np.cumsum(sizes, dtype=np.int64)
    return shard, number, [
        (None if name == NO_ID else name, ids[end - size : end])
        for name, size, end in zip(names.tolist(), sizes.tolist(), ends.tolist(), strict=True)
    ]


class _Encoder:
    """Encodes texts with a tokenizer, remembering the ids of the pieces it met lately.

    The byte-level tokenizer never joins characters across a blank before a word or
    around a line feed, so the ids of a text are those of these pieces in turn. Texts with
    other white space are encoded whole. It never joins letters with punctuation either: a
    plain word and the punctuation behind it go straight to the tokenizer's model.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.end = struct.pack("<I", end_id)
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer
        self.splits_words = (
            self.tokenizer.normalizer is None
            and isinstance(split, pre_tokenizers.ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
            # Added tokens are cut out first, also from within a word.
            and not any(
                (word := t.content.strip().rstrip(_TAIL)) == "" or _is_plain(word)
                for t in self.tokenizer.get_added_tokens_decoder().values()
            )
        )
        self.known, self.earlier = _Pieces(self._find), {}
        self.held = 0

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        word = piece.rstrip(_TAIL)
        if not self.splits_words or not _is_plain(word[1:] if word[:1] == " " else word):
            return self._encode(piece)
        spelled, _ = charmap_decode(word.encode(), "strict", _BYTE_LETTERS)
        ids = array("I", [*map(_id, self.model.tokenize(spelled))]).tobytes()
        return ids + self.known[piece[len(word) :]] if len(word) < len(piece) else ids

    def _find(self, piece: str) -> bytes:
        """The ids of a piece that isn't among the latest ones, which it joins."""
        ids = self.earlier.get(piece)
        if ids is None:
            ids = self._encode_piece(piece)
        self.held += _PIECE_BYTES + 2 * len(piece)
        if self.held > _MOST_BYTES // 2:
            self.earlier = dict(self.known)
            self.known.clear()
            self.held = 0
        self.known[piece] = ids
        return ids

    def __call__(self, text: str) -> np.ndarray:
        if text and _is_unusual(text):
            ids = self._encode(text)
        elif text:
            pieces = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
            ids = b"".join(map(self.known.__getitem__, pieces))
        else:
            ids = b""
        return np.frombuffer(ids + self.end, dtype="<u4")


@cache
def _encoder(path: str, end_id: int) -> _Encoder:
    """One encoder for a worker process, which runs many tasks."""
    return _Encoder(path, end_id)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 2
) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to a new ``folder``.

    Null and empty texts have the end id alone. Rows with a null ``doc_id`` come last;
    rows that share one stand side by side. ``tokenizer_path`` defaults to
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names, on every machine.
    Other columns of ``docs`` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full() -> pa.RecordBatch:
            data = encode_file(TaskContext.get().partitionId(), number, held)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        encoder = _encoder(path, end_id)
        held, size, number = [], 0, 0
        for doc_id, text in rows(batches):
            held.append((doc_id, encoder((text or b"").decode("utf-8", "replace"))))
            size += len(held[-1][1])
            if size >= _IDS_PER_FILE:
                yield full()
                held, size, number = [], 0, number + 1
        if held:
            yield full()

    order = F.col("doc_id").asc_nulls_last()
    (
        id_and_text(docs)
        .repartitionByRange(order)
        .sortWithinPartitions(order, "text")
        .mapInArrow(encode, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``shard, number, place, doc_id, ids`` per document, as stored."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                shard, number, docs = decode_file(data.as_py())
                bounds = np.append(0, np.cumsum([len(x) for _, x in docs]))
                ids = np.concatenate([x for _, x in docs]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard] * len(docs), pa.int64()),
                        pa.array([number] * len(docs), pa.int64()),
                        pa.array(range(len(docs)), pa.int64()),
                        pa.array([doc_id for doc_id, _ in docs], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                    ],
                    ["shard", "number", "place", "doc_id", "ids"],
                )

    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select("content")
        .mapInArrow(decode, "shard long, number long, place long, doc_id long, ids array<long>")
    )


def token_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per stored document.

    ``start`` counts the ids of all documents before it; the checksum is that of the ids as
    little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                shard, number, docs = decode_file(data.as_py())
                sizes = np.array([len(x) for _, x in docs])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard] * len(docs), pa.int64()),
                        pa.array([number] * len(docs), pa.int64()),
                        pa.array([doc_id for doc_id, _ in docs], pa.int64()),
                        pa.array(np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                        pa.array([zlib.crc32(x.astype("<u4").tobytes()) for _, x in docs]),
                    ],
                    ["shard", "number", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    docs = saved(
        spark.read.format("binaryFile")
        .load(folder)
        .select("content")
        .mapInArrow(
            digest,
            "shard long, number long, doc_id long, place long, n_tokens long, ids_crc32 long",
        ),
        "token-index",
    )
    # Ids before each file: those of earlier files in its shard, and of earlier shards.
    files = docs.groupBy("shard", "number").agg(F.sum("n_tokens").alias("ids"))
    shards = files.groupBy("shard").agg(F.sum("ids").alias("ids"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_shard = F.sum("ids").over(earlier.partitionBy("shard").orderBy("number"))
    of_shard = F.sum("ids").over(earlier.orderBy("shard"))
    starts = files.withColumn("in_shard", F.coalesce(in_shard, F.lit(0))).join(
        shards.select("shard", F.coalesce(of_shard, F.lit(0)).alias("of_shard")), "shard"
    )
    return docs.join(starts, ["shard", "number"]).select(
        "doc_id",
        (F.col("of_shard") + F.col("in_shard") + F.col("place")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
