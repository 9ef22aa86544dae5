"""Token ids of a corpus in compressed bit planes, in ascending document order.

A table of token files has one row a chunk. A chunk holds whole documents; its ids are cut
into fixed-size blocks, each block is transposed so that equal bits of all its ids lie
together, and every bit plane is compressed on its own. High planes are nearly constant, so
they shrink to almost nothing. ``chunks`` is the data with an index of the documents in each
chunk, ``parts`` tells where each sorted part begins in the whole sequence of ids. Both are
Parquet tables, so any store that Spark writes can hold them, and a lost task is rerun
without leaving half a file.

Null texts count as empty. Names of special tokens in a text become those tokens, as in the library's
own encoding. Every row gives one document; rows without ``doc_id`` come first.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
KNOWN_WORDS = 1_000_000
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The tokenizer never joins characters over these borders, so words can be encoded apart:
# plain words before white space or common punctuation, other runs, and white space.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
WORDS = re.compile(f" ?[{LETTERS}]+(?=[{SPACES}.,;:!?*%$#&|()\"]|\\Z)| ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
PLAIN = re.compile(f" [{LETTERS}]+")
WORDS_A_CALL = 1000


class WordEncoder:
    """Encode texts word by word and remember the ids of each word as bytes."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(names) or r"\b\B")  # one id each, wherever a text has them
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a token has one sign a byte
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def learn(self, new: set[str]) -> None:
        """Encode words. Plain ones that start with a space share calls, which cost more than short words."""
        plain = [word for word in new if PLAIN.fullmatch(word)]
        groups = [plain[at:at + WORDS_A_CALL] for at in range(0, len(plain), WORDS_A_CALL)]
        groups += [[word] for word in new.difference(plain)]
        found = self.tokenizer.encode_batch_fast(["".join(group) for group in groups], add_special_tokens=False)
        for group, x in zip(groups, found):
            ids = np.array(x.ids, "<u4")
            if len(group) == 1:
                self.known[group[0]] = ids.tobytes()
                continue
            word_ends = np.cumsum([len(word.encode()) for word in group])
            cuts = 4 * (np.searchsorted(np.cumsum(self.n_bytes[ids]), word_ends) + 1)
            data, start = ids.tobytes(), 0
            for word, end in zip(group, cuts.tolist()):
                self.known[word], start = data[start:end], end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        whole = {text: np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                 for text in texts if self.special.search(text)}
        words = [[] if text in whole else WORDS.findall(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn(set().union(*words).difference(self.known))
        return [whole[text] if text in whole else b"".join(map(self.known.__getitem__, row)) for text, row in zip(texts, words)]


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that words stay known."""
    return WordEncoder(tokenizer_file)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed bit planes of a block, from the lowest bit to the highest that is set."""
    width = max(1, int(ids.max(initial=0)).bit_length())
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(np.packbits((ids >> np.uint32(bit)).astype(np.uint8) & 1).tobytes()) for bit in range(width)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    ids, unpack = np.zeros(n_ids, "<u4"), zstandard.ZstdDecompressor().decompress
    for bit, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(unpack(plane), np.uint8), count=n_ids).astype("<u4") << np.uint32(bit)
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode all documents, add ``end_id`` to each, and write them below ``path``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def chunk(part: int, start: int, doc_ids: list, encoded: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
        block = pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))])
        schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), (
            "doc_ids", pa.list_(id_type)), ("lengths", pa.list_(pa.int32())), ("blocks", pa.list_(block))])
        ids = np.frombuffer(b"".join(encoded), "<u4")
        blocks = [ids[at:at + BLOCK_IDS] for at in range(0, len(ids), BLOCK_IDS)]
        return pa.RecordBatch.from_pylist([{
            "part": part, "start": start, "n_ids": len(ids), "doc_ids": doc_ids,
            "lengths": [len(x) // 4 for x in encoded],
            "blocks": [{"n_ids": len(b), "planes": to_planes(b)} for b in blocks]}], schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, size, doc_ids, encoded = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder(tokenizer_file).encode(texts)):
                    doc_ids.append(doc_id)
                    encoded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= CHUNK_IDS:
                        yield chunk(part, start, doc_ids, encoded, batch.column(0).type)
                        start, size, doc_ids, encoded = start + size, 0, [], []
        if doc_ids:
            yield chunk(part, start, doc_ids, encoded, batch.column(0).type)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"part int, start long, n_ids long, doc_ids array<{kind}>, lengths array<int>, "
                         "blocks array<struct<n_ids:int,planes:array<binary>>>")
     .write.parquet(f"{path}/chunks"))
    sizes = docs.sparkSession.read.parquet(f"{path}/chunks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row a part
    sizes.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start")).write.parquet(
        f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document with ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids`` and their crc32."""
    chunks = spark.read.parquet(f"{path}/chunks").join(spark.read.parquet(f"{path}/parts"), "part")
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, doc_ids, lengths, blocks = (batch.column(c)[row].as_py() for c in range(4))
                ids = np.concatenate([from_planes(b["planes"], b["n_ids"]) for b in blocks])
                ends = np.cumsum(lengths)
                parts = np.split(ids, ends[:-1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, batch.schema.field("doc_ids").type.value_type),
                    pa.array(first + ends - lengths), pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()),
                                             pa.array(ids.view(np.int32))),
                    pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids", "ids_crc32"])

    return chunks.select((F.col("part_start") + F.col("start")).alias("first"), "doc_ids", "lengths", "blocks").mapInArrow(
        decode, f"doc_id {kind}, start long, n_tokens long, ids array<int>, ids_crc32 long")
