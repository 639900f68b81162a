"""Token ids of documents in files of length-delimited records, with an index for random reads.

Documents are sorted by id over all files. A record is

    length of the payload    8 bytes, little-endian
    checksum of the length   4 bytes
    payload                  one byte with the width of an id (2 or 4), then the ids
    checksum of the payload  4 bytes

A checksum is a CRC-32, turned by 15 bits and moved by a constant, so that a checksum of data
that holds checksums stays meaningful. The index is a Parquet table in the folder `index` beside
the files. It has the file, offset and length of each record: readers can shuffle it and fetch
records in any order.

A null text is empty; its record holds the end id alone. A null id comes first. Rows of equal
id follow each other in the order of their texts.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tastemap.llm.text_arrays import byte_map, chunks, range_hashes

CHUNK = 1 << 21
#: Characters at which some tokenizers cut a text, but a cut at ASCII white space might differ.
OTHER_SPACES = r"[\x1C-\x1F\x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"

_TABLE = byte_map(lower=False)


def checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(ids: np.ndarray) -> bytes:
    """The record of one sequence."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    payload = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", checksum(length)), payload, struct.pack("<I", checksum(payload))])


def unframed(record: bytes) -> np.ndarray:
    """The sequence of one record; ValueError if it was damaged."""
    length, payload = record[:8], record[12:-4]
    if (len(payload),) != struct.unpack("<Q", length) or struct.pack("<II", checksum(length), checksum(payload)) != record[8:12] + record[-4:]:
        raise ValueError("a record is damaged")
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype(np.uint32)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins the end of a word with white space after it.

    That holds for byte-level BPE. Each word, with the white space before it, is then encoded
    once and remembered by its hash. Texts with unusual white space are encoded as a whole.
    """

    #: Words remembered at most; then the memory starts anew. Each has one of SLOTS places by its hash.
    MOST, SLOTS = 2_000_000, 1 << 23
    #: Words given to the tokenizer in one string.
    TOGETHER = 64
    _of_file: dict[str, WordEncoder] = {}

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # byte-level pieces are spelled with one character for each byte
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for piece, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(piece)
        self._forget()

    @classmethod
    def shared(cls, tokenizer: str) -> WordEncoder:
        """One encoder for all tasks of a Python worker."""
        if tokenizer not in cls._of_file:
            cls._of_file = {tokenizer: cls(tokenizer)}
        return cls._of_file[tokenizer]

    def _forget(self) -> None:
        self.keys, self.starts, self.sizes = (np.zeros(1, t) for t in (np.uint64, np.int64, np.int32))
        self.ids, self.slots, self.colliding = np.zeros(0, np.uint32), np.zeros(self.SLOTS, np.int32), {}

    def _encoded(self, texts: list[str]) -> np.ndarray:
        """The ids of all texts, one after the other."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key among the words remembered; 0 for a new one."""
        at = self.slots[keys >> np.uint64(41)]
        for i in np.flatnonzero(self.keys[at] != keys):
            at[i] = self.colliding.get(int(keys[i]), 0)
        return at

    def _learn(self, keys: np.ndarray, units: list[bytes], together: int) -> None:
        """Encode units, so many in one string, and cut the ids apart by the bytes they stand for."""
        ids = self._encoded([b"".join(units[i:i + together]).decode() for i in range(0, len(units), together)])
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum(np.fromiter(map(len, units), np.int64, len(units)))) + 1
        sizes = np.diff(ends, prepend=0).astype(np.int32)
        numbers = np.arange(len(self.keys), len(self.keys) + len(keys), dtype=np.int32)
        slots = keys >> np.uint64(41)
        free = self.slots[slots] == 0
        self.slots[slots[free]] = numbers[free]
        beaten = self.slots[slots] != numbers
        self.colliding.update(zip(keys[beaten].tolist(), numbers[beaten].tolist()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes])
        self.keys, self.sizes, self.ids = (np.concatenate(x) for x in ((self.keys, keys), (self.sizes, sizes), (self.ids, ids)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        unusual = pc.match_substring_regex(texts, OTHER_SPACES).fill_null(False).to_numpy(zero_copy_only=False)
        for chunk in chunks(texts, CHUNK):
            space = _TABLE[chunk.data] == 0
            cut, last = np.zeros(len(space) + 1, bool), np.zeros(len(space) + 1, bool)
            cut[1:-1] = space[1:] & ~space[:-1]
            last[chunk.bounds[1:] - 1] = True  # white space at the end of a text is a unit too
            ends = np.flatnonzero(cut | last)
            begins = np.concatenate([[0], ends[:-1]])
            begins += last[begins]  # step over the space between two texts
            begins, ends = begins[begins < ends], ends[begins < ends]
            keys = range_hashes(chunk.data, begins, ends)
            if len(self.keys) + len(keys) > self.MOST:
                self._forget()
            at = self._numbers(keys)
            new = np.flatnonzero(at == 0)
            if len(new):
                fresh, first = np.unique(keys[new], return_index=True)
                first, raw = new[first], chunk.data.tobytes()
                plain = space[begins[first]] & ~space[ends[first] - 1]  # others start or end a text
                for some, together in ((plain, self.TOGETHER), (~plain, 1)):
                    spans = zip(begins[first[some]].tolist(), ends[first[some]].tolist())
                    self._learn(fresh[some], [raw[i:j] for i, j in spans], together)
                at[new] = self._numbers(keys[new])
            sizes = self.sizes[at]
            stops = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            ids = self.ids[np.arange(stops[-1]) + np.repeat(self.starts[at] - stops[:-1], sizes)]
            bounds = stops[np.searchsorted(begins, chunk.bounds)]
            for i in range(len(bounds) - 1):
                row = chunk.rows.start + i
                yield self._encoded([texts[row].as_py()]) if unusual[row] else ids[bounds[i]:bounds[i + 1]]


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and folder[6:7] != "/" else folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                      end_id: int = 0, files: int | None = None) -> DataFrame:
    """Write all texts and their index to `folder`, a URI that every executor reaches, and return the index.

    A task writes under a name of its own and renames the file at the end, so
    a task that is run again replaces its file with an equal one.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    kind = docs.schema[doc_id].dataType
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, path) = WordEncoder.shared(tokenizer), _file_system(folder)
        number, at, start = TaskContext.get().partitionId(), 0, 0
        own = f"{path}/.{uuid.uuid4().hex}"
        with store.open_output_stream(own) as out:
            for batch in batches:
                rows = []
                for ids in encoder.encode(batch.column("text")):
                    record = framed(np.append(ids, np.uint32(end_id)))
                    out.write(record)
                    rows.append((number, at, len(record), start, len(ids) + 1))
                    at, start = at + len(record), start + len(ids) + 1
                columns = np.array(rows, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns)], ["doc_id", "file", "offset", "length", "start", "n_tokens"])
        store.move(own, f"{path}/{number:06d}.tokens")

    store, path = _file_system(folder)
    store.create_dir(path)
    out = T.StructType([T.StructField("doc_id", kind), *(T.StructField(c, T.LongType()) for c in ("file", "offset", "length", "start", "n_tokens"))])
    ordered = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).repartitionByRange(files, "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(written, out).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, file, offset, length, start, n_tokens) of each record; `start` counts the ids of all documents before."""
    index, before, starts = spark.read.parquet(f"{folder}/index"), 0, []
    for file, n in sorted(tuple(r) for r in index.groupBy("file").agg(F.sum("n_tokens")).collect()):  # one row per file
        starts.append((file, before))
        before += n
    bases = F.broadcast(spark.createDataFrame(starts, "file long, base long"))
    return index.join(bases, "file").select("doc_id", "file", "offset", "length", (F.col("start") + F.col("base")).alias("start"), "n_tokens")


def _records(batch: pa.RecordBatch, store: fs.FileSystem, path: str) -> Iterator[np.ndarray]:
    opened, source = None, None
    for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
        if file != opened:
            opened, source = file, store.open_input_file(f"{path}/{file:06d}.tokens")
        yield unframed(source.read_at(length, offset))


def read_token_files(index: DataFrame, folder: str, ids: str = "ids") -> DataFrame:
    """Add the ids of each record of an index, or of any part of it, in any order."""
    kept = [c for c in index.columns if c != ids]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                found = list(_records(part, *_file_system(folder)))
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*kept, ids])

    return index.select(*kept).mapInArrow(read, T.StructType([*(index.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.LongType()))]))


def with_digests(index: DataFrame, folder: str) -> DataFrame:
    """The index with n_tokens and ids_crc32 as the files have them, for comparing two copies.

    The digest is the CRC-32 of all ids as little-endian 32-bit integers. An index is small beside
    its files, so its rows are dealt to as many tasks as a shuffle has.
    """
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = index.repartitionByRange(tasks, "file", "offset")
    kept = [c for c in index.columns if c not in ("n_tokens", "ids_crc32")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for ids in _records(batch, *_file_system(folder))]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *map(pa.array, np.array(found, np.int64).reshape(-1, 2).T)], [*kept, "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, T.StructType([*(index.schema[c] for c in kept), T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())]))
