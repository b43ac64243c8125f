"""Token ids in compact binary files, in the order of their documents.

A file holds blocks of ``BLOCK`` ids and then an index. A block is stored in
patched frame-of-reference form: its minimum is taken off, the rest is packed at
a width that fits all but a few ids, and the upper bits of those few follow as a
list of exceptions. The index says where each block and each document starts, so
that a reader can open any document without unpacking what stands before it.

    block: minimum u32, width u8, number of exceptions u16,
           packed ids, places of exceptions u16, their upper bits u32
    index: byte starts of the blocks u64, ids of the documents i64,
           their first places u64
    end:   number of blocks, documents and ids u64, and MAGIC

All numbers are little-endian."""

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseline.llm.batches import pieces
from pulseline.llm.bpe import WordTable, read_definition
from pulseline.llm.tables import written
from pulseline.session import fresh_dir
from pulseline.sources import read_table

BLOCK = 8192
PERCENTILE = 98
READ_BLOCKS = 256
MAGIC = b"TOKENS01"
HEAD, END = struct.Struct("<IBH"), struct.Struct("<QQQ8s")
NO_ID = np.iinfo(np.int64).min  # stands for a null document id


def pack_block(ids: np.ndarray) -> bytes:
    low = ids.min()
    rest = (ids - low).astype("<u4")
    width = int(np.partition(rest, k := (len(rest) - 1) * PERCENTILE // 100)[k]).bit_length()
    at = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    upper = (rest[at] >> np.uint32(width)).astype("<u4")
    return HEAD.pack(low, width, len(at)) + np.packbits(bits, bitorder="little").tobytes() + at.astype("<u2").tobytes() + upper.tobytes()


def unpack_block(data: bytes, count: int) -> np.ndarray:
    low, width, more = HEAD.unpack_from(data)
    end = HEAD.size + (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, end - HEAD.size, HEAD.size), count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(bits, bitorder="little").view("<u4")
    if more:
        ids[np.frombuffer(data, "<u2", more, end)] |= np.frombuffer(data, "<u4", more, end + 2 * more) << np.uint32(width)
    return ids + np.uint32(low)


class Writer:
    """Packs ids as they come; holds less than a block of them, and the index."""

    def __init__(self, out):
        self.out, self.rest, self.count = out, np.zeros(0, np.uint32), 0
        self.blocks, self.docs, self.firsts = [], [], []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, firsts: np.ndarray) -> None:
        """Documents with their ids back to back; ``firsts`` is where each starts."""
        self.docs.append(doc_ids)
        self.firsts.append(firsts + self.count)
        self.count += len(ids)
        ids = np.concatenate([self.rest, ids.astype(np.uint32)])
        whole = len(ids) // BLOCK * BLOCK
        for i in range(0, whole, BLOCK):
            self.put(ids[i : i + BLOCK])
        self.rest = ids[whole:]

    def put(self, ids: np.ndarray) -> None:
        self.blocks.append(self.out.tell())
        self.out.write(pack_block(ids))

    def close(self) -> None:
        if len(self.rest):
            self.put(self.rest)
        docs = np.concatenate(self.docs)
        for part, kind in ((np.array(self.blocks), "<u8"), (docs, "<i8"), (np.concatenate(self.firsts), "<u8")):
            self.out.write(part.astype(kind).tobytes())
        self.out.write(END.pack(len(self.blocks), len(docs), self.count, MAGIC))


class Reader:
    """Reads the ids of any documents of one file."""

    def __init__(self, file):
        self.file, size = file, file.size()
        blocks, docs, self.count, magic = END.unpack(self.read(size - END.size, size))
        if magic != MAGIC:
            raise ValueError("not a file of token ids, or not a whole one")
        index = size - END.size - 8 * (blocks + 2 * docs)
        numbers = self.read(index, size - END.size)
        self.blocks = np.append(np.frombuffer(numbers, "<u8", blocks).astype(np.int64), index)
        self.docs = np.frombuffer(numbers, "<i8", docs, 8 * blocks)
        self.firsts = np.append(np.frombuffer(numbers, "<u8", docs, 8 * (blocks + docs)).astype(np.int64), self.count)

    def read(self, start: int, end: int) -> bytes:
        self.file.seek(start)
        return self.file.read(end - start)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids at the places from ``start`` to before ``end``."""
        if start == end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK + 1
        data, base = self.read(self.blocks[first], self.blocks[last]), self.blocks[first]
        out = [unpack_block(data[self.blocks[b] - base : self.blocks[b + 1] - base], min(BLOCK, self.count - b * BLOCK)) for b in range(first, last)]
        return np.concatenate(out)[start - first * BLOCK : end - first * BLOCK]

    def documents(self) -> Iterator[tuple[int, int]]:
        """Runs of documents, from one to before another, with about
        ``READ_BLOCKS`` blocks of ids; a longer document stands alone."""
        at = 0
        while at < len(self.docs):
            to = max(at + 1, int(np.searchsorted(self.firsts, self.firsts[at] + READ_BLOCKS * BLOCK, side="right")) - 1)
            yield at, to
            at = to


def write(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encodes every ``text`` whole, ends it with ``end_id`` and writes the ids to
    files in ``folder``, by ascending ``doc_id`` (null first; rows that repeat one
    by their text). The folder may be on any storage that executors share.

    Returns the table of files: ``path``, ``part`` (their order), ``n_documents``,
    ``n_ids`` and ``start``, the number of ids in the files before. A null text is
    empty. A task that runs again writes the same file again, under its own name
    until it is whole."""
    definition = read_definition(tokenizer_path)

    def run(batches):
        store, base = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        table, writer = WordTable(definition), None
        path, own = f"{base}/{part:08d}.tokens", f"{base}/_{part:08d}-{uuid.uuid4().hex}"
        for batch in pieces(batches):
            if writer is None:
                store.create_dir(base)
                writer = Writer(store.open_output_stream(own))
            ids, offsets = table.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            writer.add(batch["doc_id"].fill_null(NO_ID).to_numpy(), ids, offsets[:-1] + np.arange(len(offsets) - 1))
        if writer:
            writer.close()
            writer.out.close()
            store.move(own, path)
            sizes = [[path], [part], [sum(map(len, writer.docs))], [writer.count]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, sizes)), ["path", "part", "n_documents", "n_ids"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = written(ordered.mapInArrow(run, "path string, part long, n_documents long, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read(files: DataFrame, folder: str) -> DataFrame:
    """The documents of the files, one row each: ``doc_id``, ``start`` (number of
    ids of all documents before it) and ``ids``, packed as unsigned 32-bit
    numbers."""

    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(path) as file:
                    reader = Reader(file)
                    for at, to in reader.documents():
                        firsts = reader.firsts[at : to + 1]
                        ids = reader.ids(firsts[0], firsts[-1])
                        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer((firsts - firsts[0]) * 4), pa.py_buffer(ids.astype("<u4"))])
                        doc_ids = pa.array(reader.docs[at:to], mask=reader.docs[at:to] == NO_ID)
                        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + firsts[:-1]), packed.cast(pa.binary())], ["doc_id", "start", "ids"])

    tasks = max(files.count(), 1)
    return files.select("path", "start").repartition(tasks, "path").mapInArrow(run, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the tokens of all documents and reads them back: per document its
    place among all ids, its number of ids with the end mark, and their checksum."""
    folder = fresh_dir(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = read(write(read_table(spark, tables_dir, "documents"), folder, path, end_id=2), folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
