"""Token ids as binary files: one array of ids and Elias-Fano coded document boundaries per file.

Layout of a file, little-endian:

    ids        unsigned 16-bit integers (32-bit where the vocabulary needs it), all documents one after the other
    ends       Elias-Fano code of each document's end, counted in ids
    doc_ids    Elias-Fano code of the documents' ids less the smallest, ascending
    footer     see ``_FOOTER``

Files are numbered in ascending order of ``doc_id``.  The select structure
finds the i-th boundary from a small directory of 32-bit counts, so readers
need no table of 64-bit offsets.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fillwatch.llm.texts import Lookup, as_uri as _as_uri, documents, held_in_worker
from fillwatch.session import work_dir

_MAGIC = b"FWTOKEN1"
# Bytes per id, documents, documents without an id, ids, smallest doc_id, sizes of the two codes, magic.
_FOOTER = struct.Struct("<qqqqqqq8s")
_CODE_HEAD = struct.Struct("<qqq")
_BLOCK_BITS = 512


class EliasFano:
    """A non-decreasing list of non-negative integers in about ``2 + log2(largest / count)`` bits each.

    The low bits of each value are stored as they are; the high bits as a bit
    string in which the i-th value sets bit ``high + i``.
    """

    def __init__(self, data: bytes):
        self.count, self.low_bits, n_high = _CODE_HEAD.unpack_from(data)
        n_low = -(-self.count * self.low_bits // 8)
        at = _CODE_HEAD.size
        self._low = np.frombuffer(data, np.uint8, n_low, at)
        self._high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        self._before = np.frombuffer(data, "<u4", n_high * 8 // _BLOCK_BITS, at + n_low + n_high)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        marks = (values >> low_bits) + np.arange(n)
        high = np.zeros(-(-(int(marks[-1]) + 1 if n else 0) // _BLOCK_BITS) * _BLOCK_BITS, np.uint8)
        high[marks] = 1
        ones = high.reshape(-1, _BLOCK_BITS).sum(1, dtype=np.int64)
        packed = np.packbits(high, bitorder="little")
        return b"".join((
            _CODE_HEAD.pack(n, low_bits, len(packed)), np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            packed.tobytes(), (np.cumsum(ones) - ones).astype("<u4").tobytes(),
        ))

    def select(self, i: int) -> int:
        """The i-th value, from one block of the bit string."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self._before, i, "right")) - 1
        part = self._high[block * _BLOCK_BITS // 8:(block + 1) * _BLOCK_BITS // 8]
        mark = block * _BLOCK_BITS + int(np.flatnonzero(np.unpackbits(part, bitorder="little"))[i - int(self._before[block])])
        first = i * self.low_bits
        bits = np.unpackbits(self._low[first // 8:(first + self.low_bits + 7) // 8], bitorder="little")[first % 8:][:self.low_bits]
        return (mark - i) << self.low_bits | sum(int(b) << k for k, b in enumerate(bits))

    def values(self) -> np.ndarray:
        """All values at once."""
        marks = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        low = np.unpackbits(self._low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        return (marks - np.arange(self.count)) << self.low_bits | low.astype(np.int64) @ (1 << np.arange(self.low_bits))


class TokenFile:
    """Reads one file: ``ids(i)`` are the token ids of its i-th document."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        size = source.size()
        footer = _FOOTER.unpack(source.read_at(_FOOTER.size, size - _FOOTER.size))
        self.width, self.count, self.without_id, self.total, self._least, n_ends, n_doc_ids, magic = footer
        if magic != _MAGIC:
            raise ValueError("not a token file")
        at = self.total * self.width
        self.ends = EliasFano(source.read_at(n_ends, at))
        self._doc_ids = EliasFano(source.read_at(n_doc_ids, at + n_ends))

    def ids(self, i: int) -> np.ndarray:
        return self.span(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def span(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")

    def doc_ids(self) -> list[int | None]:
        return [None] * self.without_id + (self._doc_ids.values() + self._least).tolist()


def _write_file(path: str, width: int, rows: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write documents as they come; only their ids and lengths are held.  The file appears whole or not at all."""
    store, target = arrow_fs.FileSystem.from_uri(path)
    draft = f"{target}.{uuid.uuid4().hex}"
    ends, doc_ids, total = [], [], 0
    with store.open_output_stream(draft) as out:
        for doc_id, ids in rows:
            out.write(ids)
            total += len(ids) // width
            ends.append(total)
            doc_ids.append(doc_id)
        known = np.array([i for i in doc_ids if i is not None], np.int64)
        least = int(known[0]) if len(known) else 0
        codes = EliasFano.encode(np.array(ends)), EliasFano.encode(known - least)
        out.write(codes[0] + codes[1])
        out.write(_FOOTER.pack(width, len(ends), len(ends) - len(known), total, least, len(codes[0]), len(codes[1]), _MAGIC))
    store.move(draft, target)
    return len(ends), total


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, docs_per_file: int = 4096) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into token files in ``folder`` and return them as ``path, start, n_docs, n_ids``.

    ``folder`` must be storage that all executors share.  Documents lie in
    ascending order of ``doc_id`` (without an id first), each followed by
    ``end_id``; ``start`` counts the ids in the files before.  A null text is
    an empty document.  Rows that share an id are documents of their own,
    ordered by text.
    """
    from fillwatch.llm.wordpieces import WordEncoder, is_word_level

    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    by_word = is_word_level(definition)
    shared, job = spark.sparkContext.broadcast(definition), uuid.uuid4().hex
    base = _as_uri(folder)
    store, path = arrow_fs.FileSystem.from_uri(base)
    store.create_dir(path, recursive=True)

    def tables() -> tuple[WordEncoder, int, Lookup]:
        encoder = WordEncoder(shared.value)
        width = 2 if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        return encoder, width, Lookup(lambda chunk: np.array(encoder.chunk_ids(chunk), f"<u{width}").tobytes(), 1_000_000)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width, chunks = held_in_worker(job, tables)
        kind = f"<u{width}"
        end = np.array([end_id], kind).tobytes()

        def rows() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    text = value.as_py() or ""
                    if by_word and encoder.is_plain(text):
                        chunks.trim()
                        yield doc_id, b"".join(map(chunks.__getitem__, text.split())) + end
                    else:
                        yield doc_id, np.array(encoder.text_ids(text), kind).tobytes() + end

        part = TaskContext.get().partitionId()
        name = f"{base}/tokens-{part:06d}.bin"
        n_docs, n_ids = _write_file(name, width, rows())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [name], "n_docs": [n_docs], "n_ids": [n_ids]})

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    n_files = -(-rows.select("doc_id").count() // docs_per_file) or 1
    written = (
        rows.repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "part long, path string, n_docs long, n_ids long").collect()
    )
    # One row per file comes back; the offset of a file needs only the sizes of those before it.
    files, start = [], 0
    for row in sorted(written):
        files.append((row.path, start, row.n_docs, row.n_ids))
        start += row.n_ids
    return spark.createDataFrame(files, "path string, start long, n_docs long, n_ids long")


def read_token_files(files: DataFrame, n_files: int | None = None) -> DataFrame:
    """Per document of the files: ``doc_id, start, n_tokens, ids_crc32``, the ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = arrow_fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    ends = file.ends.values()
                    starts = np.concatenate(([0], ends[:-1])).astype(np.int64) if len(ends) else ends
                    crcs = [zlib.crc32(file.span(a, b).astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.doc_ids(), pa.int64()), "start": pa.array(starts + row["start"], pa.int64()),
                        "n_tokens": pa.array(ends - starts, pa.int64()), "ids_crc32": pa.array(crcs, pa.int64()),
                    })

    # A file is a task's work; its row is tiny, so the rows are dealt out one by one.
    return files.repartition(n_files or max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared work folder and list them as read back from there."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(documents(spark, tables_dir), tokenizer, work_dir(spark, "token-files"), end_id=1))
