"""Encode texts into the pieces of a SentencePiece model, and decode them, without the library's own encoder.

An Aho-Corasick automaton over all pieces reads the text once.  At every
position its output links name the pieces that end there, and each relaxes the
best path to that position.  What a path may hold depends on the model:

* unigram models: any pieces; the path with the highest sum of scores wins;
* merge (BPE) models: a piece relaxes a path only if merging would have left
  it beside the path's last piece, so the best path is the one that merging
  by rank gives.

No piece holds white space behind other characters, so a text is encoded
chunk by chunk, each distinct chunk once per task.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fillwatch.llm.texts import Lookup, documents, held_in_worker

SPACE = "▁"  # stands for a space inside pieces
_UNREACHED = float("-inf")  # the score of a position that no path has reached
_NEVER = float("inf")  # the rank of two parts that do not make a piece
_PAIR = 1 << 20  # two pieces as one number: first * _PAIR + second
_NONE = _PAIR - 1  # stands for the start of a chunk or an unknown character as the first of two
_START = _NONE * _PAIR
_NORMALISER_PROBE = "ﬁ Å  b\n c "


class PieceModel:
    """``encode`` and ``decode`` by the pieces and scores of a model file's content."""

    def __init__(self, content: bytes):
        self._library = library = SentencePieceProcessor(model_proto=content)
        size = library.get_piece_size()
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in range(size)]
        self._byte_ids = {library.id_to_piece(i): i for i in range(size) if library.is_byte(i)}
        self._unknown_id = library.unk_id()
        self._pieces = {
            library.id_to_piece(i): (i, library.get_score(i)) for i in range(size) if not special[i] and not library.is_byte(i)}
        # The scores of merge models are ranks, those of unigram models logarithms.
        scores = [score for _, score in self._pieces.values()]
        self._by_merging = all(score == int(score) for score in scores)
        self._ranks = {piece: -score for piece, (_, score) in self._pieces.items()}
        self._least = min(scores) - 10
        self._names = [library.id_to_piece(i) for i in range(size)]
        self._bytes = [
            bytes([int(name[3:5], 16)]) if name in self._byte_ids else b"" if special[i] and i != self._unknown_id
            else (" ⁇ " if i == self._unknown_id else name.replace(SPACE, " ")).encode()
            for i, name in enumerate(self._names)
        ]
        self._automaton = ahocorasick.Automaton()
        for piece, (i, score) in self._pieces.items():
            self._automaton.add_word(piece, (i, len(piece), score))
        self._automaton.make_automaton()
        self._follows = Lookup(self._may_follow)
        by_chunk = not any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self._pieces)
        self._chunks = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if by_chunk else "(?s).+")
        self._as_is = library.normalize(_NORMALISER_PROBE) == SPACE + _NORMALISER_PROBE.replace(" ", SPACE)

    def trim(self) -> None:
        """Bound the memory of the table of pairs; call it between texts."""
        self._follows.trim()

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours by rank, leftmost first, until no two of them make a piece."""
        parts, rank = list(text), self._ranks.get
        ranks = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (first := min(ranks)) < _NEVER:
            i = ranks.index(first)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], _NEVER)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], _NEVER)
        return parts

    def _may_follow(self, pair: int) -> bool:
        """Whether merging would leave the second piece beside the first (or at the start) as it is."""
        names = [self._names[i] for i in divmod(pair, _PAIR) if i != _NONE]
        return self._merged("".join(names)) == names

    def encode_chunk(self, chunk: str) -> list[int]:
        """The best path through one chunk, relaxed wherever a piece ends; unknown characters fill the gaps."""
        size, follows = len(chunk), self._by_merging and self._follows
        best, last, start = [0.0] + [_UNREACHED] * size, [_START] * (size + 1), [0] * (size + 1)

        for end, (piece, length, score) in self._automaton.iter(chunk):
            end += 1
            begin = end - length
            if best[begin] == _UNREACHED:
                self._pass_unknown(best, start, begin)
            total = best[begin] + score
            if total > best[end] and (follows is False or follows[last[begin] + piece]):
                best[end], last[end], start[end] = total, piece * _PAIR, begin
        if best[size] == _UNREACHED:
            self._pass_unknown(best, start, size)
        ids: list[int] = []
        while size:
            begin = start[size]
            if last[size] == _START:
                ids += reversed(self._spell(chunk[begin:size]))
            else:
                ids.append(last[size] // _PAIR)
            size = begin
        return ids[::-1]

    def _pass_unknown(self, best: list[float], start: list[int], upto: int) -> None:
        """Reach a position at which no piece ends, and those before it, by unknown characters."""
        first = upto
        while best[first - 1] == _UNREACHED:
            first -= 1
        for at in range(first, upto + 1):
            best[at], start[at] = best[at - 1] + self._least, at - 1

    def _spell(self, character: str) -> list[int]:
        return [self._byte_ids.get(f"<0x{b:02X}>", self._unknown_id) for b in character.encode()] if self._byte_ids else [self._unknown_id]

    def chunks(self, text: str) -> list[str]:
        if not text:
            return []
        return self._chunks.findall(SPACE + text.replace(" ", SPACE) if self._as_is else self._library.normalize(text))

    def encode(self, text: str) -> list[int]:
        return [i for chunk in self.chunks(text) for i in self.encode_chunk(chunk)]

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, without the space that encoding puts before it."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text, ids`` of every row of ``docs(doc_id, text)``, the ids without begin and end marks.

    A null text stays null and has no ids.  Repeated ids give a row each;
    other columns play no part.
    """
    with open(model_file, "rb") as f:
        shared, job = docs.sparkSession.sparkContext.broadcast(f.read()), uuid.uuid4().hex

    def tables() -> tuple[PieceModel, Lookup]:
        model = PieceModel(shared.value)
        return model, Lookup(lambda chunk: array("i", model.encode_chunk(chunk)).tobytes(), 400_000)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, chunks = held_in_worker(job, tables)
        for batch in batches:
            model.trim()
            for at in range(0, len(batch), 256):  # a bounded number of ids at a time
                part = batch.slice(at, 256)
                coded = []
                for value in part.column("text"):
                    chunks.trim()
                    coded.append(b"".join(map(chunks.__getitem__, model.chunks(value.as_py() or ""))))
                ends = np.cumsum([0, *(len(c) // 4 for c in coded)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), ids], ["doc_id", "text", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, text string, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``encoded(doc_id, text, ids)`` stand for; spaces were never told from U+2581."""
    with open(model_file, "rb") as f:
        shared, job = encoded.sparkSession.sparkContext.broadcast(f.read()), uuid.uuid4().hex

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held_in_worker(job, lambda: PieceModel(shared.value))
        for batch in batches:
            texts = [model.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "text", "ids").mapInArrow(decode, "doc_id long, text string, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents: their number, a hash of the ids, and whether decoding gives the text back."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = decode_pieces(encode_pieces(documents(spark, tables_dir), model), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.xxhash64("ids").alias("ids_hash"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
