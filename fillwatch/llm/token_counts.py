"""Token counts of documents, without building their token ids.

Each document becomes frequencies of its white-space separated pre-tokens.  A
task counts the pieces of every distinct pre-token once, joins the two and
sums.  The join is a
lookup in the task's own bounded table: joining over the network would write
several times the corpus to disk, as most words of a text occur in it once.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fillwatch.llm.texts import Lookup, documents, held_in_worker

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def _word_level_counter(definition: str):
    from fillwatch.llm.wordpieces import WordEncoder

    encoder = WordEncoder(definition)
    pieces = Lookup(lambda chunk: len(encoder.chunk_ids(chunk)))

    def count(text: str) -> int:
        if not encoder.is_plain(text):
            return len(encoder.text_ids(text))
        pieces.trim()
        return sum(times * pieces[chunk] for chunk, times in Counter(text.split()).items())

    return count


def _whole_text_counter(name: str, content: bytes):
    """Other tokenizers join text across white space; the library takes the whole text."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def token_counts(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: UTF-8 bytes, tokens and whether they exceed ``max_tokens``.

    ``tokenizer_file`` is a ``.json`` of the tokenizers library or a ``.model``
    of sentencepiece; it is read here and sent to the tasks.  A null text
    counts as empty.  Every row gives a row, repeated ids included; other
    columns play no part.
    """
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    if tokenizer_file.endswith(".json"):
        from fillwatch.llm.wordpieces import is_word_level

        by_word = is_word_level(content.decode())
    else:
        by_word = False
    shared, job = docs.sparkSession.sparkContext.broadcast(content), uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = held_in_worker(job, lambda: _word_level_counter(shared.value.decode()) if by_word else _whole_text_counter(tokenizer_file, shared.value))
        for batch in batches:
            n_bytes, n_tokens = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                n_bytes.append(len(text.encode()))
                n_tokens.append(tokens(text))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(n_bytes, pa.int64()),
                "n_tokens": pa.array(n_tokens, pa.int64()), "over_limit": pa.array([n > max_tokens for n in n_tokens], pa.bool_()),
            })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, SCHEMA)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents for the word-level tokenizer, flagging those over 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(documents(spark, tables_dir), os.path.join(folder, "word_bpe_49k.json"))
