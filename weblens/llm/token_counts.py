"""Token counts of whole texts, huge ones encoded in overlapping chunks.

A byte-level BPE vocabulary is read from the tokenizers library's file. That
library gives the offsets by which chunks are spliced; texts that fit into one
chunk are encoded with tiktoken from the same vocabulary, which gives the same
tokens in a quarter of the time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Characters of a chunk, and of the part that it shares with the next.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: A word boundary is certain if so many characters follow it in the chunk. The splitting
#: pattern looks at most three characters ahead; special tokens are shorter than this.
MARGIN = 64
#: How byte-level BPE splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def fast_encoding(path: str):
    """The vocabulary of ``path`` for tiktoken.

    The file writes each byte as a printable character: those that are
    printable in Latin-1 as themselves, the others as characters from 256 on.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _word_starts(encoding, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin (characters of the document), and how many tokens come before each."""
    words = np.array([-1 if w is None else w for w in encoding.word_ids])
    at = np.flatnonzero(np.diff(words, prepend=-2))
    starts = np.array([s for s, _ in encoding.offsets], dtype=np.int64)
    return starts[at] + shift, at


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded chunk by chunk.

    Tokens never cross words, and where one word ends depends only on the few
    characters after it. So once a chunk and its successor both begin a word at
    the same place, they agree on all that follows, and the counts are spliced
    there. If the overlap holds no such place (one endless word), the next
    chunk starts earlier and reaches further, in the end over the whole text.
    """
    done, total = 0, 0  # tokens that start before character `done`, a proven word start, are counted
    size = chunk
    while True:
        start = max(0, done - overlap) if done else 0
        end = min(len(text), done + size)
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        places, before = _word_starts(encoding, start)
        here = np.searchsorted(places, done)
        if done and (here == len(places) or places[here] != done):
            if start == 0:
                raise AssertionError("a text that is encoded from its start keeps its word starts")
            overlap *= 4  # the start of this chunk fell into a word that hides the boundary
            continue
        skipped = int(before[here]) if len(before) else 0
        if end == len(text):
            return total + len(encoding.ids) - skipped
        certain = np.searchsorted(places, end - MARGIN, side="right") - 1
        if certain < 0 or places[certain] <= done:
            size *= 4
            continue
        total += int(before[certain]) - skipped
        done, size = int(places[certain]), chunk


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each row.

    Counts are those of the tokenizers library for the whole text, without
    begin, end or padding tokens. A null or empty text has 0 tokens. Repeated
    rows are all returned; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fast = fast_encoding(tokenizer_path)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            counts = np.zeros(len(texts), dtype=np.int64)
            for row, text in enumerate(texts):
                text = text.as_py()
                if len(text) <= CHUNK:
                    counts[row] = len(fast.encode_to_numpy(text, allowed_special="all"))
                else:
                    counts[row] = count_long(_tokenizer(tokenizer_path), text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(counts), pa.array(counts > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )


def documents_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` of ``folder``; the vocabulary lies in $TOKENIZER_DIR by default."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
