"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.tables import documents, small_batches

#: How the vocabulary splits a text before byte pairs are merged.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Texts above this many characters are split before they are encoded.
LONG_TEXT = 65_536
#: White-space runs from this length on are encoded as one piece of their own,
#: because the split pattern's look-ahead needs stack for every character.
LONG_RUN = 4_096

_SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_RUN = re.compile(f"[{_SPACES}]{{{LONG_RUN},}}")
_BOUNDARY = re.compile(r"(?<=[!-~])(?=[ \n])")


@lru_cache(maxsize=4)
def _encodings(rank_file: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding of a rank file, and one that takes a whole text as a
    single piece. Built once per Python worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in lines if line.strip())}
    return tuple(tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                   special_tokens={})
                 for pattern in (SPLIT_PATTERN, r"[\s\S]+"))


def _chunks(text: str) -> Iterator[str]:
    """``text`` cut only where every tokenization has a boundary: between a
    visible ASCII character and the space or line feed that follows it."""
    start = 0
    while len(text) - start > LONG_TEXT:
        cut = _BOUNDARY.search(text, start + LONG_TEXT)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, rank_file: str) -> list[int]:
    """Token ids of a whole text, equal to encoding it in one call."""
    encoding, whole = _encodings(rank_file)
    if len(text) < LONG_RUN:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for run in _RUN.finditer(text):
        # before a visible character, a run's last white space starts the next piece
        end = run.end() - (run.end() < len(text))
        for chunk in _chunks(text[start:run.start()]):
            ids += encoding.encode_ordinary(chunk)
        ids += whole.encode_ordinary(text[run.start():end])
        start = end
    for chunk in _chunks(text[start:]):
        ids += encoding.encode_ordinary(chunk)
    return ids


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row of ``docs``
    (doc_id, text; other columns are ignored).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    ``decoded`` the raw bytes that they stand for. A null text counts as
    empty and has no tokens; repeated rows are encoded each on its own.
    ``rank_file`` must exist on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encodings(rank_file)[0]
        for batch in small_batches(batches):
            ids = [encode(text or "", rank_file) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids": pa.array([np.asarray(x, dtype="<u4").tobytes() for x in ids], pa.binary()),
                "decoded": pa.array(map(encoding.decode_bytes, ids), pa.binary()),
            })

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids binary, decoded binary")


def token_digests(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Per document, the number of tokens and SHA-256 digests of its token
    ids and of the decoded bytes, to verify a tokenized corpus against its
    source. ``rank_file`` defaults to the 50k ranks in ``$TOKENIZER_DIR``."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = encode_and_decode(documents(spark, root), path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
