"""Byte-level BPE encoding and decoding with a local rank file.

The library's pattern matcher runs out of stack on very long texts. These are
therefore cut first, at places where no match of the split pattern can reach
across: before white space that follows something else.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.llm.common import map_columns, whole_text
from cartscope.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The white space of \s in the split pattern.
BLANK = r"\t-\r \x85\xa0  -     　"
SAFE_LENGTH = 10_000  # texts up to this length are encoded in one go
BOUNDARY = re.compile(f"(?<=[^{BLANK}])(?=[{BLANK}])")
LONG_BLANK = re.compile(f"[{BLANK}]{{1000,}}")


@cache
def encodings(rank_path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding with the split pattern, and one that takes its input as a single match."""
    with open(rank_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for name, pattern in (("split", SPLIT_PATTERN), ("whole", r"[\s\S]+")))


def cut(text: str) -> Iterator[str]:
    """Pieces of about :data:`SAFE_LENGTH` whose ids, joined, are those of ``text``."""
    start = 0
    while len(text) - start > SAFE_LENGTH and (found := BOUNDARY.search(text, start + SAFE_LENGTH)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encode(text: str, rank_path: str) -> list[int]:
    """Token ids of a whole text of any length."""
    split, whole = encodings(rank_path)
    if len(text) <= SAFE_LENGTH:
        return split.encode_ordinary(text)
    ids, start = [], 0
    for blank in LONG_BLANK.finditer(text):
        # All of it but the last character, which may belong to the next word, is one match; at the end of the text, all of it.
        end = blank.end() - (blank.end() < len(text))
        for piece in cut(text[start : blank.start()]):
            ids += split.encode_ordinary(piece)
        ids += whole.encode_ordinary(text[blank.start() : end])
        start = end
    for piece in cut(text[start:]):
        ids += split.encode_ordinary(piece)
    return ids


def decode(ids: list[int], rank_path: str) -> bytes:
    """The bytes that ``ids`` stand for, which need not be valid UTF-8."""
    return encodings(rank_path)[0].decode_bytes(ids)


def _code_all(rank_path: str):
    def start():
        decimal = [str(i) for i in range(encodings(rank_path)[0].n_vocab)]

        def work(ids, texts):
            rows = []
            for doc_id, text in zip(ids, texts):
                tokens = encode(text, rank_path)
                listed = ",".join(map(decimal.__getitem__, tokens)).encode()
                rows.append((doc_id, len(tokens), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decode(tokens, rank_path)).hexdigest()))
            return zip(*rows) if rows else [[]] * 4

        return work

    return start


def token_digests(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes). A missing text
    counts as empty and has no tokens. Repeated rows give repeated results; an
    empty table gives an empty result.
    """
    picked = docs.select(F.col(id_column).cast("long"), whole_text(text_column))
    return map_columns(picked, _code_all(rank_path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of all ``documents``.

    ``tokenizer_dir`` holds the rank file, on every executor; it defaults to
    the environment variable ``TOKENIZER_DIR``.
    """
    rank_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(read_table(spark, data_dir, "documents"), rank_path)
