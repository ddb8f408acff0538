"""Byte-level BPE: texts to token ids with character offsets, and token ids back to bytes.

The vocabulary is a file of ranks, one base64 token and its number per line. The tokenizers
library works on characters, so every byte is given a printable character of its own; a token
is then a string of such characters. The library merges listed pairs only, so each token is
listed with every pair of shorter tokens that makes it, in order of rank.

Tokens never cross the matches of the split pattern (a word with the space before it, a number,
marks, white space). Where offsets aren't wanted, each different match is encoded once and its
ids are kept for the next texts.

Decoding looks up each id's bytes. A character may be split over several tokens, so bytes are
joined before they are read as UTF-8, and a stretch of ids may begin or end within one.

Null texts count as empty and have no tokens. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TEXTS_AT_ONCE = 64
KEPT_PIECES = 400_000

# The pattern by which this vocabulary's texts are split before any merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBPE:
    """Encoder and decoder for the contents of a rank file."""

    def __init__(self, rank_lines: bytes) -> None:
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = {rank: token for token, rank in self.ranks.items()}
        tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._size = np.array([len(t) for t in tokens])
        self._start = np.cumsum(self._size) - self._size
        shown = byte_characters()
        name = {token: "".join(shown[b] for b in token) for token in self.ranks}
        merges = [
            (name[token[:i]], name[token[i:]])
            for token, _ in sorted(self.ranks.items(), key=lambda x: x[1])
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        vocab = {name[token]: rank for token, rank in self.ranks.items()}
        self._tokenizer = Tokenizer(models.BPE(vocab=vocab, merges=merges, cache_capacity=0))
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self._pieces = regex.compile(SPLIT).findall
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self._pieces(text) for text in texts]
        new = set().union(*split).difference(self._known)
        if len(self._known) + len(new) > KEPT_PIECES:
            self._known, new = {}, set().union(*split)
        new = list(new)
        for piece, e in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self._known[piece] = array("I", e.ids).tobytes()
        return [np.frombuffer(b"".join(map(self._known.__getitem__, pieces)), np.uint32) for pieces in split]

    def encode_with_offsets(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids, and the (start, end) characters of the text that each token touches."""
        found = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        return [(np.array(e.ids, np.uint32), np.array(e.offsets, np.int32).reshape(-1, 2)) for e in found]

    def decode_bytes(self, ids: np.ndarray | list[int]) -> bytes:
        """The bytes of all tokens in turn, gathered at once from one table that holds them side by side."""
        size = self._size[ids]
        end = np.cumsum(size)
        if not len(end):
            return b""
        return self._bytes[np.repeat(self._start[ids] - end + size, size) + np.arange(end[-1])].tobytes()

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of the ids; bytes of a character that is not all there become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(rank_lines: bytes) -> ByteBPE:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return ByteBPE(rank_lines)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _mapped(docs: DataFrame, rank_lines: bytes, row, schema: str) -> DataFrame:
    """doc_id and what `row(codec, texts)` gives for each text, a few texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _loaded(rank_lines)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                columns = row(codec, [t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names)

    names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, f"doc_id long, {schema}")


def encode_documents(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Per document: its token ids."""

    def row(codec: ByteBPE, texts: list[str]) -> list[pa.Array]:
        return [pa.array([ids.astype(np.int32) for ids in codec.encode(texts)], pa.list_(pa.int32()))]

    return _mapped(docs, rank_lines, row, "ids array<int>")


def encode_with_offsets(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Per document: its ids, and the first and end character of each token."""

    def row(codec: ByteBPE, texts: list[str]) -> list[pa.Array]:
        found = codec.encode_with_offsets(texts)
        ints = pa.list_(pa.int32())
        return [
            pa.array([ids.astype(np.int32) for ids, _ in found], ints),
            pa.array([np.ascontiguousarray(at[:, 0]) for _, at in found], ints),
            pa.array([np.ascontiguousarray(at[:, 1]) for _, at in found], ints),
        ]

    return _mapped(docs, rank_lines, row, "ids array<int>, starts array<int>, ends array<int>")


def token_digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the bytes that they decode to."""

    def row(codec: ByteBPE, texts: list[str]) -> list[pa.Array]:
        found = codec.encode(texts)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        return [
            pa.array([len(ids) for ids in found], pa.int64()),
            pa.array([digest(ids.astype("<u4").tobytes()) for ids in found]),
            pa.array([digest(codec.decode_bytes(ids)) for ids in found]),
        ]

    return _mapped(docs, rank_lines, row, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenizer_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of the folder, which defaults to the environment's TOKENIZER_DIR."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_ranks(tokenizer_dir))
