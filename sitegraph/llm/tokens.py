"""Byte-level BPE token ids from a file of ranks."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

import tiktoken
import tokenizers
from pyspark.sql import SparkSession

# How byte-level BPE vocabularies of this family cut a text into pieces.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The splitter of ``tiktoken`` overflows its stack on white space of about a million characters.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")

RANKS = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def read_file(spark: SparkSession, name: str, tokenizer_dir: str | None = None) -> bytes:
    """A vocabulary file (one or two megabytes) of ``tokenizer_dir``.

    The folder may lie wherever Spark can read, or on the driver's machine;
    by default it is the one that ``TOKENIZER_DIR`` names.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, built once per Python worker.

    Strings of special tokens inside a text are ordinary text.
    """
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


@functools.lru_cache(maxsize=4)
def tokenizer(file: bytes, control: tuple[str, ...] = ()) -> tokenizers.Tokenizer:
    """The tokenizer of a JSON file, with ``control`` strings as tokens of their own."""
    made = tokenizers.Tokenizer.from_str(file.decode())
    made.add_special_tokens([tokenizers.AddedToken(c, special=True, normalized=False) for c in control])
    return made


def encoder(ranks: bytes, file: bytes, control: bool = False) -> Callable[[str], list[int]]:
    """Text to ids, with the rank file and the JSON file of one vocabulary.

    ``tiktoken`` is the faster one; ``tokenizers`` takes the texts with very long
    white space.  Strings of special tokens are ordinary text, or these tokens with ``control``.
    """
    fast = encoding(ranks).encode_ordinary
    special = [t.content for t in tokenizer(file).get_added_tokens_decoder().values()] if control else []

    def encode(text: str) -> list[int]:
        if (len(text) < 100_000 or not LONG_SPACE.search(text)) and not any(s in text for s in special):
            return fast(text)
        exact = tokenizer(file)
        exact.encode_special_tokens = not control
        return exact.encode(text, add_special_tokens=False).ids

    return encode
