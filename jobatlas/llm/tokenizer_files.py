"""Count tokens with a pretrained tokenizer loaded from its vocabulary file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from jobatlas.llm.expressions import text_or_empty

# Pre-tokenization regex for byte-level BPE vocabularies in the .tiktoken format.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size limit for the vocabulary file, which is broadcast to every executor.
MAX_FILE_BYTES = 64 << 20


class TokenizerFile:
    """A ``.tiktoken``, Hugging Face ``.json`` or SentencePiece ``.model`` file in ``folder`` (default: TOKENIZER_DIR).

    Only the driver needs access to the file. ``version`` combines the file name and a content hash, so
    counts from different versions of a vocabulary are never aggregated together.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        self._load = LOADERS.get(os.path.splitext(name)[1])
        if self._load is None or os.path.getsize(path) > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is no {', '.join(LOADERS)} file of at most {MAX_FILE_BYTES} bytes."
            )
        with open(path, "rb") as file:
            content = file.read()
        self.version = f"{name}@{hashlib.sha256(content).hexdigest()[:12]}"
        self._content = spark.sparkContext.broadcast(content)

    def count(self, text: Column | str) -> Column:
        """Count tokens without truncation, returning 0 for null. Special-token strings are encoded as ordinary text."""
        load, content = self._load, self._content

        def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_tokens = load(content.value)
            for batch in batches:
                yield pa.array(
                    [count_tokens(value.as_py()) for value in batch], pa.int64()
                )

        return F.arrow_udf(count_batch_tokens, "long")(text_or_empty(text))


def _load_tiktoken(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # The pattern's lookahead overflows tiktoken's stack on very long whitespace runs. All but the last
    # character of such a run forms a single pre-token, so it can be encoded separately from the surrounding text.
    long_whitespace_re = re.compile(
        r"((?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{10000,}(?![\S\x1c-\x1f]))"
    )

    def count_tokens(text: str) -> int:
        parts = long_whitespace_re.split(text) if len(text) > 100_000 else [text]
        n_tokens = sum(len(encoding.encode_ordinary(part)) for part in parts[::2])
        if len(parts) > 1:
            whitespace_encoding = tiktoken.Encoding(
                "gaps", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}
            )
            n_tokens += sum(
                len(whitespace_encoding.encode_ordinary(whitespace))
                for whitespace in parts[1::2]
            )
        return n_tokens

    return count_tokens


def _load_huggingface(content: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


# Each library is imported lazily, only when a file in its format is used.
LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
