"""Byte-level BPE: texts to token ids and back, with a local rank file.

The ids are those the tokenizer library gives for a whole text without special tokens.
Its splitter backtracks through long runs of white space and holds a text's pieces at
once, so long texts are cut first, only where no match of the split pattern can cross:
before white space that follows something else, and inside a long run of white space
exactly where the pattern splits it.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How texts are split before byte pairs merge.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space, as the split pattern's \s has it.
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
PIECE_CHARS = 20_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with lines ``<base64 token> <rank>``."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Codec:
    """Encodes and decodes texts of any length."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import tiktoken

        self.split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.long_gap = re.compile(f"[{SPACE}]{{{PIECE_CHARS},}}")
        self.cut = re.compile(f"[^{SPACE}](?=[{SPACE}])")

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as unsigned 32-bit integers."""
        if len(text) <= PIECE_CHARS:
            return self.split.encode_to_numpy(text, disallowed_special=())
        ids, at = [], 0
        for gap in self.long_gap.finditer(text):
            self._pieces(text, at, gap.start(), ids)
            # The last blank of a run belongs to what follows the run.
            at = gap.end() if gap.end() == len(text) else gap.end() - 1
            ids.append(self.whole.encode_to_numpy(text[gap.start() : at], disallowed_special=()))
        self._pieces(text, at, len(text), ids)
        return np.concatenate(ids)

    def _pieces(self, text: str, at: int, end: int, ids: list[np.ndarray]) -> None:
        while at < end:
            cut = self.cut.search(text, min(at + PIECE_CHARS, end), end)
            to = cut.end() if cut else end
            ids.append(self.split.encode_to_numpy(text[at:to], disallowed_special=()))
            at = to

    def decode(self, ids: np.ndarray) -> bytes:
        """The raw bytes behind the ids; not necessarily valid text."""
        return self.split.decode_bytes(ids.tolist())


def _mapped(df: DataFrame, source: str, target: str, ranks: dict[bytes, int], make) -> DataFrame:
    """``df`` with the binary column ``target`` computed from ``source`` value by value."""
    if target in df.columns:
        raise ValueError(f"column {target!r} is there already")
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        convert = make(Codec(shared.value))

        def extended(batch):
            values = [convert(v.as_py()) for v in batch.column(at)]
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())], [*batch.schema.names, target])

        yield from map(extended, batches)
        # The worker lives on for other tasks and would keep the memory of its largest batches.
        pa.default_memory_pool().release_unused()

    at = df.columns.index(source)
    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(target, T.BinaryType())]))


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the column ``ids``: the token ids of ``text``, packed as little-endian
    unsigned 32-bit integers. A null text has no ids (empty, not null)."""
    return _mapped(df, text, ids, ranks, lambda codec: lambda v: codec.encode(v or "").astype("<u4").tobytes())


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``df`` with the column ``out``: the bytes that the packed ``ids`` stand for."""
    return _mapped(df, ids, out, ranks, lambda codec: lambda v: codec.decode(np.frombuffer(v or b"", "<u4")))
