"""Token ids as flat binary files that training code can map into memory.

A dataset is a folder. Each part, a range of documents in rising order of their ids, has three
flat little-endian files:

* ``<part>.ids``: the token ids of its documents in a row, as unsigned 16-bit integers if the
  vocabulary allows it, else as 32-bit ones;
* ``<part>.offsets``: where each document starts among them, and the end of the last one, as
  unsigned 64-bit integers;
* ``<part>.docs``: the documents' ids, as signed 64-bit integers.

The table ``parts`` lists the parts in order with the number of ids before each, a prefix sum
over their lengths. Only the parts that it lists count: what a lost or repeated task has written
bears another name. Files are written and read through pyarrow's file systems, by every executor
for itself, so the folder has to be one that all of them reach.

A null text is empty and has only the end id. Documents that repeat an id stand side by side,
in the order of their token ids; those with a null id come first and keep it. An empty table
gives a dataset without parts. Columns other than the id and the text are not read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.byte_bpe import SPACE
from blotter.llm.hashing import text_slices
from blotter.llm.tables import stored

#: Bytes of words whose ids a task remembers.
KNOWN_BYTES = 16_000_000
#: Words that are encoded together; with more of them the tokenizer gets slower.
WORDS_AT_ONCE = 50
#: Bytes of text that are encoded together.
TEXT_BYTES = 8_000_000
#: Token ids that one read takes in.
READ_IDS = 4_000_000
#: Stands for a null document id.
NO_ID = -(2**63)


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each different word once.

    Texts are cut where the tokenizer's own splitter cuts too. New words are encoded together,
    a line break between them, which is a token of its own. What words became is kept, up to a
    size. Words and ids stay in Arrow arrays, as texts can have millions of different words."""

    def __init__(self, tokenizer: str, width: int, end_id: int):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer)
        self.model.encode_special_tokens = True
        self.split = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
        self.kind = np.dtype(f"<u{width}")
        self.end = np.array([end_id], self.kind)
        (self.line_break,) = self._ids("\n")
        self._forget()

    def _forget(self) -> None:
        """Know only the end of a text, which stands where a word is null."""
        self.words, self.ids = pa.array([None], pa.string()), self._binary(self.end, np.array([0, 1]))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _binary(self, flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """One value for the ids between each two bounds."""
        offsets = pa.py_buffer(bounds.astype(np.int64) * self.kind.itemsize)
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(flat)])

    def _learn(self, words: pa.Array) -> None:
        """Add new words and their ids to the known ones."""
        joinable = pc.match_substring_regex(words, f"^ ?[^{SPACE}]+$")
        together, alone = words.filter(joinable), words.filter(pc.invert(joinable))
        cuts = np.append(np.arange(0, len(together), WORDS_AT_ONCE), len(together))
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), together), "\n")
        flat = np.concatenate([self.end[:0], *(self._ids(f"{line}\n") for line in lines.to_pylist())])
        breaks = flat == self.line_break
        ends = np.flatnonzero(breaks) - np.arange(len(together))
        others = [self._ids(w) for w in alone.to_pylist()]
        bounds = np.cumsum([0, *map(len, others)])
        learned = [self._binary(flat[~breaks], np.append(0, ends)), self._binary(np.concatenate([self.end[:0], *others]), bounds)]
        self.words, self.ids = pa.concat_arrays([self.words, together, alone]), pa.concat_arrays([self.ids, *learned])

    def _packed(self, texts: pa.ListArray) -> pa.Array:
        """The ids of texts given as lists of words."""
        words = texts.flatten().dictionary_encode()
        if self.words.nbytes > KNOWN_BYTES:
            self._forget()
        self._learn(words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, self.words))))
        known = pc.index_in(words.dictionary, self.words).to_numpy()
        ends = (texts.offsets.to_numpy() - texts.offsets[0].as_py())[1:]
        # The first known word is the end of a text.
        ids = self.ids.take(pa.array(np.insert(known[words.indices.to_numpy()], ends, 0)))
        _, offsets, flat = ids.buffers()
        offsets = np.frombuffer(offsets, np.int64)[np.append(0, ends + np.arange(1, len(ends) + 1))]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), flat])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of whole texts, null ones taken as empty, each with the end id after them."""
        texts = pc.fill_null(texts, "")
        # Blanks and line breaks stand apart, unless several spaces in a row may form a token.
        odd = pc.match_substring_regex(texts, f"\0|[{SPACE}]{{3}}|[{SPACE}]{{2}}$").to_numpy(zero_copy_only=False)
        order = np.argsort(odd, kind="stable")
        plain = texts.take(pa.array(order[: len(odd) - odd.sum()]))
        packed = []
        if len(plain):
            marked = pc.replace_substring(pc.replace_substring(plain, " ", "\0 "), "\n", "\0\n\0")
            packed.append(self._packed(pc.split_pattern(marked, "\0")))
        if odd.any():
            split = [self.split(t) for t in texts.take(pa.array(np.flatnonzero(odd))).to_pylist()]
            packed.append(self._packed(pa.array(split, pa.list_(pa.string()))))
        return pa.concat_arrays(packed).take(pa.array(np.argsort(order)))


def id_width(tokenizer: str) -> int:
    """The bytes of an id: 2 if the vocabulary allows it, else 4."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 2**16 else 4


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int, bounds: Sequence[int] = ()) -> DataFrame:
    """``part, doc_id, ids``: the ids of each ``text`` and the end id after them, packed as in the
    files, and how many of the rising ``bounds`` lie below the document's id.

    ``tokenizer`` is the text of a tokenizer's JSON file. Names of special tokens in a text are
    text like any other."""
    shared, width = documents.sparkSession.sparkContext.broadcast(tokenizer), id_width(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]):
        encoder = WordEncoder(shared.value, width, end_id)
        for batch in batches:
            for lo, hi, *_ in text_slices(batch.column("text"), TEXT_BYTES):
                numbers = batch.column("doc_id").slice(lo, hi - lo)
                part = np.searchsorted(bounds, numbers.fill_null(NO_ID).to_numpy()).astype(np.int32)
                ids = encoder.encode(batch.column("text").slice(lo, hi - lo)).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(part), numbers, ids], ["part", "doc_id", "ids"])
        # The worker lives on for other tasks and would keep the memory of its largest batches.
        pa.default_memory_pool().release_unused()

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "part int, doc_id long, ids binary")


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder, which maps local files into memory, and the path there."""
    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def write_dataset(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0, parts: int | None = None) -> None:
    """Encode ``doc_id, text`` and write the dataset to a new folder, in up to ``parts`` parts of
    about as many documents each; as many as the session's shuffles have by default."""
    width = id_width(tokenizer)
    parts = parts or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts)))
    bounds = documents.agg(F.percentile_approx(F.col("doc_id").cast("long"), shares, 20 * parts)).first()[0] if parts > 1 else []

    def write(batches: Iterable[pa.RecordBatch]):
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        system, base = _files(folder)
        system.create_dir(base, recursive=True)
        name, docs, end = uuid.uuid4().hex, 0, 0
        ids, offsets, numbers = (system.open_output_stream(f"{base}/{name}.{kind}") for kind in ("ids", "offsets", "docs"))
        with ids, offsets, numbers:
            offsets.write(np.zeros(1, "<u8"))
            for batch in chain([first], batches):
                packed = batch.column("ids")
                for value in packed:
                    ids.write(value.as_buffer())
                ends = end + np.cumsum(pc.binary_length(packed).to_numpy().astype("<u8") // width)
                offsets.write(ends.astype("<u8"))
                numbers.write(batch.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8"))
                docs, end = docs + len(packed), int(ends[-1])
        yield pa.RecordBatch.from_pydict({"name": [name], "docs": [docs], "ids": [end]})

    encoded = encode_documents(documents, tokenizer, end_id, bounds or [])
    ranges = encoded.repartitionById(parts, "part").sortWithinPartitions("doc_id", "ids")
    written = ranges.mapInArrow(write, "name string, docs long, ids long")
    written = stored(written.select(F.spark_partition_id().alias("part"), "*"), "token-parts")
    # One row per part, so that a single task can add them up.
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = written.select("part", "name", F.lit(width).alias("width"), "docs", "ids", F.coalesce(before, F.lit(0)).alias("start"))
    listed.write.parquet(f"{folder}/parts")


def read_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from the files: where each document starts among all ids
    of the dataset, how many it has, and the ids as little-endian unsigned 32-bit integers."""
    parts = spark.read.parquet(f"{folder}/parts").select("name", "width", "docs", "start")

    def read(batches: Iterable[pa.RecordBatch]):
        system, base = _files(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            mapped = {kind: system.open_input_file(f"{base}/{part['name']}.{kind}") for kind in ("ids", "offsets", "docs")}
            offsets = np.frombuffer(mapped["offsets"].read_buffer(), "<u8").astype(np.int64)
            numbers = np.frombuffer(mapped["docs"].read_buffer(), "<i8")
            at = 0
            while at < part["docs"]:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_IDS, side="right")) - 1)
                starts = offsets[at : to + 1]
                flat = mapped["ids"].read_buffer(int(starts[-1] - starts[0]) * part["width"])
                flat = np.frombuffer(flat, f"<u{part['width']}").astype("<u4")
                ids = [flat[a:b].tobytes() for a, b in pairwise(starts - starts[0])]
                known = pa.array(numbers[at:to], mask=numbers[at:to] == NO_ID)
                columns = [known, pa.array(part["start"] + starts[:-1]), pa.array(np.diff(starts)), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                at = to

    # Each part gets its own task.
    dealt = parts.repartition(max(1, parts.count()))
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
