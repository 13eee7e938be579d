"""Token files: their ids, their layout and what is read back from them."""

import os
import random
import tracemalloc

import numpy as np
import pytest

from blotter.llm import token_files
from blotter.llm.token_files import WordEncoder, read_dataset, write_dataset


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def encode(tokenizer):
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    return lambda text: [*model.encode(text or "", add_special_tokens=False).ids, 7]


def test_words_give_the_ids_of_whole_texts(tokenizer, encode):
    import pyarrow as pa

    pick, parts = random.Random(1), [*"ab'sé日 \n\t　\x1c\x85\r,.1٣\0", "  ", " \n", "\n\n", "'ll", "<|endoftext|>"]
    texts = [None, *("".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(5000))]
    found = WordEncoder(tokenizer, 2, 7).encode(pa.array(texts))
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids.as_py(), "<u2").tolist() == encode(text), repr(text)


def test_known_words_are_no_python_objects(tokenizer):
    """Texts can have millions of different words, and an object for each costs time and memory."""
    import pyarrow as pa

    encoder, texts = WordEncoder(tokenizer, 2, 7), pa.array([" ".join(f"w{i}" for i in range(20_000))])
    tracemalloc.start()
    encoder.encode(texts)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 20 * 20_000


def test_words_are_forgotten_beyond_a_size(monkeypatch, tokenizer, encode):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "KNOWN_BYTES", 1000)
    encoder = WordEncoder(tokenizer, 2, 7)
    for i in range(50):
        text = f"{'long' * 100}{i} again, and {i}"
        (ids,) = encoder.encode(pa.array([text]))
        assert np.frombuffer(ids.as_py(), "<u2").tolist() == encode(text)
        assert encoder.words.nbytes < 2000


def test_files_hold_documents_in_order(spark, scratch, tokenizer, encode):
    texts = {i * 3: f"text {i} " * (i % 5) for i in range(200)} | {1: None, 2: "", 4: "long  words\n" * 20_000}
    rows = [*texts.items(), (6, texts[6]), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    write_dataset(df.selectExpr("*", "1 AS ids", "2 AS part"), f"{scratch}/tokens", tokenizer, end_id=7)
    got = read_dataset(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *sorted(i for i, _ in rows if i is not None)]
    at = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == encode("no id" if r.doc_id is None else texts[r.doc_id])
        assert (r.start, r.n_tokens) == (at, len(ids))
        at += len(ids)
    # Any program can map the files.
    for part in spark.read.parquet(f"{scratch}/tokens/parts").collect():
        ids = np.memmap(f"{scratch}/tokens/{part.name}.ids", "<u2", "r")
        offsets = np.memmap(f"{scratch}/tokens/{part.name}.offsets", "<u8", "r")
        docs = np.memmap(f"{scratch}/tokens/{part.name}.docs", "<i8", "r")
        assert len(ids) == offsets[-1] == part.ids and len(docs) == len(offsets) - 1 == part.docs
        assert (ids[offsets[1:] - 1] == 7).all()


def test_an_empty_table_has_no_parts(spark, scratch, tokenizer):
    write_dataset(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", tokenizer)
    assert read_dataset(spark, f"{scratch}/none").count() == 0
