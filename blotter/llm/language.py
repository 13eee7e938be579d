"""Language identification with a blended-spectrum string kernel.

A text is the set of byte n-grams (n = 1, 2, 3) that occur in it. The kernel of two texts
adds, for each n, the cosine of their sets. Ridge regression in the space spanned by a few
landmark texts (Nystroem) gives one scorer per language. As the kernel is linear in the
sets, landmarks and weights fold into one matrix, and a batch of texts is scored by one
matrix product per n.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.hashing import text_slices

#: Sizes of the hashed sets for n = 1, 2, 3; each a power of two.
SPECTRUM = (256, 1 << 13, 1 << 14)
EDGES = np.cumsum((0, *SPECTRUM))
BLOCK_TEXTS = 64
#: Texts unpacked at a time while fitting, some 40 MB. OpenBLAS was seen to round products of
#: blocks of 384 rows, unlike most other sizes, as it does those of all rows at once.
FIT_BLOCK_TEXTS = 384
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: One column per language, one row per hashed n-gram.
    weights: np.ndarray
    offset: np.ndarray

    def scores(self, sets: np.ndarray) -> np.ndarray:
        """Regression scores of texts given as rows of 0/1 set members."""
        return _unit_blocks(sets) @ self.weights + self.offset


def _unit_blocks(sets: np.ndarray) -> np.ndarray:
    """Set members as 32-bit floats, each n's part scaled to length 1 (a zero part stays zero)."""
    x = sets.astype(np.float32)
    for a, b in zip(EDGES[:-1], EDGES[1:]):
        x[:, a:b] /= np.sqrt(np.maximum(x[:, a:b].sum(axis=1, keepdims=True), 1))
    return x


def ngram_sets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 0/1 members per text. A-Z count as a-z; other ASCII but letters is a blank."""
    fold = np.arange(256, dtype=np.uint32)
    fold[[c for c in range(128) if not chr(c).isalpha()]] = 32
    fold[65:91] += 32
    folded = fold[data]
    sets = np.zeros((len(offsets) - 1, EDGES[-1]), np.uint8)
    for row, a, b in zip(sets, offsets[:-1], offsets[1:]):
        one = folded[a:b]
        two = (one[:-1] << 8) | one[1:]
        three = (two[:-1] << 8) | one[2:]
        row[one] = 1
        row[EDGES[1] + ((two * np.uint32(0x9E3779B1)) >> np.uint32(19))] = 1
        row[EDGES[2] + ((three * np.uint32(0x85EBCA77)) >> np.uint32(18))] = 1
    return sets


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ascii_letter = np.zeros(256, np.int64)
    ascii_letter[[*range(65, 91), *range(97, 123)]] = 1
    found = np.concatenate([[0], np.cumsum(ascii_letter[data])])[offsets]
    has = np.diff(found) > 0
    for i in np.flatnonzero(~has):
        has[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "ignore")))
    return has


def _share_out(sizes: np.ndarray, total: int) -> np.ndarray:
    """How many of each group to take for ``total`` in all: equally many, at least one, and all
    of the groups that have fewer."""
    taken, left = np.zeros(len(sizes), int), total
    for done, i in enumerate(np.argsort(sizes, kind="stable")):
        taken[i] = min(sizes[i], max(left // (len(sizes) - done), 1))
        left -= taken[i]
    return taken


def fit_languages(
    documents: DataFrame, fit_rows: int = 4000, landmarks: int = 400, ridge: float = 1e-3
) -> LanguageModel | None:
    """Fit on ``doc_id, text, lang``. Rows without text or language are left out; of the
    others ``fit_rows`` are used, which bounds what reaches the driver: the first of every
    language by a hash of their id, equally many of each, so that no rare language is missed.
    None if there is nothing to learn from."""
    known = documents.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return None
    quotas = _share_out(np.array([r["count"] for r in sizes]), fit_rows)
    # Twice the rows wanted and some more are ranked, not all of a language.
    wanted = [(r["lang"], int(n), min((2 * int(n) + 100) / r["count"], 1.0)) for r, n in zip(sizes, quotas)]
    wanted = F.broadcast(known.sparkSession.createDataFrame(wanted, "lang string, quota int, part double"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.select("doc_id", "lang")
        .join(wanted, "lang")
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= F.col("part") * (1 << 30))
        .withColumn("place", F.row_number().over(by_hash))
        .where("place <= quota")
        .select("doc_id", "lang")
    )

    def run(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                packed = [np.packbits(ngram_sets(data[a:b], np.array([0, b - a]))).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("lang")[lo:hi], pa.array(packed, pa.binary())], ["lang", "sets"])

    rows = (
        known.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"], "left_semi")
        .select("lang", "text")
        .mapInArrow(run, "lang string, sets binary")
        .toArrow()
    )
    lang = np.array(rows.column("lang").to_pylist())
    order = np.argsort(lang, kind="stable")
    packed = np.frombuffer(b"".join(rows.column("sets").to_pylist()), np.uint8).reshape(len(lang), -1)
    return _fit(lang[order], packed[order], landmarks, ridge)


def _fit(lang: np.ndarray, packed: np.ndarray, landmarks: int, ridge: float) -> LanguageModel:
    """``packed`` has one row per text, with a bit for each set member. Only the landmarks and
    one block of texts at a time are unpacked, as numbers take 32 times the memory."""
    languages, y = np.unique(lang, return_inverse=True)
    counts = np.bincount(y)
    firsts = np.cumsum(counts) - counts
    picked = [a + np.arange(k) * n // k for a, n, k in zip(firsts, counts, _share_out(counts, landmarks))]
    marks = _unit_blocks(np.unpackbits(packed[np.concatenate(picked)], axis=1))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-6 * values[-1]
    project = vectors[:, used] / np.sqrt(values[used])
    blocks = (packed[at : at + FIT_BLOCK_TEXTS] for at in range(0, len(packed), FIT_BLOCK_TEXTS))
    mapped = np.concatenate([_unit_blocks(np.unpackbits(block, axis=1)) @ marks.T for block in blocks]) @ project
    target = np.eye(len(languages))[y]
    mean, offset = mapped.mean(axis=0), target.mean(axis=0)
    centred = mapped - mean
    solved = np.linalg.solve(centred.T @ centred + ridge * len(packed) * np.eye(centred.shape[1]), centred.T @ (target - offset))
    weights = marks.T @ (project @ solved)
    return LanguageModel([str(v) for v in languages], weights.astype(np.float32), (offset - mean @ solved).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text. The score is the winning
    language's regression score held to 0..1; ties go to the first language by name.
    A text that is null or has no letter gets ``und`` and score 0; so does every text if there
    is no model."""
    if model is None:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches):
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                best, score = [], []
                for at in range(0, hi - lo, BLOCK_TEXTS):
                    part = offsets[at : at + BLOCK_TEXTS + 1]
                    scores = model.scores(ngram_sets(data[part[0] : part[-1]], part - part[0]))
                    best.append(scores.argmax(axis=1))
                    score.append(scores.max(axis=1))
                best, score = np.concatenate(best), np.clip(np.concatenate(score), 0, 1).astype(np.float64)
                silent = ~_has_letter(data, offsets)
                best[silent], score[silent] = len(model.languages), 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[lo:hi], pa.array(names[best], pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
