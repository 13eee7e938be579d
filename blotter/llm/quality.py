"""Text quality learned from overlapping heuristics instead of hand-made labels.

Every heuristic votes good, bad or nothing on a text. Expectation-maximisation estimates
from the counts of all vote patterns how far to trust each heuristic and how likely each
pattern is to be a good text. Those probabilities then train a linear scorer on hashed
character-class triples and the bad votes; it also judges texts on which the heuristics
are silent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.hashing import Hasher, text_slices

BAD, GOOD, SILENT = 0, 1, 2
#: Per heuristic: the statistic it reads, up to where it votes bad and from where
#: good. A check for one defect (no second number) votes bad from the first number on and
#: never good, as a text may have another defect.
HEURISTICS = {
    "letters": (0.70, 0.77),
    "capitals": (0.40, None),
    "symbols": (0.03, None),
    "repeated_neighbours": (0.15, None),
    "table_marks": (0.05, None),
    "varied_words": (-0.12, None),
    "sentence_ends": (0.004, 0.02),
    "words": (5, 25),
}
#: A heuristic is taken to be wrong about at most this share of good texts.
MAX_FALSE_ALARMS = 0.01
CLASS_BITS = 11
FEATURES = (1 << CLASS_BITS) + len(HEURISTICS)
BLOCK_TEXTS = 64


@dataclass(frozen=True)
class QualityModel:
    #: Chance of each vote (bad, good, silent) for bad and for good texts, by heuristic.
    vote_chances: np.ndarray
    good_share: float
    weights: np.ndarray
    offset: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance that texts with these votes (one row each) are good."""
        logs = np.log(self.vote_chances)
        each = sum(logs[h][:, votes[:, h]] for h in range(votes.shape[1]))
        odds = np.log(self.good_share / (1 - self.good_share)) + each[GOOD] - each[BAD]
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


class TextStatistics:
    """Votes of the heuristics and character-class features for slices of texts."""

    def __init__(self):
        self.hasher = Hasher()
        chars = [chr(c) for c in range(128)]
        self.letter = np.array([c.isalpha() for c in chars] + [True] * 128)
        self.capital = np.array([c.isupper() for c in chars] + [False] * 128)
        self.symbol = np.array([c in "#$%&*+/<=>@\\^_`{}~!" for c in chars] + [False] * 128)
        # Letters fall into two classes, digits into one; every other character is its own.
        self.kind = np.arange(256, dtype=np.uint32)
        self.kind[self.letter] = 97
        self.kind[self.capital] = 65
        self.kind[48:58] = 48

    def votes(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of votes per text. An empty text counts as bad where a share is asked for."""
        starts, ends, bounds = self.hasher.words(data, offsets)
        hashes = self.hasher.spans(data, starts, ends)
        n_bytes, n_words = np.diff(offsets), np.diff(bounds)

        def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])

        same = np.zeros(len(hashes), bool)
        same[1:] = hashes[1:] == hashes[:-1]
        text = np.repeat(np.arange(len(n_words)), n_words)
        order = np.lexsort((hashes, text))
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[1:] != text[:-1])
        letters = per_text(self.letter[data], offsets)
        last = data[ends - 1] if len(ends) else data[:0]
        alone = (ends - starts == 1) & (data[starts] == ord("|")) if len(ends) else same
        words, size = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
        seen = {
            "letters": letters / size,
            "capitals": per_text(self.capital[data], offsets) / np.maximum(letters, 1),
            "symbols": per_text(self.symbol[data], offsets) / size,
            "repeated_neighbours": per_text(same, bounds) / words,
            "table_marks": per_text(alone, bounds) / words,
            # Long texts repeat more of their words; negative, as few are bad.
            "varied_words": -per_text(new, bounds) / words**0.9,
            "sentence_ends": per_text(np.isin(last, list(b".!?")), bounds) / words,
            "words": n_words,
        }
        votes = np.full((len(n_words), len(HEURISTICS)), SILENT, np.int8)
        for at, (name, (bad, good)) in enumerate(HEURISTICS.items()):
            value = seen[name]
            if good is None:
                votes[value >= bad, at] = BAD
            else:
                votes[value <= bad, at] = BAD
                votes[value >= good, at] = GOOD
        return votes

    def features(self, data: np.ndarray, offsets: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Per text the root frequencies of hashed character-class triples, then which
        heuristics voted bad."""
        out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
        kind = self.kind[data]
        for row, a, b in zip(out[:, : 1 << CLASS_BITS], offsets[:-1], offsets[1:]):
            if b - a >= 3:
                k = kind[a:b]
                triple = ((k[:-2] << 16) | (k[1:-1] << 8) | k[2:]) * np.uint32(0x9E3779B1)
                row[:] = np.bincount(triple >> np.uint32(32 - CLASS_BITS), minlength=len(row)) / (b - a - 2)
        out = np.sqrt(out)
        out[:, 1 << CLASS_BITS :] = votes == BAD
        return out


def _with_votes(documents: DataFrame, features: bool = False) -> DataFrame:
    """``pattern`` (votes in base 3) of every text, with its packed features if asked for."""

    def run(batches):
        statistics = TextStatistics()
        powers = 3 ** np.arange(len(HEURISTICS))
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                votes = statistics.votes(data, offsets)
                columns = {"pattern": pa.array(votes.astype(np.int64) @ powers)}
                if features:
                    rows = statistics.features(data, offsets, votes).astype(np.float16)
                    columns["features"] = pa.array([r.tobytes() for r in rows], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return documents.select("text").mapInArrow(run, "pattern long" + ", features binary" * features)


def _unpack(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, float]:
    """Expectation-maximisation over vote patterns and how many texts show each.

    Returns the chances of each vote given a bad or a good text, by heuristic, and the
    share of good texts. It starts from heuristics that are right more often than not,
    which also settles which class is called good."""
    chances = np.tile([[0.3, 0.2, 0.5], [0.01, 0.49, 0.5]], (votes.shape[1], 1, 1))
    share = 0.7
    for _ in range(steps):
        model = QualityModel(chances, share, np.zeros(0), 0.0)
        good = model.posterior(votes)
        share = float(np.clip((good * counts).sum() / max(counts.sum(), 1), 0.01, 0.99))
        for h in range(votes.shape[1]):
            for label, weight in ((BAD, (1 - good) * counts), (GOOD, good * counts)):
                seen = np.bincount(votes[:, h], weight, minlength=3) + 1
                if label == GOOD:
                    seen[BAD] = min(seen[BAD], MAX_FALSE_ALARMS * seen.sum())
                chances[h, label] = seen / seen.sum()
    return chances, share


def fit_quality(documents: DataFrame, fit_rows: int = 5000) -> QualityModel:
    """Accuracies come from the votes on all ``documents``; the scorer is trained on the
    ``fit_rows`` first by a hash of their id, which bounds what reaches the driver."""
    counted = _with_votes(documents).groupBy("pattern").count().toPandas()
    votes = _unpack(counted["pattern"].to_numpy(np.int64))
    chances, share = estimate_accuracies(votes, counted["count"].to_numpy(np.float64))
    judge = QualityModel(chances, share, np.zeros(0), 0.0)

    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = _with_votes(documents.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi"), True).toArrow()
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float16).astype(np.float32)
    x = x.reshape(-1, FEATURES)
    target = judge.posterior(_unpack(rows.column("pattern").to_numpy()))
    return QualityModel(chances, share, *_fit_scorer(x, target))


def _fit_scorer(x: np.ndarray, target: np.ndarray, ridge: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps."""
    weights = look = np.zeros(x.shape[1], np.float32)
    offset, pace = 0.0, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ look + offset))) - target
        stepped = look - 4 * (x.T @ error.astype(np.float32) / max(len(x), 1) + ridge * look)
        offset -= 2 * float(error.mean()) if len(x) else 0.0
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        look = (stepped + (pace - 1) / faster * (stepped - weights)).astype(np.float32)
        weights, pace = stepped, faster
    return weights, offset


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, quality, kept`` for every whole text: the scorer's chance that it is a
    good text, and whether that is at least one half. A null or empty text has quality 0."""

    def run(batches):
        statistics = TextStatistics()
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                votes = statistics.votes(data, offsets)
                score = np.zeros(hi - lo)
                for at in range(0, hi - lo, BLOCK_TEXTS):
                    part = offsets[at : at + BLOCK_TEXTS + 1]
                    x = statistics.features(data[part[0] : part[-1]], part - part[0], votes[at : at + BLOCK_TEXTS])
                    score[at : at + BLOCK_TEXTS] = 1 / (1 + np.exp(-(x @ model.weights + model.offset)))
                score[np.diff(offsets) == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[lo:hi], pa.array(score), pa.array(score >= 0.5)], ["doc_id", "quality", "kept"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, quality double, kept boolean")
