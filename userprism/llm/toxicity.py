"""Toxic spans and document scores from a linear-chain conditional random field.

Labels belong to documents, so tokens are labelled first: a word or word beginning that
significantly many toxic documents and hardly any others contain marks its tokens as
toxic. The field learns from these tokens which words and neighbourhoods are toxic.
Forward-backward marginals then give each token's probability; a logistic function of
their sum, the likeliest one's odds and the text's length, fitted on the same documents, gives the document's score.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userprism.llm.columns import arrow_function, whole_text

WORD = re.compile(r"[^\W_]+")
RESULT = "score double, spans array<struct<start:int,end:int>>"


def features(word: str) -> list[str]:
    """A word and its beginnings of four to six letters."""
    return ["=" + word, *(word[:n] for n in (4, 5, 6) if len(word) >= n)]


def token_words(token: str) -> list[str]:
    """The lower-case words in a run without blanks."""
    return WORD.findall(token.lower())


def token_features(token: str) -> list[str]:
    """The features of all words in a run without blanks."""
    return [f for w in token_words(token) for f in features(w)]


def telling_features(texts: list[str], labels: np.ndarray, chance: float = 1e-4) -> set[str]:
    """Features of toxic documents that chance would hardly gather there.

    Kept are those whose every share of clean documents is under a fiftieth of their
    toxic share and whose presence in so many toxic documents has a probability below
    ``chance`` if labels didn't matter.
    """
    found = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels.tolist()):
        found[label].update({f for w in set(token_words(text)) for f in features(w)})
    toxic = max(int(labels.sum()), 1)
    clean = max(len(labels) - toxic, 1)
    share = math.log(toxic / (toxic + clean))
    return {f for f, n in found[1].items() if n * share < math.log(chance) and found[0][f] / clean < 0.02 * n / toxic}


def odds_around(scores: np.ndarray, starts: np.ndarray, steps: np.ndarray, block: int = 64, reach: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Odds of the toxic state for each token of many texts laid end to end: by the tokens before it, and by those after.

    ``scores`` is each token's log odds, ``starts`` marks each text's first token and
    ``steps[a, b]`` the log weight of state b after a. All blocks of tokens advance
    together. Each begins ``reach`` tokens early, by when the two-state chain has
    forgotten where it came from, so the length of a text costs no extra steps.
    """
    weights = np.exp(steps)

    def odds(scores: np.ndarray, starts: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Odds of the tokens so far for the toxic state, before each token's own score."""
        rows = -(-len(scores) // block)
        padded = np.concatenate([np.zeros(reach), scores, np.zeros(rows * block - len(scores))])
        begins = np.concatenate([np.ones(reach, bool), starts, np.ones(rows * block - len(starts), bool)])
        first, out, state = np.arange(rows) * block, np.empty((block, rows)), np.ones(rows)
        for i in range(reach + block):
            state = np.where(begins[first + i], 1.0, (w[0, 1] + w[1, 1] * state) / (w[0, 0] + w[1, 0] * state))
            if i >= reach:
                out[i - reach] = state
            state = state * np.exp(padded[first + i])
        return out.T.ravel()[: len(scores)]

    ends = np.append(starts[1:], True)
    return odds(scores, starts, weights), odds(scores[::-1], ends[::-1], weights.T)[::-1]


def marginals(scores: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Each token's probability of the toxic state, from its own score and the odds around it."""
    total = before * after * np.exp(scores)
    return total / (1 + total)


def expected_steps(scores: np.ndarray, before: np.ndarray, after: np.ndarray, follows: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How often the field expects each state to follow each other one; ``follows`` marks tokens, from the second, that continue a text."""
    left, right = (before * np.exp(scores))[:-1][follows], (after * np.exp(scores))[1:][follows]
    w = np.exp(steps)
    shares = np.stack([np.full(len(left), w[0, 0]), w[0, 1] * right, w[1, 0] * left, w[1, 1] * left * right])
    return (shares / shares.sum(0)).sum(1).reshape(2, 2)


def byte_slices(texts: pa.Array, room: int = 1 << 20) -> Iterator[pa.Array]:
    """The texts in slices of about ``room`` bytes, so that their tokens take bounded memory; a longer text is alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + room, side="right")))
        yield texts.slice(at, stop - at)
        at = stop


class ToxicSpans:
    """The fitted field and document score."""

    def __init__(self, texts: list[str], labels: np.ndarray, rounds: int = 60, strength: float = 1.0):
        self.weights: dict[str, float] = {}
        self.steps = np.zeros((2, 2))
        self.bias = -4.0
        self.document = np.array([-3.0, 1.0, 1.0, 0.0])
        self.known: dict[str, float] = {}
        telling = telling_features(texts, labels)
        number: dict[str, int] = {}
        codes, toxic, starts = [], [], []
        for text, label in zip(texts, labels.tolist()):
            words = text.split()
            codes.append(np.array([number.setdefault(t, len(number)) for t in words], np.int32))
            toxic.append(np.full(len(words), bool(label)))
            starts.append(np.arange(len(words)) == 0)
        if telling and number:
            codes = np.concatenate(codes)
            told = np.array([any(f in telling for f in token_features(t)) for t in number])
            self._fit_field(list(number), codes, np.concatenate(toxic) & told[codes], np.concatenate(starts), rounds, strength)
        self._fit_document(texts, labels)

    def _fit_field(self, tokens: list[str], codes: np.ndarray, toxic: np.ndarray, starts: np.ndarray, rounds: int, strength: float) -> None:
        """Gradient ascent on the tokens' conditional log likelihood, for features and transitions alike.

        ``tokens`` has each different token, ``codes`` the number of each token in its place. Transitions stay within 2, so that the chain forgets within the reach
        of ``odds_around``.
        """
        counts = Counter()
        for token, n in zip(tokens, np.bincount(codes, minlength=len(tokens)).tolist()):
            counts.update(dict.fromkeys(token_features(token), n))
        names = [f for f, n in counts.items() if n > 2]
        number = {f: i for i, f in enumerate(names)}
        del counts
        # Features are made again instead of held for every token, since most tokens are rare.
        where, which = array("q"), array("q")
        for i, token in enumerate(tokens):
            known = [number[f] for f in token_features(token) if f in number]
            where.extend([i] * len(known))
            which.extend(known)
        where, which = np.array(where, np.int64), np.array(which, np.int64)
        weights, bias, sums, bias_sum = np.zeros(len(names)), self.bias, np.full(len(names), 1e-6), 1e-6
        follows = ~starts[1:]
        pairs = np.bincount(2 * toxic[:-1][follows] + toxic[1:][follows], minlength=4).reshape(2, 2)
        step_sums = np.full((2, 2), 1e-6)
        for _ in range(rounds):
            scores = bias + np.bincount(where, weights[which], len(tokens))[codes]
            around = odds_around(scores, starts, self.steps)
            error = np.bincount(codes, toxic - marginals(scores, *around), len(tokens))
            slope = np.bincount(which, error[where], len(names)) - strength * weights
            step_slope = pairs - expected_steps(scores, *around, follows, self.steps)
            sums += slope**2
            bias_sum += error.sum() ** 2
            step_sums += step_slope**2
            weights += 0.7 * slope / np.sqrt(sums)
            bias += 0.3 * error.sum() / math.sqrt(bias_sum)
            self.steps = np.clip(self.steps + 0.1 * step_slope / np.sqrt(step_sums), -2, 2)
        self.weights = {f: float(w) for f, w in zip(names, weights) if abs(w) > 0.05}
        self.bias = float(bias)

    def _fit_document(self, texts: list[str], labels: np.ndarray, rounds: int = 300) -> None:
        found = np.concatenate([np.zeros((0, 3)), *(self._summary(*self.tag(part)[:2]) for part in byte_slices(pa.array(texts, pa.large_string())))])
        x = np.column_stack([np.ones(len(found)), found])
        for _ in range(rounds if 0 < labels.sum() < len(labels) else 0):
            p = 1 / (1 + np.exp(-np.clip(x @ self.document, -30, 30)))
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(4)
            self.document += 0.5 * np.linalg.solve(bend, x.T @ (labels - p) - 0.05 * self.document)

    def _score(self, token: str) -> float:
        """Log odds of a token; of a run of several words, those of the most toxic."""
        if (score := self.known.get(token)) is None:
            get = self.weights.get
            score = self.bias + max((sum(get(f, 0.0) for f in features(w)) for w in token_words(token)), default=0.0)
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[token] = score
        return score

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Each token's probability, where each text's tokens begin, and the tokens."""
        tokens = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = tokens.flatten().dictionary_encode()
        offsets = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
        scores = np.array([self._score(t) for t in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
        starts = np.zeros(len(scores), bool)
        starts[offsets[:-1]] = True
        return marginals(scores, *odds_around(scores, starts, self.steps)), offsets, tokens

    @staticmethod
    def _summary(chances: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Logarithms of the expected number of toxic tokens, of the likeliest one's odds and of the text's length."""
        most = np.clip(np.maximum.reduceat(chances, offsets[:-1]), 0.002, 0.998)
        return np.column_stack([np.log1p(np.add.reduceat(chances, offsets[:-1])), np.log(most / (1 - most)), np.log(np.diff(offsets)) - 5])

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's score and the places of its toxic tokens; no text may be null."""
        chances, offsets, tokens = self.tag(texts)
        scores = 1 / (1 + np.exp(-np.clip(self._summary(chances, offsets) @ self.document[1:] + self.document[0], -30, 30)))
        lengths = pc.utf8_length(tokens.flatten()).to_numpy()
        places = np.cumsum(lengths + 1) - lengths - 1
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(chances > 0.5).tolist():
            text = int(np.searchsorted(offsets, i, side="right")) - 1
            start = int(places[i] - places[offsets[text]])
            spans[text].append({"start": start, "end": start + int(lengths[i])})
        return scores, spans


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", examples: int = 2000) -> ToxicSpans:
    """A model fitted on up to ``examples`` toxic and as many clean labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are ignored). The
    documents with the smallest hashes of their ids are taken, so reruns agree.
    """
    chosen = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sides = [chosen.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for side in (0, 1)]
    wanted = sides[0].unionByName(sides[1])
    rows = docs.select("doc_id", whole_text(text).alias("text")).join(F.broadcast(wanted), "doc_id").orderBy("doc_id").collect()
    return ToxicSpans([row["text"] for row in rows], np.array([row["toxic"] for row in rows], int))


def score_toxicity(docs: DataFrame, model: ToxicSpans, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``spans`` (places of toxic words, in code points).

    Whole texts are read; a null text counts as empty and gets an empty text's score.
    Columns of the two names are replaced; all others and repeated rows stay.
    """
    model.known = {}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        scores, spans = [np.zeros(0)], []
        for part in byte_slices(texts):
            found, places = shared.value.judge(part)
            scores.append(found)
            spans += places
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, kind)], ["score", "spans"])

    found = docs.withColumn("_found", arrow_function(judge, RESULT)(whole_text(text)))
    return found.withColumns({"score": F.col("_found.score"), "spans": F.col("_found.spans")}).drop("_found")
