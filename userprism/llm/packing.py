"""Training sequences packed from documents that resemble each other.

Terms are weighed by BM25 with the document frequencies and mean length of the whole
corpus. Its documents are first gathered by their strongest terms, wherever they stand
in the table. Each task then takes its documents in that order, in blocks, and builds an
inverted index over a block's token ids. A seed document opens a window; the index
returns its unused neighbours, best first, which fill the window to the last token. The
document that is cut there opens the next window and seeds the next search. A task holds
one block at a time, however many documents resemble each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userprism.llm.columns import whole_text
from userprism.llm.tokens import SLICE, piece_tokenizer
from userprism.session import materialize

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


# Documents are gathered by so many of their strongest terms at most.
STRONGEST = 12


def stored_ids(ids: np.ndarray) -> bytes:
    """Ids as two bytes each if all of them fit, else as four; a last byte says which."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return ids.astype(f"<u{width}").tobytes() + bytes([width])


def read_ids(stored: bytes) -> np.ndarray:
    """The ids that ``stored_ids`` was given."""
    return np.frombuffer(stored, f"<u{stored[-1]}", len(stored) // stored[-1])


def term_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct terms and how often it has each."""
    ordered = np.sort(ids)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[first], np.diff(first, append=len(ids))


class TermWeights:
    """BM25 weights from the number of documents that have each term.

    Terms in over half of the documents have no weight (their inverse document
    frequency is floored at zero), nor have terms of one document, which find no
    neighbour.
    """

    def __init__(self, spread: np.ndarray, documents: int, tokens: int, k1: float = 1.2, b: float = 0.75):
        weights = np.log((documents - spread + 0.5) / (spread + 0.5)).astype(np.float32)
        self.weights = np.where(spread > 1, np.maximum(weights, 0), np.float32(0))
        self.mean, self.k1, self.b = np.float32(max(tokens / max(documents, 1), 1)), k1, b

    def scores(self, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """What each term adds to the score of a document of that length."""
        norm = self.k1 * (1 - self.b + self.b * lengths / self.mean)
        return self.weights[terms] * times * (self.k1 + 1) / (times + norm)

    def strongest(self, ids: np.ndarray) -> list[int]:
        """Terms that weigh at least half as much as a document's strongest one, the most widespread first.

        That order is the same for all documents, so those that share such terms begin
        alike, whichever term weighs most in each.
        """
        terms, times = term_counts(ids)
        scores = self.scores(terms, times, len(ids))
        best = np.argsort(-scores, kind="stable")[:STRONGEST]
        best = terms[best[(scores[best] > 0) & (scores[best] >= scores[best[0]] / 2)]]
        return best[np.lexsort((best, self.weights[best]))].tolist()


class LexicalIndex:
    """BM25 scores of a block's documents for one of them as the query.

    ``corpus`` has the terms' weights; without it the block is the corpus. Only terms
    with a weight that several of the block's documents share have postings.
    """

    def __init__(self, documents: list[np.ndarray], corpus: TermWeights | None = None):
        lengths = np.array([len(ids) for ids in documents])
        # A document's number and a token id in one integer, so that one sort counts all terms.
        pairs = np.repeat(np.arange(len(documents)) << 32, lengths) | np.concatenate(documents)
        pairs, times = np.unique(pairs, return_counts=True)
        owners, terms = pairs >> 32, pairs & 0xFFFFFFFF
        spread = np.bincount(terms)
        corpus = corpus or TermWeights(spread, len(documents), int(lengths.sum()))
        kept = (spread > 1) & (corpus.weights[: len(spread)] > 0)
        useful = kept[terms]
        terms, times, owners = terms[useful], times[useful].astype(np.float32), owners[useful]
        self.count = len(documents)
        by_term = np.argsort(terms.astype(np.min_scalar_type(len(spread))), kind="stable")
        self.documents = owners[by_term]
        self.scores = corpus.scores(terms, times, lengths.astype(np.float32)[owners])[by_term]
        self.spread = np.where(kept, spread, 0)
        self.ends = np.cumsum(self.spread)
        self.terms = np.split(terms, np.cumsum(np.bincount(owners, minlength=len(documents)))[:-1])

    def neighbours(self, document: int) -> np.ndarray:
        """The score of every document of the block for this one."""
        sizes = self.spread[self.terms[document]]
        first = self.ends[self.terms[document]] - sizes
        at = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        return np.bincount(self.documents[at], self.scores[at], self.count)


class Packer:
    """Fills windows with pieces of documents; ``rows`` are the finished pieces."""

    def __init__(self, window: int, sequence: int):
        self.window, self.sequence, self.filled = window, sequence, 0
        self.open: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> bool:
        """Put a whole document in, from window to window; whether the last one is still open."""
        at = 0
        while at < len(ids):
            taken = min(self.window - self.filled, len(ids) - at)
            self.open.append((doc_id, at, taken, len(ids), self.sequence, self.filled, ids[at : at + taken]))
            at, self.filled = at + taken, self.filled + taken
            if self.filled == self.window:
                self._close()
        return self.filled > 0

    def _close(self) -> None:
        self.rows += [(*row[:6], row[6].astype("<u4").tobytes()) for row in self.open]
        self.open, self.filled, self.sequence = [], 0, self.sequence + 1

    def finish(self) -> None:
        """Cut what the last window holds into sequences whose lengths are powers of two."""
        left, rest = self.open, self.filled
        self.open, self.filled = [], 0
        while left:
            size = 1 << (rest.bit_length() - 1)
            rest -= size
            while self.filled < size:
                doc_id, start, length, total, _, _, ids = left.pop(0)
                taken = min(length, size - self.filled)
                self.open.append((doc_id, start, taken, total, self.sequence, self.filled, ids[:taken]))
                self.filled += taken
                if taken < length:
                    left.insert(0, (doc_id, start + taken, length - taken, total, 0, 0, ids[taken:]))
            self._close()


def pack_block(packer: Packer, doc_ids: list, documents: list[np.ndarray], corpus: TermWeights) -> None:
    """Put a block's documents into windows, each followed by its best unused neighbour."""
    index, unused, seed, first = LexicalIndex(documents, corpus), np.ones(len(documents), bool), 0, 0
    scores = None
    for _ in documents:
        if scores is not None:
            best = int(np.argmax(np.where(unused, scores, -1.0)))
            seed = best if scores[best] > 0 else first
        unused[seed] = False
        while first < len(documents) and not unused[first]:
            first += 1
        before = packer.sequence
        packer.add(doc_ids[seed], documents[seed])
        if scores is None or packer.sequence != before:
            scores = index.neighbours(seed)
    return None


def corpus_weights(tokenized: DataFrame) -> TermWeights:
    """Weights by all documents' stored ``ids``; one number for each term of the vocabulary is collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread, documents, tokens = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                rows = [*map(read_ids, batch.column(0).slice(start, SLICE).to_pylist())]
                fresh = np.bincount(np.concatenate([term_counts(ids)[0] for ids in rows]), minlength=len(spread))
                fresh[: len(spread)] += spread
                spread, documents, tokens = fresh, documents + len(rows), tokens + sum(map(len, rows))
        terms = np.flatnonzero(spread)
        columns = np.append(terms, [-1, -2]), np.append(spread[terms], [documents, tokens])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["term", "n"])

    sums = tokenized.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {row["term"]: row["n"] for row in sums}
    documents, tokens = found.pop(-1, 0), found.pop(-2, 0)
    spread = np.zeros(max(found, default=0) + 1, np.int64)
    spread[list(found)] = list(found.values())
    return TermWeights(spread, documents, tokens)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, text: str = "text", block: int = 512
) -> DataFrame:
    """One row per piece of a document in a sequence: columns ``PIECES``.

    Every document's ids, ended with ``end_id``, are cut into pieces that lie in
    sequences of ``window`` ids without padding; each task's last window is cut into
    shorter sequences whose lengths are powers of two. ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit integers, ``start`` its place in the document,
    ``offset`` its place in the sequence. A null text is empty and yields the end id
    alone; repeated rows are packed each for itself; an empty table gives no rows; other
    columns are ignored. Documents are gathered from the whole table by their strongest
    terms; ``block`` is the number of documents in that order that share an index.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = piece_tokenizer(tokenizer)
        for batch in batches:
            # Many texts are tokenized at a time, since they share most of their words.
            for part in (batch.slice(start, SLICE) for start in range(0, len(batch), SLICE)):
                ids = [stored_ids(np.append(x, np.uint32(end_id))) for x in worker.ids(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    named = docs.select("doc_id", whole_text(text).alias("text"))
    tokenized = materialize(named.mapInArrow(tokenize, "doc_id long, ids binary"), "token-ids")
    shared = docs.sparkSession.sparkContext.broadcast(corpus_weights(tokenized))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [shared.value.strongest(read_ids(x)) for x in batch.column(1).to_pylist()]
            # Documents without such terms have no neighbours and are spread evenly.
            terms = [x or [-1 - i % 1024] for i, x in enumerate(terms)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x[0] for x in terms]), pa.array(terms, pa.list_(pa.int64()))], ["doc_id", "ids", "term", "terms"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (c.split() for c in PIECES.split(", "))])
        doc_ids: list = []
        ids: list[np.ndarray] = []

        def taken() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)

        for batch in batches:
            doc_ids += batch.column(0).to_pylist()
            ids += map(read_ids, batch.column(1).to_pylist())
            while len(ids) >= block:
                pack_block(packer, doc_ids[:block], ids[:block], shared.value)
                doc_ids, ids = doc_ids[block:], ids[block:]
                yield taken()
        if ids:
            pack_block(packer, doc_ids, ids, shared.value)
        packer.finish()
        yield taken()

    gathered = tokenized.mapInArrow(gather, "doc_id long, ids binary, term long, terms array<long>")
    # Rebalancing splits the documents of a very common strongest term between tasks.
    together = gathered.hint("rebalance", F.col("term")).sortWithinPartitions("terms")
    return together.select("doc_id", "ids").mapInArrow(pack, PIECES)
