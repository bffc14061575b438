"""Secrets in texts: fixed patterns, and formats learnt from labelled credentials.

Credentials that the patterns find are the labelled examples. Their character classes
form a prefix tree for each kind; states whose continuations don't differ more than
chance allows are merged, which turns the tree into a small probabilistic automaton of
the kind's format. Every run of credential characters in a text is then scored by how
much likelier an automaton makes it than the model of ordinary runs does.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userprism.llm.columns import arrow_function, replace_spans, whole_text
from userprism.session import materialize

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Every assignment has one of these; a plain search for them is far cheaper than the pattern.
KEYWORDS = ("passw", "secret", "token", "api")
RUN = re.compile(r"[A-Za-z0-9+/_=-]+")
KINDS = ("assign", "access", "hex", "learnt")
SPANS = "array<struct<start:int,kind:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and credential of every match of the fixed patterns."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)])


# Classes of characters: digits, a-f, g-z, A-F, G-Z, and each sign by itself.
MEMBERS = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
CLASS = str.maketrans({c: name for name, members in MEMBERS.items() for c in members})
# Within a class, a credential's characters are equally likely.
SHARE = {name: -math.log(len(members)) for name, members in MEMBERS.items()}


def classes(value: str) -> str:
    """The value's characters by class."""
    return value.translate(CLASS)


class FormatAutomaton:
    """A probabilistic automaton merged from the prefix tree of examples.

    Two states are compatible if the shares of their endings and of each next class
    differ by no more than the Hoeffding bound at ``alpha``, and so on below them.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.alpha = alpha
        self.next: list[dict[str, int]] = [{}]
        self.passed: list[Counter] = [Counter()]
        self.ended = [0]
        for example in examples:
            at = 0
            for c in example:
                self.passed[at][c] += 1
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    self.passed.append(Counter())
                    self.ended.append(0)
                at = self.next[at][c]
            self.ended[at] += 1
        self._merge()

    def _total(self, s: int) -> int:
        return self.ended[s] + sum(self.passed[s].values())

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / self.alpha)) * (n**-0.5 + m**-0.5)
            shares = [(self.ended[a], self.ended[b]), *((self.passed[a][c], self.passed[b][c]) for c in {*self.passed[a], *self.passed[b]})]
            if any(abs(x / n - y / m) > bound for x, y in shares):
                return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a] if c in self.next[b] and self.next[a][c] != self.next[b][c]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a tree state and all below it to another state."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.ended[into] += self.ended[state]
            self.passed[into].update(self.passed[state])
            for c, child in self.next[state].items():
                if c in self.next[into]:
                    pairs.append((self.next[into][c], child))
                else:
                    self.next[into][c] = child

    def _merge(self) -> None:
        kept, open_ = [0], [(0, c) for c in sorted(self.next[0])]
        while open_:
            parent, c = open_.pop(0)
            state = self.next[parent][c]
            if state in kept:
                continue
            for old in kept:
                if self._alike(old, state):
                    self.next[parent][c] = old
                    self._fold(old, state)
                    break
            else:
                kept.append(state)
            open_ = [(s, c) for s in kept for c in sorted(self.next[s]) if self.next[s][c] not in kept]

    def likelihood(self, example: str) -> float:
        """Natural logarithm of the example's probability; unseen steps get half a count."""
        at, total = 0, 0.0
        for c in example:
            total += math.log((self.passed[at][c] or 0.5) / (self._total(at) + 1))
            at = self.next[at].get(c, 0)
        return total + math.log((self.ended[at] or 0.5) / (self._total(at) + 1))


class OrdinaryRuns:
    """How ordinary words and runs go on from character to character."""

    def __init__(self, examples: list[str]):
        self.pairs, self.firsts, self.characters = Counter(), Counter(), Counter()
        for example in examples:
            steps = list(zip("^" + example, example + "$"))
            self.pairs.update(steps)
            self.firsts.update(a for a, _ in steps)
            self.characters.update(b for _, b in steps)

    def likelihood(self, example: str) -> float:
        """Natural logarithm of the example's probability.

        Each character counts twice beforehand after any other, by how frequent it is overall.
        A step counts once less than seen: one example may be a credential that no pattern found.
        """
        total = self.characters.total() + 7
        seen = lambda step: max(self.pairs[step] - 1, 0)
        return sum(math.log((seen((a, b)) + 2 * (self.characters[b] + 0.1) / total) / (self.firsts[a] + 2)) for a, b in zip("^" + example, example + "$"))


class CredentialFormats:
    """Accepts runs that fit the format of a kind of credential and are far less likely as ordinary ones.

    A run fits a format if it is as likely, by character, as all but the share ``rejected`` of
    the format's own examples. ``evidence`` is how much likelier, as a natural logarithm, the
    format must make it than ordinary text does; it stands for how rare credentials are.
    Runs shorter than every example aren't scored.
    """

    def __init__(self, credentials: dict[str, list[str]], ordinary: list[str], least: int = 10, rejected: float = 0.02, evidence: float = 12.0):
        self.ordinary, self.evidence = OrdinaryRuns(ordinary), evidence
        self.formats = []
        self.shortest = min((len(v) for values in credentials.values() for v in values), default=0)
        self.known: dict[str, bool] = {}
        for _, values in sorted(credentials.items()):
            if len(examples := sorted(map(classes, values))) >= least:
                # One half of the examples is merged, the other tells how well unseen ones fit.
                automaton = FormatAutomaton(examples[::2])
                scores = sorted(automaton.likelihood(x) / (len(x) + 1) for x in examples[1::2])
                self.formats.append((automaton, scores[int(rejected * len(scores))]))

    def accepts(self, value: str) -> bool:
        """Whether the run looks like a credential."""
        run = classes(value)
        fitting = [p for a, limit in self.formats if (p := a.likelihood(run)) / (len(run) + 1) >= limit]
        return bool(fitting) and max(fitting) + sum(SHARE.get(c, 0.0) for c in run) > self.ordinary.likelihood(value) + self.evidence

    def accepted(self, text: str, room: int = 50_000) -> set[str]:
        """All different runs of the text that are accepted; up to ``room`` verdicts are remembered."""
        runs = {r for r in RUN.findall(text) if len(r) >= self.shortest} if self.formats else set()
        for run in runs - self.known.keys():
            if len(self.known) >= room:
                self.known.clear()
            self.known[run] = self.accepts(run)
        return {r for r in runs if self.known.get(r) or (r not in self.known and self.accepts(r))}


def learn_formats(docs: DataFrame, text: str = "text", examples: int = 500) -> CredentialFormats:
    """Formats of up to ``examples`` labelled credentials of each kind and ten times as many ordinary runs.

    Every text offers all credentials that the patterns find and one other run, drawn by
    the text's checksum. Those with the smallest hashes are taken, so reruns agree.
    """

    def labelled(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            found = {(KINDS[k], value) for _, k, _, value in pattern_spans(text)}
            runs = RUN.findall(text)
            drawn = runs[zlib.crc32(text.encode()) % len(runs)] if runs else ""
            if drawn and not any(drawn in value for _, value in found):
                found.add(("ordinary", drawn))
            rows.append([{"kind": k, "value": v} for k, v in sorted(found)])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    found = docs.select(F.explode(arrow_function(labelled, "array<struct<kind:string,value:string>>")(whole_text(text))).alias("x")).select("x.*")
    sizes = {**dict.fromkeys(KINDS[:3], examples), "ordinary": 10 * examples}
    # A bounded list of the smallest hashes for each kind, put together task by task.
    smallest = F.expr(f"slice(sort_array(collect_set(struct(xxhash64(value) as h, value))), 1, {10 * examples})")
    by_part = found.withColumn("part", F.spark_partition_id()).groupBy("kind", "part", F.pmod(F.xxhash64("value"), F.lit(64)).alias("deal"))
    parts = materialize(by_part.agg(smallest.alias("x")).select("kind", F.explode("x").alias("x")).select("kind", "x.*"), "labelled-runs")
    values = {
        kind: [row["value"] for row in parts.where(F.col("kind") == kind).select("h", "value").distinct().orderBy("h", "value").limit(size).collect()]
        for kind, size in sizes.items()
    }
    return CredentialFormats({k: v for k, v in values.items() if k != "ordinary"}, values["ordinary"])


def find_secrets(docs: DataFrame, formats: CredentialFormats, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: start, kind (its number in ``KINDS``) and end of every span, in order.

    Places count code points, ends are exclusive. Whole texts are searched; a null text
    is empty and has none. Runs that overlap a pattern's match aren't reported again. A
    column named ``secrets`` is replaced; all others and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            spans = [x[:3] for x in pattern_spans(text)]
            if accepted := shared.value.accepted(text):
                starts, ends = [s for s, _, _ in spans], list(accumulate((e for _, _, e in spans), max))
                free = lambda a, b: not (i := bisect_left(starts, b)) or ends[i - 1] <= a
                spans += [(m.start(), 3, m.end()) for m in RUN.finditer(text) if m[0] in accepted and free(*m.span())]
            rows.append([{"start": a, "kind": k, "end": b} for a, k, b in sorted(spans)])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn("secrets", arrow_function(search, SPANS)(whole_text(text)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    return replace_spans(text, spans, lambda _: F.lit(mark))
