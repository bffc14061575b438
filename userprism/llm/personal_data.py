"""Personal data in texts: exact patterns, and look-alikes judged by boosted trees.

Addresses, network addresses, card and phone numbers are first found by fixed rules. A
rule misses what touches something else, such as a phone number with another number right
behind it. So generous patterns propose further spans, which may overlap. Boosted trees,
trained on proposals that a rule confirmed or not, judge their format and surroundings; each
kind's threshold is set so that nearly all it lets through is personal data.

All of it is built-in functions: the trees become expressions, and a text's spans are
found, judged and merged within its own row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userprism.llm.columns import replace_spans, whole_text
from userprism.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and looking behind keep long runs from being tried from every character.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": r"(?<![^\s@<>,;:])[^\s@<>,;:]++@[^\s@<>,;:]*[^\s@<>,;:.!?]",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|(?<![0-9])[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
}


def places(text: Column, pattern: str, near: int = 12) -> Column:
    """``start``, ``end``, ``value`` and up to ``near`` characters ``before`` of every match, in order.

    The pattern must not match empty text. The lengths of matches and of what lies between
    them are summed by doubling steps, so a text with very many matches is no harder.
    """

    def piece(value: Column, between: Column) -> Column:
        width = F.length(value)
        return F.struct((F.length(between) + width).alias("end"), width.alias("width"), value.alias("value"), F.right(between, F.lit(near)).alias("before"))

    pieces = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), piece)

    def add_up(ends: Column, step: Column) -> Column:
        back = F.pow(F.lit(2), step).cast("int")
        earlier = lambda i: F.when(i >= back, F.get(ends, i - back)["end"]).otherwise(0)
        moved = F.transform(ends, lambda x, i: F.struct((x["end"] + earlier(i)).alias("end"), *(x[c].alias(c) for c in ("width", "value", "before"))))
        return F.when(F.size(ends) > back, moved).otherwise(ends)

    ends = F.aggregate(F.sequence(F.lit(0), F.lit(30)), F.filter(pieces, lambda x: x["value"].isNotNull()), add_up)
    return F.transform(ends, lambda x: F.struct((x["end"] - x["width"]).alias("start"), *(x[c].alias(c) for c in ("end", "value", "before"))))


def digits(value: Column) -> Column:
    """The value's digits alone."""
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits ends in the right check digit; null for an empty one."""
    backwards = F.transform(F.split(F.reverse(number), ""), lambda x: x.try_cast("int"))
    doubled = F.transform(backwards, lambda x, i: F.when(i % 2 == 0, x).when(x > 4, 2 * x - 9).otherwise(2 * x))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def confirmed(kind: str, value: Column) -> Column:
    """Whether a match of the kind's rule is personal data."""
    count = F.length(digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3) & (part.try_cast("int") <= 255))
    if kind == "card":
        return F.when(count.between(13, 19), luhn(digits(value))).otherwise(False)
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def rule_spans(text: Column) -> Column:
    """``kind`` (its number in ``KINDS``), ``start`` and ``end`` of all that the rules confirm, by kind and place."""

    def of_kind(i: int, kind: str) -> Column:
        right = F.filter(places(text, RULES[kind]), lambda x: confirmed(kind, x["value"]))
        return F.transform(right, lambda x: F.struct(F.lit(i).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    return F.concat(*(of_kind(i, kind) for i, kind in enumerate(KINDS)))


def features(kind: int, value: Column, before: Column) -> Column:
    """What the trees see of a proposal: its format, and the characters before it."""
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    numbers = F.split(apart := F.regexp_replace(value, "[^0-9]+", " "), " ")
    return F.array(*(x.cast("double") for x in (
        F.lit(kind), F.length(value), count("[0-9]"), count("[A-Za-z]"), count(r"\."), count("[ -]"), count("[()]"),
        value.startswith("+"), F.size(numbers), F.array_max(F.transform(numbers, F.length)),
        F.forall(numbers, lambda x: (F.length(x) < 4) & (F.coalesce(x.try_cast("int"), F.lit(0)) < 256)),
        F.coalesce(F.when(F.length(apart) < 30, luhn(digits(value))), F.lit(False)),
        value.rlike(r"@[^.@]+\.[A-Za-z]{2,}$"), before.rlike(r"[\w.@+-]$"),
        before.rlike(r"(?i)(mail|phone|tel|call|card|address|contact|ip)\W{0,3}$"),
    )))


def _tree(node, x: Column) -> Column:
    """A fitted tree's value for an array of features."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(node.prediction())
    split = node.split()
    return F.when(F.get(x, F.lit(split.featureIndex())) <= split.threshold(), _tree(node.leftChild(), x)).otherwise(_tree(node.rightChild(), x))


class SpanJudge:
    """Boosted trees and, for each kind, the least score of a span that counts as personal data."""

    def __init__(self, trees: list, weights: list[float], thresholds: dict[int, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, x: Column) -> Column:
        """Half the log odds that a proposal with these features is personal data."""
        return reduce(Column.__add__, (_tree(t, x) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0))

    def accepted(self, text: Column) -> list[Column]:
        """For each kind, the places of all proposals that count as personal data, as one number each."""

        def of_kind(i: int, kind: str) -> Column:
            good = lambda x: self.score(features(i, x["value"], x["before"])) >= self.thresholds[i]
            return F.transform(F.filter(places(text, PROPOSALS[kind]), good), _place)

        return [of_kind(i, kind) if i in self.thresholds else F.array().cast("array<long>") for i, kind in enumerate(KINDS)]


def _place(x: Column) -> Column:
    """A span's start and end as one number: arrays of numbers are compared by hash, those of structs in pairs."""
    return x["start"].cast("long") * (1 << 31) + x["end"]


def learn_spans(docs: DataFrame, text: str = "text", precision: float = 0.97, rounds: int = 12) -> SpanJudge:
    """Trees trained on all proposals, those that a rule confirms and the others.

    A proposal is confirmed if its kind's rule fits it when it stands alone. Proposals that
    look the same to the trees are counted and weigh as many; both sides weigh the same in
    all. Each kind's threshold is the lowest at which ``precision`` of all accepted proposals
    are confirmed. Without proposals of both sides nothing is learnt and nothing accepted.
    """

    def of_kind(i: int, kind: str) -> Column:
        alone = lambda v: v.rlike(f"^(?:{RULES[kind]})$") & confirmed(kind, v)
        return F.transform(places(F.col("text"), PROPOSALS[kind]), lambda x: F.struct(
            F.lit(i).alias("kind"), alone(x["value"]).cast("int").alias("label"), features(i, x["value"], x["before"]).alias("features"),
        ))

    whole = docs.select(whole_text(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    each = whole.select(F.explode(F.concat(*(of_kind(i, kind) for i, kind in enumerate(KINDS)))).alias("x"))
    alike = materialize(each.groupBy("x.kind", "x.label", "x.features").agg(F.count("*").alias("n")), "span-proposals")
    counts = {row["label"]: row["n"] for row in alike.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(counts) < 2:
        return SpanJudge([], [], {})
    weight = F.col("n") * F.when(F.col("label") == 1, sum(counts.values()) / counts[1]).otherwise(sum(counts.values()) / counts[0])
    fitted = alike.select("label", weight.alias("weight"), array_to_vector("features").alias("features"))
    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=rounds, maxDepth=3, seed=1).fit(fitted)
    judge = SpanJudge([t._call_java("rootNode") for t in model.trees], list(model.treeWeights), {})
    scored = alike.select("kind", "label", "n", F.round(judge.score(F.col("features")), 3).alias("score"))
    by_score = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all")).collect()
    for kind in range(len(KINDS)):
        right = total = 0
        for row in sorted((r for r in by_score if r["kind"] == kind), key=lambda r: -r["score"]):
            right += row["right"]
            total += row["all"]
            if right and right >= precision * total:
                judge.thresholds[kind] = row["score"] - 0.0005
    return judge


def find_personal_data(docs: DataFrame, judge: SpanJudge, text: str = "text") -> DataFrame:
    """``docs`` with ``sure`` and ``added``: spans that the rules confirm, and further ones that the trees accept.

    Both are arrays of ``kind`` (its number in ``KINDS``), ``start`` and ``end``, by kind and place;
    places count code points, ends are exclusive. Whole texts are searched; a null text is
    empty and has none. Added spans overlap no confirmed one. Columns of the two names are
    replaced; all others and repeated rows stay.
    """
    value = whole_text(text)
    worth = value.rlike("[0-9@]")
    found = docs.withColumn("sure", F.when(worth, rule_spans(value)).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int>>")))
    known = F.transform("sure", _place)

    def fresh(i: int, accepted: Column) -> Column:
        new = F.array_except(F.when(worth, accepted).otherwise(F.array().cast("array<long>")), known)
        return F.transform(new, lambda x: F.struct(F.lit(i).alias("kind"), F.shiftright(x, 31).cast("int").alias("start"), (x % (1 << 31)).cast("int").alias("end")))

    apart = lambda x: ~F.exists("sure", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    return found.withColumn("added", F.filter(F.concat(*(fresh(i, a) for i, a in enumerate(judge.accepted(value)))), apart))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets."""
    by_place = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return replace_spans(text, by_place, lambda x: F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), F.lit("]")))
