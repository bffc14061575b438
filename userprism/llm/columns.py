"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a dataset folder, such as ``documents`` or ``embeddings``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def arrow_function(function: Callable, result: str) -> Callable[..., Column]:
    """An Arrow function over whole columns, run once per row.

    Spark may repeat a deterministic Python function when a later filter reads its
    result; marked as nondeterministic, it stays in one place of the plan.
    """
    return F.arrow_udf(function, result).asNondeterministic()


def whole_text(text: str) -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def uniform(*parts: Column | str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on the parts and the seed alone, so reruns agree."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def replace_spans(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """The text with every span (``start``, exclusive ``end``) replaced by its ``mark``; of overlapping ones the first has its mark.

    ``spans`` must be in order of their starts.
    """
    begin = F.struct(F.array().cast("array<string>").alias("done"), F.lit(0).alias("at"))

    def step(so_far: Column, x: Column) -> Column:
        before = F.substr(text, so_far["at"] + 1, x["start"] - so_far["at"])
        done = F.when(x["start"] >= so_far["at"], F.concat(so_far["done"], F.array(before, mark(x)))).otherwise(so_far["done"])
        return F.struct(done.alias("done"), F.greatest(so_far["at"], x["end"]).alias("at"))

    rest = lambda end: F.concat(F.array_join(end["done"], ""), F.substr(text, end["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)


def span_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as comma-joined ``kind:start:end``; a span's ``kind`` is its number in ``kinds``."""
    name = lambda x: F.element_at(F.array(*map(F.lit, kinds)), x["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")
