"""Mixing sources to target weights by budgets that run down a tree.

The leaves of the tree are groups of documents, such as a source within a language
within a domain.  Each node deals its token budget to its children by weight.  A
child that has fewer tokens than its share gives the rest to its siblings, and only
what none of them can take is lost to the nodes above, which were dealt no more than
all their leaves hold.  A leaf then takes the first documents of a seeded order until
its budget is spent; a budget of several times its size takes all of them that often.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import stored
from tillflow.sources.tables import read_table

_SLICES = 4096  # parts of a leaf's seeded order whose tokens are summed before single documents are looked at


def word_tokens(text: Column) -> Column:
    """The number of words of ``text``; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _weight(path: list[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    weight = F.lit(1.0)
    for names, value in weights.items():
        if len(names) == len(path):
            same = [F.col(c) == F.lit(name) for c, name in zip(path, names, strict=True)]
            weight = F.when(F.array_min(F.array(*same)), F.lit(float(value))).otherwise(weight)
    return weight


def _deal(nodes: DataFrame, parent: list[str], path: list[str]) -> DataFrame:
    """Deals each parent's ``budget`` to its ``nodes`` by ``weight``, none above its ``capacity``.

    Nodes are taken in order of capacity per weight; those before the first that can take its share are full."""
    by_need = Window.partitionBy(*parent or [F.lit(0)]).orderBy(
        F.asc_nulls_last(F.try_divide(F.col("capacity"), F.col("weight"))), *path
    )
    family = Window.partitionBy(*parent or [F.lit(0)])
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    later = by_need.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    nodes = nodes.select("*", (F.col("capacity") * F.sum("weight").over(later) <= F.col("weight") * left).alias("full"))
    spent = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    share = F.col("weight") * F.try_divide(F.col("budget") - spent, open_weight)
    dealt = F.when(F.col("full"), F.col("capacity")).otherwise(F.coalesce(share, F.lit(0.0)))
    return nodes.select(*path, dealt.alias("budget"))


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[tuple[str, ...], float]
) -> DataFrame:
    """Each leaf with its ``budget``, from ``leaves`` (the ``levels`` columns and a ``capacity``)."""
    path: list[str] = []
    dealt = None
    for level in levels:
        parent, path = path, [*path, level]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(path, weights))
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if dealt is None else nodes.join(dealt, parent)
        dealt = _deal(nodes, parent, path)
    return dealt


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    share: float,
    weights: Mapping[tuple[str, ...], float] | None = None,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents that a mixture takes: each as one column ``row``, with its ``path``, ``tokens`` and ``epoch``.

    ``levels`` names the tree's levels from the top and says how a document's value is found; null counts as a value
    of its own.  ``weights`` gives the target weight of tree nodes by the values on their path, 1 where unset.
    The budget is ``share`` of all tokens, and no document is taken more than ``max_epochs`` times.  The last
    document of a leaf may exceed its budget.  Documents without words cost nothing and go with their slice of the
    order.  Repeated rows are taken or left together, unless the budget ends between them.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    values = [F.coalesce(v.cast("string"), F.lit("(none)")).alias(n) for n, v in zip(names, levels.values(), strict=True)]
    rows = docs.select(
        F.struct("*").alias("row"), *values, word_tokens(F.col(text_column)).alias("tokens"), F.col(id_column).alias("id")
    )

    def order(epoch: Column) -> Column:
        """Each epoch has an order of its own, so that the part taken of it is not that of another one."""
        return F.xxhash64("id", F.lit(seed), epoch.cast("int"))

    def slice_of(epoch: Column) -> Column:
        return F.shiftrightunsigned(order(epoch), 52).cast("int")

    in_epochs = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"))
    slices = stored(
        in_epochs.groupBy(*names, "epoch", slice_of(F.col("epoch")).alias("slice")).agg(F.sum("tokens").alias("tokens"))
    )
    leaves = stored(slices.where("epoch = 0").groupBy(*names).agg(F.sum("tokens").alias("held")))
    total = leaves.agg(F.sum("held")).first()[0] or 0
    budgets = leaf_budgets(
        leaves.withColumn("capacity", F.col("held") * float(max_epochs)), names, share * total, weights or {}
    )
    whole = F.coalesce(F.floor(F.try_divide(F.col("budget") + 1e-6, F.col("held"))), F.lit(max_epochs))
    leaves = leaves.join(budgets, names).select(*names, "held", "budget", whole.cast("int").alias("whole"))
    leaves = leaves.withColumn("rest", F.col("budget") - F.col("held") * F.col("whole"))
    before = F.sum("tokens").over(Window.partitionBy(*names, "epoch").orderBy("slice")) - F.col("tokens")
    last = (
        slices.select("*", before.alias("before")).join(leaves, names).where("epoch = whole and before < rest")
        .groupBy(*names).agg(F.max(F.struct("slice", "before")).alias("last"))
    )
    plan = stored(leaves.join(last, names, "left").select(*names, "whole", "rest", "last.slice", "last.before").withColumnRenamed("slice", "last_slice"))
    rows = rows.join(plan, names).select(
        "*", order(F.col("whole")).alias("order"), slice_of(F.col("whole")).alias("slice")
    )
    so_far = F.sum("tokens").over(
        Window.partitionBy(*names).orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    )
    edge = (
        rows.where("slice = last_slice")
        .select("*", (so_far - F.col("tokens") + F.col("before")).alias("spent"))
        .where("spent < rest")
        .withColumn("epoch", F.col("whole"))
    )
    taken = F.col("whole") + F.coalesce((F.col("slice") < F.col("last_slice")).cast("int"), F.lit(0))
    full = rows.where(taken > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), taken - 1)))
    columns = ["row", F.array(*names).alias("path"), "tokens", "epoch"]
    return full.select(columns).union(edge.select(columns))


def source_tree() -> dict[str, Column]:
    """Domain, language and source.  A domain is a family of sources whose names differ in the last digit only."""
    return {"domain": F.regexp_replace("source", "[0-9]$", ""), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture of half of a folder's tokens with equal weight for each domain, language and source."""
    mixed = mix_sources(read_table(spark, folder, "documents"), source_tree(), share=0.5, max_epochs=2)
    return mixed.select("row.doc_id", "path", "tokens", "epoch")
