"""Mix sources to target weights: a token budget runs down a tree of weights, and each leaf takes the documents
that its share pays for, from seeded epochs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likecast.session import checkpointed

BUCKET_DOCS = 500
BROADCAST_LEAVES = 20_000


def count_words(text: str) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` over its children by ``weight``, none above its ``room``.

    Children are taken by rising room per weight. Each would get the rate that remains if all before it are
    full; the first that has more room than that sets the rate for itself and all that follow. So what full
    children cannot use goes to their siblings.
    """
    family = Window.partitionBy(*parent or [F.lit(0)])
    ordered = family.orderBy(F.col("room") / F.col("weight"), "node")
    left = F.col("budget") - F.coalesce(F.sum("room").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    open_rate = F.when(F.col("room") > F.col("rate") * F.col("weight"),
                       F.struct((F.col("room") / F.col("weight")).alias("ratio"), "node", "rate"))
    return (nodes.withColumn("rate", left / weights).withColumn("first", F.min(open_rate).over(family))
            .withColumn("budget", F.least("room", F.coalesce(F.col("first.rate") * F.col("weight"), F.col("room")))))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float,
                 epochs: int) -> DataFrame:
    """(levels..., words, budget): the words that every leaf of the tree should give.

    ``leaves`` has one row per leaf with its available ``words``, which it can give ``epochs`` times. Node
    weights come from ``weights[level][value]``, 1 where unnamed. A shortage is made up within the family first:
    a parent's budget stays with its children as long as they have room, and only what the whole family lacks
    passes to the parent's siblings.
    """
    if any(w <= 0 for named in weights.values() for w in named.values()):
        raise ValueError("weights must be above 0; filter a source out to leave it out")
    tree = leaves.withColumn("room", F.col("words") * float(epochs)).withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        parent, path = levels[:depth], levels[:depth + 1]
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = (tree.groupBy(*path).agg(F.first("budget").alias("budget"), F.sum("room").alias("room"))
                 .withColumn("weight", weight).withColumn("node", F.col(level)))
        tree = tree.drop("budget").join(_share(nodes, parent).select(*path, "budget"), path)
    return tree.select(*levels, "words", "budget")


def _joined(rows: DataFrame, leaves: DataFrame, names: list[str], count: int) -> DataFrame:
    """Rows with their leaf's values. The leaf table is broadcast while it is small, and joined by key beyond."""
    return rows.join(F.broadcast(leaves) if count <= BROADCAST_LEAVES else leaves, names)


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = 1.0,
        epochs: int = 4, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` mixed to target weights, with ``epoch``: how often the same row was taken before.

    ``levels`` names the levels of the tree from the root, each with the column that gives it (null: the empty
    name); ``weights[level][value]`` are the target weights among siblings. The budget is ``share`` of all words
    in ``docs``. Every leaf takes whole epochs of its documents while its budget lasts, then a prefix of one more
    epoch in a seeded order: the documents that begin within the budget. No leaf gives more than ``epochs``
    epochs. Empty texts cost nothing, and a leaf without any word gives nothing. Repeated keys fall together in
    the seeded order and are taken together. An ``epoch`` column in ``docs`` is replaced.

    The end of each prefix is found in two steps, first among buckets of the seeded order, then among the rows of
    one bucket, and only that end joins the documents. So a leaf with most of the rows spreads over all tasks, and
    no text is shuffled.
    """
    names = [f"_mix{i}" for i in range(len(levels))]
    placed = {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values())}
    slim = checkpointed(docs.select(F.xxhash64(F.lit(seed), F.col(key).cast("string")).alias("id"),
                                    *[c.alias(n) for n, c in placed.items()], count_words(text).alias("words")))
    leaves = checkpointed(slim.groupBy(*names).agg(F.sum("words").cast("double").alias("words"),
                                                   F.count("*").alias("docs")).where("words > 0"))
    size = leaves.agg(F.sum("words").alias("words"), F.sum("docs").alias("docs"), F.count("*").alias("leaves")).first()
    budgets = leaf_budgets(leaves.drop("docs"), names, {n: weights.get(x, {}) for n, x in zip(names, levels)},
                           share * (size["words"] or 0.0), epochs)
    full = F.floor(F.col("budget") / F.col("words"))
    budgets = checkpointed(budgets.select(*names, full.alias("full"), (F.col("budget") - full * F.col("words")).alias("rest")))

    buckets = max(1, (size["docs"] or 0) // BUCKET_DOCS)
    order = F.xxhash64("id", "full")
    drawn = _joined(slim, budgets, names, size["leaves"]).select(
        *names, "rest", "words", order.alias("order"),
        F.floor((order / F.lit(2.0 ** 64) + 0.5) * buckets).alias("bucket"))
    running = Window.partitionBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum("words").over(running.orderBy("bucket")), F.lit(0))
    last = (drawn.groupBy(*names, "rest", "bucket").agg(F.sum("words").alias("words")).withColumn("begins", begins)
            .where("begins < rest").groupBy(*names).agg(F.max(F.struct("bucket", "begins")).alias("last"))
            .select(*names, F.col("last.bucket").alias("last_bucket"), "last.begins"))
    begins = F.col("begins") + F.coalesce(F.sum("words").over(running.orderBy("order")), F.lit(0))
    ends = (_joined(drawn, checkpointed(last), names, size["leaves"]).where("bucket = last_bucket")
            .groupBy(*names, "rest", "begins", "order").agg(F.sum("words").alias("words"))
            .withColumn("at", begins).where("at < rest").groupBy(*names).agg(F.max("order").alias("end")))
    plan = checkpointed(budgets.join(ends, names, "left").select(*names, "full", F.col("end").alias("_mix_end")))

    again = F.xxhash64(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.col("_mix_full"))
    times = F.col("_mix_full") + F.when(again <= F.col("_mix_end"), 1).otherwise(0)
    kept = [c for c in docs.columns if c != "epoch"]
    return (_joined(docs.drop("epoch").withColumns(placed), plan.withColumnRenamed("full", "_mix_full"), names, size["leaves"])
            .withColumn("_mix_times", times).where("_mix_times > 0")
            .select(*kept, F.explode(F.sequence(F.lit(0), F.col("_mix_times").cast("int") - 1)).alias("epoch")))
