"""Document fingerprints from spot signatures: a common word (the anchor) with the chain of content words that
follows it. Running text has many anchors, while menus, tables and other page furniture have few."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likecast.operators.components import connected_components
from likecast.session import checkpointed, free_shuffles, stored

#: Common words of English, German, French and Spanish.
ANCHORS = ("a an and are for in is of on that the this to was with "
           "auf das dem den der die ein eine für ist mit nicht sich und von zu "
           "au avec dans de des du est et la le les pour que qui sur un une "
           "como del el en las lo los no para por se su una y").split()


def signatures(text: Column | str, chain: int = 2, anchors: list[str] = ANCHORS) -> Column:
    """The sorted set of a whole text's spot signatures, as an ARRAY<BIGINT> of hashes.

    Words are runs of letters and digits in lower case. A signature is an anchor with the next ``chain`` words
    that are no anchors themselves, however far they are. A text without any signature, such as a very short one, has
    a single one made of all its words; null counts as empty.
    """
    text = F.col(text) if isinstance(text, str) else text
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))

    def spots(words: Column, content: Column) -> Column:
        """Per content word that starts a chain, the hashes of the anchors between the content word before and it."""
        def ending(first: Column, i: Column) -> Column:
            before = F.coalesce(F.get(content, i - 1)["at"], F.lit(-1))
            following = F.slice(content, i + 1, chain)["word"]
            return F.transform(F.slice(words, before + 2, first["at"] - before - 1), lambda anchor: F.xxhash64(anchor, following))
        return F.flatten(F.transform(F.slice(content, 1, F.greatest(F.size(content) - chain + 1, F.lit(0))), ending))

    placed = lambda words: F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("at")))
    hashed = _once(F.split(plain, " "), lambda words: _once(
        F.filter(placed(words), lambda w: ~w["word"].isin(anchors)), lambda content: spots(words, content)))
    hashed = F.array_sort(F.array_distinct(hashed))
    return _once(hashed, lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(plain))))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(found: Column | str) -> Column:
    """Signatures as a string of sixteen hexadecimal digits each; equal texts have equal strings."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column | str, b: Column | str, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 where their sizes alone keep it below ``least``."""
    shared = F.size(F.array_intersect(a, b))
    sizes = F.size(a) + F.size(b)
    return F.when(F.least(F.size(a), F.size(b)) < least * F.greatest(F.size(a), F.size(b)), 0.0).otherwise(
        shared / (sizes - shared))


def set_name(found: Column | str) -> Column:
    """A 128-bit name of a signature set, as a STRUCT of two hashes; equal sets have equal names."""
    return F.struct(F.xxhash64(found).alias("a"), F.xxhash64(F.lit(1), found).alias("b"))


#: Sets are compared where they have a looked-up signature and a partition in common.
MEETING = ["spot", "partition"]
#: A set's sketch has this many words of 64 bits.
SKETCH_WORDS = 4


def _sketch(found: Column) -> Column:
    """An ARRAY<BIGINT> of bits, each set if an odd number of signatures fall on it.

    Two sketches differ in no more bits than the sets differ in signatures.
    """
    def word(i: int) -> Column:
        bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
        return F.aggregate(found, F.lit(0).cast("long"), lambda bits, h: F.when(
            F.pmod(F.shiftright(h, 6), F.lit(SKETCH_WORDS)) == i, bits.bitwiseXOR(bit(h))).otherwise(bits))
    return F.array(*map(word, range(SKETCH_WORDS)))


def _lookups(sets: DataFrame, least: float) -> DataFrame:
    """(node, size, sketch, at, spot, partition, home): the signatures by which every set is looked up.

    A set's signatures are ordered from the rarest. Two similar sets share one among the first few of both, so only
    these are looked up, and of these only the ones that another set has too. ``at`` is the place in that order.
    Sets are partitioned by size, so that similar ones are in the same partition or in neighbouring ones; each is
    also a guest (not ``home``) in the partition above its own.
    """
    # Counting and joining read one shuffle, as both need the same rows and columns of it. A signature has one row per
    # different set at most.
    spread = sets.where("node is not null").select("node", F.explode("found").alias("spot")).repartition("spot")
    counts = (spread.groupBy("spot").agg(F.count("*").alias("count"), F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("spot", "count"))
    shared = (spread.join(counts, "spot").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("count", "spot"))).alias("shared"))
              .join(sets.select("node", F.size("found").alias("size"), _sketch(F.col("found")).alias("sketch")), "node"))
    alone, size = F.col("size") - F.size("shared"), F.col("size")
    looked_up = F.greatest(size - F.ceil(size * least - 1e-9).cast("int") + 1 - alone, F.lit(0))
    # A little more than the ratio of similar sizes, so that rounding never parts them by two partitions.
    step = math.log(1 / least) * 1.0001 if least < 1 else 1.0
    partition = F.floor(F.log(size.cast("double")) / step)
    return (shared.select("node", "size", "sketch", alone.alias("alone"), partition.alias("own"),
                          F.posexplode(F.slice("shared", F.lit(1), looked_up)).alias("place", "entry"))
            .select("node", "size", "sketch", (F.col("alone") + F.col("place")).alias("at"), "entry.spot", F.inline(F.array(
                F.struct(F.col("own").alias("partition"), F.lit(True).alias("home")),
                F.struct((F.col("own") + 1).alias("partition"), F.lit(False).alias("home"))))))


def _may_link(least: float) -> Column:
    """Whether two sets that meet can be ``least`` alike, by their sizes, their sketches, and the places of the
    signature where they meet, if it is the first that both have."""
    size, other = F.col("size"), F.col("other.size")
    differing = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other.sketch")[i])) for i in range(SKETCH_WORDS))
    rest = F.least(size - F.col("at"), other - F.col("other.at"))
    shared = (size + other) * least / (1 + least) - 1e-9
    return (rest >= shared) & (size + other - differing >= 2 * shared)


def _similar(lookups: DataFrame, others: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(a, b): the sets in ``lookups`` and ``others`` that meet, are in different parts and are ``least`` alike.

    The sets themselves are fetched once per pair that sizes and sketches leave.
    """
    others = others.select(*MEETING, F.struct("node", "size", "sketch", "at", "home", "part").alias("other"))
    found = (lookups.join(others, MEETING).where("part != other.part and (home or other.home)").where(_may_link(least))
             .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct())
    one, two = (sets.select(F.col("node").alias(x), F.col("found").alias(f"found_{x}")) for x in "ab")
    links = checkpointed(found.join(one, "a").join(two, "b").where(likeness("found_a", "found_b", least) >= least).select("a", "b"))
    free_shuffles(sets.sparkSession)
    return links


def _parts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with ``part``, the smallest node that each reaches over ``links``."""
    parts = connected_components(links, "a", "b").select(F.col("node").alias("_node"), "component")
    return checkpointed(nodes.join(parts, F.col("node") == F.col("_node"), "left")
                        .select(*nodes.columns, F.coalesce("component", "node").alias("part")))


def different_sets(signed: DataFrame) -> DataFrame:
    """(name, first, found, node): the different signature sets in ``signed``, which has ``id`` and ``found``.

    ``first`` is the smallest id that has the set. The sets are written, so ``signed`` is read only once.
    """
    sets = stored(signed.groupBy(set_name("found").alias("name")).agg(F.min("id").alias("first"), F.any_value("found").alias("found"))
                  .withColumn("node", F.monotonically_increasing_id()), "spot_sets")
    free_shuffles(signed.sparkSession)
    return sets


def linked_sets(signed: DataFrame, least: float = 0.8, pivots: int = 32, turns: int = 2) -> DataFrame:
    """(name, component_id) for every different signature set in ``signed``, which has ``id`` and ``found``."""
    return link_sets(different_sets(signed), least, pivots, turns)


def link_sets(sets: DataFrame, least: float = 0.8, pivots: int = 32, turns: int = 2) -> DataFrame:
    """(name, component_id) for every one of ``sets``, as ``different_sets`` gives them.

    Sets link when they are at least ``least`` alike; ``component_id`` is the smallest id reachable over links.
    Sets that meet at a signature are first compared with up to ``pivots`` of them, in each of ``turns`` turns with
    others. That joins nearly all of a large group of near copies at a cost that grows with its size. The last pass
    compares every two sets that still are in different parts, so no component is missed.
    """
    lookups = stored(_lookups(sets, least), "spot_lookups")
    free_shuffles(sets.sparkSession)
    links, placed = [], lookups.withColumn("part", F.col("node"))
    for turn in range(turns):
        order = F.xxhash64("node", F.lit(turn))
        chosen = (placed.where("home").groupBy(*MEETING, F.pmod(order, F.lit(pivots)))
                  .agg(F.min_by(F.struct(*[c for c in placed.columns if c not in MEETING]), order).alias("pivot")).select(*MEETING, "pivot.*"))
        links.append(_similar(placed, chosen, sets, least))
        placed = _parts(lookups, reduce(DataFrame.union, links))

    heads = placed.where("home").groupBy(*MEETING).agg(F.min("part").alias("head_part"))
    apart = placed.join(heads, MEETING).where("part != head_part").drop("head_part")
    links.append(_similar(apart, placed, sets, least))
    whole = _parts(sets.select("name", "first", "node"), reduce(DataFrame.union, links))
    return whole.join(whole.groupBy("part").agg(F.min("first").alias("component_id")), "part").select("name", "component_id")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """(key, component_id) for every row: documents link when their signature sets are at least ``least`` alike.

    ``component_id`` is the smallest key reachable over links. Null texts are empty and link with each other;
    repeated keys keep their rows, and very long texts are compared whole. No documents give no rows.
    """
    signed = docs.select(F.col(key).alias("id"), signatures(text).alias("found"))
    return (signed.select("id", set_name("found").alias("name")).join(linked_sets(signed, least), "name", "left")
            .select(F.col("id").alias(key), "component_id"))
