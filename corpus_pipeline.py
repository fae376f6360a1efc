"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, base) and returns a DataFrame. Its result is written as Parquet and read again
as the next stage's documents, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.llm import grades, jobs, language, mixing, packing, simhash
from likecast.llm.words import keep_batches_small
from likecast.session import checkpointed, new_run_dir
from likecast.sources.tables import read_table


#: A document stays if its likeliest language has at least this share of the probability.
SURE_LANGUAGE = 0.9


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose language is clear, with ``lang`` set to it, so later stages don't depend on given labels.

    Texts that fit no learned language better than the others go, such as those in another script, and so do texts
    without any letter, null texts included. Without any labelled document no language is known and none stays.
    """
    keep_batches_small(spark)
    model = language.fit_language_model(docs)
    # The one-element explode keeps the filter from running the detection a second time.
    found = docs.select(F.struct("*").alias("row"), F.explode(F.array(language.detect("text", model))).alias("found"))
    sure = (F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= SURE_LANGUAGE)
    return found.where(sure).select(*[F.col("found.lang").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are more likely than not to get the top grade: good quality and not toxic."""
    keep_batches_small(spark)
    model = grades.fit_grades(docs, jobs.quality_ratings(spark, base))
    return docs.where(grades.rate("text", model)["top"] >= 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of every near-duplicate group: the one with the smallest id, or any if no row has one.

    Rows are told apart by a hash of all their columns, so an id may repeat or be missing. Of rows that are equal
    in every column, one stays.
    """
    keep_batches_small(spark)
    marked = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = simhash.near_duplicates(marked, key="_row").select("_row", "component_id").distinct()
    rows = checkpointed(marked.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times")).join(groups, "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = rows.groupBy("component_id").agg(first).select("first._row")
    left = marked.join(rows.join(kept, "_row", "left_anti").select("_row"), "_row", "left_anti")
    equal = rows.where("times > 1").select("_row")
    if not equal.isEmpty():
        left = left.join(equal, "_row", "left_anti").unionByName(left.join(equal, "_row", "left_semi").dropDuplicates(["_row"]))
    return left.select(*docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents in the target mix of domains, languages and sources; a scarce source's rows may repeat."""
    return mixing.mix(docs, jobs.mix_levels(), jobs.MIX_WEIGHTS).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces with their place in the training sequences."""
    keep_batches_small(spark)
    pieces = packing.token_pieces(docs, jobs.tokenizer_file())
    return packing.pack(pieces, ["doc_id", "start"], packing.group_count(docs, group_chars=4_000_000))


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("source mix", target_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; every result is kept below the shared folder."""
    folder, docs = new_run_dir(spark, "corpus_pipeline"), read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base).write.parquet(f"{folder}/stage{number}")
        docs = spark.read.parquet(f"{folder}/stage{number}")
    return docs
