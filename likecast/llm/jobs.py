"""The jobs over a dataset folder, (spark, folder) -> DataFrame, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.llm import (
    alignment, dialogues, grades, interpolation, language, mixing, packing, passages, phrases, simhash, vectors, warc,
)
from likecast.llm.words import id_class, keep_batches_small
from likecast.session import new_run_dir
from likecast.sources.tables import read_table

#: Families of sources, by what they were collected from, with the share of words that each should get.
DOMAINS = {"web": [f"src{i}" for i in range(0, 20, 2)], "reference": [f"src{i}" for i in range(1, 20, 2)]}
#: Sources and languages that are not listed share the small weight of "other".
MIX_WEIGHTS = {"domain": {"web": 0.6, "reference": 0.4, "other": 0.05},
               "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "other": 0.05}}


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_ratings(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, grade): one point for good quality and one for a text that is not toxic."""
    return read_table(spark, base, "labels").select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def quality_grades(spark: SparkSession, base: str) -> DataFrame:
    """Every document's expected grade (0 to 2), its probability of the top grade, and whether it is kept."""
    docs = read_table(spark, base, "documents")
    model = grades.fit_grades(docs, quality_ratings(spark, base))
    return (docs.select("doc_id", grades.rate("text", model).alias("rated"))
            .select("doc_id", F.col("rated.grade").alias("expected_grade"), F.col("rated.top").alias("top_probability"),
                    (F.col("rated.top") >= 0.5).alias("kept")))


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate component that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the packed training sequences."""
    docs = read_table(spark, base, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file())
    slim = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(slim, ["doc_id", "start"], packing.group_count(docs))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, base, "documents")
    held_out = id_class("doc_id", 4) == 2
    model = language.fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.detect("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def mix_levels() -> dict[str, Column]:
    """The levels of the source tree: domain, language, source."""
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    lang = F.when(F.col("lang").isin(list(MIX_WEIGHTS["lang"])), F.col("lang")).otherwise("other")
    return {"domain": domain, "lang": lang, "source": F.col("source")}


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The documents taken, and how often, to bring domains, languages and sources to their target weights."""
    levels = mix_levels()
    mixed = mixing.mix(read_table(spark, base, "documents"), levels, MIX_WEIGHTS)
    return mixed.select("doc_id", levels["domain"].alias("domain"), "lang", "source",
                        mixing.count_words("text").alias("words"), "epoch")


def speaker_rotations(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation rendered once per participant, with the spans to train on."""
    return dialogues.rotated_dialogues(read_table(spark, base, "conversations"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages into WARC archives below the shared folder and list the records as read back."""
    folder = new_run_dir(spark, "archive")
    records = warc.read_records(warc.write_archive(read_table(spark, base, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def vector_components(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's number of near-duplicates and the component that it belongs to."""
    return vectors.near_duplicates(read_table(spark, base, "embeddings"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability under an interpolated model, and under add-one word frequencies.

    One class in seven is held out of training, so the model can be judged on unseen texts.
    """
    return interpolation.score_texts(read_table(spark, base, "documents"), id_class("doc_id", 7) == 2)


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of every language whose words keep together best."""
    keep_batches_small(spark)
    return phrases.collocations(read_table(spark, base, "documents"))


def tokenizer_alignments(spark: SparkSession, base: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cut every document, and how usual its token pairs are."""
    keep_batches_small(spark)
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                  os.path.join(folder, "piece_bpe_32k.model"))


def deduplicated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document stands in an earlier one too, and a digest of what is left."""
    keep_batches_small(spark)
    clean = passages.without_repeats(read_table(spark, base, "documents"))
    return clean.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
