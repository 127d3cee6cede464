"""Each operator over the tables of a folder, with its results as one row per document."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    language,
    licenses,
    mixing,
    near_dedup,
    personal_data,
    quality,
    repeated_passages,
    source_audit,
    token_files,
    vector_codes,
)
from clickmart.llm.sampling import fold
from clickmart.llm.storage import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources takes of every document."""
    return mixing.mix_amounts(table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, by text without white space."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    return token_files.token_files(table(spark, folder, "documents"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def _span_text(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    part = lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["stop"])
    return F.array_join(F.transform(spans, part), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("certain", lambda s: s["place"] == k)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)),
        F.sha2(_span_text(F.col("certain")).cast("binary"), 256).alias("base_sha256"),
        _span_text(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out from training."""
    documents = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    network = language.fit_language(documents.where(~held_out))
    return language.predict_language(
        documents, network, {"doc_id": F.col("doc_id"), "held_out": F.coalesce(held_out, F.lit(False))}
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages that occur elsewhere."""
    found = repeated_passages.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.NearestVotes | None:
    """A model that learns from four fifths of the labels."""
    return quality.fit_quality(documents, labels.where(fold(F.col("doc_id"), 5) != 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out from training."""
    documents = table(spark, folder, "documents")
    model = quality_model(documents, table(spark, folder, "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = quality.score_quality(documents, model, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.license_notices(table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    vectors = table(spark, folder, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    columns = {"vec_id": F.col("vec_id"), "label": F.col("label")}
    coded = stored(vector_codes.encode_vectors(vectors, books, columns), "codes")
    errors = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "errors")
    digits = ",".join(map(str, books.ravel().tolist())) if books is not None else ""
    same = coded["label"].eqNullSafe(errors["label"])
    return coded.join(errors, same).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(digits.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of every source of a language lie from those of the others and of the language."""
    return source_audit.source_divergence(table(spark, folder, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation in the chat format, summed up as it reads back from there."""
    found = chat_format.format_conversations(conversations)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "conv_id",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat_format.learned_texts(F.col("formatted"), F.col("loss_mask")), "").alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(turns, "")).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        "formatted_chars",
    )
