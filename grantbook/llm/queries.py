"""Corpus queries that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.llm.frames import to_utf8_bytes
from grantbook.llm.infilling.transformation import fill_in_middle, restore_text
from grantbook.llm.language.identification import (
    train_language_model,
    identify_languages,
)
from grantbook.llm.mixing import cycling_weights, plan_mix
from grantbook.llm.near_copies.embeddings import link_similar_vectors
from grantbook.llm.near_copies.simhash import group_near_copies
from grantbook.llm.quality import REPEATED_PHRASES, TOO_SHORT, evaluate_quality
from grantbook.llm.repeats.removal import remove_repeats
from grantbook.llm.scoring.likelihood import fit_text_model, score_texts
from grantbook.llm.tokens.counting import count_tokens
from grantbook.llm.tokens.encoding import encode_and_decode
from grantbook.llm.tokens.vocabulary import Vocabulary
from grantbook.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_REPEATS = 2
MIN_COSINE = 0.98
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
REPEAT_BYTES = 50
CONTEXT_TOKENS = 4096
INFILLED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
INFILLING_SEED = 1
CONTEXT_BYTES = 4
COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_VOCABULARY = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, falling back to the TOKENIZER_DIR env variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    mix_plan = plan_mix(
        read_documents(spark, data_dir),
        cycling_weights(SOURCE_WEIGHTS),
        MIX_SCALE,
        MAX_REPEATS,
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep per cluster."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    linked = link_similar_vectors(embeddings, MIN_COSINE, label_col="label")
    return linked.select("vec_id", "n_links", "component_id", "kept")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the model's context window."""
    counted = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    )
    return counted.select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document id in its near-duplicate cluster."""
    clusters = group_near_copies(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return clusters.selectExpr(
        "id AS doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and the decoded text."""
    vocabulary = Vocabulary(tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir))
    encoded = encode_and_decode(
        read_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    return token_checksums(encoded).drop("token_ids")


def token_checksums(encoded: DataFrame) -> DataFrame:
    """Return each encoded document's token ids, token count, and checksums for verifying a copy."""
    return encoded.selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a checksum of the remaining bytes."""
    return remove_repeats(read_documents(spark, data_dir), REPEAT_BYTES).select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier with a 25% holdout and predict the language of every document."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", "crc32(CAST(doc_id AS string)) % 4 <=> 2 AS held_out"
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics, whether it fails on those alone, and whether it passes all rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_documents(spark, data_dir), report=metric_cols)
    base_failed = TOO_SHORT.rejects(evaluated) | REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with checksums of the example and the restored text."""
    examples = fill_in_middle(
        read_documents(spark, data_dir),
        "code_point",
        INFILLED_PERCENT,
        SUFFIX_FIRST_PERCENT,
        INFILLING_SEED,
    )
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("example"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a text model with a 20% holdout and score the likelihood of every document."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 5 <=> 1")
    model = fit_text_model(docs.where(~held_out), CONTEXT_BYTES)
    scores = score_texts(docs, model).withColumnRenamed("id", "doc_id")
    return scores.select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        F.lit(model.words.n_items).cast("long").alias("train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )
