"""Text corpus pipeline: language filtering, near-deduplication, substring deduplication, source mixing, tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
        [--work-dir DIR] [--language-model DIR]

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve their input columns. No stage modifies the session configuration.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook import build_session
from grantbook.llm import queries
from grantbook.llm.language.identification import (
    LanguageModel,
    train_language_model,
    filter_by_language_score,
)
from grantbook.llm.mixing import cycling_weights, mix_sources
from grantbook.llm.near_copies.simhash import drop_near_duplicates
from grantbook.llm.repeats.removal import strip_repeated_spans
from grantbook.llm.sessions import with_tuned_session
from grantbook.llm.stages import run_stages
from grantbook.llm.tokens.encoding import encode_and_decode
from grantbook.llm.tokens.vocabulary import Vocabulary

# Config key for the path of a pretrained language ID model, for use with unlabeled corpora.
LANGUAGE_MODEL_CONF = "spark.grantbook.languageModel"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text is null, has no letters or is not mostly in a known language.

    Uses the pretrained model from the session config if set, and otherwise trains one on the ``lang`` labels.
    A null or incorrect ``lang`` does not cause a row to be dropped. If the column is missing or has too few
    labels, every text containing a letter is kept.

    Long texts are scored in full, ties go to the language that sorts first, and duplicate rows get the same result.
    Empty input yields empty output. Extra columns are preserved regardless of their names.
    """
    docs = with_tuned_session(docs)
    model_path = spark.conf.get(LANGUAGE_MODEL_CONF, None)
    labeled_df = (
        docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None))
    )
    return filter_by_language_score(
        docs,
        (
            LanguageModel.load(spark, model_path)
            if model_path
            else train_language_model(labeled_df)
        ),
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest ID in each cluster.

    Null IDs sort last, and ties on ID are broken by text hash. Null, empty and blank texts count as duplicates
    of each other. Long texts are fingerprinted in full. Empty input yields empty output. Extra columns are
    preserved regardless of their names.
    """
    return drop_near_duplicates(
        with_tuned_session(docs), queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove any text span that also occurs in a document with a lower ID, and drop documents left empty.

    Rows with a null ID or with null or empty text are unchanged. Rows sharing an ID, including duplicate rows,
    are not deduplicated against each other. ``n_chars`` is recomputed if present. Empty input yields empty output.
    Extra columns are preserved regardless of their names.
    """
    deduped_df = strip_repeated_spans(with_tuned_session(docs), queries.REPEAT_BYTES)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled rows keep their ``doc_id``.

    Null is treated as its own source. Null and empty texts count as zero words, and long texts are never split.
    Duplicate rows and rows with a null ID are sampled independently, and ties on size are broken by hash.
    Empty input yields empty output. Extra columns are preserved regardless of their names.
    """
    weights = cycling_weights(queries.SOURCE_WEIGHTS)
    return mix_sources(
        with_tuned_session(docs), weights, queries.MIX_SCALE, queries.MAX_REPEATS
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and token IDs, with checksums of the IDs and of the decoded text.

    Null and empty texts produce no tokens, and long texts are not truncated. BPE rank ties merge leftmost first.
    Duplicate rows and null IDs are preserved. Empty input yields empty output. All other columns are dropped.
    """
    vocabulary = Vocabulary(queries.tokenizer_path(queries.ENCODING_VOCABULARY))
    return queries.token_checksums(
        encode_and_decode(with_tuned_session(docs.select("doc_id", "text")), vocabulary)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet.

    Pass the ``work_dir`` of an earlier run to resume after its last completed stage.
    """
    return run_stages(spark, STAGES, sf_dir, work_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the token ids")
    parser.add_argument(
        "--work-dir",
        help="keeps the result of each stage, so that a stopped run can be continued",
    )
    parser.add_argument(
        "--language-model",
        help="the folder of a saved language model, if the documents lack labels",
    )
    arguments = parser.parse_args()
    settings = (
        {LANGUAGE_MODEL_CONF: arguments.language_model}
        if arguments.language_model
        else {}
    )
    run(
        build_session(settings=settings), arguments.data_dir, arguments.work_dir
    ).write.parquet(arguments.output_dir)
