"""Jobs of this subpackage over the corpus tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    language_id,
    markov,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    secrets,
    token_counts,
    toxicity,
    vector_search,
)
from tallyline.operators.reviews import settle_reviews


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ranks_file() -> str:
    """Byte-pair ranks in the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as unpadded sequences of binary lengths up to 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), ranks_file(), with_ids=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every 50th vector among all others, on components in steps of 1/256."""
    vectors = vector_search.quantized(table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the base limits, and whether the learned rules keep it."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = quality_rules.with_statistics(documents).drop("text").checkpoint()
    rules = quality_rules.learn_rules(quality_rules.with_bad_label(statistics, table(spark, data_dir, "labels")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.with_verdict(statistics, rules).select("doc_id", *counts, "base_failed", "kept", "rule")


def _remainder(n: int) -> Column:
    """Fold of a document: checksum of its id as text, modulo n."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    documents = table(spark, data_dir, "documents")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    langs, probabilities = language_id.train(documents.where(_remainder(3) != 1), model)
    found = language_id.identify(documents, langs, probabilities, model)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str, most_labels: int = 16_000) -> DataFrame:
    """Chance that each document is toxic, with its toxic passages.

    A quarter of the documents is held out from learning; of the other labels about ``most_labels`` are used.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(F.col("toxic").isNotNull() & (_remainder(4) != 2))
    labels = toxicity.some_rows(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), most_labels)
    model = toxicity.train(documents.join(F.broadcast(labels), "doc_id").checkpoint())
    found = toxicity.score(documents, model)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document under unigrams and under a hidden Markov model; a tenth is held out from learning."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", (_remainder(10) != 0).alias("training"))
    found = markov.score(documents)
    return found.select("doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


# Weights of the training mixture among siblings; what is not named has weight 1.
MIXTURE = {
    ("prose",): 9.0, ("listing",): 1.0,
    ("prose", "en"): 5.0, ("prose", "de"): 2.0, ("prose", "fr"): 2.0, ("prose", "es"): 2.0,
}


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture over all documents, as large as the corpus: which documents are taken, and in which epochs."""
    documents = mixing.with_domain(table(spark, data_dir, "documents")).select("doc_id", "domain", "lang", "source", "n_tokens")
    return mixing.mix(documents, weights=MIXTURE)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 20 words that occur earlier, and a checksum of the rest."""
    return repeated_passages.remove_repeats(table(spark, data_dir, "documents"), with_text=False)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of every document, with its number of links and copies."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def reviewed_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings of the reviewed texts that may be credentials, with the label that their readers settled on."""
    return secrets.reviewed_candidates(table(spark, data_dir, "review_texts"), settle_reviews(table(spark, data_dir, "finding_reviews")))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials lie in the documents, after the forest has removed false positives."""
    return secrets.scan(table(spark, data_dir, "documents"), reviewed=reviewed_secrets(spark, data_dir)).drop("text_hash")
