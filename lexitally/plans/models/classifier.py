"""Topic classification of files using multinomial naive Bayes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import (
    coalesce_zero,
    scalar_aggregate,
    rounded_sort_key,
)
from lexitally.operators.counts import count_words
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import top_per_group
from lexitally.plans.corpus import read_corpus_lines, explode_words_with_attributes
from lexitally.sources.tables import read_table
from lexitally.sources.workspace import materialize


def classify_files(
    lines: DataFrame, files: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Train on files with a ``topic`` and predict (file_id, topic, score) for those without one.

    Each score starts from a baseline that treats all of the file's in-vocabulary words as unseen in
    the topic. Each word then adds a log-likelihood adjustment for the topics it occurred in during
    training. This keeps the model a sparse, joinable table that never has to fit on a single node.
    """
    is_labelled = F.col("topic").isNotNull()
    # Count words in a single pass: by topic for labelled files, by file for unlabelled ones.
    words = explode_words_with_attributes(lines, files.select("file_id", "topic"))
    keyed_words = words.withColumn("file_id", F.when(~is_labelled, F.col("file_id")))
    counts = materialize(count_words(keyed_words, ["topic", "file_id"]))
    training_counts = counts.filter(is_labelled)

    evidence = _compute_file_evidence(
        counts.filter(~is_labelled), training_counts, smoothing
    )
    baseline = F.col("log_prior") + coalesce_zero(
        F.col("n_known") * F.col("log_unseen")
    )
    scores = (
        files.filter(~is_labelled)
        .join(evidence, "file_id", "left")
        .withColumn(
            "topics",
            _compute_topic_params(
                training_counts, files.filter(is_labelled), smoothing
            ),
        )
        .select("file_id", "n_known", "bonuses", F.inline("topics"))
        .select(
            "file_id",
            "topic",
            baseline + coalesce_zero(F.try_element_at("bonuses", "topic")),
        )
        .toDF("file_id", "topic", "score")
    )
    score_order = [rounded_sort_key("score").desc(), "topic"]
    return top_per_group(scores, ["file_id"], score_order, 1).drop("rank")


def _compute_file_evidence(
    file_counts: DataFrame, training_counts: DataFrame, smoothing: float
) -> DataFrame:
    """Return each file's in-vocabulary word count and a map from topic to score adjustment."""
    topic_adjustment = F.struct(
        "topic", F.log1p(F.col("cnt") / smoothing).alias("bonus")
    )
    model = training_counts.groupBy("word").agg(
        F.collect_list(topic_adjustment).alias("seen_by")
    )
    return (
        join_lookup(file_counts, model, "word")
        .select("file_id", "cnt", F.posexplode("seen_by").alias("nth", "seen"))
        .groupBy("file_id", "seen.topic")
        .agg(
            F.sum(F.when(F.col("nth") == 0, F.col("cnt"))).alias("n_known"),
            F.sum(F.col("cnt") * F.col("seen.bonus")).alias("bonus"),
        )
        .groupBy("file_id")
        .agg(
            F.sum("n_known").alias("n_known"),
            F.map_from_entries(F.collect_list(F.struct("topic", "bonus"))).alias(
                "bonuses"
            ),
        )
    )


def _compute_topic_params(
    training_counts: DataFrame, labelled_files: DataFrame, smoothing: float
) -> Column:
    """Return an array of each topic's log prior and log probability of an unseen word."""
    files_per_topic = labelled_files.groupBy("topic").agg(F.count("*").alias("n_files"))
    words_per_topic = training_counts.groupBy("topic").agg(F.sum("cnt").alias("volume"))
    smoothed_total = coalesce_zero("volume") + smoothing * scalar_aggregate(
        training_counts, F.count_distinct("word")
    )
    topic_params = files_per_topic.join(words_per_topic, "topic", "left").select(
        "topic",
        F.ln(F.col("n_files") / scalar_aggregate(labelled_files, F.count("*"))).alias(
            "log_prior"
        ),
        F.ln(F.try_divide(F.lit(smoothing), smoothed_total)).alias("log_unseen"),
    )
    return scalar_aggregate(
        topic_params, F.collect_list(F.struct(*topic_params.columns))
    )


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely topic of each unlabelled file in the corpus."""
    return classify_files(
        read_corpus_lines(spark, data_dir), read_table(spark, data_dir, "text_files")
    )
