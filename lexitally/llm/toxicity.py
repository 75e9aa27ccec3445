"""Document- and sentence-level toxicity classification, trained on document labels only.

This is multiple-instance learning with a noisy-OR (Maron and Lozano-Pérez, 1998): a document is
non-toxic only if all of its sentences are. Spark counts the sentences containing each word and stem
in the labelled sample, and selects the features associated with toxic documents (*cues*). The model
then learns each feature's weight in the sentence score.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import coalesce_zero
from lexitally.llm.rows import text_or_empty
from lexitally.llm.tables import read_table, read_texts
from lexitally.llm.tasks.sentences import NoisyOrModel, count_features, list_cues
from lexitally.sources.workspace import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.5

# Feature selection thresholds: likelihood-ratio (G-test) statistic, odds ratio, and toxic document
# frequency, which excludes features specific to a single document.
_MIN_EVIDENCE = 20
_MIN_ODDS_RATIO = 10
_MIN_TOXIC_DOCUMENTS = 2
# A feature's prior weight is zero at this G statistic and grows logarithmically with it.
_NEUTRAL_EVIDENCE = 33
_PRIOR_SLOPE = 2
_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<position:bigint, score:double, text:string>>"
)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_features: int = 20_000,
    penalty: float = 0.1,
) -> NoisyOrModel:
    """Fit a model on (doc_id, toxic) ``labels``, hash-sampling at most ``max_documents``.

    Null ids and labels are ignored. Documents are deduplicated by id and count as toxic if any of
    their labels is true. Unless both classes are present, no features are selected and the model
    classifies nothing as toxic.
    """
    deduplicated_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id")).limit(
        max_documents
    )
    with scratch_scope(docs.sparkSession):
        train_df = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max(_sanitize_text()).alias("text"))
        )
        top_features = _select_top_features(train_df, max_features).toArrow()
        features = top_features["feature"].to_numpy()
        priors = top_features["prior"].to_numpy()
        schema = "doc_id bigint, toxic boolean, sentence bigint, cue bigint"
        occurrences = (
            train_df.withColumn("doc_id", F.col("doc_id").cast("long"))
            .mapInArrow(partial(list_cues, features), schema)
            .toArrow()
        )
    sort_keys = [(name, "ascending") for name in ("doc_id", "sentence", "cue")]
    return NoisyOrModel.fit(features, priors, occurrences.sort_by(sort_keys), penalty)


def _select_top_features(train_df: DataFrame, max_features: int) -> DataFrame:
    """Return (feature, prior) for the features most significantly associated with toxicity."""
    schema = (
        "feature bigint, n_sentences bigint, n_toxic bigint, n_toxic_documents bigint"
    )
    counts_df = materialize(
        train_df.mapInArrow(count_features, schema)
        .groupBy("feature")
        .agg(
            F.sum("n_sentences").alias("n"),
            F.sum("n_toxic").alias("toxic"),
            F.sum("n_toxic_documents").alias("documents"),
        )
    )
    n_toxic, n_total = counts_df.agg(
        coalesce_zero(F.sum("toxic")), coalesce_zero(F.sum("n"))
    ).first()
    base_rate = (n_toxic + 0.5) / (n_total + 1)
    toxic_count = F.col("toxic")
    clean_count = F.col("n") - F.col("toxic")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return (
            2
            * observed
            * F.log(F.greatest(observed, F.lit(1)) / (F.col("n") * expected_rate))
        )

    g_statistic = g_test_term(toxic_count, base_rate) + g_test_term(
        clean_count, 1 - base_rate
    )
    has_min_odds_ratio = (
        toxic_count * (1 - base_rate) >= _MIN_ODDS_RATIO * clean_count * base_rate
    )
    has_min_support = F.col("documents") >= _MIN_TOXIC_DOCUMENTS
    return (
        counts_df.filter(
            has_min_odds_ratio & has_min_support & (g_statistic >= _MIN_EVIDENCE)
        )
        .select(
            "feature",
            (_PRIOR_SLOPE * F.log(g_statistic / _NEUTRAL_EVIDENCE)).alias("prior"),
        )
        .orderBy(F.desc("prior"), "feature")
        .limit(max_features)
    )


def score_toxicity(model: NoisyOrModel, text_col: str = "text") -> Column:
    """Return a (score, sentences) struct column for text of any length.

    ``score`` is the probability that the text is toxic; null or empty text gets the minimum score.
    ``sentences`` lists (position, score, text) for each sentence more likely toxic than not.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return model.judge(texts)

    return predict(_sanitize_text(text_col))


def filter_by_toxicity(
    docs: DataFrame, model: NoisyOrModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``. Only ``text`` is scored."""
    return docs.filter(score_toxicity(model)["score"] < threshold)


def _sanitize_text(text_col: str = "text") -> Column:
    return F.make_valid_utf8(text_or_empty(text_col))


def held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout split, based on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_on_tables(spark: SparkSession, data_dir: str) -> NoisyOrModel:
    """Fit a model on the documents and labels in ``data_dir``, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity_model(read_texts(spark, data_dir), labels)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's holdout flag, score, predicted label and toxic sentences."""
    prediction = score_toxicity(fit_on_tables(spark, data_dir)).alias("verdict")
    scored_df = read_texts(spark, data_dir).select("doc_id", prediction)
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.col("verdict.sentences").alias("offending_sentences"),
    )
