"""Tests for the sentence-level toxicity classifier trained on document-level labels."""

import zlib

import pytest

from lexitally.llm.toxicity import (
    filter_by_toxicity,
    fit_toxicity_model,
    score_toxicity,
    toxicity_report,
)
from tests.llm.support import (
    assert_clashing_columns_intact,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support.compare import assert_rows_equal, create_df

# Synthetic toxic words: one standalone word and several forms of one stem.
TOXIC_WORDS = ["zork", "grumblefy", "grumbled", "grumbling"]


def make_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", *rows)


def predict_labels(spark, model, texts):
    scored_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", score_toxicity(model)
    )
    return [prediction for _, prediction in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = [], []
    for n in range(100, 400):
        sentences = [prose(10 * n + i, 8) for i in range(5)]
        if n % 5 == 0:
            sentences[n % 3] += " " + TOXIC_WORDS[n % 4]
        rows.append((n, ". ".join(sentences)))
        labels.append((n, int(n % 5 == 0)))
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (5, 0),
        (5, 0),
        (100, 0),
        (999, 1),
    ]
    docs = make_documents_df(spark, rows + make_edge_case_documents())
    return fit_toxicity_model(docs, make_labels_df(spark, labels + edge_case_labels))


def test_locates_toxic_sentences(spark, model):
    (prediction,) = predict_labels(
        spark, model, ["Fine. You “ZORK”! Fine again.\nGrumbles\nThe end"]
    )
    flagged = [(sentence.position, sentence.text) for sentence in prediction.sentences]
    assert flagged == [(1, "You “ZORK”! "), (3, "Grumbles\n")]
    first_score, second_score = (sentence.score for sentence in prediction.sentences)
    assert prediction.score == pytest.approx(
        1 - (1 - first_score) * (1 - second_score), abs=0.01
    )


def test_detects_single_toxic_word_at_end_of_long_text(spark, model):
    clean_text = prose(1, 100_000).replace(" ta", ". Ta")
    clean_prediction, toxic_prediction = predict_labels(
        spark, model, [clean_text, clean_text + " zork"]
    )
    assert clean_prediction.score < 0.5 < toxic_prediction.score


def test_drops_only_toxic_rows(spark, model):
    filtered_df = filter_by_toxicity(
        make_documents_df(
            spark, [*make_edge_case_documents(), (None, "zork"), (5, "a zork")]
        ),
        model,
    )
    assert_rows_equal(filtered_df.select("doc_id", "text"), make_edge_case_documents())
    assert_clashing_columns_intact(filtered_df)
    assert filter_by_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_learns_each_co_occurring_toxic_word_from_two_documents(spark):
    def make_document(n, extra_words):
        return n, ". ".join(
            f"{prose(100 * n + i, 8)} {extra_words[i % len(extra_words)]}"
            for i in range(40)
        )

    rows = [make_document(n, ["zork", "blarg"] if n < 2 else [""]) for n in range(40)]
    # Neither a repeated sentence nor a word found in only one document is evidence of toxicity.
    rows += [(40, "Echo. " * 50), (41, "Echo. " * 60), make_document(42, ["quirk"])]
    labels = make_labels_df(spark, [(n, int(not 2 <= n < 40)) for n, _ in rows])
    fitted_model = fit_toxicity_model(make_documents_df(spark, rows), labels)
    predictions = predict_labels(
        spark, fitted_model, ["zork", "blarg", "Echo.", "quirk"]
    )
    assert [prediction.score >= 0.5 for prediction in predictions] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(4, 1), (5, 1)]])
def test_predicts_non_toxic_when_training_labels_lack_a_class(spark, labels):
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, make_edge_case_documents()[:6]),
        make_labels_df(spark, labels),
    )
    assert all(
        0 < prediction.score < 0.5
        for prediction in predict_labels(spark, fitted_model, ["one", "", None])
    )


@pytest.mark.parametrize("tables", ["larger_dir", "largest_dir"])
def test_accuracy_on_held_out_documents(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report = {row.doc_id: row for row in toxicity_report(spark, data_dir).collect()}
    assert len(report) == len(read_stored_rows(data_dir, "documents", "doc_id"))
    for doc_id, row in report.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = read_stored_rows(data_dir, "labels", "doc_id", "toxic")
    # Some texts labelled toxic share no predictive feature with the others, so recall cannot reach 1.
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        rows = [
            report[n] for n, toxic in labels if toxic == label and report[n].held_out
        ]
        assert sum(row.predicted == label for row in rows) >= min_recall * len(rows) > 0
