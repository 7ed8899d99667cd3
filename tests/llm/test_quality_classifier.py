"""Test the co-trained quality classifier on held-out labels."""

import random

from allotra.llm.quality_classifier import CoTrainingConfig, train_quality_model
from allotra.llm.queries import read_table
from tests.llm.corpus import make_documents_df, edge_case_rows, prose
from tests.support import records, sample_folder, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_on_sample_corpus(spark):
    docs_df, labels_df = (
        read_table(spark, sample_folder("sf0.01"), t) for t in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = model.score(docs_df).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions = collect_sorted_tuples(held_out_df, "quality", "kept")
    good, bad = (
        [kept for quality, kept in predictions if quality == label] for label in (1, 0)
    )
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.15 * len(bad)
    assert all(view.pseudo_labels > 0 for view in model.views.values())

    edge_cases = records(
        model.score(
            make_documents_df(spark, edge_case_rows(), kept="mine", source=None)
        )
    )
    assert len(edge_cases) == len(edge_case_rows())
    assert all(
        0 <= row["quality_score"] <= 1 and row["orig_kept"] == "mine"
        for row in edge_cases
    )


def test_content_view_learns_unlabeled_junk_type_from_metadata_pseudo_labels(spark):
    # Both junk types are synthetic. Only the "!!" type is labeled, but they share a source.
    def exclamation_junk(seed):
        return prose(seed).replace(" ", "!! ")

    def digit_junk(seed):
        rng = random.Random(seed)
        return " ".join(
            word + "404" * (rng.random() < 0.3) for word in prose(seed).split(" ")
        )

    doc_types = [
        (prose, "library"),
        (prose, "library"),
        (exclamation_junk, "farm"),
        (digit_junk, "farm"),
    ]
    rows = [(i, doc_types[i % 4][0](i), doc_types[i % 4][1]) for i in range(600)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = [(i, int(i % 4 < 2)) for i in range(200) if i % 4 < 3]
    held_out_df = make_documents_df(
        spark, [(i, digit_junk(i)) for i in range(1000, 1020)]
    )

    def compute_content_scores(exchanges):
        config = CoTrainingConfig(exchanges=exchanges, confidence=0.7)
        model = train_quality_model(
            docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), config
        )
        return [
            score
            for (score,) in collect_sorted_tuples(
                model.score(held_out_df), "content_score"
            )
        ]

    assert max(compute_content_scores(1)) < 0.5 < min(compute_content_scores(0))


def test_keeps_all_documents_when_a_class_has_no_valid_labels(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    labels = [
        (9000, 0),
        (9000, 1),
        (9001, None),
        (9002, 7),
        (None, 0),
        (9003, 1),
        (9003, 1),
    ]
    model = train_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert set(
        collect_sorted_tuples(model.score(docs_df), "quality_score", "kept")
    ) == {(0.5, True)}


def test_trains_with_two_labels_and_no_confident_pseudo_labels(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    labels_df = spark.createDataFrame([(8999, 1), (9009, 0)], LABEL_SCHEMA)
    model = train_quality_model(
        docs_df, labels_df, CoTrainingConfig(exchanges=1, confidence=0.999999)
    )
    assert collect_sorted_tuples(
        model.score(docs_df).filter("doc_id = 9009"), "kept"
    ) == [(False,)]


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        records(
            train_quality_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA)).score(
                docs_df
            )
        )
        == []
    )
