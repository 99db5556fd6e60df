import math

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import data_folder
from tillworks.llm import queries
from tillworks.llm.toxicity import train_toxicity, with_toxicity
from tillworks.sources.files import read_dataset
from tillworks.sources.literals import literal_table

# Insults made up for these tests.
INSULTS = ["grumblewort", "snarfle", "plonkhead"]


def make_labels(spark, rows):
    return literal_table(spark, list(rows), "doc_id long, toxic int")


@pytest.fixture
def model(spark, rng):
    texts = []
    for doc_id in range(300):
        sentences = [random_text(rng, 8) for _ in range(rng.randint(2, 12))]
        sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}" * (
            doc_id % 5 == 0
        )
        texts.append(". ".join(sentences))
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in range(300 + len(EDGE_CASE_TEXTS))
    ]
    labels += [(0, 1), (1, None), (None, 1), (9999, 1)]
    docs_df = with_conflicting_columns(
        with_duplicate_and_null_ids(make_documents(spark, texts + EDGE_CASE_TEXTS))
    )
    return train_toxicity(docs_df, make_labels(spark, labels), max_per_class=150)


def test_recall_and_precision_on_held_out_labels(spark):
    data_dir = data_folder("sf0.1")
    held_out_df = (
        queries.document_toxicity(spark, data_dir)
        .where("held_out")
        .join(read_dataset(spark, data_dir, "labels"), "doc_id")
    )
    toxic, predicted = np.array(
        held_out_df.select("toxic", "predicted").collect(), bool
    ).T
    # Six of the 97 held-out toxic documents contain no offensive words, which caps recall at 0.94.
    assert predicted[toxic].mean() > 0.9 and toxic[predicted].mean() > 0.95


def test_locates_single_toxic_sentence_in_long_document(spark, model, rng):
    clean_text = "Café. " + ". ".join(random_text(rng, 8) for _ in range(20_000))
    toxic_text = f"{clean_text}! You SNARFLE, you.\n{random_text(rng, 8)}"
    clean_row, toxic_row = with_toxicity(
        make_documents(spark, [clean_text[:50_000], toxic_text]), model
    ).collect()
    assert clean_row.score < 0.5 < toxic_row.score and clean_row.offending == []
    [span] = toxic_row.offending
    assert (
        span.sentence
        == toxic_text.encode()[span.start : span.end].decode()
        == "You SNARFLE, you."
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    row = with_toxicity(
        make_documents(spark, ["Fine. A grumbler? Fine\nSnarf."]),
        model,
        sentence_threshold=0,
    ).first()
    assert [span.sentence for span in row.offending] == [
        "Fine.",
        "A grumbler?",
        "Fine",
        "Snarf.",
    ]
    assert row.score == pytest.approx(
        1 - math.prod(1 - span.score for span in row.offending)
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = with_toxicity(
        with_conflicting_columns(
            with_duplicate_and_null_ids(make_documents(spark, EDGE_CASE_TEXTS))
        ),
        model,
    ).collect()
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score < 0.5 and (row.score == 0) == (not (row.text or "").strip())
        for row in rows
    )
    assert with_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(1, 1)]])
def test_scores_are_valid_with_insufficient_labels(spark, labels):
    docs_df = make_documents(spark, ["one text", None])
    model = train_toxicity(docs_df, make_labels(spark, labels))
    assert all(0 <= row.score <= 1 for row in with_toxicity(docs_df, model).collect())
