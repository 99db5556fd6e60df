import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tillworks.llm import queries
from tillworks.llm.language_id import (
    filter_identified_languages,
    learn_profiles,
    with_language,
)
from tillworks.sources.files import read_dataset
from tillworks.sources.literals import literal_table

ALPHABETS = {"el": "αβγδεζ", "en": "etaoin"}


def make_labelled_docs(spark, rows):
    return literal_table(spark, rows, "lang string, text string")


@pytest.fixture
def profiles(spark, rng):
    rows = [
        (lang, random_text(rng, 500, alphabet)) for lang, alphabet in ALPHABETS.items()
    ]
    return learn_profiles(
        with_conflicting_columns(
            make_labelled_docs(
                spark, [*rows, (None, "zzz"), ("xx", None), ("yy", "123")]
            )
        )
    )


def test_predicts_language_of_held_out_documents(spark, sample_data):
    docs = read_dataset(spark, sample_data, "documents")
    held_out = (
        queries.document_languages(spark, sample_data)
        .where("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.97


def test_profiles_are_sensitive_to_character_order(spark):
    profiles = learn_profiles(
        make_labelled_docs(
            spark,
            [("forth", "abcd" * 50), ("back", "dcba" * 50), ("twin", "abcd" * 50)],
        )
    )
    predictions = with_language(
        make_documents(spark, ["ABCD" * 50, "cbadcbadc"]), profiles
    ).collect()
    assert [row.lang_pred for row in predictions] == ["forth", "back"]
    assert predictions[0].score == pytest.approx(1)


def test_prediction_uses_full_text(spark, profiles, rng):
    text = (
        random_text(rng, 3_000, ALPHABETS["en"])
        + " "
        + random_text(rng, 100_000, ALPHABETS["el"])
    )
    assert (
        with_language(make_documents(spark, [text]), profiles).first().lang_pred == "el"
    )


def test_texts_without_letters_are_undetermined(spark, profiles):
    assert profiles.languages == ("el", "en")
    predictions = with_language(
        with_conflicting_columns(
            with_duplicate_and_null_ids(make_documents(spark, EDGE_CASE_TEXTS))
        ),
        profiles,
    ).collect()
    assert len(predictions) == 3 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (ALPHABETS if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )


def test_unknown_scripts_are_rejected(spark, profiles, rng):
    texts = [
        random_text(rng, 5, ALPHABETS["en"]),
        random_text(rng, 200, "абвгде"),
        "42",
        None,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    assert collect_by_id(filter_identified_languages(docs, profiles)) == {
        0: docs.first()
    }


def test_handles_empty_profiles_or_corpus(spark, profiles):
    empty_profiles = learn_profiles(make_labelled_docs(spark, []))
    assert with_language(make_documents(spark, ["text"]), empty_profiles).first()[
        2:
    ] == ("und", 0)
    assert (
        filter_identified_languages(
            make_documents(spark, ["text"]), empty_profiles
        ).count()
        == 1
    )
    assert with_language(make_documents(spark, []), profiles).collect() == []


def test_identifies_hundreds_of_languages_with_distinct_scripts(spark, rng):
    scripts = {
        f"l{n}": "".join(chr(0x4E00 + 4 * n + offset) for offset in range(4))
        for n in range(300)
    }
    train_docs, test_docs = (
        literal_table(
            spark,
            [(lang, random_text(rng, 40, script)) for lang, script in scripts.items()],
            ["lang", "text"],
        )
        for _ in range(2)
    )
    assert with_language(test_docs, learn_profiles(train_docs)).where(
        "lang_pred = lang"
    ).count() == len(scripts)
