import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.llm import language
from hazecast.llm.language import LanguageFilter
from hazecast.llm.queries import language_report
from tests.llm.helpers import documents, words

# Use ten synthetic languages so that the language bitmask spans two bytes.
SYLLABLES = {
    f"l{index}": [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    for index, consonants in enumerate("bc df gh jk lm np qr st бв 漢字".split())
}


def sample(lang, n_words, seed):
    return " ".join(words(n_words, seed, SYLLABLES[lang]))


def predict_languages(spark, model, texts):
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text")
    )
    return [tuple(prediction) for _, prediction in sorted(result_df.collect())]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, sample(lang, 300, seed), lang)
        for lang in SYLLABLES
        for seed in range(12)
    ]
    rows += [(None, sample("l0", 200, 77), "l3"), (1, None, "xx")]
    rows += [(2, "unlabelled", None), (3, "", "l3")]
    return documents(spark, rows)


def test_predicts_unseen_mixed_and_edge_case_texts(spark, labelled):
    model = LanguageFilter.fit(labelled)
    assert model.languages[0] == "l3" and set(model.languages) == set(SYLLABLES)
    texts = [sample(lang, 8, 100).upper() for lang in SYLLABLES]
    mixed_text = f"{sample('l1', 30_000, 1)} {sample('l2', 60_000, 2)}"
    *known, mixed, unknown, null, empty, digits = predict_languages(
        spark, model, [*texts, mixed_text, "ξψζ", None, "", "12 + 3½!"]
    )
    assert [lang for lang, score in known if 0.9 < score <= 1] == list(SYLLABLES)
    assert mixed[0] == "l2" and 0.6 < mixed[1] < 0.8
    assert unknown == ("l3", 0) and null == empty == digits == ("und", 0)


def test_scores_are_corrected_for_high_false_positive_rate(
    spark, labelled, monkeypatch
):
    monkeypatch.setattr(language, "_SLOT_BITS", 11)
    model = LanguageFilter.fit(labelled, sample_documents=8)
    greek_text = " ".join(words(5000, 1, "αβγδεζηθικλμνξπρστ"))
    unknown, known = predict_languages(
        spark, model, [greek_text, sample("l4", 200, 100)]
    )
    assert np.all(model.false_positives > 0.2) and unknown[1] < 0.2 < 0.9 < known[1]


def test_predicts_undetermined_without_training_labels(spark):
    model = LanguageFilter.fit(documents(spark, []))
    assert predict_languages(spark, model, ["some words", None]) == [("und", 0)] * 2
    assert predict_languages(spark, model, []) == []


def test_held_out_accuracy(spark, sample_tables):
    labels_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    held_out_df = (
        language_report(spark, sample_tables)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    n_total, n_correct = held_out_df.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert 50 < n_total < 85 and n_correct >= 0.97 * n_total
