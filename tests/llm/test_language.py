"""Test cross-parsing against brute force, and language identification on held-out texts."""

import math
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playweave.llm import jobs, language
from playweave.llm.kernels.automata import (
    LANE_BYTES,
    CrossParser,
    TextLanes,
    suffix_automaton,
)
from playweave.llm.language import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    table,
    add_extra_columns,
)

SYLLABLES = {
    "soft": "la le mi mo nu",
    "hard": "krak tsch zek grö",
    "cyrillic": "да не по ру",
}


def reference_phrase_count(text: str, reference: str) -> int:
    phrase_count = 0
    while text:
        match_length = max(
            n
            for n in range(min(len(text), len(reference)) + 1)
            if text[:n] in reference
        )
        text, phrase_count = text[max(match_length, 1) :], phrase_count + 1
    return phrase_count


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=90), max_size=4),
)
def test_automaton_phrase_counts_match_brute_force(reference, texts):
    texts = [*texts, "".join(texts) * 3, reference * 9]
    parser = CrossParser(suffix_automaton(reference.encode()))
    expected = [reference_phrase_count(text, reference) for text in texts]
    assert (
        parser.phrases(TextLanes([text.encode() for text in texts])).tolist()
        == expected
    )


def test_phrases_span_lanes_even_when_parses_never_synchronize():
    sizes = [0, LANE_BYTES, LANE_BYTES + 1, 0, 100_000, 1]
    for max_phrase_length in (7, 3 * LANE_BYTES + 1):
        parser = CrossParser(suffix_automaton(b"a" * max_phrase_length))
        phrase_counts = parser.phrases(TextLanes([b"a" * size for size in sizes]))
        assert phrase_counts.tolist() == [
            math.ceil(size / max_phrase_length) for size in sizes
        ]
        assert parser.phrases(TextLanes([b""])).tolist() == [0]


def test_identifies_language_of_held_out_documents(spark, corpus):
    languages = dict(corpus.rows("SELECT doc_id, lang FROM documents"))
    rows = jobs.language_predictions(spark, corpus.folder).collect()
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_low_resource_languages_edge_case_texts_and_unknown_scripts(
    spark, output
):
    doc_counts = {"soft": 300, "hard": 3, "cyrillic": 10}
    rows = [
        (generate_text(n, 80, SYLLABLES[lang]), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    rows += [rows[0]] * 100 + [(None, "soft"), ("123", "digits"), ("unlabelled", None)]
    model = LanguageModel.fit(
        table(spark, rows, "text string, lang string"), passages=100
    )
    assert (
        model.save(spark, output) == model
        and model.references.keys() == doc_counts.keys()
    )
    assert len(model.references["soft"]) <= 100 * 257

    texts = [
        generate_text(999, 12, syllables).upper() for syllables in SYLLABLES.values()
    ] + EDGE_CASE_TEXTS
    docs = add_extra_columns(documents(spark, texts), "score", "guess", "row")
    predictions = model.identify(docs).sort("doc_id").collect()
    assert [row.lang_pred for row in predictions[:3]] == [*SYLLABLES]
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    identified_df = model.keep_identified(docs)
    assert_extra_columns_preserved(identified_df, "score", "guess", "row")
    identified_texts = {row.text for row in identified_df.collect()}
    assert set(texts[:3]) <= identified_texts and identified_texts.isdisjoint(
        [None, "", EDGE_CASE_TEXTS[7]]
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(
    spark, monkeypatch
):
    monkeypatch.setattr(language, "RESIDENT_PARSERS", 1)
    docs = documents(spark, ["same words"])
    tied = (
        LanguageModel({"b": "same words ", "a": "same words "}).identify(docs).first()
    )
    assert (tied.lang_pred, tied.score) == ("a", 0.5)
    assert LanguageModel.fit(docs.limit(0)).identify(docs).first().lang_pred == "und"


def test_predictions_match_brute_force_with_hundreds_of_languages(spark):
    rows = [(generate_text(i, 12), f"made-up-{i:03}") for i in range(257)]
    model = LanguageModel.fit(table(spark, rows, "text string, lang string"))
    texts = [
        rows[0][0],
        rows[256][0],
        *(generate_text(seed, 3) for seed in range(300, 310)),
    ]
    for row in model.identify(documents(spark, texts)).collect():
        costs = sorted(
            (
                reference_phrase_count(f"{row.text} ", f"{text} ")
                * math.log2(len(text) + 1),
                lang,
                text,
            )
            for text, lang in rows
        )
        (min_bits, lang, reference), letters = costs[0], row.text.replace(" ", "")
        normalizer = sum(2 ** ((min_bits - bits) / 4) for bits, _, _ in costs)
        letter_coverage = sum(letter in reference for letter in letters) / len(letters)
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(letter_coverage / normalizer),
        )
