"""Tests for language identification on held-out documents and synthetic languages."""

import numpy as np

from tallyforge.llm.language import LanguageModel
from tallyforge.llm.queries import document_languages
from tallyforge.sources.local import create_local_df
from tests.llm.corpora import (
    ALPHABETS,
    EDGE_CASE_ROWS,
    documents,
    random_language_text,
    table,
)
from tests.support import physical_plan, collect_sorted_rows


def test_held_out_accuracy_and_rejection_rate(spark, small_dir):
    true_langs = {doc["doc_id"]: doc["lang"] for doc in table(small_dir, "documents")}
    rows = document_languages(spark, small_dir).filter("held_out").collect()
    assert 0.2 < len(rows) / len(true_langs) < 0.3
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in rows]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_classify_uses_full_text_and_rejects_low_margin_predictions(spark):
    train_rows = [
        (random_language_text(lang, n, 200), lang)
        for lang in ALPHABETS
        for n in range(9)
    ]
    train_df = create_local_df(
        spark, [*train_rows, train_rows[9]], "text string, lang string"
    )
    model = LanguageModel.fit(train_df)
    assert model == LanguageModel.fit(train_df.repartition(5))
    texts = [random_language_text(lang, "new", 4).upper() for lang in ALPHABETS]
    texts.append(
        random_language_text("one", "start", 900)
        + random_language_text("two", "rest", 5000)
    )
    texts.append("漢字仮名交じり文")
    predictions_df = model.classify(documents(spark, texts))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df.select("doc_id", "lang_pred", "rejected")
        )
    ] == [
        *[("one", False), ("two", False), ("three", False)],
        *[("two", False), ("two", True)],
    ]
    assert (
        physical_plan(predictions_df.filter("NOT rejected")).count(") ArrowEvalPython")
        == 1
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = LanguageModel.fit(odd_docs).classify(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.annotation for row in rows} == {
        "extra"
    }
    for row in rows:
        undetermined = row.doc_id in (1, 2, 3, 4)
        assert row.lang_pred in (["und"] if undetermined else ["en", "de"])
        assert 0 <= row.score <= (0 if undetermined else 1) and row.rejected == (
            row.score < 0.02
        )
    empty_model = LanguageModel.fit(no_docs)
    assert empty_model.classify(no_docs).collect() == []
    assert collect_sorted_rows(
        empty_model.classify(odd_docs).select("lang_pred").distinct()
    ) == [("und",)]
