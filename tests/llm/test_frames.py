"""Tests that duplicate texts do not affect the training sample."""

from tallyforge.llm.frames import sample_texts
from tallyforge.llm.language import LanguageModel
from tallyforge.sources.local import create_local_df
from tests.llm.corpora import random_text
from tests.support import collect_sorted_rows


def test_duplicates_do_not_reduce_sample_size(spark):
    rows = [("one", random_text(n, 5)) for n in range(300)]
    unique_df, duplicated_df = (
        create_local_df(
            spark, rows + rows[:1] * n_duplicates, "label string, text string"
        )
        for n_duplicates in (0, 3000)
    )
    models = [
        LanguageModel.fit(docs, lang="label", sample_size=100)
        for docs in (unique_df, duplicated_df)
    ]
    assert models[0] == models[1]
    assert (
        80 <= len(collect_sorted_rows(sample_texts(duplicated_df, ["one"], 100))) <= 100
    )
