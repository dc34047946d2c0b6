"""Tests for each corpus pipeline stage on injected bad records and edge-case rows."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tallyforge.llm.packing import assemble_sequences
from tallyforge.llm.queries import END_ID, WINDOW_TOKENS
from tallyforge.llm.tables import DOCUMENT_COLUMNS
from tallyforge.llm.token_pieces import ID_TYPE, tokenize_into_pieces
from tallyforge.runtime import run_concurrently
from tallyforge.sources.local import create_local_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    mutate_text,
    random_language_text,
)

EDGE_CASE_IDS = [1, 2, 3, 4, 5, 5, 6, 7, 7, None, -8, 2**62]


def test_cleans_injected_records_despite_executor_loss_at_every_checkpoint(
    spark, tmp_path, monkeypatch
):
    clean = [
        (random_language_text(lang, n, 200), lang)
        for n, lang in enumerate(["one", "two"] * 15)
    ]
    passage = " ".join(clean[2][0].split()[50:120])
    unique_text = random_language_text("one", "own", 100)
    injected = [
        "1234 5678",
        clean[0][0],
        mutate_text(clean[4][0], 0, 2),
        f"{unique_text} {passage}",
    ]
    texts = [*clean, *((text, "one") for text in injected)]
    rows = [
        (n, text, lang, f"s{n % 3}", len(text)) for n, (text, lang) in enumerate(texts)
    ]
    create_local_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def checkpoint_with_executor_loss(df):
        checkpointed = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpointed

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    language_filtered, near_deduped, substring_deduped, mixed = (
        sorted(spark.read.parquet(str(tmp_path / name)).collect())
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert language_filtered == rows[:30] + rows[31:]
    assert near_deduped == rows[:30] + rows[33:]
    assert substring_deduped == [
        *rows[:30],
        (33, unique_text, "one", "s0", len(unique_text)),
    ]
    assert set(mixed) < set(substring_deduped)
    words_per_source = Counter()
    for row in mixed:
        words_per_source[row.source] += len(row.text.split())
    assert words_per_source == pytest.approx(
        {"s0": 4200, "s1": 1650, "s2": 3300}, abs=200
    )
    assert sorted(piece.doc_id for piece in pieces if not piece.start) == [
        row[0] for row in mixed
    ]


def test_packed_windows_preserve_token_ids(spark):
    docs = documents(
        spark, [random_language_text("one", size, size) for size in (5, 200, 1500)]
    )
    packed = corpus_pipeline.pack_windows(spark, docs, "")
    actual = {}
    for window in assemble_sequences(packed, WINDOW_TOKENS, END_ID).collect():
        for piece in window.pieces:
            ids = window.ids[piece.offset * ID_TYPE.itemsize :]
            actual[piece.doc_id, piece.start] = ids[: piece.length * ID_TYPE.itemsize]
    pieces = tokenize_into_pieces(docs, WINDOW_TOKENS, END_ID).collect()
    assert actual == {(piece.doc_id, piece.start): piece.ids for piece in pieces}


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", [1, 2, 3, 4]),
        ("near_dedup", [5, 6]),
        ("substring_dedup", [6]),
        ("mixing", None),
        ("packing", []),
    ],
)
def test_stage_handles_edge_case_and_empty_input(spark, odd_docs, no_docs, name, gone):
    def run_stage(docs):
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
        return result.dtypes, result.collect()

    (dtypes, rows), empty_result = run_concurrently(
        spark, partial(run_stage, odd_docs), partial(run_stage, no_docs)
    )
    assert empty_result == (dtypes, [])
    if name == "packing":
        rows = [row for row in rows if not row.start]
    else:
        assert dtypes == no_docs.select(*DOCUMENT_COLUMNS).dtypes
    id_counts = Counter(row.doc_id for row in rows)
    if name == "mixing":
        assert [id_counts[doc_id] for doc_id in (1, 2, 3, 4, 5, 7)] == [
            0,
            0,
            0,
            2,
            2,
            4,
        ]
    else:
        assert id_counts == Counter(EDGE_CASE_IDS) - Counter(gone)
