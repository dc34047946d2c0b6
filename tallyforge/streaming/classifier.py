"""Streaming inference and online training of the text classifier on tagged documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.operators.features import ClassSizes
from tallyforge.operators.logistic import Fit, TrainingSchedule
from tallyforge.operators.optimizers import Optimizer, TrainingState
from tallyforge.operators.text_classifier import (
    DICTIONARY_SIZE,
    TextModel,
    TrainingCorpus,
    with_prediction,
    with_ruling_label,
)
from tallyforge.operators.vocabulary import Vocabulary, word_counts
from tallyforge.runtime import ensure_min_partitions
from tallyforge.sources.lines import parse_documents
from tallyforge.sources.places import FILE_SPLIT_COLUMN, with_row_numbers
from tallyforge.sources.stored_table import BatchId, StoredTable
from tallyforge.streaming.sinks import for_each_batch

# Term frequencies are small, so useful coefficients are large. A few iterations per micro-batch
# with a high learning rate and weak regularization converge faster than many small steps.
ONLINE_OPTIMIZER = Optimizer("adam", learning_rate=0.5, penalty=1e-6)
ONLINE_SCHEDULE = TrainingSchedule(iterations=15, batch_size=None)

# Size of the line number range reserved for each micro-batch of text files.
LINES_PER_BATCH = 10**11


def score_documents(
    lines: DataFrame, model_folder: str, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Append ``(line_no, doc_id, margin, prediction)`` for every well-formed line to a table.

    The model is loaded from ``model_folder`` once, when the stream starts. Scoring is stateless
    and needs no shuffle. Lines from text files are numbered by batch ID and position within the
    batch, so a batch replayed after a restart gets the same line numbers.
    """
    model = TextModel.from_table(StoredTable(lines.sparkSession, model_folder).read())

    def score_batch(batch: DataFrame, batch_id: BatchId) -> None:
        if FILE_SPLIT_COLUMN in batch.columns:
            batch = with_row_numbers(
                batch, "line_no", first=batch_id.sequence * LINES_PER_BATCH + 1
            )
        scored = parse_documents(batch).select("line_no", "doc_id", model.margin())
        StoredTable(batch.sparkSession, folder).append(
            with_prediction(scored), batch_id
        )

    return for_each_batch(lines, score_batch, folder, every)


def keep_training(
    lines: DataFrame,
    folder: str,
    *,
    optimizer: Optimizer = ONLINE_OPTIMIZER,
    schedule: TrainingSchedule = ONLINE_SCHEDULE,
    dictionary_size: int = DICTIONARY_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``schedule`` on each micro-batch of labelled lines, warm-starting from the stored model.

    The vocabulary holds the most frequent terms of all lines seen so far. Retained terms keep
    their coefficient and optimizer state, and new terms start at zero. Class weights come from
    cumulative class counts. Until both classes have been seen, lines are buffered in a table and
    then included in the first training run.

    Each table commits a micro-batch atomically, so a restarted stream produces the same model as
    an uninterrupted one. Once ``folder`` has a model, it can be passed to :func:`score_documents`.
    """

    def train_batch(batch: DataFrame, batch_id: BatchId) -> None:
        spark = batch.sparkSession
        docs = ensure_min_partitions(batch)
        model_table = StoredTable(spark, folder)
        terms_table = StoredTable(spark, f"{folder}/terms")
        if model_table.holds(batch_id):
            return
        terms_table.add(word_counts(docs), ["term"], batch_id)
        vocabulary = Vocabulary.from_counts(terms_table.read(), dictionary_size)
        if model_table.exists():
            state, class_sizes = _restore_training_state(model_table.read(), vocabulary)
        else:
            state = TrainingState.initial(vocabulary.size + 1)
            class_sizes = ClassSizes(0, 0)
            docs = _buffer_until_both_classes(
                docs, StoredTable(spark, f"{folder}/waiting"), batch_id
            )
            if docs is None:
                return
        corpus = TrainingCorpus(docs, vocabulary)
        fit = Fit(optimizer, state)
        class_sizes = ClassSizes(*map(sum, zip(class_sizes, corpus.classes)))
        corpus.advance([fit], class_sizes.balanced_weights(), schedule)
        model_table.replace(
            _build_snapshot(spark, vocabulary, fit.state, class_sizes), batch_id
        )

    return for_each_batch(
        parse_documents(lines).select("doc_id", "text"), train_batch, folder, every
    )


def _buffer_until_both_classes(
    docs: DataFrame, buffer_table: StoredTable, batch_id: BatchId
) -> DataFrame | None:
    """Return all documents so far if both classes occur, else buffer ``docs`` and return None."""
    all_docs = buffer_table.read().union(docs) if buffer_table.exists() else docs
    if ClassSizes.of(with_ruling_label(all_docs)).both_present:
        return all_docs
    buffer_table.append(docs, batch_id)
    return None


def _build_snapshot(
    spark: SparkSession,
    vocabulary: Vocabulary,
    state: TrainingState,
    class_sizes: ClassSizes,
) -> DataFrame:
    """Build the model table with the optimizer state and counters needed to resume training."""
    model = TextModel(vocabulary, state.coefficients)
    table = model.as_table(spark, velocity=state.velocity, memory=state.memory)
    counters = {"steps": state.steps, **class_sizes._asdict()}
    return table.withColumns(
        {name: F.lit(value).cast("long") for name, value in counters.items()}
    )


def _restore_training_state(
    snapshot: DataFrame, vocabulary: Vocabulary
) -> tuple[TrainingState, ClassSizes]:
    """Return the stored training state, realigned by term to ``vocabulary``, and class counts."""
    table = snapshot.toArrow()
    (counters,) = table.slice(0, 1).to_pylist()
    terms = pa.array([*vocabulary.terms.to_pylist(), None], table["term"].type)
    aligned = table.take(pc.index_in(terms, table["term"]))
    vectors = (
        aligned[name].fill_null(0) for name in ("coefficient", "velocity", "memory")
    )
    state = TrainingState(*map(np.asarray, vectors), counters["steps"])
    return state, ClassSizes(counters["negatives"], counters["positives"])
