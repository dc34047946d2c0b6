"""Weighted, L2-regularized logistic regression on sparse vectors by distributed gradient descent.

Examples are serialized once into cached blocks. Each iteration is one Spark job whose tasks sum
the loss and gradient over their blocks, so only those sums and the coefficients are transferred.
All mini-batches are sampled during serialization, so an iteration reads its own batch rather than
the whole training set. Multiple optimizers can share each pass over the data.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.sparse import SparseBlock
from tallyforge.operators.optimizers import Optimizer, TrainingState
from tallyforge.operators.sampling import minibatch_sample
from tallyforge.runtime import compute_num_partitions

EXAMPLES_PER_BLOCK = 1024
BLOCKS_PER_TASK = 4

# Launching a task costs more than summing several blocks, and that overhead recurs on every
# iteration, so a core only gets a second task above this many blocks.
MAX_BLOCKS_PER_TASK = 512

# Above this many tasks, partial sums are merged in a second stage before they are collected.
MAX_COLLECTED_SUMS = 64


@dataclass(frozen=True)
class TrainingSchedule:
    """Iteration and mini-batch settings. A ``batch_size`` of ``None`` means full-batch training.

    Training stops early once the cost changes by less than ``tolerance`` between iterations.
    """

    iterations: int = 50
    batch_size: int | None = 512
    tolerance: float = 1e-7
    seed: int = 1

    def draw(self, examples: DataFrame, n: int) -> DataFrame:
        """Sample mini-batches from ``n`` examples, with a row per ``iteration`` that uses each."""
        batch_size = self.batch_size or n
        return minibatch_sample(
            examples, "doc_id", n, batch_size, self.iterations, self.seed
        )


FULL_BATCH = TrainingSchedule(batch_size=None)


class IterationStats(NamedTuple):
    """The cost before a step, and the intercept and L2 norm of the coefficients after it."""

    iteration: int
    cost: float
    intercept: float
    norm: float


@dataclass
class Fit:
    """A model being trained. The last coefficient is the intercept, which is also regularized."""

    optimizer: Optimizer
    state: TrainingState
    history: list[IterationStats] = field(default_factory=list)

    def advance(self, iteration: int, loss: float, gradient: np.ndarray) -> None:
        """Apply one optimizer step, given a batch's unregularized mean loss and gradient."""
        old_coefs = self.state.coefficients
        penalty = self.optimizer.penalty
        self.state = self.optimizer.step(self.state, gradient + 2 * penalty * old_coefs)
        cost = loss + penalty * (old_coefs @ old_coefs)
        new_coefs = self.state.coefficients
        stats = (
            float(value) for value in (cost, new_coefs[-1], np.linalg.norm(new_coefs))
        )
        self.history.append(IterationStats(iteration, *stats))

    def has_settled(self, tolerance: float) -> bool:
        """Check for convergence: whether the last two costs differ by less than ``tolerance``."""
        costs = [entry.cost for entry in self.history[-2:]]
        return len(costs) == 2 and abs(costs[1] - costs[0]) < tolerance


def train_logistic(
    examples: DataFrame, n: int, fits: Sequence[Fit], schedule: TrainingSchedule
) -> None:
    """Train ``fits`` in place on ``n`` examples with schema ``(doc_id, label, weight, vector)``."""
    batch_size = min(schedule.batch_size or n, n)
    is_minibatch = batch_size < n
    batches = (
        schedule.draw(examples, n)
        if is_minibatch
        else examples.withColumn("iteration", F.lit(0))
    )
    n_blocks = math.ceil(batch_size / EXAMPLES_PER_BLOCK)
    max_tasks = compute_num_partitions(
        examples.sparkSession, n_blocks, MAX_BLOCKS_PER_TASK
    )
    tasks = min(math.ceil(n_blocks / BLOCKS_PER_TASK), max_tasks)
    blocks = (
        batches.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
        )
        .repartitionById(tasks, F.col("block"))
        .groupBy("iteration", "block")
        .applyInArrow(_serialize_block, "iteration int, examples binary")
    )
    blocks.persist()
    try:
        for iteration in range(schedule.iterations):
            batch = (
                blocks.filter(F.col("iteration") == iteration)
                if is_minibatch
                else blocks
            )
            _apply_gradient_step(
                fits,
                iteration,
                schedule.tolerance,
                partial(_sum_over_blocks, batch, tasks),
            )
    finally:
        blocks.unpersist()


def _apply_gradient_step(
    fits: Sequence[Fit],
    iteration: int,
    tolerance: float,
    compute_sums: Callable[..., np.ndarray],
) -> None:
    """Update each unconverged fit using the batch loss and gradient at its current coefficients."""
    active_fits = [fit for fit in fits if not fit.has_settled(tolerance)]
    if active_fits:
        for fit, sums in zip(
            active_fits,
            compute_sums(np.array([f.state.coefficients for f in active_fits])),
        ):
            count, loss, gradient = sums[0], sums[1], sums[2:]
            if count:
                fit.advance(iteration, loss / count, gradient / count)


def _serialize_block(examples: pa.Table) -> pa.Table:
    """Serialize a block as a single binary value, so it reaches Python without per-row overhead.

    Blocks are read on every iteration, so values are dictionary-encoded and integers are downcast.
    """
    sorted_examples = examples.sort_by("doc_id")
    x = SparseBlock.from_arrow(sorted_examples["vector"])
    encoded = pa.array(x.values).dictionary_encode()
    row_lengths = np.bincount(x.rows, minlength=x.height)
    int_arrays = [
        array.astype(np.min_scalar_type(array.max(initial=0)))
        for array in (row_lengths, x.columns, np.asarray(encoded.indices))
    ]
    value_arrays = map(
        np.asarray,
        (sorted_examples["label"], sorted_examples["weight"], encoded.dictionary),
    )
    serialized = [pickle.dumps([*value_arrays, *int_arrays])]
    return pa.table(
        {"iteration": examples["iteration"].slice(0, 1), "examples": serialized}
    )


def _sum_over_blocks(blocks: DataFrame, tasks: int, models: np.ndarray) -> np.ndarray:
    """Return ``[count, loss, *gradient]``, summed over all examples, for each row of ``models``."""

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = (
            value.as_buffer() for batch in batches for value in batch["examples"]
        )
        return _merge_partial_sums(_block_sums(block, models) for block in buffers)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_partial_sums(
            np.frombuffer(sums.as_py()) for batch in batches for sums in batch["sums"]
        )

    partial_sums = blocks.mapInArrow(evaluate_partition, "sums binary")
    if tasks > MAX_COLLECTED_SUMS:
        partial_sums = partial_sums.repartition(math.isqrt(tasks)).mapInArrow(
            merge_partition, "sums binary"
        )
    total = np.zeros((len(models), 2 + models.shape[1]))
    for row in partial_sums.collect():
        total += np.frombuffer(row.sums).reshape(total.shape)
    return total


def _merge_partial_sums(partial_sums: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(partial_sums, None)
    if first is not None:
        yield pa.record_batch({"sums": [sum(partial_sums, first).tobytes()]})


def _block_sums(block: pa.Buffer, models: np.ndarray) -> np.ndarray:
    labels, weights, distinct_values, *int_arrays = pickle.loads(block)
    row_lengths, columns, codes = (array.astype(np.intp) for array in int_arrays)
    values = distinct_values.take(codes)
    nonempty_rows = np.flatnonzero(row_lengths)
    row_offsets = (np.cumsum(row_lengths) - row_lengths)[nonempty_rows]
    sums = []
    for model in models:
        margins = np.full(len(labels), model[-1])
        margins[nonempty_rows] += np.add.reduceat(
            values * model.take(columns), row_offsets
        )
        softplus = np.logaddexp(0, margins)
        errors = weights * (np.exp(margins - softplus) - labels)
        feature_gradient = np.bincount(
            columns, values * errors.repeat(row_lengths), len(model) - 1
        )
        loss = weights @ (softplus - labels * margins)
        sums.append(
            np.concatenate([[len(labels), loss], feature_gradient, [errors.sum()]])
        )
    return np.array(sums)
