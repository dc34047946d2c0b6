"""Pack document pieces into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the packing is solved on the histogram of lengths,
which has at most ``capacity`` entries regardless of corpus size. The solution is a short list of
patterns with repeat counts. Each piece is assigned to a sequence by its global rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.token_pieces import ID_TYPE
from tallyforge.operators.ordering import with_row_index, unique_column_name
from tallyforge.runtime import materialize
from tallyforge.sources.local import create_local_df

RUN_SCHEMA = (
    "length long, first long, last long, per_window long, sequence_id long, offset long"
)


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to pieces with a ``length``.

    Pieces of equal length are assigned to sequences in row-hash order, so the result does not
    depend on input order or partitioning. Duplicate rows are all packed. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives
    no rows. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.

    Only the key, length and hash of each piece are ranked. Its other columns, such as its
    tokens, are materialized once and shuffled once, for the final join.
    """
    pieces = pieces.drop("sequence_id", "offset")
    join_key = unique_column_name(pieces, "piece_id")
    keyed_pieces = materialize(
        pieces.withColumn(join_key, F.monotonically_increasing_id())
    )
    counts = dict(keyed_pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")

    row_hash = F.xxhash64(*pieces.columns, F.lit(seed)).alias("draw")
    ranked = with_row_index(
        keyed_pieces.select(join_key, "length", row_hash), ["length", "draw"], "rank"
    )
    runs = create_local_df(pieces.sparkSession, _runs(counts, capacity), RUN_SCHEMA)
    with_runs = ranked.join(
        F.broadcast(runs.select("length", F.struct("*").alias("run"))), "length"
    )
    index_in_run = "(rank - run.first)"
    assignments = with_runs.filter("rank BETWEEN run.first AND run.last").select(
        join_key,
        F.expr(f"run.sequence_id + {index_in_run} div run.per_window").alias(
            "sequence_id"
        ),
        F.expr(f"run.offset + {index_in_run} % run.per_window * length").alias(
            "offset"
        ),
    )
    # A sort-merge join would sort the pieces, and might spill another copy of them.
    return keyed_pieces.join(assignments.hint("shuffle_hash"), join_key).drop(join_key)


def packing_plan(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces with a checksum in place of their token ids, to avoid shuffling the ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"), capacity
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with its ``sequence_id``, padded ``ids`` and ``pieces``."""
    piece = F.struct("offset", "doc_id", "start", "length")
    sequences = packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences.withColumn(
        "ids", F.rpad("ids", capacity * ID_TYPE.itemsize, padding)
    )


def minimum_slack_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield patterns (multisets of lengths) and their repeat counts, exactly covering ``counts``.

    Each sequence starts with the longest remaining piece and is filled as fully as possible. A
    pattern stays optimal until too few pieces of one of its lengths remain, so it repeats until then.
    """
    remaining = Counter(counts)
    while remaining:
        longest = max(remaining)
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // n for length, n in pattern.items())
        remaining -= Counter({length: n * repeats for length, n in pattern.items()})
        yield pattern, repeats


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Bit s of ``reachable`` is set if some subset sums to s. Long pieces are tried first and the
    search stops at an exact fit, which saves the short pieces for later sequences.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    layers = []
    for length in sorted(
        (length for length in counts if length <= capacity), reverse=True
    ):
        layers.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break

    subset = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(layers):
        while not (prev_reachable >> total) & 1:
            subset[length] += 1
            total -= length
    return subset


def _runs(counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield ``RUN_SCHEMA`` rows that map rank ranges of each length to slots in a pattern."""
    lengths = sorted(counts)
    next_rank = dict(zip(lengths, accumulate(map(counts.get, lengths), initial=0)))
    sequence_id = 0
    for pattern, repeats in minimum_slack_patterns(counts, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += n * repeats
            yield length, first_rank, next_rank[length] - 1, n, sequence_id, offset
            offset += n * length
        sequence_id += repeats
