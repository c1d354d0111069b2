"""Detection of repeated text windows using a distributed difference-cover suffix sort (DC3).

Based on Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction", 2006:

1. Sort the triples at offsets not divisible by 3, and replace each with its rank.
2. Recurse on the string of ranks to rank the suffixes at those offsets.
3. Merge in the remaining suffixes, each of which is a symbol followed by a ranked suffix.
4. Compare adjacent suffixes in sorted order: equal prefixes are repeats.

Suffixes are sorted by their first ``length`` bytes only, so each level needs a third of the
previous level's depth, and the recursion ends after a few levels regardless of corpus size.

Each sort is a distributed sample sort. Text blocks send fixed-width records to buckets that are
range-partitioned by sampled splitters. Buckets return results in request order, so positions never
need to be shuffled. No task holds more than one bucket or a few blocks.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from cabtally.llm.batches import iter_chunks, pack_binary_arrays, unpack_binary_arrays
from cabtally.llm.suffix_blocks import Block, Prefixes, PrefixRanks, Splitters
from cabtally.llm.suffix_buckets import DifferenceCoverLayout, ShortPrefixLayout
from cabtally.sources.scratch import materialize, release

BLOCK_BYTES = 1 << 19

# A sort shuffles up to 18 times the size of its input text. Buckets are processed in waves so that
# at most this multiple of the input size is on disk at a time.
WAVE_FACTOR = 8.5

# Every task holds all the splitters, so cap the bucket count and let buckets grow instead.
_MAX_BUCKETS = 1 << 20
_SAMPLES_PER_BUCKET = 64

# Prefixes of up to this many symbols are cheaper to sort directly than to recurse on.
_MAX_SHORT_PREFIX_DEPTH = 10

PrefixLayout = ShortPrefixLayout | DifferenceCoverLayout


def find_repeated_windows(
    pieces: DataFrame,
    length: int,
    block_bytes: int = BLOCK_BYTES,
    wave_factor: float = WAVE_FACTOR,
) -> DataFrame:
    """Return the runs of offsets (``place``, ``start``, ``end``) whose windows occurred earlier.

    ``pieces`` must have a unique, orderable ``place`` for each binary ``piece`` of at least
    ``length`` bytes. It is read several times and then released if it was materialized. Occurrences
    are ordered by ``place``, then by offset within the piece. Each block and each bucket holds
    about ``block_bytes`` suffixes.
    """
    place_type = pieces.schema["place"].dataType.simpleString()
    output_schema = f"place {place_type}, start long, end long"
    num_suffixes = pieces.agg(F.sum(F.length("piece"))).first()[0]
    if not num_suffixes:
        return pieces.sparkSession.createDataFrame([], output_schema)

    numbered = pieces.orderBy("place").withColumn(
        "number", monotonically_increasing_id()
    )
    blocks = numbered.mapInArrow(
        partial(_pack_blocks, block_bytes),
        f"block long, text binary, ends binary, places array<{place_type}>",
    )
    num_buckets = min(math.ceil(num_suffixes / block_bytes), _MAX_BUCKETS)
    sorter = _SuffixSorter(
        materialize(blocks, "blocks"), length, num_buckets / num_suffixes, wave_factor
    )
    release(pieces)

    all_windows = Prefixes(0, length)
    layout, inputs = sorter.prepare(
        all_windows, PrefixRanks(Prefixes(0, 1), np.dtype(np.uint8))
    )
    repeats = sorter.exchange(all_windows, layout, inputs, ranks=False)
    return sorter.blocks.mapInArrow(partial(_find_repeat_runs, repeats), output_schema)


class _SuffixSorter:
    """Runs the DC3 recursion, keeping a column in ``blocks`` for each ranking still needed."""

    def __init__(
        self,
        blocks: DataFrame,
        length: int,
        buckets_per_suffix: float,
        wave_factor: float,
    ):
        self.blocks = blocks
        self._wave_factor = wave_factor
        self._cores = blocks.sparkSession.sparkContext.defaultParallelism
        rate = _SAMPLES_PER_BUCKET * buckets_per_suffix
        sample = blocks.mapInArrow(
            partial(_sample_prefixes, length, rate), "window binary"
        )
        sample = materialize(sample, "sample")
        ordered = sample.orderBy("window").withColumn(
            "number", monotonically_increasing_id()
        )
        splitters = ordered.filter(
            col("number") % _SAMPLES_PER_BUCKET == _SAMPLES_PER_BUCKET // 2
        )
        self._splitters = np.array(
            splitters.toArrow()["window"].to_pylist(), f"S{length}"
        )
        release(sample)

    def prepare(
        self, prefixes: Prefixes, symbols: PrefixRanks
    ) -> tuple[PrefixLayout, list[PrefixRanks]]:
        """Return the record layout and sort inputs, first ranking sampled suffixes if needed."""
        if prefixes.depth <= _MAX_SHORT_PREFIX_DEPTH:
            return ShortPrefixLayout(prefixes.depth), [symbols]
        layout = DifferenceCoverLayout(prefixes.depth)
        triple_ranks = self._name_triples(symbols)
        sampled = Prefixes(prefixes.level + 1, layout.sampled_depth)
        return layout, [
            symbols,
            self.exchange(sampled, *self.prepare(sampled, triple_ranks)),
        ]

    def _name_triples(self, symbols: PrefixRanks) -> PrefixRanks:
        triples = Prefixes(symbols.prefixes.level + 1, 1)
        if triples.span == 3:
            return PrefixRanks(triples, np.dtype(np.uint32))
        return self.exchange(triples, ShortPrefixLayout(3), [symbols], keep_inputs=True)

    def exchange(
        self,
        prefixes: Prefixes,
        layout: PrefixLayout,
        inputs: Sequence[PrefixRanks],
        ranks: bool = True,
        keep_inputs: bool = False,
    ) -> PrefixRanks:
        """Sort the prefixes and store their ranks, or duplicate flags if ``ranks`` is false."""
        splitters = Splitters(self._splitters, prefixes.span)
        response_type = np.dtype(np.uint32 if ranks else bool)
        record_type = layout.record_type(*(x.dtype for x in inputs))
        input_cols = [x.column for x in inputs if x.column]
        input_blocks = self.blocks.select("block", "text", "ends", *input_cols)

        def sort_bucket(requests: pa.Table) -> pa.Table:
            return _solve(layout, record_type, ranks, requests)

        shuffle_ratio = record_type.itemsize * prefixes.sample().mean()
        num_waves = math.ceil(
            min(shuffle_ratio / self._wave_factor, splitters.buckets / self._cores)
        )
        wave_bounds = [
            splitters.buckets * wave // num_waves for wave in range(num_waves + 1)
        ]
        wave_responses = []
        for start, end in pairwise(wave_bounds):
            build_requests = partial(
                _build_bucket_requests,
                prefixes,
                layout,
                inputs,
                splitters,
                range(start, end),
            )
            requests = input_blocks.mapInArrow(
                build_requests, "bucket int, block long, records binary"
            )
            responses = requests.groupBy("bucket").applyInArrow(
                sort_bucket, "bucket int, block long, distinct long, answers binary"
            )
            wave_responses.append(materialize(responses, "replies"))
        responses = reduce(DataFrame.union, wave_responses)

        # Ranks start at 0 in each bucket. Offsetting buckets by multiples of the largest distinct
        # count makes them globally ordered.
        rank_stride, dtype = 0, response_type
        if ranks:
            rank_stride = responses.agg(F.max("distinct")).first()[0]
            dtype = np.promote_types(
                dtype, np.min_scalar_type(rank_stride * splitters.buckets)
            )
        result = PrefixRanks(
            prefixes, dtype, f"level_{prefixes.level}_depth_{prefixes.depth}"
        )
        base_blocks = self.blocks if keep_inputs else self.blocks.drop(*input_cols)

        def merge_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _merge_bucket_responses(
                result, splitters, response_type, rank_stride, block, responses
            )

        cogrouped = base_blocks.groupBy("block").cogroup(
            responses.drop("distinct").groupBy("block")
        )
        blocks = cogrouped.applyInArrow(
            merge_responses, f"{base_blocks.schema.toDDL()}, {result.column} binary"
        )
        previous_blocks, self.blocks = self.blocks, materialize(blocks, "blocks")
        release(previous_blocks, *wave_responses)
        return result


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate sorted pieces into blocks whose ids follow the same order."""
    for batch in batches:
        for rows in iter_chunks(batch["piece"], block_bytes):
            pieces = batch[rows]
            ends = np.cumsum(
                pc.binary_length(pieces["piece"]).to_numpy(), dtype=np.int32
            )
            yield pa.record_batch(
                {
                    "block": pieces["number"][:1],
                    "text": [b"".join(pieces["piece"].to_pylist())],
                    "ends": [ends.tobytes()],
                    "places": pa.ListArray.from_arrays(
                        [0, len(pieces)], pieces["place"]
                    ),
                }
            )


def _sample_prefixes(
    length: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample from all offsets, since triples also start near a piece's end where no window fits."""
    for row in _rows(batches):
        text, rng = row["text"][0].as_py(), np.random.default_rng(
            row["block"][0].as_py()
        )
        starts = rng.integers(len(text), size=rng.poisson(rate * len(text))).tolist()
        windows = [text[start : start + length] for start in starts]
        yield pa.record_batch({"window": pa.array(windows, pa.binary())})


def _build_bucket_requests(
    prefixes: Prefixes,
    layout: PrefixLayout,
    inputs: Sequence[PrefixRanks],
    splitters: Splitters,
    wave: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one request row for each non-empty (block, bucket) pair in the wave."""
    for row in _rows(batches):
        block = Block(row)
        assignments = block.routes(prefixes, splitters, wave)
        stride = inputs[0].prefixes.unit
        records = layout.records(
            assignments.starts, stride, *map(block.numbers, inputs)
        )
        nonempty_buckets = np.flatnonzero(assignments.counts)
        yield pa.record_batch(
            {
                "bucket": (wave.start + nonempty_buckets).astype(np.int32),
                "block": pa.repeat(row["block"][0], len(nonempty_buckets)),
                "records": pack_binary_arrays(
                    records, assignments.counts[nonempty_buckets]
                ),
            }
        )


def _solve(
    layout: PrefixLayout, record_type: np.dtype, ranks: bool, requests: pa.Table
) -> pa.Table:
    """Sort one bucket and return its ranks or duplicate flags. Ties stay in text order."""
    by_block = np.argsort(requests["block"].to_numpy())
    records = unpack_binary_arrays(
        (requests["records"][row] for row in by_block), record_type
    )
    order = layout.order(records)
    is_repeat = np.append(False, layout.equals_previous(records, order))
    sorted_results = np.cumsum(~is_repeat, dtype=np.uint32) - 1 if ranks else is_repeat
    results = np.empty_like(sorted_results)
    results[order] = sorted_results

    counts = (
        pc.binary_length(requests["records"]).to_numpy()[by_block]
        // record_type.itemsize
    )
    return pa.table(
        {
            "bucket": requests["bucket"].take(by_block),
            "block": requests["block"].take(by_block),
            "distinct": np.full(len(requests), np.count_nonzero(~is_repeat)),
            "answers": pack_binary_arrays(results, counts),
        }
    )


def _merge_bucket_responses(
    result: PrefixRanks,
    splitters: Splitters,
    response_type: np.dtype,
    rank_stride: int,
    row: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    """Restore a block's bucket responses to text order and append them as a column."""
    block = Block(row)
    assignments = block.routes(result.prefixes, splitters, range(splitters.buckets))
    bucket_results = unpack_binary_arrays(
        responses.sort_by("bucket")["answers"], response_type
    )
    values = np.empty(len(block.text), result.dtype)
    if response_type == bool:
        values[assignments.starts] = bucket_results
        values[assignments.copies] = True
    else:
        rank_offsets = (np.arange(splitters.buckets) * rank_stride).astype(result.dtype)
        values[assignments.starts] = (
            rank_offsets.repeat(assignments.counts) + bucket_results
        )
        values[assignments.copies] = values[assignments.originals]
    prefix_values = values.compress(block.has(result.prefixes))
    return row.append_column(result.column, [[prefix_values.tobytes()]])


def _find_repeat_runs(
    repeats: PrefixRanks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        block = Block(row)
        piece_starts = np.append(0, block.ends[:-1])
        is_repeat = block.numbers(repeats)
        continues_run = np.append(False, is_repeat[1:] & is_repeat[:-1])
        continues_run[piece_starts] = False
        starts = np.flatnonzero(is_repeat & ~continues_run)
        ends = np.flatnonzero(is_repeat & ~np.append(continues_run[1:], False)) + 1
        piece_indices = np.searchsorted(block.ends, starts, "right")
        yield pa.record_batch(
            {
                "place": row["places"][0].values.take(piece_indices),
                "start": starts - piece_starts[piece_indices],
                "end": ends - piece_starts[piece_indices],
            }
        )
