"""Near-duplicate detection using SimHash (Charikar, 2002) and exact, tiled Hamming comparison.

The difference in popcount is a lower bound on the Hamming distance between two fingerprints, and
between any of their corresponding parts. Distinct fingerprints are therefore grouped into cells by
per-part popcount, and cells are split into tiles. Two tiles are compared (XOR and popcount) only if
the L1 distance between their cells is within the radius. This pruning has no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cabtally.functions.numbers import array_literal
from cabtally.llm.batches import map_texts
from cabtally.llm.frames import join_lookup, unique_column_name
from cabtally.operators.dedup import deduplicate
from cabtally.operators.graphs import connected_components
from cabtally.sources.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
TILE_ROWS = 4096

_SEED = 42

# More parts prune more pairs, but replicate each tile to more neighbouring cells (417 for 8 parts).
_MAX_PARTS = 8

# Number of pairs compared per numpy call, small enough to fit in the CPU cache.
_PAIR_BATCH_SIZE = 1 << 16

# Number of edges a task buffers before reducing them to a spanning forest.
_EDGE_BATCH_SIZE = 1 << 20


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint by strict bitwise majority vote over the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_text(text: bytes) -> bytes:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(votes > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> np.ndarray:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return np.frombuffer(b"".join(map(fingerprint_text, encoded)), np.int64)

    return map_texts(fingerprint_batch, "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    minimum id in the connected component. Texts without words form one group. Duplicate rows are
    preserved. The minimum ignores nulls, so it is null only if every id in the group is null.
    """
    hashed = docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    hashed = materialize(hashed, "fingerprints")
    grouped = _with_group_representatives(hashed, col("doc_id"), radius, tile_rows)
    return grouped.withColumnRenamed("leader", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept (nulls last). Ties are broken by a hash of the text.
    """
    row_key = struct(
        isnull("doc_id").alias("last"), "doc_id", xxhash64("text").alias("tie")
    )
    hashed = docs.select(
        row_key.alias("key"), simhash("text", shingle_words).alias("fingerprint")
    )
    grouped = _with_group_representatives(
        materialize(hashed, "fingerprints"), col("key"), radius, tile_rows
    )

    # Most rows are unique and kept, so the lookup only holds keys to drop or deduplicate.
    keep_col = unique_column_name(docs, "stays")
    duplicate_keys = (
        grouped.groupBy("key")
        .agg(
            expr("bool_or(key <=> leader)").alias(keep_col), F.count("*").alias("rows")
        )
        .filter(~col(keep_col) | (col("rows") > 1))
    )
    flagged = join_lookup(docs, row_key, duplicate_keys.drop("rows"), row_key)
    repeated = flagged.filter(keep_col).drop(keep_col)
    keyed = repeated.select(row_key.alias("key"), struct("*").alias("row"))
    deduplicated = deduplicate(keyed, ["key"]).select("row.*")
    return flagged.filter(isnull(keep_col)).drop(keep_col).union(deduplicated)


def _with_group_representatives(
    df: DataFrame, sort_key: Column, radius: int, tile_rows: int
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``sort_key`` in each row's connected component."""
    fingerprint_stats = df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("least"), F.count("*").alias("rows")
    )
    fingerprint_stats = materialize(fingerprint_stats, "classes")
    edges = build_fingerprint_edges(
        fingerprint_stats.select("fingerprint"), radius, tile_rows
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = fingerprint_stats.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    members = materialize(members, "members")

    groups = (
        members.groupBy(col("component").alias("key"))
        .agg(F.min("least").alias("leader"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
    )
    labelled = join_lookup(
        members, col("component"), groups.drop("rows"), col("fingerprint")
    )
    leaders = labelled.filter("leader IS NOT NULL").selectExpr(
        "fingerprint AS key", "leader"
    )
    joined = join_lookup(df, col("fingerprint"), leaders, sort_key)
    return joined.withColumn("leader", coalesce("leader", sort_key))


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build edges (``source``, ``target``) connecting fingerprints within ``radius`` bits.

    ``fingerprints`` must be unique on ``fingerprint`` and is read several times. Tasks emit
    spanning forests, which preserve connectivity without listing every pair in a dense group.
    """
    num_parts = _choose_num_parts(fingerprints.count(), tile_rows)
    base = math.ceil(64 / num_parts) + 1 + 2 * radius
    with_cell = fingerprints.withColumn(
        "cell", _cell_id("fingerprint", num_parts, base)
    )

    # The number of parts bounds the number of cells, so split large cells into multiple tiles.
    tile_counts = with_cell.groupBy("cell").agg(
        ceil(F.count("*") / tile_rows).alias("tiles")
    )
    with_counts = join_lookup(
        with_cell,
        col("cell"),
        tile_counts.withColumnRenamed("cell", "key"),
        col("fingerprint"),
    )
    tile = pmod(F.hash("fingerprint"), "tiles").alias("tile")
    tiles = with_counts.groupBy("cell", tile).agg(
        collect_list("fingerprint").alias("members")
    )
    tiles = materialize(tiles, "tiles")

    offsets = array_literal(
        [x for x in _neighbour_cell_offsets(num_parts, radius, base) if x >= 0],
        "bigint",
    )
    probe_tiles = tiles.select("*", explode(offsets).alias("step")).selectExpr(
        "cell + step AS cell", "step", "tile AS home_tile", "members AS visitors"
    )
    # Sort-merge join on tile rather than broadcasting, to spread a skewed cell across many tasks.
    tile_pairs = (
        probe_tiles.join(tiles.select("cell", "tile"), "cell")
        .filter("step > 0 OR home_tile <= tile")
        .join(tiles.hint("merge"), ["cell", "tile"])
        .select("visitors", "members")
    )
    return tile_pairs.mapInArrow(
        lambda batches: _compare_tiles(batches, radius), "source long, target long"
    )


def _choose_num_parts(num_fingerprints: int, tile_rows: int) -> int:
    """Return the fewest parts that keep the largest cell near one tile, given random input."""
    for num_parts in range(1, _MAX_PARTS):
        mode_probability = math.sqrt(2 * num_parts / (64 * math.pi))
        if num_fingerprints * mode_probability**num_parts <= tile_rows:
            return num_parts
    return _MAX_PARTS


def _cell_id(fingerprint_col: str, num_parts: int, base: int) -> Column:
    """Encode the per-part popcounts as the digits of a single integer in the given ``base``."""
    boundaries = [64 * part // num_parts for part in range(num_parts + 1)]
    popcounts = (
        bit_count(
            shiftrightunsigned(shiftleft(fingerprint_col, low), 64 - (high - low))
        )
        for low, high in pairwise(boundaries)
    )
    return sum(count.cast("long") * base**i for i, count in enumerate(popcounts))


def _neighbour_cell_offsets(num_parts: int, radius: int, base: int) -> list[int]:
    """Return the id offsets of all cells whose popcounts are within L1 distance ``radius``."""
    if not num_parts:
        return [0]
    return [
        delta + base * rest
        for delta in range(-radius, radius + 1)
        for rest in _neighbour_cell_offsets(num_parts - 1, radius - abs(delta), base)
    ]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edges, num_edges = [], 0
    for batch in batches:
        for left_tile, right_tile in zip(batch["visitors"], batch["members"]):
            for matches in _pairs_within_radius(
                left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
            ):
                edges.append(matches)
                num_edges += matches.shape[1]
                if num_edges >= _EDGE_BATCH_SIZE:
                    yield _spanning_forest(np.hstack(edges))
                    edges, num_edges = [], 0
    if edges:
        yield _spanning_forest(np.hstack(edges))


def _pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    batch_rows = max(1, _PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_rows):
        distances = np.bitwise_count(
            _pairwise_xor(left[start : start + batch_rows], right)
        )
        matches = np.flatnonzero(distances <= radius)
        if len(matches):
            yield np.stack(
                [left[start + matches // len(right)], right[matches % len(right)]]
            )


def _pairwise_xor(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the XOR of all pairs as uint64, since numpy's signed popcount uses absolute values."""
    return (left[:, None] ^ right).view(np.uint64)


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = nodes[parent] != nodes
    return pa.record_batch(
        {"source": nodes[is_child], "target": nodes[parent][is_child]}
    )
