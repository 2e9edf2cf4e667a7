"""Detect benchmark items in documents using only Spark's built-in functions.

Each document window with the same length as some item gets a SimHash of its word shingles. Item
fingerprints are indexed by blocks of bits: two fingerprints within ``radius`` differ in at most
``radius // blocks`` bits of some block, so an equi-join on the blocks and their variants finds every such
pair (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
Candidates are then verified by the exact weighted Jaccard similarity of their shingles.

The fraction of a window's shingles that occur anywhere in the benchmark is an upper bound on that similarity.
Windows whose bound is below the threshold are never fingerprinted, which skips most of the corpus without
affecting recall.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from outlay.llm.documents import ROW_KEY, select_keyed_texts, filter_by_row_keys
from outlay.scale.joins import (
    Lookup,
    join_lookups,
    null_safe_join,
    get_shuffle_partitions,
)
from outlay.scale.scratch import Stored, materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"
_TILE_KEY = [*ROW_KEY, "tile"]
_WINDOW_KEY = [*ROW_KEY, "start", "length", "item", "item_weight"]


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters. At a similarity of 0.8, fingerprints differ in about 10 of their 64 bits."""

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 17
    blocks: int = 6


@dataclass(frozen=True)
class _Votes:
    """SimHash vote counters for the 64 bit positions, packed into ``width`` longs at ``width`` bits per counter."""

    width: int

    @classmethod
    def for_up_to(cls, max_hashes: int) -> "_Votes":
        return cls(
            next(
                width
                for width in (11, 16, 32, 64)
                if max_hashes < 2 ** cls(width).headroom
            )
        )

    @property
    def headroom(self) -> int:
        """Usable bits per counter. The highest counter must leave room for a carry and the sign bit."""
        return 62 - 63 // self.width * self.width

    @property
    def _ones(self) -> int:
        return sum(1 << bit for bit in range(0, 64, self.width))

    def of(self, shingle: Column) -> list[Column]:
        """Return the packed votes of one hash. Votes can be summed, and the sums subtracted."""
        return [
            shiftrightunsigned(shingle, shift).bitwiseAND(self._ones)
            for shift in range(self.width)
        ]

    def majority(self, vote_sums: list[Column], hash_count: Column) -> Column:
        """Compute the fingerprint by biasing each counter to carry exactly when it exceeds half of ``hash_count``."""
        bias = (2**self.headroom - 1 - shiftright(hash_count, 1)).cast(
            "long"
        ) * self._ones
        carries = (
            shiftright(vote_sum + bias, self.headroom).bitwiseAND(self._ones)
            for vote_sum in vote_sums
        )
        shifted_carries = (
            shiftleft(carry, shift) for shift, carry in enumerate(carries)
        )
        return reduce(lambda acc, bits: acc.bitwiseOR(bits), shifted_carries)


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0).alias("words")


def _explode_shingles(df: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Explode ``words`` into one row per ``width``-word shingle, with the keys, ``position`` and ``shingle`` hash."""
    words = col("words")
    positions = explode(
        when(F.size(words) >= width, sequence(lit(0), F.size(words) - width))
    )
    shingle = xxhash64(*(words[col("position") + offset] for offset in range(width)))
    return df.select(*keys, words, positions.alias("position")).select(
        *keys, "position", shingle.alias("shingle")
    )


def _join_lookup(
    df: DataFrame, table: Stored, keys: list[str], how: str = "inner"
) -> DataFrame:
    return join_lookups(df, Lookup(table, keys, how, bulky_rows=True))


def _block_bits(block: int, config: MatchConfig) -> range:
    return range(64 * block // config.blocks, 64 * (block + 1) // config.blocks)


def _bits_to_signed_long(bits: range | tuple[int, ...]) -> int:
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


def _block_masks(config: MatchConfig) -> Column:
    return lit(
        [
            _bits_to_signed_long(_block_bits(block, config))
            for block in range(config.blocks)
        ]
    ).cast("array<long>")


def _block_key(fingerprint: Column) -> Column:
    return xxhash64("size", "mask", fingerprint.bitwiseAND(col("mask"))).alias(
        "block_key"
    )


def build_block_index(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Build a ``block_key`` for each ``fingerprint`` block and its variants within ``radius // blocks`` bit flips."""
    flip_counts = range(config.radius // config.blocks + 1)
    variants = [
        [
            _bits_to_signed_long(flipped)
            for count in flip_counts
            for flipped in combinations(bits, count)
        ]
        for bits in (_block_bits(block, config) for block in range(config.blocks))
    ]
    flip_masks = from_json(lit(str(variants)), "array<array<long>>")
    return (
        items.select("*", posexplode(_block_masks(config)).alias("block", "mask"))
        .withColumn("flips", explode(flip_masks[col("block")]))
        .select(
            _block_key(col("fingerprint").bitwiseXOR(col("flips"))),
            col("fingerprint").alias("item_fingerprint"),
            *items.drop("fingerprint", "size").columns,
        )
    )


def join_within_radius(
    windows: DataFrame, index: Stored, config: MatchConfig
) -> DataFrame:
    """Join each window to the items of the same ``size`` within the Hamming radius, returning each pair once."""
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    masks = _block_masks(config)
    max_flips = config.radius // config.blocks
    near_blocks = (
        when(bit_count(diff_bits.bitwiseAND(masks[n])) <= max_flips, n)
        for n in range(config.blocks)
    )
    probes = windows.select("*", posexplode(masks).alias("block", "mask"))
    return (
        _join_lookup(
            probes.select("*", _block_key(col("fingerprint"))), index, ["block_key"]
        )
        .filter(
            (bit_count(diff_bits) <= config.radius)
            & (coalesce(*near_blocks) == col("block"))
        )
        .drop("block", "mask", "block_key")
    )


@dataclass(frozen=True)
class _BenchmarkTables:
    """Benchmark lookup tables. Items with identical words share one ``item`` key, and ``size`` is in shingles."""

    names: Stored
    weights: Stored
    item_shingles: Stored
    index: Stored
    sizes: list[int]

    @property
    def tile(self) -> int:
        """Window start positions per document tile, chosen so that a window ends in its own tile or the next."""
        return max(self.sizes)


def _prepare_benchmark(benchmark: DataFrame, config: MatchConfig) -> _BenchmarkTables:
    tokenized = benchmark.select("item_id", _extract_words()).withColumn(
        "item", xxhash64("words")
    )
    size = F.size("words") - config.shingle_words + 1
    item_ids = materialize(
        tokenized.select("item", "item_id", size.alias("size"))
        .filter("size > 0")
        .distinct(),
        sizes=collect_set("size"),
    )
    sizes = sorted(item_ids.metrics["sizes"]) or [1]
    shingles = _explode_shingles(
        tokenized.select("item", "words").distinct(), ["item"], config.shingle_words
    )
    item_shingles = materialize(
        shingles.groupBy("item", "shingle").agg(F.count("*").alias("item_copies"))
    )
    # Down-weight shingles shared by many items, such as a common instruction, since they don't identify an item.
    weights = materialize(
        item_shingles.rows.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    )
    votes = _Votes.for_up_to(sizes[-1])
    frequency = col("item_copies")
    vote_sums = [F.sum(vote * frequency) for vote in votes.of(col("shingle"))]
    items = (
        _join_lookup(item_shingles.rows, weights, ["shingle"])
        .groupBy("item")
        .agg(
            F.sum(frequency).cast("int").alias("size"),
            F.sum(frequency * col("weight")).alias("item_weight"),
            votes.majority(vote_sums, F.sum(frequency)).alias("fingerprint"),
        )
    )
    index = materialize(build_block_index(items, config))
    return _BenchmarkTables(
        item_ids.narrowed(item_ids.rows.drop("size")),
        weights,
        item_shingles,
        index,
        sizes,
    )


def _find_candidate_tiles(
    docs: DataFrame, benchmark: _BenchmarkTables, config: MatchConfig
) -> DataFrame:
    """Return the tiles that have enough benchmark shingles to match, with the ``words`` their windows span."""
    sized_docs = docs.select("doc_id", _extract_words()).withColumn(
        "size", F.size("words") - config.shingle_words + 1
    )
    shingles = _explode_shingles(sized_docs, ["doc_id", "size"], config.shingle_words)
    tile_id = expr(f"int(position DIV {benchmark.tile})")
    candidates = materialize(
        _join_lookup(shingles, benchmark.weights, ["shingle"], "left_semi")
        .select(
            "doc_id",
            "size",
            explode(sequence(greatest(tile_id - 1, lit(0)), tile_id)).alias("tile"),
        )
        .groupBy("doc_id", "tile")
        .agg(
            (F.count("*") / least(F.min("size"), lit(benchmark.sizes[0]))).alias(
                "best_possible"
            )
        )
        .filter(col("best_possible") >= config.similarity)
        .groupBy("doc_id")
        .agg(collect_list("tile").alias("tiles"))
    )
    span = 2 * benchmark.tile + config.shingle_words - 2

    def slice_tile(tile: Column) -> Column:
        return struct(
            tile.alias("tile"),
            F.slice("words", tile * benchmark.tile + 1, span).alias("words"),
            *ROW_KEY,
        )

    tokenized = _join_lookup(select_keyed_texts(docs), candidates, ["doc_id"]).select(
        *ROW_KEY, "tiles", _extract_words()
    )
    return materialize(
        tokenized.select(inline(transform("tiles", slice_tile))).distinct()
    ).rows


def _fingerprint_windows(
    tiles: DataFrame, benchmark: _BenchmarkTables, config: MatchConfig
) -> DataFrame:
    """Compute each candidate window's ``fingerprint`` from the difference of two prefix sums of votes."""
    votes = _Votes.for_up_to(2 * benchmark.tile)
    # An explicit partition count stops AQE from coalescing partitions that are small only until windows are exploded.
    tiles = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY)
    cumulative = (
        Window.partitionBy(*_TILE_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = [F.count("weight"), *map(F.sum, votes.of(col("shingle")))]
    prefix_sums = (
        _join_lookup(
            _explode_shingles(tiles, _TILE_KEY, config.shingle_words),
            benchmark.weights,
            ["shingle"],
            "left",
        )
        .select(
            *_TILE_KEY,
            "position",
            array(*(total.over(cumulative) for total in totals)).alias("totals"),
        )
        .groupBy(*_TILE_KEY)
        .agg(sort_array(collect_list(struct("position", "totals"))).alias("steps"))
        .select(
            *_TILE_KEY,
            F.size("steps").alias("available"),
            concat(
                array_repeat(lit(0).cast("long"), len(totals)), flatten("steps.totals")
            ).alias("totals"),
        )
    )
    available = col("available")
    offset = col("offset")
    length = col("length")

    def window_sum(index: int) -> Column:
        return (
            col("totals")[(offset + length) * len(totals) + index]
            - col("totals")[offset * len(totals) + index]
        )

    return (
        prefix_sums.withColumn("size", explode(lit(benchmark.sizes)))
        .filter((col("size") <= available) | (col("tile") == 0))
        .withColumn("length", least("size", available))
        .withColumn(
            "offset",
            explode(
                sequence(lit(0), least(available - length, lit(benchmark.tile - 1)))
            ),
        )
        .filter(window_sum(0) / length >= config.similarity)
        .withColumn(
            "fingerprint",
            votes.majority(
                [window_sum(index) for index in range(1, len(totals))], length
            ),
        )
        .drop("totals", "available")
    )


def _verify_candidates(
    candidates: DataFrame,
    tiles: DataFrame,
    benchmark: _BenchmarkTables,
    config: MatchConfig,
) -> DataFrame:
    """Compute the exact ``similarity`` of each window-item pair and keep those that meet the threshold."""
    words = F.slice(
        "words", col("offset") + 1, col("length") + config.shingle_words - 1
    )
    start = col("tile") * benchmark.tile + col("offset")
    windows = null_safe_join(candidates, tiles, _TILE_KEY).withColumns(
        {"words": words, "start": start}
    )
    shingles = _explode_shingles(
        windows.repartition(*ROW_KEY, "start"), _WINDOW_KEY, config.shingle_words
    )
    shingle_counts = shingles.groupBy(*_WINDOW_KEY, "shingle").agg(
        F.count("*").alias("copies")
    )
    weighted = _join_lookup(shingle_counts, benchmark.weights, ["shingle"], "left")
    weight = coalesce("weight", lit(1.0))
    intersection = F.sum(weight * least("copies", zeroifnull("item_copies")))
    similarity = F.round(
        intersection
        / (F.sum(weight * col("copies")) + col("item_weight") - intersection),
        9,
    )
    return (
        _join_lookup(weighted, benchmark.item_shingles, ["item", "shingle"], "left")
        .groupBy(*_WINDOW_KEY)
        .agg(similarity.alias("similarity"))
        .filter(col("similarity") >= config.similarity)
    )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best-matching window for each document (``doc_id``, ``text_hash``) and ``item_id`` it contains.

    Each row has the window's ``similarity``, zero-based ``start_word`` (the earliest on ties) and ``n_words``.
    Case and punctuation are ignored, and a document shorter than an item is treated as one window. Null and
    empty texts, and texts shorter than a shingle, never match. Duplicate rows produce one result, null ids
    are kept, other columns are ignored, and the result is empty if either input is.

    Benchmark tables are broadcast if their measured size allows; otherwise a salted join is used.
    """
    tables = _prepare_benchmark(benchmark, config)
    tiles = _find_candidate_tiles(docs, tables, config)
    candidates = materialize(
        join_within_radius(
            _fingerprint_windows(tiles, tables, config), tables.index, config
        )
    ).rows
    best_matches = (
        _verify_candidates(candidates, tiles, tables, config)
        .groupBy(*ROW_KEY, "item", "length")
        .agg(
            F.max(struct("similarity", (-col("start")).alias("earliness"))).alias(
                "best"
            )
        )
    )
    return _join_lookup(best_matches, tables.names, ["item"]).select(
        *ROW_KEY,
        "item_id",
        "best.similarity",
        (-col("best.earliness")).alias("start_word"),
        (col("length") + config.shingle_words - 1).alias("n_words"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the ``matched_items`` count and the highest ``similarity`` per input row."""
    matches = materialize(
        find_benchmark_passages(docs, benchmark, config)
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("matched_items"), F.max("similarity").alias("similarity")
        )
    )
    return _join_lookup(
        select_keyed_texts(docs).drop("text"), matches, ROW_KEY, "left"
    ).select(
        "doc_id",
        isnotnull("similarity").alias("contaminated"),
        *(zeroifnull(name).alias(name) for name in ("matched_items", "similarity")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns. Duplicates are kept or dropped together."""
    contaminated_keys = (
        find_benchmark_passages(docs, benchmark, config).select(*ROW_KEY).distinct()
    )
    return filter_by_row_keys(docs, materialize(contaminated_keys), "left_anti")
