"""Mix corpus sources to target weights in fixed-length blocks, treating each word as a token.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its per-source slot counts from a multinomial. Probabilities are proportional
   to the remaining quotas, so shard composition varies while every source meets its word target exactly.
3. A source's n-th slot gets the n-th index of a pseudorandom permutation of its blocks, with a new
   permutation for each epoch. Permutations are computed per index and never materialized.
4. Slots are joined to blocks on source and block index.

Planning uses only word counts. Text is shuffled only when documents or blocks are requested from the plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hazeline.llm.ragged import concat_ranges
from hazeline.llm.tasks import Batches, configure_executors
from hazeline.operators.frames import with_columns_evaluated_once
from hazeline.operators.ranking import first_row_per_key
from hazeline.sources.scratch import checkpointed

Source = str | None

MAX_SOURCES = 100_000

# Matches a word and its trailing whitespace. In Java, \s matches space and the range from tab to carriage return.
_WORD_PATTERN = r"\S+\s*"
# Number of hash buckets (lanes) per source, so that no single task has to sort an entire large source.
_LANES = 4096
# Shards within a cycle are sampled sequentially and together match the target proportions exactly.
_SHARDS_PER_CYCLE = 32
# Number of duplicate rows to process per task.
_COPIES_AT_ONCE = 100_000


@dataclass(frozen=True)
class MixPlan:
    """A plan that assigns document word ranges to output blocks.

    Attributes:
        spans: One row per word range. ``shard``, ``slot`` and ``position`` locate it in the output, ``key`` and
            ``copy`` identify the input row, ``first_word`` and ``n_words`` give the range, and ``epoch`` the pass.
    """

    spans: DataFrame
    _packed: DataFrame
    _rows: DataFrame
    _id_column: str
    _text_column: str

    def usage(self) -> DataFrame:
        """Return each document's id, ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        sampled_counts = self.spans.groupBy("key", "copy").agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self._packed.join(sampled_counts, ["key", "copy"], "left").fillna(
            0, ["taken"]
        )
        return usage_df.select(
            col("key.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            "taken",
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document for each epoch in which it is sampled.

        Fully sampled documents are unchanged. Partially sampled documents contain only the sampled words.
        Rows with the same id, source and text are all emitted as copies of one representative row.
        """
        parts = array_sort(collect_list(struct("first_word", "n_words"))).alias("parts")
        is_whole = (F.sum("n_words") == F.max("size")).alias("is_whole")
        sampled_df = self._with_rows(
            self.spans.groupBy("key", "copy", "epoch").agg(parts, is_whole)
        )
        sampled_df = with_columns_evaluated_once(
            sampled_df, words=when(~col("is_whole"), self._words())
        )
        excerpt = array_join(
            flatten(
                transform(
                    "parts", lambda part: _slice_words(part.first_word, part.n_words)
                )
            ),
            "",
        )
        excerpt_row = col("row").withField(f"`{self._text_column}`", excerpt)
        return sampled_df.select(
            when(col("is_whole"), col("row")).otherwise(excerpt_row).alias("row")
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return one row per block: ``shard``, ``slot``, ``source``, ``n_words`` and ``parts`` (its ids and texts)."""
        doc_spans = collect_list(
            struct("shard", "slot", "position", "first_word", "n_words")
        ).alias("places")
        sampled_df = self._with_rows(self.spans.groupBy("key", "copy").agg(doc_spans))
        text_spans = transform(
            "places",
            lambda span: span.withField(
                "text", array_join(_slice_words(span.first_word, span.n_words), "")
            ),
        )
        parts_df = with_columns_evaluated_once(sampled_df, words=self._words()).select(
            "source", "key.id", inline(text_spans)
        )
        sorted_parts = array_sort(collect_list(struct("position", "id", "text"))).alias(
            "parts"
        )
        return parts_df.groupBy("shard", "slot", "source").agg(
            F.sum("n_words").alias("n_words"), sorted_parts
        )

    def _with_rows(self, sampled_df: DataFrame) -> DataFrame:
        if "salt" not in self._rows.columns:
            return self._rows.join(sampled_df, "key")
        return self._rows.join(
            sampled_df.withColumn("salt", expr(f"copy div {_COPIES_AT_ONCE}")),
            ["key", "salt"],
        )

    def _words(self) -> Column:
        return regexp_extract_all(col("row")[self._text_column], lit(_WORD_PATTERN), 0)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 8192,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated across sources by ``weights``.

    No word is sampled more than ``max_epochs`` times; see ``compute_source_targets``. Blocks contain
    ``block_words`` words, except for a source's last block in each epoch. The result is deterministic for
    the same rows and ``seed``, regardless of partitioning.

    Use ``None`` as the key for the null source. Sources without a weight are not sampled. Null, empty and
    blank texts contribute no words, and long texts span multiple blocks. Duplicate rows and rows with null or
    duplicate ids are each counted separately. Other columns are ignored, and empty input yields an empty mix.
    """
    if (
        min(block_words, shard_blocks, max_epochs) < 1
        or min(budget, seed, *weights.values()) < 0
    ):
        raise ValueError(
            "sizes and max_epochs must be positive, and the budget, seed and weights not negative"
        )
    spark = docs.sparkSession
    configure_executors(spark)
    key = struct(
        col(id_column).alias("id"),
        xxhash64(source_column, lit(0), text_column).alias("content"),
    )
    keyed_df = docs.select(
        key.alias("key"),
        col(source_column).cast("string").alias("source"),
        zeroifnull(regexp_count(text_column, lit(_WORD_PATTERN)))
        .cast("long")
        .alias("size"),
        struct("*").alias("row"),
    )
    counts_df = checkpointed(
        keyed_df.groupBy("key", "source", "size").agg(count("*").alias("copies"))
    )

    names = sorted(weights, key=_source_sort_key)
    source_lookup = pa.table(
        {"name": pa.array(names, pa.string()), "source_number": np.arange(len(names))}
    )
    agg_exprs = (
        expr("sum(size * copies) AS words"),
        expr("sum(copies - 1) AS repeats"),
        expr("max(copies) AS most"),
    )
    source_stats = (
        _join_sources(counts_df, source_lookup)
        .groupBy("source_number")
        .agg(*agg_exprs)
        .collect()
    )
    word_counts = {row.source_number: row.words for row in source_stats}
    sizes = {
        name: word_counts.get(source_number, 0)
        for source_number, name in enumerate(names)
    }
    targets = compute_source_targets(
        sizes, weights, budget * sum(word_counts.values()), max_epochs
    )
    sizes, targets = np.array([sizes[n] for n in names], np.int64), np.array(
        [targets[n] for n in names], np.float64
    )

    exploded_df = _explode_copies(counts_df, sum(row.repeats for row in source_stats))
    packed = _join_sources(
        _packed(exploded_df, seed),
        source_lookup.append_column("target", pa.array(targets)),
    )
    packed = checkpointed(packed.fillna(0.0, ["target"]))
    sampler = _SlotSampler(
        sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    n_tasks = min(sampler.n_cycles, int(spark.conf.get("spark.sql.shuffle.partitions")))
    slots = spark.range(sampler.n_cycles, numPartitions=n_tasks or 1).mapInArrow(
        sampler.slots, _SlotSampler.COLUMNS
    )
    deduplicated_df = first_row_per_key(keyed_df.drop("size"), ["key"], ["key"])
    if any(row.most > _COPIES_AT_ONCE for row in source_stats):
        # Salt the join key per chunk of copies: identical rows compress so well that Spark wouldn't detect the skew.
        salts_df = counts_df.select(
            "key", expr(f"explode(sequence(0, copies div {_COPIES_AT_ONCE})) AS salt")
        )
        deduplicated_df = deduplicated_df.join(salts_df, "key")
    return MixPlan(
        _build_spans(packed, slots, block_words),
        packed,
        deduplicated_df,
        id_column,
        text_column,
    )


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    targets = dict.fromkeys(weights, 0.0)
    saturation_order = sorted(
        filter(weights.get, weights), key=lambda name: sizes[name] / weights[name]
    )
    remaining_weights = np.cumsum(
        [weights[name] for name in reversed(saturation_order)]
    )[::-1]
    words_per_weight = None
    for name, remaining_weight in zip(saturation_order, remaining_weights, strict=True):
        if (
            words_per_weight is None
            and total * weights[name] / remaining_weight <= max_epochs * sizes[name]
        ):
            words_per_weight = total / remaining_weight
        targets[name] = float(
            max_epochs * sizes[name]
            if words_per_weight is None
            else words_per_weight * weights[name]
        )
        total -= targets[name]
    return targets


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> dict[Source, float]:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and null last.

    Raises:
        ValueError: if there are more than ``MAX_SOURCES`` sources.
    """
    sources = (
        docs.select(col(source_column).cast("string"))
        .distinct()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"{source_column} has more than {MAX_SOURCES} values")
    return dict(
        zip(sorted((row[0] for row in sources), key=_source_sort_key), cycle(pattern))
    )


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        left = permuted[pending] >> bits
        right = permuted[pending] & (1 << bits) - 1
        for _ in range(4):
            key = _splitmix64_finalize(key + 1)
            left, right = (
                right,
                left ^ _splitmix64_finalize(right ^ key) & (1 << bits) - 1,
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending].astype(np.int64) >= sizes[pending]]
    return permuted.astype(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class _SlotSampler:
    """Assigns blocks to shard slots. ``sizes`` and ``quotas`` are the available and target word counts per source."""

    COLUMNS = "shard long, slot long, source_number long, epoch long, block long, block_size long"

    def __init__(
        self,
        sizes: np.ndarray,
        quotas: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self.sizes = sizes
        self.quotas = quotas
        self.block_words = block_words
        self.seed = seed
        self.n_blocks = -(-sizes // block_words)
        full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self.n_draws = full_epochs * self.n_blocks - (-remainder // block_words)
        self.n_shards = int(-(-self.n_draws.sum() // shard_blocks))
        self.n_cycles = -(-self.n_shards // _SHARDS_PER_CYCLE)
        self.keys = np.random.default_rng(seed).integers(
            2**64, size=len(sizes), dtype=np.uint64
        )

    def slots(self, cycle_batches: Batches) -> Batches:
        """Yield one record batch of slot assignments for each shard in the given cycles."""
        for cycle_id in (
            cycle_id for batch in cycle_batches for cycle_id in batch["id"].to_pylist()
        ):
            start = cycle_id * _SHARDS_PER_CYCLE
            stop = min((cycle_id + 1) * _SHARDS_PER_CYCLE, self.n_shards)
            drawn = self.n_draws * start // self.n_shards
            target_draws = self.n_draws * stop // self.n_shards
            for shard in range(start, stop):
                rng = np.random.default_rng([self.seed, 1, shard])
                counts = _sample_capped_multinomial(
                    rng,
                    (target_draws - drawn).sum() // (stop - shard),
                    target_draws - drawn,
                )
                sources = np.repeat(np.arange(len(counts)), counts)
                slot_columns = {
                    "shard": np.full(len(sources), shard),
                    "slot": rng.permutation(len(sources)),
                }
                yield pa.record_batch(
                    slot_columns | self._blocks(sources, concat_ranges(drawn, counts))
                )
                drawn += counts

    def _blocks(
        self, sources: np.ndarray, draw_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map draws to blocks. A partial block comes last in each epoch, so the word count before any draw is known."""
        epoch, block = np.divmod(draw_indices, self.n_blocks[sources])
        remaining_words = (
            self.quotas[sources]
            - epoch * self.sizes[sources]
            - block * self.block_words
        )
        n_full_blocks = self.sizes[sources] // self.block_words
        keys = _splitmix64_finalize(self.keys[sources] + epoch.astype(np.uint64))
        is_full = block < n_full_blocks
        block[is_full] = permute_indices(
            block[is_full], n_full_blocks[is_full], keys[is_full]
        )
        block_size = np.minimum(remaining_words, self.block_words)
        return {
            "source_number": sources,
            "epoch": epoch,
            "block": block,
            "block_size": block_size,
        }


def _sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, caps: np.ndarray
) -> np.ndarray:
    """Sample per-source counts that sum to ``n_slots``, resampling any draws that exceed a source's cap."""
    counts = np.zeros_like(caps)
    while n_unfilled := n_slots - counts.sum():
        remaining = caps - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _explode_copies(counts_df: DataFrame, n_duplicates: int) -> DataFrame:
    """Explode each row into ``copies`` rows numbered by ``copy``, spreading a row's duplicates across tasks."""
    first_copies = counts_df.withColumn("copy", lit(1).cast("long"))
    if not n_duplicates:
        return first_copies
    chunks = counts_df.where("copies > 1").withColumn(
        "first", expr(f"explode(sequence(2, copies, {_COPIES_AT_ONCE}))")
    )
    copy_number = expr(
        f"explode(sequence(first, least(first + {_COPIES_AT_ONCE - 1}, copies)))"
    )
    return first_copies.union(
        chunks.repartition(-(-n_duplicates // _COPIES_AT_ONCE)).select(
            *counts_df.columns, copy_number
        )
    )


def _packed(df: DataFrame, seed: int) -> DataFrame:
    """Return each row with ``source_size`` and ``start``, its word offset within the concatenated source."""
    bucketed_df = df.withColumn(
        "lane", pmod(xxhash64("key", "copy", lit(seed)), lit(_LANES))
    )
    source_window = Window.partitionBy("source")
    lane_window = Window.partitionBy("source", "lane")
    lanes_df = bucketed_df.groupBy("source", "lane").agg(F.sum("size").alias("size"))
    lanes_df = lanes_df.select(
        struct("source", "lane").alias("source_lane"),
        (F.sum("size").over(source_window.orderBy("lane")) - col("size")).alias(
            "lane_start"
        ),
        F.sum("size").over(source_window).alias("source_size"),
    )
    offsets_df = bucketed_df.withColumn(
        "start", F.sum("size").over(lane_window.orderBy("key", "copy")) - col("size")
    )
    joined_df = offsets_df.join(
        lanes_df, struct("source", "lane") == lanes_df.source_lane
    )
    return joined_df.selectExpr(
        "key", "copy", "source", "size", "source_size", "lane_start + start AS start"
    )


def _build_spans(packed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    block_indices = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    doc_blocks = packed.where("size > 0").withColumn("block", explode(block_indices))
    block_start = col("block") * block_words
    begin = greatest("start", block_start)
    end = least(col("start") + col("size"), block_start + col("block_size"))
    # Force a sort-merge join: Spark estimates the size of slots from the cycle count and would broadcast it.
    spans = doc_blocks.join(slots.hint("merge"), ["source_number", "block"]).where(
        end > begin
    )
    span_columns = {
        "position": begin - block_start,
        "first_word": begin - col("start"),
        "n_words": end - begin,
    }
    return spans.withColumns(span_columns).select(
        "shard", "slot", "epoch", "key", "copy", "size", *span_columns
    )


def _join_sources(df: DataFrame, sources: pa.Table) -> DataFrame:
    """Left join ``sources``, which has one row per weight and is small enough to broadcast. Unmatched rows get nulls."""
    lookup_df = df.sparkSession.createDataFrame(sources)
    return df.join(
        broadcast(lookup_df), df.source.eqNullSafe(lookup_df["name"]), "left"
    ).drop("name")


def _slice_words(first_word: Column, n_words: Column) -> Column:
    return F.slice("words", first_word.cast("int") + 1, n_words.cast("int"))


def _source_sort_key(name: Source) -> tuple[bool, str]:
    return name is None, name or ""
