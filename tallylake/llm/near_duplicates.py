"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

See ``signatures`` for why every pair within the index radius shares a bucket. Buckets are never
expanded into all pairs, because a single duplicate group may be a third of the corpus:

1. Deduplicate documents with identical shingle sets, keeping the lowest ``doc_id``.
2. Compare each bucket member with the bucket's pivot, the member with the most shared keys. This
   connects nearly all of a duplicate group at linear cost.
3. Skip buckets whose members now belong to one group. From oversized buckets, prune documents with
   too many unique shingles to match, such as those that only quote a common passage.
4. Probe the whole bucket with each remaining member outside its largest group, in bounded tiles.

A pair is therefore skipped only if it provably cannot match or is already connected. A candidate
pair within the radius becomes an edge once it is verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.blocks import (
    iter_bounded_slices,
    lengths_to_offsets,
    places,
    iter_text_blocks,
)
from tallylake.llm.columns import OperatorInput, document_key, evaluate_once
from tallylake.llm.components import find_connected_components
from tallylake.llm.holders import (
    find_shared_postings,
    posting_schema,
    build_block_postings,
)
from tallylake.llm.signatures import (
    INDEX_SHIFT,
    MultiIndex,
    compute_parity_bitmap,
    iter_shingle_sets,
)
from tallylake.operators.hot_keys import sample_keys, skew_join
from tallylake.operators.sizing import estimate_fanout_partitions
from tallylake.storage import Workspace, workspace

# Approximate number of probes, and of members, per tile.
TILE_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 15
_KEY_BATCH_SIZE = 1 << 19
_SKETCH_COLUMNS = ("n_shingles", "signature", "parity")


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    data = b"".join(values.to_numpy(zero_copy_only=False))
    return np.frombuffer(data, np.uint8).reshape(len(values), -1)


class _Sketches(NamedTuple):
    n_shingles: np.ndarray
    signature: np.ndarray
    parity: np.ndarray

    @classmethod
    def of(cls, sketches: pa.StructArray) -> "_Sketches":
        n_shingles, signature, parity = (
            sketches.field(name) for name in _SKETCH_COLUMNS
        )
        return cls(
            n_shingles.to_numpy(),
            _to_byte_matrix(signature),
            _to_byte_matrix(parity).view(np.uint64),
        )

    def take(self, indices: np.ndarray) -> "_Sketches":
        return _Sketches(*(values[indices] for values in self))


@dataclass(frozen=True)
class _Matcher:
    """Match criteria and the search steps that run on executors."""

    shingle_words: int
    similarity: Fraction
    index: MultiIndex

    def reaches(self, intersection, union):
        """Check whether ``intersection / union`` meets the threshold, for columns or arrays."""
        return (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )

    def could_link(self, left: _Sketches, right: _Sketches) -> np.ndarray:
        """Return a mask of the pairs that are within the radius and could meet the threshold."""
        total_sizes = left.n_shingles + right.n_shingles
        parity_distance = np.bitwise_count(left.parity ^ right.parity).sum(
            axis=1, dtype=np.int64
        )
        min_difference = np.maximum(
            parity_distance, np.abs(left.n_shingles - right.n_shingles)
        )
        is_candidate = self.reaches(
            total_sizes - min_difference, total_sizes + min_difference
        )
        return is_candidate & self.index.within_radius(left.signature, right.signature)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = list(iter_shingle_sets(block["text"], self.shingle_words))
            yield pa.record_batch(
                {
                    "document": block["document"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": [
                        self.index.signature(shingles) for shingles in shingle_sets
                    ],
                }
            )

    def index_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_bounded_slices(
                np.full(len(batch), self.index.length), _KEY_BATCH_SIZE
            ):
                keys = self.index.keys(_to_byte_matrix(batch["signature"][chunk]))
                doc_ids = np.repeat(batch["doc_id"][chunk].to_numpy(), keys.shape[1])
                yield build_block_postings(doc_ids, key=keys.ravel())

    def profile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = list(iter_shingle_sets(block["text"], self.shingle_words))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            values = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "shared_keys": block["shared_keys"],
                    "n_shingles": sizes,
                    "signature": [
                        self.index.signature(shingles) for shingles in shingle_sets
                    ],
                    "parity": [
                        compute_parity_bitmap(shingles) for shingles in shingle_sets
                    ],
                    "shingles": pa.ListArray.from_arrays(
                        lengths_to_offsets(sizes), values
                    ),
                }
            )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (_Sketches.of(batch[f"{side}_sketch"]) for side in "ab")
            yield batch.select(["a", "b"]).filter(self.could_link(left, right))

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the (probe, member) pairs in each tile that could connect two groups."""
        for batch in batches:
            entries = batch["entries"].flatten()
            tile_sizes = batch["entries"].value_lengths().to_numpy()
            tile_starts = lengths_to_offsets(tile_sizes)
            tile_ids = places(tile_sizes)[0]
            index_number = (batch["key"].to_numpy() >> INDEX_SHIFT)[tile_ids]
            sketches = _Sketches.of(entries)
            doc_id, group, outside_largest, is_probe = (
                entries.field(name).to_numpy(zero_copy_only=False)
                for name in ("doc_id", "group", "outsider", "is_probe")
            )
            probes = np.flatnonzero(is_probe)
            for chunk in iter_bounded_slices(
                tile_sizes[tile_ids[probes]], _PAIR_BATCH_SIZE
            ):
                probe_indices, entry_offsets = places(
                    tile_sizes[tile_ids[probes[chunk]]]
                )
                a = probes[chunk][probe_indices]
                b = tile_starts[tile_ids[a]] + entry_offsets
                # Two documents outside the largest group pair up twice, once with each as the probe.
                is_duplicate_pair = outside_largest[b] & (doc_id[b] < doc_id[a])
                should_compare = (
                    ~is_probe[b] & (group[a] != group[b]) & ~is_duplicate_pair
                )
                a, b = a[should_compare], b[should_compare]
                is_candidate = self.could_link(sketches.take(a), sketches.take(b))
                a, b = a[is_candidate], b[is_candidate]
                # A pair can share several buckets, so emit it only for the first matching index.
                a_keys, b_keys = (
                    self.index.keys(sketches.signature[side]) for side in (a, b)
                )
                is_first_match = (a_keys == b_keys).argmax(axis=1) == index_number[a]
                yield pa.record_batch(
                    {"a": doc_id[a[is_first_match]], "b": doc_id[b[is_first_match]]}
                )


class _NearDuplicateSearch:
    """Spark pipeline that clusters deduplicated signatures into near-duplicate groups."""

    def __init__(
        self,
        matcher: _Matcher,
        texts: DataFrame,
        canonical_docs: DataFrame,
        work: Workspace,
        tile: int,
    ):
        self.matcher = matcher
        self.work = work
        self.tile = tile
        postings = canonical_docs.mapInArrow(matcher.index_keys, posting_schema("key"))
        self.buckets = work.store(find_shared_postings(postings, "key"), "buckets")
        shared_key_counts = self.buckets.groupBy("doc_id").agg(
            F.count("*").alias("shared_keys")
        )
        profiles = (
            texts.join(shared_key_counts, "doc_id")
            .groupBy("doc_id")
            .agg(F.min("text").alias("text"), F.min("shared_keys").alias("shared_keys"))
            .mapInArrow(
                matcher.profile,
                "doc_id bigint, shared_keys bigint, n_shingles bigint, signature binary, "
                "parity binary, shingles array<bigint>",
            )
        )
        self.profiles = work.store(profiles, "profiles")

    def groups(self) -> DataFrame:
        """Return the ``component_id`` of each ``doc_id`` that has at least one edge."""
        edges, n_edges = self._confirm(self._pivot_pairs())
        groups = find_connected_components(edges, n_edges, self.work)
        new_edges, n_new = self._confirm(self._probed_pairs(self._unsettled(groups)))
        return (
            find_connected_components(
                edges.union(new_edges), n_edges + n_new, self.work
            )
            if n_new
            else groups
        )

    def _pivot_pairs(self) -> DataFrame:
        # Pack the count and a tie-breaker into one long so this stays a hash aggregation.
        rank_expr = "shiftleft(shared_keys, 48) + shiftrightunsigned(xxhash64(doc_id), 16) AS rank"
        ranked = self.buckets.join(
            self.profiles.selectExpr("doc_id", rank_expr), "doc_id"
        )
        pivots = ranked.groupBy("key").agg(F.max_by("doc_id", "rank").alias("a"))
        pairs = skew_join(self.buckets, pivots, ["key"], "inner").selectExpr(
            "a", "doc_id AS b"
        )
        pairs = self.work.store(pairs.filter("a != b").distinct(), "stars")
        with_sketches = self._with_both(pairs, F.struct(*_SKETCH_COLUMNS), "sketch")
        return with_sketches.mapInArrow(self.matcher.screen, "a bigint, b bigint")

    def _with_both(self, pairs: DataFrame, value: Column, suffix: str) -> DataFrame:
        """Join a profile value to both sides of materialized ``pairs``. Only ``a`` can be skewed."""
        left, right = (
            self.profiles.select(
                F.col("doc_id").alias(side), value.alias(f"{side}_{suffix}")
            )
            for side in "ab"
        )
        return skew_join(
            pairs.join(right, "b"), left, ["a"], "inner", lambda: pairs, spread_by=["b"]
        )

    def _confirm(self, pairs: DataFrame) -> tuple[DataFrame, int]:
        """Return the ``pairs`` whose exact Jaccard similarity meets the threshold, and their count."""
        pairs, n_pairs = self.work.store_and_count(pairs, "pairs")
        if not n_pairs:
            return pairs, 0
        with_sets = self._with_both(pairs, F.col("shingles"), "set")
        total_size = F.size("a_set").cast("bigint") + F.size("b_set")
        n_common = F.size(F.array_intersect("a_set", "b_set")).cast("bigint")
        overlaps = with_sets.select(
            "a", "b", total_size.alias("sizes"), evaluate_once(n_common).alias("common")
        )
        is_match = self.matcher.reaches(
            F.col("common"), F.col("sizes") - F.col("common")
        )
        return self.work.store_and_count(
            overlaps.filter(is_match).select("a", "b"), "links"
        )

    def _unsettled(self, groups: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple groups, each with its ``group``."""
        doc_groups = self.profiles.select("doc_id", "n_shingles").join(
            groups, "doc_id", "left"
        )
        members = self.buckets.join(doc_groups, "doc_id").selectExpr(
            "key", "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS group"
        )
        bucket_stats = members.groupBy("key").agg(
            F.expr("min(group) != max(group) AS mixed"),
            F.expr(f"count(*) > {self.tile} AS crowded"),
            F.expr("min(n_shingles) AS smallest"),
        )
        members = skew_join(
            members,
            bucket_stats.filter("mixed"),
            ["key"],
            "inner",
            lambda: sample_keys(self.buckets),
        )
        members, metrics = self.work.store_and_measure(
            members, "unsettled", crowded="any(crowded)"
        )
        if metrics["crowded"]:
            members = self._without_loners(members)
        return members.select("key", "doc_id", "group")

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune members of oversized buckets that have too many unique shingles to match there."""
        oversized = members.filter("crowded")
        doc_ids = oversized.select("doc_id").distinct()
        unique_counts = (
            self.profiles.join(doc_ids, "doc_id")
            .select("doc_id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("own"))
        )
        max_intersection = F.expr("n_shingles - coalesce(own, 0)")
        min_union = F.col("n_shingles") + F.greatest(
            F.col("smallest") - max_intersection, F.lit(0)
        )
        with_counts = oversized.join(
            doc_ids.join(unique_counts, "doc_id", "left"), "doc_id"
        )
        candidates = with_counts.filter(
            self.matcher.reaches(max_intersection, min_union)
        ).drop("own")
        return members.filter("NOT crowded").unionByName(
            self.work.store(candidates, "crowds")
        )

    def _probed_pairs(self, members: DataFrame) -> DataFrame:
        grid_shapes = (
            members.groupBy("key", "group")
            .count()
            .groupBy("key")
            .agg(
                F.expr("max(struct(count, group)).group AS largest"),
                F.expr(f"ceil(sum(count) / {self.tile}) AS columns"),
                F.expr(f"ceil((sum(count) - max(count)) / {self.tile}) AS rows"),
            )
            .filter("rows > 0")
        )
        # Split each bucket into a tile grid. Replicate members down a column and probes across a row.
        tiles_expr = """inline(concat(
            transform(sequence(0, rows - 1), r -> named_struct(
                'row', r, 'column', pmod(xxhash64(doc_id), columns), 'is_probe', false)),
            transform(if(outsider, sequence(0, columns - 1), array()), c -> named_struct(
                'row', pmod(xxhash64(doc_id), rows), 'column', c, 'is_probe', true))))"""
        entry = F.struct("doc_id", "group", "outsider", "is_probe", *_SKETCH_COLUMNS)
        return (
            skew_join(members, grid_shapes, ["key"], "inner")
            .join(self.profiles.select("doc_id", *_SKETCH_COLUMNS), "doc_id")
            .withColumn("outsider", F.expr("group != largest"))
            .selectExpr("*", tiles_expr)
            .select("key", "row", "column", entry.alias("entry"))
            .repartition(estimate_fanout_partitions(members), "key", "row", "column")
            .groupBy("key", "row", "column")
            .agg(F.collect_list("entry").alias("entries"))
            .mapInArrow(self.matcher.probe, "a bigint, b bigint")
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: MultiIndex | None = None,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, which marks each group's first document.

    Two documents share an edge if the Jaccard similarity of their shingle sets (see
    ``iter_shingle_sets``) is at least ``similarity``. ``component_id`` is the lowest ``doc_id`` in
    the connected component. There are no false positive edges. The default ``index`` misses one
    edge in 100,000 at exactly the threshold, and far fewer above it. ``tile`` only affects
    performance.

    A text that is null or has no words has no shingles and forms a singleton group. A row with a
    null ``doc_id`` is also a singleton, with a null ``component_id``. Duplicate rows get the same
    result.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1"
        )
    index = index or MultiIndex.for_similarity(similarity)
    matcher = _Matcher(
        shingle_words, Fraction(similarity).limit_denominator(10**6), index
    )
    source = OperatorInput(docs, "doc_id", "text")
    texts = source.rows.selectExpr("bigint(doc_id) AS doc_id", "text")
    with workspace(docs.sparkSession, "near-duplicates") as work:
        signatures = texts.select(document_key().alias("document"), "text").mapInArrow(
            matcher.sign,
            "document struct<doc_id: bigint, digest: bigint>, n_shingles bigint, "
            "fingerprint binary, signature binary",
        )
        signatures = work.store(signatures, "signed").withColumn(
            "doc_id", F.col("document.doc_id")
        )
        canonical_docs = (
            signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("fingerprint", "signature")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        canonical_docs = work.store(canonical_docs, "originals")
        groups = _NearDuplicateSearch(
            matcher, texts, canonical_docs.drop("fingerprint"), work, tile
        ).groups()
        fingerprint_groups = canonical_docs.join(groups, "doc_id", "left").selectExpr(
            "fingerprint", "coalesce(component_id, doc_id) AS component_id"
        )
        doc_groups = skew_join(
            signatures, fingerprint_groups, ["fingerprint"], spread_by=["document"]
        ).selectExpr(
            "document",
            "n_shingles",
            "nvl2(doc_id, coalesce(component_id, doc_id), NULL) AS component_id",
        )
        doc_groups = work.keep(doc_groups.distinct(), "near-duplicate-groups")
    joined = source.rows.withColumn("document", document_key()).join(
        doc_groups, "document", "left"
    )
    return source.restore(
        joined,
        n_shingles=F.col("n_shingles"),
        component_id=F.col("component_id"),
        kept=F.col("doc_id").eqNullSafe(F.col("component_id")),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first document of each near-duplicate group, and drop duplicate rows."""
    source = OperatorInput(docs, "doc_id", "text")
    canonical_docs = find_near_duplicate_groups(source.rows, **options).filter("kept")
    return source.restore(
        canonical_docs.withColumn("document", document_key()).dropDuplicates(
            ["document"]
        )
    )
