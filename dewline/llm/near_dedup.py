"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative (a member) per set.
2. Index members by each coordinate-value pair of their signature. Two members with enough collisions must share one
   of their rarest pairs, so only these prefix posting lists are kept, which filters out boilerplate.
3. Merge posting lists with the same leader (their most typical member) into a cell. Every candidate pair shares a cell.
4. Match each cell's members within tasks (``minhash.merge_tile_components``), emitting a label per member, never pairs.
   Large cells are split into tiles with the leader replicated to each. Members connected to the leader are settled:
   they need no further comparison with each other.
5. Use each unsettled member's unshared shingles to derive an exact upper bound on the size of its matches, and compare
   it only with members within that bound. Copies of a template that differ by unique words therefore take linear
   time, however narrowly they miss the threshold.
6. Merge the labels using connected components.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    explode_outer,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dewline.functions.columns import record, union_by_name, aggregate_for_skew_join
from dewline.llm.arrays import RaggedArray, mix64
from dewline.llm.corpus import low_disk_staging, select_id_and_text, map_text
from dewline.llm.minhash import SimilarityConfig, merge_tile_components
from dewline.operators.components import find_connected_components
from dewline.session import get_shuffle_partitions
from dewline.sources.storage import materialize, staged

DEFAULT_SIMILARITY = SimilarityConfig()

_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, signature: array<bigint>>"
# A member uses one slot of tile capacity (the "seats" column), plus one per this many shingles.
_SHINGLES_PER_SLOT = 1024
_TILES_PER_BUCKET = 1 << 32


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_seats: int = 1024,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one
    shingle, and a text that is null or has no words matches nothing. Rows with a null id are excluded.
    Rows that share an id count as one document, with all of their matches and their maximum shingle count.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    ``tile_seats`` is the tile capacity; it limits the data held by a task and does not affect the result.
    """
    texts = (
        select_id_and_text(documents)
        .dropna(subset="doc_id")
        .withColumn("text_hash", xxhash64("text"))
    )
    with low_disk_staging(documents.sparkSession), ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        sketches = stage(_compute_sketches(texts, similarity))
        members = stage(_deduplicate_by_digest(sketches))
        cells = _assign_cells(
            stage(_build_prefix_postings(members, similarity.collisions_needed()))
        )
        with_text = members.join(cells, "member").join(texts, ["doc_id", "text_hash"])
        slots = (1 + col("n_shingles") / _SHINGLES_PER_SLOT).alias("seats")
        candidates = stage(
            with_text.select(
                "member", "doc_id", "cells", "n_shingles", slots, "text"
            ).distinct()
        )

        first_pass = stage(
            _link(_build_leader_tiles(candidates, tile_seats), candidates, similarity)
        )
        edge_dfs = [
            sketches.join(
                members.select("digest", col("doc_id").alias("label")), "digest"
            ),
            first_pass,
        ]
        unsettled_cells = first_pass.filter(col("is_split") & ~col("settled")).select(
            "cell"
        )
        if not unsettled_cells.isEmpty():
            non_leaders = first_pass.filter(col("member") != col("cell"))
            non_leaders = non_leaders.join(
                aggregate_for_skew_join(
                    unsettled_cells, ["cell"], F.count("*").alias("n_open")
                ),
                "cell",
            )
            with_bounds = stage(
                _with_max_match_size(non_leaders, candidates, similarity)
            )
            edge_dfs.append(
                _link(
                    _build_remaining_tiles(with_bounds, tile_seats),
                    candidates,
                    similarity,
                )
            )
        roots = find_connected_components(
            union_by_name(*[df.select("doc_id", "label") for df in edge_dfs])
        )

        sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
        with_root = sizes.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return materialize(
            with_root.select(
                "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, breaking ties by descending text.

    Rows with a null id belong to no group and are always kept.
    """
    groups = find_near_duplicate_groups(documents, similarity)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    rows = documents.select("doc_id", struct("*").alias("row")).filter(
        isnotnull("doc_id")
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(desc("row.text")))
    deduped = (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_num)
        .filter(col("place") == 1)
    )
    return deduped.select("row.*").union(documents.filter(isnull("doc_id")))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(chunk)
        offsets = np.arange(len(chunk) + 1)
        digests = np.column_stack(
            [sets.sums(), RaggedArray(mix64(sets.values), sets.offsets).sums()]
        )
        fields = {
            "n_shingles": sets.sizes(),
            "digest": RaggedArray(digests.ravel(), 2 * offsets).to_binary(),
            "signature": RaggedArray(
                similarity.signatures(sets).ravel(), similarity.coordinates * offsets
            ).to_lists(),
        }
        return pa.record_batch(fields).to_struct_array()

    with_sketch = texts.withColumn(
        "sketch", map_text(texts.sparkSession, sketch_chunk, _SKETCH_SCHEMA)
    )
    return with_sketch.select("doc_id", "text_hash", "sketch.*")


def _deduplicate_by_digest(sketches: DataFrame) -> DataFrame:
    representative = min_by(
        struct("doc_id", "text_hash", "n_shingles", "signature"), "doc_id"
    )
    deduped = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(representative.alias("first"))
    )
    return deduped.select(
        monotonically_increasing_id().alias("member"), "digest", "first.*"
    )


def _build_prefix_postings(members: DataFrame, min_collisions: int) -> DataFrame:
    """Index each member by its shared coordinate-value pairs, excluding the ``min_collisions - 1`` most frequent."""
    postings = members.select("member", explode("signature").alias("pair"))
    pair_counts = aggregate_for_skew_join(
        postings, ["pair"], F.count("*").alias("length")
    ).filter(col("length") > 1)
    pairs_by_frequency = sort_array(collect_list(struct("length", "pair")))
    shared_pairs = (
        postings.join(pair_counts, "pair")
        .groupBy("member")
        .agg(pairs_by_frequency.alias("lists"))
    )
    return shared_pairs.filter(F.size("lists") >= min_collisions).select(
        "member",
        record(
            n_shared=F.size("lists"),
            rarest=col("lists.length")[0],
            member=col("member"),
        ).alias("typical"),
        explode(F.slice("lists.pair", 1, F.size("lists") - min_collisions + 1)).alias(
            "pair"
        ),
    )


def _assign_cells(postings: DataFrame) -> DataFrame:
    """Assign each member to the leaders of its prefix posting lists. The prefix length bounds the cells per member."""
    leaders = aggregate_for_skew_join(
        postings,
        ["pair"],
        F.count("*").alias("length"),
        F.max("typical")["member"].alias("cell"),
    )
    with_leader = postings.select("pair", "member").join(
        leaders.filter(col("length") > 1), "pair"
    )
    return with_leader.groupBy("member").agg(
        sort_array(collect_set("cell")).alias("cells")
    )


def _member_bucket(count: Column | str) -> Column:
    return pmod(xxhash64("member"), count)


def _build_leader_tiles(candidates: DataFrame, tile_seats: int) -> DataFrame:
    """Hash-partition each cell into tiles, replicating its leader to every tile."""
    members = candidates.select(
        "member", "seats", col("doc_id").alias("label"), explode("cells").alias("cell")
    )
    with_tile_count = members.join(
        aggregate_for_skew_join(
            members, ["cell"], ceil(F.sum("seats") / tile_seats).alias("lots")
        ),
        "cell",
    )
    all_tile_ids = sequence(lit(0), col("lots") - 1)
    tile_ids = when(col("member") == col("cell"), all_tile_ids).otherwise(
        array(_member_bucket("lots"))
    )
    return with_tile_count.select(
        "cell",
        explode(tile_ids).alias("tile"),
        "member",
        "label",
        (col("lots") > 1).alias("is_split"),
    )


def _with_max_match_size(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``largest``, the maximum shingle count that another of the ``members`` can have and still match the row."""
    sets = map_text(
        members.sparkSession,
        lambda chunk: _to_signed_lists(similarity.shingle_sets(chunk)),
        "array<bigint>",
    )
    texts = candidates.join(members, "member", "left_semi")
    by_shingle = texts.select("member", explode_outer(sets).alias("shingle")).groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.count("*").alias("holders"), F.min("member").alias("member")
    ).filter(col("holders") == 1)
    with_counts = members.join(
        unshared.groupBy("member").agg(F.count("*").alias("n_unshared")),
        "member",
        "left",
    )
    size = col("n_shingles")
    return with_counts.withColumn(
        "largest",
        floor(similarity.largest_partner(size, size - zeroifnull("n_unshared"))),
    )


def _to_signed_lists(hashes: RaggedArray) -> pa.ListArray:
    return RaggedArray(hashes.values.view(np.int64), hashes.offsets).to_lists()


def _build_remaining_tiles(members: DataFrame, tile_seats: int) -> DataFrame:
    """Co-locate each unsettled member with all members of its cell that have at most ``largest`` shingles.

    All members form the build side, bucketed by ascending set size. Unsettled members also form the probe side and
    are replicated to every bucket up to their size bound. A tile is one build bucket plus one shard of its probe rows.
    """
    projected = members.select(
        "cell",
        "member",
        "label",
        "is_split",
        "seats",
        "settled",
        "n_shingles",
        "largest",
    )
    build_df = projected.withColumn("size", col("n_shingles"))
    probe_df = projected.filter(~col("settled")).withColumn("size", col("largest"))

    # With one row per cell and size, each window partition is bounded by text length rather than document count.
    sizes = build_df.select("cell", "size", "seats").union(
        probe_df.select("cell", "size", lit(0.0))
    )
    slot_counts = sizes.groupBy("cell", "size").agg(ceil(F.sum("seats")).alias("width"))
    slot_ranges = slot_counts.withColumn(
        "end", F.sum("width").over(Window.partitionBy("cell").orderBy("size"))
    )
    last_slot = col("end") - 1
    build_df = build_df.join(slot_ranges, ["cell", "size"]).withColumn(
        "lot", floor((last_slot - _member_bucket("width")) / tile_seats)
    )
    probe_bucket = explode(sequence(lit(0), floor(last_slot / tile_seats)))
    probe_df = probe_df.join(
        slot_ranges.filter(last_slot >= 0), ["cell", "size"]
    ).withColumn("lot", probe_bucket)

    shard_counts = aggregate_for_skew_join(
        probe_df, ["cell", "lot"], ceil(F.sum("seats") / tile_seats).alias("parties")
    )
    assignments = union_by_name(
        build_df.join(shard_counts, ["cell", "lot"]).withColumn(
            "party", explode(sequence(lit(0), col("parties") - 1))
        ),
        probe_df.join(shard_counts, ["cell", "lot"]).withColumn(
            "party", _member_bucket("parties")
        ),
    )
    tile_id = col("lot") * _TILES_PER_BUCKET + col("party")
    return assignments.select(
        "cell", tile_id.alias("tile"), "member", "label", "is_split"
    ).distinct()


def _link(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each tile's members with an updated ``label``, flagged as ``settled`` if it equals the leader's label."""
    min_collisions = similarity.collisions_needed()
    passthrough_cols = ["cell", "member", "doc_id", "n_shingles", "seats", "is_split"]

    def label_tile(table: pa.Table) -> pa.Table:
        labels = merge_tile_components(
            table["text"].combine_chunks(),
            table["label"].to_numpy(),
            similarity,
            min_collisions,
        )
        leader_labels = labels[table["member"].to_numpy() == table["cell"].to_numpy()]
        is_settled = (labels[:, None] == leader_labels).any(axis=1)
        return (
            table.select(passthrough_cols)
            .append_column("label", [labels])
            .append_column("settled", [is_settled])
        )

    with_text = tiles.join(candidates.drop("cells"), "member")
    schema = with_text.select(
        *passthrough_cols, "label", lit(None).cast("boolean").alias("settled")
    ).schema
    # Tiles are compute-heavy for their size, so fix the partition count to stop Spark from coalescing partitions.
    partitioned = with_text.repartition(
        get_shuffle_partitions(tiles.sparkSession), "cell", "tile"
    )
    return partitioned.groupBy("cell", "tile").applyInArrow(label_tile, schema)
