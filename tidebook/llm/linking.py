"""Cluster documents by set similarity without enumerating the pairs within a cluster.

1. Documents with identical sets are deduplicated into one *node*. Nodes that the matcher prunes or that
   share no bucket need no further comparison.
2. The remaining nodes are partitioned into *neighbourhoods*, keyed by the smallest node two bucket hops away.
   One task links all nodes of a neighbourhood. A large one is split into blocks, and the centres of its
   largest clusters are then replicated to every block, so a huge cluster of near-duplicates takes linear time.
3. A bucket is still *open* (unresolved) if it spans both multiple blocks and multiple clusters. Nodes with
   too many exclusive elements to reach the threshold are pruned from it. The rest are compared exactly,
   in tiles of two blocks each. No bucket is ever capped or skipped.

Each task therefore holds at most two blocks and emits at most one link per node.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tidebook.llm.arrays import to_list_array
from tidebook.llm.batches import Fields, make_text_udf
from tidebook.llm.components import connected_components
from tidebook.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    doc_id,
    select_keyed_text,
    text,
    text_hash,
    temp_column_name,
)
from tidebook.llm.sets import (
    Matcher,
    find_connected_components,
    count_exclusive_elements,
)
from tidebook.operators.joins import lookup_join
from tidebook.storage.scratch import materialize
from tidebook.validation import require_positive

BLOCK_ELEMENTS = 2**19

# Fixed per-node overhead added to the set size. It bounds the number of nodes in a block of tiny sets.
_NODE_WEIGHT = 256
_MAX_PROBE_CENTRES = 4
_SKETCH_SCHEMA = (
    "set_size long, digest binary, buckets array<long>, signature array<long>"
)


def cluster_by_similarity(
    docs: DataFrame, matcher: Matcher, block_elements: int = BLOCK_ELEMENTS
) -> DataFrame:
    """Cluster the documents and return each input row's key, ``set_size``, ``component_id`` and ``is_first``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``is_first`` marks
    one document with that id. Empty sets are never linked. Rows with a null id are linked like
    any other, and ``component_id`` is null if every id in the cluster is null.
    """
    require_positive(block_elements=block_elements)
    sketch_udf = make_text_udf(partial(_compute_sketches, matcher), _SKETCH_SCHEMA)
    sketches = materialize(
        select_keyed_text(docs)
        .select(*DOC_KEY_COLUMNS, sketch_udf("text").alias("sketch"))
        .select(*DOC_KEY_COLUMNS, "sketch.*")
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), *DOC_KEY_COLUMNS)
    nodes = materialize(
        sketches.filter("set_size > 0")
        .groupBy("digest", "set_size")
        .agg(
            F.min(sort_key).alias("first"),
            *[first(name).alias(name) for name in ("buckets", "signature")],
        )
        .withColumn("node", monotonically_increasing_id())
    )
    labels = _Linker(matcher, block_elements).labels(docs, matcher.prune(nodes))

    labelled_nodes = materialize(
        nodes.join(labels, "node").select("digest", "first", "label")
    )
    leaders = materialize(
        labelled_nodes.groupBy("label").agg(F.min("first").alias("leader"))
    )
    node_leaders = lookup_join(labelled_nodes, leaders, "label").select(
        "digest", "leader"
    )
    leaders_by_digest = nodes.join(node_leaders, "digest", "left").select(
        "digest", coalesce("leader", "first").alias("leader")
    )
    leader = coalesce("leader", sort_key)
    return lookup_join(
        sketches, materialize(leaders_by_digest), "digest", "left"
    ).select(
        *DOC_KEY_COLUMNS,
        "set_size",
        leader["doc_id"].alias("component_id"),
        (leader == sort_key).alias("is_first"),
    )


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one unchanged row of ``docs`` per cluster returned by :func:`cluster_by_similarity`.

    If several rows share the first document's key, keep the one that sorts first when cast to a string.
    """
    first_key_counts = materialize(
        groups.filter("is_first").groupBy(*DOC_KEY_COLUMNS).count()
    )
    unique_keys, duplicate_keys = (
        first_key_counts.filter(condition).drop("count")
        for condition in ("count = 1", "count > 1")
    )
    if duplicate_keys.isEmpty():
        return join_results(docs, unique_keys, "left_semi")
    row_struct = struct("*")
    temp_name = temp_column_name()
    deduped = join_results(docs, duplicate_keys, "left_semi").groupBy(
        doc_id(), text_hash()
    )
    deduped = deduped.agg(
        min_by(row_struct, row_struct.cast("string")).alias(temp_name)
    ).select(f"{temp_name}.*")
    return join_results(docs, unique_keys, "left_semi").union(deduped)


def _compute_sketches(matcher: Matcher, texts: pa.Array) -> Fields:
    sets = matcher.sets(texts)
    buckets, signatures = matcher.sketch(sets)
    return {
        "set_size": sets.sizes,
        "digest": [
            hashlib.blake2b(row, digest_size=16).digest() for row in sets.rows()
        ],
        "buckets": buckets,
        "signature": to_list_array(
            signatures.view(np.int64).ravel(),
            np.arange(len(texts) + 1) * signatures.shape[1],
        ),
    }


def _extract_elements(matcher: Matcher, texts: pa.Array) -> Fields:
    values, offsets = matcher.sets(texts)
    return {"elements": to_list_array(values.view(np.int64), offsets)}


def _link_tile(matcher: Matcher, tile: pa.Table) -> pa.Table:
    links = {"node": tile["label"], "label": find_connected_components(matcher, tile)}
    return pa.table(links | {"block": tile["block"], "n_parts": tile["n_parts"]})


def _remap_labels(labels: DataFrame, label_updates: DataFrame) -> DataFrame:
    """Replace each label that appears as a ``node`` in ``label_updates`` with that node's label."""
    joined_df = lookup_join(
        labels,
        label_updates.select("node", "label").toDF("label", "new"),
        "label",
        "left",
    )
    return materialize(
        joined_df.withColumn("label", coalesce("new", "label")).drop("new")
    )


def _block(group_column: str, part_index: Column) -> Column:
    return xxhash64(group_column, part_index.cast("long"))


class _Linker:
    """Implements steps 2 and 3. A node's ``label`` is the representative node of its component so far."""

    def __init__(self, matcher: Matcher, block_elements: int) -> None:
        self._matcher = matcher
        self._blocks_filled = F.sum(col("set_size") + _NODE_WEIGHT) / block_elements

    def labels(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the final ``label`` of every ``node`` that shares a bucket with another node."""
        node_buckets = nodes.select(
            "node", "set_size", explode("buckets").alias("bucket")
        )
        hubs = node_buckets.groupBy("bucket").agg(
            F.min("node").alias("hub"), F.max("node").alias("last")
        )
        members = materialize(
            lookup_join(
                node_buckets,
                materialize(hubs.filter("hub < last").drop("last")),
                "bucket",
            )
        )

        sets = self._full_sets(docs, nodes, members).withColumn("precedence", lit(0))
        labels = self._link_neighbourhoods(sets)
        unresolved = self._in_open_buckets(
            materialize(members.join(labels.drop("n_parts"), "node"))
        )
        if not unresolved.isEmpty():
            unresolved = self._in_open_buckets(self._able_to_link(unresolved, sets))
        if unresolved.isEmpty():
            return labels
        links = self._link(self._tiles(unresolved).join(sets, "node"))
        return _remap_labels(labels, connected_components(links))

    def _full_sets(
        self, docs: DataFrame, nodes: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return the nodes in ``members`` with their neighbourhood key ``home`` and their ``elements``.

        Only these nodes need their full element sets.
        """
        min_hubs = materialize(members.groupBy("node").agg(F.min("hub").alias("hub")))
        neighbourhoods = lookup_join(
            min_hubs, min_hubs.toDF("hub", "home"), "hub"
        ).drop("hub")
        if "elements" in nodes.columns:
            return materialize(
                nodes.join(neighbourhoods, "node").drop("first", "digest")
            )
        candidate_nodes = (
            nodes.join(neighbourhoods, "node")
            .select("first.doc_id", "first.text_hash", "*")
            .drop("first", "digest")
        )
        elements_udf = make_text_udf(
            partial(_extract_elements, self._matcher), "elements array<long>"
        )
        nodes_with_text = join_results(
            docs.select("doc_id", "text"), candidate_nodes, "inner"
        )
        sets = materialize(
            nodes_with_text.withColumn(
                "elements", elements_udf(text())["elements"]
            ).drop("doc_id", "text")
        )
        has_duplicates = sets.count() > min_hubs.count()
        return materialize(sets.dropDuplicates(["node"])) if has_duplicates else sets

    def _link(self, sets: DataFrame) -> DataFrame:
        matcher = self._matcher
        schema = "node long, label long, block long, n_parts long"
        return sets.groupBy("block").applyInArrow(
            lambda tile: _link_tile(matcher, tile), schema
        )

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        """Add each node's ``block`` and ``n_parts``, the number of blocks its ``home`` is split into."""
        oversized_groups = (
            nodes.groupBy("home")
            .agg(ceil(self._blocks_filled).alias("n_parts"))
            .filter("n_parts > 1")
        )
        with_block_counts = lookup_join(
            nodes, materialize(oversized_groups), "home", "left"
        ).fillna(1, ["n_parts"])
        return with_block_counts.withColumn(
            "block", _block("home", pmod(xxhash64("node"), "n_parts"))
        )

    def _link_neighbourhoods(self, sets: DataFrame) -> DataFrame:
        blocks = self._in_blocks(sets)
        labels = materialize(self._link(blocks.withColumn("label", col("node"))))
        multi_block_labels = labels.filter("n_parts > 1").select("node", "label")
        if multi_block_labels.isEmpty():
            return labels

        multi_block_nodes = materialize(
            blocks.filter("n_parts > 1").join(multi_block_labels, "node")
        )
        largest_first = Window.partitionBy("home").orderBy(desc("precedence"), "node")
        centres = (
            multi_block_nodes.groupBy("home", col("label").alias("node"))
            .agg(count("*").alias("precedence"))
            .withColumn("place", row_number().over(largest_first))
            .filter(col("place") <= _MAX_PROBE_CENTRES)
        )
        replicated_centres = (
            multi_block_nodes.drop("precedence")
            .join(materialize(centres.select("node", "precedence")), "node")
            .withColumn("block", explode(sequence(lit(0), col("n_parts") - 1)))
            .withColumn("block", _block("home", col("block")))
        )
        links = self._link(multi_block_nodes.unionByName(replicated_centres))
        # A centre may get different labels in different blocks. Any link lost by taking the minimum leaves
        # its bucket open, so step 3 recovers it.
        label_updates = (
            links.filter("node != label")
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        return _remap_labels(labels, materialize(label_updates))

    def _in_open_buckets(self, members: DataFrame) -> DataFrame:
        """Return the members of open buckets, with each bucket's minimum set size as ``smallest``."""
        is_open = (F.min("label") < F.max("label")) & (F.min("block") < F.max("block"))
        buckets = members.groupBy("bucket").agg(
            is_open.alias("is_open"), F.min("set_size").alias("smallest")
        )
        buckets = materialize(buckets.filter("is_open").drop("is_open"))
        return materialize(lookup_join(members.drop("smallest"), buckets, "bucket"))

    def _able_to_link(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the members that could reach the threshold if another node had all their non-exclusive elements.

        This upper bound prunes the large buckets of documents that only share boilerplate.
        """
        exclusive_counts = count_exclusive_elements(
            sets.join(members.select("node").distinct(), "node", "left_semi")
        )
        n_exclusive = zeroifnull("n_private")
        max_overlap = col("set_size") - n_exclusive
        can_reach_threshold = self._matcher.reaches(
            max_overlap, n_exclusive + greatest("smallest", max_overlap)
        )
        return materialize(
            members.join(exclusive_counts, "node", "left")
            .filter(can_reach_threshold)
            .drop("n_private")
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Replicate each node to every tile (pair of blocks) where it may have a match, keyed by ``block``.

        A large cluster gets dedicated blocks, which do not need to be compared with each other.
        """
        nodes = materialize(
            members.groupBy("node", "label", "set_size").agg(F.min("hub").alias("home"))
        )
        large_clusters = (
            nodes.groupBy("label")
            .agg((self._blocks_filled > 0.25).alias("apart"))
            .filter("apart")
        )
        partition_key = when(col("apart"), bitwise_not("label")).otherwise(col("home"))
        keyed_nodes = lookup_join(
            nodes, materialize(large_clusters), "label", "left"
        ).withColumn("home", partition_key)
        member_blocks = materialize(
            members.select("bucket", "node").join(self._in_blocks(keyed_nodes), "node")
        )

        bucket_partitions = (
            member_blocks.select("bucket", "home", "n_parts")
            .toDF("bucket", "other", "other_parts")
            .distinct()
        )
        replicated_nodes = (
            lookup_join(member_blocks, materialize(bucket_partitions), "bucket")
            .filter("apart IS NULL OR home != other")
            .select("node", "label", "block", "n_parts", "other", "other_parts")
            .distinct()
            .withColumn("part", explode(sequence(lit(0), col("other_parts") - 1)))
        )
        block_pair = col("block"), _block("other", col("part"))
        return replicated_nodes.select(
            "node",
            "label",
            "n_parts",
            xxhash64(least(*block_pair), greatest(*block_pair)).alias("block"),
        )
