"""Exact Jaccard similarity self-join of documents on their word shingles, using pigeonhole filtering.

1. Documents with identical shingle sets are deduplicated into a class, represented by the smallest id.
2. Segment subsets are counted across the corpus. A set that can allocate all its probe units to subsets unique to its
   class has no match. Most sets are pruned here, and their shingles are never shuffled.
3. The remaining sets index their subsets and one-deletion neighbourhoods, and probe the shortest posting lists.
   Near-duplicates share hundreds of signatures, so posting lists are then deduplicated by their *members*.
4. Candidates are verified in blocks. Similar sets are grouped under a *hub*, the most representative of them, and are
   compared within their block first. Each set is then compared with every other block in which its probes find a
   candidate that it is not yet connected to. This avoids materializing all pairs in a cluster of near-duplicates.

See ``segments`` for subsets and units. Every aggregate is materialized before it is joined back, which lets adaptive
query execution split the skewed partitions of a hot signature, class or hub.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.arrays import (
    flatten_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
    to_binary_array,
    to_list_array,
    to_struct_list_array,
)
from lendscope.llm.blocks import connect_visitors, find_leaders, list_links
from lendscope.llm.components import connected_components
from lendscope.llm.runtime import (
    Columns,
    IdSet,
    StepMaterializer,
    annotate_documents,
    prepare_documents,
    map_batches,
    map_chunks,
    map_groups,
    rebatch_by_key,
)
from lendscope.llm.segments import (
    BAND_MASK,
    Banding,
    Subsets,
    allocate_units,
    build_shingle_sets,
)

# Approximate number of shingles that one task compares on each side (probe and build).
BLOCK_SHINGLES = 250_000
# Minimum weight of a set, which bounds the number of sets in a block.
MIN_WEIGHT = 100
# Cost multiplier for posting lists of empty subsets, whose sets are unrelated and each lie in a different block.
EMPTY_SUBSET_COST = 100
# Signatures that each set uses as blocking keys. Its hub is chosen from the sets that share one of them.
NUM_BLOCKING_KEYS = 16

_POSTING_LIST_KEYS = ["members", "deleted"]
_BLOCK_KEYS = ["hub", "part"]
_LINKS_SCHEMA = "left long, right long, shared long, union_size long"
_INDEX_ENTRIES_SCHEMA = "signature long, deleted boolean, doc_id long, set_size int, segment int, subset_size int"
_SELECTED_LISTS_SCHEMA = "role byte, key long, deleted boolean, is_empty boolean, doc_id long, weight long, typicality double"
_PROBE, _POINT, _MEMBER = range(3)


class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lower-cased, and shingles are identified by 64-bit hashes. A text with
    fewer words becomes a single shingle. A null or blank text has no shingles and never matches, not even another null
    or blank text. See the package docstring for other edge cases.

    Results are backed by ``work``, which defaults to a directory that lasts for the lifetime of the application.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_shingles: int = BLOCK_SHINGLES,
        work: StepMaterializer | None = None,
    ):
        if shingle_words < 1 or not 0.1 <= threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies between 0.1 and 1."
            )
        self._documents = prepare_documents(documents)
        self._shingle_words = shingle_words
        self._block_shingles = block_shingles
        self._banding = Banding(Fraction(threshold).limit_denominator(10_000))
        self._work = work or StepMaterializer(documents.sparkSession)

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` (smallest id with the same nonempty set) per document."""
        return self._per_document(
            self._classes.selectExpr("digest", "doc_id AS class_id"), "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return all matching class pairs: ids ``left`` < ``right``, ``shared``, ``union_size`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster. Use ``components`` if only the groups matter.
        """
        blocks = self._listings.join(self._homes, "doc_id").select(
            *_POSTING_LIST_KEYS, *_BLOCK_KEYS
        )
        block_probes = (
            self._probes.join(self._work.keep(blocks.distinct()), _POSTING_LIST_KEYS)
            .drop(*_POSTING_LIST_KEYS)
            .distinct()
        )
        return self._verify(block_probes, list_links, _LINKS_SCHEMA).withColumn(
            "similarity", F.expr("shared / union_size")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its component) per document."""
        labelled = self._labelled()
        cross_block_links = self._verify(
            self._open_visits(labelled), connect_visitors, "left long, right long"
        )
        links = cross_block_links.union(labelled.select("doc_id", "label.leader"))
        components = connected_components(links, self._work).withColumnRenamed(
            "node", "doc_id"
        )
        classes = self._classes.join(components, "doc_id", "left")
        by_digest = classes.selectExpr(
            "digest", "nvl(component, doc_id) AS component_id"
        )
        return self._per_document(by_digest, "component_id")

    def _per_document(self, by_digest: DataFrame, id_column: str) -> DataFrame:
        joined = (
            self._digests.filter("n_shingles > 0")
            .join(by_digest, "digest")
            .select("doc_id", "n_shingles", id_column)
        )
        return joined.union(
            self._digests.filter("n_shingles = 0").select(
                "doc_id", "n_shingles", "doc_id"
            )
        )

    @cached_property
    def _digests(self) -> DataFrame:
        schema = "n_shingles long, digest binary, seats array<struct<band: long, spare: long>>"
        task = partial(_describe, self._shingle_words, self._banding)
        return self._work.keep(annotate_documents(self._documents, task, schema))

    @cached_property
    def _classes(self) -> DataFrame:
        by_digest = self._digests.filter("n_shingles > 0").groupBy("digest")
        return self._work.keep(
            by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )

    @cached_property
    def _suspects(self) -> IdSet:
        """Ids of the candidate classes: those whose shared subsets in some band exceed their ``spare`` count.

        A subset is shared if its document frequency (``holders``) exceeds the class size (``copies``). Most subsets
        occur in a single document, and only the rest are joined back to their sets.
        """
        task = partial(_count_nonempty_subsets, self._shingle_words, self._banding)
        subsets = map_chunks(
            self._documents, task, "signature long, doc_id long, holders long"
        )
        # Rows with holders = 0 are known to be shared, so partition them by document and band to avoid hot-key skew.
        partition_key = f"if(holders = 0, xxhash64(doc_id) & ~{BAND_MASK} | signature & {BAND_MASK}, signature) AS key"
        doc_frequency = F.when(
            F.expr("holders > 0"), F.sum("holders").over(Window.partitionBy("key"))
        ).otherwise(0)
        repeated_subsets = (
            subsets.selectExpr(partition_key, "doc_id", "holders")
            .withColumn("holders", doc_frequency)
            .filter("holders <> 1")
            .groupBy("doc_id", F.expr(f"key & {BAND_MASK} AS band"), "holders")
            .agg(F.count("*").alias("subsets"))
        )
        shared_counts = (
            self._classes.join(self._digests.drop("digest"), "doc_id")
            .selectExpr("doc_id", "copies", "inline(seats)")
            .join(repeated_subsets, ["doc_id", "band"], "left")
            .groupBy("doc_id", "band", "spare")
            .agg(F.expr("sum(if(holders <> copies, subsets, 0)) AS shared"))
        )
        return IdSet(shared_counts.filter("shared > spare"), self._work)

    @cached_property
    def _sets(self) -> DataFrame:
        candidates = self._suspects.only(self._documents)
        return self._work.keep(
            annotate_documents(
                candidates,
                partial(_compute_shingles, self._shingle_words),
                "shingles array<long>",
            )
        )

    @property
    def _postings(self) -> DataFrame:
        """Inverted index of the subsets and deletions that can match another entry, with counts of each per signature.

        ``members`` hashes the posting list's entries. A collision only merges two lists, so no candidate is lost.
        """
        entries = map_chunks(
            self._sets,
            partial(_build_index_entries, self._banding),
            _INDEX_ENTRIES_SCHEMA,
            "shingles",
        )
        signature_stats = (
            entries.groupBy("signature")
            .agg(
                F.expr("count_if(NOT deleted) AS subsets"),
                F.expr("count_if(deleted) AS deletions"),
                F.expr("bit_xor(xxhash64(doc_id, deleted)) AS members"),
            )
            .filter("subsets > 0 AND subsets + deletions > 1")
        )
        return entries.join(self._work.keep(signature_stats), "signature")

    @cached_property
    def _choices(self) -> DataFrame:
        """The posting lists that each set must probe and, if there are any, its blocking keys and list memberships."""
        sorted_postings = self._postings.repartition("doc_id").sortWithinPartitions(
            "doc_id"
        )
        task = partial(_select_posting_lists, self._banding)
        selections = map_batches(
            sorted_postings,
            lambda batches: map(task, rebatch_by_key(batches, "doc_id")),
            _SELECTED_LISTS_SCHEMA,
        )
        return self._work.keep(selections)

    def _chosen(self, role: int, key_column: str) -> DataFrame:
        return self._choices.filter(f"role = {role}").withColumnRenamed(
            "key", key_column
        )

    @property
    def _probes(self) -> DataFrame:
        return self._chosen(_PROBE, "members").select(
            *_POSTING_LIST_KEYS, "doc_id", "weight"
        )

    @cached_property
    def _listings(self) -> DataFrame:
        """The members of each posting list. Lists of empty subsets are few but long, so only probed ones are kept."""
        probed_empty_lists = self._work.keep(
            self._chosen(_PROBE, "members")
            .filter("is_empty")
            .select(*_POSTING_LIST_KEYS)
            .distinct()
        )
        members = self._chosen(_MEMBER, "members")
        empty_subset_members = members.filter("is_empty").join(
            probed_empty_lists, _POSTING_LIST_KEYS, "left_semi"
        )
        return (
            members.filter("NOT is_empty")
            .unionByName(empty_subset_members)
            .select(*_POSTING_LIST_KEYS, "doc_id")
        )

    @cached_property
    def _homes(self) -> DataFrame:
        """The block assigned to each probing set. The choice of hub affects performance only, never the result."""
        hub_priority = F.expr("struct(typicality, ~doc_id AS precedence, doc_id)")
        blocking_keys = self._chosen(_POINT, "signature")
        hubs = self._work.keep(
            blocking_keys.groupBy("signature").agg(F.max(hub_priority).alias("choice"))
        )
        hub_assignments = (
            blocking_keys.join(hubs, "signature")
            .groupBy("doc_id", "weight")
            .agg(F.expr("max(choice).doc_id AS hub"))
        )
        hub_assignments = self._work.keep(hub_assignments)
        cluster_weights = self._work.keep(
            hub_assignments.groupBy("hub").agg(F.sum("weight").alias("family_weight"))
        )
        part = F.expr(
            f"pmod(xxhash64(doc_id), ceil(family_weight / {self._block_shingles}))"
        )
        return self._work.keep(
            hub_assignments.join(cluster_weights, "hub").withColumn("part", part)
        )

    def _labelled(self) -> DataFrame:
        """Return each probing set's block and label. Sets share a label only if they are connected."""
        hubs = self._homes.selectExpr(
            "hub AS doc_id", *_BLOCK_KEYS, "true AS visiting"
        ).distinct()
        block_sets = hubs.union(
            self._homes.selectExpr("doc_id", *_BLOCK_KEYS, "false")
        ).join(self._sets, "doc_id")
        leaders = map_groups(
            block_sets,
            _BLOCK_KEYS,
            partial(find_leaders, self._banding),
            "doc_id long, leader long",
        )
        label = "struct(family_weight, leader = hub AS is_with_hub, leader) AS label"
        return self._work.keep(
            self._homes.join(leaders, "doc_id").selectExpr(
                "doc_id", *_BLOCK_KEYS, label
            )
        )

    def _open_visits(self, labelled: DataFrame) -> DataFrame:
        """Return the cross-block probes that could still merge two components.

        A link can be found from either end, so only the end with the smaller label needs to probe. Large clusters,
        whose posting lists are long, have the largest labels and so avoid probing other blocks.
        """
        labelled_members = self._listings.join(
            labelled.select("doc_id", *_BLOCK_KEYS, "label.*"), "doc_id"
        )
        # Compute the maximum label per hub field by field, because max() on a struct makes Spark sort all rows.
        max_label = "family_weight, any(is_with_hub) AS is_with_hub, if(any(is_with_hub), hub, max(leader)) AS leader"
        # Each posting list of a large cluster spans all of its blocks, so pack 64 blocks per row into a bitmask.
        blocks = labelled_members.groupBy(
            *_POSTING_LIST_KEYS,
            "hub",
            "family_weight",
            F.expr("part - part % 64 AS first_part"),
        ).agg(
            F.expr(f"struct({max_label}) AS block_label"),
            F.expr("bit_or(shiftleft(1L, int(part % 64))) AS parts"),
        )
        blocks = self._work.keep(blocks.drop("family_weight"))
        list_labels = self._work.keep(
            blocks.groupBy(*_POSTING_LIST_KEYS).agg(
                F.max("block_label").alias("list_label")
            )
        )
        probes = self._probes.join(
            labelled.select("doc_id", "label", F.struct(*_BLOCK_KEYS).alias("home")),
            "doc_id",
        )
        pending_probes = self._work.keep(
            probes.join(list_labels, _POSTING_LIST_KEYS).filter("label < list_label")
        )
        target_parts = "filter(sequence(first_part, first_part + 63), part -> getbit(parts, int(part % 64)) = 1)"
        return (
            pending_probes.join(blocks, _POSTING_LIST_KEYS)
            .filter("label < block_label")
            .groupBy("doc_id", "weight", "home", "hub", "first_part")
            .agg(F.bit_or("parts").alias("parts"))
            .withColumn("part", F.explode(F.expr(target_parts)))
            .filter("home <> struct(hub, part)")
        )

    def _verify(
        self,
        block_probes: DataFrame,
        compare: Callable[[Banding, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Compare probing sets with the members of their target blocks. Hot blocks are salted by ``shift``."""
        block_probes = self._work.keep(
            block_probes.select("doc_id", "weight", *_BLOCK_KEYS)
        )
        salt_counts = block_probes.groupBy(*_BLOCK_KEYS).agg(
            F.expr(f"ceil(sum(weight) / {self._block_shingles}) AS shifts")
        )
        salt_counts = self._work.keep(salt_counts)
        probe_side = block_probes.join(salt_counts, _BLOCK_KEYS).selectExpr(
            "doc_id",
            *_BLOCK_KEYS,
            "true AS visiting",
            "pmod(xxhash64(doc_id, hub), shifts) AS shift",
        )
        build_side = self._homes.join(salt_counts, _BLOCK_KEYS).selectExpr(
            "doc_id",
            *_BLOCK_KEYS,
            "false AS visiting",
            "explode(sequence(0L, shifts - 1)) AS shift",
        )
        block_rows = probe_side.union(build_side)
        required_ids = IdSet(block_rows, self._work)
        block_sets = block_rows.join(
            (
                required_ids.only(self._sets)
                if required_ids.fits_broadcast
                else self._sets
            ),
            "doc_id",
        )
        return self._work.keep(
            map_groups(
                block_sets,
                [*_BLOCK_KEYS, "shift"],
                partial(compare, self._banding),
                schema,
            )
        )


def _describe(shingle_words: int, banding: Banding, texts: pa.Array) -> Columns:
    """Return each set's size, 128-bit digest and bands, with ``spare`` (nonempty subsets minus units) per band."""
    sizes, shingles = build_shingle_sets(texts, shingle_words)
    digests = np.zeros((len(sizes), 2), np.uint64)
    for half, hashes in enumerate((shingles, mix64(shingles))):
        digests[sizes > 0, half] = np.add.reduceat(
            hashes, sizes_to_offsets(sizes)[:-1][sizes > 0]
        )
    assignments = banding.seats(sizes)
    subsets = Subsets(sizes, shingles, assignments)
    spare = (
        np.bincount(subsets.seats[subsets.sizes > 0], minlength=len(assignments.rows))
        - assignments.units
    )
    order = np.argsort(assignments.rows, kind="stable")
    band_lists = to_struct_list_array(
        assignments.rows, len(sizes), band=assignments.bands[order], spare=spare[order]
    )
    return (
        sizes,
        to_binary_array(2 * np.arange(len(sizes) + 1), digests.ravel()),
        band_lists,
    )


def _compute_shingles(shingle_words: int, texts: pa.Array) -> Columns:
    sizes, shingles = build_shingle_sets(texts, shingle_words)
    return [to_list_array(sizes, shingles.view(np.int64))]


def _count_nonempty_subsets(
    shingle_words: int, banding: Banding, chunk: pa.RecordBatch
) -> Columns:
    """Return signature, doc id and count per subset. A signature's smallest id gets the chunk total, the rest 0."""
    sizes, shingles = build_shingle_sets(chunk["text"], shingle_words)
    assignments = banding.seats(sizes)
    subsets = Subsets(sizes, shingles, assignments)
    nonempty = np.flatnonzero(subsets.sizes)
    signatures = subsets.signatures()[nonempty]
    doc_ids = chunk["doc_id"].to_numpy()[assignments.rows][subsets.seats[nonempty]]
    _, codes, counts = np.unique(signatures, return_inverse=True, return_counts=True)
    min_doc_ids = np.full(len(counts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return (
        signatures,
        doc_ids,
        np.where(doc_ids == min_doc_ids[codes], counts[codes], 0),
    )


def _build_index_entries(banding: Banding, chunk: pa.RecordBatch) -> Columns:
    sizes, shingles = flatten_list_array(chunk["shingles"])
    assignments = banding.seats(sizes)
    subsets = Subsets(sizes, shingles.view(np.uint64), assignments)
    subset_indices = np.append(np.arange(len(subsets.sizes)), subsets.of_shingles)
    deleted = np.arange(len(subset_indices)) >= len(subsets.sizes)
    rows = assignments.rows[subsets.seats[subset_indices]]
    return (
        np.append(subsets.signatures(), subsets.deletions()),
        deleted,
        chunk["doc_id"].to_numpy()[rows],
        sizes[rows],
        subsets.numbers[subset_indices],
        subsets.sizes[subset_indices] - deleted,
    )


def _select_posting_lists(banding: Banding, postings: pa.RecordBatch) -> Columns:
    """Allocate each set's probe units to the shortest posting lists. The batch must hold all of a set's postings.

    A segment's first unit probes equal subsets. The second probes deletions equal to the subset, and subsets equal to
    its deletions. A set's ``typicality`` grows with the number of sets that share the subsets containing its shingles.

    ``key`` is the signature for a blocking key and ``members`` for a posting list. Lists are unique per set and role.
    """
    columns = {
        name: postings[name].to_numpy(zero_copy_only=False)
        for name in postings.schema.names
    }
    order = np.lexsort(
        (columns["segment"], columns["signature"] & BAND_MASK, columns["doc_id"])
    )
    columns = {name: values[order] for name, values in columns.items()}
    bands = columns["signature"] & BAND_MASK
    sizes = columns["set_size"].astype(np.int64)
    deleted = columns["deleted"]
    is_band_start = mark_run_starts(columns["doc_id"], bands)
    is_segment_start = mark_run_starts(columns["doc_id"], bands, columns["segment"])
    assignment_ids = np.cumsum(is_band_start) - 1
    segment_ids = np.cumsum(is_segment_start) - 1

    cost_factors = np.where(columns["subset_size"] == 0, EMPTY_SUBSET_COST, 1)
    first_costs = np.bincount(
        segment_ids, cost_factors * np.where(deleted, 0, columns["subsets"] - 1)
    )
    second_costs = np.bincount(
        segment_ids,
        cost_factors * np.where(deleted, columns["subsets"], columns["deletions"]),
    )
    available, required = banding.demands(sizes[is_band_start], bands[is_band_start])
    units = allocate_units(
        assignment_ids[is_segment_start],
        first_costs,
        second_costs,
        2 * available - required,
    )[segment_ids]

    first_probes = np.flatnonzero((units >= 1) & ~deleted & (columns["subsets"] > 1))
    second_probes = np.flatnonzero((units == 2) & (columns["deletions"] > 0))
    is_probing = np.isin(
        columns["doc_id"], columns["doc_id"][np.append(first_probes, second_probes)]
    )
    blocking_rows = _select_blocking_keys(columns)
    member_rows = np.flatnonzero(is_probing)
    blocking_rows = blocking_rows[is_probing[blocking_rows]]
    selected = np.concatenate([first_probes, second_probes, blocking_rows, member_rows])
    roles = np.repeat(
        [_PROBE, _POINT, _MEMBER],
        [len(first_probes) + len(second_probes), len(blocking_rows), len(member_rows)],
    )
    support = np.bincount(
        assignment_ids, columns["subset_size"] * ~deleted * np.log(columns["subsets"])
    )
    selections = pa.table(
        {
            "role": roles,
            "key": np.where(
                roles == _POINT,
                columns["signature"][selected],
                columns["members"][selected],
            ),
            "deleted": np.concatenate(
                [
                    deleted[first_probes],
                    ~deleted[second_probes],
                    deleted[blocking_rows],
                    deleted[member_rows],
                ]
            ),
            "is_empty": columns["subset_size"][selected] == 0,
            "doc_id": columns["doc_id"][selected],
            "weight": np.maximum(sizes[selected], MIN_WEIGHT),
            "typicality": np.where(
                roles == _POINT, support[assignment_ids[selected]] / sizes[selected], 0
            ),
        }
    )
    distinct = selections.group_by(
        selections.column_names, use_threads=False
    ).aggregate([])
    return [column.combine_chunks() for column in distinct.columns]


def _select_blocking_keys(postings: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return the indices of each set's shared subsets with the smallest signatures, which similar sets tend to share.

    Subsets far more frequent than the set's median (boilerplate) or far less frequent (chance matches) rank last.
    """
    set_ids = np.cumsum(mark_run_starts(postings["doc_id"])) - 1
    log_frequency = np.log(postings["subsets"])
    is_shared = (
        ~postings["deleted"] & (postings["subsets"] > 1) & (postings["subset_size"] > 0)
    )
    counts = np.bincount(set_ids)
    median_indices = (
        sizes_to_offsets(counts)[:-1]
        + np.bincount(set_ids[is_shared], minlength=len(counts)) // 2
    )
    medians = log_frequency[
        np.lexsort((log_frequency, ~is_shared, set_ids))[median_indices]
    ]
    order = np.lexsort(
        (
            postings["signature"],
            ~is_shared | (np.abs(log_frequency - medians[set_ids]) > 1),
            set_ids,
        )
    )
    return order[concat_ranges(0, counts) < NUM_BLOCKING_KEYS]
