"""Exact comparison of the shingle sets within one block of the Jaccard similarity join.

A block has ``doc_id``, ``shingles`` and ``visiting`` columns. Rows with ``visiting`` set are probes; others are members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lendscope.llm.arrays import flatten_list_array, sizes_to_offsets
from lendscope.llm.runtime import Columns
from lendscope.llm.segments import Banding


class _Block:
    """Member rows sorted by id, followed by probe rows. ``groups`` maps each member to the first row of its group."""

    def __init__(self, banding: Banding, rows: pa.Table):
        rows = rows.sort_by([("visiting", "ascending"), ("doc_id", "ascending")])
        self.ids = rows["doc_id"].to_numpy()
        member_count = len(rows) - rows["visiting"].to_numpy().sum()
        self.groups = np.arange(member_count)
        self.visitors = range(member_count, len(rows))
        self._banding, (self._sizes, shingles) = banding, flatten_list_array(
            rows["shingles"]
        )
        unique_shingles, self._codes = np.unique(shingles, return_inverse=True)
        self._held, self._offsets = np.zeros(
            len(unique_shingles), bool
        ), sizes_to_offsets(self._sizes)

    def similar_to(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the members similar to ``row``, with each pair's intersection and union sizes."""
        member_count = len(self.groups)
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        self._held[row_codes] = True
        is_shared = self._held.take(self._codes[: self._offsets[member_count]])
        self._held[row_codes] = False
        intersection = np.add.reduceat(
            is_shared, self._offsets[:member_count], dtype=np.int64
        )
        union = self._sizes[:member_count] + len(row_codes) - intersection
        similar = np.flatnonzero(self._banding.are_similar(intersection, union))
        return similar, intersection[similar], union[similar]

    def connect(self, row: int) -> np.ndarray:
        """Merge all groups with a member similar to ``row`` and return their labels from before the merge."""
        matched_groups = np.unique(self.groups[self.similar_to(row)[0]])
        if len(matched_groups) > 1:
            self.groups[np.isin(self.groups, matched_groups)] = matched_groups[0]
        return matched_groups


def find_leaders(banding: Banding, rows: pa.Table) -> Columns:
    """Return each member's id and leader: the hub (the only probe) if reachable within the block, else a member.

    Most near-duplicates match the hub directly, so only the few remaining rows are compared with the whole block.
    """
    block = _Block(banding, rows)
    (hub,) = block.visitors
    hub_group = block.connect(hub)[:1]
    for member in np.flatnonzero(~np.isin(block.groups, hub_group)):
        block.connect(member)
    leaders = np.where(
        np.isin(block.groups, block.groups[hub_group]), hub, block.groups
    )
    return block.ids[: len(leaders)], block.ids[leaders]


def connect_visitors(banding: Banding, rows: pa.Table) -> Columns:
    """Return a minimal set of (probe id, member id) edges with the same connectivity as all probe-member matches."""
    block = _Block(banding, rows)
    matched_groups = [block.connect(probe) for probe in block.visitors]
    probe_ids = np.repeat(
        block.ids[len(block.groups) :], np.fromiter(map(len, matched_groups), np.int64)
    )
    return probe_ids, block.ids[np.concatenate([block.groups[:0], *matched_groups])]


def list_links(banding: Banding, rows: pa.Table) -> Columns:
    """Return all similar (probe, member) pairs where the member's id is greater, with intersection and union sizes."""
    block = _Block(banding, rows)
    links = [np.zeros((4, 0), np.int64)]
    for probe in block.visitors:
        similar, intersection, union = block.similar_to(probe)
        pairs = np.stack(
            [
                np.full(len(similar), block.ids[probe]),
                block.ids[similar],
                intersection,
                union,
            ]
        )
        links.append(pairs[:, pairs[0] < pairs[1]])
    return [*np.concatenate(links, axis=1)]
