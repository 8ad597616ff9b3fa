"""Group highly similar sets into families, delta-encoded against a shared pivot set."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from meterlake.llm.batches import lists_to_numpy

# Together, these limits bound the size of the matrices used to compare two families.
MAX_MEMBERS = 256
_MAX_CHANGES = 1 << 14
_MAX_CELLS = 1 << 21

# Smaller groups are unlikely to belong to a clique that spans multiple families.
_MIN_CLIQUE_SIZE = 16

FAMILY_FIELDS = (
    "set_ids array<binary>, weights array<long>, sizes array<long>, "
    "pivot array<long>, changes array<long>, owners array<long>"
)


def _isin_sorted(tokens: np.ndarray, sorted_tokens: np.ndarray) -> np.ndarray:
    """Return a mask of the ``tokens`` present in ``sorted_tokens``, which must be ascending and non-empty."""
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )


class Family(NamedTuple):
    """Delta-encoded sets: member ``owners[i]`` removes token ``changes[i]`` if it is in the pivot, else adds it."""

    set_ids: Sequence[bytes]
    weights: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray
    owners: np.ndarray

    def _signs(self) -> np.ndarray:
        return np.where(_isin_sorted(self.changes, self.pivot), -1, 1).astype(np.int8)

    def members(self) -> list[np.ndarray]:
        """Reconstruct each member's token set."""
        deltas = np.split(
            self.changes, np.searchsorted(self.owners, np.arange(1, len(self.sizes)))
        )
        return [np.setxor1d(self.pivot, delta, assume_unique=True) for delta in deltas]

    def holds(self, tokens: np.ndarray) -> np.ndarray:
        """Return a boolean token-by-member membership matrix. ``tokens`` must be distinct."""
        membership = np.repeat(
            _isin_sorted(tokens, self.pivot)[:, None], len(self.sizes), axis=1
        )
        order = np.argsort(tokens)
        rows = order.take(
            np.searchsorted(tokens, self.changes, sorter=order), mode="clip"
        )
        is_queried = tokens[rows] == self.changes
        membership[rows[is_queried], self.owners[is_queried]] ^= True
        return membership

    def overlaps(self, other: Family) -> np.ndarray:
        """Return the pairwise intersection sizes between the members of this family and of ``other``.

        Only the two pivots are intersected directly. Applying the deltas of ``other`` gives this pivot's overlap
        with each of its members, and applying this family's deltas then gives the overlap of every member pair.
        """
        pivot_corrections = other._signs() * _isin_sorted(other.changes, self.pivot)
        pivot_overlaps = _isin_sorted(other.pivot, self.pivot).sum() + np.bincount(
            other.owners, pivot_corrections, len(other.sizes)
        )
        overlap_counts = np.repeat(
            pivot_overlaps.astype(np.int64)[None, :], len(self.sizes), axis=0
        )
        if len(self.changes):
            tokens, inverse = np.unique(self.changes, return_inverse=True)
            members, starts = np.unique(self.owners, return_index=True)
            corrections = other.holds(tokens)[inverse] * self._signs()[:, None]
            overlap_counts[members] += np.add.reduceat(
                corrections, starts, axis=0, dtype=np.int32
            )
        return overlap_counts


def read_families(column: pa.StructArray) -> Iterator[Family]:
    """Deserialize families from an Arrow struct column."""
    return map(Family, *(lists_to_numpy(field) for field in column.flatten()))


def _build_family(
    pivot: np.ndarray, members: Sequence[tuple[bytes, int, np.ndarray]]
) -> Family:
    set_ids, weights, sets = zip(*members)
    changes = [np.setxor1d(pivot, tokens, assume_unique=True) for tokens in sets]
    owners = np.repeat(np.arange(len(members)), list(map(len, changes)))
    return Family(
        set_ids,
        np.array(weights),
        np.array(list(map(len, sets))),
        pivot,
        np.concatenate(changes),
        owners,
    )


def _build_consensus_families(
    members: list[tuple], threshold: Fraction
) -> Iterator[tuple[bytes | None, Family]]:
    """Build families whose pivot consists of the tokens present in a majority of ``members``.

    Two sets that together remove ``r`` of the pivot's ``p`` tokens and add ``a`` have a Jaccard similarity of at
    least ``(p - r) / (p + a)``. Sets that use at most half the difference budget allowed by ``threshold`` therefore
    form a clique, even across tasks. They are emitted as a separate family, tagged with the pivot's hash.
    """
    tokens, counts = np.unique(
        np.concatenate([member[2] for member in members]), return_counts=True
    )
    pivot = tokens[2 * counts > len(members)]
    family = _build_family(pivot, members)
    n_removed = np.bincount(
        family.owners[_isin_sorted(family.changes, pivot)], minlength=len(members)
    )
    budget_used = (
        n_removed * threshold.denominator
        + (family.sizes - len(pivot) + n_removed) * threshold.numerator
    )
    in_clique = 2 * budget_used <= len(pivot) * (
        threshold.denominator - threshold.numerator
    )
    if in_clique.sum() < _MIN_CLIQUE_SIZE:
        yield None, family
        return
    yield b"clique" + xxhash.xxh3_128_digest(pivot.tobytes()), _build_family(
        pivot, list(compress(members, in_clique))
    )
    if not in_clique.all():
        yield None, _build_family(pivot, list(compress(members, ~in_clique)))


def group_into_families(
    sets: Iterable[tuple[bytes, int, np.ndarray]], threshold: Fraction
) -> Iterator[tuple[bytes | None, Family]]:
    """Group consecutive ``(set_id, weight, sorted tokens)`` records into ``(clique id or None, family)`` pairs.

    A set joins the current group if the size limits allow and its delta from the group's first set is smaller
    than the set itself. In that case, deriving overlaps from deltas is cheaper than computing them directly.
    """
    members, total_changes = [], 0
    for member in sets:
        if members:
            first_tokens, tokens = members[0][2], member[2]
            n_changes = (
                len(first_tokens)
                + len(tokens)
                - 2 * int(_isin_sorted(tokens, first_tokens).sum())
            )
            total_changes += n_changes
            n_cells = (len(members) + 1) * (len(first_tokens) + total_changes)
            if (
                len(members) == MAX_MEMBERS
                or total_changes > _MAX_CHANGES
                or n_cells > _MAX_CELLS
                or n_changes >= len(tokens)
            ):
                yield from _build_consensus_families(members, threshold)
                members, total_changes = [], 0
        members.append(member)
    if members:
        yield from _build_consensus_families(members, threshold)
