"""Map-side partial aggregation of the texture matrices over a batch of tiles.

Each counter yields a table name, one voxel index per output row, and additional columns. The voxel determines the
row's subject and, where the table has them, its ``bin`` and coordinates. Spark merges the partial counts and
joins the runs and components that cross tile boundaries.
"""

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa

from cohortfuse.operators.connected import label_components
from cohortfuse.operators.radiomics.region import BIN_WIDTH
from cohortfuse.schemas import AXES

# One offset from each pair of opposite neighbours. An offset's index in this list is its ``direction``.
NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]

TABLE_COLUMNS = {
    "pairs": ("direction", "bin", "size", "n"),
    "dependence": ("bin", "size", "n"),
    "tones": ("bin", "n", "total"),
    "runs": ("direction", "bin", "size", "n"),
    "run_ends": ("direction", "bin", *AXES),
    "zones": ("bin", "size", "n"),
    "pieces": ("piece", "bin", "size", "total", *AXES),
    "contacts": ("piece", *AXES),
}

Counts = Iterator[tuple[str, np.ndarray, dict]]


class Tiles:
    """Voxels from a batch of tiles, sorted in grid order, with their adjacency lists.

    Each voxel is ``owned`` by one tile and may also appear in the halo of adjacent tiles. ``links[direction]``
    holds the indices ``a`` and ``b`` of voxel pairs separated by that offset, where at least one voxel is owned.
    """

    def __init__(self, batch: pa.RecordBatch, side: int, first_piece_id: int):
        self.batch = batch
        self.first_piece = first_piece_id
        packed = batch["voxels"].flatten().to_numpy()
        self.size = len(packed)
        self.tile = np.repeat(np.arange(len(batch)), np.diff(batch["voxels"].offsets))
        position_keys = self.tile << 24 | packed & 0xFFFFFF
        order = np.argsort(position_keys)
        position_keys, self.intensity = position_keys[order], packed[order] >> 24
        self.bin = self.intensity // BIN_WIDTH
        self.offset = {
            axis: (position_keys >> shift & 0xFF) - 1
            for axis, shift in zip(AXES, (16, 8, 0))
        }
        self.owned = np.all(
            [(offset >= 0) & (offset < side) for offset in self.offset.values()], axis=0
        )

        subject = (
            batch["subject"].dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        _, first_idx, group_ids = np.unique(
            (subject[self.tile] << 32) + self.bin,
            return_index=True,
            return_inverse=True,
        )
        self.first_alike = first_idx[group_ids]

        self.links = []
        for dx, dy, dz in NEIGHBOUR_OFFSETS:
            neighbour_keys = position_keys + (dx << 16) + (dy << 8) + dz
            match_idx = np.searchsorted(position_keys, neighbour_keys).clip(
                max=self.size - 1
            )
            a = np.flatnonzero(
                (position_keys[match_idx] == neighbour_keys)
                & (self.owned | self.owned[match_idx])
            )
            self.links.append((a.astype(np.int32), match_idx[a].astype(np.int32)))

    def column(self, name: str, voxels: np.ndarray) -> np.ndarray:
        """Return the bin or the named grid coordinate of the given voxels."""
        if name == "bin":
            return self.bin[voxels]
        return (
            self.batch[f"tile_{name}"].to_numpy()[self.tile[voxels]]
            + self.offset[name][voxels]
        )

    def level_links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the edges between voxels of the same grey level for each direction."""
        for a, b in self.links:
            same_bin = self.bin[a] == self.bin[b]
            yield a[same_bin], b[same_bin]

    def tally(
        self, voxels: np.ndarray, sizes: np.ndarray, **constants: int
    ) -> tuple[np.ndarray, dict]:
        """Count voxels by subject, bin and size."""
        keys, counts = np.unique(
            self.first_alike[voxels] << 32 | sizes, return_counts=True
        )
        return keys >> 32, {"size": keys & 0xFFFFFFFF, "n": counts, **constants}


def count_pairs(tiles: Tiles) -> Counts:
    """Count neighbouring voxel pairs by direction, lower bin and absolute bin difference (``size``)."""
    for direction, (a, b) in enumerate(tiles.links):
        a, b = a[tiles.owned[a]], b[tiles.owned[a]]
        bin_diff = tiles.bin[b] - tiles.bin[a]
        yield "pairs", *tiles.tally(
            np.where(bin_diff > 0, a, b), np.abs(bin_diff), direction=direction
        )


def count_dependence(tiles: Tiles) -> Counts:
    """Count voxels by bin and dependence ``size``: one plus the number of neighbours in the same bin."""
    dependence = np.ones(tiles.size, np.int64)
    for a, b in tiles.level_links():
        dependence[a] += 1
        dependence[b] += 1
    yield "dependence", *tiles.tally(
        np.flatnonzero(tiles.owned), dependence[tiles.owned]
    )


def count_tones(tiles: Tiles) -> Counts:
    """Per bin, count voxels with neighbours and sum their absolute differences from the neighbour mean as ``total``."""
    neighbour_counts, diff_sums = np.zeros((2, tiles.size), np.int64)
    for a, b in tiles.links:
        for voxel, neighbour in ((a, b), (b, a)):
            neighbour_counts[voxel] += 1
            diff_sums[voxel] += tiles.bin[neighbour] - tiles.bin[voxel]
    is_valid = tiles.owned & (neighbour_counts > 0)
    voxels, group_ids, counts = np.unique(
        tiles.first_alike[is_valid], return_inverse=True, return_counts=True
    )
    yield "tones", voxels, {
        "n": counts,
        "total": np.bincount(
            group_ids, np.abs(diff_sums[is_valid]) / neighbour_counts[is_valid]
        ),
    }


def count_runs(tiles: Tiles) -> Counts:
    """Count runs contained in a tile by direction, bin and ``size``, and emit the endpoints of cross-tile runs."""
    for direction, (a, b) in enumerate(tiles.level_links()):
        run_ids = label_components(tiles.size, a, b)
        run_lengths = np.bincount(run_ids, minlength=tiles.size)
        crosses_boundary = np.bincount(run_ids[~tiles.owned], minlength=tiles.size) > 0
        interior_runs = np.flatnonzero((run_lengths > 0) & ~crosses_boundary)
        yield "runs", *tiles.tally(
            interior_runs, run_lengths[interior_runs], direction=direction
        )
        is_endpoint = np.bincount(np.concatenate([a, b]), minlength=tiles.size) == 1
        yield "run_ends", np.flatnonzero(
            tiles.owned & crosses_boundary[run_ids] & is_endpoint
        ), {"direction": direction}


def count_zones(tiles: Tiles) -> Counts:
    """Count zones contained in a tile by bin and ``size``, and emit cross-tile zones as ``pieces``."""
    return _find_connected_components(tiles, tiles.level_links(), tally_inside=True)


def find_lesion_pieces(tiles: Tiles) -> Counts:
    """Find the region's connected components within each tile, ignoring grey levels."""
    return _find_connected_components(tiles, tiles.links, tally_inside=False)


def _find_connected_components(
    tiles: Tiles, edges: Iterable[tuple[np.ndarray, np.ndarray]], tally_inside: bool
) -> Counts:
    """Label the connected components (``pieces``) in each tile, representing each by its first voxel in grid order.

    For a cross-tile edge, both tiles emit its target voxel to ``contacts``. Labels are merged one direction at a
    time, so only 1/13 of the edges are processed at once.
    """
    labels = np.arange(tiles.size)
    is_contact = np.zeros(tiles.size, bool)
    for a, b in edges:
        labels = label_components(tiles.size, labels[a], labels[b])[labels]
        is_contact[b[tiles.owned[a] != tiles.owned[b]]] = True
    contacts = np.flatnonzero(is_contact)
    yield "contacts", contacts, {"piece": tiles.first_piece + labels[contacts]}

    owned = np.flatnonzero(tiles.owned)
    piece_ids, first_idx, group_ids, sizes = np.unique(
        labels[owned], return_index=True, return_inverse=True, return_counts=True
    )
    columns = {
        "piece": tiles.first_piece + piece_ids,
        "size": sizes,
        "total": np.bincount(group_ids, tiles.intensity[owned]),
    }
    emit_as_piece = (
        np.isin(piece_ids, labels[contacts])
        if tally_inside
        else np.ones(len(piece_ids), bool)
    )
    yield "pieces", owned[first_idx[emit_as_piece]], {
        name: values[emit_as_piece] for name, values in columns.items()
    }
    yield "zones", *tiles.tally(owned[first_idx[~emit_as_piece]], sizes[~emit_as_piece])


TEXTURE_COUNTERS = (count_pairs, count_dependence, count_tones, count_runs, count_zones)
