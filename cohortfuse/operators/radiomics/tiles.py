"""Partition regions into tiles to bound neighbourhood computation per task, regardless of tumour size.

A tile is a cube of the grid with a one-voxel halo. Each voxel is packed into one integer and shuffled in a list,
and only halo voxels are replicated; a self-join on neighbours would shuffle every voxel 27 times.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.pandas.types import from_arrow_schema

from cohortfuse.functions.sql import array_of
from cohortfuse.operators.basics import list_slices
from cohortfuse.operators.connected import MAX_LOCAL_EDGES, connected_components
from cohortfuse.operators.radiomics.counters import (
    NEIGHBOUR_OFFSETS,
    TABLE_COLUMNS,
    Counts,
    Tiles,
)
from cohortfuse.operators.radiomics.region import get_region_task_count
from cohortfuse.runtime import new_folder
from cohortfuse.schemas import AXES
from cohortfuse.sources.tables import save_table

# Coordinates within a tile and its halo must fit in one byte per axis, leaving one byte value unused.
TILE_SIDE = 64
MAX_TILE_SIDE = 253

# Small tiles are processed together in chunks of about this many voxels.
_VOXELS_PER_CHUNK = 65_536

_TILE_KEYS = ["subject", *(f"tile_{axis}" for axis in AXES)]

_COLUMNS = {
    name: pa.int64() for columns in TABLE_COLUMNS.values() for name in columns
} | {"total": pa.float64()}
_SCHEMA = pa.schema({"subject": pa.string(), **_COLUMNS, "table_no": pa.int8()})
_TABLE_NUMBERS = {table: number for number, table in enumerate(TABLE_COLUMNS)}

OFFSET_COLUMNS = [
    f"{array_of(str(offset[index]) for offset in NEIGHBOUR_OFFSETS)}[direction] AS d{axis}"
    for index, axis in enumerate(AXES)
]

Counter = Callable[[Tiles], Counts]


def _group_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch's voxels into one list per tile. ``collect_list`` would sort and spill the task's whole input."""
    for batch in batches:
        voxel_lists = (
            pa.table(batch)
            .group_by(_TILE_KEYS, use_threads=False)
            .aggregate([("voxel", "list")])
        )
        yield from voxel_lists.select([*_TILE_KEYS, "voxel_list"]).to_batches()


def partition_into_tiles(
    region: DataFrame, side: int = TILE_SIDE, num_partitions: int | None = None
) -> DataFrame:
    """Return one row per subject and tile, with its minimum corner and at most ``(side + 2) ** 3`` packed ``voxels``.

    Python workers receive thousands of rows per batch, so ``num_partitions`` is what bounds a batch of tiles.
    """
    if not 1 <= side <= MAX_TILE_SIDE:
        raise ValueError(f"A tile's side must be from 1 to {MAX_TILE_SIDE}")
    num_partitions = num_partitions or get_region_task_count(region)
    for axis in AXES:
        first_tile, last_tile = (
            f"({coord}) - pmod({coord}, {side})"
            for coord in (f"{axis} - 1", f"{axis} + 1")
        )
        region = region.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile}, {side})) AS tile_{axis}"
        )
    packed = "bigint(intensity)"
    for axis in AXES:
        packed = f"({packed}) * 256 + ({axis} - tile_{axis} + 1)"
    voxels = region.where("intensity IS NOT NULL").selectExpr(
        *_TILE_KEYS, f"{packed} AS voxel"
    )
    voxel_lists = voxels.mapInArrow(
        _group_by_tile,
        voxels.selectExpr(*_TILE_KEYS, "array(voxel) AS voxel_list").schema,
    )
    voxel_lists = voxel_lists.repartition(num_partitions, *_TILE_KEYS)
    return voxel_lists.groupBy(_TILE_KEYS).agg(
        expr("flatten(collect_list(voxel_list)) AS voxels")
    )


def _to_record_batch(
    tiles: Tiles, table: str, voxels: np.ndarray, overrides: dict
) -> pa.RecordBatch:
    columns = {
        name: overrides[name] if name in overrides else tiles.column(name, voxels)
        for name in TABLE_COLUMNS[table]
    }
    columns["table_no"] = _TABLE_NUMBERS[table]
    arrays = [tiles.batch["subject"].take(tiles.tile[voxels]).cast(pa.string())] + [
        (
            pa.array(np.full(len(voxels), columns[field.name]), field.type)
            if field.name in columns
            else pa.nulls(len(voxels), field.type)
        )
        for field in list(_SCHEMA)[1:]
    ]
    return pa.record_batch(arrays, schema=_SCHEMA)


class TileCounts:
    """Partial counts from a single pass over the tiles, exposed as the tables in ``TABLE_COLUMNS``.

    ``tasks`` is the partition count to use downstream, which bounds the data per task for any number of tumours.
    """

    def __init__(self, rows: DataFrame, tasks: int):
        self._rows = rows
        self.tasks = tasks

    @classmethod
    def of(
        cls, region: DataFrame, counters: Sequence[Counter], side: int = TILE_SIDE
    ) -> "TileCounts":
        def apply_counters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_piece_id = TaskContext.get().partitionId() << 40
            for batch in batches:
                for chunk_slice in list_slices(batch["voxels"], _VOXELS_PER_CHUNK):
                    tiles = Tiles(batch[chunk_slice], side, next_piece_id)
                    next_piece_id += tiles.size
                    for counter in counters:
                        yield pa.concat_batches(
                            [_to_record_batch(tiles, *rows) for rows in counter(tiles)]
                        )

        num_partitions = get_region_task_count(region)
        return cls(
            partition_into_tiles(region, side, num_partitions).mapInArrow(
                apply_counters, from_arrow_schema(_SCHEMA)
            ),
            num_partitions,
        )

    def saved(self, folder: str | None = None) -> "TileCounts":
        """Materialise the counts, by default in the shared folder. Required before using more than one table."""
        folder = folder or new_folder(self._rows.sparkSession, "tile-counts")
        return TileCounts(
            save_table(self._rows, folder, partition_by=["table_no"]), self.tasks
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self._rows.where(f"table_no = {_TABLE_NUMBERS[table]}").select(
            "subject", *TABLE_COLUMNS[table]
        )

    def joined_pieces(self, max_local_edges: int = MAX_LOCAL_EDGES) -> DataFrame:
        """Return the zone pieces, each labelled with its connected ``component`` across tiles."""
        # A voxel belongs to at most 27 tiles, so each collected list has at most 27 pieces.
        pieces_by_voxel = (
            self["contacts"]
            .groupBy("subject", *AXES)
            .agg(expr("collect_list(piece) AS pieces"))
        )
        edges = pieces_by_voxel.selectExpr(
            "subject", "array_min(pieces) AS a", "explode(pieces) AS b"
        )
        components = connected_components(edges, max_local_edges).withColumnRenamed(
            "node", "piece"
        )
        joined = self["pieces"].join(components.hint("merge"), "piece", "left")
        return joined.withColumn("component", coalesce("component", "piece"))
