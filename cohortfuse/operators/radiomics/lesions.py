"""Identify lesions as the connected components of a tumour mask."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.operators.connected import MAX_LOCAL_EDGES
from cohortfuse.operators.radiomics.counters import find_lesion_pieces
from cohortfuse.operators.radiomics.tiles import TILE_SIDE, TileCounts
from cohortfuse.operators.skew import with_row_number
from cohortfuse.schemas import AXES


def find_lesions(
    region: DataFrame, side: int = TILE_SIDE, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return one row per 26-connected component, numbered within each subject by descending voxel count."""
    tile_components = (
        TileCounts.of(region, [find_lesion_pieces], side)
        .saved()
        .joined_pieces(max_local_edges)
    )
    lesions = tile_components.groupBy("subject", "component").agg(
        *aliased_columns(
            {
                "n_voxels": "sum(size)",
                "least": "min(struct(x, y, z))",
                "mean_intensity": "sum(total) / sum(size)",
            }
        )
    )
    return with_row_number(
        lesions, ["subject"], [desc("n_voxels"), "least"], "lesion_no"
    ).selectExpr(
        "subject",
        "int(lesion_no) AS lesion_no",
        "n_voxels",
        *(f"least.{axis} AS first_{axis}" for axis in AXES),
        "mean_intensity",
    )
