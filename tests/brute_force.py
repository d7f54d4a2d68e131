"""Brute-force reference implementations of radiomic features for one region (a position-to-intensity mapping)."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np

Position = tuple[int, int, int]
Region = dict[Position, int]

NEIGHBOUR_OFFSETS = [offset for offset in product((-1, 0, 1), repeat=3) if any(offset)]
DIRECTIONS = [offset for offset in NEIGHBOUR_OFFSETS if next(filter(None, offset)) == 1]
FACE_OFFSETS = [offset for offset in NEIGHBOUR_OFFSETS if sum(map(abs, offset)) == 1]


def extract_regions(voxels: list[dict]) -> dict[str, Region]:
    regions = defaultdict(dict)
    for voxel in voxels:
        if voxel["mask_label"] == 1:
            regions[voxel["subject"]][voxel["x"], voxel["y"], voxel["z"]] = voxel[
                "intensity"
            ]
    return regions


def _offset_position(position: Position, offset: Position, scale: int = 1) -> Position:
    return (
        position[0] + scale * offset[0],
        position[1] + scale * offset[1],
        position[2] + scale * offset[2],
    )


def _entropy(counts) -> float:
    probabilities = np.array(list(counts), float)
    probabilities = probabilities[probabilities > 0] / probabilities.sum()
    return float(-(probabilities * np.log2(probabilities)).sum())


def discretise_intensities(region: Region) -> Region:
    min_bin = min(region.values()) // 25
    return {
        position: intensity // 25 - min_bin + 1
        for position, intensity in region.items()
    }


def find_connected_components(values: Region) -> list[list[Position]]:
    """Return the 26-connected components of voxels with equal values."""
    unvisited, components = set(values), []
    while unvisited:
        component = [unvisited.pop()]
        for voxel in component:
            neighbours = [
                neighbour
                for offset in NEIGHBOUR_OFFSETS
                if (neighbour := _offset_position(voxel, offset)) in unvisited
            ]
            matching = [
                neighbour
                for neighbour in neighbours
                if values[neighbour] == values[voxel]
            ]
            unvisited.difference_update(matching)
            component += matching
        components.append(component)
    return components


def firstorder(region: Region, spacing) -> dict:
    v = np.array(list(region.values()), float)
    p10, p25, p50, p75, p90 = np.percentile(v, [10, 25, 50, 75, 90]).round(4)
    m2, m3, m4 = (np.mean((v - v.mean()) ** order) for order in (2, 3, 4))
    trimmed = v[(v >= p10) & (v <= p90)]
    bin_counts = np.unique(v // 25, return_counts=True)[1]
    return {
        "10percentile": p10,
        "90percentile": p90,
        "energy": v @ v,
        "entropy": _entropy(bin_counts),
        "interquartilerange": p75 - p25,
        "kurtosis": m4 / m2**2 if m2 else 0,
        "maximum": v.max(),
        "meanabsolutedeviation": np.abs(v - v.mean()).mean(),
        "mean": v.mean(),
        "median": p50,
        "minimum": v.min(),
        "range": np.ptp(v),
        "robustmeanabsolutedeviation": (
            np.abs(trimmed - trimmed.mean()).mean() if len(trimmed) else None
        ),
        "rootmeansquared": math.sqrt(v @ v / len(v)),
        "skewness": m3 / m2**1.5 if m2 else 0,
        "totalenergy": v @ v * math.prod(spacing) if spacing else None,
        "uniformity": ((bin_counts / len(v)) ** 2).sum(),
        "variance": m2,
    }


def compute_axis_features(region: Region, spacing) -> dict:
    positions = (np.array(list(region)) - min(region)) * spacing
    eigenvalues = np.linalg.eigvalsh(np.cov(positions.T, bias=True))[::-1]
    major, minor, least = np.where(eigenvalues < 1e-6 * eigenvalues[0], 0, eigenvalues)
    return {
        "voxelvolume": len(region) * math.prod(spacing),
        "majoraxislength": 4 * math.sqrt(major),
        "minoraxislength": 4 * math.sqrt(minor),
        "leastaxislength": 4 * math.sqrt(least),
        "elongation": math.sqrt(minor / major) if major else None,
        "flatness": math.sqrt(least / major) if major else None,
    }


def compute_diameters(region: Region, spacing) -> dict:
    boundary_faces = [
        (voxel, face)
        for voxel in region
        for face in FACE_OFFSETS
        if _offset_position(voxel, face) not in region
    ]
    points = np.array(
        [_offset_position(voxel, face, 0.5) for voxel, face in boundary_faces]
    )
    max_diameters = np.zeros(4)
    for point in points:
        offsets = points - point
        distances = np.linalg.norm(offsets * spacing, axis=1)
        max_diameters = np.maximum(
            max_diameters,
            [
                distances.max(),
                *(distances[offsets[:, axis] == 0].max() for axis in range(3)),
            ],
        )
    names = (
        "maximum3ddiameter",
        "maximum2ddiameterrow",
        "maximum2ddiametercolumn",
        "maximum2ddiameterslice",
    )
    return dict(zip(names, max_diameters))


def _cell_polygons(
    corners: list[Position], region: Region
) -> list[list[tuple[Position, Position]]]:
    """Return one cell's surface polygons as cycles of cut edges (inside corner, outside corner)."""
    cut_edges = [
        (a, b)
        for a in corners
        for b in corners
        if a in region and b not in region and math.dist(a, b) == 1
    ]
    adjacency = defaultdict(list)
    for axis, corner in product(range(3), (corners[0], corners[-1])):
        face_edges = [
            (a, b) for a, b in cut_edges if a[axis] == b[axis] == corner[axis]
        ]
        for first, second in combinations(face_edges, 2):
            if len(face_edges) == 2 or first[0] == second[0]:
                adjacency[first].append(second)
                adjacency[second].append(first)
    polygons = []
    while cut_edges:
        polygon = [cut_edges[0]]
        while next_edges := [
            edge for edge in adjacency[polygon[-1]] if edge not in polygon
        ]:
            polygon.append(next_edges[0])
        polygons.append(polygon)
        cut_edges = [edge for edge in cut_edges if edge not in polygon]
    return polygons


def compute_mesh_features(region: Region, spacing) -> dict:
    """Compute shape features from the triangulated surface, summing signed tetrahedra to get the volume."""
    volume = area = 0.0
    for cell in {
        _offset_position(voxel, offset, -1)
        for voxel in region
        for offset in product((0, 1), repeat=3)
    }:
        for polygon in _cell_polygons(
            [_offset_position(cell, offset) for offset in product((0, 1), repeat=3)],
            region,
        ):
            inside, outside = (np.array(polygon) - min(region)).transpose(1, 0, 2)
            vertices = (inside + outside) / 2 * spacing
            centroid = vertices.mean(axis=0)
            normals = (
                np.cross(vertices - centroid, np.roll(vertices, -1, axis=0) - centroid)
                / 2
            )
            orientation = np.sign(
                (
                    (normals + np.roll(normals, 1, axis=0))
                    * (outside - inside)
                    * spacing
                ).sum()
            )
            area += np.linalg.norm(normals, axis=1).sum()
            volume += orientation * (normals @ centroid).sum() / 3
    return {
        "meshvolume": volume,
        "surfacearea": area,
        "surfacevolumeratio": area / volume,
        "sphericity": (36 * math.pi * volume**2) ** (1 / 3) / area,
    }


def _average_over_directions(per_direction: list[dict]) -> dict:
    return {
        name: np.mean([features[name] for features in per_direction])
        for name in (per_direction or [{}])[0]
    }


def _compute_cooccurrence_features(
    pairs: list[tuple[int, int]], max_level: int
) -> dict:
    i, j = np.array(pairs + [pair[::-1] for pair in pairs], float).T
    k, mean = np.abs(i - j), i.mean()
    unique_levels, (rows, columns) = np.unique([i, j], return_inverse=True)
    p = np.zeros((len(unique_levels), len(unique_levels)))
    np.add.at(p, (rows, columns), 1)
    p /= len(i)
    marginal = p.sum(axis=1)
    marginal_entropy = _entropy(marginal)
    joint_entropy = _entropy(p.ravel())
    return {
        "autocorrelation": np.mean(i * j),
        "jointaverage": mean,
        "sumaverage": np.mean(i + j),
        "sumsquares": i.var(),
        "clustertendency": np.mean((i + j - 2 * mean) ** 2),
        "clustershade": np.mean((i + j - 2 * mean) ** 3),
        "clusterprominence": np.mean((i + j - 2 * mean) ** 4),
        "correlation": np.mean((i - mean) * (j - mean)) / i.var() if i.var() else 1,
        "contrast": np.mean(k**2),
        "differenceaverage": k.mean(),
        "differencevariance": k.var(),
        "id": np.mean(1 / (1 + k)),
        "idn": np.mean(1 / (1 + k / max_level)),
        "idm": np.mean(1 / (1 + k**2)),
        "idmn": np.mean(1 / (1 + (k / max_level) ** 2)),
        "inversevariance": np.sum(1 / k[k > 0] ** 2) / len(k),
        "jointenergy": np.sum(p**2),
        "maximumprobability": p.max(),
        "jointentropy": joint_entropy,
        "sumentropy": _entropy(Counter(i + j).values()),
        "differenceentropy": _entropy(Counter(k).values()),
        "imc1": (
            (joint_entropy - 2 * marginal_entropy) / marginal_entropy
            if marginal_entropy
            else 0
        ),
        "imc2": math.sqrt(
            max(1 - math.exp(-2 * (2 * marginal_entropy - joint_entropy)), 0)
        ),
        "mcc": (
            math.sqrt(
                sorted(
                    np.abs(np.linalg.eigvals(p / marginal[:, None] / marginal @ p.T))
                )[-2]
            )
            if len(marginal) > 1
            else 1
        ),
    }


def glcm(levels: Region) -> dict:
    pairs_by_direction = (
        [
            (level, levels[neighbour])
            for voxel, level in levels.items()
            if (neighbour := _offset_position(voxel, direction)) in levels
        ]
        for direction in DIRECTIONS
    )
    return _average_over_directions(
        [
            _compute_cooccurrence_features(pairs, max(levels.values()))
            for pairs in pairs_by_direction
            if pairs
        ]
    )


def _compute_size_features(items: list[tuple[int, int]], names: str) -> dict:
    """Compute features of (level, size) pairs, keyed by the whitespace-separated names; "-" skips a feature."""
    i, j = np.array(items, float).T
    level_nonuniformity, size_nonuniformity = (
        sum(count**2 for count in Counter(values).values()) / len(i)
        for values in (i, j)
    )
    emphases = [
        np.mean(value**2)
        for value in (1 / j, j, 1 / i, i, 1 / (i * j), i / j, j / i, i * j)
    ]
    nonuniformities = [
        level_nonuniformity,
        level_nonuniformity / len(i),
        size_nonuniformity,
        size_nonuniformity / len(i),
    ]
    values = [
        *emphases,
        i.var(),
        j.var(),
        *nonuniformities,
        len(i) / j.sum(),
        _entropy(Counter(items).values()),
    ]
    return {
        name: value
        for name, value in zip(names.split(), values, strict=True)
        if name != "-"
    }


def glrlm(levels: Region) -> dict:
    def find_runs(direction: Position) -> list[tuple[int, int]]:
        run_starts = [
            (voxel, level)
            for voxel, level in levels.items()
            if levels.get(_offset_position(voxel, direction, -1)) != level
        ]
        return [
            (
                level,
                next(
                    n
                    for n in range(len(levels) + 1)
                    if levels.get(_offset_position(voxel, direction, n)) != level
                ),
            )
            for voxel, level in run_starts
        ]

    names = """shortrunemphasis longrunemphasis lowgraylevelrunemphasis highgraylevelrunemphasis
        shortrunlowgraylevelemphasis shortrunhighgraylevelemphasis longrunlowgraylevelemphasis
        longrunhighgraylevelemphasis graylevelvariance runvariance graylevelnonuniformity
        graylevelnonuniformitynormalized runlengthnonuniformity runlengthnonuniformitynormalized runpercentage
        runentropy"""
    return _average_over_directions(
        [
            _compute_size_features(find_runs(direction), names)
            for direction in DIRECTIONS
        ]
    )


def zones(levels: Region) -> list[tuple[int, int]]:
    return [
        (levels[component[0]], len(component))
        for component in find_connected_components(levels)
    ]


def glszm(levels: Region) -> dict:
    names = """smallareaemphasis largeareaemphasis lowgraylevelzoneemphasis highgraylevelzoneemphasis
        smallarealowgraylevelemphasis smallareahighgraylevelemphasis largearealowgraylevelemphasis
        largeareahighgraylevelemphasis graylevelvariance zonevariance graylevelnonuniformity
        graylevelnonuniformitynormalized sizezonenonuniformity sizezonenonuniformitynormalized zonepercentage
        zoneentropy"""
    return _compute_size_features(zones(levels), names)


def _get_neighbour_levels(levels: Region, voxel: Position) -> list[int]:
    return [
        levels[neighbour]
        for offset in NEIGHBOUR_OFFSETS
        if (neighbour := _offset_position(voxel, offset)) in levels
    ]


def gldm(levels: Region) -> dict:
    names = """smalldependenceemphasis largedependenceemphasis lowgraylevelemphasis highgraylevelemphasis
        smalldependencelowgraylevelemphasis smalldependencehighgraylevelemphasis largedependencelowgraylevelemphasis
        largedependencehighgraylevelemphasis graylevelvariance dependencevariance graylevelnonuniformity -
        dependencenonuniformity dependencenonuniformitynormalized - dependenceentropy"""
    return _compute_size_features(
        [
            (level, 1 + _get_neighbour_levels(levels, voxel).count(level))
            for voxel, level in levels.items()
        ],
        names,
    )


def ngtdm(levels: Region) -> dict:
    n, s = Counter(), Counter()
    for voxel, level in levels.items():
        if neighbour_levels := _get_neighbour_levels(levels, voxel):
            n[level] += 1
            s[level] += abs(
                level * len(neighbour_levels) - sum(neighbour_levels)
            ) / len(neighbour_levels)
    if not n:
        return {}
    n_voxels = n.total()
    total_diff = s.total()
    pairs = list(product(n, n))
    p = {level: count / n_voxels for level, count in n.items()}
    weighted_diff = sum(p[i] * s[i] for i in n)
    level_spread = sum(abs(i * n[i] - j * n[j]) for i, j in pairs) / n_voxels
    mean_squared_diff = sum(p[i] * p[j] * (i - j) ** 2 for i, j in pairs)
    return {
        "busyness": weighted_diff / level_spread if level_spread else 0,
        "coarseness": 1 / weighted_diff if weighted_diff else 1e6,
        "complexity": sum(
            abs(i - j) * (p[i] * s[i] + p[j] * s[j]) / (p[i] + p[j]) for i, j in pairs
        )
        / n_voxels,
        "contrast": (
            mean_squared_diff * total_diff / (n_voxels * len(n) * (len(n) - 1))
            if len(n) > 1
            else 0
        ),
        "strength": (
            sum((p[i] + p[j]) * (i - j) ** 2 for i, j in pairs) / total_diff
            if total_diff
            else 0
        ),
    }


def compute_all_features(
    region: Region, spacing: tuple[float, float, float] | None
) -> dict:
    """Return all features defined for the region, keyed by column name."""
    levels = discretise_intensities(region)
    families = {
        family.__name__: family(levels) for family in (glcm, gldm, glrlm, glszm, ngtdm)
    }
    families["firstorder"] = firstorder(region, spacing)
    if spacing and min(spacing) > 0:
        families["shape"] = (
            compute_axis_features(region, spacing)
            | compute_diameters(region, spacing)
            | compute_mesh_features(region, spacing)
        )
    return {
        f"original_{family}_{name}": value
        for family, values in families.items()
        for name, value in values.items()
    }
