"""DuckDB reference queries for intensity statistics and texture matrices, using a voxel-to-neighbour self-join."""

_LEVELS = """
WITH levels AS (
    SELECT subject, x, y, z, intensity, floor(intensity / 25) AS bin,
        (bin - min(floor(intensity / 25)) OVER (PARTITION BY subject) + 1)::INT AS level
    FROM ct_voxels WHERE mask_label = 1),
steps AS (
    SELECT (code // 9 - 1)::INT AS dx, (code // 3 % 3 - 1)::INT AS dy, (code % 3 - 1)::INT AS dz, *
    FROM (SELECT *, unnest(range(27)) AS code FROM levels) WHERE code != 13),
neighbours AS (
    SELECT a.*, b.level AS other FROM steps a
    JOIN levels b ON b.subject = a.subject AND b.x = a.x + dx AND b.y = a.y + dy AND b.z = a.z + dz)"""

GREY_LEVEL_HISTOGRAM = f"""{_LEVELS}
SELECT subject, level, (bin * 25)::BIGINT AS lower_edge, count(*) AS n_voxels,
    count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share
FROM levels GROUP BY subject, level, bin"""

GLCM_MATRIX = f"""{_LEVELS}
SELECT *, count(*) AS n
FROM (SELECT subject, dx, dy, dz, unnest([level, other]) AS i, unnest([other, level]) AS j
    FROM neighbours WHERE code > 13)
GROUP BY ALL"""

GLRLM_MATRIX = f"""{_LEVELS},
lines AS (SELECT *, CASE WHEN dx = 1 THEN x WHEN dy = 1 THEN y ELSE z END AS t FROM steps WHERE code > 13),
islands AS (
    SELECT subject, dx, dy, dz, level, [x - t * dx, y - t * dy, z - t * dz] AS line,
        t - row_number() OVER (PARTITION BY subject, code, level, line ORDER BY t) AS island
    FROM lines)
SELECT subject, dx, dy, dz, level, run_length, count(*) AS n_runs
FROM (SELECT *, count(*)::INT AS run_length FROM islands GROUP BY ALL) GROUP BY ALL"""

GLDM_MATRIX = f"""{_LEVELS}
SELECT subject, level, dependence, count(*) AS n_voxels
FROM (SELECT subject, x, y, z, level, (1 + count(*) FILTER (other = level))::INT AS dependence
    FROM levels LEFT JOIN neighbours USING (subject, x, y, z, level) GROUP BY ALL)
GROUP BY ALL"""

NGTDM_MATRIX = f"""{_LEVELS}
SELECT subject, level, count(*) AS n_voxels, sum(abs(level - around)) AS difference_sum
FROM (SELECT subject, x, y, z, level, avg(other) AS around FROM neighbours GROUP BY ALL) GROUP BY ALL"""

RADIOMICS_FIRSTORDER = """
WITH region AS (SELECT subject, intensity::DOUBLE AS v FROM ct_voxels WHERE mask_label = 1),
centres AS (
    SELECT subject, count(*) AS n, avg(v) AS m,
        [round(q, 6) FOR q IN quantile_cont(v, [0.1, 0.25, 0.5, 0.75, 0.9])] AS q
    FROM region GROUP BY 1),
voxels AS (
    SELECT *, v BETWEEN q[1] AND q[5] AS central,
        avg(v) FILTER (v BETWEEN q[1] AND q[5]) OVER (PARTITION BY subject) AS central_mean,
        count(*) OVER (PARTITION BY subject, floor(v / 25)) / n AS p
    FROM region JOIN centres USING (subject) LEFT JOIN ct_volumes USING (subject))
SELECT subject, max(q[1]) AS original_firstorder_10percentile, max(q[5]) AS original_firstorder_90percentile,
    sum(v * v) AS original_firstorder_energy, avg(log2(1 / p)) AS original_firstorder_entropy,
    max(q[4] - q[2]) AS original_firstorder_interquartilerange,
    coalesce(avg(pow(v - m, 4)) / nullif(pow(var_pop(v), 2), 0), 0) AS original_firstorder_kurtosis,
    max(v) AS original_firstorder_maximum, avg(abs(v - m)) AS original_firstorder_meanabsolutedeviation,
    avg(v) AS original_firstorder_mean, max(q[3]) AS original_firstorder_median,
    min(v) AS original_firstorder_minimum, max(v) - min(v) AS original_firstorder_range,
    avg(abs(v - central_mean)) FILTER (central) AS original_firstorder_robustmeanabsolutedeviation,
    sqrt(avg(v * v)) AS original_firstorder_rootmeansquared,
    coalesce(avg(pow(v - m, 3)) / nullif(pow(var_pop(v), 1.5), 0), 0) AS original_firstorder_skewness,
    sum(v * v * sx * sy * sz) AS original_firstorder_totalenergy, avg(p) AS original_firstorder_uniformity,
    var_pop(v) AS original_firstorder_variance
FROM voxels GROUP BY 1"""
