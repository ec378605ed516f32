"""Point and score-sheet parsing and k-means queries.

Inputs are the line tables ``point_lines`` (layouts ``comma`` and ``space``)
and ``score_lines`` (layouts ``ws2`` and ``csv3``), and the seed table
``start_centroids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.formatting import fixed2
from kestrel.functions.vectors import nearest
from kestrel.operators import kmeans as K
from kestrel.operators.spatial import match_nearest
from kestrel.sources import points as PT
from kestrel.sources import scores as SC
from kestrel.tables import read_table

# Seeds of the one-step jobs, cluster 0 first.
COMMA_SEEDS = [[2.0, 2.0], [8.0, 3.0]]
SPACE_SEEDS = [[2.0, 2.0], [8.0, 8.0]]
SCORES_2D_SEEDS = [[30.0, 30.0], [80.0, 85.0]]
SCORES_3D_SEEDS = [[30.0, 25.0, 50.0], [80.0, 85.0, 79.0]]

XY = ["x", "y"]
SCORE2 = ["score1", "score2"]
SCORE3 = ["math", "science", "english"]

KEY = ("file_path", "line_no")


def _layout(spark: SparkSession, tables: str, table: str, layout: str) -> DataFrame:
    return read_table(spark, tables, table).where(F.col("layout") == layout)


def judged_comma(spark: SparkSession, tables: str) -> DataFrame:
    """Every 'comma' point line with its fields and reason (null when good)."""
    return PT.judge_comma_points(_layout(spark, tables, "point_lines", "comma"))


def judged_space(spark: SparkSession, tables: str) -> DataFrame:
    """Every 'space' point line with its fields and reason (null when good)."""
    return PT.judge_space_points(_layout(spark, tables, "point_lines", "space"))


def judged_ws2(spark: SparkSession, tables: str) -> DataFrame:
    """Every 'ws2' score line with student, scores and reason (null when good)."""
    return SC.judge_ws2_scores(_layout(spark, tables, "score_lines", "ws2"))


def judged_csv3(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-skipped 'csv3' score line with id, three scores and reason (null when good)."""
    return SC.judge_csv3_scores(_layout(spark, tables, "score_lines", "csv3"))


def scan_points_comma(spark: SparkSession, tables: str) -> DataFrame:
    """Good comma-separated points: ``(file_path, line_no, x, y)``; bad lines left out."""
    return PT.good(judged_comma(spark, tables), *KEY, *XY)


def scan_points_space(spark: SparkSession, tables: str) -> DataFrame:
    """Good blank-separated points: ``(file_path, line_no, x, y)``; bad lines left out."""
    return PT.good(judged_space(spark, tables), *KEY, *XY)


def scan_scores_space(spark: SparkSession, tables: str) -> DataFrame:
    """Good 'name score1 score2' lines: ``(file_path, line_no, student, score1, score2)``."""
    return PT.good(judged_ws2(spark, tables), *KEY, "student", *SCORE2)


def scan_scores_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Good 'id,math,science,english' lines; header-like and empty lines are skipped."""
    return PT.good(judged_csv3(spark, tables), *KEY, "id", *SCORE3)


def skip_header_lines(spark: SparkSession, tables: str) -> DataFrame:
    """csv3 lines that are neither empty nor 'ID'-prefixed once trimmed, trimmed."""
    return SC.skip_header_lines(_layout(spark, tables, "score_lines", "csv3")).select(*KEY, "line")


_BAD_COLS = ("layout", *KEY, "line", "reason")


def check_point_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected point lines of both layouts, with the reason."""
    return PT.bad(judged_comma(spark, tables), *_BAD_COLS).unionByName(PT.bad(judged_space(spark, tables), *_BAD_COLS))


def check_score_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected score lines of both layouts; skipped csv3 lines are not listed."""
    return PT.bad(judged_ws2(spark, tables), *_BAD_COLS).unionByName(PT.bad(judged_csv3(spark, tables), *_BAD_COLS))


def seed_set(spark: SparkSession, tables: str, name: str) -> list[list[float]]:
    """Centroids of one named set, in cluster-id order."""
    found = seed_sets(read_table(spark, tables, "start_centroids").where(F.col("centroid_set") == name))
    if name not in found:
        raise ValueError(f"there is no centroid set {name}")
    return found[name]


def seed_sets(seeds: DataFrame) -> dict[str, list[list[float]]]:
    """Every centroid set by name, each in cluster-id order.

    Seeds are settings, a few short vectors per set, and are read whole.
    """
    by_set: dict[str, dict[int, list[float]]] = {}
    for r in seeds.select("centroid_set", "cluster_id", "coords").dropDuplicates(["centroid_set", "cluster_id"]).collect():
        by_set.setdefault(r["centroid_set"], {})[r["cluster_id"]] = [float(v) for v in r["coords"]]
    for name, centroids in by_set.items():
        if sorted(centroids) != list(range(len(centroids))):
            raise ValueError(f"centroid set {name} must number its clusters 0..k-1, got {sorted(centroids)}")
    return {name: [by_set[name][i] for i in range(len(by_set[name]))] for name in sorted(by_set)}


def nearest_centroid(spark: SparkSession, tables: str) -> DataFrame:
    """Each good comma point with its nearer seed of (2,2), (8,3) and the squared distance."""
    pts = scan_points_comma(spark, tables)
    return K.assign(pts, XY, COMMA_SEEDS).select(*KEY, "cluster_id", "dist")


def centroid_update(spark: SparkSession, tables: str) -> DataFrame:
    """One update of the 3-D score points from the seed set ``bands4_3d``."""
    seeds = seed_set(spark, tables, "bands4_3d")
    return K.step(scan_scores_csv(spark, tables), SCORE3, seeds).select("cluster_id", *SCORE3, "n_points")


def cluster_members(spark: SparkSession, tables: str) -> DataFrame:
    """Each good 3-D score line with the seed of (30,25,50), (80,85,79) it joins."""
    pts = scan_scores_csv(spark, tables)
    return K.assign(pts, SCORE3, SCORES_3D_SEEDS).select(*KEY, "id", "cluster_id")


def cluster_members_2d(spark: SparkSession, tables: str) -> DataFrame:
    """Each good two-score line with the seed of (30,30), (80,85) it joins."""
    pts = scan_scores_space(spark, tables)
    return K.assign(pts, SCORE2, SCORES_2D_SEEDS).select(*KEY, "student", "cluster_id")


def kmeans_step_points_comma(spark: SparkSession, tables: str) -> DataFrame:
    """One step on the comma points from (2,2), (8,3): new centroid per non-empty cluster."""
    return K.step(scan_points_comma(spark, tables), XY, COMMA_SEEDS).select("cluster_id", *XY, "n_points")


def kmeans_step_points_space(spark: SparkSession, tables: str) -> DataFrame:
    """One step on the blank-separated points from (2,2), (8,8)."""
    return K.step(scan_points_space(spark, tables), XY, SPACE_SEEDS).select("cluster_id", *XY, "n_points")


def kmeans_step_scores_2d(spark: SparkSession, tables: str) -> DataFrame:
    """One step on the two-score sheets from (30,30), (80,85)."""
    return K.step(scan_scores_space(spark, tables), SCORE2, SCORES_2D_SEEDS).select("cluster_id", *SCORE2, "n_points")


def kmeans_step_scores_3d(spark: SparkSession, tables: str) -> DataFrame:
    """One step on the 3-D score sheets from (30,25,50), (80,85,79)."""
    return K.step(scan_scores_csv(spark, tables), SCORE3, SCORES_3D_SEEDS).select("cluster_id", *SCORE3, "n_points")


def kmeans_text_output(spark: SparkSession, tables: str) -> DataFrame:
    """The 3-D one-step result as ``cluster<TAB>Centroid=(m,s,e)`` with two decimals."""
    res = kmeans_step_scores_3d(spark, tables)
    centroid = F.concat_ws(",", *[fixed2(F.col(c)) for c in SCORE3])
    line = F.concat(F.col("cluster_id").cast("string"), F.lit("\tCentroid=("), centroid, F.lit(")"))
    return res.select("cluster_id", line.alias("line"))


def kmeans_cluster_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Size, squared error and distance to the farthest point from the seed, of each cluster of the 3-D two-seed step."""
    return K.cluster_quality(scan_scores_csv(spark, tables), SCORE3, SCORES_3D_SEEDS)


def _iteration_frame(spark: SparkSession, coords: list[str], history: list[K.StepResult]) -> DataFrame:
    last = history[-1]
    rows = [
        (i, *c, n, len(history))
        for i, (c, n) in enumerate(zip(last.centroids, last.n_points))
    ]
    schema = "cluster_id int, " + ", ".join(f"{c} double" for c in coords) + ", n_points bigint, steps int"
    return spark.createDataFrame(rows, schema)


def kmeans_iterate(spark: SparkSession, tables: str) -> DataFrame:
    """Lloyd steps on the comma points from (2,2), (8,3) until no coordinate moves over 1e-9."""
    history = K.iterate(scan_points_comma(spark, tables).select(*XY), XY, COMMA_SEEDS, 100, 1e-9)
    return _iteration_frame(spark, XY, history)


def kmeans_iterate_scores_3d(spark: SparkSession, tables: str) -> DataFrame:
    """Lloyd steps on the 3-D scores from (30,25,50), (80,85,79) until no coordinate moves over 1e-9."""
    history = K.iterate(scan_scores_csv(spark, tables).select(*SCORE3), SCORE3, SCORES_3D_SEEDS, 100, 1e-9)
    return _iteration_frame(spark, SCORE3, history)


def kmeans_iterate_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Ten steps from the nine-seed grid, with centroids, sizes and squared error per step."""
    seeds = seed_set(spark, tables, "grid9_2d")
    history = K.iterate(scan_points_comma(spark, tables).select(*XY), XY, seeds, 10, None, with_sse=True)
    rows = [
        (h.step, i, c[0], c[1], n, s)
        for h in history
        for i, (c, n, s) in enumerate(zip(h.centroids, h.n_points, h.sse))
    ]
    return spark.createDataFrame(rows, "step int, cluster_id int, x double, y double, n_points bigint, sse double")


def kmeans_fit_unseeded(spark: SparkSession, tables: str) -> DataFrame:
    """Two clusters fitted to a fixed point of Lloyd's step from quantile seeds."""
    centroids, counts = K.fit(scan_points_comma(spark, tables).select(*XY), XY, 2)
    rows = [(i, c[0], c[1], n) for i, (c, n) in enumerate(zip(centroids, counts))]
    return spark.createDataFrame(rows, "cluster_id int, x double, y double, n_points bigint")


def _sets_step(points: DataFrame, coords: list[str], sets: dict[str, list[list[float]]]) -> DataFrame:
    """One step for several seed sets in a single pass over the points."""
    tagged = F.array(*[
        F.struct(F.lit(name).alias("centroid_set"), nearest([F.col(c) for c in coords], seeds)["cluster_id"].alias("cluster_id"))
        for name, seeds in sets.items()
    ])
    exploded = points.select(*coords, F.inline(tagged))
    out = exploded.groupBy("centroid_set", "cluster_id").agg(
        *[F.avg(c).alias(f"c{j + 1}") for j, c in enumerate(coords)], F.count(F.lit(1)).alias("n_points")
    )
    if len(coords) == 2:
        out = out.withColumn("c3", F.lit(None).cast("double"))
    return out.select("centroid_set", F.col("cluster_id").cast("int"), "c1", "c2", "c3", "n_points")


def kmeans_centroid_sets(spark: SparkSession, tables: str) -> DataFrame:
    """One step for every seed set: 2-D sets on the comma points, 3-D sets on the csv3 scores."""
    sets = seed_sets(read_table(spark, tables, "start_centroids"))
    two = {n: s for n, s in sets.items() if len(s[0]) == 2}
    three = {n: s for n, s in sets.items() if len(s[0]) == 3}
    out = spark.createDataFrame([], "centroid_set string, cluster_id int, c1 double, c2 double, c3 double, n_points bigint")
    if two:
        out = out.unionByName(_sets_step(scan_points_comma(spark, tables), XY, two))
    if three:
        out = out.unionByName(_sets_step(scan_scores_csv(spark, tables), SCORE3, three))
    return out


def match_nearest_points(spark: SparkSession, tables: str) -> DataFrame:
    """Every comma point with the nearest of the many blank-separated points."""
    found = match_nearest(scan_points_comma(spark, tables), scan_points_space(spark, tables), XY)
    return found.select(*KEY, "site_x", "site_y", "dist")


# Tried numbers of groups, and the shift that keeps points from lying halfway between two starting centroids.
GROUP_COUNTS = range(1, 11)
SEED_SHIFT = 0.0001


def diagonal_seeds(k: int, dimensions: int = 3, highest: float = 100.0) -> list[list[float]]:
    """k starting centroids spread evenly along the diagonal of the range of scores."""
    return [[highest * (2 * i + 1) / (2 * k) + SEED_SHIFT] * dimensions for i in range(k)]


# ---------------------------------------------------------------------------
# DuckDB statements over ``point_lines`` and ``score_lines``.

def _num_sql(x: str) -> str:
    t = f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    d = (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )
    return f"(CASE WHEN NOT isinf({d}) THEN {d} END)"


def _judged_sql(source: str, fields: str, names: list[str], numeric_from: int) -> str:
    cols = ", ".join(
        (f"f[{i + 1}] AS {n}" if i < numeric_from else f"{_num_sql(f'f[{i + 1}]')} AS {n}") for i, n in enumerate(names)
    )
    bad_num = " OR ".join(f"{_num_sql(f'f[{i + 1}]')} IS NULL" for i in range(numeric_from, len(names)))
    return f"""
SELECT *, CASE WHEN len(f) < {len(names)} THEN 'too_few_fields' WHEN {bad_num} THEN 'not_a_number' END AS reason
FROM (SELECT layout, file_path, line_no, line, {cols}, f FROM (SELECT *, {fields} AS f FROM {source}))
"""


_COMMA_JUDGED = _judged_sql(
    "point_lines WHERE layout = 'comma'", "string_split(regexp_replace(line, ',+$', ''), ',')", XY, 0
)
_SPACE_JUDGED = _judged_sql(
    "point_lines WHERE layout = 'space'", "regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')", XY, 0
)
_WS2_JUDGED = _judged_sql(
    "score_lines WHERE layout = 'ws2'",
    "regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\x0b\\f\\r]+$', ''), '[ \\t\\n\\x0b\\f\\r]+')",
    ["student", *SCORE2], 1,
)
_CSV3_TRIM = "regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_CSV3_JUDGED = _judged_sql(
    f"score_lines WHERE layout = 'csv3' AND {_CSV3_TRIM} <> '' AND NOT starts_with({_CSV3_TRIM}, 'ID')",
    f"string_split(regexp_replace({_CSV3_TRIM}, ',+$', ''), ',')",
    ["id", *SCORE3], 1,
)

SCAN_POINTS_COMMA_SQL = f"SELECT file_path, line_no, x, y FROM ({_COMMA_JUDGED}) WHERE reason IS NULL"
SCAN_POINTS_SPACE_SQL = f"SELECT file_path, line_no, x, y FROM ({_SPACE_JUDGED}) WHERE reason IS NULL"
SCAN_SCORES_SPACE_SQL = (
    f"SELECT file_path, line_no, student, score1, score2 FROM ({_WS2_JUDGED}) WHERE reason IS NULL"
)
SCAN_SCORES_CSV_SQL = (
    f"SELECT file_path, line_no, id, math, science, english FROM ({_CSV3_JUDGED}) WHERE reason IS NULL"
)
SKIP_HEADER_LINES_SQL = f"""
SELECT file_path, line_no, {_CSV3_TRIM} AS line FROM score_lines
WHERE layout = 'csv3' AND {_CSV3_TRIM} <> '' AND NOT starts_with({_CSV3_TRIM}, 'ID')
"""
CHECK_POINT_LINES_SQL = f"""
SELECT layout, file_path, line_no, line, reason FROM ({_COMMA_JUDGED}) WHERE reason IS NOT NULL
UNION ALL
SELECT layout, file_path, line_no, line, reason FROM ({_SPACE_JUDGED}) WHERE reason IS NOT NULL
"""
CHECK_SCORE_LINES_SQL = f"""
SELECT layout, file_path, line_no, line, reason FROM ({_WS2_JUDGED}) WHERE reason IS NOT NULL
UNION ALL
SELECT layout, file_path, line_no, line, reason FROM ({_CSV3_JUDGED}) WHERE reason IS NOT NULL
"""


def _dist_sql(coords: list[str], seed: list[float]) -> str:
    return " + ".join(f"({c} - {float(v)!r}) * ({c} - {float(v)!r})" for c, v in zip(coords, seed))


def _assign2_sql(source: str, coords: list[str], seeds: list[list[float]], extra: str) -> str:
    d0, d1 = _dist_sql(coords, seeds[0]), _dist_sql(coords, seeds[1])
    return f"""
SELECT {extra}, CASE WHEN ({d1}) < ({d0}) THEN 1 ELSE 0 END AS cluster_id,
  CASE WHEN ({d1}) < ({d0}) THEN ({d1}) ELSE ({d0}) END AS dist
FROM ({source})
"""


def _step_sql(source: str, coords: list[str], seeds: list[list[float]]) -> str:
    a = _assign2_sql(source, coords, seeds, ", ".join(coords))
    means = ", ".join(f"AVG({c}) AS {c}" for c in coords)
    return f"SELECT CAST(cluster_id AS INTEGER) AS cluster_id, {means}, COUNT(*) AS n_points FROM ({a}) GROUP BY cluster_id"


NEAREST_CENTROID_SQL = f"""
SELECT file_path, line_no, CAST(cluster_id AS INTEGER) AS cluster_id, dist
FROM ({_assign2_sql(SCAN_POINTS_COMMA_SQL, XY, COMMA_SEEDS, 'file_path, line_no')})
"""
CLUSTER_MEMBERS_SQL = f"""
SELECT file_path, line_no, id, CAST(cluster_id AS INTEGER) AS cluster_id
FROM ({_assign2_sql(SCAN_SCORES_CSV_SQL, SCORE3, SCORES_3D_SEEDS, 'file_path, line_no, id')})
"""
CLUSTER_MEMBERS_2D_SQL = f"""
SELECT file_path, line_no, student, CAST(cluster_id AS INTEGER) AS cluster_id
FROM ({_assign2_sql(SCAN_SCORES_SPACE_SQL, SCORE2, SCORES_2D_SEEDS, 'file_path, line_no, student')})
"""
KMEANS_POINTS_COMMA_SQL = _step_sql(SCAN_POINTS_COMMA_SQL, XY, COMMA_SEEDS)
KMEANS_POINTS_SPACE_SQL = _step_sql(SCAN_POINTS_SPACE_SQL, XY, SPACE_SEEDS)
KMEANS_SCORES_2D_SQL = _step_sql(SCAN_SCORES_SPACE_SQL, SCORE2, SCORES_2D_SEEDS)
KMEANS_SCORES_3D_SQL = _step_sql(SCAN_SCORES_CSV_SQL, SCORE3, SCORES_3D_SEEDS)

_ASSIGNED_3D = _assign2_sql(SCAN_SCORES_CSV_SQL, SCORE3, SCORES_3D_SEEDS, "math, science, english")
KMEANS_CLUSTER_QUALITY_SQL = f"""
WITH a AS ({_ASSIGNED_3D}),
m AS (SELECT cluster_id, AVG(math) AS mm, AVG(science) AS ms, AVG(english) AS me FROM a GROUP BY cluster_id)
SELECT CAST(a.cluster_id AS INTEGER) AS cluster_id, COUNT(*) AS n_points,
  SUM((math - mm) * (math - mm) + (science - ms) * (science - ms) + (english - me) * (english - me)) AS sse,
  sqrt(MAX(dist)) AS seed_radius
FROM a JOIN m USING (cluster_id) GROUP BY a.cluster_id
"""


def _seed_dist_sql(point: str, coords: list[str], seed: str) -> str:
    """Squared distance of a point to a ``start_centroids`` row, summed left to right."""
    return " + ".join(
        f"({point}.{c} - {seed}.coords[{j + 1}]) * ({point}.{c} - {seed}.coords[{j + 1}])" for j, c in enumerate(coords)
    )


def _nearest_seed_sql(points: str, coords: list[str], seeds: str, part: str) -> str:
    """Each point of ``points`` with its nearest seed of ``seeds`` (ties to the lower id)."""
    return f"""
SELECT s.centroid_set, s.cluster_id, {", ".join(f"p.{c}" for c in coords)}
FROM ({points}) p JOIN ({seeds}) s ON len(s.coords) = {len(coords)}
QUALIFY row_number() OVER (
  PARTITION BY {part}p.file_path, p.line_no ORDER BY {_seed_dist_sql("p", coords, "s")}, s.cluster_id) = 1
"""


_SEEDS_SQL = "SELECT DISTINCT centroid_set, cluster_id, coords FROM start_centroids"

CENTROID_UPDATE_SQL = f"""
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, {", ".join(f"AVG({c}) AS {c}" for c in SCORE3)},
  COUNT(*) AS n_points
FROM ({_nearest_seed_sql(SCAN_SCORES_CSV_SQL, SCORE3, _SEEDS_SQL + " WHERE centroid_set = 'bands4_3d'", "")})
GROUP BY cluster_id
"""

_SETS_2D = _nearest_seed_sql(SCAN_POINTS_COMMA_SQL, XY, _SEEDS_SQL, "s.centroid_set, ")
_SETS_3D = _nearest_seed_sql(SCAN_SCORES_CSV_SQL, SCORE3, _SEEDS_SQL, "s.centroid_set, ")
KMEANS_CENTROID_SETS_SQL = f"""
SELECT centroid_set, CAST(cluster_id AS INTEGER) AS cluster_id, AVG(c1) AS c1, AVG(c2) AS c2, AVG(c3) AS c3,
  COUNT(*) AS n_points
FROM (
  SELECT centroid_set, cluster_id, x AS c1, y AS c2, CAST(NULL AS DOUBLE) AS c3 FROM ({_SETS_2D})
  UNION ALL
  SELECT centroid_set, cluster_id, math AS c1, science AS c2, english AS c3 FROM ({_SETS_3D})
)
GROUP BY centroid_set, cluster_id
"""


def _iterate_sql(points: str, coords: list[str], start: list[str], max_steps: int, tol: float | None,
                 every_step: bool) -> str:
    """Lloyd's iteration as a recursive statement carrying all k centroids in one row per step.

    ``start`` holds the k * len(coords) starting values in cluster order.
    With ``every_step`` the result has one row per step and cluster (with
    ``sse``), else one row per cluster after the last step (with ``steps``).
    """
    k = len(start) // len(coords)
    old = [[f"c{i}_{c}" for c in coords] for i in range(k)]
    dist = [" + ".join(f"({c} - {old[i][j]}) * ({c} - {old[i][j]})" for j, c in enumerate(coords)) for i in range(k)]
    new = [[f"coalesce(AVG({c}) FILTER (WHERE cid = {i}), {old[i][j]})" for j, c in enumerate(coords)] for i in range(k)]
    counts = [f"COUNT(*) FILTER (WHERE cid = {i})" for i in range(k)]
    sse = [
        "coalesce((" + " + ".join(f"var_pop({c}) FILTER (WHERE cid = {i})" for c in coords) + f") * {counts[i]}, 0.0)"
        for i in range(k)
    ]
    moved = "greatest(" + ", ".join(f"abs({new[i][j]} - {old[i][j]})" for i in range(k) for j in range(len(coords))) + ")"
    state = ", ".join(x for row in old for x in row)
    ns = ", ".join(f"n{i}" for i in range(k))
    ss = ", ".join(f"s{i}" for i in range(k))
    go = f"it.step < {max_steps}" + (f" AND it.moved > {tol!r}" if tol is not None else "")
    rec = f"""
WITH RECURSIVE pts AS (SELECT {", ".join(coords)} FROM ({points})),
it(step, {state}, {ns}, {ss}, moved) AS (
  SELECT 0, {", ".join(f"CAST({v} AS DOUBLE)" for v in start)}, {", ".join("CAST(0 AS BIGINT)" for _ in range(k))},
    {", ".join("CAST(0 AS DOUBLE)" for _ in range(k))}, CAST('inf' AS DOUBLE)
  UNION ALL
  SELECT step + 1, {", ".join(x for row in new for x in row)}, {", ".join(counts)}, {", ".join(sse)}, {moved}
  FROM (
    SELECT *, list_position(d, list_min(d)) - 1 AS cid
    FROM (SELECT it.*, {", ".join(f"pts.{c}" for c in coords)}, [{", ".join(f"({d})" for d in dist)}] AS d
          FROM it, pts WHERE {go})
  )
  GROUP BY step, {state}
)"""
    if every_step:
        parts = [
            f"SELECT CAST(step AS INTEGER) AS step, {i} AS cluster_id, "
            + ", ".join(f"{old[i][j]} AS {c}" for j, c in enumerate(coords))
            + f", n{i} AS n_points, s{i} AS sse FROM it WHERE step > 0"
            for i in range(k)
        ]
    else:
        parts = [
            f"SELECT {i} AS cluster_id, " + ", ".join(f"{old[i][j]} AS {c}" for j, c in enumerate(coords))
            + f", n{i} AS n_points, CAST(step AS INTEGER) AS steps FROM it WHERE step = (SELECT max(step) FROM it)"
            for i in range(k)
        ]
    return rec + "\n" + "\nUNION ALL\n".join(parts)


def _literal_start(seeds: list[list[float]]) -> list[str]:
    return [repr(float(v)) for row in seeds for v in row]


def _table_start(centroid_set: str, k: int, dims: int) -> list[str]:
    one = f"(SELECT DISTINCT cluster_id, coords FROM start_centroids WHERE centroid_set = '{centroid_set}')"
    return [f"(SELECT coords[{j + 1}] FROM {one} WHERE cluster_id = {i})" for i in range(k) for j in range(dims)]


KMEANS_ITERATE_SQL = _iterate_sql(SCAN_POINTS_COMMA_SQL, XY, _literal_start(COMMA_SEEDS), 100, 1e-9, False)
KMEANS_ITERATE_SCORES_3D_SQL = _iterate_sql(
    SCAN_SCORES_CSV_SQL, SCORE3, _literal_start(SCORES_3D_SEEDS), 100, 1e-9, False
)
# The trace's seed set is the nine-centroid grid of the seed table.
KMEANS_ITERATE_TRACE_SQL = _iterate_sql(SCAN_POINTS_COMMA_SQL, XY, _table_start("grid9_2d", 9, 2), 10, None, True)
MATCH_NEAREST_POINTS_SQL = f"""
WITH points AS ({SCAN_POINTS_COMMA_SQL}), sites AS (SELECT DISTINCT x + 0.0 AS x, y + 0.0 AS y FROM ({SCAN_POINTS_SPACE_SQL})),
best AS (
  SELECT p.x, p.y, min({{'dist': (p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y), 'x': s.x, 'y': s.y}}) AS b
  FROM (SELECT DISTINCT x, y FROM points) p CROSS JOIN sites s GROUP BY p.x, p.y
)
SELECT file_path, line_no, b.x AS site_x, b.y AS site_y, b.dist AS dist FROM points JOIN best USING (x, y)
"""
