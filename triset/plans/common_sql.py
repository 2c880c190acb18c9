"""SQL building blocks shared by the reference SQL of several jobs (DuckDB dialect)."""

# Every point's current row: latest ingested_at, ties to the larger obs_id.
CURRENT_ROWS_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC, obs_id DESC) AS rn
    FROM observations) WHERE rn = 1)"""

# Current rows with usable features: exactly 10 non-null finite values.
USABLE_POINTS_SQL = CURRENT_ROWS_SQL + """,
pts AS (
  SELECT point_id, true_cluster, x, source, observed_at, ingested_at FROM cur
  WHERE x IS NOT NULL AND len(x) = 10
    AND len(list_filter(x, lambda v: v IS NULL OR NOT isfinite(v))) = 0)"""

# Highest version per (model_id, set_kind, cluster_key), with centre and spread.
CURRENT_MODEL_SQL = """
mc AS (
  SELECT model_id, set_kind, cluster_key, version, n, s, q,
         list_transform(range(1, len(s) + 1), lambda i: s[i] / n) AS centre,
         list_transform(range(1, len(s) + 1), lambda i: sqrt(greatest(q[i] / n - (s[i] / n) * (s[i] / n), 0))) AS sd
  FROM (SELECT *, row_number() OVER (PARTITION BY model_id, set_kind, cluster_key ORDER BY version DESC) AS rn
        FROM model_clusters) WHERE rn = 1)"""

# Round of each usable point in run 1's split (salt '', batch_frac 0.2, 5 rounds).
RUN1_ROUNDS_SQL = USABLE_POINTS_SQL + """,
ranked AS (
  SELECT point_id, true_cluster, x,
         row_number() OVER (ORDER BY md5('' || point_id::VARCHAR), point_id) AS rk,
         count(*) OVER () AS n
  FROM pts),
rounds AS (
  SELECT point_id, true_cluster, x,
         least(5, floor((rk - 1) / ceil(0.2 * n)) + 1)::INT AS round
  FROM ranked)"""

# Distance of every usable point to every current cluster of model 1.
MODEL1_DISTANCES_SQL = USABLE_POINTS_SQL + "," + CURRENT_MODEL_SQL + """,
dist AS (
  SELECT p.point_id, c.set_kind, c.cluster_key,
         CASE WHEN len(list_filter(c.sd, lambda v: v = 0)) > 0 THEN 'inf'::DOUBLE
              ELSE sqrt(list_sum(list_transform(range(1, 11),
                     lambda i: ((p.x[i] - c.centre[i]) / c.sd[i]) * ((p.x[i] - c.centre[i]) / c.sd[i]))))
         END AS distance
  FROM pts p, mc c WHERE c.model_id = 1),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id, set_kind ORDER BY distance, cluster_key) AS rn
    FROM dist WHERE distance < 2 * sqrt(10)) WHERE rn = 1),
routed AS (
  SELECT p.point_id,
         CASE WHEN m.point_id IS NOT NULL THEN 'DS' WHEN c.point_id IS NOT NULL THEN 'CS' ELSE 'RS' END AS set_kind,
         coalesce(m.cluster_key, c.cluster_key) AS cluster_key,
         coalesce(m.distance, c.distance) AS distance
  FROM pts p
  LEFT JOIN best m ON m.point_id = p.point_id AND m.set_kind = 'DS'
  LEFT JOIN best c ON c.point_id = p.point_id AND c.set_kind = 'CS')"""

# Distinct stored assignments joined with the current label (non-null labels only).
LABELLED_ASSIGNMENTS_SQL = CURRENT_ROWS_SQL + """,
asg AS (SELECT DISTINCT run_id, point_id, set_kind, cluster_key, round FROM run_assignments),
pop AS (
  SELECT a.run_id, a.point_id, a.set_kind, a.cluster_key, c.true_cluster
  FROM asg a JOIN cur c ON c.point_id = a.point_id WHERE c.true_cluster IS NOT NULL),
ovl AS (
  SELECT run_id, true_cluster, set_kind, cluster_key, count(*) AS points FROM pop GROUP BY ALL),
matched AS (
  SELECT run_id, true_cluster, cluster_key AS pred_cluster, points AS overlap FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, true_cluster ORDER BY points DESC, cluster_key) AS rn
    FROM ovl WHERE set_kind = 'DS' AND true_cluster >= 0) WHERE rn = 1),
confusion AS (
  SELECT m.run_id, m.true_cluster, m.pred_cluster,
         t.true_size, p.pred_size, m.overlap AS tp, p.pred_size - m.overlap AS fp,
         t.true_size - m.overlap AS fn, tot.total - p.pred_size - (t.true_size - m.overlap) AS tn
  FROM matched m
  JOIN (SELECT run_id, true_cluster, sum(points) AS true_size FROM ovl GROUP BY ALL) t USING (run_id, true_cluster)
  JOIN (SELECT run_id, cluster_key AS pred_cluster, sum(points) AS pred_size FROM ovl WHERE set_kind = 'DS'
        GROUP BY ALL) p USING (run_id, pred_cluster)
  JOIN (SELECT run_id, sum(points) AS total FROM ovl GROUP BY ALL) tot USING (run_id)),
outl AS (
  SELECT run_id, true_size, pred_size, tp, pred_size - tp AS fp, true_size - tp AS fn,
         total - pred_size - (true_size - tp) AS tn
  FROM (SELECT run_id, sum(points) AS total,
               sum(CASE WHEN true_cluster = -1 THEN points ELSE 0 END) AS true_size,
               sum(CASE WHEN set_kind IN ('CS', 'RS') THEN points ELSE 0 END) AS pred_size,
               sum(CASE WHEN true_cluster = -1 AND set_kind IN ('CS', 'RS') THEN points ELSE 0 END) AS tp
        FROM ovl GROUP BY run_id))"""
