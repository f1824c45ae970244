-- view: topk_overlap
-- view: half_overlap
-- Density histograms (bins of width 2 on [0, 50], last bin closed) of the two overlap matrices.
WITH s AS (SELECT run_id, 'within' AS series, overlap FROM topk_overlap UNION ALL SELECT run_id, 'across', overlap FROM half_overlap),
tot AS (SELECT run_id, series, count(*) AS n FROM s GROUP BY ALL),
c AS (SELECT run_id, series, least(floor(overlap / 2), 24) AS bin, count(*) AS c FROM s GROUP BY ALL),
g AS (SELECT tot.*, b.range AS bin FROM tot, range(25) b)
SELECT g.run_id, g.series, CAST(g.bin * 2 AS INTEGER) AS bin_start, coalesce(c.c, 0) / (g.n * 2.0) AS density
FROM g LEFT JOIN c ON c.run_id = g.run_id AND c.series = g.series AND c.bin = g.bin
