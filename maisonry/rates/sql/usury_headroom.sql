-- The room between each quote and the last ceiling of its series.
SELECT source, duree_ans, r.date_obs, coalesce(r.taux_max, r.taux_moyen) AS top_rate,
       c.taux_usure AS ceiling_rate, c.date_obs AS ceiling_date,
       ceiling_rate - top_rate AS headroom, headroom < 0 AS breach
FROM taux_nationaux r
ASOF LEFT JOIN (SELECT * FROM taux_nationaux WHERE taux_usure IS NOT NULL) c USING (source, duree_ans, date_obs)
