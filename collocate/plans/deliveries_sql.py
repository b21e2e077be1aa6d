"""Plain SQL statements of what the delivery jobs return (for cross-checks)."""

from collocate.plans.collocations_sql import BI, PIPELINE, STATS, STOP, UNI

CLEAN_YEARLY_COUNTS = r"""
WITH deliveries AS (
  SELECT lang, arity, gram, year, match_count, page_count, volume_count, count(*) AS rows
  FROM (SELECT 1 AS arity, * FROM onegram_counts UNION ALL SELECT 2 AS arity, * FROM twogram_counts)
  WHERE year IS NOT NULL AND match_count IS NOT NULL
    AND len(regexp_extract_all(gram, '\S+')) = arity
  GROUP BY ALL
)
SELECT lang, arity, array_to_string(regexp_extract_all(gram, '\S+'), ' ') AS gram, year,
       CAST(sum(match_count) AS BIGINT) AS occurrences, count(*) AS deliveries,
       CAST(sum(rows) - count(*) AS BIGINT) AS copies
FROM deliveries GROUP BY 1, 2, 3, 4"""

_EARLY = "WHERE loaded_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'"

TOP_COLLOCATION_REVISIONS = f"""
WITH old AS (
  WITH onegram_counts AS (SELECT * FROM main.onegram_counts {_EARLY}),
       twogram_counts AS (SELECT * FROM main.twogram_counts {_EARLY}),
  {STOP}, {UNI}, {BI}, {STATS} SELECT * FROM top
),
new AS ({PIPELINE} SELECT * FROM top)
SELECT lang, decade, w1, w2,
  CASE WHEN o.rank IS NULL THEN 'entered' WHEN n.rank IS NULL THEN 'left' ELSE 'moved' END AS change,
  o.rank AS old_rank, n.rank AS new_rank, o.llr AS old_llr, n.llr AS new_llr
FROM old o FULL JOIN new n USING (lang, decade, w1, w2)
WHERE o.rank IS DISTINCT FROM n.rank"""
