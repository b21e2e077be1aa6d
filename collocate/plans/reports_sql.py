"""Plain SQL statements of what the report jobs return (for cross-checks)."""

from collocate.plans.collocations_sql import BI, PIPELINE, STATS, STOP, UNI


COLLOCATION_RANK_HISTORY = PIPELINE + """
SELECT r.lang, r.w1, r.w2, r.decade, r.llr, r.rank, r.rank <= 100 AS in_top
FROM ranked r WHERE EXISTS (SELECT 1 FROM top t WHERE t.lang = r.lang AND t.w1 = r.w1 AND t.w2 = r.w2)"""

NEW_COLLOCATIONS_BY_DECADE = PIPELINE + """
SELECT t.lang, t.decade, t.rank, t.w1, t.w2, t.llr, p.rank AS prev_rank
FROM top t LEFT JOIN ranked p
  ON p.lang = t.lang AND p.decade = t.decade - 1 AND p.w1 = t.w1 AND p.w2 = t.w2
WHERE NOT EXISTS (SELECT 1 FROM top q WHERE q.lang = t.lang AND q.decade = t.decade - 1
                  AND q.w1 = t.w1 AND q.w2 = t.w2)"""

COLLOCATION_PERSISTENCE = PIPELINE + """
SELECT lang, w1, w2, CAST(count(*) AS INTEGER) AS decades, min(decade) AS first_decade,
       max(decade) AS last_decade, min(rank) AS best_rank
FROM top GROUP BY 1, 2, 3"""

WORD_PARTNER_TOP10 = PIPELINE + """
SELECT lang, decade, w1, partner_rank, w2, llr FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY lang, decade, w1
         ORDER BY round(llr, 6) DESC, w2) AS INTEGER) AS partner_rank FROM scores)
WHERE partner_rank <= 10"""

VOCABULARY_SIZE_BY_DECADE = "WITH" + STOP + "," + UNI + "," + BI + """,
w AS (SELECT lang, decade, count(*) AS words FROM uni GROUP BY 1, 2),
p AS (SELECT lang, decade, count(*) AS pairs FROM bi GROUP BY 1, 2),
g AS (SELECT lang, decade FROM w UNION SELECT lang, decade FROM p)
SELECT g.lang, g.decade, coalesce(w.words, 0) AS words, coalesce(p.pairs, 0) AS pairs,
       coalesce(tot.n, 0) AS n
FROM g LEFT JOIN w USING (lang, decade) LEFT JOIN p USING (lang, decade)
LEFT JOIN tot USING (lang, decade)"""

STOP_WORD_SHARE_BY_DECADE = "WITH" + STOP + r""",
r AS (
  SELECT lang, CAST(year // 10 AS INTEGER) AS decade, regexp_extract_all(gram, '\S+') AS tok,
         match_count
  FROM onegram_counts WHERE year IS NOT NULL AND match_count IS NOT NULL
)
SELECT lang, decade, CAST(sum(match_count) AS BIGINT) AS total,
  CAST(coalesce(sum(match_count) FILTER (WHERE EXISTS (
      SELECT 1 FROM stop s WHERE s.lang = r.lang AND s.word = r.tok[1])), 0) AS BIGINT) AS stop,
  CASE WHEN sum(match_count) = 0 THEN NULL ELSE
    coalesce(sum(match_count) FILTER (WHERE EXISTS (
      SELECT 1 FROM stop s WHERE s.lang = r.lang AND s.word = r.tok[1])), 0)::DOUBLE
    / sum(match_count) END AS share
FROM r WHERE len(tok) = 1 GROUP BY 1, 2"""

TOP_WORDS_BY_DECADE = "WITH" + STOP + "," + UNI + """
SELECT lang, decade, rank, word, c FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY lang, decade ORDER BY c DESC, word) AS INTEGER)
         AS rank FROM uni) WHERE rank <= 100"""

TOP_FREQUENT_PAIRS_BY_DECADE = "WITH" + STOP + "," + BI + """
SELECT lang, decade, rank, w1, w2, c12 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY lang, decade ORDER BY c12 DESC, w1, w2)
         AS INTEGER) AS rank FROM bi) WHERE rank <= 100"""

RELATIVE_WORD_FREQUENCY_BY_DECADE = "WITH" + STOP + "," + UNI + """
SELECT u.lang, u.decade, u.word, u.c, t.n, u.c * 1000000.0 / t.n AS per_million
FROM uni u JOIN tot t USING (lang, decade)"""

ZIPF_FIT_BY_DECADE = "WITH" + STOP + "," + UNI + """,
r AS (SELECT lang, decade, ln(c) AS y,
        ln(row_number() OVER (PARTITION BY lang, decade ORDER BY c DESC, word)) AS x FROM uni)
SELECT lang, decade, count(*) AS words, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept
FROM r GROUP BY 1, 2 HAVING count(*) >= 2"""

SORTED_UNIGRAM_LISTING = "WITH" + STOP + "," + UNI + """
SELECT lang, decade, word, c, row_number() OVER (ORDER BY lang, decade, word) AS pos FROM uni"""

JUDGED_PAIR_MAJORITY_LABELS = """
SELECT lang, w1, w2,
  CAST(count(*) FILTER (WHERE is_collocation = 1) AS INTEGER) AS votes_yes,
  CAST(count(*) FILTER (WHERE is_collocation = 0) AS INTEGER) AS votes_no,
  CAST(CASE WHEN count(*) FILTER (WHERE is_collocation = 1) > count(*) FILTER (WHERE is_collocation = 0) THEN 1
            WHEN count(*) FILTER (WHERE is_collocation = 1) < count(*) FILTER (WHERE is_collocation = 0) THEN 0
       END AS INTEGER) AS label
FROM pair_judgments GROUP BY 1, 2, 3"""

JUDGED_PAIR_SCORES = PIPELINE + """,
labels AS (""" + JUDGED_PAIR_MAJORITY_LABELS + """)
SELECT l.lang, l.w1, l.w2, r.decade, r.llr, r.rank, l.label
FROM labels l LEFT JOIN ranked r ON r.lang = l.lang AND r.w1 = l.w1 AND r.w2 = l.w2"""

RANKING_PRECISION_AGAINST_JUDGMENTS = PIPELINE + """,
labels AS (""" + JUDGED_PAIR_MAJORITY_LABELS + """)
SELECT t.lang, t.decade, count(l.label) AS judged, count(*) FILTER (WHERE l.label = 1) AS positive,
  CASE WHEN count(l.label) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE l.label = 1))::DOUBLE / count(l.label) END AS precision
FROM top t LEFT JOIN labels l ON l.lang = t.lang AND l.w1 = t.w1 AND l.w2 = t.w2
GROUP BY 1, 2"""

_BOTH = """
both_tables AS (
  SELECT 'onegram_counts' AS table_name, 1 AS arity, * FROM onegram_counts
  UNION ALL
  SELECT 'twogram_counts' AS table_name, 2 AS arity, * FROM twogram_counts
)"""

YEAR_COVERAGE_PROFILE = "WITH" + _BOTH + """
SELECT table_name, lang, year, count(*) AS rows,
       CAST(coalesce(sum(match_count), 0) AS BIGINT) AS occurrences,
       count(DISTINCT gram) AS grams
FROM both_tables WHERE year IS NOT NULL GROUP BY 1, 2, 3"""

INGEST_QUALITY_REPORT = "WITH" + _BOTH + r""",
d AS (
  SELECT table_name, shard, arity, lang, gram, year, match_count, page_count, volume_count,
         loaded_at, count(*) AS copies
  FROM both_tables GROUP BY ALL
)
SELECT table_name, shard, min(lang) AS lang, CAST(sum(copies) AS BIGINT) AS rows,
  CAST(coalesce(sum(copies) FILTER (WHERE year IS NULL), 0) AS BIGINT) AS null_year,
  CAST(coalesce(sum(copies) FILTER (WHERE match_count IS NULL), 0) AS BIGINT) AS null_count,
  CAST(coalesce(sum(copies) FILTER (WHERE len(regexp_extract_all(gram, '\S+')) <> arity), 0)
       AS BIGINT) AS bad_arity,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated
FROM d GROUP BY 1, 2"""

DUPLICATE_ROWS_REPORT = "WITH" + _BOTH + """
SELECT table_name, lang, gram, year, match_count, page_count, volume_count,
       count(*) AS copies, count(DISTINCT shard) AS shards,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM both_tables GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING count(*) > 1"""

LOCAL_AGGREGATION_PROFILE = "WITH" + STOP + r""",
rows1 AS (
  SELECT lang, shard, CAST(year // 10 AS INTEGER) AS decade, regexp_extract_all(gram, '\S+') AS tok
  FROM onegram_counts WHERE year IS NOT NULL AND match_count IS NOT NULL
),
rows2 AS (
  SELECT lang, shard, CAST(year // 10 AS INTEGER) AS decade, regexp_extract_all(gram, '\S+') AS tok
  FROM twogram_counts WHERE year IS NOT NULL AND match_count IS NOT NULL
),
kept AS (
  SELECT lang, 1 AS arity, shard, decade, array_to_string(tok, ' ') AS g FROM rows1 r
  WHERE len(tok) = 1 AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = r.lang AND s.word = r.tok[1])
  UNION ALL
  SELECT lang, 2 AS arity, shard, decade, array_to_string(tok, ' ') AS g FROM rows2 r
  WHERE len(tok) = 2
    AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = r.lang AND s.word = r.tok[1])
    AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = r.lang AND s.word = r.tok[2])
),
grp AS (SELECT lang, arity, shard, decade, g, count(*) AS rows, octet_length(encode(g)) + 12 AS bytes
        FROM kept GROUP BY 1, 2, 3, 4, 5)
SELECT lang, arity, CAST(sum(rows) AS BIGINT) AS rows_raw, CAST(sum(rows * bytes) AS BIGINT) AS bytes_raw,
       count(*) AS rows_local, CAST(sum(bytes) AS BIGINT) AS bytes_local
FROM grp GROUP BY 1, 2"""

COLLOCATION_TREND_BY_WORD = PIPELINE + """,
sides AS (
  SELECT lang, decade, w1 AS word, llr FROM scores
  UNION ALL
  SELECT lang, decade, w2 AS word, llr FROM scores
),
best AS (SELECT lang, word, decade, max(llr) AS best FROM sides GROUP BY 1, 2, 3),
peak AS (
  SELECT lang, word, decade AS best_decade FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, word ORDER BY best DESC, decade) AS r
    FROM best) WHERE r = 1
)
SELECT b.lang, b.word, CAST(count(*) AS INTEGER) AS decades, min(b.decade) AS first_decade,
       max(b.decade) AS last_decade, any_value(p.best_decade) AS best_decade,
       max(b.best) AS best_llr, regr_slope(b.best, b.decade) AS slope
FROM best b JOIN peak p USING (lang, word) GROUP BY 1, 2"""

COLLOCATION_CONTEXT_SHIFT = PIPELINE + """,
partners AS (
  SELECT lang, decade, w1, w2 FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, decade, w1
           ORDER BY round(llr, 6) DESC, w2) AS r FROM scores)
  WHERE r <= 10
),
sizes AS (SELECT lang, decade, w1, count(*) AS partners FROM partners GROUP BY 1, 2, 3),
shared AS (
  SELECT a.lang, a.decade, a.w1, count(*) AS shared
  FROM partners a JOIN partners b
    ON b.lang = a.lang AND b.decade = a.decade - 1 AND b.w1 = a.w1 AND b.w2 = a.w2
  GROUP BY 1, 2, 3
)
SELECT s.lang, s.w1, s.decade, CAST(p.partners AS INTEGER) AS prev_partners,
       CAST(s.partners AS INTEGER) AS partners, CAST(coalesce(x.shared, 0) AS INTEGER) AS shared,
       coalesce(x.shared, 0)::DOUBLE / (s.partners + p.partners - coalesce(x.shared, 0)) AS jaccard
FROM sizes s JOIN sizes p ON p.lang = s.lang AND p.decade = s.decade - 1 AND p.w1 = s.w1
LEFT JOIN shared x ON x.lang = s.lang AND x.decade = s.decade AND x.w1 = s.w1"""

# The G² cells and terms of the collocation statement, read from the burst table.
_SCORE_TERMS = STATS[STATS.index("cells AS ("):STATS.index("ranked AS (")].rstrip().rstrip(
    ",").replace("FROM complete", "FROM cand")

COLLOCATION_BURST_BY_DECADE = "WITH" + STOP + "," + BI + """,
pt AS (SELECT lang, decade, CAST(sum(c12) AS BIGINT) AS pairs FROM bi GROUP BY 1, 2),
joined AS (
  SELECT b.lang, b.decade, b.w1, b.w2, b.c12, coalesce(p.c12, 0) AS prev_c12,
         t.pairs, q.pairs AS prev_pairs
  FROM bi b
  LEFT JOIN bi p ON p.lang = b.lang AND p.decade = b.decade - 1 AND p.w1 = b.w1 AND p.w2 = b.w2
  JOIN pt t ON t.lang = b.lang AND t.decade = b.decade
  JOIN pt q ON q.lang = b.lang AND q.decade = b.decade - 1
),
cand AS (
  SELECT lang, decade, w1, w2, c12 AS kc, prev_c12, pairs, prev_pairs,
         c12, c12 + prev_c12 AS c1, pairs AS c2, pairs + prev_pairs AS n
  FROM joined WHERE c12::DOUBLE * prev_pairs > prev_c12::DOUBLE * pairs
),
""" + _SCORE_TERMS.replace("SELECT lang, decade, w1, w2, c12, c1, c2, n,\n    greatest",
                          "SELECT lang, decade, w1, w2, c12, c1, c2, n, prev_c12, pairs, prev_pairs,\n    greatest") + """
SELECT lang, decade, rank, w1, w2, c12, prev_c12, pairs, prev_pairs, llr AS burst FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY lang, decade
         ORDER BY round(llr, 6) DESC, w1, w2) AS INTEGER) AS rank FROM scores)
WHERE rank <= 100"""

COLLOCATION_LIFECYCLE = PIPELINE + """,
hist AS (
  SELECT r.lang, r.w1, r.w2, r.decade, r.llr, r.rank <= 100 AS in_top FROM ranked r
  WHERE EXISTS (SELECT 1 FROM top t WHERE t.lang = r.lang AND t.w1 = r.w1 AND t.w2 = r.w2)
),
peak AS (
  SELECT lang, w1, w2, decade AS peak_decade FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, w1, w2 ORDER BY round(llr, 6) DESC, decade) AS p
    FROM hist) WHERE p = 1
)
SELECT h.lang, h.w1, h.w2, min(h.decade) AS first_scored,
       min(h.decade) FILTER (WHERE h.in_top) AS first_top, any_value(k.peak_decade) AS peak_decade,
       max(h.llr) AS peak_llr, max(h.decade) FILTER (WHERE h.in_top) AS last_top,
       max(h.decade) AS last_scored
FROM hist h JOIN peak k USING (lang, w1, w2) GROUP BY 1, 2, 3"""

ASSOCIATION_MEASURE_COMPARISON = PIPELINE.replace("CAST(year // 10 AS INTEGER)", "0") + """,
labels AS (""" + JUDGED_PAIR_MAJORITY_LABELS + """),
measured AS (
  SELECT lang, label, unnest(['llr', 'frequency', 'pmi', 'dice', 't_score']) AS measure,
    unnest([round(llr, 6), c12::DOUBLE, round(ln(c12::DOUBLE * n / (c1::DOUBLE * c2)), 12),
            round(2.0::DOUBLE * c12 / (c1 + c2), 12),
            round((c12 - c1::DOUBLE * c2 / n) / sqrt(c12), 12)]) AS v
  FROM scores JOIN labels USING (lang, w1, w2) WHERE label IS NOT NULL AND c12 > 0
),
couples AS (
  SELECT p.lang, p.measure, avg(CASE WHEN p.v > q.v THEN 1 WHEN p.v = q.v THEN 0.5 ELSE 0 END) AS auc
  FROM measured p JOIN measured q ON p.lang = q.lang AND p.measure = q.measure
  WHERE p.label = 1 AND q.label = 0 GROUP BY 1, 2
)
SELECT lang, measure, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives, any_value(auc) AS auc
FROM measured LEFT JOIN couples USING (lang, measure) GROUP BY 1, 2"""
