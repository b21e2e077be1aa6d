"""Plain SQL statements of what the book jobs return (for cross-checks)."""

from collocate.plans.collocations_sql import BI, STATS, STOP, UNI

BOOKS = r"""
segments AS (
  SELECT book_id, lang, pub_year, unnest(range(1, len(s) + 1)) AS segment_no,
         regexp_extract_all(unnest(s), '[^ ]+') AS tok
  FROM (SELECT *, regexp_split_to_array(text, '[^\p{L}\p{M}\p{N} ]+') AS s FROM books
        WHERE lang IS NOT NULL AND pub_year IS NOT NULL AND text IS NOT NULL)
),
onegram_counts AS (
  SELECT lang, unnest(tok) AS gram, pub_year AS year, 1 AS match_count FROM segments
),
places AS (
  SELECT *, unnest(range(1, len(tok))) AS i FROM (
    SELECT *, coalesce(sum(len(tok)) OVER (PARTITION BY book_id ORDER BY segment_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM segments)
  WHERE len(tok) >= 2
),
twogram_counts AS (
  SELECT lang, tok[i] || ' ' || tok[i + 1] AS gram, pub_year AS year, 1 AS match_count FROM places
),"""
_TOP = ("WITH" + BOOKS + STOP.replace(
    "FROM stop_words", "FROM (FROM stop_words UNION ALL FROM extra_stop_words)")
    + "," + UNI + "," + BI + "," + STATS)

COLLOCATION_CROSS_LANGUAGE_PAIRS = _TOP + """
SELECT a.decade, a.w1, a.w2, a.lang AS lang_a, b.lang AS lang_b, a.rank AS rank_a,
       b.rank AS rank_b, a.llr AS llr_a, b.llr AS llr_b
FROM top a JOIN top b ON a.decade = b.decade AND a.w1 = b.w1 AND a.w2 = b.w2 AND a.lang < b.lang"""

COLLOCATION_CONCORDANCE = _TOP + """
SELECT p.book_id, CAST(p.earlier + i AS INTEGER) AS pos, t.lang, t.decade, t.rank, t.w1, t.w2,
       coalesce(array_to_string(tok[greatest(i - 5, 1):i - 1], ' '), '') AS left_context,
       coalesce(array_to_string(tok[i + 2:i + 6], ' '), '') AS right_context
FROM places p JOIN top t
  ON t.lang = p.lang AND t.decade = p.pub_year // 10 AND t.w1 = tok[i] AND t.w2 = tok[i + 1]"""
