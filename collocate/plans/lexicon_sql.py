"""Plain SQL statements of what the jobs in ``lexicon`` return (for cross-checks)."""

from collocate.plans.books_sql import BOOKS
from collocate.plans.collocations_sql import PIPELINE, STATS, STOP
from collocate.plans.deliveries_sql import CLEAN_YEARLY_COUNTS

NEXT_WORD_PROBABILITIES = f"""
WITH pairs AS (
  SELECT lang, string_split(gram, ' ')[1] AS w1, string_split(gram, ' ')[2] AS w2,
         CAST(sum(occurrences) AS BIGINT) AS c12
  FROM ({CLEAN_YEARLY_COUNTS}) WHERE arity = 2 GROUP BY lang, gram HAVING sum(occurrences) >= 1
),
discounts AS (
  SELECT lang, count(*) AS kinds, coalesce(count(*) FILTER (WHERE c12 = 1)::DOUBLE
    / nullif(count(*) FILTER (WHERE c12 = 1) + 2 * count(*) FILTER (WHERE c12 = 2), 0), 0) AS d
  FROM pairs GROUP BY lang
),
parts AS (
  SELECT p.*, d, sum(c12) OVER first AS s, d * count(*) OVER first / sum(c12) OVER first AS backoff,
         count(*) OVER (PARTITION BY p.lang, w2) / kinds AS continuation
  FROM pairs p JOIN discounts USING (lang) WINDOW first AS (PARTITION BY p.lang, w1)
)
SELECT lang, w1, w2, c12, (c12 - d) / s + backoff * continuation AS p, backoff, continuation FROM parts"""

_BOTH_LISTS = STOP.replace("FROM stop_words", "FROM (FROM stop_words UNION ALL FROM extra_stop_words)")

GAPPED_COLLOCATIONS_BY_DECADE = "WITH" + BOOKS + _BOTH_LISTS + """,
gapped AS (
  SELECT lang, CAST(pub_year // 10 AS INTEGER) AS decade, w1, w2, gap FROM (
    SELECT lang, pub_year, tok[i] AS w1, tok[i + gap + 1] AS w2, gap FROM (
      SELECT *, unnest(range(1, len(tok) + 1)) AS i FROM segments), range(1, 5) AS g(gap)
    WHERE i + gap + 1 <= len(tok)) r
  WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = r.lang AND s.word = r.w1)
    AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = r.lang AND s.word = r.w2)
),
bi AS (SELECT lang, decade, w1, w2, count(*) AS c12,
              [count(*) FILTER (WHERE gap = 1), count(*) FILTER (WHERE gap = 2),
               count(*) FILTER (WHERE gap = 3), count(*) FILTER (WHERE gap = 4)] AS gap_counts
       FROM gapped GROUP BY 1, 2, 3, 4),
uni AS (SELECT lang, decade, w1 AS word, count(*) AS c FROM gapped GROUP BY 1, 2, 3),
uni_second AS (SELECT lang, decade, w2 AS word, count(*) AS c FROM gapped GROUP BY 1, 2, 3),
tot AS (SELECT lang, decade, count(*) AS n FROM gapped GROUP BY 1, 2),""" + STATS.replace(
    "uni u2", "uni_second u2") + """
SELECT top.*, gap_counts FROM top JOIN bi USING (lang, decade, w1, w2)"""

COLLOCATION_DICTIONARY = PIPELINE.replace("CAST(year // 10 AS INTEGER)", "0") + """,
attracted AS (SELECT * FROM scores WHERE c12::HUGEINT * n > c1::HUGEINT * c2),
entries AS (
  SELECT *, row_number() OVER (PARTITION BY lang, headword, side ORDER BY round(llr, 6) DESC, partner) AS rank
  FROM (SELECT lang, w1, w2, llr, w1 AS headword, 'after' AS side, w2 AS partner FROM attracted
        UNION ALL SELECT lang, w1, w2, llr, w2, 'before', w1 FROM attracted)
),
quoted AS (
  SELECT book_id, lang, pub_year, segment_no, regexp_extract_all(s, '[^ ]+') AS tok
  FROM (SELECT book_id, lang, pub_year, unnest(s) AS s, unnest(range(1, len(s) + 1)) AS segment_no
        FROM (SELECT *, regexp_split_to_array(text, '[^\\p{L}\\p{M}\\p{N} ]+') AS s FROM books
              WHERE lang IS NOT NULL AND text IS NOT NULL))
),
quotes AS (
  SELECT lang, tok[i] AS w1, tok[i + 1] AS w2, book_id, pub_year, segment_no, array_to_string(tok, ' ') AS quotation
  FROM (SELECT *, unnest(range(1, len(tok))) AS i FROM quoted WHERE len(tok) > 1)
),
earliest AS (
  SELECT lang, w1, w2, count(DISTINCT book_id) AS books,
         first({'b': book_id, 'y': pub_year, 'q': quotation} ORDER BY pub_year NULLS LAST, book_id, segment_no) AS f
  FROM quotes GROUP BY 1, 2, 3
)
SELECT lang, headword, side, CAST(rank AS INTEGER) AS rank, partner, llr, coalesce(books, 0) AS books,
       f.b AS book_id, f.y AS pub_year, f.q AS quotation
FROM entries LEFT JOIN earliest USING (lang, w1, w2) WHERE rank <= 10"""

THESAURUS_FROM_COLLOCATIONS = PIPELINE.replace("CAST(year // 10 AS INTEGER)", "0") + """,
features AS (
  SELECT lang, unnest([w1, w2]) AS word, unnest(['before', 'after']) AS side, unnest([w2, w1]) AS partner,
         ln(c12::DOUBLE * n / (c1::DOUBLE * c2)) AS weight
  FROM scores WHERE llr >= 10.828 AND c12::HUGEINT * n > c1::HUGEINT * c2
),
totals AS (SELECT lang, word, sum(weight) AS total FROM features GROUP BY 1, 2),
alike AS (
  SELECT a.lang, a.word, b.word AS similar_word, count(*) AS shared, sum(a.weight + b.weight) AS common
  FROM features a JOIN features b ON a.lang = b.lang AND a.side = b.side AND a.partner = b.partner
  WHERE a.word <> b.word GROUP BY 1, 2, 3 HAVING count(*) >= 2
),
compared AS (
  SELECT s.lang, s.word, similar_word, shared, common / (a.total + b.total) AS similarity
  FROM alike s JOIN totals a ON a.lang = s.lang AND a.word = s.word
  JOIN totals b ON b.lang = s.lang AND b.word = s.similar_word
)
SELECT lang, word, CAST(rank AS INTEGER) AS rank, similar_word, shared, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY lang, word ORDER BY round(similarity, 9) DESC, similar_word) AS rank
  FROM compared) WHERE rank <= 10"""
