"""Plain SQL statements of what the collocation jobs return.

They restate each job's rules in straightforward SQL over tables named after
the corpus tables (onegram_counts, twogram_counts, stop_words, ...), so an
independent SQL engine can cross-check the Spark results.  The score here is
2 * sum(k * ln(k / e)) with k / e written as 1 + x, the difference
c12*n - c1*c2 taken in 128-bit integers, and ln(1 + x) by its series for
tiny x, so scores stay accurate when n is in the billions.
"""

STOP = r"""
stop AS (
  SELECT DISTINCT lang, w AS word FROM (
    SELECT lang, regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS w
    FROM stop_words) WHERE length(w) > 0
)"""

UNI = r"""
uni_rows AS (
  SELECT lang, CAST(year // 10 AS INTEGER) AS decade,
         regexp_extract_all(gram, '\S+') AS tok, match_count
  FROM onegram_counts WHERE year IS NOT NULL AND match_count IS NOT NULL
),
uni AS (
  SELECT lang, decade, tok[1] AS word, CAST(SUM(match_count) AS BIGINT) AS c
  FROM uni_rows r
  WHERE len(tok) = 1
    AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = r.lang AND s.word = r.tok[1])
  GROUP BY 1, 2, 3
),
tot AS (
  SELECT lang, decade, CAST(SUM(c) AS BIGINT) AS n FROM uni GROUP BY 1, 2
)"""

BI = r"""
bi_rows AS (
  SELECT lang, CAST(year // 10 AS INTEGER) AS decade,
         regexp_extract_all(gram, '\S+') AS tok, match_count
  FROM twogram_counts WHERE year IS NOT NULL AND match_count IS NOT NULL
),
bi AS (
  SELECT lang, decade, tok[1] AS w1, tok[2] AS w2, CAST(SUM(match_count) AS BIGINT) AS c12
  FROM bi_rows r
  WHERE len(tok) = 2
    AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = r.lang AND s.word = r.tok[1])
    AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = r.lang AND s.word = r.tok[2])
  GROUP BY 1, 2, 3, 4
)"""

STATS = r"""
stats AS (
  SELECT b.lang, b.decade, b.w1, b.w2, b.c12, u1.c AS c1, u2.c AS c2, t.n
  FROM bi b
  LEFT JOIN uni u1 ON u1.lang = b.lang AND u1.decade = b.decade AND u1.word = b.w1
  LEFT JOIN uni u2 ON u2.lang = b.lang AND u2.decade = b.decade AND u2.word = b.w2
  LEFT JOIN tot t ON t.lang = b.lang AND t.decade = b.decade
),
complete AS (
  SELECT * FROM stats WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND n IS NOT NULL
),
cells AS (
  SELECT *, c12 AS k11, c1 - c12 AS k12, c2 - c12 AS k21, n - c1 - c2 + c12 AS k22
  FROM complete
),
ratios AS (
  SELECT *, (c12::HUGEINT * n - c1::HUGEINT * c2)::DOUBLE AS d
  FROM cells WHERE n > 0 AND k11 >= 0 AND k12 >= 0 AND k21 >= 0 AND k22 >= 0
),
terms AS (
  SELECT *, d / (c1::DOUBLE * c2) AS x11, -d / (c1::DOUBLE * (n - c2)) AS x12,
            -d / ((n - c1)::DOUBLE * c2) AS x21, d / ((n - c1)::DOUBLE * (n - c2)) AS x22
  FROM ratios
),
scores AS (
  -- k * ln(k / e) = k * ln(1 + x); ln(1 + x) by its series when x is tiny.
  SELECT lang, decade, w1, w2, c12, c1, c2, n,
    greatest(0.0, 2 * (
      (CASE WHEN k11 = 0 THEN 0 WHEN abs(x11) < 1e-4 THEN k11 * (x11 - x11*x11/2 + x11*x11*x11/3 - x11*x11*x11*x11/4) ELSE k11 * ln(1 + x11) END)
    + (CASE WHEN k22 = 0 THEN 0 WHEN abs(x22) < 1e-4 THEN k22 * (x22 - x22*x22/2 + x22*x22*x22/3 - x22*x22*x22*x22/4) ELSE k22 * ln(1 + x22) END)
    + (CASE WHEN k12 = 0 THEN 0 WHEN abs(x12) < 1e-4 THEN k12 * (x12 - x12*x12/2 + x12*x12*x12/3 - x12*x12*x12*x12/4) ELSE k12 * ln(1 + x12) END)
    + (CASE WHEN k21 = 0 THEN 0 WHEN abs(x21) < 1e-4 THEN k21 * (x21 - x21*x21/2 + x21*x21*x21/3 - x21*x21*x21*x21/4) ELSE k21 * ln(1 + x21) END)
    )) AS llr
  FROM terms
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY lang, decade
           ORDER BY round(llr, 6) DESC, w1, w2) AS INTEGER) AS rank
  FROM scores
),
top AS (
  SELECT lang, decade, rank, w1, w2, c12, c1, c2, n, llr FROM ranked WHERE rank <= 100
)"""

PIPELINE = "WITH" + STOP + "," + UNI + "," + BI + "," + STATS + "\n"

CLEAN_STOP_LIST = "WITH" + STOP + "\nSELECT lang, word FROM stop"
UNIGRAM_DECADE_COUNTS = "WITH" + STOP + "," + UNI + "\nSELECT lang, decade, word, c FROM uni"
BIGRAM_DECADE_COUNTS = "WITH" + STOP + "," + BI + "\nSELECT lang, decade, w1, w2, c12 FROM bi"
DECADE_TOKEN_TOTALS = "WITH" + STOP + "," + UNI + "\nSELECT lang, decade, n FROM tot"
PAIR_FIRST_WORD_COUNTS = PIPELINE + "SELECT lang, decade, w1, w2, c12, c1 FROM stats"
PAIR_SECOND_WORD_COUNTS = PIPELINE + "SELECT lang, decade, w1, w2, c12, c1, c2 FROM stats"
PAIR_DECADE_TOTALS = PIPELINE + "SELECT lang, decade, w1, w2, c12, c1, c2, n FROM stats"
PAIR_STATISTICS = PIPELINE + "SELECT lang, decade, w1, w2, c12, c1, c2, n FROM complete"
INCOMPLETE_PAIRS_REPORT = PIPELINE + """
SELECT lang, decade, w1, w2, c12, c1, c2, n,
  concat_ws(',', CASE WHEN c1 IS NULL THEN 'c1' END, CASE WHEN c2 IS NULL THEN 'c2' END,
            CASE WHEN n IS NULL THEN 'n' END) AS missing
FROM stats WHERE c1 IS NULL OR c2 IS NULL OR n IS NULL"""
IMPOSSIBLE_PAIRS_REPORT = PIPELINE + """
SELECT lang, decade, w1, w2, c12, c1, c2, n, k11, k12, k21, k22 FROM cells
WHERE n = 0 OR k11 < 0 OR k12 < 0 OR k21 < 0 OR k22 < 0"""
PAIR_PROBABILITIES = PIPELINE + """
SELECT lang, decade, w1, w2,
  CASE WHEN n = 0 THEN NULL ELSE c2::DOUBLE / n END AS p,
  CASE WHEN c1 = 0 THEN NULL ELSE c12::DOUBLE / c1 END AS p1,
  CASE WHEN n - c1 = 0 THEN NULL ELSE (c2 - c12)::DOUBLE / (n - c1) END AS p2
FROM complete"""
HYPOTHESIS_LOG_LIKELIHOODS = PIPELINE + """,
probs AS (
  SELECT s.lang, s.decade, s.w1, s.w2, s.c12::DOUBLE AS a, s.c1::DOUBLE AS b,
         s.c2::DOUBLE AS c, s.n::DOUBLE AS t,
         s.c2::DOUBLE / s.n AS p, s.c12::DOUBLE / s.c1 AS p1,
         (s.c2 - s.c12)::DOUBLE / (s.n - s.c1) AS p2
  FROM scores s
)
SELECT lang, decade, w1, w2,
  (CASE WHEN a = 0 THEN 0 ELSE a * ln(p) END) + (CASE WHEN b - a = 0 THEN 0 ELSE (b - a) * ln(1 - p) END)
  + (CASE WHEN c - a = 0 THEN 0 ELSE (c - a) * ln(p) END)
  + (CASE WHEN (t - b) - (c - a) = 0 THEN 0 ELSE ((t - b) - (c - a)) * ln(1 - p) END) AS ll_indep,
  (CASE WHEN a = 0 THEN 0 ELSE a * ln(p1) END) + (CASE WHEN b - a = 0 THEN 0 ELSE (b - a) * ln(1 - p1) END)
  + (CASE WHEN c - a = 0 THEN 0 ELSE (c - a) * ln(p2) END)
  + (CASE WHEN (t - b) - (c - a) = 0 THEN 0 ELSE ((t - b) - (c - a)) * ln(1 - p2) END) AS ll_dep
FROM probs"""
PAIR_LLR_SCORES = PIPELINE + "SELECT lang, decade, w1, w2, c12, c1, c2, n, llr FROM scores"
RANK_PAIRS_WITHIN_DECADE = PIPELINE + (
    "SELECT lang, decade, w1, w2, c12, c1, c2, n, llr, rank FROM ranked")
TOP_COLLOCATIONS_BY_DECADE = PIPELINE + "SELECT * FROM top"
TOP_COLLOCATIONS_HEB = PIPELINE + "SELECT * FROM top WHERE lang = 'heb'"
COLLOCATION_SIGNIFICANCE_BY_DECADE = PIPELINE + """
SELECT lang, decade, count(*) AS scored, count(*) FILTER (WHERE llr >= 10.828) AS significant,
       count(*) FILTER (WHERE llr >= 10.828)::DOUBLE / count(*) AS share
FROM scores GROUP BY 1, 2"""


DOCUMENT_NGRAMS = r"""
doc_segments AS (
  SELECT lang, CAST(1960 + doc_id % 50 AS INTEGER) AS year,
         unnest(regexp_split_to_array(text, '[^\p{L}\p{M}\p{N} ]+')) AS segment
  FROM documents WHERE text IS NOT NULL
),
doc_tokens AS (
  SELECT lang, year, regexp_extract_all(segment, '[^ ]+') AS tok FROM doc_segments
),
doc_grams AS (
  SELECT lang, 1 AS arity, unnest(tok) AS gram, year FROM doc_tokens
  UNION ALL
  SELECT lang, 2 AS arity, tok[i] || ' ' || tok[i + 1] AS gram, year
  FROM (SELECT lang, year, tok, unnest(range(1, len(tok))) AS i FROM doc_tokens WHERE len(tok) >= 2)
),
ngrams AS (
  SELECT lang, CAST(arity AS INTEGER) AS arity, gram, year, count(*) AS occurrences
  FROM doc_grams GROUP BY 1, 2, 3, 4
)"""

NGRAMS_FROM_DOCUMENTS = "WITH" + DOCUMENT_NGRAMS + "\nSELECT * FROM ngrams"

_DOC_STOP = """
stop_words AS (
  SELECT lang, unnest(string_split(words, ' ')) AS word FROM (VALUES
    ('en', 'the of and to a in is that it for was on with be as by this are at from'),
    ('de', 'der die und in den von zu das mit auf sich des für ist im dem nicht ein als'),
    ('es', 'de la que el en y los se del las por un no con una su para es al lo'),
    ('fr', 'de la le et les des en un du une que est pour qui dans par pas au sur avec'))
    AS t(lang, words)
),
onegram_counts AS (SELECT coalesce(lang, '') AS lang, gram, year, occurrences AS match_count
                   FROM ngrams WHERE arity = 1),
twogram_counts AS (SELECT coalesce(lang, '') AS lang, gram, year, occurrences AS match_count
                   FROM ngrams WHERE arity = 2),"""

TOP_COLLOCATIONS_FROM_DOCUMENTS = (
    "WITH" + DOCUMENT_NGRAMS + "," + _DOC_STOP + STOP + "," + UNI + "," + BI + "," + STATS
    + "\nSELECT * REPLACE (nullif(lang, '') AS lang) FROM top")


RECORD_LINES = r"""
rec_lines AS (
  SELECT shard, rec_key, lang, corpus, CAST(p.pos AS INTEGER) AS line_no, p.text
  FROM ngram_records, LATERAL (
    SELECT unnest(string_split(value, chr(10))) AS text,
           unnest(range(1, len(string_split(value, chr(10))) + 1)) AS pos) p
  WHERE length(p.text) > 0
),
rec_fields AS (
  SELECT *, string_split(text, chr(9)) AS f FROM rec_lines
),
rec_parsed AS (
  SELECT shard, rec_key, line_no, lang, corpus, f[1] AS gram,
         TRY_CAST(f[2] AS INTEGER) AS year, TRY_CAST(f[3] AS BIGINT) AS occurrences
  FROM rec_fields
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
)"""

PARSE_NGRAM_RECORDS = "WITH" + RECORD_LINES + "\nSELECT * FROM rec_parsed"

_RECORD_TABLES = """,
onegram_counts AS (SELECT lang, gram, year, occurrences AS match_count FROM rec_parsed
                   WHERE corpus = '1gram'),
twogram_counts AS (SELECT lang, gram, year, occurrences AS match_count FROM rec_parsed
                   WHERE corpus = '2gram'),"""

TOP_COLLOCATIONS_FROM_RECORDS = (
    "WITH" + RECORD_LINES + _RECORD_TABLES + STOP + "," + UNI + "," + BI + "," + STATS
    + "\nSELECT * FROM top")


EXPORT_COLLOCATIONS_TSV = PIPELINE + """
SELECT lang, decade, rank, w1 || ' ' || w2 || chr(9) || CAST(decade AS VARCHAR) || chr(9)
       || printf('%.6f', llr) AS line
FROM top"""

# All dated rows of a language in one group: the decade is the constant 0.
COLLOCATIONS_ALL_YEARS_POOLED = PIPELINE.replace("CAST(year // 10 AS INTEGER)", "0") + (
    "SELECT lang, rank, w1, w2, c12, c1, c2, n, llr FROM top")
