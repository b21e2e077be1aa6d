"""Every job equals the plain SQL statement kept beside it (run by DuckDB)."""

import pytest

from collocate.plans import books, books_sql, deliveries, deliveries_sql, lexicon, lexicon_sql
from collocate.plans import collocations as col
from collocate.plans import collocations_sql as col_sql
from collocate.plans import reports as rep
from collocate.plans import reports_sql as rep_sql
from tests.helpers import assert_same_as_sql

CASES = [
    (col.clean_stop_list, col_sql.CLEAN_STOP_LIST),
    (col.unigram_decade_counts, col_sql.UNIGRAM_DECADE_COUNTS),
    (col.bigram_decade_counts, col_sql.BIGRAM_DECADE_COUNTS),
    (col.decade_token_totals, col_sql.DECADE_TOKEN_TOTALS),
    (col.pair_first_word_counts, col_sql.PAIR_FIRST_WORD_COUNTS),
    (col.pair_second_word_counts, col_sql.PAIR_SECOND_WORD_COUNTS),
    (col.pair_decade_totals, col_sql.PAIR_DECADE_TOTALS),
    (col.pair_statistics, col_sql.PAIR_STATISTICS),
    (col.incomplete_pairs_report, col_sql.INCOMPLETE_PAIRS_REPORT),
    (col.impossible_pairs_report, col_sql.IMPOSSIBLE_PAIRS_REPORT),
    (col.pair_probabilities, col_sql.PAIR_PROBABILITIES),
    (col.hypothesis_log_likelihoods, col_sql.HYPOTHESIS_LOG_LIKELIHOODS),
    (col.pair_llr_scores, col_sql.PAIR_LLR_SCORES),
    (col.rank_pairs_within_decade, col_sql.RANK_PAIRS_WITHIN_DECADE),
    (col.collocation_significance_by_decade, col_sql.COLLOCATION_SIGNIFICANCE_BY_DECADE),
    (col.top_collocations_by_decade, col_sql.TOP_COLLOCATIONS_BY_DECADE),
    (col.top_collocations_one_language, col_sql.TOP_COLLOCATIONS_HEB),
    (col.collocation_stage_run, col_sql.TOP_COLLOCATIONS_BY_DECADE),
    (col.collocations_all_years_pooled, col_sql.COLLOCATIONS_ALL_YEARS_POOLED),
    (col.ngrams_from_documents, col_sql.NGRAMS_FROM_DOCUMENTS),
    (col.top_collocations_from_documents, col_sql.TOP_COLLOCATIONS_FROM_DOCUMENTS),
    (col.parse_ngram_records, col_sql.PARSE_NGRAM_RECORDS),
    (col.top_collocations_from_records, col_sql.TOP_COLLOCATIONS_FROM_RECORDS),
    (rep.collocation_rank_history, rep_sql.COLLOCATION_RANK_HISTORY),
    (rep.new_collocations_by_decade, rep_sql.NEW_COLLOCATIONS_BY_DECADE),
    (rep.collocation_persistence, rep_sql.COLLOCATION_PERSISTENCE),
    (rep.word_partner_top10, rep_sql.WORD_PARTNER_TOP10),
    (rep.vocabulary_size_by_decade, rep_sql.VOCABULARY_SIZE_BY_DECADE),
    (rep.stop_word_share_by_decade, rep_sql.STOP_WORD_SHARE_BY_DECADE),
    (rep.top_words_by_decade, rep_sql.TOP_WORDS_BY_DECADE),
    (rep.top_frequent_pairs_by_decade, rep_sql.TOP_FREQUENT_PAIRS_BY_DECADE),
    (rep.relative_word_frequency_by_decade, rep_sql.RELATIVE_WORD_FREQUENCY_BY_DECADE),
    (rep.zipf_fit_by_decade, rep_sql.ZIPF_FIT_BY_DECADE),
    (rep.sorted_unigram_listing, rep_sql.SORTED_UNIGRAM_LISTING),
    (rep.judged_pair_majority_labels, rep_sql.JUDGED_PAIR_MAJORITY_LABELS),
    (rep.judged_pair_scores, rep_sql.JUDGED_PAIR_SCORES),
    (rep.ranking_precision_against_judgments, rep_sql.RANKING_PRECISION_AGAINST_JUDGMENTS),
    (rep.year_coverage_profile, rep_sql.YEAR_COVERAGE_PROFILE),
    (rep.ingest_quality_report, rep_sql.INGEST_QUALITY_REPORT),
    (rep.duplicate_rows_report, rep_sql.DUPLICATE_ROWS_REPORT),
    (rep.local_aggregation_profile, rep_sql.LOCAL_AGGREGATION_PROFILE),
    (rep.collocation_trend_by_word, rep_sql.COLLOCATION_TREND_BY_WORD),
    (rep.collocation_context_shift, rep_sql.COLLOCATION_CONTEXT_SHIFT),
    (rep.collocation_burst_by_decade, rep_sql.COLLOCATION_BURST_BY_DECADE),
    (rep.collocation_lifecycle, rep_sql.COLLOCATION_LIFECYCLE),
    (rep.association_measure_comparison, rep_sql.ASSOCIATION_MEASURE_COMPARISON),
    (books.collocation_cross_language_pairs, books_sql.COLLOCATION_CROSS_LANGUAGE_PAIRS),
    (books.collocation_concordance, books_sql.COLLOCATION_CONCORDANCE),
    (deliveries.clean_yearly_counts, deliveries_sql.CLEAN_YEARLY_COUNTS),
    (deliveries.top_collocation_revisions, deliveries_sql.TOP_COLLOCATION_REVISIONS),
    (lexicon.next_word_probabilities, lexicon_sql.NEXT_WORD_PROBABILITIES),
    (lexicon.gapped_collocations_by_decade, lexicon_sql.GAPPED_COLLOCATIONS_BY_DECADE),
    (lexicon.thesaurus_from_collocations, lexicon_sql.THESAURUS_FROM_COLLOCATIONS),
    (lexicon.collocation_dictionary, lexicon_sql.COLLOCATION_DICTIONARY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, odd, job, sql):
    assert assert_same_as_sql(job(spark, odd), odd, sql) > 0


def test_export_lines(spark, odd, work_dir):
    got = {(r.lang, r.decade, r.rank): r.line
           for r in col.export_collocations_tsv(spark, odd, work_dir).collect()}
    top = {(r.lang, r.decade, r.rank): r
           for r in col.top_collocations_by_decade(spark, odd).collect()}
    assert got.keys() == top.keys()
    for key, line in got.items():
        words, decade, score = line.split("\t")
        r = top[key]
        assert words == f"{r.w1} {r.w2}" and int(decade) == r.decade
        assert len(score.split(".")[1]) == 6 and abs(float(score) - r.llr) <= 5e-7
