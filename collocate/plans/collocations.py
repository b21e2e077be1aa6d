"""Collocation jobs: counts, pair statistics, scores and rankings.

Each function takes ``(spark, base)``, reads the corpus tables of folder
``base`` and returns one result DataFrame.  Word and pair counts follow one
set of rules everywhere (see ``collocate.operators.counting``): rows with a
NULL year or count do not count, grams are split into whitespace-separated
tokens, decades are year // 10, and stop words are matched exactly per
language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators import joins, scoring
from collocate.plans.pipeline import RESULT_SCHEMA, TOP_K, CollocationPipeline, pooled
from collocate.plans.stage_run import StageRun
from collocate.session import new_work_dir
from collocate.sources import documents as docs
from collocate.sources import records
from collocate.sources import tables
from collocate.sources.sequencefile import read_ngram_sequencefile
from collocate.sources.stopwords import clean_stop_list as _clean
from collocate.sources.stopwords import stop_list_from_words
from collocate.sources.stage_tsv import stage_lines, write_stage_tsv
from collocate.sources.tables_out import save_partitioned


def _pipe(spark: SparkSession, base: str, **kwargs) -> CollocationPipeline:
    return CollocationPipeline.from_folder(spark, base, **kwargs)


def clean_stop_list(spark: SparkSession, base: str) -> DataFrame:
    """Each language's stop-word set, from raw list lines (padding removed)."""
    return _clean(tables.read_stop_words(spark, base))


def unigram_decade_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each non-stop word per language and decade."""
    return _pipe(spark, base).unigrams


def bigram_decade_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each ordered stop-free pair per language and decade."""
    return _pipe(spark, base).bigrams


def decade_token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Token total n per language and decade, stop words excluded."""
    return _pipe(spark, base).totals


def pair_first_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pair counts with c1, the first word's count in the same decade."""
    return _pipe(spark, base).with_c1.select("lang", "decade", "w1", "w2", "c12", "c1")


def pair_second_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pair counts with c1 and c2 attached."""
    return _pipe(spark, base).with_c2.select("lang", "decade", "w1", "w2", "c12", "c1", "c2")


def pair_decade_totals(spark: SparkSession, base: str) -> DataFrame:
    """Pair counts with c1, c2 and the decade total n attached."""
    return _pipe(spark, base).stats


def pair_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Complete statistics (c12, c1, c2, n) of every pair that can be scored."""
    return _pipe(spark, base).complete


def incomplete_pairs_report(spark: SparkSession, base: str) -> DataFrame:
    """Pairs dropped for a missing word count or decade total, naming what is missing."""
    return joins.incomplete_pairs(_pipe(spark, base).stats)


def impossible_pairs_report(spark: SparkSession, base: str) -> DataFrame:
    """Complete pairs whose counts cannot form a 2x2 table, with the four cells."""
    return scoring.impossible_pairs(_pipe(spark, base).complete)


def pair_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """p = P(w2), p1 = P(w2 | w1), p2 = P(w2 | other first word) per complete pair."""
    return scoring.pair_probabilities(_pipe(spark, base).complete)


def hypothesis_log_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Binomial log-likelihoods under independence and dependence per scorable pair."""
    return scoring.hypothesis_log_likelihoods(_pipe(spark, base).complete)


def pair_llr_scores(spark: SparkSession, base: str) -> DataFrame:
    """G² of every complete, valid pair of every decade."""
    return _pipe(spark, base).scores


def rank_pairs_within_decade(spark: SparkSession, base: str) -> DataFrame:
    """Every scored pair numbered from best to worst within its language and decade."""
    return _pipe(spark, base).ranked()


def collocation_significance_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """Scored pairs per language and decade, and how many are significant at 0.1%."""
    return scoring.significance_by_group(_pipe(spark, base).scores)


def top_collocations(pipe: CollocationPipeline, out: str | None = None,
                     k: int = TOP_K) -> DataFrame:
    """The k best pairs of every language and decade, saved partitioned by language."""
    path = out or new_work_dir(pipe.spark, "top_collocations")
    return save_partitioned(pipe.top(k), path, ["lang"], RESULT_SCHEMA)


def top_collocations_by_decade(spark: SparkSession, base: str,
                               out: str | None = None) -> DataFrame:
    """The flagship job: the 100 best-scoring adjacent word pairs of every
    language and decade, saved as a table partitioned by language."""
    return top_collocations(_pipe(spark, base), out)


def top_collocations_for_language(spark: SparkSession, base: str, lang: str,
                                  out: str | None = None) -> DataFrame:
    """The flagship result for one language, reading no other language's rows.

    The language filter sits on the scans (Parquet row groups of other
    languages are skipped, and partition folders are pruned when the corpus
    is stored partitioned by language); only that language's stop list applies.
    """
    return top_collocations(one_language_pipeline(spark, base, lang), out)


def one_language_pipeline(spark: SparkSession, base: str, lang: str) -> CollocationPipeline:
    """The pipeline over one language's rows and stop list only."""
    def one(df: DataFrame) -> DataFrame:
        return df.where(F.col("lang") == F.lit(lang))
    stop = _clean(one(tables.read_stop_words(spark, base)))
    return CollocationPipeline(one(tables.read_onegrams(spark, base)),
                               one(tables.read_twograms(spark, base)), stop)


def top_collocations_one_language(spark: SparkSession, base: str) -> DataFrame:
    """The flagship result for Hebrew alone."""
    return top_collocations_for_language(spark, base, "heb")


def collocations_all_years_pooled(spark: SparkSession, base: str) -> DataFrame:
    """The 100 best pairs of each language over the whole time span."""
    stop = _clean(tables.read_stop_words(spark, base))
    pipe = CollocationPipeline(pooled(tables.read_onegrams(spark, base)),
                               pooled(tables.read_twograms(spark, base)), stop)
    return pipe.top().select("lang", "rank", "w1", "w2", "c12", "c1", "c2", "n", "llr")



def ngrams_from_documents(spark: SparkSession, base: str) -> DataFrame:
    """Yearly 1-gram and 2-gram counts derived from the documents table."""
    return docs.ngrams_from_documents(tables.read_documents(spark, base))


def top_collocations_from_documents(spark: SparkSession, base: str,
                                    out: str | None = None) -> DataFrame:
    """The flagship job over raw documents: count yearly n-grams from text,
    remove the document languages' stop words after pairs are formed, then
    rank the best pairs of every language and decade.  Documents without a
    language count as one more language, whose ``lang`` is NULL."""
    def keyed(df: DataFrame) -> DataFrame:  # NULL would match nothing in the lookups
        return df.withColumn("lang", F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")))

    stop = keyed(stop_list_from_words(spark, {lang: words.split()
                                              for lang, words in docs.DOCUMENT_STOP_WORDS.items()}))
    unigrams, bigrams = docs.decade_counts_from_documents(
        keyed(tables.read_documents(spark, base)), stop)
    pipe = CollocationPipeline(None, None, stop, unigram_counts=unigrams, bigram_counts=bigrams)
    top = pipe.top().withColumn("lang", F.when(F.col("lang") != "", F.expr("substring(lang, 2)")))
    path = out or new_work_dir(spark, "top_collocations_from_documents")
    return save_partitioned(top, path, ["lang"], RESULT_SCHEMA)


def parse_ngram_records(spark: SparkSession, base: str, out: str | None = None,
                        strict: bool = False) -> DataFrame:
    """Parse raw count-file records into typed rows; malformed lines are saved
    to a quarantine table beside them (or fail the job with ``strict``)."""
    path = out or new_work_dir(spark, "parsed_records")
    parsed, _quarantine = records.save_parsed(tables.read_records(spark, base), path, strict)
    return parsed


def top_collocations_from_records(spark: SparkSession, base: str,
                                  out: str | None = None) -> DataFrame:
    """The flagship job from the raw text records of the count files.

    Records are parsed once (malformed lines quarantined with file and
    offset), the parsed lines stand in for the 1-gram and 2-gram tables, and
    the ranked result is saved partitioned by language.
    """
    work = out or new_work_dir(spark, "top_collocations_from_records")
    parsed, _quarantine = records.save_parsed(tables.read_records(spark, base), f"{work}/lines")
    onegrams, twograms = records.as_count_tables(parsed)
    pipe = CollocationPipeline(onegrams, twograms, _clean(tables.read_stop_words(spark, base)))
    return top_collocations(pipe, f"{work}/top")


def run_collocation_stages(spark: SparkSession, base: str, run_dir: str | None = None,
                           stop_after: str | None = None) -> DataFrame:
    """The eight-stage run with every intermediate table saved under ``run_dir``.

    Rerunning with the same ``run_dir`` resumes: complete stage tables are
    reused, partial ones ignored and recomputed.
    """
    folder = run_dir or new_work_dir(spark, "collocation_stage_run")
    run = StageRun(tables.read_onegrams(spark, base), tables.read_twograms(spark, base),
                   _clean(tables.read_stop_words(spark, base)), folder, stop_after=stop_after)
    return run.run()


def collocation_stage_run(spark: SparkSession, base: str) -> DataFrame:
    """The staged flagship run in a fresh folder; returns the top 100 per decade."""
    return run_collocation_stages(spark, base)


def export_collocations_tsv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Save the ranked collocations as stage text lines, one folder per language.

    Each line is 'w1 w2', the decade and the score with six decimals,
    separated by tabs.  Returns the lines with their lang, decade and rank.
    """
    work = out or new_work_dir(spark, "export_collocations_tsv")
    top = top_collocations(_pipe(spark, base), f"{work}/top")
    lines = top.select("lang", "decade", "rank", stage_lines(top, "scores").alias("line"))
    write_stage_tsv(top, f"{work}/tsv", "scores")
    return lines


def top_collocations_from_sequencefiles(spark: SparkSession, base: str,
                                        folders: dict[tuple[str, str], str],
                                        out: str | None = None) -> DataFrame:
    """The flagship job from SequenceFile count files, one folder per
    (language, corpus) given in ``folders``; stop lists come from ``base``."""
    raw = None
    for (lang, corpus), path in sorted(folders.items()):
        one = read_ngram_sequencefile(spark, path, lang, corpus)
        raw = one if raw is None else raw.unionByName(one)
    work = out or new_work_dir(spark, "top_collocations_from_sequencefiles")
    parsed, _quarantine = records.save_parsed(raw, f"{work}/lines")
    onegrams, twograms = records.as_count_tables(parsed)
    pipe = CollocationPipeline(onegrams, twograms, _clean(tables.read_stop_words(spark, base)))
    return top_collocations(pipe, f"{work}/top")
