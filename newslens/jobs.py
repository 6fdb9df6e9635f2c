"""Runnable jobs: each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result DataFrame.

Jobs that store tables write below the shared folder named by
``spark.checkpoint.dir`` (see :mod:`newslens.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.dates import utc_day
from newslens.operators import articles as articles_ops
from newslens.operators import bursts, candidates, entities
from newslens.operators import lexicon as lexicon_ops
from newslens.operators import phrases as phrases_ops
from newslens.operators import network, people, reading, reports
from newslens.operators import tokens as tokens_ops
from newslens.operators import sketches, similarity, topics
from newslens.operators import vocabulary as vocabulary_ops
from newslens.plans import enrich, suite
from newslens.operators.parallel import spread
from newslens.operators.sampling import limit_articles, sample_articles
from newslens.session import ensure_checkpoint_dir, fresh_path, work_path
from newslens.sources import archive, csv, stores
from newslens.sources.tables import read_table


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tagged_articles")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_catalog")


# --- reports over tagged articles -------------------------------------------

def count_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_topic(_tagged(spark, folder))


def count_by_person(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_person(_tagged(spark, folder))


def count_by_person_topic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_person_topic(_tagged(spark, folder))


def count_by_month_topic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_month_topic(_tagged(spark, folder))


def top_topics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_topics(_tagged(spark, folder), _catalog(spark, folder))


def top_people(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_people(_tagged(spark, folder))


def top_person_topics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_person_topics(_tagged(spark, folder), _catalog(spark, folder))


def topic_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.topic_timeline(_tagged(spark, folder), _catalog(spark, folder))


def sampled_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_topics(_tagged(spark, folder), _catalog(spark, folder), fraction=0.1)


def sampled_top_people(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_people(_tagged(spark, folder), fraction=0.15)


def sampled_top_person_topics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_person_topics(_tagged(spark, folder), _catalog(spark, folder),
                                     fraction=0.15)


def sample_tagged_articles(spark: SparkSession, folder: str) -> DataFrame:
    return sample_articles(_tagged(spark, folder), fraction=0.1)


def parse_name_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parse_persons(_tagged(spark, folder))


def explode_persons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.explode_persons(_tagged(spark, folder))


def month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_bucket(_tagged(spark, folder))


def unlabeled_topic_articles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unlabeled_topic_articles(_tagged(spark, folder), _catalog(spark, folder))


def top_people_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_people_per_topic(_tagged(spark, folder), _catalog(spark, folder))


def person_monthly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.person_monthly_timeline(_tagged(spark, folder))


def topic_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.topic_share_by_month(_tagged(spark, folder), _catalog(spark, folder))


def section_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.section_topic_counts(_tagged(spark, folder), _catalog(spark, folder))


def topic_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.topic_month_change(_tagged(spark, folder), _catalog(spark, folder))


def person_topic_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.person_topic_affinity(_tagged(spark, folder), _catalog(spark, folder))


def person_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return reports.person_cooccurrence(_tagged(spark, folder))


def person_centrality(spark: SparkSession, folder: str) -> DataFrame:
    return network.person_centrality(_tagged(spark, folder))


def topic_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return bursts.topic_bursts(_tagged(spark, folder), _catalog(spark, folder))


# --- article table -----------------------------------------------------------

def limit_news_articles(spark: SparkSession, folder: str) -> DataFrame:
    return limit_articles(read_table(spark, folder, "news_articles"), 10)


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "news_articles"), "crt")


def _stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words")


def filter_business_articles(spark: SparkSession, folder: str) -> DataFrame:
    return articles_ops.filter_section(_articles(spark, folder), "business")


def clean_content(spark: SparkSession, folder: str) -> DataFrame:
    return articles_ops.clean_articles(_articles(spark, folder))


def dedupe_articles(spark: SparkSession, folder: str) -> DataFrame:
    return articles_ops.dedupe_articles(_articles(spark, folder))


def sql_view(spark: SparkSession, folder: str) -> DataFrame:
    return articles_ops.register_dataset(_articles(spark, folder), "dataset")


# --- text preparation --------------------------------------------------------

def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return tokens_ops.normalize_articles(_articles(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return tokens_ops.tokenize_articles(_articles(spark, folder))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return tokens_ops.remove_stopwords(_articles(spark, folder), _stop_words(spark, folder))


def prepare_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tokens_ops.prepare_tokens(_articles(spark, folder), _stop_words(spark, folder),
                                     materialize=True)


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    return tokens_ops.approx_distinct_terms(_articles(spark, folder))


def approx_article_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return tokens_ops.approx_article_length_quantiles(_articles(spark, folder))


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    tokens = tokens_ops.prepare_tokens(_articles(spark, folder), _stop_words(spark, folder))
    return vocabulary_ops.build_vocabulary(tokens)


def bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    tokens = tokens_ops.prepare_tokens(_articles(spark, folder), _stop_words(spark, folder),
                                       materialize=True)
    return vocabulary_ops.bag_of_words(tokens, vocabulary_ops.build_vocabulary(tokens))


def score_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return phrases_ops.score_phrases(tokens_ops.tokenize_articles(_articles(spark, folder)))


def _materialized_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenised articles written once to the shared folder: scoring and
    merging read them several times, and tokenising is the costly step."""
    ensure_checkpoint_dir(spark)
    return tokens_ops.tokenize_articles(_articles(spark, folder)).checkpoint(eager=True)


def merge_phrases(spark: SparkSession, folder: str) -> DataFrame:
    tokens = _materialized_tokens(spark, folder)
    return phrases_ops.merge_phrases(tokens, phrases_ops.score_phrases(tokens))


def merge_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    return phrases_ops.merge_rounds(_materialized_tokens(spark, folder), rounds=2)


def filter_content_words(spark: SparkSession, folder: str) -> DataFrame:
    tokens = tokens_ops.prepare_tokens(_articles(spark, folder), _stop_words(spark, folder))
    return lexicon_ops.filter_content_words(tokens.select("crt", "tokens"),
                                            read_table(spark, folder, "tag_lexicon"))


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    tokens = tokens_ops.prepare_tokens(_articles(spark, folder), _stop_words(spark, folder))
    return lexicon_ops.lemmatize(tokens.select("crt", "tokens"),
                                 read_table(spark, folder, "tag_lexicon"),
                                 read_table(spark, folder, "lemma_lexicon"))


# --- archive, CSV and stores ------------------------------------------------

def _day_files(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "day_files"), "file_path")


def flatten_articles(spark: SparkSession, folder: str) -> DataFrame:
    return archive.flatten_articles(_day_files(spark, folder))


def archive_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    return archive.bad_files(_day_files(spark, folder))


def archive_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return archive.archive_gaps(_day_files(spark, folder))


def archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the day files, write the article table and a quarantine list of
    skipped files next to it, and return the stored articles."""
    return archive.store_articles(_day_files(spark, folder), fresh_path(spark, "archive"))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    return archive.union_batches(_articles(spark, folder),
                                 archive.ingest_articles(_day_files(spark, folder)))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the article table as a header CSV folder and read it back."""
    out = fresh_path(spark, "articles-csv")
    csv.write_articles_csv(_articles(spark, folder), out)
    return csv.read_articles_csv_typed(spark, out)


def enriched_store(spark: SparkSession, folder: str) -> DataFrame:
    return stores.write_enriched(_tagged(spark, folder), work_path(spark, "enriched_store"))


def topics_store(spark: SparkSession, folder: str) -> DataFrame:
    return stores.write_topics(_catalog(spark, folder), work_path(spark, "topics_store"))


def enriched_store_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge tagged articles, one batch per day of stored_at, into the store at ``store``.

    Days that the store has recorded are skipped, so a scheduled run merges
    only what is new; a backlog of several days is merged in one pass, in which
    the latest day wins. Without ``store`` a new one is filled.
    """
    tagged = _tagged(spark, folder)
    path = store or fresh_path(spark, "enriched-merge")
    # a time without a zone is already UTC
    zoned = isinstance(tagged.schema["stored_at"].dataType, T.TimestampType)
    day = utc_day(F.col("stored_at")) if zoned else F.to_date("stored_at")
    stores.merge_enriched(tagged.withColumn("batch", day), path)
    return stores.read_enriched(spark, path, stores.with_month(tagged).schema)


# --- entities ------------------------------------------------------------------

def _gazetteer(spark: SparkSession, folder: str) -> entities.Gazetteer:
    return entities.Gazetteer(read_table(spark, folder, "gazetteer"))


def entity_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return entities.entity_mentions(_articles(spark, folder), _gazetteer(spark, folder))


def distinct_persons(spark: SparkSession, folder: str) -> DataFrame:
    return entities.distinct_persons(_articles(spark, folder), _gazetteer(spark, folder))


def person_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return entities.person_aliases(_articles(spark, folder), _gazetteer(spark, folder))


def candidate_names(spark: SparkSession, folder: str) -> DataFrame:
    return candidates.candidate_names(_articles(spark, folder), _gazetteer(spark, folder))


def found_people(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of all names, listed or not; each article's people go to a new table in the shared folder."""
    articles, gazetteer = _articles(spark, folder), _gazetteer(spark, folder)
    path = fresh_path(spark, "found-people")
    people.found_people(articles, gazetteer).write.parquet(path + "/names")
    found = spark.read.parquet(path + "/names")
    people.people_of_articles(articles, gazetteer, found).write.parquet(path + "/articles")
    return found


def add_persons(spark: SparkSession, folder: str) -> DataFrame:
    return entities.add_persons(_articles(spark, folder), _gazetteer(spark, folder))


# --- topic models ---------------------------------------------------------------

def _mixtures(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "topic_mixtures"), "crt")


def dominant_topic(spark: SparkSession, folder: str) -> DataFrame:
    return topics.dominant_topics(_mixtures(spark, folder))


def mixture_audit(spark: SparkSession, folder: str) -> DataFrame:
    return topics.mixture_audit(_mixtures(spark, folder))


def describe_topics(spark: SparkSession, folder: str) -> DataFrame:
    return topics.describe_topics(_catalog(spark, folder))


def topic_coherence(spark: SparkSession, folder: str) -> DataFrame:
    toks = tokens_ops.prepare_tokens(_articles(spark, folder), _stop_words(spark, folder))
    return topics.topic_coherence(toks, _catalog(spark, folder))


def fit_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 30-topic model, store it with its vocabulary, return its topics."""
    topic_fit = enrich.fit(_articles(spark, folder), _stop_words(spark, folder))
    topic_fit.model.save(fresh_path(spark, "topic-model"))
    return topic_fit.model.topics().select("topic_id", "terms", "weights")


def topic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    topic_fit = enrich.fit(_articles(spark, folder), _stop_words(spark, folder))
    return topic_fit.model.mixtures(topic_fit.tokens)


def add_topics(spark: SparkSession, folder: str) -> DataFrame:
    articles = _articles(spark, folder)
    return enrich.add_topics(articles, enrich.fit(articles, _stop_words(spark, folder)))


def per_word_topics(spark: SparkSession, folder: str) -> DataFrame:
    topic_fit = enrich.fit(_articles(spark, folder), _stop_words(spark, folder))
    mixtures = topic_fit.model.mixtures(topic_fit.tokens)
    return topics.per_word_topics(topic_fit.model, topic_fit.tokens, mixtures)


def enrich_articles(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_articles(_articles(spark, folder), _stop_words(spark, folder),
                                  read_table(spark, folder, "gazetteer"),
                                  fresh_path(spark, "enriched"))


def text_to_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.text_to_top_topics(_articles(spark, folder), _stop_words(spark, folder))


def phrase_lemma_topics(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.phrase_lemma_topics(_articles(spark, folder), _stop_words(spark, folder), read_table(spark, folder, "tag_lexicon"),
                                      read_table(spark, folder, "lemma_lexicon"), fresh_path(spark, "phrase-topics"))


def topic_drift(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.topic_drift(_articles(spark, folder), _stop_words(spark, folder), fresh_path(spark, "topic-drift"))


def topic_count_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.topic_count_comparison(_articles(spark, folder), _stop_words(spark, folder))


def topic_reading_list(spark: SparkSession, folder: str) -> DataFrame:
    return reading.topic_reading_list(_articles(spark, folder), _stop_words(spark, folder), _catalog(spark, folder))


def score_new_articles(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Topics of the latest tenth of the articles, from the model stored at ``model``.

    Without ``model``, one is first fitted on the earlier articles and stored.
    """
    articles, stop_words = _articles(spark, folder), _stop_words(spark, folder)
    latest = F.col("crt") > F.lit(articles.select(F.percentile_approx("crt", 0.9)).first()[0])
    path = model or fresh_path(spark, "topic-model")
    if model is None:
        enrich.fit(articles.where(~latest), stop_words).model.save(path)
    # the latest articles may all lie in the last few splits of the table
    arrived = articles.where(latest).repartition(spark.sparkContext.defaultParallelism, "crt")
    return enrich.score_new_articles(arrived, stop_words, path)


# --- approximate and related-article queries -------------------------------------

def approx_distinct_people(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_people(_tagged(spark, folder))


def approx_distinct_people_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_people_by_month(_tagged(spark, folder))


def approx_top_people(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.frequent_people(_tagged(spark, folder), 0.01)


def similar_articles(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_articles(_mixtures(spark, folder))


def news_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    return suite.news_report_suite(_day_files(spark, folder), _stop_words(spark, folder),
                                   read_table(spark, folder, "gazetteer"),
                                   fresh_path(spark, "report-suite"))
