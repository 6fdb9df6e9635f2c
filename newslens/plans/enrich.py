"""Enrichment: tag every article with its dominant topic and the people it names.

prepare tokens (checkpointed once) → vocabulary → bag-of-words vectors → LDA fit →
mixtures → dominant topic; persons come from the gazetteer row by row. The
model, its vocabulary, the topic table and the enriched articles are stored
together, because topic ids only mean something within one fit.

Tokens are words, or, with the full preparation, phrases and lemmas of content words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.mixtures import dominant_topic
from newslens.functions.text import drop_words, tokenize
from newslens.operators import entities, lexicon, phrases, reports, tokens, topics, vocabulary
from newslens.session import ensure_checkpoint_dir
from newslens.sources import stores

COMPARED_SIZES = (10, 20, 30, 40, 50)


@dataclass
class TopicFit:
    """A fitted model with the tokens it was fitted on; ``stop_words`` is None for phrases and lemmas."""

    tokens: DataFrame
    vocabulary: DataFrame
    model: topics.TopicModel
    stop_words: list[str] | None


def phrase_lemma_tokens(articles: DataFrame, stop_words: DataFrame, tags: DataFrame,
                        lemmas: DataFrame) -> DataFrame:
    """(crt, tokens): collocations joined to one token each, stop words and words that carry no
    content dropped, the rest replaced by their lemmas. Null content has null tokens."""
    ensure_checkpoint_dir(articles.sparkSession)
    words = tokens.tokenize_articles(articles).checkpoint()
    # written out, or the optimizer would merge phrases again for each step that follows
    merged = phrases.merge_phrases(words.where(F.col("tokens").isNotNull()), phrases.score_phrases(words)).checkpoint()
    kept = merged.select("crt", drop_words(F.col("tokens"), tokens.collect_words(stop_words)).alias("tokens"))
    written = lexicon.lemmatize(kept, tags, lemmas)
    without = words.where(F.col("tokens").isNull())
    return written.unionByName(without).checkpoint()


def fit(articles: DataFrame, stop_words: DataFrame, k: int = topics.K,
        max_terms: int = vocabulary.DEFAULT_MAX_TERMS, seed: int = topics.SEED,
        passes: float = topics.PASSES, subsampling_rate: float = 1.0,
        tags: DataFrame | None = None, lemmas: DataFrame | None = None) -> TopicFit:
    """Prepare tokens once and fit the topic model on all articles.

    With ``tags`` and ``lemmas`` (word classes and base forms by token) the model is one of
    phrases and lemmas, else one of words.
    """
    stop = None
    if tags is not None and lemmas is not None:
        toks = phrase_lemma_tokens(articles, stop_words, tags, lemmas)
    else:
        toks = tokens.prepare_tokens(articles, stop_words, materialize=True)
        stop = tokens.collect_words(stop_words)
    vocab = vocabulary.build_vocabulary(toks, max_terms)
    known = toks.where(F.col("tokens").isNotNull())
    model = topics.fit_topic_model(known, vocab, k=k, seed=seed, passes=passes,
                                   subsampling_rate=subsampling_rate)
    return TopicFit(toks, model.vocabulary, model, stop)


def with_topics(rows: DataFrame, model: topics.TopicModel) -> DataFrame:
    """Rows with a list of ``tokens``, and the dominant topic of their mixture."""
    return model.with_mixtures(rows).withColumn("topic", dominant_topic(F.col("mixture"))).drop("mixture")


def add_topics(articles: DataFrame, topic_fit: TopicFit) -> DataFrame:
    """Every article with the dominant topic of its mixture, null when it has
    no content or no vocabulary token.

    A model of words scores each article where it is, so texts are not shuffled;
    phrases depend on the whole corpus, so their topics are joined by crt.
    """
    if topic_fit.stop_words is None:
        found = with_topics(topic_fit.tokens, topic_fit.model).select("crt", "topic")
        return articles.join(found, "crt", "left")
    words = drop_words(tokenize(F.col("content")), topic_fit.stop_words)
    return with_topics(articles.withColumn("tokens", words), topic_fit.model).select(*articles.columns, "topic")


def topic_table(topic_fit: TopicFit, top: int = topics.TOP_TERMS) -> DataFrame:
    """topic_id, terms, weights and a generated label for each fitted topic."""
    return topic_fit.model.topics(top).withColumn(
        "label", F.concat(F.lit("topic_"), F.col("topic_id").cast("string")))


def enrich_articles(articles: DataFrame, stop_words: DataFrame, gazetteer: DataFrame,
                    store: str, **fit_options) -> DataFrame:
    """Tag, store and return the enriched articles.

    Writes ``<store>/articles`` (partitioned by month), ``<store>/topics`` and
    ``<store>/model`` with its vocabulary, all from the same fit.
    """
    topic_fit = fit(articles, stop_words, **fit_options)
    gaz = entities.Gazetteer(gazetteer)
    enriched = entities.add_persons(add_topics(articles, topic_fit), gaz)
    topic_fit.model.save(store)
    stores.write_topics(topic_table(topic_fit), f"{store}/topics")
    stored = stores.write_enriched(enriched, f"{store}/articles")
    return stored.drop(stores.MONTH)


def text_to_top_topics(articles: DataFrame, stop_words: DataFrame, k_top: int = 10,
                       **fit_options) -> DataFrame:
    """The k most covered topics, fitted from raw article text."""
    topic_fit = fit(articles, stop_words, **fit_options)
    tagged = with_topics(topic_fit.tokens.select("tokens"), topic_fit.model)
    return reports.top_topics(tagged, topic_table(topic_fit), k=k_top)


def phrase_lemma_topics(articles: DataFrame, stop_words: DataFrame, tags: DataFrame, lemmas: DataFrame,
                        store: str, **fit_options) -> DataFrame:
    """(crt, tokens, topic, terms) from a model of phrases and lemmas, stored with its topic table."""
    topic_fit = fit(articles, stop_words, tags=tags, lemmas=lemmas, **fit_options)
    topic_fit.model.save(store)
    table = stores.write_topics(topic_table(topic_fit), f"{store}/topics")
    tagged = with_topics(topic_fit.tokens.select("crt", "tokens"), topic_fit.model)
    return (tagged.join(table.select(F.col("topic_id").alias("topic"), "terms"), "topic", "left")
            .select("crt", "tokens", "topic", "terms"))


def topic_drift(articles: DataFrame, stop_words: DataFrame, store: str,
                seeds: tuple[int, int] = (topics.SEED, topics.SEED + 1)) -> DataFrame:
    """How the topics' shares move between two fits that differ by their seed alone.

    Writes the topic table of each fit, with the shares, to ``<store>/seed=<seed>``.
    """
    first = fit(articles, stop_words, seed=seeds[0])
    second = topics.fit_topic_model(first.tokens, first.vocabulary, seed=seeds[1])
    tables = [stores.write_topics(model.topics().join(topics.topic_shares(first.tokens, model), "topic_id"), f"{store}/seed={seed}")
              for seed, model in zip(seeds, (first.model, second))]
    return topics.match_topics(*tables)


def topic_count_comparison(articles: DataFrame, stop_words: DataFrame, sizes: tuple[int, ...] = COMPARED_SIZES) -> DataFrame:
    """The topics of models of several sizes with their coherence; ``best`` marks the most coherent size.

    All models are fitted on one table of tokens, and all topics are scored in one pass over it.
    """
    toks = tokens.prepare_tokens(articles, stop_words, materialize=True)
    vocab = vocabulary.build_vocabulary(toks)
    models = topics.fit_topic_models(toks, vocab, sizes)
    tables = [model.topics().select(F.lit(model.k).alias("k"), "topic_id", "terms") for model in models]
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table)
    found = found.checkpoint()
    key = F.struct("k", "topic_id").alias("topic_id")
    ranked = found.select(key, F.posexplode("terms").alias("place", "term")).select("topic_id", (F.col("place") + 1).alias("rank"), "term")
    scored = topics.term_coherence(toks, ranked).select("topic_id.*", "coherence")
    # one row per topic of the compared models
    mean = F.avg("coherence").over(Window.partitionBy("k"))
    means = found.join(scored, ["k", "topic_id"]).withColumn("mean_coherence", mean).checkpoint()
    best = means.select(F.max_by("k", F.struct("mean_coherence", -F.col("k")))).first()[0]
    return means.select("k", "topic_id", "terms", "coherence", "mean_coherence", (F.col("k") == best).alias("best"))


def score_new_articles(articles: DataFrame, stop_words: DataFrame, model_path: str) -> DataFrame:
    """Assign topics to arriving articles with a stored model, without refitting."""
    spark = articles.sparkSession
    model = topics.TopicModel.load(spark, model_path)
    words = drop_words(tokenize(F.col("content")), tokens.collect_words(stop_words))
    return model.with_mixtures(articles.select("crt", words.alias("tokens"))).select(
        "crt", F.when(F.col("tokens").isNotNull(), F.col("mixture")).alias("mixture"), dominant_topic(F.col("mixture")).alias("topic"))
