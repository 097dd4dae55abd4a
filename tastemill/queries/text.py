"""Text analysis and topic modelling queries over the synopses of all stored titles, including deleted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import collocations, corpus
from tastemill.operators.topic_reports import TopicTerms
from tastemill.operators.topics import fit_topics
from tastemill.plans.topics import build_topics, weigh_new_titles
from tastemill.queries.inputs import read_catalog_with_tokenizer
from tastemill.sources.tables import read_tables
from tastemill.sources.warehouse import Warehouse

N_TOPICS = 3


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 5,000 most frequent words with their word cloud weights."""
    titles, tokenizer = read_catalog_with_tokenizer(spark, folder)
    return corpus.word_frequencies(titles, tokenizer.stop_words)


def word_cloud_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`word_frequencies`, but also rank bigram phrases and include their collocation scores."""
    titles, tokenizer = read_catalog_with_tokenizer(spark, folder)
    return collocations.words_and_phrases(titles, tokenizer.stop_words)


def synopsis_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bigram's count and collocation score, for tuning the phrase threshold."""
    titles, tokenizer = read_catalog_with_tokenizer(spark, folder)
    return (
        collocations.PairCounts.of(titles, tokenizer.stop_words)
        .scored()
        .select("term", "n", "score")
    )


def synopsis_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each title's synopsis into the cleaned token list used to train the topic model."""
    titles, tokenizer = read_catalog_with_tokenizer(spark, folder)
    return tokenizer.token_lists(titles)


def synopsis_bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term counts for each title's synopsis."""
    titles, tokenizer = read_catalog_with_tokenizer(spark, folder)
    return tokenizer.bag_of_words(titles)


def synopsis_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct term with its id, document frequency and total count."""
    return corpus.vocabulary(synopsis_bag_of_words(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 100 most frequent terms with a sketch, as candidates for extra stop words."""
    titles, tokenizer = read_catalog_with_tokenizer(spark, folder)
    return corpus.approx_top_terms(tokenizer.occurrences(titles))


def synopsis_topics_build(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three topics, publish their descriptions, and return the published table of per-title weights."""
    (titles, tokenizer), warehouse = read_catalog_with_tokenizer(
        spark, folder
    ), Warehouse.temporary(spark)
    build_topics(warehouse, titles, tokenizer.stop_words, n_topics=N_TOPICS)
    return warehouse["synopsis_topics"].read()


def learned_topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three topics and return each topic's prevalence and 30 most probable terms."""
    return _fit_topic_terms(spark, folder).leading_terms()


def learned_topic_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fitted topic's 30 most relevant terms, for three weightings of lift against probability."""
    return _fit_topic_terms(spark, folder).relevant_terms()


def topic_training_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three topics and return the history of the variational bound up to convergence."""
    model, _ = fit_topics(*read_catalog_with_tokenizer(spark, folder), N_TOPICS)
    return model.bounds_table()


def new_title_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Infer topic weights for the synopses of titles not yet stored, using a model fitted on the stored titles."""
    model, _ = fit_topics(*read_catalog_with_tokenizer(spark, folder), N_TOPICS)
    return weigh_new_titles(
        model, *read_tables(spark, folder, "synopsis_feed", "stored_catalog")
    )


def _fit_topic_terms(spark: SparkSession, folder: str) -> TopicTerms:
    return TopicTerms.from_model(
        *fit_topics(*read_catalog_with_tokenizer(spark, folder), N_TOPICS)
    )
