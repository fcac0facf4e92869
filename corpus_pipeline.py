"""Corpus pipeline: filter toxic text, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema. Documents with null or empty text pass all filters and
produce no token ids. Rows that share a document id are collapsed into one during deduplication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcadence.llm.decontamination import drop_contaminated
from adcadence.llm.jaccard_join import drop_near_duplicates
from adcadence.llm.secret_scan import redact_secrets
from adcadence.llm.sentence_pieces import encode_documents
from adcadence.llm.tables import is_held_out, read_corpus_table
from adcadence.llm.toxicity import drop_toxic, fit_toxicity
from adcadence.sources.scratch import IterationState


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled training set and drop the documents it flags."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, train_labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that the token ids decode to the original text."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", with_secrets_masked),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs = state.save(stage(spark, docs, sf_dir))
    return docs
