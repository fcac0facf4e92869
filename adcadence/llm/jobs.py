"""Jobs that run each corpus operator on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcadence.llm.decontamination import find_contamination
from adcadence.llm.embedding_dedup import embedding_near_duplicates
from adcadence.llm.jaccard_join import jaccard_join
from adcadence.llm.language_id import fit_language_model
from adcadence.llm.secret_scan import BASE_KINDS, scan_secrets
from adcadence.llm.sentence_pieces import encode_documents
from adcadence.llm.substring_dedup import remove_repeated_passages
from adcadence.llm.tables import is_held_out, read_corpus_table
from adcadence.llm.toxicity import THRESHOLD, fit_toxicity
from adcadence.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from adcadence.llm.warc import read_urls, write_archive
from adcadence.sources.scratch import create_scratch_folder

# Default URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.9, marking one per cluster as kept."""
    return embedding_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, with a digest of the base findings for audits.

    Each document is treated as a repository, and its source as the repository owner.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in BASE_KINDS),
        F.sha2(format_findings(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
        *(count_findings("verdict", verdict) for verdict in ("live", "example")),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = docs.select("doc_id", is_held_out(), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict every document's language and spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = (
        fit_language_model(docs.filter(~is_held_out())).identify("text").alias("found")
    )
    return docs.select("doc_id", is_held_out(), prediction).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model, and check parity and decoding."""
    return encode_documents(read_corpus_table(spark, data_dir, "documents"), model_path)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read each back and return its record metadata.

    Without ``out_dir`` the archive is written to scratch space and lasts as long as the session.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = out_dir or create_scratch_folder(spark).path
    write_archive(pages, archive_dir)
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    captures = read_urls(pages, archive_dir)
    return captures.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matching items and their spans."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.size(F.array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        "overlaps",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages from each document if they occur earlier in the corpus."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    zero = F.lit(0).cast("long")
    num_bytes = F.aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        (num_bytes > 0).alias("has_repeats"),
        num_bytes.alias("removed_bytes"),
        "removed",
        "text",
    )
