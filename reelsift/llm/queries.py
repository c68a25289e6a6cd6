"""Corpus jobs over the text tables of a data folder, each a function of (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.ball_codebooks import codebook_digest, compressed_vectors
from reelsift.llm.byte_pairs import token_digests
from reelsift.llm.domain_mixing import document_rates
from reelsift.llm.embedding_duplicates import similar_vectors
from reelsift.llm.jaccard_join import similar_texts
from reelsift.llm.lattice_model import score_texts
from reelsift.llm.neighbour_search import nearest_neighbours
from reelsift.llm.personal_data import personal_data_report
from reelsift.llm.quality_rules import judge_quality
from reelsift.llm.repeated_passages import passage_digests
from reelsift.llm.site_classifier import classify_quality
from reelsift.llm.stored import stored
from reelsift.llm.url_templates import judge_urls
from reelsift.llm.vectors import finite_vectors, fixed_point
from reelsift.llm.whitening import whitened_vectors
from reelsift.session import table_path

#: Hosts and paths whose pages are blocked or allowed whatever their templates say.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode its ids again: token counts and digests of both."""
    return token_digests(_documents(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and judge it by the limits of its language and source."""
    return judge_quality(_documents(spark, sf_dir))


def language_mix_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document should be repeated for flatter language shares."""
    return document_rates(_documents(spark, sf_dir), domain="lang")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return similar_texts(_documents(spark, sf_dir), width=3, percent=90)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data_report(_documents(spark, sf_dir))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a subword lattice model; one in seven is held out of its training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(_documents(spark, sf_dir), held_out)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(spark.read.parquet(table_path(sf_dir, "pages")), URL_RULES)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from every document the passages that documents with smaller ids hold."""
    return passage_digests(_documents(spark, sf_dir))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings whose cosine is 0.9 or more."""
    return similar_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")), least=0.9)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tell documents of low quality and toxic ones from the rest, by text, source and language."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    rejected = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected"))
    return classify_quality(_documents(spark, sf_dir), rejected)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    embeddings = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return nearest_neighbours(finite_vectors(embeddings), F.col("vec_id") % 20 == 0, k=20)


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compress embeddings to four bytes each, with the error of each one and of its label as a whole."""
    embeddings = spark.read.parquet(table_path(sf_dir, "embeddings"))
    vectors = finite_vectors(embeddings, "label").select("vec_id", "label", fixed_point(1024).alias("vector"))
    coded, codebooks = compressed_vectors(vectors)
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings on their first 16 principal components, whitened; ``deviation`` is null where a long can't hold it."""
    embeddings = spark.read.parquet(table_path(sf_dir, "embeddings"))
    vectors = finite_vectors(embeddings).select("vec_id", fixed_point(64, 1_000_000).alias("vector"))
    return whitened_vectors(vectors, components=16).withColumn("deviation", F.col("deviation").try_cast("long"))
