"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.llm import packing, token_counts, token_files, top_k, url_filter
from cabcart.llm.decontamination import find_contamination
from cabcart.llm.documents import select_texts
from cabcart.llm.lm_scoring import NgramModel
from cabcart.llm.minhash import MinHash
from cabcart.llm.near_dedup import near_duplicate_groups
from cabcart.llm.quality import QualityModel
from cabcart.llm.substring_dedup import remove_duplicate_passages
from cabcart.llm.tokens import TextEncoder
from cabcart.sources.tables import read_table, read_tables
from cabcart.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
GOOD_SCORE = 0.7

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with the removed spans."""
    return remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the rules matching its URL and that URL's aliases."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, r)) for r in URL_RULES)))
    )
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(pages, rules.toDF("verdict", "host", "path"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, percentiles and retention at each length."""
    documents = read_table(spark, data_dir, "documents")
    lengths = token_counts.token_lengths(documents, TextEncoder.load(BYTE_TOKENIZER))
    return token_counts.with_percentiles(token_counts.length_histogram(lengths))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    documents = read_table(spark, data_dir, "documents")
    encoder = TextEncoder.load(BYTE_TOKENIZER, end_id=END_ID)
    pieces = packing.split_into_pieces(documents, encoder, SEQUENCE_TOKENS)
    return packing.pack(_replace_ids_with_checksum(pieces), SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and alignment."""
    return find_contamination(*read_tables(spark, data_dir, "documents", "benchmark"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group, linking at 85% five-word shingle similarity."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(percent=85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = NgramModel.train(
        documents.filter(~held_out), new_scratch_path(spark, "ngram-model")
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector by integer inner product."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k.search(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def token_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back as a per-document manifest."""
    path = new_scratch_path(spark, "tokens")
    encoder = TextEncoder.load(WORD_TOKENIZER, end_id=END_ID)
    token_files.write_tokens(read_table(spark, data_dir, "documents"), encoder, path)
    return _replace_ids_with_checksum(token_files.read_tokens(spark, path))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the ``GOOD_SCORE`` threshold."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    score = quality_model(documents, labels).score(spark)
    return (
        select_texts(documents)
        .select("doc_id", _is_held_out(folds=4).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
    )


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the production classifier, holding out a quarter of the labels for evaluation."""
    return QualityModel.fit(documents, labels.filter(~_is_held_out(folds=4)))


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
