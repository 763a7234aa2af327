"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage; the
data directory ``sf_dir`` supplies the labels and the benchmark. All stages but the last preserve
the document schema and return one row per ``doc_id``, selected as in ``deduplicate_by_key``. The
first stage drops null and blank texts. An empty corpus passes through all stages and produces no
sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.functions.text import quote_name
from cabcart.llm import packing
from cabcart.llm.decontamination import find_contamination
from cabcart.llm.documents import deduplicate_by_key, exclude_documents
from cabcart.llm.near_dedup import near_duplicate_groups
from cabcart.llm.queries import (
    BYTE_TOKENIZER,
    END_ID,
    GOOD_SCORE,
    SEQUENCE_TOKENS,
    quality_model,
)
from cabcart.llm.substring_dedup import remove_duplicate_passages
from cabcart.llm.tokens import TextEncoder
from cabcart.sources.tables import read_table
from cabcart.workspace import ScratchDir, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    return deduplicate_by_key(docs).filter(model.score(spark) >= GOOD_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(docs, near_duplicate_groups(docs).filter(~F.col("kept")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each duplicate passage, and drop documents left blank."""
    columns = [quote_name(name) for name in docs.columns]
    metadata = F.struct(*columns).dropFields("text")
    cleaned = remove_duplicate_passages(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    is_modified = F.col("removed_bytes") > 0
    row = F.col("row")
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(row["n_chars"])
        )
    filtered = cleaned.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered.withColumn("row", row).select("row.*", "text").select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    encoder = TextEncoder.load(BYTE_TOKENIZER, end_id=END_ID)
    return packing.pack(
        packing.split_into_pieces(docs, encoder, SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with ScratchDir(spark, "corpus-pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
