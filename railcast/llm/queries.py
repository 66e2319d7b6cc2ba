"""Predefined corpus jobs with production settings. Each job is a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower

from railcast.llm import pii_patterns, secret_scan
from railcast.llm.exact_dedup import find_duplicate_groups
from railcast.llm.extraction import extract_main_text
from railcast.llm.mixing import Mixture, count_copies
from railcast.llm.near_dedup import find_near_duplicate_groups
from railcast.llm.neighbours import find_nearest_neighbours
from railcast.llm.packing import tokenize_and_chunk, pack_chunks
from railcast.llm.pii import find_pii
from railcast.llm.quality import fit_quality_model, score_quality
from railcast.llm.rule_ensemble import RuleEnsemble
from railcast.llm.spans import build_audit_report
from railcast.llm.token_counts import count_tokens
from railcast.llm.tokenizer import BroadcastTokenizer
from railcast.storage.scratch import create_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
EOS_TOKEN_ID = 2

COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2_048

QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_repeats=2)

NUM_FOLDS = 5
MIN_QUALITY = 0.3


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each crawled page and its length in code points."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours, by inner product, of each row whose ID is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter(col("vec_id") % QUERY_STRIDE == 0),
        NUM_NEIGHBOURS,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the pattern matches."""
    return build_audit_report(
        find_pii(read_table(spark, data_dir, "documents")), pii_patterns.PATTERN_KINDS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, and the target for its source."""
    copies_df = count_copies(read_table(spark, data_dir, "documents"), MIXTURE)
    return copies_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens. Without a persistent ``cache_dir``, the cache starts empty."""
    tokenizer = BroadcastTokenizer.load(spark, COUNTING_TOKENIZER)
    cache_dir = cache_dir or create_scratch_folder(spark, "token-counts")
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer, cache_dir
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out for evaluation."""
    scores_df = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scores_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    groups_df = find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its cluster, linked by 75% overlap in five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the pattern matches."""
    return build_audit_report(
        secret_scan.find_secrets(read_table(spark, data_dir, "documents")),
        secret_scan.PATTERN_KINDS,
    )


JOBS = (
    main_texts,
    packed_sequences,
    similar_embeddings,
    personal_data,
    source_mix,
    token_counts,
    quality_scores,
    exact_duplicates,
    near_duplicates,
    leaked_secrets,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier, excluding held-out labels."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels_df)


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed position of each chunk of ``docs``. A checksum replaces token IDs to avoid shuffling them."""
    tokenizer = BroadcastTokenizer.load(docs.sparkSession, PACKING_TOKENIZER)
    chunks_df = tokenize_and_chunk(docs, tokenizer, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
