"""Entry points that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.llm.decontamination import find_contamination
from tallyport.llm.filter_audit import audit_filter_orders, count_failure_masks
from tallyport.llm.language_model import score_documents, train_language_model
from tallyport.llm.licenses import scan_licenses
from tallyport.llm.mixing import plan_curriculum
from tallyport.llm.neighbours import find_neighbours
from tallyport.llm.packing import Tokenizer, plan_batches
from tallyport.llm.quality import evaluate_quality
from tallyport.llm.repeats import remove_repeated_spans
from tallyport.llm.sharding import exact_duplicate_edges, shard_documents
from tallyport.llm.simhash import find_near_duplicate_groups
from tallyport.llm.toxicity import grade_toxicity, train_severity

# Weights at the start, middle and end of training, assigned to sources round-robin: one decays,
# one ramps up late and one warms up early. They integrate to 3, 1 and 2, and always sum to 6.
MIX_CONFIG = {
    "schedules": ((4.5, 3.0, 1.5), (0.25, 0.75, 2.25), (1.25, 2.25, 2.25)),
    "budget_ratio": 1.5,
    "max_epochs": 2.0,
}
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 1"
NUM_NEIGHBOURS = 10
NUM_SHARDS = 24
# Rejection rules: too short, too repetitive, too much uppercase, markup. Filter E drops duplicates.
FILTER_RULES = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
LABELLED_LOSSES = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first training position."""
    return (
        plan_curriculum(read_table(spark, data_dir), **MIX_CONFIG)
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * size(positions) AS taken",
            "source",
            "get(positions, 0) AS first_position",
            "positions",
        )
        .orderBy(F.expr("coalesce(first_position, 2)"), "doc_id")
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity from 0 (harmless) to 3.

    The labels are binary, so the toxic class is split by severity: the lower half maps to grade 1
    and the top 15% to grade 3.
    """
    documents = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = train_severity(
        documents, labels, grade_count=2, split_top_grade=(0.5, 0.85)
    )
    return grade_toxicity(documents, model)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on an 80% split."""
    documents = read_table(spark, data_dir)
    model = train_language_model(documents.filter(f"NOT ({IS_HELD_OUT})"))
    return score_documents(documents, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch and slot to each BPE token sequence in the corpus."""
    return plan_batches(read_table(spark, data_dir), Tokenizer(spark).count("text"))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the outlier filter."""
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
        "pool",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding self, of embeddings with ids divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), NUM_NEIGHBOURS
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(read_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated spans of 100+ bytes and hash the remaining bytes."""
    return remove_repeated_spans(
        read_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards, co-locating exact duplicates.

    Shards are balanced by bytes rather than hashed, so there is no resharding target and
    ``grown_shard`` is null.
    """
    documents = read_table(spark, data_dir).selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return shard_documents(
        documents, exact_duplicate_edges(documents), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what the five filters remove at each step of all 120 orderings."""
    documents = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    rules = list(FILTER_RULES.values())
    mask_counts = count_failure_masks(
        documents, rules, labels, LABELLED_LOSSES, drop_copies=True
    )
    return audit_filter_orders(mask_counts, [*FILTER_RULES, "E"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words in 10-grams shared with the benchmark, and the items matched."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(concat_ws(',', items), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    )
