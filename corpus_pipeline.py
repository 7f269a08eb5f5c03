"""Pipeline from raw documents to training batches: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns.

Every stage drops rows with a null id, treats null text as empty, processes long texts without
truncation and returns an empty result for empty input. Extra columns are passed through
unchanged, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.llm.mixing import sort_in_training_order, plan_curriculum
from tallyport.llm.packing import Tokenizer, plan_batches
from tallyport.llm.quality import keep_good_documents
from tallyport.llm.queries import MIX_CONFIG, read_table
from tallyport.llm.repeats import remove_repeated_spans
from tallyport.llm.simhash import drop_near_duplicate_documents
from tallyport.session import checkpointed

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Sort expressions that reproduce the physical row order of a Parquet directory.
FILE_ORDER = (
    "input_file_name()",
    "input_file_block_start()",
    "monotonically_increasing_id()",
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Duplicate rows, and rows that tie on all statistics, are kept or dropped together.
    """
    return _apply_with_extra_columns(docs, keep_good_documents)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Identical rows count as duplicates, as do all texts that contain no words.
    """
    return drop_near_duplicate_documents(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen text spans and drop documents whose entire text is removed.

    Texts that were already empty are kept. Duplicate rows are reduced to one.
    """

    def deduplicate_spans(df: DataFrame) -> DataFrame:
        updated_columns = {
            "text": F.col("kept_text"),
            "n_chars": F.length("kept_text").cast("bigint"),
        }
        return (
            remove_repeated_spans(df)
            .filter(
                "NOT exists(spans, span -> span.stop - span.start = octet_length(text))"
            )
            .withColumns(updated_columns)
        )

    return _apply_with_extra_columns(docs, deduplicate_spans)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix, in curriculum order, keeping their original ids.

    Ties are broken by ascending id. Duplicate rows are sampled together, and texts that contain
    no words are never sampled.
    """
    return _apply_with_extra_columns(
        docs, lambda df: sort_in_training_order(df, plan_curriculum(df, **MIX_CONFIG))
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a batch, preserving file order within each length bucket.

    Duplicate rows are packed separately. A long text is split into several sequences, and an
    empty text is packed as just its end-of-text token.
    """
    return plan_batches(docs, Tokenizer(spark).count("text"), order=FILE_ORDER)


def _apply_with_extra_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with extra columns temporarily renamed to avoid name collisions."""
    safe_names = [
        name if name in DOCUMENT_COLUMNS else f"_extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*safe_names)).select(safe_names).toDF(*docs.columns)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return checkpointed(docs)
