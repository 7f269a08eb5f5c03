"""Small synthetic corpora for tests."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """size shard slot position epoch row spans bytes kept kept_text words count fingerprint
    score grade token bucket turn copy before origin a b key pool part failed matches items
    _range""".split()

# Edge cases for tokenisation, case folding and byte counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\0",
    "Ünï ÜNÏ\xa0glued\x1cstill\x85one 🚢 中文",
    "A a\n\nA a\n \n \nA a\r\nA a",
    "#*$%&|<> " * 30,
    "é" * 300,
]


def generate_text(seed: int, num_words: int, prefix: str = "") -> str:
    """Generate synthetic sentences with roughly Zipfian word frequencies."""
    rng = Random(seed)

    def generate_word() -> str:
        word_rng = Random(int(20_000 ** rng.random()))
        letters = word_rng.choices("abcdefghiklmnoprstuw", k=word_rng.randrange(2, 9))
        return (
            prefix + "".join(letters) + rng.choices([" ", ", ", ".\n"], [30, 2, 1])[0]
        )

    return "".join(generate_word() for _ in range(num_words)).strip()


def make_corpus(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts or row dicts. ``doc_id`` defaults to the row index."""
    defaults = {"lang": "en", "source": "web"}
    records = [
        {
            "doc_id": index,
            **defaults,
            **(row if isinstance(row, dict) else {"text": row}),
        }
        for index, row in enumerate(rows)
    ]
    schema = pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
    )
    documents = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    return documents.withColumn("n_chars", F.length("text").cast("bigint")).repartition(
        partitions
    )


def make_edge_case_corpus(
    spark: SparkSession,
) -> tuple[DataFrame, dict[int, str | None]]:
    """Return an edge-case corpus and its texts by ID.

    Includes a very long text, conflicting column names, a duplicate row (ID 100) and a null ID.
    """
    texts = dict(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 3000) * 15])) | {
        100: generate_text(1, 60)
    }
    duplicate_row = {"doc_id": 100, "text": texts[100], "lang": None, "source": None}
    null_id_row = {"doc_id": None, "text": "x"}
    documents = make_corpus(
        spark, [*texts.values()][:-1] + [duplicate_row, duplicate_row, null_id_row]
    )
    return (
        documents.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS}),
        texts,
    )
