"""Quality filtering of documents that are statistical outliers for their language and source.

Two fixed rules apply first: too few words, and too many words in repeated n-grams. Each document
that passes is converted to a feature vector and compared with a robust estimate of its group's
distribution. Everything uses the DataFrame API; no Python runs on the executors.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.llm.covariance import RobustCovariance, chi_square_quantile
from tallyport.llm.text import WORDS_EXPR, select_texts
from tallyport.operators.joins import look_up
from tallyport.session import checkpointed

REPEAT_WINDOW = 8

# Variance-stabilising transforms: log for lengths, sqrt for rates and arcsine sqrt for proportions.
FEATURES = {
    "word_length": "ln(word_chars / n_words)",
    "symbol_rate": "sqrt(n_symbols / n_words)",
    "marked_share": "asin(sqrt(n_marked / word_chars))",
    "dup_line_share": "asin(sqrt(n_dup_lines / n_lines))",
    "repeat_share": "asin(sqrt(n_repeat_words / n_words))",
    "richness": "log1p(n_distinct_words) / log1p(n_words)",
}
# Standard deviation floors: this much variation is normal in any prose, however uniform the source.
MIN_STDDEVS = {
    "word_length": 0.08,
    "symbol_rate": 0.07,
    "marked_share": 0.1,
    "dup_line_share": 0.2,
    "repeat_share": 0.2,
    "richness": 0.03,
}

# Grouping keys of a document's pools: its language and source, its language, and the whole corpus.
_POOL_KEYS = "array(to_json(array(lang, source)), to_json(array(lang)), '[]')"
_ROW_HASH = "xxhash64(coalesce(text, ''), to_json(array(string(lang), string(source))))"


def compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with counts over the full text.

    ``n_marked`` counts uppercase letters, digits and punctuation. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated
    8-gram. N-grams are compared as strings only in documents where two of their hashes match.
    """

    def map_ngrams(column: str, template: str) -> str:
        items = ", ".join(f"{column}[i + {offset}]" for offset in range(REPEAT_WINDOW))
        return f"transform(sequence(0, size({column}) - {REPEAT_WINDOW}), i -> {template.format(items)})"

    ngram_hashes = map_ngrams("codes", "xxhash64({})")
    ngram_phrases = map_ngrams(
        "words", "struct(concat_ws(' ', {}) AS phrase, i AS start)"
    )
    is_duplicate = (
        "w.phrase IN (get(windows, k - 1).phrase, get(windows, k + 1).phrase)"
    )
    newly_covered = f"least({REPEAT_WINDOW}, get(starts, k + 1) - start)"
    # Each array is referenced at least twice by the next projection. This stops the optimiser from
    # inlining it into a lambda, where it would be recomputed for every element.
    return (
        texts.selectExpr(
            "*",
            f"{WORDS_EXPR} AS words",
            r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]') AS lines",
        )
        .selectExpr("*", "transform(words, word -> xxhash64(word)) AS codes")
        .selectExpr(
            "*",
            f"""CASE WHEN size(codes) <= {REPEAT_WINDOW} THEN array()
                WHEN size(array_distinct({ngram_hashes})) > size(codes) - {REPEAT_WINDOW} THEN array()
                ELSE sort_array({ngram_phrases}) END AS windows""",
        )
        .selectExpr(
            "*",
            f"sort_array(filter(windows, (w, k) -> {is_duplicate}).start) AS starts",
        )
        .select(
            *[column for column in texts.columns if column != "text"],
            *named_columns(
                n_words="bigint(size(words))",
                word_chars="bigint(length(concat_ws('', words)))",
                n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
                n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
                n_repeat_words=f"aggregate(transform(starts, (start, k) -> {newly_covered}),"
                " 0L, (total, more) -> total + more)",
                n_lines="bigint(size(lines))",
                n_distinct_words="bigint(size(array_distinct(codes)))",
                n_marked=r"bigint(regexp_count(text, r'[^a-z\s\p{Ll}\p{Lo}\p{M}]'))",
            ),
        )
    )


def evaluate_quality(
    documents: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    confidence: float = 0.9999,
    shrinkage_size: float = 15,
    min_stddevs: Mapping[str, float] = MIN_STDDEVS,
) -> DataFrame:
    """Return each row's statistics along with ``base_failed``, ``pool``, ``distance`` and ``kept``.

    A document is kept if it passes the fixed rules and its Mahalanobis distance is within the
    ``confidence`` quantile for normally distributed data. Empty texts always fail the rules.

    A separate estimate is fitted for each language and source, treating null as an ordinary value.
    Small samples are unreliable, so it is shrunk towards the language's estimate, and that towards
    the corpus's: a pool of ``n`` distinct vectors has weight ``n**2 / (n**2 + shrinkage_size**2)``.
    Duplicate rows are each evaluated, but vectors are deduplicated before fitting so that mass
    duplicates cannot skew the estimate. Points tied in distance at the boundary of the fitted
    subset share the remaining weight.
    """
    estimator = RobustCovariance(min_stddevs)
    cutoff = chi_square_quantile(confidence, len(min_stddevs)) ** 0.5
    is_repetitive = f"100 * n_repeat_words > {max_repeat_percent} * n_words"
    fails_rules = f"n_words < {max(min_words, 1)} OR {is_repetitive}"
    texts = select_texts(
        documents,
        "string(lang) AS lang",
        "string(source) AS source",
        f"{_ROW_HASH} AS row_hash",
    )
    with Scratch(documents.sparkSession) as scratch:
        stats = scratch.keep(compute_text_statistics(texts)).selectExpr(
            "*", f"{fails_rules} AS base_failed"
        )
        scratch.size_for(stats.count())
        vectors = stats.selectExpr(
            "*",
            f"{_POOL_KEYS} AS pools",
            *[
                f"IF(base_failed, NULL, {FEATURES[name]}) AS {name}"
                for name in min_stddevs
            ],
        )
        points = scratch.keep(
            vectors.filter("NOT base_failed").select("pools", *min_stddevs).distinct()
        )
        models = estimator.fit(
            points.selectExpr("explode(pools) AS pool", *min_stddevs), scratch
        )
        shrunk_models = estimator.blend(
            _pool_weights(points, shrinkage_size).join(models, "pool"), "pools"
        )
        joined = vectors.join(scratch.keep(shrunk_models), "pools", "left")
        return checkpointed(
            estimator.distances(joined).selectExpr(
                *stats.columns,
                "pools[0] AS pool",
                "distance",
                f"(distance <= {cutoff}) IS TRUE AS kept",
            )
        )


def keep_good_documents(documents: DataFrame, **settings) -> DataFrame:
    """Return the rows of ``documents`` that pass ``evaluate_quality``, with all their columns."""
    rejected = evaluate_quality(documents, **settings).filter("NOT kept")
    rejected_keys = rejected.selectExpr(
        "doc_id AS _rejected_id", "row_hash AS _rejected_hash"
    )
    join_condition = (F.col("doc_id") == rejected_keys[0]) & (
        F.expr(_ROW_HASH) == rejected_keys[1]
    )
    return documents.filter("doc_id IS NOT NULL").join(
        rejected_keys, join_condition, "left_anti"
    )


def _pool_weights(points: DataFrame, shrinkage_size: float) -> DataFrame:
    """Return the shrinkage ``weight`` of each ``pool`` per ``pools`` list; each list sums to 1."""
    pool_counts = (
        points.groupBy("pools")
        .count()
        .selectExpr("*", "posexplode(pools) AS (width, pool)")
    )
    credibility_expr = f"1 / (1 + pow({shrinkage_size} / sum(count), 2))"
    credibility_df = pool_counts.groupBy("pool").agg(
        *named_columns(trust=credibility_expr)
    )
    weights = "array(own, (1 - own) * language, (1 - own) * (1 - language))"
    return (
        look_up(pool_counts, credibility_df, ["pool"])
        .groupBy("pools")
        .agg(
            *named_columns(
                own="max(IF(width = 0, trust, 0))",
                language="max(IF(width = 1, trust, 0))",
            )
        )
        .selectExpr("pools", f"inline(arrays_zip(pools, {weights})) AS (pool, weight)")
    )
