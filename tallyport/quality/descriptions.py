"""Fuzzy matching of descriptions to detect goods reported under a wrong or retired code."""

from pyspark.sql import DataFrame

from tallyport.functions.text import trim_to_null, split_words
from tallyport.operators.similarity import set_digest_expr, jaccard_similarity_join
from tallyport.session import checkpointed


def get_code_descriptions(lines: DataFrame, annual_totals: DataFrame) -> DataFrame:
    """Return all distinct ``reported_hs6`` and ``description`` pairs, including invalid codes."""
    monthly, annual = (
        df.selectExpr(
            f"{trim_to_null('hs6')} AS reported_hs6",
            f"{trim_to_null(desc_column)} AS description",
        )
        for df, desc_column in ((lines, "commodity_desc"), (annual_totals, "cmd_desc"))
    )
    return monthly.union(annual).filter("description IS NOT NULL").distinct()


def match_descriptions(
    descriptions: DataFrame, commodities: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Match each row from ``get_code_descriptions`` to every product with a similar name.

    ``similarity`` is the Jaccard similarity of the two word sets. ``same_product`` indicates
    whether the reported code is the product's current or bridged code. An unmatched description
    yields one row with null match columns.
    """
    descriptions = checkpointed(
        descriptions.selectExpr("*", f"{split_words('description')} AS items")
    )
    products = commodities.selectExpr(
        "hs6", "old_hs6", f"{split_words('name_en')} AS items"
    )
    matches = jaccard_similarity_join(descriptions, products, threshold).join(
        products.selectExpr(
            "hs6", "old_hs6", f"{set_digest_expr('items')} AS right_key"
        ),
        "right_key",
    )
    return (
        descriptions.selectExpr(
            "* EXCEPT (items)", f"{set_digest_expr('items')} AS left_key"
        )
        .join(matches, "left_key", "left")
        .selectExpr(
            "reported_hs6",
            "description",
            "hs6 AS matched_hs6",
            "similarity",
            "nvl2(hs6, (reported_hs6 IN (hs6, old_hs6)) IS TRUE, NULL) AS same_product",
        )
    )
