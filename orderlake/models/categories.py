"""Predict product categories from product names.

The model is a decision list (Yarowsky, "Decision lists for lexical ambiguity resolution"): a name
is classified by its most predictive token. The model consists only of counts, so a leave-one-out
prediction for a labelled product subtracts one from them and needs no refitting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    upper,
    when,
)

from orderlake.operators.dedup import first_per_key, top_per_key
from orderlake.operators.joins import lookup_join
from orderlake.workspace import materialize

_UNLABELLED = ("Uncategorized", "")
_WORD = r"[\p{L}\p{N}]+"

# Appended to every name, so names with only unseen tokens fall back to the most frequent category.
_FALLBACK_TOKEN = ""


def suggest_categories(products: DataFrame) -> DataFrame:
    """Predict a `suggested_category` for each named product, with the rule's smoothed precision as `confidence`."""
    tokens = regexp_extract_all(lower(upper("product_name")), lit(_WORD), 0)
    named_products = products.filter(col("product_name") != "").select(
        "product_id",
        "category",
        when(~col("category").isin(*_UNLABELLED), col("category")).alias("label"),
        array_append(array_distinct(tokens), _FALLBACK_TOKEN).alias("words"),
    )
    named_products = materialize(named_products, "named_products")
    tokens_df = named_products.select(
        "product_id", "label", explode("words").alias("word")
    )

    counts = (
        tokens_df.filter(isnotnull("label"))
        .groupBy("word", col("label").alias("suggested_category"))
        .count()
    )
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    # Keep two categories per token: leaving one product out can promote the second to first, but never the third.
    rules = top_per_key(
        counts, ["word"], [desc("count"), "suggested_category"], 2, "rank"
    ).join(totals, "word")

    support = col("count") - col("label").eqNullSafe(col("suggested_category")).cast(
        "int"
    )
    coverage = col("total") - isnotnull("label").cast("int")
    matches = (
        lookup_join(tokens_df, rules, "word")
        .filter(support > 0)
        .withColumn("confidence", support / (coverage + 1))
    )
    best_matches = first_per_key(
        matches, ["product_id"], [desc("confidence"), "suggested_category"]
    )
    suggestions = best_matches.select("product_id", "suggested_category", "confidence")
    return named_products.select("product_id", "category").join(
        suggestions, "product_id", "left"
    )
