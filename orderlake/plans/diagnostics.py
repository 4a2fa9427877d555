"""Reports on raw data quality issues and their impact, to help fix them at the source."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    spark_partition_id,
    split,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructField

from orderlake.functions.conditions import first_matching_label
from orderlake.functions.draws import RandomColumnGenerator
from orderlake.functions.money import line_cents, ratio, sum_amount
from orderlake.functions.numbers import DECIMAL_NUMBER, WHOLE_NUMBER
from orderlake.functions.text import is_blank, or_default
from orderlake.operators.dedup import first_per_key, flag_possible_duplicates
from orderlake.operators.joins import lookup_join
from orderlake.operators.reshape import union_labelled
from orderlake.plans import cleaning
from orderlake.plans.sales import additive_measures
from orderlake.schemas import KEYS, MONEY, RAW_SCHEMAS, SOURCE_TABLES, TEXT
from orderlake.workspace import materialize

# Matches one field and its trailing comma. The field is either quoted, with backslash escapes, or unquoted.
_CSV_FIELD = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'
_INTEGER_PATTERN = rf'\A("?){WHOLE_NUMBER}\1\z'
_DECIMAL_PATTERN = rf'\A("?){DECIMAL_NUMBER}\1\z'

_SKETCH_MERGE_BUCKETS = 256


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the landed lines that a permissive CSV read would corrupt, with a `reason` and any `bad_column`."""
    table = col("table_name")
    text = col("line_text")
    fields = when(
        text.contains('"'),
        regexp_extract_all(concat(text, lit(",")), lit(_CSV_FIELD), 1),
    )
    expected_fields = coalesce(
        *(when(table == name, len(schema)) for name, schema in RAW_SCHEMAS.items())
    )
    structure_error = first_matching_label(
        {
            "unknown_table": ~table.isin(*SOURCE_TABLES),
            "blank": is_blank(text),
            "too_few_fields": size("fields") < expected_fields,
            "too_many_fields": size("fields") > expected_fields,
        }
    )
    invalid_column = coalesce(
        *(
            when(table == name, _first_invalid_numeric_column(name))
            for name in SOURCE_TABLES
        )
    )
    # Exploding a single-element array stops the optimizer from re-evaluating the split for every check.
    return (
        lines.withColumn("fields", explode(array(fields.otherwise(split(text, ",")))))
        .withColumn("reason", structure_error)
        .withColumn("bad_column", when(isnull("reason"), invalid_column))
        .filter(isnotnull("reason") | isnotnull("bad_column"))
        .withColumn("reason", or_default("reason", "bad_number"))
        .select(
            "line_id", "table_name", "file_name", "line_text", "reason", "bad_column"
        )
    )


def _first_invalid_numeric_column(table: str) -> Column:
    def is_invalid(value: Column, field: StructField) -> Column:
        if field.dataType == MONEY:
            is_valid = value.rlike(_DECIMAL_PATTERN)
        else:
            is_valid = (
                value.rlike(_INTEGER_PATTERN)
                & btrim(value, lit('"')).try_cast(field.dataType).isNotNull()
            )
        return ~value.isin("", '""') & ~is_valid

    numeric_fields = [
        (i, field)
        for i, field in enumerate(RAW_SCHEMAS[table])
        if field.dataType != TEXT
    ]
    return first_matching_label(
        {field.name: is_invalid(get("fields", i), field) for i, field in numeric_fields}
    )


def count_duplicate_lines_by_file(lines: DataFrame) -> DataFrame:
    """Return the count and share of each landed file's lines already seen in an earlier file of the same table.

    Files are ordered by the earliest `landed_at` of their lines, with ties broken by file name.
    """
    file_keys = ["table_name", "file_name"]
    file_stats = lines.groupBy(*file_keys).agg(
        F.min("landed_at").alias("landed_at"), count("*").alias("line_count")
    )
    file_stats = materialize(file_stats, "landed_files")
    line_counts = lookup_join(
        lines.groupBy(*file_keys, "line_text").count(), file_stats, file_keys
    )
    first_occurrences = first_per_key(
        line_counts, ["line_text", "table_name"], ["landed_at", "file_name"]
    )
    new_lines = first_occurrences.groupBy(*file_keys).agg(
        F.sum("count").alias("new_lines")
    )
    duplicates = col("line_count") - or_default("new_lines", 0)
    return file_stats.join(new_lines, file_keys, "left").select(
        *file_stats.columns,
        duplicates.alias("repeated_lines"),
        ratio(duplicates, col("line_count")).alias("repeated_share"),
    )


def find_conflicting_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return the ids with conflicting rows and the columns that differ. The id must be the first column."""
    key, *value_cols = raw_df.columns
    version_count = count("*")

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, version_count - 1)

    return (
        flag_possible_duplicates(raw_df, key)
        .filter("may_repeat")
        .groupBy(*raw_df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(col(key).alias("row_id"))
        .agg(
            F.sum("copies").alias("row_count"),
            version_count.alias("version_count"),
            concat_ws(
                ",", *(when(has_conflict(name), name) for name in value_cols)
            ).alias("differing_columns"),
        )
        .filter(col("version_count") > 1)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blank, padding and length metrics for strings.

    Each table is scanned once to build value counts, from which all metrics are derived.
    """
    text, row_count = col("text"), col("rows")
    is_null = isnull("text") & isnull("whole") & isnull("fraction")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    def if_text(metric: Column) -> Column:
        return when(col("is_text"), metric)

    counts = union_labelled(
        {name: _value_counts(df) for name, df in tables.items()}, "table_name"
    )
    return (
        counts.groupBy("table_name", "column_name", "is_text")
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            if_text(count_rows_where(is_blank(text))).alias("blank_count"),
            if_text(count_rows_where(~is_blank(text) & (trim(text) != text))).alias(
                "padded_count"
            ),
            F.max(char_length(text)).alias("max_length"),
        )
        .drop("is_text")
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count the `rows` per value of each column. Values go in `text`, `whole` or `fraction`, depending on type."""
    value_types = {"text": "string", "whole": "long", "fraction": "double"}

    def to_value_struct(field: StructField) -> Column:
        target_col = {TEXT: "text", MONEY: "fraction"}.get(field.dataType, "whole")
        values = {
            name: col(field.name) if name == target_col else lit(None)
            for name in value_types
        }
        return struct(
            *(
                value.cast(value_types[name]).alias(name)
                for name, value in values.items()
            )
        )

    counts = (
        df.select(
            posexplode(array(*map(to_value_struct, df.schema))).alias(
                "position", "cell"
            )
        )
        .select("position", "cell.*")
        .groupBy("position", *value_types)
        .agg(count("*").alias("rows"))
    )
    placeholder_counts = df.sparkSession.range(
        0, len(df.columns), numPartitions=1
    ).select(col("id").cast("int").alias("position"), lit(0).alias("rows"))
    return counts.unionByName(placeholder_counts, allowMissingColumns=True).withColumns(
        {
            "column_name": get(lit(df.columns), "position"),
            "is_text": get(
                lit([field.dataType == TEXT for field in df.schema]), "position"
            ),
        }
    )


def summarize_join_losses(
    items: DataFrame, raw_tables: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Aggregate clean items, units and revenue by their outcome in the sales join.

    An item is dropped if its order, product or customer is missing from `raw_tables` or was rejected
    during cleaning. Neither case appears in the cleaning counts for the items.
    """

    def check_foreign_key(df: DataFrame, table: str, *extra_cols: str) -> DataFrame:
        """Add the column `<table>_loss`, which is null if the referenced row exists and is valid."""
        key, entity = KEYS[table], table.removesuffix("s")
        validated = cleaning.deduplicate_and_validate(
            table, raw_tables[table], as_of
        ).select(key, *extra_cols, isnull("reason").alias("valid"))
        reason = first_matching_label(
            {f"{entity}_missing": isnull("valid"), f"{entity}_rejected": ~col("valid")}
        )
        return (
            lookup_join(df, validated, key, "left")
            .withColumn(f"{table}_loss", reason)
            .drop("valid")
        )

    def aggregate_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("items").alias("items"), *additive_measures()
        )

    items = check_foreign_key(items, "products").withColumns(
        {"items": lit(1), "cents": line_cents()}
    )
    orders = check_foreign_key(
        aggregate_by(items, "order_id", "products_loss"), "orders", "customer_id"
    )
    customers = check_foreign_key(
        aggregate_by(orders, "customer_id", "orders_loss", "products_loss"), "customers"
    )
    outcome = coalesce("orders_loss", "products_loss", "customers_loss", lit("kept"))
    return customers.groupBy(outcome.alias("outcome")).agg(
        F.sum("items").alias("item_count"),
        F.sum("quantity").alias("total_quantity"),
        sum_amount().alias("total_amount"),
    )


def find_frequent_products(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every product with at least `min_share` of the rows, and none with less than half of that.

    Each task builds one fixed-size frequent-items sketch, and the sketches are merged in two stages,
    so no input rows are shuffled. The sketch is sized for an error below a fifth of `min_share`.
    """
    top_k = round(2 / min_share)
    max_tracked = round(20 / min_share)
    sketches = (
        items.filter(isnotnull("product_id"))
        .groupBy(pmod(spark_partition_id(), lit(_SKETCH_MERGE_BUCKETS)))
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant: a global aggregation would also try to merge on empty input, and fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = expr(f"approx_top_k_estimate(sketch, {top_k})")
    return merged.select(
        inline(estimates).alias("product_id", "approx_rows"), "total_rows"
    ).filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))


def sample_orders_by_status(
    orders: DataFrame, seed: int, rate: float = 0.02, min_expected: int = 50
) -> DataFrame:
    """Return a reproducible stratified sample of orders, oversampling rare statuses so that all appear.

    The strata are materialized so that Spark knows they are small and can avoid shuffling orders by status.
    """
    orders = materialize(orders, "orders")
    strata = materialize(
        orders.groupBy("status").agg(count("*").alias("stratum_orders")), "strata"
    )
    sampling_rate = least(
        lit(1.0), greatest(lit(rate), min_expected / col("stratum_orders"))
    )
    return (
        lookup_join(orders, strata.withColumn("sampling_rate", sampling_rate), "status")
        .filter(
            RandomColumnGenerator(seed, "order_id").uniform("audit")
            < col("sampling_rate")
        )
        .select(*orders.columns, "stratum_orders", "sampling_rate")
    )
