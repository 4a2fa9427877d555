"""Checks of the source tables and of the warehouse, and the report that judges them."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_date,
    pmod,
    posexplode,
    shiftright,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from orderlake.functions.conditions import clamp_non_negative, first_matching_label
from orderlake.functions.dates import timestamp_literal
from orderlake.functions.money import sum_amount, sum_cents, to_amount, to_cents
from orderlake.functions.text import or_default
from orderlake.operators.joins import IdSet, lookup_join
from orderlake.operators.reshape import union_all, union_labelled
from orderlake.plans.sales import get_fact_lines
from orderlake.schemas import (
    CLEANING_AUDIT_SCHEMA,
    FOREIGN_KEYS,
    KEYS,
    WAREHOUSE_TABLES,
)
from orderlake.workspace import materialize, release

TOLERANCE = 0.01
LINE_KEY = ("order_id", "product_id")
RECONCILED_MARTS = ("daily_sales", "customer_sales", "product_sales")
CHECKED_TABLES = ("fact_sales", *RECONCILED_MARTS)

# Totals too large for a double to hold to the cent can only agree to about this share.
_DOUBLE_PRECISION = 1e-15
_REQUIRED_COLUMNS = ("order_id", "customer_id", "product_id", "order_date")
_POSITIVE_COLUMNS = {
    "bad_quantity": "quantity",
    "bad_unit_price": "unit_price",
    "bad_total": "total_amount",
}

_DIGEST_COLUMNS = ("digest_high", "digest_low")


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """`table_name` and `row_count` of every table, empty ones included."""
    counts = {
        name: rows.agg(count("*").alias("row_count")) for name, rows in tables.items()
    }
    return union_labelled(counts, "table_name")


def build_cleaning_audit(
    raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]
) -> DataFrame:
    """Raw, clean and dropped rows per table."""
    counts = union_labelled(
        {"raw_rows": count_table_rows(raw), "clean_rows": count_table_rows(clean)},
        "measure",
    )
    return (
        counts.groupBy("table_name")
        .pivot("measure", ["raw_rows", "clean_rows"])
        .sum("row_count")
        .withColumn("dropped_rows", col("raw_rows") - col("clean_rows"))
    )


def build_table_audit(name: str, raw_rows: int, clean: DataFrame) -> DataFrame:
    """One table's row of the `cleaning_audit`, where its raw rows are already counted."""
    raw = lit(raw_rows).cast("long")
    kept = count("*")
    return clean.agg(lit(name), raw, kept, raw - kept).toDF(
        *CLEANING_AUDIT_SCHEMA.names
    )


def load_audit(
    cleaning: DataFrame, fact: DataFrame, repeated_pairs: DataFrame
) -> DataFrame:
    """The evidence of a load, one figure per row: the cleaning audit, the joined rows and the most repeated pairs."""
    of_fact = {
        "joined_rows": fact.agg(count("*").alias("observed")),
        "repeated_pair": repeated_pairs.withColumnRenamed("dup_count", "observed"),
    }
    counts = cleaning.unpivot(
        "table_name", CLEANING_AUDIT_SCHEMA.names[1:], "measure", "observed"
    )
    return union_all(
        [
            counts,
            union_labelled(of_fact, "measure").withColumn(
                "table_name", lit("fact_sales")
            ),
        ]
    )


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, units and revenue of warehouse tables. The last two are the same in all of a sound set."""

    def totals(name: str) -> DataFrame:
        return _with_revenue_cents(name, tables[name]).agg(
            count("*").alias("row_count"),
            or_default(F.sum(WAREHOUSE_TABLES[name].quantity), 0).alias(
                "total_quantity"
            ),
            sum_amount().alias("total_sales"),
        )

    return union_labelled({name: totals(name) for name in tables}, "table_name")


def _with_revenue_cents(name: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn("cents", to_cents(col(WAREHOUSE_TABLES[name].revenue)))


def compute_row_digests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The `table_name` and a 128-bit digest of every row, in two halves, by which to tell later what has changed.

    Rows that agree in their first column, like the lines of an order, share a `family`.
    """

    def digests(name: str, rows: DataFrame) -> DataFrame:
        first, kind = rows.dtypes[0]
        # The hash skips nulls, so without the flags a value could move into a null column unnoticed.
        values = [lit(name), *rows.columns, *map(isnull, rows.columns)]
        return rows.select(
            (or_default(first, 0) if kind == "bigint" else xxhash64(first)).alias(
                "family"
            ),
            *(
                xxhash64(lit(seed), *values).alias(half)
                for seed, half in enumerate(_DIGEST_COLUMNS)
            ),
        )

    return union_labelled(
        {name: digests(name, rows) for name, rows in tables.items()}, "table_name"
    )


def count_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The `added_rows` and `removed_rows` of each table between two `row_digests`. An altered row is both.

    All digests are first added up by family, in quarters that cannot overflow. Only the families whose
    sums differ are then shuffled and compared row by row.
    """
    signed = before.withColumn("gain", lit(-1)).union(after.withColumn("gain", lit(1)))
    gain = col("gain")
    quarters = [
        shiftright(half, bits).bitwiseAND(0xFFFFFFFF)
        for half in _DIGEST_COLUMNS
        for bits in (0, 32)
    ]
    differs = greatest(*(F.sum(gain * quarter) != 0 for quarter in quarters))
    families = signed.groupBy("family").agg(differs.alias("differs"))
    return (
        IdSet(families.filter("differs").select("family"))
        .within(signed)
        .groupBy("table_name", *_DIGEST_COLUMNS)
        .agg(F.sum(gain).alias("gain"))
        .groupBy("table_name")
        .agg(F.sum(clamp_non_negative(gain)), F.sum(clamp_non_negative(-gain)))
        .toDF("table_name", "added_rows", "removed_rows")
    )


def compare_copy(
    source: DataFrame, copy: DataFrame, ids_per_range: int = 1 << 16
) -> DataFrame:
    """Row counts of a table and of its copy by range of ids, and whether the rows are the same.

    The id is the first column; null ids form a range of their own. Each range is reduced to a sum of
    row hashes before the shuffle, so a damaged value is found without moving any rows.
    """
    columns = source.columns
    first_id = _range_start(columns[0], ids_per_range).alias("first_id")
    # A hash skips nulls, so where they are is hashed as well.
    row_hash = (
        xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)").alias("hash")
    )
    is_source = col("side") == "source"
    return (
        union_labelled(
            {
                "source": source.select(first_id, row_hash),
                "copy": copy.select(first_id, row_hash),
            },
            "side",
        )
        .groupBy("first_id")
        .agg(
            count_if(is_source).alias("source_rows"),
            count_if(~is_source).alias("copied_rows"),
            (F.sum(when(is_source, col("hash")).otherwise(-col("hash"))) == 0).alias(
                "is_identical"
            ),
        )
    )


def _range_start(key: str, ids_per_range: int) -> Column:
    return col(key) - pmod(col(key), lit(ids_per_range))


def find_copy_differences(
    source: DataFrame, copy: DataFrame, ids_per_range: int = 1 << 10
) -> DataFrame:
    """Each `row_id` whose rows in the copy are not exactly those of the source, with the first `problem` that applies.

    - `lost`: none of its rows was copied.
    - `unexpected`: the source lacks the id.
    - `altered`: the copy has a row that the source lacks. In `altered_columns` it has a value new to that id.
    - `incomplete`: a row occurs less often than in the source.
    - `repeated`: a row occurs more often.

    Rows without an id cannot be paired, so they are counted together and have no `altered_columns`.
    """
    versions = _count_versions_in_mismatched_ranges(source, copy, ids_per_range)
    in_source = col("in_source")
    in_copy = col("in_copy")
    missing, surplus = (
        F.sum(clamp_non_negative(gap))
        for gap in (in_source - in_copy, in_copy - in_source)
    )
    problems = {
        "lost": F.sum(in_copy) == 0,
        "unexpected": F.sum(in_source) == 0,
        "altered": F.min(in_source) == 0,
        "incomplete": missing > 0,
        "repeated": surplus > 0,
    }
    ids = versions.groupBy("row_id").agg(
        first_matching_label(problems).alias("problem"),
        F.sum(in_source).alias("source_rows"),
        F.sum(in_copy).alias("copied_rows"),
        missing.alias("missing_rows"),
        surplus.alias("surplus_rows"),
    )
    faulty = materialize(ids.filter(isnotnull("problem")), "faulty_ids")
    altered = lookup_join(
        versions, faulty.filter(col("problem") == "altered"), "row_id", "left_semi"
    )
    return faulty.join(
        _find_altered_columns(altered, source.columns[1:]), "row_id", "left"
    )


def _count_versions_in_mismatched_ranges(
    source: DataFrame, copy: DataFrame, ids_per_range: int
) -> DataFrame:
    """How often each distinct row is `in_source` and `in_copy`. Rows of ranges with equal checksums are not moved."""
    ranges = compare_copy(source, copy, ids_per_range)
    damaged = materialize(
        ranges.filter(~col("is_identical")).select("first_id"), "damaged_ranges"
    )
    (key, *others), is_source = source.columns, col("side") == "source"
    versions = (
        union_labelled({"source": source, "copy": copy}, "side")
        .join(
            damaged,
            _range_start(key, ids_per_range).eqNullSafe(damaged["first_id"]),
            "left_semi",
        )
        .groupBy(col(key).alias("row_id"), *others)
        .agg(
            count_if(is_source).alias("in_source"),
            count_if(~is_source).alias("in_copy"),
        )
    )
    versions = materialize(versions, "row_versions")
    release(damaged)
    return versions


def _find_altered_columns(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = posexplode(array(*(col(name).cast("string") for name in columns))).alias(
        "place", "value"
    )
    cells = versions.select("row_id", "in_source", values).groupBy(
        "row_id", "place", "value"
    )
    new_values = cells.agg(F.sum("in_source").alias("in_source")).filter(
        col("in_source") == 0
    )
    names = (
        when(bool_or(col("place") == place), name) for place, name in enumerate(columns)
    )
    return new_values.groupBy("row_id").agg(
        concat_ws(",", *names).alias("altered_columns")
    )


def find_orphan_keys(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Each value of `key`, null included, that no parent row has, and how many rows refer to it."""
    referred = rows.groupBy(key).agg(count("*").alias("row_count"))
    return referred.join(
        parent.select(key).distinct(), key, "left_anti"
    ).withColumnRenamed(key, "missing_id")


def find_orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The orphans of all four foreign keys between the source tables."""
    broken = {
        f"{table}.{KEYS[parent]}": find_orphan_keys(
            tables[table], tables[parent], KEYS[parent]
        )
        for table, parent in FOREIGN_KEYS
    }
    return union_labelled(broken, "reference_name")


def run_source_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The row count of each uncleaned source table, and the orders that lack a customer."""
    counts = count_table_rows(tables).select(
        _add_suffix("table_name", "_rows"), "row_count"
    )
    orphan_orders = find_orphan_keys(
        tables["orders"], tables["customers"], "customer_id"
    ).agg(lit("orphan_orders"), or_default(F.sum("row_count"), 0))
    return counts.union(orphan_orders).toDF("check_name", "observed")


def _add_suffix(name: str, suffix: str) -> Column:
    return concat(name, lit(suffix))


def get_violation_conditions(as_of: datetime) -> dict[str, Column]:
    """The ways in which a fact row can be wrong. None of them should ever hold."""
    deviation = F.abs(col("total_amount") - col("quantity") * col("unit_price"))
    return {
        **{f"null_{name}": isnull(name) for name in _REQUIRED_COLUMNS},
        **{rule: col(name) <= 0 for rule, name in _POSITIVE_COLUMNS.items()},
        # NaN compares above every number, so a total that is not a number is a mismatch too.
        "mismatched_totals": deviation > TOLERANCE,
        "future_dates": col("order_date") > timestamp_literal(as_of),
    }


def _violation_counts(as_of: datetime) -> list[Column]:
    return [
        count_if(broken).alias(rule)
        for rule, broken in get_violation_conditions(as_of).items()
    ]


def count_rule_violations(fact: DataFrame, as_of: datetime) -> DataFrame:
    """One row with the number of fact rows and of those breaking each rule, from a single scan."""
    return fact.agg(count("*").alias("row_count"), *_violation_counts(as_of))


def find_violating_rows(fact: DataFrame, as_of: datetime) -> DataFrame:
    """The fact rows that break a rule, with the names of all their `broken_rules`."""
    names = concat_ws(
        ",",
        *(
            when(broken, rule)
            for rule, broken in get_violation_conditions(as_of).items()
        ),
    )
    return fact.withColumn("broken_rules", names).filter(col("broken_rules") != "")


def find_duplicate_keys(rows: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """The values of `key` with more than one row, and their `dup_count`."""
    return (
        rows.groupBy(*key)
        .agg(count("*").alias("dup_count"))
        .filter(col("dup_count") > 1)
    )


def get_top_duplicates(repeated: DataFrame, limit: int = 20) -> DataFrame:
    """The worst of `repeated_keys`, with ties broken by key."""
    key = [asc_nulls_last(name) for name in repeated.columns if name != "dup_count"]
    return repeated.orderBy(desc("dup_count"), *key).limit(limit)


def run_warehouse_checks(
    tables: Mapping[str, DataFrame], repeated_pairs: DataFrame, as_of: datetime
) -> DataFrame:
    """Rows and revenue of each table as stored, the fact's rule violations and its repeated pairs."""

    def measures(name: str) -> DataFrame:
        rules = _violation_counts(as_of) if name == "fact_sales" else []
        rows = _with_revenue_cents(name, tables[name])
        return rows.agg(
            count("*").alias(f"{name}_rows"),
            sum_amount().alias(f"{name}_total"),
            *rules,
        )

    pairs = repeated_pairs.agg(count("*").cast("double").alias("duplicate_pairs"))
    rows = [*map(measures, CHECKED_TABLES), pairs]
    return union_all(
        row.unpivot([], row.columns, "check_name", "observed") for row in rows
    )


def validation_report(
    source: DataFrame, warehouse: DataFrame, as_of: datetime
) -> DataFrame:
    """The checks of both layers with a verdict.

    Row counts have no right value, and healthy orders repeat products, so those only inform.
    """
    check = col("check_name")
    observed = col("observed")
    expected = col("expected")
    fact_total = F.max(when(check == "fact_sales_total", observed)).over(
        Window.partitionBy("layer")
    )
    must_be_zero = check.isin("orphan_orders", *get_violation_conditions(as_of))
    must_match_fact = check.isin([f"{mart}_total" for mart in RECONCILED_MARTS])
    allowed = greatest(
        lit(round(TOLERANCE * 100)), F.abs(to_cents(expected)) * _DOUBLE_PRECISION
    )
    close_enough = (observed == expected) | (
        F.abs(to_cents(observed) - to_cents(expected)) <= allowed
    )
    return (
        union_labelled({"source": source, "warehouse": warehouse}, "layer")
        .withColumn(
            "expected", when(must_be_zero, 0.0).when(must_match_fact, fact_total)
        )
        .withColumn(
            "status",
            first_matching_label(
                {"info": expected.isNull(), "pass": close_enough}, otherwise="fail"
            ),
        )
    )


def reconcile_marts(fact: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each mart's revenue with the fact table's, in total and key by key.

    Totals alone would miss revenue that moved from one day or customer to another.
    """
    ids = {"customer_sales": col("customer_id"), "product_sales": col("product_id")}
    fact_keys = {"daily_sales": unix_date(to_date("order_date")), **ids}
    mart_keys = {"daily_sales": unix_date(make_date("year", "month", "day")), **ids}

    booked = get_fact_lines(fact).select(
        col("cents").alias("fact"), *(fact_keys[name].alias(name) for name in marts)
    )
    reported = {
        name: _with_revenue_cents(name, rows).select(
            mart_keys[name].alias("key"), col("cents").alias("mart")
        )
        for name, rows in marts.items()
    }
    even_if_empty = fact.sparkSession.range(1).select(
        explode(lit(list(marts))).alias("mart_name")
    )
    sides = [
        booked.unpivot("fact", list(marts), "mart_name", "key"),
        union_labelled(reported, "mart_name"),
    ]
    return (
        union_all([*sides, even_if_empty])
        .groupBy("mart_name", "key")
        .agg(sum_cents("fact").alias("fact"), sum_cents("mart").alias("mart"))
        .groupBy("mart_name")
        .agg(
            sum_amount("fact").alias("fact_total"),
            sum_amount("mart").alias("mart_total"),
            to_amount(sum_cents("fact") - sum_cents("mart")).alias("difference"),
            count_if(col("fact") != col("mart")).alias("differing_keys"),
        )
        .withColumn(
            "status", when(col("differing_keys") == 0, "pass").otherwise("fail")
        )
    )
