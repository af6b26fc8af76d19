"""Data-quality audits of the staged lake and the landing log.

Each audit is one or two hash aggregations with map-side combining, so a key
holding a large share of the rows is reduced inside every task before the
shuffle. Payload text is never shuffled: only keys, timestamps and small
aggregates move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import finite_or_null
from larder.schemas import ORDER_PRODUCTS_SCHEMA, ORDERS_SCHEMA, UNSIGNED_LIMITS
from larder.sources.lake import staged_folder, staged_time


def clean_orders(orders: DataFrame) -> DataFrame:
    """Staged order rows in the declared warehouse types.

    NaN and infinite ``days_since_prior_order`` become null and a missing
    ``eval_set`` becomes 'unknown'. A negative value, or one beyond the
    column's unsigned range, fails the job rather than being changed.
    """
    checked = []
    for field in ORDERS_SCHEMA.fields:
        c = F.col(field.name)
        if field.name == "days_since_prior_order":
            checked.append(finite_or_null(c).cast(field.dataType).alias(field.name))
        elif field.name == "eval_set":
            checked.append(F.coalesce(c, F.lit("unknown")).alias(field.name))
        else:
            limit = UNSIGNED_LIMITS[field.name]
            guarded = F.when(
                c.isNotNull() & ((c < 0) | (c > limit)),
                F.raise_error(
                    F.concat(
                        F.lit(f"{field.name} out of range 0..{limit}: "), c.cast("string")
                    )
                ),
            ).otherwise(c)
            checked.append(guarded.cast(field.dataType).alias(field.name))
    return orders.select(*checked)


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Staged basket lines in the declared warehouse types; out-of-range values fail the job."""
    checked = []
    for field in ORDER_PRODUCTS_SCHEMA.fields:
        c = F.col(field.name)
        limit = UNSIGNED_LIMITS.get(field.name)
        if limit is None:
            checked.append(c.cast(field.dataType).alias(field.name))
            continue
        guarded = F.when(
            c.isNotNull() & ((c < 0) | (c > limit)),
            F.raise_error(F.concat(F.lit(f"{field.name} out of range 0..{limit}: "), c.cast("string"))),
        ).otherwise(c)
        checked.append(guarded.cast(field.dataType).alias(field.name))
    return lines.select(*checked)


def range_check(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Rows of ``df`` and the number of values beyond each checked column's unsigned range.

    One aggregate over the columns that have a declared range; a clean table
    gives an empty dict.
    """
    checked = [c for c in df.columns if c in UNSIGNED_LIMITS]
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[
            F.sum(F.when((F.col(c) < 0) | (F.col(c) > UNSIGNED_LIMITS[c]), 1).otherwise(0)).alias(c)
            for c in checked
        ],
    ).first()
    return counts["__rows"], {c: counts[c] for c in checked if counts[c]}


def range_violations(df: DataFrame) -> dict[str, int]:
    """Number of values beyond their column's unsigned range, per checked column of ``df``."""
    return range_check(df)[1]


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Orders staged more than once: rows, distinct files and repeats within a file."""
    per_file = orders.groupBy("order_id", "source_file").agg(F.count(F.lit(1)).alias("rows"))
    per_order = per_file.groupBy("order_id").agg(
        F.sum("rows").cast("long").alias("row_count"),
        F.count("source_file").alias("file_count"),
        (F.max("rows") > 1).alias("repeated_in_file"),
    )
    return per_order.where(F.col("row_count") > 1).select(
        "order_id", "row_count", "file_count", "repeated_in_file"
    )


def product_name_conflicts(lines: DataFrame) -> DataFrame:
    """Product ids carrying two or more distinct non-null names on their lines."""
    per_name = lines.groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("lines"))
    per_product = per_name.groupBy("product_id").agg(
        F.count("product_name").alias("name_count"),
        F.sum("lines").cast("long").alias("line_count"),
        F.coalesce(F.sum(F.when(F.col("product_name").isNull(), F.col("lines"))), F.lit(0))
        .cast("long")
        .alias("null_name_lines"),
    )
    return per_product.where(F.col("name_count") >= 2)


def catalog_mismatches(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Line attribute combinations that disagree with the product catalog.

    Lines are first reduced to distinct (product_id, name, aisle, department)
    combinations with their counts, so the join sees one row per combination,
    not per line. The optimizer broadcasts the catalog only when its measured
    size is under the broadcast threshold and sort-merges otherwise.
    """
    combos = lines.groupBy(
        "product_id",
        F.col("product_name").alias("line_name"),
        F.col("aisle_id").cast("int").alias("line_aisle_id"),
        F.col("department_id").cast("int").alias("line_department_id"),
    ).agg(F.count(F.lit(1)).alias("line_count"))
    ref = catalog.select(
        "product_id",
        F.col("product_name").alias("catalog_name"),
        F.col("aisle_id").cast("int").alias("catalog_aisle_id"),
        F.col("department_id").cast("int").alias("catalog_department_id"),
        F.lit(True).alias("_in_catalog"),
    )
    joined = combos.join(ref, "product_id", "left")
    differs = (
        F.col("_in_catalog").isNull()
        | ~F.col("line_name").eqNullSafe(F.col("catalog_name"))
        | ~F.col("line_aisle_id").eqNullSafe(F.col("catalog_aisle_id"))
        | ~F.col("line_department_id").eqNullSafe(F.col("catalog_department_id"))
    )
    return joined.where(differs).select(
        F.col("product_id").cast("long"),
        "line_name",
        "line_aisle_id",
        "line_department_id",
        "catalog_name",
        "catalog_aisle_id",
        "catalog_department_id",
        "line_count",
    )


def _bad_value(table: str, column: str, is_bad: Column, value: Column) -> Column:
    return F.when(
        is_bad,
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), value.cast("double").alias("bad_value")),
    )


def out_of_range_values(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Values outside their documented ranges, counted per table, column and value.

    Each table is scanned once: every row yields an array of its offending
    (column, value) pairs, which is exploded and counted.
    """
    dow = F.col("order_dow")
    hour = F.col("order_hour_of_day")
    days = F.col("days_since_prior_order")
    count = F.col("product_count")
    days_bad = days.isNotNull() & (F.isnan(days) | (days < 0) | (days > 30))
    order_checks = F.array(
        _bad_value("staged_orders", "order_dow", ~dow.between(0, 6), dow),
        _bad_value("staged_orders", "order_hour_of_day", ~hour.between(0, 23), hour),
        _bad_value("staged_orders", "days_since_prior_order", days_bad, days),
        _bad_value("staged_orders", "product_count", count < 0, count),
    )
    flag = F.col("reordered")
    position = F.col("add_to_cart_order")
    line_checks = F.array(
        _bad_value("staged_order_lines", "reordered", ~flag.isin(0, 1), flag),
        _bad_value("staged_order_lines", "add_to_cart_order", position < 1, position),
    )

    def explode_bad(df: DataFrame, checks: Column) -> DataFrame:
        found = df.select(F.explode(F.filter(checks, lambda v: v.isNotNull())).alias("v"))
        return found.select("v.table_name", "v.column_name", "v.bad_value")

    bad = explode_bad(orders, order_checks).unionByName(explode_bad(lines, line_checks))
    return bad.groupBy("table_name", "column_name", "bad_value").agg(F.count(F.lit(1)).alias("row_count"))


def _landings(log: DataFrame) -> DataFrame:
    """Distinct (batch_id, landed_at) rows with their fetch time; payload text is dropped first."""
    return log.select("batch_id", "fetched_at", "landed_at").distinct()


def late_payloads(log: DataFrame, interval_seconds: int = 1800) -> DataFrame:
    """Payload files that landed more than ``interval_seconds`` after their fetch."""
    delay_us = F.expr("timestampdiff(MICROSECOND, fetched_at, landed_at)")
    return (
        _landings(log)
        .where(delay_us > F.lit(interval_seconds * 1_000_000))
        .select(
            "batch_id",
            "fetched_at",
            "landed_at",
            F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
        )
    )


def redelivered_payloads(log: DataFrame) -> DataFrame:
    """Batches whose payload landed more than once, and whether all copies are identical.

    Copies are compared by the SHA-256 of their text, so no text is shuffled.
    """
    prints = log.select("batch_id", "landed_at", F.sha2("payload", 256).alias("_digest"))
    same = F.min("_digest") == F.max("_digest")
    per_batch = prints.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("landed_at").alias("landing_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        same.alias("same_payload"),
    )
    return per_batch.where(F.col("row_count") > 1)


def batch_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per staged batch, whether its orders file and its products file agree.

    A batch's two files share folder and time stamp; either may be missing.
    ``mismatched_orders`` have another number of lines than their rows declare,
    ``orphan_orders`` have lines but no row.
    """
    batch = [staged_folder("source_file").alias("folder"), staged_time("source_file").alias("batch_time")]
    key = ["folder", "batch_time", "order_id"]
    declared = orders.groupBy(*batch, "order_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("product_count").alias("expected"))
    found = lines.groupBy(*batch, "order_id").agg(F.count(F.lit(1)).alias("lines"))
    each = declared.join(found, key, "full").fillna(0, ["rows", "expected", "lines"])
    return each.groupBy("folder", "batch_time").agg(
        F.sum("rows").alias("order_rows"),
        F.sum("expected").alias("expected_lines"),
        F.sum("lines").alias("line_rows"),
        F.count_if((F.col("rows") > 0) & (F.col("lines") != F.col("expected"))).alias("mismatched_orders"),
        F.count_if(F.col("rows") == 0).alias("orphan_orders"),
    )


def product_trend(staged_lines: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Per product, its share of staged and of newly landed lines, and how the share has grown."""
    sides = [lines.groupBy("product_id").agg(F.count(F.lit(1)).alias(f"{side}_lines")) for side, lines in (("staged", staged_lines), ("landed", landed_lines))]
    rows = sides[0].join(sides[1], "product_id", "full").fillna(0, ["staged_lines", "landed_lines"])
    for side, lines in (("staged", staged_lines), ("landed", landed_lines)):
        total = lines.agg(F.count(F.lit(1))).scalar()
        rows = rows.withColumn(f"{side}_share_pct", F.try_divide(F.col(f"{side}_lines") * F.lit(100.0), total))
    return rows.withColumn("trend", F.try_divide("landed_share_pct", "staged_share_pct"))
