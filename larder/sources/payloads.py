"""Order payloads: parsing, validation and flattening.

A payload is one JSON document ``{"total_orders": n, "orders": [...]}`` whose
orders carry a ``products`` array. Parsing uses the fixed PAYLOAD_SCHEMA, never
inference, and runs inside the JVM through ``from_json``. A payload is loadable
only as a whole: text that is not one JSON object of the payload's types is
``unparseable``; a parseable payload with an absent or null required value is
``missing_field``; everything else is ``ok``.

Absent and null are treated alike. Unknown keys are ignored. ``NaN`` and
``Infinity`` are accepted as numbers.

All checks use higher-order functions over the nested arrays, so a payload is
examined in one pass without exploding its lines; only the rows a caller asks
for (orders, lines, or the few violations) are generated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import finite_or_null, size_or_zero
from larder.schemas import (
    CORRUPT_FIELD,
    ORDER_FIELDS,
    PAYLOAD_SCHEMA,
    PRODUCT_FIELDS,
    REQUIRED_ORDER_FIELDS,
    REQUIRED_PRODUCT_FIELDS,
)

OK = "ok"
MISSING_FIELD = "missing_field"
UNPARSEABLE = "unparseable"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowNonNumericNumbers": "true",
}


_TEXT_FIELDS = {
    "orders": [name for name, kind in ORDER_FIELDS if isinstance(kind, T.StringType)],
    "products": [name for name, kind in PRODUCT_FIELDS if isinstance(kind, T.StringType)],
}


def _kinds_schema() -> str:
    """The fields whose JSON type a typed parse would not check, kept as found."""
    products = ",".join(f"{name}:variant" for name in _TEXT_FIELDS["products"])
    orders = ",".join(f"{name}:variant" for name in [*_TEXT_FIELDS["orders"], "days_since_prior_order"])
    return f"struct<orders:array<struct<{orders},products:array<struct<{products}>>>>>"


def _read_whole(text: Column, schema: str) -> Column:
    """Parse text that holds exactly one JSON value of the schema; null for anything else.

    The parser stops after the first value, so the text is read inside a larger
    document whose end must be reached too. That end is the text's own hash, which
    a text that closes the larger document early doesn't hold.
    """
    end = F.xxhash64(text)
    around = F.concat(F.lit('{"payload":['), text, F.lit('],"end":'), end.cast("string"), F.lit("}"))
    read = F.from_json(around, f"struct<payload:array<{schema}>,end:bigint,{CORRUPT_FIELD}:string>", _JSON_OPTIONS)
    whole = read[CORRUPT_FIELD].isNull() & (read["end"] == end) & (F.size(read["payload"]) == 1)
    return F.when(whole, read["payload"][0])


def parse_payload(text: str | Column) -> Column:
    """Parse payload text into a PAYLOAD_SCHEMA struct, null when malformed."""
    return _read_whole(F.col(text) if isinstance(text, str) else text, PAYLOAD_SCHEMA.simpleString())


def _has_wrong_kind(text: Column) -> Column:
    """Whether a text field holds another JSON type, or a number is given as text."""

    def kind(value: Column) -> Column:
        return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))

    def not_text(row: Column, names: list[str]) -> Column:
        return reduce(Column.__or__, [~kind(row[name]).isin("STRING", "VOID") for name in names])

    def wrong(order: Column) -> Column:
        products = F.exists(order["products"], lambda p: F.coalesce(not_text(p, _TEXT_FIELDS["products"]), F.lit(False)))
        return not_text(order, _TEXT_FIELDS["orders"]) | (kind(order["days_since_prior_order"]) == "STRING") | F.coalesce(products, F.lit(False))

    orders = _read_whole(text, _kinds_schema())["orders"]
    return F.coalesce(F.exists(orders, lambda o: F.coalesce(wrong(o), F.lit(False))), F.lit(False))


def _order_lacks_value(o: Column) -> Column:
    missing = o.isNull()
    for name in REQUIRED_ORDER_FIELDS:
        missing = missing | o[name].isNull()
    return missing


def _product_lacks_value(p: Column) -> Column:
    missing = p.isNull()
    for name in REQUIRED_PRODUCT_FIELDS:
        missing = missing | p[name].isNull()
    return missing


def with_payload_status(log: DataFrame, text_col: str = "payload") -> DataFrame:
    """Add ``doc`` (the parsed payload) and ``status`` to every landing-log row."""
    # Exploding a one-element array makes the parsed struct a generated column:
    # later filters and field accesses cannot be pushed below it, so the text
    # is parsed exactly once per row.
    read = F.struct(parse_payload(text_col).alias("doc"), _has_wrong_kind(F.col(text_col)).alias("wrong_kind"))
    parsed = log.select("*", F.explode(F.array(read)).alias("read")).select("*", "read.doc", "read.wrong_kind").drop("read")
    doc = F.col("doc")
    orders = doc["orders"]
    any_missing = F.coalesce(
        F.exists(
            orders,
            lambda o: _order_lacks_value(o)
            | F.coalesce(F.exists(o["products"], _product_lacks_value), F.lit(False)),
        ),
        F.lit(False),
    )
    status = (
        F.when(doc.isNull() | F.col("wrong_kind"), F.lit(UNPARSEABLE))
        .when(any_missing, F.lit(MISSING_FIELD))
        .otherwise(F.lit(OK))
    )
    return parsed.withColumn("status", status).drop("wrong_kind")


def valid_payloads(log: DataFrame, text_col: str = "payload") -> DataFrame:
    """Landing-log rows whose payload is loadable, with the parsed ``doc``; repeats kept."""
    return with_payload_status(log, text_col).where(F.col("status") == OK).drop(text_col)


def payload_validation(log: DataFrame) -> DataFrame:
    """One row per distinct (batch_id, landed_at): status and declared and actual counts.

    Rows equal in (batch_id, landed_at) are copies, so the small result rows are
    deduplicated instead of the payload text.
    """
    checked = with_payload_status(log)
    parseable = F.col("status") != UNPARSEABLE
    orders = F.col("doc.orders")
    line_count = F.aggregate(
        F.coalesce(orders, F.array()),
        F.lit(0).cast("long"),
        lambda acc, o: acc + size_or_zero(o["products"]).cast("long"),
    )
    return checked.select(
        "batch_id",
        "landed_at",
        "status",
        F.when(parseable, F.col("doc.total_orders")).cast("long").alias("declared_orders"),
        F.when(parseable, size_or_zero(orders)).cast("int").alias("order_count"),
        F.when(parseable, line_count).cast("long").alias("line_count"),
    ).distinct()


def required_field_violations(log: DataFrame) -> DataFrame:
    """Every absent or null required value in parseable payloads.

    One row per (batch_id, landed_at, order_index, product_index, field); the
    indices are 1-based and product_index is null for an order field.
    """
    checked = with_payload_status(log).where(F.col("status") != UNPARSEABLE)

    def violation(order_index: Column, product_index: Column, order_id: Column, name: str) -> Column:
        return F.struct(
            order_index.cast("int").alias("order_index"),
            product_index.cast("int").alias("product_index"),
            order_id.alias("order_id"),
            F.lit(name).alias("field"),
        )

    def present(values: Column) -> Column:
        return F.filter(values, lambda v: v.isNotNull())

    def order_problems(o: Column, i: Column) -> Column:
        order_id = o["order_id"]
        own = present(
            F.array(
                *[
                    F.when(o.isNull() | o[name].isNull(), violation(i + 1, F.lit(None), order_id, name))
                    for name in REQUIRED_ORDER_FIELDS
                ]
            )
        )
        nested = F.flatten(
            F.transform(
                o["products"],
                lambda p, j: present(
                    F.array(
                        *[
                            F.when(p.isNull() | p[name].isNull(), violation(i + 1, j + 1, order_id, name))
                            for name in REQUIRED_PRODUCT_FIELDS
                        ]
                    )
                ),
            )
        )
        # an absent products array contributes nothing: an empty array of the same type
        none = F.filter(own, lambda v: F.lit(False))
        return F.concat(own, F.coalesce(nested, none))

    problems = F.flatten(F.transform(F.col("doc.orders"), order_problems))
    return (
        checked.select("batch_id", "landed_at", F.explode(problems).alias("v"))
        .select("batch_id", "landed_at", "v.order_index", "v.product_index", "v.order_id", "v.field")
        .distinct()
    )


def flatten_orders(valid: DataFrame, keep_non_finite: bool = True) -> DataFrame:
    """One typed row per order element of valid parsed payloads.

    Absent optional fields default: ``eval_set`` to 'unknown' and
    ``days_since_prior_order`` to null. ``product_count`` is the number of
    product elements, 0 when ``products`` is absent, null or empty. With
    ``keep_non_finite=False`` NaN and infinite days also become null.
    """
    exploded = valid.select("batch_id", F.explode("doc.orders").alias("o"))
    days = F.col("o.days_since_prior_order")
    if not keep_non_finite:
        days = finite_or_null(days)
    cols = [F.col("batch_id")]
    for name, dtype in ORDER_FIELDS:
        if name == "days_since_prior_order":
            cols.append(days.cast(dtype).alias(name))
        elif name == "eval_set":
            cols.append(F.coalesce(F.col("o.eval_set"), F.lit("unknown")).alias(name))
        else:
            cols.append(F.col(f"o.{name}").cast(dtype).alias(name))
    cols.append(size_or_zero(F.col("o.products")).cast("int").alias("product_count"))
    return exploded.select(*cols)


def flatten_order_products(valid: DataFrame) -> DataFrame:
    """One typed row per product element, carrying batch_id and the parent order_id."""
    orders = valid.select("batch_id", F.explode("doc.orders").alias("o"))
    lines = orders.select(
        "batch_id",
        F.col("o.order_id").alias("order_id"),
        F.explode("o.products").alias("p"),
    )
    return lines.select(
        "batch_id",
        F.col("order_id").cast("long"),
        *[F.col(f"p.{name}").cast(dtype).alias(name) for name, dtype in PRODUCT_FIELDS],
    )


def read_landed_files(spark, path: str, file_glob: str = "*.json"):
    """Landed payload files as landing-log rows, one row per file.

    Each file holds one payload, compact or pretty-printed. ``source_file`` is
    the file's path, ``landed_at`` its modification time, and ``fetched_at``
    and ``batch_id`` come from the file name ``orders_YYYYMMDD_HHMMSS.json``
    (the batch id is the fetch time as a number, YYYYMMDDHHMMSS). Validation
    and flattening then apply exactly as to the landing log.
    """
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    stamp = F.regexp_extract(F.col("_metadata.file_name"), r"(\d{8}_\d{6})", 1)
    return files.select(
        F.regexp_replace(stamp, "_", "").try_cast("long").alias("batch_id"),
        F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz").alias("fetched_at"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("payload"),
    )
