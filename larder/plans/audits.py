"""Audit and payload jobs: validation, flattening and data-quality reports.

Each function takes a session and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import quality as Q
from larder.sources import payloads as P
from larder.sources.tables import order_payloads, product_catalog, staged_order_lines, staged_orders


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed payload classified as ok, missing_field or unparseable, with counts."""
    return P.payload_validation(order_payloads(spark, folder))


def required_field_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every absent or null required value in parseable payloads, with its position."""
    return P.required_field_violations(order_payloads(spark, folder))


def flatten_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per order of every valid payload, repeats included."""
    return P.flatten_orders(P.valid_payloads(order_payloads(spark, folder)))


def flatten_order_products(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per product per order of every valid payload."""
    return P.flatten_order_products(P.valid_payloads(order_payloads(spark, folder)))


def clean_staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders in declared types, non-finite days nulled, missing eval_set 'unknown'."""
    return Q.clean_orders(staged_orders(spark, folder))


def duplicate_orders_across_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Orders staged more than once, across batch files or within one."""
    return Q.duplicate_orders(staged_orders(spark, folder))


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids carrying more than one name on basket lines."""
    return Q.product_name_conflicts(staged_order_lines(spark, folder))


def catalog_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Basket line attributes that disagree with the product catalog."""
    return Q.catalog_mismatches(staged_order_lines(spark, folder), product_catalog(spark, folder))


def out_of_range_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values outside their documented ranges, per table, column and value."""
    return Q.out_of_range_values(staged_orders(spark, folder), staged_order_lines(spark, folder))


def late_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload files that landed more than one 30-minute refresh interval after fetch."""
    return Q.late_payloads(order_payloads(spark, folder))


def redelivered_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched batches whose payload file landed more than once."""
    return Q.redelivered_payloads(order_payloads(spark, folder))


def staged_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged batch, whether its orders file and its products file agree."""
    return Q.batch_reconciliation(staged_orders(spark, folder), staged_order_lines(spark, folder))


def product_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Products that gain or lose share of basket lines in landed payloads against the staged lake."""
    landed = P.flatten_order_products(P.valid_payloads(order_payloads(spark, folder)))
    return Q.product_trend(staged_order_lines(spark, folder), landed)
