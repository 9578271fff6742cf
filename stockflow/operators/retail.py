"""Build the product and warehouse lists from raw invoice lines."""

from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import numeric_first_sort_keys
from stockflow.operators.components import find_connected_components
from stockflow.operators.keys import first_per_key, join_lookup
from stockflow.operators.medians import compute_exact_medians, value_counts
from stockflow.scratch import materialize

# Filters that a line must pass to count as a valid product sale, in funnel order.
# An invoice number with a leading C is a cancellation; service codes do not start with five digits.
CLEANING_RULES = {
    "description": "description IS NOT NULL",
    "price": "price > 0",
    "cancellations": "invoice IS NULL OR NOT startswith(invoice, 'C')",
    "code": "stock_code RLIKE '^[0-9]{5}'",
}

WAREHOUSE_ID_FORMAT = "WH-%02d"

# Prices that differ by less than this are treated as equal.
PRICE_TOLERANCE = 0.001


def clean_invoice_lines(lines: DataFrame) -> DataFrame:
    """Return the invoice lines that pass all cleaning rules, unchanged."""
    *_, passes_all_rules = _build_cumulative_filters().values()
    return lines.where(passes_all_rules)


def compute_cleaning_funnel(lines: DataFrame) -> DataFrame:
    """Count the lines read and the lines remaining after each successive cleaning rule, per sheet."""
    stage_counts = (
        F.count_if(passes).alias(f"after_{rule}")
        for rule, passes in _build_cumulative_filters().items()
    )
    return lines.groupBy("sheet_name").agg(
        F.count("*").alias("rows_read"), *stage_counts
    )


def catalog(clean: DataFrame) -> DataFrame:
    """Return the first description and exact median price for each stock code in the clean lines."""
    descriptions = first_per_key(clean, ["stock_code"], ["row_id"]).select(
        "stock_code", "description"
    )
    prices = compute_exact_medians(
        value_counts(clean, ["stock_code"], "price"),
        ["stock_code"],
        "price",
        "unit_price",
    )
    return descriptions.join(prices, "stock_code")


def build_product_list(clean: DataFrame, limit: int = 300) -> DataFrame:
    """Return the first `limit` catalog entries, numeric codes first. Medians are computed only for these entries."""
    sort_keys = numeric_first_sort_keys(F.col("stock_code"))
    codes = clean.select("stock_code").distinct().orderBy(*sort_keys).limit(limit)
    lines = clean.join(F.broadcast(codes), "stock_code", "left_semi")
    selected_lines = materialize(
        lines.select("row_id", "stock_code", "description", "price")
    )
    return catalog(selected_lines).orderBy(*sort_keys).limit(limit)


def build_warehouse_list(clean: DataFrame, limit: int = 8) -> DataFrame:
    """Assign a sequential warehouse ID to each of the top `limit` countries by clean line count."""
    countries = (
        clean.dropna(subset=["country"])
        .groupBy("country")
        .agg((-F.count("*")).alias("standing"))
    )
    top_countries = countries.orderBy("standing", "country").limit(limit)
    ranked = top_countries.agg(
        F.sort_array(F.collect_list(F.struct("standing", "country"))).alias("countries")
    )
    return ranked.select(
        F.posexplode("countries.country").alias("place", "country")
    ).select(
        F.format_string(WAREHOUSE_ID_FORMAT, F.col("place") + 1).alias("warehouse_id"),
        "country",
    )


def diff_catalog(entries: DataFrame, products: DataFrame) -> DataFrame:
    """Compare catalog `entries` with the product file, using the file's first record for each code.

    `status` is `added`, `removed`, `same` or `changed`, with the file as the baseline.
    """
    file_records = first_per_key(
        products.dropna(subset=["product_id"]), ["product_id"], ["line_no"]
    ).select(
        F.col("product_id").alias("stock_code"),
        F.col("product_description").alias("file_description"),
        F.col("unit_price").alias("file_price"),
        "line_no",
    )
    same_price = F.abs(F.col("unit_price") - F.col("file_price")) < PRICE_TOLERANCE
    status = (
        F.when(F.isnull("line_no"), "added")
        .when(F.isnull("description"), "removed")
        .when((F.col("description") == F.col("file_description")) & same_price, "same")
        .otherwise("changed")
    )
    return (
        entries.join(file_records, "stock_code", "full")
        .withColumn("status", status)
        .drop("line_no")
    )


def find_alias_groups(clean: DataFrame) -> DataFrame:
    """Group stock codes into connected components by shared description, labelled with the smallest code.

    Codes that share a description are linked to the smallest of them rather than pairwise, so a
    common description adds only one edge per code.
    """
    code_descriptions = materialize(
        clean.select("stock_code", F.trim("description").alias("text")).distinct()
    )
    shared = (
        code_descriptions.where(F.col("text") != "")
        .groupBy("text")
        .agg(F.min("stock_code").alias("target"), F.count("*").alias("codes"))
        .where(F.col("codes") > 1)
    )
    edges = join_lookup(code_descriptions, shared, ["text"], "inner").select(
        F.col("stock_code").alias("node"), "target"
    )
    components = find_connected_components(edges).toDF("stock_code", "group_code")

    group_sizes = components.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    codes = (
        code_descriptions.select("stock_code")
        .distinct()
        .join(components, "stock_code", "left")
    )
    grouped = codes.withColumn("group_code", F.coalesce("group_code", "stock_code"))
    return join_lookup(grouped, group_sizes, ["group_code"]).select(
        "stock_code",
        "group_code",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_cumulative_filters() -> dict[str, Column]:
    """Map each rule name to a predicate that requires that rule and all preceding rules to pass."""
    return dict(
        zip(CLEANING_RULES, accumulate(map(F.expr, CLEANING_RULES.values()), and_))
    )
