"""Standardize spelling variants of names to a canonical form."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import total
from orderlens.functions.text import normalize_name
from orderlens.operators.dedup import mark_duplicates
from orderlens.operators.fuzzy import edit_distance_join
from orderlens.operators.joins import (
    GROUP_ROWS,
    KeyBloomFilter,
    join_groups,
    summarize_groups,
)
from orderlens.workspace import materialize

MAX_DISTANCE = 2

# Only case and whitespace are safe to normalize here: any other difference is a distinct value.
_LABEL_COLUMNS = ("customer_id", "region", "status")
_VARIANT_KEY = ["column_name", "variant"]


def standardize_products(
    raw: DataFrame, price_list: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fuzzy-match each unlisted product to the nearest listed one within ``max_distance`` edits.

    Case, whitespace and Unicode form are ignored. Ties go to the listed name that sorts first.
    """
    return _match_products(_count_values(raw, ["product"]), price_list, max_distance)


def find_spelling_variants(
    raw: DataFrame, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Find customers, regions and statuses with non-canonical case or whitespace.

    ``masters`` maps any of those columns to a reference table with its valid values in a column of
    the same name. A reference value is never a variant. The canonical ``usual_spelling`` prefers a
    reference value, then one without extra whitespace, then the most frequent, then the first in
    sort order.
    """
    return _find_variants(_count_values(raw, _LABEL_COLUMNS), masters)


def standardize_orders(
    raw: DataFrame, price_list: DataFrame, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Return all orders with canonical product, customer, region and status spellings.

    This keeps revenue from splitting across variants and lets cleaning deduplicate rows that
    differed only in spelling. The orders are scanned three times: to count values, for the few with
    a misspelt customer, and for the rest, which bypass the only lookup that grows with the table.
    """
    counts = materialize(_count_values(raw, [*_LABEL_COLUMNS, "product"]))
    labels = _find_variants(counts.filter(F.col("column_name") != "product"), masters)
    products = _match_products(counts, price_list, MAX_DISTANCE).dropna()
    replacements = materialize(
        labels.union(
            products.select(F.lit("product"), "product", "records", "matched_product")
        )
    )

    def build_lookup(name: str, mappings: DataFrame) -> DataFrame:
        column_mappings = mappings.filter(F.col("column_name") == name)
        return column_mappings.select("variant", "records", "usual_spelling").toDF(
            name, GROUP_ROWS, "respelt"
        )

    def standardize_column(
        orders: DataFrame, name: str, mappings: DataFrame
    ) -> DataFrame:
        joined = join_groups(orders, build_lookup(name, mappings), [name])
        return joined.withColumn(name, F.coalesce("respelt", name)).select(*raw.columns)

    variant_filter = KeyBloomFilter(
        build_lookup("customer_id", replacements), ["customer_id"]
    )
    orders = variant_filter.others(raw).union(
        standardize_column(variant_filter.narrow(raw), "customer_id", replacements)
    )
    # These columns have low cardinality. Include every value in the lookup so skew is detected.
    all_values = counts.join(replacements.drop("records"), _VARIANT_KEY, "left")
    for name in ("product", "region", "status"):
        orders = standardize_column(orders, name, all_values)
    return orders


def screen_manual_orders(
    manual_orders: DataFrame,
    raw: DataFrame,
    price_list: DataFrame,
    masters: Mapping[str, DataFrame],
) -> DataFrame:
    """Standardize manually entered orders to be appended to ``raw`` and flag duplicates.

    The ``outcome`` is ``duplicate`` if an earlier row in either table matches the transaction as
    entered, ``respelt_duplicate`` if they match only after standardization, and otherwise ``new``.
    Cleaning alone would double-count the revenue of a ``respelt_duplicate``.
    """
    original_values = {
        f"typed_{name}": F.col(name) for name in ("customer_id", "product")
    }
    stable_keys = ["order_id", "quantity", "unit_price"]
    combined = manual_orders.withColumn("is_typed", F.lit(True)).unionByName(
        raw, allowMissingColumns=True
    )
    standardized = standardize_orders(
        combined.withColumns(original_values), price_list, masters
    )
    candidates = materialize(
        KeyBloomFilter(manual_orders, stable_keys).narrow(standardized)
    )

    marked = mark_duplicates(
        candidates, [*stable_keys, *original_values], flag="repeats_as_typed"
    )
    outcome = (
        F.when(F.col("repeats_as_typed"), "duplicate")
        .when(F.col("is_duplicate"), "respelt_duplicate")
        .otherwise("new")
    )
    screened = mark_duplicates(marked).filter("is_typed")
    return screened.select(*manual_orders.columns, outcome.alias("outcome"))


def _count_values(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = raw.unpivot([], list(columns), *_VARIANT_KEY)
    return values.groupBy(*_VARIANT_KEY).agg(F.count("*").alias("records"))


def _find_variants(counts: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    for name, master in masters.items():
        reference_values = master.select(F.lit(name), name).toDF(*_VARIANT_KEY)
        counts = counts.unionByName(reference_values, allowMissingColumns=True)
    normalized = F.trim(F.regexp_replace("variant", r"[\s\u00a0]+", " "))
    spellings = materialize(
        counts.filter(F.isnotnull("variant"))
        .groupBy(*_VARIANT_KEY)
        .agg(
            total("records").alias("records"),
            F.bool_or(F.isnull("records")).alias("listed"),
        )
        .withColumns(
            {"untidy": F.col("variant") != normalized, "folded": F.lower(normalized)}
        )
    )
    group_keys = ["column_name", "folded"]
    sort_key = F.struct(~F.col("listed"), "untidy", -F.col("records"), "variant")
    canonical = summarize_groups(
        spellings, group_keys, usual_spelling=F.min(sort_key)["variant"]
    )
    return (
        join_groups(
            spellings,
            canonical.filter(F.col(GROUP_ROWS) > 1),
            group_keys,
            "inner",
            "variant",
        )
        .filter((F.col("variant") != F.col("usual_spelling")) & ~F.col("listed"))
        .select(*_VARIANT_KEY, "records", "usual_spelling")
    )


def _match_products(
    counts: DataFrame, price_list: DataFrame, max_distance: int
) -> DataFrame:
    product_counts = counts.filter(F.col("column_name") == "product").dropna()
    unlisted = product_counts.select(F.col("variant").alias("product"), "records").join(
        price_list, "product", "left_anti"
    )
    unlisted = materialize(unlisted.withColumn("name", normalize_name("product")))
    listed = price_list.select(
        F.col("product").alias("matched_product"),
        normalize_name("product").alias("listed_name"),
    )
    best_matches = (
        edit_distance_join(unlisted, listed, "name", "listed_name", max_distance)
        .groupBy("product")
        .agg(F.min(F.struct("distance", "matched_product")).alias("match"))
    )
    return unlisted.join(best_matches, "product", "left").select(
        "product", "records", "match.matched_product", "match.distance"
    )
