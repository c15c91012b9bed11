"""Product page features available at launch time, and encodings of categorical page fields."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import PRODUCT_COL
from launchlens.functions.numeric import (
    bucket_index,
    flag,
    aliased_columns,
    nan_to_null,
    percent,
)
from launchlens.operators.joins import Lookup

# Upper edges of the price buckets, in dollars.
PRICE_EDGES = (5, 10, 20, 50, 100)
TOP_STORES = 25
TOP_DETAIL_KEYS = 5
MIN_VALUE_PAGES = 10
UNKNOWN, OTHER = "Unknown", "Other"
# One-hot encoding adds an indicator per value to every row, so higher cardinality is rejected by default.
MAX_INDICATORS = 50_000


@dataclass(frozen=True)
class Vocabulary:
    """The values of a page field to one-hot encode. Out-of-vocabulary values map to ``pool``, if set."""

    field: str
    values: tuple[str, ...]
    pool: str | None = None

    def group(self) -> Column:
        """Return the field's value if it is in the vocabulary, otherwise ``pool``."""
        return F.when(
            F.col(self.field).isin(*self.values), F.col(self.field)
        ).otherwise(self.pool)

    def flags(self) -> Column:
        """Return the one-hot encoding as an array, in the order of ``values``."""
        category = self.group()
        return F.transform(
            F.lit(list(self.values)).cast("array<string>"),
            lambda value: flag(value == category),
        )

    def flag_columns(self, group_col: str, prefix: str) -> list[Column]:
        """Return one 0/1 column per value. Names are numbered, since values may differ only in case or spacing."""
        return [
            flag(F.col(group_col) == value).alias(
                "_".join([prefix, f"{index:02}", *re.findall(r"\w+", value)])
            )
            for index, value in enumerate(self.values)
        ]


def store_vocabulary(pages: DataFrame, top: int = TOP_STORES) -> Vocabulary:
    """Build a vocabulary of the top stores. Smaller stores, nulls and a store named 'Other' map to 'Unknown'."""
    # Fetch two extra rows to detect whether any page maps to 'Unknown', even if one row is the null store.
    top_stores = (
        pages.groupBy("store").count().orderBy(F.desc("count"), "store").limit(top + 2)
    )
    stores = [row.store for row in top_stores.collect()]
    groups = set([store for store in stores if store is not None][:top]) - {OTHER}
    if set(stores) - groups:
        groups.add(UNKNOWN)
    return Vocabulary("store", tuple(sorted(groups)), UNKNOWN)


def category_vocabulary(
    pages: DataFrame, max_categories: int = MAX_INDICATORS
) -> Vocabulary:
    """Build a vocabulary of all main categories. Raise instead of truncating if they exceed ``max_categories``."""
    categories = (
        pages.select("main_category")
        .dropna()
        .distinct()
        .limit(max_categories + 1)
        .collect()
    )
    if len(categories) > max_categories:
        raise ValueError(
            f"main_category has over {max_categories} values; raise max_categories to encode them all."
        )
    return Vocabulary(
        "main_category", tuple(sorted(row.main_category for row in categories))
    )


def completeness_signals() -> list[Column]:
    """Return page completeness features. The lifetime rating and its count are excluded to avoid target leakage."""
    feature_count = "nvl(array_size(features), 0)"
    description_chars = "bigint(nvl(length(array_join(description, '')), 0))"
    price = nan_to_null("price")
    return aliased_columns(
        price_available=price.isNotNull(),
        price_bucket=bucket_index(price, PRICE_EDGES),
        feature_count=feature_count,
        has_features=f"{feature_count} > 0",
        description_chars=description_chars,
        has_description=f"{description_chars} > 0",
        detail_count="nvl(array_size(map_keys(details)), 0)",
        brand="details['Brand']",
    )


def detail_entries(pages: DataFrame) -> DataFrame:
    """Explode the free-form ``details`` map into one row per page and attribute."""
    return pages.select(PRODUCT_COL, F.explode("details").alias("detail_key", "value"))


def detail_coverage(pages: DataFrame) -> DataFrame:
    """Compute the page coverage, cardinality and most frequent value of each attribute key."""
    mode_expr = "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    key_stats = (
        detail_entries(pages)
        .groupBy("detail_key", "value")
        .count()
        .groupBy("detail_key")
        .agg(
            *aliased_columns(
                products="sum(count)",
                distinct_values="count(value)",
                commonest=mode_expr,
            )
        )
    )
    return key_stats.select(
        "detail_key",
        "products",
        percent("products", pages.agg(F.count("*")).scalar()).alias("pct_of_products"),
        "distinct_values",
        *aliased_columns(
            top_value="commonest.value",
            top_value_products="coalesce(-commonest.rarity, 0)",
        ),
    )


def most_common_detail_keys(pages: DataFrame, top: int = TOP_DETAIL_KEYS) -> list[str]:
    """Return the top attribute keys by page count."""
    key_counts = detail_entries(pages).groupBy("detail_key").count()
    return [
        row.detail_key
        for row in key_counts.orderBy(F.desc("count"), "detail_key").head(top)
    ]


def grouped_details(
    pages: DataFrame, keys: Sequence[str], min_value_pages: int = MIN_VALUE_PAGES
) -> DataFrame:
    """Return one row per page and attribute key, grouping rare values so ``value_group`` is a stable feature.

    Values on fewer than ``min_value_pages`` pages map to 'Other'; missing or empty values map to 'Unknown'.
    """
    entries = pages.select(
        PRODUCT_COL,
        "details",
        F.explode(F.lit(list(keys)).cast("array<string>")).alias("detail_key"),
    )
    entries = entries.selectExpr(
        PRODUCT_COL, "detail_key", "nullif(details[detail_key], '') AS value"
    )
    frequent_values = (
        entries.dropna()
        .groupBy("detail_key", "value")
        .count()
        .filter(F.col("count") >= min_value_pages)
    )
    value_group = (
        F.when(F.col("value").isNull(), UNKNOWN)
        .when(F.col("count").isNull(), OTHER)
        .otherwise(F.col("value"))
    )
    joined = Lookup(frequent_values, ["detail_key", "value"]).join(entries, "left")
    return joined.select(PRODUCT_COL, "detail_key", value_group.alias("value_group"))
