"""Catalogue jobs: ratings per product, flattened nested columns, also-viewed features,
imputation and data-quality checks.

Design notes for large catalogues:

* Reviews are aggregated to one row per ``asin`` *before* any join, so the one hot
  product (a tenth of all reviews) is collapsed by partial aggregation on every
  partition and never forms a skewed join key.
* Also-viewed features depend only on the list itself, so they are computed once per
  distinct list and joined back on a digest of the list, so its entries do not carry the
  whole list through the shuffles, and exact copies of a product row share the work.  Neighbour lookups join the exploded edges
  to a one-row-per-asin price table; adaptive execution broadcasts that table when it
  is small and splits skewed partitions (popular neighbours) when it is not.
* Fill statistics are one-row aggregates, applied as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions import catalog as cat
from quill.functions.reviews import rating
from quill.operators.profile import case_counts, exact_quantiles, summary_record
from quill.sources.sinks import save_summary, write_table
from quill.sources.tables import missing_as_null, read_products, read_reviews

LIST = "_also_viewed"
LIST_KEY = "_also_viewed_digest"


def _stored(summary: DataFrame, output: str | None, name: str) -> DataFrame:
    """The summary record, also stored under its name where an output folder is given."""
    if output:
        save_summary(summary, f"{output}/summaries/{name}")
    return summary


# ---------------------------------------------------------------------------------
# product ratings
# ---------------------------------------------------------------------------------

def rating_stats(reviews: DataFrame) -> DataFrame:
    """Per review asin: mean rating and number of rated reviews (NaN is missing)."""
    r = rating(F.col("overall"))
    return reviews.groupBy("asin").agg(F.avg(r).alias("meanRating"), F.count(r).alias("countRating"))


def product_ratings_table(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per distinct catalogue asin with ``meanRating`` and ``countRating``; both
    NULL (not 0) when the product has no rated review.  Orphan reviews drop out."""
    keys = products.select("asin").distinct()
    stats = rating_stats(reviews)
    return keys.join(stats, on="asin", how="left").select(
        "asin", F.col("meanRating").cast("double"),
        F.nullif(F.col("countRating"), F.lit(0)).cast("bigint").alias("countRating"))


def product_ratings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Attach each product's mean star rating and rating count."""
    result = product_ratings_table(read_products(spark, root), read_reviews(spark, root))
    if output:
        result = write_table(result, f"{output}/product_ratings")
        save_summary(summary_record(result, ["meanRating", "countRating"]),
                     f"{output}/summaries/product_ratings")
    return result


def product_ratings_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Seven-number summary of the product ratings table."""
    table = product_ratings_table(read_products(spark, root), read_reviews(spark, root))
    return _stored(summary_record(table, ["meanRating", "countRating"]), output, "product_ratings")


# ---------------------------------------------------------------------------------
# flattening
# ---------------------------------------------------------------------------------

def flatten(products: DataFrame) -> DataFrame:
    """Add ``category``, ``bestSalesCategory`` and ``bestSalesRank`` to every row."""
    return products.withColumns({
        "category": cat.top_category(F.col("categories")),
        "bestSalesCategory": cat.best_sales_category(F.col("salesRank")),
        "bestSalesRank": cat.best_sales_rank(F.col("salesRank")).cast("int"),
    })


def catalog_flatten(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Top category, best sales category and best sales rank per product record."""
    result = flatten(read_products(spark, root)).select(
        "asin", "category", "bestSalesCategory", "bestSalesRank")
    if output:
        result = write_table(result, f"{output}/catalog_flatten")
        save_summary(flatten_summary(result), f"{output}/summaries/catalog_flatten")
    return result


def flatten_summary(flat: DataFrame) -> DataFrame:
    return flat.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("bestSalesRank").alias("mean_bestSalesRank"),
        F.var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        F.count_if(F.col("category").isNull()).alias("numNulls_category"),
        F.count_distinct("category").alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )


def catalog_flatten_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Rank statistics and null / distinct counts of the flattened catalogue."""
    flat = flatten(read_products(spark, root))
    return _stored(flatten_summary(flat), output, "catalog_flatten")


# ---------------------------------------------------------------------------------
# also-viewed features
# ---------------------------------------------------------------------------------

def price_lookup(products: DataFrame) -> DataFrame:
    """One row per catalogue asin: sum and count of its non-missing prices."""
    p = missing_as_null(F.col("price"))
    return products.groupBy("asin").agg(
        F.sum(p).alias("price_sum"), F.count(p).alias("price_n"), F.avg(p).alias("price_mean"))


def with_lists(products: DataFrame) -> DataFrame:
    """Every product row with its also-viewed list and a digest of it; both NULL without a list."""
    listed = products.withColumn(LIST, cat.related_list(F.col("related")))
    return listed.withColumn(LIST_KEY, F.unhex(F.sha2(F.to_json(LIST), 256)))


def neighbour_edges(rows: DataFrame) -> DataFrame:
    """``(list digest, viewed_asin)`` for every entry of every distinct list."""
    lists = rows.where(F.col(LIST).isNotNull()).groupBy(LIST_KEY).agg(F.first(LIST).alias(LIST))
    return lists.select(LIST_KEY, F.explode(LIST).alias("viewed_asin"))


def also_viewed_price_features(products: DataFrame) -> DataFrame:
    """Add ``meanPriceAlsoViewed`` and ``countAlsoViewed`` to every product row.

    The mean counts every occurrence of an entry and every priced catalogue row of that
    entry; dangling entries and unpriced rows add nothing but count in the length.
    """
    rows = with_lists(products)
    edges = neighbour_edges(rows)
    prices = price_lookup(products).withColumnRenamed("asin", "viewed_asin")
    looked_up = edges.join(prices, "viewed_asin", "left")
    per_list = looked_up.groupBy(LIST_KEY).agg(
        (F.sum("price_sum") / F.sum("price_n")).alias("meanPriceAlsoViewed"))
    out = rows.join(per_list, on=LIST_KEY, how="left")
    return out.withColumn("countAlsoViewed", F.array_size(F.col(LIST)).cast("int")).drop(LIST, LIST_KEY)


def also_viewed_prices(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Mean price of the also-viewed products and the list length, per product record."""
    result = also_viewed_price_features(read_products(spark, root)).select(
        "asin", F.col("meanPriceAlsoViewed").cast("double"), "countAlsoViewed")
    if output:
        result = write_table(result, f"{output}/also_viewed_prices")
        save_summary(summary_record(result, ["meanPriceAlsoViewed", "countAlsoViewed"]),
                     f"{output}/summaries/also_viewed_prices")
    return result


def also_viewed_prices_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Summary record of the also-viewed price features."""
    t = also_viewed_price_features(read_products(spark, root))
    return _stored(summary_record(t, ["meanPriceAlsoViewed", "countAlsoViewed"]), output, "also_viewed_prices")


def also_viewed_edges(spark: SparkSession, root: str) -> DataFrame:
    """The also-viewed graph as an edge list with each neighbour's price.

    Repeated product rows and repeated entries each give an edge; dangling edges are kept
    with ``found`` false.
    """
    products = read_products(spark, root)
    edges = products.select(
        "asin", F.posexplode(cat.related_list(F.col("related"))).alias("position", "viewed_asin"))
    lookup = price_lookup(products).select(
        F.col("asin").alias("viewed_asin"), F.lit(True).alias("found"),
        F.col("price_mean").alias("viewed_price"))
    return edges.join(lookup, "viewed_asin", "left").select(
        "asin", F.col("position").cast("int"), "viewed_asin",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"), "viewed_price")


def also_viewed_in_degree(spark: SparkSession, root: str) -> DataFrame:
    """How often each product is listed as also-viewed, and by how many products."""
    products = read_products(spark, root)
    edges = products.select("asin", F.explode(cat.related_list(F.col("related"))).alias("viewed_asin"))
    # Two-step aggregation: (viewed, source) pairs first, so a popular neighbour's edges
    # are combined on every partition before the shuffle by viewed_asin.
    pairs = edges.groupBy("viewed_asin", "asin").agg(F.count(F.lit(1)).alias("n"))
    degree = pairs.groupBy("viewed_asin").agg(
        F.sum("n").alias("n_edges"), F.count(F.lit(1)).alias("n_sources"))
    known = products.select(F.col("asin").alias("viewed_asin")).distinct().withColumn("found", F.lit(True))
    return degree.join(known, on="viewed_asin", how="left").select(
        "viewed_asin", F.col("n_edges").cast("bigint"), F.col("n_sources").cast("bigint"),
        F.coalesce(F.col("found"), F.lit(False)).alias("found"))


def also_viewed_rating_features(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``meanRatingAlsoViewed`` and ``n_rated_neighbours`` to every product row."""
    rows = with_lists(products)
    edges = neighbour_edges(rows)
    rated = ratings.where(F.col("meanRating").isNotNull()).select(
        F.col("asin").alias("viewed_asin"), "meanRating")
    per_list = edges.join(rated, "viewed_asin", "left").groupBy(LIST_KEY).agg(
        F.avg("meanRating").alias("meanRatingAlsoViewed"),
        F.count("meanRating").cast("int").alias("n_rated_neighbours"))
    out = rows.join(per_list, on=LIST_KEY, how="left")
    # An empty list has no edges: mean NULL, zero rated neighbours.
    n = F.when(F.col(LIST).isNotNull(), F.coalesce(F.col("n_rated_neighbours"), F.lit(0)))
    return out.withColumn("n_rated_neighbours", n.cast("int")).drop(LIST, LIST_KEY)


def also_viewed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating of the products a product's shoppers also viewed."""
    products = read_products(spark, root)
    ratings = product_ratings_table(products, read_reviews(spark, root))
    return also_viewed_rating_features(products, ratings).select(
        "asin", F.col("meanRatingAlsoViewed").cast("double"), "n_rated_neighbours")


# ---------------------------------------------------------------------------------
# imputation
# ---------------------------------------------------------------------------------

MEDIAN_ACCURACY = 10_000


def price_fill_values(products: DataFrame) -> tuple[float | None, float | None]:
    """Mean and (approximate, observed-value) median of the non-missing prices."""
    p = missing_as_null(F.col("price"))
    row = products.agg(F.avg(p).alias("mean"),
                       F.percentile_approx(p, 0.5, MEDIAN_ACCURACY).alias("median")).first()
    return row["mean"], row["median"]


def impute_catalog(products: DataFrame) -> DataFrame:
    mean, median = price_fill_values(products)
    p = missing_as_null(F.col("price"))
    return products.withColumns({
        "price": p,
        "meanImputedPrice": F.coalesce(p, F.lit(mean).cast("double")),
        "medianImputedPrice": F.coalesce(p, F.lit(median).cast("double")),
        "unknownImputedTitle": F.coalesce(F.col("title"), F.lit("unknown")),
    })


IMPUTE_COLUMNS = ["asin", "title", "price", "meanImputedPrice", "medianImputedPrice", "unknownImputedTitle"]


def catalog_impute(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Fill missing prices by mean and median and missing titles by 'unknown'."""
    result = impute_catalog(read_products(spark, root)).select(*IMPUTE_COLUMNS)
    if output:
        result = write_table(result, f"{output}/catalog_impute")
        save_summary(impute_summary(result), f"{output}/summaries/catalog_impute")
    return result


def impute_summary(imputed: DataFrame) -> DataFrame:
    """Summary record of the imputed catalogue, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("count_total")]
    for c in ["meanImputedPrice", "medianImputedPrice"]:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.var_samp(c).alias(f"variance_{c}"),
                 F.count_if(F.col(c).isNull()).alias(f"numNulls_{c}")]
    aggs.append(F.count_if(F.col("unknownImputedTitle") == F.lit("unknown"))
                .alias("numUnknowns_unknownImputedTitle"))
    return imputed.agg(*aggs)


def catalog_impute_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Fill statistics of the imputed catalogue and its number of 'unknown' titles."""
    return _stored(impute_summary(impute_catalog(read_products(spark, root))), output, "catalog_impute")


# ---------------------------------------------------------------------------------
# quality checks and distributions
# ---------------------------------------------------------------------------------

def quality_cases(products: DataFrame) -> dict:
    title, price = F.col("title"), F.col("price")
    categories, sales_rank, related = F.col("categories"), F.col("salesRank"), F.col("related")
    first_path = F.get(categories, 0)
    first_name = F.get(first_path, 0)
    also = cat.related_list(related)
    return {
        "title": [("null", title.isNull()), ("empty", title == F.lit("")),
                  ("unknown", title == F.lit("unknown")), ("other", F.lit(True))],
        "price": [("null", price.isNull() | F.isnan(price)), ("zero", price == F.lit(0.0)),
                  ("positive", price > F.lit(0.0)), ("negative", price < F.lit(0.0))],
        "categories": [("null", categories.isNull()), ("empty", F.size(categories) == 0),
                       ("empty_first_path", F.size(first_path) == 0),
                       ("empty_first_name", first_name.isNull() | (first_name == F.lit(""))),
                       ("other", F.lit(True))],
        "salesRank": [("null", sales_rank.isNull()), ("empty", F.size(sales_rank) == 0),
                      ("one_entry", F.size(sales_rank) == 1), ("several_entries", F.lit(True))],
        "related": [("null", related.isNull()),
                    ("no_also_viewed", also.isNull()),
                    ("empty_also_viewed", F.size(also) == 0), ("other", F.lit(True))],
    }


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Count catalogue records by the missing and empty cases of each column."""
    products = read_products(spark, root)
    return case_counts(products, quality_cases(products))


def duplicate_asin_check(spark: SparkSession, root: str) -> DataFrame:
    """Every asin with more than one catalogue record, and its distinct prices."""
    products = read_products(spark, root)
    return (products.groupBy("asin")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(missing_as_null(F.col("price"))).alias("n_prices"))
            .where(F.col("n_rows") > 1))


def price_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, exact median and range of listed prices per top-level category."""
    # Non-NULL group keys (a NULL flag and the category with NULL blanked) keep the NULL
    # category a group of its own through the equi-joins of the distributed median.
    flat = flatten(read_products(spark, root)).select(
        F.col("category").isNull().alias("_null"), F.coalesce(F.col("category"), F.lit("")).alias("_g"),
        "category", missing_as_null(F.col("price")).alias("price"))
    keys = ["_null", "_g", "category"]
    base = [F.count(F.lit(1)).alias("n_rows"), F.count("price").alias("n_priced"),
            F.avg("price").alias("mean_price"), F.min("price").alias("min_price"),
            F.max("price").alias("max_price")]
    stats = flat.groupBy(*keys).agg(*base)
    medians = exact_quantiles(flat, ["_null", "_g"], "price", [0.5]).select(
        "_null", "_g", F.col("q0").cast("double").alias("median_price"))
    return stats.join(medians, on=["_null", "_g"], how="left").select(
        "category", "n_rows", "n_priced", "mean_price", "median_price", "min_price", "max_price")


def sales_rank_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of best sales ranks per best sales category."""
    flat = flatten(read_products(spark, root))
    return flat.groupBy("bestSalesCategory").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("bestSalesRank").alias("min_rank"),
        F.avg("bestSalesRank").alias("mean_rank"), F.max("bestSalesRank").alias("max_rank"))


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review asins naming no catalogue product, with their review and reviewer counts."""
    reviews = read_reviews(spark, root)
    products = read_products(spark, root)
    # One row for each reviewer and product, then one for each product: a popular product is summed
    # up before it meets the catalogue.
    pairs = reviews.groupBy("asin", "reviewerID").agg(F.count(F.lit(1)).alias("n"))
    per_product = pairs.groupBy("asin").agg(
        F.sum("n").cast("bigint").alias("n_reviews"), F.count(F.lit(1)).alias("n_reviewers"))
    return per_product.join(products.select("asin"), "asin", "left_anti")


def category_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products, reviews and mean rating per top-level category."""
    products = flatten(read_products(spark, root))
    reviews = read_reviews(spark, root)
    per_product = products.groupBy("asin").agg(F.min("category").alias("category"))
    r = rating(F.col("overall"))
    per_asin = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.count(r).alias("n_r"), F.sum(r).alias("s_r"))
    joined = per_product.join(per_asin, on="asin", how="left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.coalesce(F.sum("n_r"), F.lit(0)).cast("bigint").alias("n_rated"),
        (F.sum("s_r") / F.sum("n_r")).alias("mean_rating"))


def product_feature_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One wide feature table per product record: ratings, flattened categories,
    also-viewed prices and the mean-imputed price."""
    products = read_products(spark, root)
    ratings = product_ratings_table(products, read_reviews(spark, root))
    mean, _ = price_fill_values(products)
    rows = flatten(also_viewed_price_features(products))
    rows = rows.withColumn("meanImputedPrice",
                           F.coalesce(missing_as_null(F.col("price")), F.lit(mean).cast("double")))
    result = rows.join(ratings, on="asin", how="left").select(
        "asin", "meanRating", "countRating", "category", "bestSalesCategory", "bestSalesRank",
        F.col("meanPriceAlsoViewed").cast("double"), "countAlsoViewed", "meanImputedPrice")
    if output:
        result = write_table(result, f"{output}/product_feature_table")
    return result


# ---------------------------------------------------------------------------------
# catalogue ingest
# ---------------------------------------------------------------------------------

RECORD_FIELDS = ["title", "price", "imUrl", "related", "salesRank", "categories", "brand", "description"]
MAP_FIELDS = ("related", "salesRank")


def _comparable_record() -> Column:
    """The record as a struct in which maps become their entry lists (stored order), so
    records can be grouped and compared entry by entry."""
    fields = [F.map_entries(F.col(c)).alias(c) if c in MAP_FIELDS else F.col(c).alias(c)
              for c in RECORD_FIELDS]
    return F.struct(*fields)


def ingest_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, conflicting rows): one record per asin whose rows are all identical;
    every row of an asin with two or more different records is set aside."""
    distinct = products.select("asin", _comparable_record().alias("r")).distinct()
    per_key = distinct.groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.first("r").alias("r"))
    accepted = per_key.where(F.col("n") == 1).select(
        "asin", *[F.map_from_entries(F.col(f"r.{c}")).alias(c) if c in MAP_FIELDS
                  else F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS])
    accepted = accepted.withColumn("price", missing_as_null(F.col("price")))
    conflicts = per_key.where(F.col("n") > 1).select("asin")
    rejected = products.join(conflicts, on="asin", how="left_semi")
    return accepted.select("asin", *RECORD_FIELDS), rejected


def product_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One catalogue record per product key; conflicting keys go to quarantine."""
    accepted, rejected = ingest_products(read_products(spark, root))
    if output:
        write_table(rejected, f"{output}/product_quarantine")
        accepted = write_table(accepted, f"{output}/products")
    return accepted
