"""Where merchants are: sellers placed on the centroid of their zip prefix.

The geolocation export lists many coordinate records per zip prefix, the
same point often repeated. A prefix's centroid is the mean of its distinct
points, so a point recorded many times does not pull the centroid toward
it. Sellers whose prefix has no coordinates keep NULL coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.plans.sql import with_ctes
from marketlens.plans.staging import STG_SELLERS_CTE

MERCHANT_GEOGRAPHY_COLUMNS = ("merchant_id", "merchant_city", "merchant_state",
                              "zip_code_prefix", "latitude", "longitude", "geo_points")


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude of the distinct points of each zip prefix.

    Both steps are partial aggregates, so a prefix holding most of the
    records is combined map-side before any shuffle.
    """
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        "geolocation_lat", "geolocation_lng").distinct()
    return points.groupBy("zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("latitude"),
        F.avg("geolocation_lng").alias("longitude"),
        F.count(F.lit(1)).alias("geo_points"))


def merchant_geography(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per seller (``stg_sellers``) with its zip prefix's centroid.

    The centroid table has one row per prefix; Spark's size-checked join
    selection decides whether it is broadcast.
    """
    s = sellers.select(F.col("seller_id").alias("merchant_id"),
                       F.col("seller_city").alias("merchant_city"),
                       F.col("seller_state").alias("merchant_state"),
                       F.col("seller_zip_code_prefix").alias("zip_code_prefix"))
    return (s.join(zip_centroids(geolocation), "zip_code_prefix", "left")
             .select(*MERCHANT_GEOGRAPHY_COLUMNS))


MERCHANT_GEOGRAPHY_SQL = with_ctes(STG_SELLERS_CTE, """centroids AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS latitude,
         avg(geolocation_lng) AS longitude, CAST(count(*) AS BIGINT) AS geo_points
  FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
        FROM geolocation)
  GROUP BY 1)""", select="""
SELECT s.seller_id AS merchant_id, s.seller_city AS merchant_city,
       s.seller_state AS merchant_state, s.seller_zip_code_prefix AS zip_code_prefix,
       c.latitude, c.longitude, c.geo_points
FROM stg_sellers s LEFT JOIN centroids c ON s.seller_zip_code_prefix = c.zip_code_prefix""")
