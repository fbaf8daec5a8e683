"""Readers for the raw tables kept as Parquet in one folder.

The folder holds ``order_rows`` (classic sales export lines), ``order_rows_ext``
(newer layout), ``user_profiles`` (profile-service records), ``weather_replies``
(weather-service replies), ``weather_history`` (replies about past days) and ``products`` (the catalogue),
one ``<name>.parquet`` each.
Parquet lets Spark prune columns and push filters into the scan, so the
readers select nothing themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_ROWS = "order_rows"
ORDER_ROWS_EXT = "order_rows_ext"
USER_PROFILES = "user_profiles"
WEATHER_REPLIES = "weather_replies"
WEATHER_HISTORY = "weather_history"
PRODUCTS = "products"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_ROWS)


def order_rows_ext(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_ROWS_EXT)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_PROFILES)


def weather_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_REPLIES)


def weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_HISTORY)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCTS)
