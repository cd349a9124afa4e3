"""Named queries over the web log, the account export and the device status
log.  Each takes ``(spark, root)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlens.operators import devices as DV
from laborlens.operators import weblog as WL
from laborlens.session import stored
from laborlens.sources.tables import ACCOUNTS, DEVICE_STATUS, WEBLOG, read_table


def weblog_parse(spark: SparkSession, root: str) -> DataFrame:
    return WL.weblog_requests(read_table(spark, root, WEBLOG))


def weblog_rejected(spark: SparkSession, root: str) -> DataFrame:
    return WL.rejected_weblog_lines(read_table(spark, root, WEBLOG))


def requests_per_user(spark: SparkSession, root: str) -> DataFrame:
    return WL.requests_per_user(weblog_parse(spark, root))


def visit_frequency(spark: SparkSession, root: str) -> DataFrame:
    return WL.visit_frequency(requests_per_user(spark, root))


def user_ip_lists(spark: SparkSession, root: str) -> DataFrame:
    return WL.user_ip_lists(weblog_parse(spark, root))


def user_distinct_ips(spark: SparkSession, root: str) -> DataFrame:
    return WL.user_distinct_ips(weblog_parse(spark, root))


def account_ip_lists(spark: SparkSession, root: str) -> DataFrame:
    return WL.account_ip_lists(weblog_parse(spark, root), read_table(spark, root, ACCOUNTS))


def top_requesting_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return WL.top_users(requests_per_user(spark, root), k)


def device_status_clean(spark: SparkSession, root: str) -> DataFrame:
    return DV.clean_device_status(read_table(spark, root, DEVICE_STATUS))


def device_status_rejected(spark: SparkSession, root: str) -> DataFrame:
    return DV.rejected_device_lines(read_table(spark, root, DEVICE_STATUS))


def user_visits(spark: SparkSession, root: str) -> DataFrame:
    return WL.user_visits(read_table(spark, root, WEBLOG))


def visit_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Pages that users often request one after another within a visit."""
    return WL.frequent_paths(stored(WL.visit_pages(read_table(spark, root, WEBLOG)), "visit-pages"))


def device_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    return DV.location_clusters(device_status_clean(spark, root))


def monthly_users_sketch(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per day, week and month, from day summaries that are stored first.

    Lines that come later are summarized on their own and added to the same folder."""
    return WL.period_users(stored(WL.day_sketches(WL.dated_requests(read_table(spark, root, WEBLOG))), "day-sketches"))
