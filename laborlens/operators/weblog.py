"""Web-server access logs: parsing, request counts and IP lists per user.

A line is split on single spaces (two spaces give an empty token); token 0
is the client IP and token 2 the user id, both kept as text.  Lines with
fewer than three tokens are quarantined.

One user (a crawler) can make a large share of all requests.  Per-user
results therefore aggregate in two levels: requests are first counted per
(user, ip), which combines on the map side, and lists are built from those
counts, so no task ever gathers a heavy user's raw rows.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tokens(line):
    return F.split(line, " ", -1)


def parse_weblog(lines: DataFrame) -> DataFrame:
    """All lines with ``ok`` (at least three tokens), ip and user_id."""
    t = _tokens(F.col("line"))
    return lines.select(
        "line_id",
        "file_name",
        "line",
        (F.size(t) >= 3).alias("ok"),
        F.get(t, 0).alias("ip"),
        F.get(t, 2).alias("user_id"),
    )


def weblog_requests(lines: DataFrame) -> DataFrame:
    return parse_weblog(lines).where(F.col("ok")).select("line_id", "file_name", "ip", "user_id")


def rejected_weblog_lines(lines: DataFrame) -> DataFrame:
    return parse_weblog(lines).where(~F.col("ok")).select("line_id", "file_name", "line")


def requests_per_user(requests: DataFrame) -> DataFrame:
    return requests.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))


def visit_frequency(per_user: DataFrame) -> DataFrame:
    """Users per request count, with the label ``(visits:users)``."""
    out = per_user.groupBy(F.col("requests").alias("visits")).agg(F.count(F.lit(1)).alias("users"))
    return out.select(
        F.col("visits").cast("bigint"),
        F.col("users").cast("bigint"),
        F.format_string("(%d:%d)", F.col("visits"), F.col("users")).alias("label"),
    )


def ip_counts(requests: DataFrame) -> DataFrame:
    """Requests per (user, ip): the map-side-combined first level."""
    return requests.groupBy("user_id", "ip").agg(F.count(F.lit(1)).alias("n"))


def user_ip_lists(requests: DataFrame) -> DataFrame:
    """Every IP of each user, one entry per request, sorted ascending.

    The list is assembled from (ip, count) pairs, so the grouped state is
    one entry per distinct IP; repeats are expanded only in the output row.
    """
    pairs = ip_counts(requests).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("ip", "n"))).alias("pairs")
    )
    return pairs.select(
        "user_id", F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["ip"], p["n"].cast("int")))).alias("ips")
    )


def user_distinct_ips(requests: DataFrame) -> DataFrame:
    """Distinct IPs of each user, sorted, with their number."""
    out = ip_counts(requests).groupBy("user_id").agg(F.sort_array(F.collect_list("ip")).alias("ips"))
    return out.withColumn("n_ips", F.size("ips").cast("bigint"))


def account_ids(accounts: DataFrame) -> DataFrame:
    """Field 0 of each account line, exact text."""
    return accounts.select(F.get(F.split(F.col("line"), ",", -1), 0).alias("user_id"))


def account_ip_lists(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """IP lists of users with an account.

    Requests are filtered first, so no list is built for anyone else; as a
    semi-join, an account line that occurs twice repeats nothing.
    """
    return user_ip_lists(requests.join(account_ids(accounts), "user_id", "left_semi"))


def top_users(per_user: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most requests, ties by user id, with a rank."""
    order = [F.col("requests").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "requests"
    ).orderBy("rank")


def request_time(line: Column) -> Column:
    """The instant between the first ``[`` and the next ``]``; null when unreadable."""
    return F.try_to_timestamp(F.regexp_extract(line, r"^[^\[]*\[([^\]]*)\]", 1), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def request_day(line: Column) -> Column:
    """The day written behind the first ``[``, whatever the time zone; null when unreadable."""
    return F.try_to_date(F.regexp_extract(line, r"^[^\[]*\[(\d\d/[A-Z][a-z][a-z]/\d{4}):", 1), "dd/MMM/yyyy")


def dated_requests(lines: DataFrame) -> DataFrame:
    """``day`` and ``user_id`` of every request with a readable day."""
    parsed = parse_weblog(lines).where(F.col("ok"))
    return parsed.select(request_day(F.col("line")).alias("day"), "user_id").where(F.col("day").isNotNull())


def number_visits(parts: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Number the visits that the rows (visit_start, visit_end) of equal ``keys`` form, as ``_visit``."""
    order = Window.partitionBy(*keys).orderBy("visit_start", "visit_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("visit_start") > F.max("visit_end").over(before) + F.expr(f"INTERVAL {gap}")
    return parts.withColumn("_new", F.coalesce(new, F.lit(True)).cast("int")).withColumn("_visit", F.sum("_new").over(order))


def merge_visits(parts: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Merge (visit_start, visit_end, requests) rows of equal ``keys`` that are at most ``gap`` apart.

    Rows may overlap, and rows that were merged before can be merged again
    with others."""
    return number_visits(parts, keys, gap).groupBy(*keys, "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests")
    ).drop("_visit")


def daily_visits(lines: DataFrame, gap: str = "30 MINUTES") -> DataFrame:
    """Visits of each known user within each day, which parts what runs on across midnight."""
    known = parse_weblog(lines).where(F.col("ok") & (F.col("user_id") != "-"))
    timed = known.select("user_id", request_time(F.col("line")).alias("visit_start")).where(F.col("visit_start").isNotNull())
    instants = timed.groupBy("user_id", "visit_start").agg(F.count(F.lit(1)).alias("requests"))
    parts = instants.select("user_id", F.to_date("visit_start").alias("day"), "visit_start", F.col("visit_start").alias("visit_end"), "requests")
    return merge_visits(parts, ["user_id", "day"], gap).drop("day")


def user_visits(lines: DataFrame, gap: str = "30 MINUTES") -> DataFrame:
    """Visits of each known user: requests no more than ``gap`` after the one before.

    Visits are built per user and day first and then merged across days, so
    the requests of one very busy user are spread over as many tasks as days.
    """
    return merge_visits(daily_visits(lines, gap), ["user_id"], gap)


def requested_page(line: Column) -> Column:
    """The second part of the quoted request; null without one."""
    request = F.regexp_extract(line, r'^[^"]*"([^"]*)"', 1)
    return F.nullif(F.get(F.split(request, " ", -1), 1), F.lit(""))


def _utc_day(instant: Column) -> Column:
    """Days since 1970 in UTC, which never go back as local dates can when clocks change."""
    return F.floor(F.unix_seconds(instant) / 86400)


def visit_pages(lines: DataFrame, gap: str = "30 MINUTES") -> DataFrame:
    """The ``pages`` of every visit with two or more, by time and line; repeated lines count once.

    As in ``user_visits``, the requests of a day are put together first and
    those parts are then merged across days.  Lines are told apart by user,
    time, page and a 64-bit hash of their text, so the text itself stays where
    it is read.
    """
    known = parse_weblog(lines).where(F.col("ok") & (F.col("user_id") != "-"))
    timed = known.select(
        "user_id", "line_id", request_time(F.col("line")).alias("visit_start"), requested_page(F.col("line")).alias("page"), F.xxhash64("line").alias("text")
    ).where(F.col("visit_start").isNotNull())
    once = timed.groupBy("user_id", "visit_start", "page", "text").agg(F.min("line_id").alias("line_id")).drop("text")
    once = once.withColumns({"visit_end": F.col("visit_start"), "day": _utc_day(F.col("visit_start"))})
    step = F.when(F.col("page").isNotNull(), F.struct("visit_start", "line_id", "page"))
    daily = number_visits(once, ["user_id", "day"], gap).groupBy("user_id", "day", "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.collect_list(step).alias("steps")
    )
    # A part further than the gap from midnight is a whole visit, and one page makes no path.
    goes_on = (_utc_day(F.col("visit_start") - F.expr(f"INTERVAL {gap}")) < F.col("day")) | (_utc_day(F.col("visit_end") + F.expr(f"INTERVAL {gap}")) > F.col("day"))
    daily = daily.where(goes_on | (F.size("steps") > 1)).drop("day", "_visit")
    visits = number_visits(daily, ["user_id"], gap).groupBy("user_id", "_visit").agg(F.flatten(F.collect_list("steps")).alias("steps"))
    return visits.where(F.size("steps") > 1).select(F.sort_array("steps")["page"].alias("pages"))


def frequent_paths(visits: DataFrame, one_in: int = 1000) -> DataFrame:
    """Page sequences of any length that at least one in ``one_in`` visits, and two at least, contain in order.

    ``visits`` has an array ``pages`` per visit and is read several times.
    Other pages may lie between those of a path.
    """
    n, longest = visits.agg(F.count(F.lit(1)), F.max(F.size("pages"))).first()
    if n < 2:
        return visits.where(F.lit(False)).select(F.col("pages").alias("path"), F.size("pages").alias("length"), F.lit(0).cast("bigint").alias("visits"))
    least = max(2, -(-n // one_in))
    # Half a visit below the least number keeps rounding from changing it.
    miner = PrefixSpan(minSupport=(least - 0.5) / n, maxPatternLength=longest, sequenceCol="steps")
    found = miner.findFrequentSequentialPatterns(visits.select(F.transform("pages", lambda page: F.array(page)).alias("steps")))
    paths = found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("visits"))
    return paths.select("path", F.size("path").alias("length"), "visits").where("length > 1")


# HyperLogLog sketches of at most 2**14 registers: about 0.8% standard error
# for large numbers, next to none for small ones.
SKETCH_BITS = 14


def day_sketches(requests: DataFrame) -> DataFrame:
    """One sketch per ``day`` of its known users, of bounded size however many there are."""
    known = requests.where(F.col("user_id") != "-")
    return known.groupBy("day").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def period_users(sketches: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct users of the periods that end with each day, from day sketches alone.

    A day may have several sketches, one per load that brought lines for it.
    Every sketch serves the days whose longest period it falls into.
    """
    served = sketches.select("users", F.col("day").alias("of"), F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ago"))
    served = served.withColumn("day", F.date_add("of", F.col("ago"))).join(sketches.select("day").distinct(), "day", "left_semi")
    merged = {f"users_{n}": F.hll_union_agg(F.when(F.col("ago") < n, F.col("users"))) for n in periods}
    return served.groupBy("day").agg(*[F.hll_sketch_estimate(sketch).cast("bigint").alias(name) for name, sketch in merged.items()])
