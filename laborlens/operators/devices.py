"""Mobile-device status logs with a per-line delimiter.

Each line starts with a 19-character time, so its 20th character is the
line's delimiter (comma, pipe, slash, ...), taken literally.  Accepted lines
have exactly 14 fields, trailing empty fields not counted.  The job keeps the
date, the maker (field 1 up to its first space), the device id and the
coordinates, all as text.  Lines are independent, so the same function
serves batch and streaming input.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions.text import field_count, literal_split_pattern
from laborlens.session import stored

DEVICE_FIELDS = 14
DELIMITER_POSITION = 20
DEVICE_COLUMNS = ("line_id", "date", "manufacturer", "device_id", "latitude", "longitude")


def parse_device_status(lines: DataFrame) -> DataFrame:
    """All lines with the rejection ``reason`` (null when accepted) and the
    five output fields."""
    short = F.length(F.col("line")) < DELIMITER_POSITION
    # A short line has no delimiter; a null one keeps split from seeing an
    # empty pattern.
    delim = F.when(~short, F.substring(F.col("line"), DELIMITER_POSITION, 1))
    fields = F.split(F.col("line"), literal_split_pattern(delim), -1)
    n = field_count(F.col("line"), delim)
    reason = F.when(short, F.lit("short")).when(n != DEVICE_FIELDS, F.lit("field_count"))
    return lines.select(
        "line_id",
        "line",
        reason.alias("reason"),
        F.when(~short, n).alias("fields"),
        F.get(fields, 0).alias("date"),
        F.substring_index(F.get(fields, 1), " ", 1).alias("manufacturer"),
        F.get(fields, 2).alias("device_id"),
        F.get(fields, 12).alias("latitude"),
        F.get(fields, 13).alias("longitude"),
    )


def clean_device_status(lines: DataFrame) -> DataFrame:
    return parse_device_status(lines).where(F.col("reason").isNull()).select(*DEVICE_COLUMNS)


def rejected_device_lines(lines: DataFrame) -> DataFrame:
    return parse_device_status(lines).where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def device_text_lines(clean: DataFrame) -> DataFrame:
    """``date,manufacturer,device_id,latitude,longitude`` lines."""
    return clean.select(
        F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in DEVICE_COLUMNS[1:]]).alias("value")
    )


_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def reported_points(clean: DataFrame) -> DataFrame:
    """Distinct positions in degrees with their number of reports.

    Both coordinates must be plain decimal numbers on the globe; 0, 0 means unknown."""
    latitude, longitude = (F.when(F.col(c).rlike(_DECIMAL), F.col(c).try_cast("double")).alias(c) for c in ("latitude", "longitude"))
    points = clean.select(latitude, longitude).where("abs(latitude) <= 90 and abs(longitude) <= 180 and not (latitude = 0 and longitude = 0)")
    return points.groupBy("latitude", "longitude").agg(F.count("*").alias("points"))


def location_clusters(clean: DataFrame, k: int = 5, starts: int = 10) -> DataFrame:
    """Centres of the ``k`` groups that the reported positions fall into, with the points of each.

    k-means over distinct positions, weighted by their reports.  It can settle
    in a poor arrangement, so it starts ``starts`` times from other centres, and
    the one with the smallest sum of squared distances counts.  With no more
    than ``k`` distinct positions each is a centre of its own.
    """
    points = stored(reported_points(clean), "reported-points")
    few = points.limit(k + 1).collect()
    if len(few) <= k:
        return clean.sparkSession.createDataFrame(few, points.schema)
    placed = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points)
    models = [KMeans(k=k, seed=seed, weightCol="points", maxIter=300, tol=1e-4).fit(placed) for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    sizes = best.transform(placed).groupBy("prediction").agg(F.sum("points").alias("points")).collect()
    centres = best.clusterCenters()
    return clean.sparkSession.createDataFrame([(*map(float, centres[r["prediction"]]), r["points"]) for r in sizes], points.schema)
