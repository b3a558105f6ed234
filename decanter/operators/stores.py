"""Reports on stores: what they buy together, one clean record for each, and their share of nearby sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.functions import values as V
from decanter.operators.classify import with_label
from decanter.operators.quality import current_lines
from decanter.session import checkpoint_root


def category_affinity(sales: DataFrame) -> DataFrame:
    """Pairs of categories that occur in the same baskets, with their lift.

    ``sales`` has store_id, sale_day (a date) and category_name. A basket holds the
    distinct categories of one store in one calendar month, so it is never larger
    than the catalogue and repeated lines add nothing. Lift above 1 means that two
    categories meet more often than by chance.

    Every basket also holds an empty name, which no category has. Pairs with it
    count the baskets of one category, and its pair with itself counts all, so a
    single count gives all figures.
    """
    month = V.month_number(F.col("sale_day"))
    held = sales.select("store_id", month.alias("month"), F.col("category_name").alias("name")).distinct()
    baskets = held.groupBy("store_id", "month").agg(F.array_sort(F.array_append(F.collect_list("name"), F.lit(""))).alias("names"))
    firsts = baskets.select("names", F.posexplode("names").alias("at", "a"))
    later = F.filter("names", lambda name, place: (place > F.col("at")) | (name == ""))
    pairs = firsts.select("a", F.explode(later).alias("b")).where("a = '' or b != ''")
    checkpoint_root(sales.sparkSession)
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    single = counts.where("a = '' and b != ''")
    every = counts.where("a = '' and b = ''").select(F.col("n").alias("n_all"))
    return (
        counts.where("a != ''")
        .join(single.select(F.col("b").alias("a"), F.col("n").alias("n_a")), "a")
        .join(single.select("b", F.col("n").alias("n_b")), "b")
        .join(F.broadcast(every))  # one row
        .select(
            F.col("a").alias("category_a"),
            F.col("b").alias("category_b"),
            F.col("n").alias("n_both"),
            "n_a",
            "n_b",
            (F.col("n").cast("double") * F.col("n_all") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


STORE_FIELDS = ("store_title", "street", "city", "postal_code")


def store_directory(sales: DataFrame, **measures: Column) -> DataFrame:
    """One record per store_id: the most frequent value of each field and of the map position.

    Each field is settled on its own, empty values don't count, and ties go to the
    lowest value; a field that is always empty is null. Positions are compared as
    numbers. All fields are settled in one pass, and each task sends one row per store.
    ``measures`` are further aggregates to add under their names.
    """

    def settled(value: Column) -> Column:
        return F.mode(value, deterministic=True)

    point = V.point_struct(F.col("location"))
    # Adding 0 makes -0 and 0 the same position.
    position = F.when(point.isNotNull(), F.struct((point.longitude + 0.0).alias("longitude"), (point.latitude + 0.0).alias("latitude")))
    return (
        sales.groupBy("store_id")
        .agg(
            *[settled(F.when(F.col(name) != "", F.col(name))).alias(name) for name in STORE_FIELDS],
            settled(position).alias("position"),
            F.count(F.lit(1)).alias("n_lines"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("store_id", *STORE_FIELDS, "position.longitude", "position.latitude", "n_lines", *measures)
    )


def clean_sales(sales: DataFrame, directory: DataFrame) -> DataFrame:
    """Each invoice once, by its latest line, with its label and its store's settled city and position.

    ``sales`` has one row per valid line: invoice, arrived_at, line_id, sale_date (a
    date), store_id, category_name and sale_amount. City and position are null where
    the directory has none.
    """
    latest = with_label(current_lines(sales))
    placed = latest.join(directory.select("store_id", "city", "longitude", "latitude"), "store_id", "left")
    return placed.select(
        "invoice", "line_id", "sale_date", "store_id", "city", "longitude", "latitude", "category_name", "label", "sale_amount"
    )


EARTH_RADIUS_KM = 6371.0


def distance_km(longitude: Column, latitude: Column, other_longitude: Column, other_latitude: Column) -> Column:
    """Great-circle distance between two positions in degrees."""

    def half_chord(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), 2)

    across = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half_chord(longitude, other_longitude)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord(latitude, other_latitude) + across, F.lit(1.0))))


def _cell(longitude: Column, latitude: Column, side_km: float) -> dict[str, Column]:
    """The cube of space that a position lies in; cubes have no seam at the poles or the date line."""
    east, north = F.radians(longitude), F.radians(latitude)
    axes = {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}
    return {name: F.floor(axis * EARTH_RADIUS_KM / side_km) for name, axis in axes.items()}


def local_market_share(stores: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Each store's share of the sales of all stores within ``radius_km``, its own included.

    ``stores`` has store_id, longitude, latitude and total_sales (exact). Stores without a
    position on the globe are left out everywhere. Stores at one point count as one
    site, and a site is only compared with those in its own and adjoining cubes whose
    side is the radius. The stores are read three times, so their figures are saved first.
    """
    checkpoint_root(stores.sparkSession)
    wanted = stores.select("store_id", "longitude", "latitude", "total_sales")
    placed = wanted.where("abs(longitude) <= 180 and abs(latitude) <= 90").checkpoint()
    sites = placed.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("n"), F.sum("total_sales").alias("sales"))
    others = sites.withColumns(_cell(F.col("longitude"), F.col("latitude"), radius_km)).withColumnsRenamed(
        {"longitude": "other_longitude", "latitude": "other_latitude"}
    )
    around = sites.select("longitude", "latitude").withColumns(_cell(F.col("longitude"), F.col("latitude"), radius_km))
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    distance = distance_km(*[F.col(name) for name in ("longitude", "latitude", "other_longitude", "other_latitude")])
    local = (
        around.join(others, ["x", "y", "z"])
        .where(distance <= radius_km)
        .groupBy("longitude", "latitude")
        .agg(F.sum("n").alias("n"), F.sum("sales").cast("double").alias("local_sales"))
    )
    own = F.col("total_sales").cast("double")
    return placed.join(local, ["longitude", "latitude"]).select(
        "store_id",
        (F.col("n") - 1).alias("n_rivals"),
        own.alias("own_sales"),
        "local_sales",
        F.when(F.col("local_sales") != 0, own / F.col("local_sales")).alias("share"),
    )
