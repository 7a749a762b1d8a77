"""Adverts over time and beside each other: price changes, comparables, same homes, daily stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propsift.operators.graph import components, links_by_value
from propsift.operators.sequence import CHUNK, in_chunks
from propsift.sources.zones import stored_lookup

ALIKE = ["city", "sector", "prop_type"]


def price_revisions(sightings: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every sighting whose price differs from the one before it under the same url.

    Repeated rows of one ``ingest_seq`` are one sighting.  ``change_pct`` is null
    after a price of 0.
    """
    rows = sightings.select("ingest_seq", "url", "price", "scraped_at").dropDuplicates(["ingest_seq"])
    before = Window.partitionBy("chunk", "url").orderBy("ingest_seq")
    changes = in_chunks(rows, ["url", "ingest_seq"], 1, chunk).withColumn("previous_price", F.lag("price").over(before))
    return changes.where("home AND previous_price <> price").select(
        "ingest_seq", "url", "previous_price", "price",
        F.try_divide((F.col("price") - F.col("previous_price")) * 100.0, F.col("previous_price")).alias("change_pct"),
        "scraped_at",
    )


def comparable_estimates(listings: DataFrame, k: int = 5, chunk: int = CHUNK) -> DataFrame:
    """Value of every advert by the median rate of the ``k`` most similar others.

    An advert is a url, shown by its first row.  Others of the same city, sector
    and type compare, nearest area first, then smaller ``ingest_seq``; an advert
    without one of these has no comparables.  The nearest ``k`` others lie within
    ``k`` distinct areas on either side, and among the first ``k + 1`` adverts of
    each area, so no advert is ever paired with its whole group.
    """
    columns = ["ingest_seq", "price", *ALIKE, "area", "price_per_sqft"]
    adverts = listings.groupBy("url").agg(F.min_by(F.struct(*columns), "ingest_seq").alias("r")).select("url", "r.*")
    first = F.row_number().over(Window.partitionBy(*ALIKE, "area").orderBy("ingest_seq"))
    known = adverts.dropna(subset=[*ALIKE, "area"]).withColumn("nth", first).where(F.col("nth") <= k + 1)
    areas = known.groupBy(*ALIKE, "area").agg(F.collect_list(F.struct("area", "ingest_seq", "price_per_sqft")).alias("here"))
    around = Window.partitionBy("chunk", *ALIKE).orderBy("area").rowsBetween(-k, k)
    near = in_chunks(areas, [*ALIKE, "area"], k, chunk).withColumn("near", F.flatten(F.collect_list("here").over(around)))
    with_near = adverts.join(near.where("home").select(*ALIKE, "area", "near"), [*ALIKE, "area"], "left")
    others = F.filter("near", lambda o: o["ingest_seq"] != F.col("ingest_seq"))
    ranked = F.array_sort(F.transform(others, lambda o: F.struct(
        F.abs(o["area"] - F.col("area")).alias("apart"), o["ingest_seq"].alias("seq"), o["price_per_sqft"].alias("rate"))))
    used = with_near.withColumn("used", F.slice(F.coalesce(ranked, F.array()), 1, k))
    rates = used.withColumn("rates", F.array_sort(F.filter("used.rate", lambda r: r.isNotNull())))
    middle = F.expr("(get(rates, CAST((size(rates) - 1) DIV 2 AS INT)) + get(rates, CAST(size(rates) DIV 2 AS INT))) / 2")
    return rates.withColumn("comparable_rate", F.when(F.size("rates") > 0, middle)).select(
        "ingest_seq", "url", "price", F.size("used").alias("comparables"), "comparable_rate",
        (F.col("area") * F.col("comparable_rate")).alias("estimate"),
    )


def same_home_groups(listings: DataFrame) -> DataFrame:
    """The home of every stored listing: rows that share a url or a fingerprint, through any number of steps.

    ``home_id`` is the home's smallest ``ingest_seq``, ``home_rows`` its distinct ones.
    """
    rows = listings.select("ingest_seq", "url", "property_hash").dropDuplicates(["ingest_seq"])
    links = links_by_value(rows, "ingest_seq", "url").unionByName(links_by_value(rows, "ingest_seq", "property_hash"))
    linked = components(links)
    homes = rows.select("ingest_seq").join(linked.withColumnRenamed("node", "ingest_seq"), "ingest_seq", "left").select(
        "ingest_seq", F.coalesce("root", "ingest_seq").alias("home_id")
    )
    return homes.join(homes.groupBy("home_id").agg(F.count("*").alias("home_rows")), "home_id").select(
        "ingest_seq", "home_id", "home_rows"
    )


def market_stock(sightings: DataFrame) -> DataFrame:
    """Adverts on the market per city and calendar day, with their median price.

    An advert is a url within a city, on the market from its first to its last
    sighting, at the price last seen.  Sightings are reduced to one a day first.
    The live adverts are then counted per price, in stretches of days over which
    the count stays, so no advert is repeated for every day it is live.
    """
    timed = sightings.where("scraped_at IS NOT NULL").withColumn("day", F.to_date("scraped_at"))
    latest = F.max_by("price", F.struct("scraped_at", "ingest_seq")).alias("price")
    advert = Window.partitionBy("city", "url").orderBy("day")
    daily = stored_lookup(timed.groupBy("city", "url", "day").agg(latest).select(
        "city", "price", "day", F.lag("day").over(advert).isNull().alias("appears"), F.lead("day").over(advert).alias("next")
    ), "adverts-by-day")

    until = F.coalesce("next", F.date_add("day", 1))
    steps = F.array(F.struct("day", F.lit(1).alias("step")), F.struct(until.alias("day"), F.lit(-1).alias("step")))
    changes = daily.select("city", "price", F.inline(steps)).groupBy("city", "price", "day").agg(F.sum("step").alias("step"))
    price = Window.partitionBy("city", "price").orderBy("day")
    counts = changes.select("city", "price", "day", F.sum("step").over(price).alias("live"), F.lead("day").over(price).alias("next"))
    days = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day")
    live = counts.where("live > 0").select("city", "price", "live", days)

    flows = daily.groupBy("city", "day").agg(
        F.count_if("appears").alias("appeared"), F.count_if(F.col("next").isNull()).alias("last_seen")
    )
    calendar = daily.groupBy("city").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    every = calendar.unionByName(flows, allowMissingColumns=True).unionByName(live, allowMissingColumns=True)
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("live", "appeared", "last_seen")]
    return every.groupBy("city", "day").agg(*totals, F.percentile("price", F.lit(0.5), F.col("live")).alias("median_price"))
