"""Menus and their customers: what the same people order, and which menu a search meant."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulytics.plans.users import SEARCH, is_user
from menulytics.session import shared_dir

ORDERED_TOGETHER = "menus array<string>, also_ordered string, buyers bigint, confidence double, lift double"


def menus_ordered_together(orders: DataFrame, min_buyers: int = 3, min_percent: int = 1) -> DataFrame:
    """Which other menu the buyers of some menus order too, for every set of menus that enough
    buyers have all ordered.

    A buyer's basket holds each menu once, so even the busiest account is one small row before the
    frequent sets are searched. confidence: of the buyers of ``menus``, the share that also ordered
    the other; lift: that share over its share among all buyers.
    """
    spark = orders.sparkSession
    shared_dir(spark)
    bought = orders.where(F.col("description").isNotNull() & is_user(F.col("uid")))
    baskets = bought.groupBy("uid").agg(F.collect_set("description").alias("items")).checkpoint()
    n = baskets.count()
    if not n:
        return spark.createDataFrame([], ORDERED_TOGETHER)
    least = max(min_buyers, -(-n * min_percent // 100))
    # Half a basket less, so that rounding can't raise the limit.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n), minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("menus"),
        F.col("consequent")[0].alias("also_ordered"),
        F.round(F.col("support") * n).cast("bigint").alias("buyers"),
        "confidence",
        "lift",
    )


def menu_recommendations(orders: DataFrame, start: dt.date, per_buyer: int = 3, smoothing: int = 20) -> DataFrame:
    """For each buyer the menus that they are likeliest to want next of those they never ordered:
    uid, rank and menu, learned from the orders before ``start`` (midnight UTC).

    A menu's score is the mean, over the buyer's menus, of the share of those menus' buyers that
    ordered it too. ``smoothing`` buyers of average taste are added to each menu, so that few buyers
    don't outweigh what is popular with all.

    Many buyers have ordered the same menus, so everything is worked out once per distinct basket.
    """
    before = F.col("event_timestamp") < F.lit(dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc))
    bought = orders.where(before & F.col("description").isNotNull() & is_user(F.col("uid")))
    baskets = bought.groupBy("uid").agg(F.array_sort(F.collect_set("description")).alias("basket"))
    shared_dir(orders.sparkSession)
    baskets = baskets.checkpoint()
    kinds = baskets.groupBy("basket").agg(F.count("*").alias("n"))

    held = kinds.select("basket", "n", F.explode("basket").alias("has"))
    both = held.select("has", "n", F.explode("basket").alias("menu")).groupBy("has", "menu").agg(F.sum("n").alias("both"))
    buyers = both.where("has = menu").select("menu", F.col("both").alias("buyers"))
    shares = both.join(buyers.withColumnRenamed("menu", "has"), "has").where("has <> menu")
    shares = shares.select("has", "menu", (F.col("both") / (F.col("buyers") + smoothing)).alias("share"))

    # The most popular menus are always candidates, enough of them to fill every buyer's list.
    by_buyers = F.sort_array(F.collect_list(F.struct((-F.col("buyers")).alias("less"), "menu")))
    popular = buyers.agg(by_buyers.alias("popular"))  # one row
    unknown = F.slice("popular", F.lit(1), F.size("basket") + per_buyer)["menu"]
    fillers = kinds.crossJoin(popular).select("basket", F.explode(unknown).alias("menu"), F.lit(0.0).alias("share"))
    liked = held.join(shares, "has").select("basket", "menu", "share").unionByName(fillers)
    liked = liked.where(~F.array_contains("basket", F.col("menu")))
    liked = liked.groupBy("basket", "menu").agg(F.sum("share").alias("share"))

    weight = held.join(buyers.withColumnRenamed("menu", "has"), "has").groupBy("basket")
    weight = weight.agg(F.sum(smoothing / (F.col("buyers") + smoothing)).alias("weight"))
    everyone = kinds.agg(F.sum("n").alias("everyone"))  # one row
    scored = liked.join(weight, "basket").join(buyers, "menu").crossJoin(everyone)
    score = F.col("share") + F.col("weight") * F.col("buyers") / F.col("everyone")
    best = Window.partitionBy("basket").orderBy(score.desc(), F.desc("buyers"), "menu")
    ranked = scored.select("basket", "menu", F.row_number().over(best).alias("rank")).where(F.col("rank") <= per_buyer)
    return baskets.join(ranked, "basket").select("uid", "rank", "menu")


def plain_text(text: Column) -> Column:
    """Text in lower case, with single spaces inside and no white space around."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _pieces(text: Column, pieces: int, reach: int) -> Column:
    """Where the equal pieces of a text lie that is up to ``reach`` code points shorter or longer than
    ``text``, and up to ``reach`` code points from there: rows of length, number and shift."""
    moves = range(-reach, reach + 1)
    length = F.char_length(text)
    places = [F.struct((length + more).alias("length"), F.lit(i).alias("number"), F.lit(shift).alias("shift"))
              for more in moves for i in range(pieces) for shift in moves]
    return F.inline(F.array(*places))


def _with_keys(texts: DataFrame, column: str, pieces: int, reach: int = 0) -> DataFrame:
    """The distinct texts with a key for each of their pieces (see ``_pieces``)."""
    placed = texts.select(column).distinct().select(column, _pieces(F.col(column), pieces, reach))
    edge = [F.floor(F.col("length") * (F.col("number") + i) / pieces).cast("int") for i in (0, 1)]
    placed = placed.withColumn("start", edge[0] + F.col("shift")).withColumn("size", edge[1] - edge[0])
    inside = "length >= 0 and start >= 0 and start + size <= char_length(" + column + ")"
    key = F.xxhash64("number", "length", F.substring(column, F.col("start") + 1, F.col("size")))
    return placed.where(inside).select(column, key.alias("key"))


def closest_texts(left: DataFrame, term: str, right: DataFrame, other: str, max_distance: int) -> DataFrame:
    """For each distinct ``term`` the closest ``other`` text within ``max_distance`` edits, of several
    the first by code points: term, other, edit_distance. Terms without one are left out.

    A text cut into one piece more than edits allowed keeps at least one piece whole, moved by no
    more than the edits. Joining on such pieces finds all pairs in reach without comparing the rest.
    """
    keys = _with_keys(right, other, max_distance + 1)
    pairs = _with_keys(left, term, max_distance + 1, max_distance).join(keys, "key")
    pairs = pairs.withColumn("edit_distance", F.levenshtein(F.col(term), F.col(other), max_distance))
    best = pairs.where("edit_distance >= 0").groupBy(term).agg(F.min(F.struct("edit_distance", other)).alias("best"))
    return best.select(term, f"best.{other}", "best.edit_distance")


def search_menu_matches(events: DataFrame, orders: DataFrame, max_distance: int = 2) -> DataFrame:
    """The menu that each search term means, misspelled or not; null where no menu is within
    ``max_distance`` edits. Case and white space don't matter."""
    searched = events.where((F.col("event_type") == SEARCH) & F.col("description").isNotNull())
    terms = searched.groupBy(plain_text(F.col("description")).alias("term")).agg(F.count("*").alias("searches"))
    menus = orders.select(plain_text(F.col("description")).alias("menu")).where("menu <> ''")
    return terms.join(closest_texts(terms, "term", menus, "menu", max_distance), "term", "left")
