"""The network of artists who are credited on songs together.

Links are one row per ordered pair of names.  The passes over them keep one
narrow row per name, so no name's partners are ever gathered, and each pass is
checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.functions.words import credited_names
from chartpulse.operators.charts import filter_chart
from chartpulse.session import checkpoint_root


def joint_credits(charts: DataFrame) -> DataFrame:
    """Credits with several names: ``names`` and the number of top200 ``songs`` that carry them."""
    songs = filter_chart(charts).filter(F.col("artist").isNotNull()).select("title", "artist").distinct()
    return (songs.groupBy("artist").agg(F.count(F.lit(1)).alias("songs"))
            .select(credited_names(F.col("artist")).alias("names"), "songs").filter(F.size("names") > 1))


def partner_links(credits: DataFrame) -> DataFrame:
    """``name, partner, songs`` for every two names credited together, in both orders."""
    return (credits.select(F.explode("names").alias("name"), "names", "songs")
            .select("name", F.explode("names").alias("partner"), "songs").filter(F.col("name") != F.col("partner"))
            .groupBy("name", "partner").agg(F.sum("songs").alias("songs")))


def circles(links: DataFrame) -> DataFrame:
    """``name, circle``: the first name among all that a name is linked with, directly or through others.

    In each pass a name takes the first circle around it, and then the circle
    which that one has reached, so long chains of partners take few passes."""
    found = (links.groupBy("name").agg(F.min("partner").alias("partner"))
             .select("name", F.least("name", "partner").alias("circle"), F.lit(True).alias("moved")).checkpoint())
    while not found.filter("moved").isEmpty():
        around = (links.join(found.select(F.col("name").alias("partner"), "circle"), "partner")
                  .groupBy("name").agg(F.min("circle").alias("near")))
        near = found.join(around, "name").select("name", "circle", F.least("circle", "near").alias("near"))
        reached = found.select(F.col("name").alias("near"), F.col("circle").alias("next"))
        found = (near.join(reached, "near")
                 .select("name", F.col("next").alias("circle"), (F.col("next") < F.col("circle")).alias("moved")).checkpoint())
    return found.select("name", "circle")


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``name, influence``: every name passes its influence on to its partners by their joint songs.

    Solves ``x = 1 - damping + damping * (what the partners pass on)``.  Links
    count the same in both directions, so the eigenvalues of a pass are real
    and within ``damping``, and Chebyshev's weights for successive passes make
    the error fall by almost half with each.  Ends when no value changes by
    more than its share ``tolerance``."""
    totals = links.groupBy(F.col("name").alias("partner")).agg(F.sum("songs").alias("total"))
    shares = links.join(totals, "partner").select("name", "partner", (F.lit(damping) * F.col("songs") / F.col("total")).alias("share")).checkpoint()
    values = totals.select(F.col("partner").alias("name"), F.lit(1.0).alias("value"), F.lit(1.0).alias("before")).checkpoint()
    weight, change = 1.0, None
    while change is None or change > tolerance:
        passed = (shares.join(values.select(F.col("name").alias("partner"), "value"), "partner")
                  .groupBy("name").agg(F.sum(F.col("share") * F.col("value")).alias("passed")))
        step = F.lit(weight) * (F.lit(1 - damping) + F.col("passed") - F.col("before"))
        values = values.join(passed, "name").select("name", (F.col("before") + step).alias("value"), F.col("value").alias("before")).checkpoint()
        change = values.agg(F.max(F.abs(F.col("value") - F.col("before")) / F.abs("value"))).first()[0] or 0.0
        weight = 1 / (1 - damping ** 2 * weight / (2 if weight == 1.0 else 4))
    return values.select("name", F.col("value").alias("influence"))


def collaboration_network(charts: DataFrame) -> DataFrame:
    """Per artist with partners: partners, joint songs, circle and influence."""
    checkpoint_root(charts.sparkSession)  # makes sure that there is a checkpoint folder
    credits = joint_credits(charts).checkpoint()
    links = partner_links(credits).checkpoint()
    partners = links.groupBy("name").agg(F.count(F.lit(1)).alias("partners"))
    songs = credits.select(F.explode("names").alias("name"), "songs").groupBy("name").agg(F.sum("songs").alias("joint_songs"))
    return (partners.join(songs, "name").join(circles(links), "name").join(influence(links), "name")
            .select(F.col("name").alias("artist"), "partners", "joint_songs", "circle", "influence"))
