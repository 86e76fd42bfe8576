"""Viewing KPIs and series: plays, session minutes, completion, viewers, titles.

A play belongs to the date of play_start, also when it runs past midnight;
minutes = play_end - play_start in fractional minutes, negative when the end
precedes the start and NULL while the play is open. Window filters are
half-open ranges on play_start so that they reach the scan.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.config import DEFAULT_SINCE
from kpiforge.functions.dates import anchors, day_of, in_days, month_of, ts_literal
from kpiforge.functions.metrics import as_minutes, micros_between, minutes_between, r2, ratio


#: Parts of one title's plays that different tasks may join with the catalogue.
SALTS = 16


def plays_in(activity: DataFrame, first: date, last: date,
             since: datetime | None = None) -> DataFrame:
    """Plays started on days first..last (and strictly after since, when given), with day, micros and minutes.

    With since left unset the cut-off is midnight of the day before the
    window, which keeps every play of the window.
    """
    cond = in_days("play_start", first, last)
    if since is not None:
        cond = cond & (F.col("play_start") > ts_literal(since))
    return activity.where(cond).withColumns({
        "day": day_of("play_start"),
        "micros": micros_between("play_start", "play_end"),
        "minutes": minutes_between("play_start", "play_end"),
    })


def plays_after(activity: DataFrame, since: datetime = DEFAULT_SINCE) -> DataFrame:
    """Plays strictly after a cut-off, with play_day and minutes; nothing else is dropped."""
    return (activity.where(F.col("play_start") > ts_literal(since))
            .withColumns({"play_day": day_of("play_start"),
                          "minutes": minutes_between("play_start", "play_end")}))


def mean_minutes(micros: str = "micros") -> Column:
    """Mean minutes of the closed plays of a group; NULL without any."""
    return as_minutes(F.sum(micros)) / F.nullif(F.count(micros), F.lit(0))


def catalogue(titles: DataFrame) -> DataFrame:
    """Distinct (title_id, duration) entries; re-cuts with another duration stay."""
    return titles.where(F.col("title_id").isNotNull()).select("title_id", "duration").distinct()


def watched_titles(titles: DataFrame, activity: DataFrame,
                   since: datetime = DEFAULT_SINCE) -> DataFrame:
    """Distinct catalogue entries of titles played strictly after since."""
    played = activity.where((F.col("play_start") > ts_literal(since)) & F.col("title_id").isNotNull())
    return (titles.select("title_id", "duration")
            .join(played.select("title_id").distinct(), "title_id", "left_semi").distinct())


def user_title_day_facts(plays: DataFrame) -> DataFrame:
    """Plays reduced to one row per (day, user_id, title_id): rows, closed rows, microseconds.

    The viewing KPIs of a window all read from this one shuffle; the hot title
    is spread over its viewers instead of sitting in one group.
    """
    return (plays.groupBy("day", "user_id", "title_id")
            .agg(F.count("*").alias("n"), F.count("micros").alias("c"), F.sum("micros").alias("m")))


def play_facts_from(facts: DataFrame) -> DataFrame:
    """Per day: plays, distinct viewers and mean closed minutes, from user_title_day_facts."""
    return (facts.groupBy("day")
            .agg(F.sum("n").alias("plays"), F.count_distinct("user_id").alias("viewers"),
                 ratio(as_minutes(F.sum("m")), F.sum("c")).alias("avg_minutes")))


def completion_from(facts: DataFrame, titles: DataFrame) -> DataFrame:
    """Per day with a matched play: mean minutes / duration, from user_title_day_facts."""
    per_title = (facts.where(F.col("title_id").isNotNull()).groupBy("day", "title_id")
                 .agg(F.sum("m").alias("m"), F.sum("c").alias("n")))
    return _completion(per_title, titles)


def _watched_share() -> Column:
    """Minutes m over a title's duration, as a decimal so that sums are exact."""
    return (as_minutes(F.col("m")) / F.col("duration")).cast("decimal(28,12)")


def _completion(per_title: DataFrame, titles: DataFrame) -> DataFrame:
    valid = F.col("duration").isNotNull() & (F.col("duration") != 0)
    return (per_title.join(catalogue(titles), "title_id")
            .groupBy("day")
            .agg(F.sum(F.when(valid, _watched_share())).alias("ratio_sum"),
                 F.sum(F.when(valid, F.col("n")).otherwise(F.lit(0))).alias("ratio_n"))
            .select("day", ratio(F.col("ratio_sum"), F.when(F.col("ratio_n") > 0, F.col("ratio_n")))
                    .alias("avg_completion")))


def daily_completion_facts(plays: DataFrame, titles: DataFrame) -> DataFrame:
    """Per day with a matched play: the mean of minutes / duration over matched plays.

    A play matches every catalogue entry of its title. Plays are first summed
    per (day, title), which collapses the hot title before the join; since a
    title entry has one duration, sum(minutes) / duration equals the sum of the
    per-play ratios. Entries with a NULL or zero duration match but add no ratio.
    """
    per_title = (plays.where(F.col("title_id").isNotNull())
                 .groupBy("day", "title_id")
                 .agg(F.sum("micros").alias("m"), F.count("micros").alias("n")))
    return _completion(per_title, titles)


def daily_catalogue_viewers(plays: DataFrame, titles: DataFrame) -> DataFrame:
    """Per day: distinct viewers among plays of titles present in the catalogue."""
    known = titles.where(F.col("title_id").isNotNull()).select("title_id")
    return (plays.where(F.col("title_id").isNotNull())
            .select("day", "user_id", "title_id")
            .join(known, "title_id", "left_semi")
            .groupBy("day").agg(F.count_distinct("user_id").alias("unique_viewers")))


# --- trailing-month series ---------------------------------------------------------

def trailing_plays(activity: DataFrame, as_of: date, since: datetime | None = None) -> DataFrame:
    d0, d1, _ = anchors(as_of)
    return plays_in(activity, d1, d0, since)


def daily_session_minutes(activity: DataFrame, as_of: date, since: datetime | None = None) -> DataFrame:
    return (trailing_plays(activity, as_of, since).groupBy("day")
            .agg(mean_minutes().alias("avg_session_time")))


def daily_completion(activity: DataFrame, titles: DataFrame, as_of: date,
                     since: datetime | None = None) -> DataFrame:
    return daily_completion_facts(trailing_plays(activity, as_of, since), titles)


def daily_unique_viewers(activity: DataFrame, titles: DataFrame, as_of: date,
                         since: datetime | None = None) -> DataFrame:
    return daily_catalogue_viewers(trailing_plays(activity, as_of, since), titles)


def daily_views_per_user(activity: DataFrame, as_of: date, since: datetime | None = None) -> DataFrame:
    return (trailing_plays(activity, as_of, since).groupBy("day")
            .agg(F.count("*").alias("views"), F.count_distinct("user_id").alias("viewers"))
            .withColumn("avg_views_per_user", r2(ratio(F.col("views"), F.col("viewers")))))


def session_minutes_quantiles(activity: DataFrame, as_of: date, since: datetime | None = None,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of minutes per day; n is exact.

    percentile_approx keeps a bounded sketch per day, so a day of any size is
    summarised without sorting it; accuracy 10000 bounds the rank error at 0.01%.
    """
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (trailing_plays(activity, as_of, since).where(F.col("minutes").isNotNull())
            .groupBy("day").agg(F.count("*").alias("n"), q.alias("q"))
            .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def title_engagement(activity: DataFrame, titles: DataFrame, as_of: date,
                     since: datetime | None = None) -> DataFrame:
    """Per title played in the trailing month: plays, viewers, mean minutes and completion."""
    plays = trailing_plays(activity, as_of, since).where(F.col("title_id").isNotNull())
    per_title = (plays.groupBy("title_id")
                 .agg(F.count("*").alias("plays"), F.count_distinct("user_id").alias("viewers"),
                      mean_minutes().alias("avg_minutes"),
                      F.sum("micros").alias("m"), F.count("micros").alias("n")))
    valid = F.col("duration").isNotNull() & (F.col("duration") != 0)
    completion = (per_title.select("title_id", "m", "n").join(catalogue(titles), "title_id")
                  .groupBy("title_id")
                  .agg(F.sum(F.when(valid, _watched_share())).alias("rs"),
                       F.sum(F.when(valid, F.col("n")).otherwise(F.lit(0))).alias("rn")))
    return (per_title.join(completion, "title_id", "left")
            .select("title_id", "plays", "viewers", "avg_minutes",
                    ratio(F.col("rs"), F.when(F.col("rn") > 0, F.col("rn"))).alias("avg_completion")))


def title_completion_quantiles(activity: DataFrame, titles: DataFrame, as_of: date,
                               since: datetime | None = None, accuracy: int = 10000) -> DataFrame:
    """Per catalogue title played in the trailing month: exact count and mean of completion
    ratios beside approximate median, 90th and 99th percentile.

    A ratio is minutes / duration for each play matched to each catalogue entry of its
    title (entries with a NULL or zero duration add none). Plays are dealt into SALTS parts
    of a title before they meet the catalogue, which is repeated for each part. So many tasks share the hot title, and each
    sends on one bounded, mergeable sketch of it.
    """
    plays = (trailing_plays(activity, as_of, since)
             .where(F.col("title_id").isNotNull() & F.col("minutes").isNotNull())
             .select("title_id", "minutes", F.pmod(F.xxhash64("user_id", "play_start"), F.lit(SALTS)).alias("salt")))
    entries = (catalogue(titles).where(F.col("duration").isNotNull() & (F.col("duration") != 0))
               .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))))
    ratios = plays.join(entries, ["title_id", "salt"]).select("title_id", (F.col("minutes") / F.col("duration")).alias("r"))
    q = F.percentile_approx("r", [0.5, 0.9, 0.99], accuracy)
    return (ratios.groupBy("title_id")
            .agg(F.count("*").alias("n"), F.avg("r").alias("avg_completion"), q.alias("q"))
            .select("title_id", "n", "avg_completion", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def top_titles_daily(activity: DataFrame, as_of: date, top: int = 10,
                     since: datetime | None = None) -> DataFrame:
    """The `top` titles with the most distinct viewers per day, ties by title_id.

    Ranking runs per day over one row per (day, title). The row_number filter
    lets Spark keep only each task's top rows per day before the shuffle
    (a partial window group limit), so a day never arrives whole in one task.
    """
    per_title = (trailing_plays(activity, as_of, since).where(F.col("title_id").isNotNull())
                 .groupBy("day", "title_id")
                 .agg(F.count_distinct("user_id").alias("viewers"), F.count("*").alias("plays")))
    w = Window.partitionBy("day").orderBy(F.col("viewers").desc(), F.col("title_id").asc())
    return (per_title.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("day", "rank", "title_id", "viewers", "plays"))


def daily_activity_aggregate(activity: DataFrame) -> DataFrame:
    """One row per day over all plays: plays, viewers, closed plays, total and mean minutes."""
    plays = activity.withColumns({"day": day_of("play_start"),
                                  "micros": micros_between("play_start", "play_end")})
    per_user = (plays.groupBy("day", "user_id")
                .agg(F.count("*").alias("n"), F.count("micros").alias("c"),
                     F.sum("micros").alias("m")))
    return (per_user.groupBy("day")
            .agg(F.sum("n").alias("plays"), F.count("user_id").alias("viewers"),
                 F.sum("c").alias("closed_plays"), as_minutes(F.sum("m")).alias("total_minutes"))
            .withColumn("avg_minutes", ratio(F.col("total_minutes"),
                                             F.when(F.col("closed_plays") > 0, F.col("closed_plays"))))
            .select("day", "plays", "viewers", "closed_plays", "total_minutes", "avg_minutes"))


def approx_daily_viewers(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day over all plays: HyperLogLog++ estimate of distinct viewers and exact plays."""
    return (activity.groupBy(day_of("play_start").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_viewers"),
                 F.count("*").alias("plays")))


def watch_time_per_user_monthly(activity: DataFrame) -> DataFrame:
    """Per (user, month of play): plays, distinct titles and the sum of closed minutes."""
    return (activity.withColumn("micros", micros_between("play_start", "play_end"))
            .groupBy("user_id", month_of("play_start").alias("month"))
            .agg(F.count("*").alias("plays"), F.count_distinct("title_id").alias("titles"),
                 as_minutes(F.sum("micros")).alias("minutes")))
