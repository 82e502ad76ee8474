"""Point-in-time features for the result model.

Prior statistics are prefix sums over each team's ordered history, summed by sorted ranges
of rows, so that a team with a large share of all rows never sits whole in one task.
Where only earlier days count, they are sums over one row per team and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio
from ..functions.text import md5_key
from ..operators.ordered import count_copies, totals_before
from ..operators.reshape import two_sides

DEFAULT_WIN_RATE = 0.33
DEFAULT_GOALS = 1.2

FEATURES = ["diff_win_rate", "diff_avg_goals_for", "diff_avg_goals_against", "diff_experience", "diff_is_host"]
LABELS = ["AWAY_WIN", "DRAW", "HOME_WIN"]


def scored(fct_matches: DataFrame) -> DataFrame:
    return fct_matches.where(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull())


def _results() -> list[Column]:
    gf, ga = F.col("goals_for"), F.col("goals_against")
    points = F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0).cast("int")
    return [points.alias("result_points"), (gf > ga).cast("int").alias("is_win")]


def team_match_history(fct_matches: DataFrame, cups: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scored match rows from each side's perspective, with the edition's host and
    3/1/0 points, and the columns ``keep`` as they are; shootouts play no part."""
    hosts = cups.select("world_cup_id", F.col("host_country").alias("edition_host"))
    base = scored(fct_matches).join(hosts, "world_cup_id", "left")

    def side(me: str, other: str, home: int) -> dict[str, Column]:
        return {
            "team_id": F.col(f"{me}_team_id"),
            "team_name": F.col(f"{me}_team_name"),
            "opponent_id": F.col(f"{other}_team_id"),
            "opponent_name": F.col(f"{other}_team_name"),
            "goals_for": F.col(f"{me}_team_score"),
            "goals_against": F.col(f"{other}_team_score"),
            "is_home": F.lit(home),
        }

    rows = two_sides(base, ["match_id", "world_cup_id", "match_date", "edition_host", *keep], side("home", "away", 1), side("away", "home", 0))
    return rows.select(
        "match_id", "world_cup_id", "match_date", "team_id", "team_name", "opponent_id", "opponent_name",
        "goals_for", "goals_against", "is_home",
        F.col("edition_host").alias("host_country"),
        *_results(),
        *keep,
    )


_SUM_KEYS = ["_n", "_w", "_gf", "_ga"]



def in_day_order() -> list[Column]:
    """The order of a team's rows within a day; rows that tie are identical."""
    names = ["match_id", "goals_for", "goals_against", "world_cup_id", "is_home", "opponent_name"]
    return [*map(F.asc, names), F.asc_nulls_last("host_country")]


def _sums() -> dict[str, Column]:
    won = (F.col("goals_for") > F.col("goals_against")).cast("int")
    return {"_n": F.lit(1), "_w": won, "_gf": F.col("goals_for"), "_ga": F.col("goals_against")}


def _prior_columns(n: Column, w: Column, gf: Column, ga: Column) -> list[Column]:
    return [
        n.cast("bigint").alias("matches_played_before"),
        F.when(n > 0, w / n).otherwise(F.lit(DEFAULT_WIN_RATE)).cast("double").alias("win_rate_before"),
        F.when(n > 0, gf / n).otherwise(F.lit(DEFAULT_GOALS)).cast("double").alias("avg_goals_for_before"),
        F.when(n > 0, ga / n).otherwise(F.lit(DEFAULT_GOALS)).cast("double").alias("avg_goals_against_before"),
    ]


def _day_priors(history: DataFrame) -> DataFrame:
    """Per team and day: totals of all the team's rows on strictly earlier days
    (null dates count as the last day)."""
    days = history.groupBy("team_id", "match_date").agg(*[F.sum(v).alias(k) for k, v in _sums().items()])
    w = Window.partitionBy("team_id").orderBy(F.asc_nulls_last("match_date")).rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "team_id", "match_date",
        *[F.coalesce(F.sum(k).over(w), F.lit(0)).alias(f"{k}_days") for k in _SUM_KEYS],
    )


def pre_match_stats(history: DataFrame, copies: str | None = None, expand: bool = True) -> DataFrame:
    """Each history row with the team's record over all its earlier rows, ordered by date
    (nulls last) and :func:`in_day_order`; cold-start defaults.  ``copies`` and ``expand`` are
    those of :func:`totals_before`, for a history whose equal rows are counted."""
    totals = totals_before(history, "team_id", [F.asc_nulls_last("match_date"), *in_day_order()], _sums(), copies, expand)
    return totals.select(*[c for c in history.columns if c != copies], *_prior_columns(*map(F.col, _SUM_KEYS)))


def strict_pre_match_stats(history: DataFrame) -> DataFrame:
    """Prior record over the team's rows on strictly earlier (non-null) days only, so
    same-day matches never feed each other; a null date has no earlier rows."""
    h = history.alias("r")
    joined = h.join(
        _day_priors(history).alias("d"),
        (F.col("r.team_id") == F.col("d.team_id")) & (F.col("r.match_date") == F.col("d.match_date")),
        "left",
    )
    tot = {k: F.coalesce(F.col(f"{k}_days"), F.lit(0)) for k in _SUM_KEYS}
    return joined.select(
        F.col("r.match_id").alias("match_id"),
        F.col("r.team_id").alias("team_id"),
        F.col("r.match_date").alias("match_date"),
        *_prior_columns(tot["_n"], tot["_w"], tot["_gf"], tot["_ga"]),
    )


def result_label(home: Column, away: Column) -> Column:
    return F.when(home > away, "HOME_WIN").when(home < away, "AWAY_WIN").otherwise("DRAW")


def training_dataset(fct_matches: DataFrame, pre: DataFrame, cups: DataFrame) -> DataFrame:
    """One row per scored match row with five home-minus-away features and the label.

    Rows that repeat a match share the record that each side had before the first of them.
    A side is the host when its name is that of the edition's host country; lists of
    co-hosts are no team's name."""
    stats = ["matches_played_before", "win_rate_before", "avg_goals_for_before", "avg_goals_against_before"]
    at_home = F.col("is_home") == 1

    def teams(home: str, away: str) -> Column:
        """Tells apart the few matches that share an id, in less room than their teams take."""
        return F.when(F.col(home).isNotNull() & F.col(away).isNotNull(), F.xxhash64(home, away)).alias("_teams")

    own = F.when(at_home, teams("team_id", "opponent_id")).otherwise(teams("opponent_id", "team_id")).alias("_teams")
    # Few rows share a match and side, so grouping them before they move would only add a sort.
    sides = pre.select("match_id", own, "is_home", *stats).repartition("match_id", "_teams")
    record = F.struct(*stats)
    before = sides.groupBy("match_id", "_teams").agg(
        F.min(F.when(at_home, record)).alias("_home"), F.min(F.when(~at_home, record)).alias("_away")
    )
    hosts = cups.select("world_cup_id", F.col("host_country").alias("_host"))
    matches = scored(fct_matches).select("*", teams("home_team_id", "away_team_id"))
    df = matches.join(before, ["match_id", "_teams"]).join(hosts, "world_cup_id", "left")

    def difference(name: str) -> Column:
        return F.col(f"_home.{name}") - F.col(f"_away.{name}")

    def is_host(side: str) -> Column:
        return F.coalesce((F.col(f"{side}_team_name") == F.col("_host")).cast("int"), F.lit(0))

    return df.select(
        "match_id", "world_cup_id", "match_date", "home_team_name", "away_team_name", "home_team_score", "away_team_score",
        difference("win_rate_before").alias("diff_win_rate"),
        difference("avg_goals_for_before").alias("diff_avg_goals_for"),
        difference("avg_goals_against_before").alias("diff_avg_goals_against"),
        difference("matches_played_before").alias("diff_experience"),
        (is_host("home") - is_host("away")).alias("diff_is_host"),
        result_label(F.col("home_team_score"), F.col("away_team_score")).alias("result"),
    )


def _counted_history(fct_matches: DataFrame, cups: DataFrame) -> DataFrame:
    """The :func:`team_match_history` of the warehouse's matches in a form that moves less.

    Match rows that repeat are counted in ``_copies`` before each has two sides.  A match's
    digest is held as bytes, and a team's name, which its digest is made from, is its key.
    Columns that follow from others are left out."""
    match = ["world_cup_id", "match_date", "home_team_name", "away_team_name", "home_team_score", "away_team_score"]
    counted = count_copies(scored(fct_matches).select(F.unhex("match_id").alias("match_id"), *match))
    keys = {f"{side}_team_id": F.col(f"{side}_team_name") for side in ("home", "away")}
    return team_match_history(counted.withColumns(keys), cups, keep=("_copies",)).drop("team_name", "opponent_id", "result_points", "is_win")


def pre_match_rows(fct_matches: DataFrame, cups: DataFrame) -> DataFrame:
    """The :func:`pre_match_stats` of the warehouse's matches; digests and results are made
    from the rows of :func:`_counted_history` once those have moved."""
    stats = pre_match_stats(_counted_history(fct_matches, cups), "_copies")
    return stats.select(
        F.lower(F.hex("match_id")).alias("match_id"), "world_cup_id", "match_date",
        md5_key(F.col("team_id")).alias("team_id"), F.col("team_id").alias("team_name"),
        md5_key(F.col("opponent_name")).alias("opponent_id"), "opponent_name",
        "goals_for", "goals_against", "is_home", "host_country", *_results(),
        "matches_played_before", "win_rate_before", "avg_goals_for_before", "avg_goals_against_before",
    )


def training_rows(fct_matches: DataFrame, cups: DataFrame) -> DataFrame:
    """The :func:`training_dataset` of the warehouse's matches, by the shorter keys of
    :func:`_counted_history` and without the hosts, which no team's record needs."""
    history = _counted_history(fct_matches, cups).withColumn("host_country", F.lit(None).cast("string"))
    pre = pre_match_stats(history, "_copies", expand=False).withColumn("opponent_id", F.col("opponent_name"))
    keys = {"match_id": F.unhex("match_id"), "home_team_id": F.col("home_team_name"), "away_team_id": F.col("away_team_name")}
    return training_dataset(fct_matches.withColumns(keys), pre, cups).withColumn("match_id", F.lower(F.hex("match_id")))


def temporal_split(training: DataFrame, n: int = 3, fct_matches: DataFrame | None = None) -> DataFrame:
    """Rows of the ``n`` latest editions are the test split; the rest train.  The scored
    rows of ``fct_matches`` have the same editions as the training rows made from them,
    and spare computing those twice."""
    editions = training if fct_matches is None else scored(fct_matches)
    test_editions = (
        editions.select("world_cup_id").where(F.col("world_cup_id").isNotNull()).distinct()
        .orderBy(F.desc("world_cup_id")).limit(n).withColumn("_test", F.lit(True))
    )
    return training.join(F.broadcast(test_editions), "world_cup_id", "left").withColumn(
        "split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_test")


def standardize_features(split: DataFrame) -> DataFrame:
    """Mean and population standard deviation (1 when 0) of each feature over train rows."""
    train = split.where(F.col("split") == "train")
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"{f}__mean"), F.stddev_pop(F.col(f).cast("double")).alias(f"{f}__sd")]
    row = train.agg(*aggs)
    per = F.array(*[
        F.struct(
            F.lit(i + 1).alias("feature_position"),
            F.lit(f).alias("feature_name"),
            F.col(f"{f}__mean").alias("mean"),
            F.when(F.col(f"{f}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{f}__sd")).alias("scale"),
        )
        for i, f in enumerate(FEATURES)
    ])
    return row.select(F.inline(per))


def class_distribution(split: DataFrame) -> DataFrame:
    """Rows and share of each result class per split, from one pass; the commonest train
    class (ties to the alphabetically first) is marked."""
    counts = split.groupBy("split", "result").agg(F.count(F.lit(1)).alias("class_rows"))
    own = Window.partitionBy("split")
    place = F.row_number().over(own.orderBy(F.desc("class_rows"), "result"))
    return counts.select(
        "split", "result", "class_rows",
        (F.col("class_rows") / F.sum("class_rows").over(own)).alias("share"),
        ((F.col("split") == "train") & (place == 1)).alias("is_majority"),
    )


def majority_baseline(split: DataFrame) -> DataFrame:
    """Accuracy on the test rows of always predicting the commonest train class."""
    counts = class_distribution(split)
    test = F.col("split") == "test"
    totals = counts.agg(
        F.max(F.when(F.col("is_majority"), F.col("result"))).alias("majority_class"),
        F.coalesce(F.sum(F.when(~test, F.col("class_rows"))), F.lit(0)).alias("train_rows"),
        F.coalesce(F.sum(F.when(test, F.col("class_rows"))), F.lit(0)).alias("test_rows"),
        F.map_from_entries(F.collect_list(F.when(test, F.struct("result", "class_rows")))).alias("_tests"),
    )
    hits = F.coalesce(F.col("_tests")[F.col("majority_class")], F.lit(0))
    return totals.select(
        "majority_class", "train_rows", "test_rows", F.when(F.col("test_rows") > 0, hits / F.col("test_rows")).alias("test_accuracy")
    )


def balanced_class_weights(split: DataFrame) -> DataFrame:
    """weight = train rows / (classes present x class rows)."""
    counts = split.where(F.col("split") == "train").groupBy("result").agg(F.count(F.lit(1)).alias("class_rows"))
    totals = counts.agg(F.sum("class_rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(totals).select(
        "result", "class_rows", (F.col("_n") / (F.col("_k") * F.col("class_rows"))).alias("weight")
    )


def latest_team_stats(fct_matches: DataFrame) -> DataFrame:
    """Current record per team name: pooled win rate and experience, and goal means
    averaged over the home and away side means without weights."""
    def side(me: str, other: str) -> dict[str, Column]:
        return {
            "team_name": F.col(f"{me}_team_name"),
            "side": F.lit(me),
            "gf": F.col(f"{me}_team_score"),
            "ga": F.col(f"{other}_team_score"),
        }

    rows = two_sides(scored(fct_matches), [], side("home", "away"), side("away", "home"))
    per_side = rows.groupBy("team_name", "side").agg(
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count(F.lit(1)).alias("matches"),
        F.avg("gf").alias("gf"),
        F.avg("ga").alias("ga"),
    )
    return per_side.groupBy("team_name").agg(
        (F.sum("wins") / F.sum("matches")).alias("win_rate"),
        F.avg("gf").alias("avg_goals_for"),
        F.avg("ga").alias("avg_goals_against"),
        F.sum("matches").cast("bigint").alias("matches_played"),
    )


def matchup_features(fixtures: DataFrame, stats: DataFrame) -> DataFrame:
    """The five result features per fixture."""
    return with_matchup_features(fixtures, stats).select("fixture_id", "team_a", "team_b", *FEATURES)


def with_matchup_features(fixtures: DataFrame, stats: DataFrame) -> DataFrame:
    """``fixtures`` with the five result features, team_a minus team_b, with cold-start
    values for unknown names; the host feature is always 0."""
    def looked_up(col: str, p: str) -> DataFrame:
        return stats.select(
            F.col("team_name").alias(col),
            F.col("win_rate").alias(f"{p}_wr"),
            F.col("avg_goals_for").alias(f"{p}_gf"),
            F.col("avg_goals_against").alias(f"{p}_ga"),
            F.col("matches_played").alias(f"{p}_n"),
        )

    df = fixtures.join(looked_up("team_a", "a"), "team_a", "left").join(looked_up("team_b", "b"), "team_b", "left")

    def v(p, k, default):
        return F.coalesce(F.col(f"{p}_{k}"), F.lit(default))

    return df.select(
        *fixtures.columns,
        (v("a", "wr", DEFAULT_WIN_RATE) - v("b", "wr", DEFAULT_WIN_RATE)).cast("double").alias("diff_win_rate"),
        (v("a", "gf", DEFAULT_GOALS) - v("b", "gf", DEFAULT_GOALS)).cast("double").alias("diff_avg_goals_for"),
        (v("a", "ga", DEFAULT_GOALS) - v("b", "ga", DEFAULT_GOALS)).cast("double").alias("diff_avg_goals_against"),
        (v("a", "n", 0) - v("b", "n", 0)).cast("bigint").alias("diff_experience"),
        F.lit(0).cast("int").alias("diff_is_host"),
    )


def host_advantage(history: DataFrame) -> DataFrame:
    """Results of teams playing their edition's host country against the rest
    (exact name equality; co-host lists and unknown hosts count as not host)."""
    is_host = F.coalesce(F.col("team_name") == F.col("host_country"), F.lit(False))
    agg = history.withColumn("is_host", is_host).groupBy("is_host").agg(
        F.count(F.lit(1)).alias("team_matches"),
        F.count_if(F.col("goals_for") > F.col("goals_against")).alias("wins"),
        F.count_if(F.col("goals_for") == F.col("goals_against")).alias("draws"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum("result_points").alias("_points"),
    )
    return agg.select(
        "is_host", "team_matches", "wins", "draws", "losses", "goals_for", "goals_against",
        round_ratio(F.col("wins"), F.col("team_matches"), precision=5, factor=100).alias("win_rate_pct"),
        round_ratio(F.col("_points"), F.col("team_matches")).alias("points_per_match"),
    )


def _recent_form(history: DataFrame, n: int) -> DataFrame:
    """Per team and day: means over the team's last ``n`` rows of earlier days.

    Every day with matches has at least one row, so the last ``n`` rows lie within the
    ``n`` days before, and of each day the last ``n`` rows are enough."""
    latest_first = [F.desc(c) for c in ("match_id", "goals_for", "goals_against", "world_cup_id", "is_home", "opponent_name")]
    in_day = Window.partitionBy("team_name", "match_date").orderBy(*latest_first, F.desc_nulls_first("host_country"))
    last = history.withColumn("_place", F.row_number().over(in_day)).where(F.col("_place") <= n)
    row = F.struct((-F.col("_place")).alias("at"), "is_win", "goals_for", "goals_against")
    days = last.groupBy("team_name", "match_date").agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    before = Window.partitionBy("team_name").orderBy("match_date").rowsBetween(-n, -1)
    earlier = days.select("team_name", "match_date", F.flatten(F.collect_list("_rows").over(before)).alias("_rows"))
    recent = F.slice("_rows", F.greatest(F.size("_rows") - n + 1, F.lit(1)), F.lit(n))
    mean = lambda value: F.aggregate(value, F.lit(0).cast("long"), lambda a, x: a + x) / F.size(value)
    return earlier.where(F.size("_rows") > 0).select("team_name", "match_date", recent.alias("_rows")).select(
        "team_name",
        "match_date",
        mean(F.col("_rows.is_win")).alias("win_rate"),
        mean(F.col("_rows.goals_for")).alias("goals_for"),
        mean(F.col("_rows.goals_against")).alias("goals_against"),
    )


def _earlier_meetings(history: DataFrame) -> DataFrame:
    """Per team, opponent and day: their meetings on earlier days, and wins less losses."""
    won = F.signum(F.col("goals_for") - F.col("goals_against")).cast("long")
    days = history.groupBy("team_name", "opponent_name", "match_date").agg(F.count("*").alias("_n"), F.sum(won).alias("_won"))
    before = Window.partitionBy("team_name", "opponent_name").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "team_name", "opponent_name", "match_date", F.sum("_n").over(before).alias("meetings"), F.sum("_won").over(before).alias("won")
    )


FORM_FEATURES = ["diff_recent_win_rate", "diff_recent_goals_for", "diff_recent_goals_against", "h2h_matches_before", "h2h_balance"]


def form_features(fct_matches: DataFrame, history: DataFrame, n: int = 5) -> DataFrame:
    """Per scored match row: home minus away means over each team's last ``n`` matches, and
    the earlier meetings of the two from the home team's side.

    Only matches of strictly earlier days count, so those of the same day tell nothing; a
    match without a date has no earlier ones.  Without any, the cold-start values serve."""
    dated = history.where(F.col("match_date").isNotNull())
    form, meetings = _recent_form(dated, n), _earlier_meetings(dated)

    def of(side: str) -> DataFrame:
        values = [F.col(c).alias(f"_{side}_{c}") for c in ("win_rate", "goals_for", "goals_against")]
        return form.select(F.col("team_name").alias(f"{side}_team_name"), "match_date", *values)

    met = meetings.select(F.col("team_name").alias("home_team_name"), F.col("opponent_name").alias("away_team_name"), "match_date", "meetings", "won")
    keys = ["match_id", "world_cup_id", "match_date", "home_team_name", "away_team_name"]
    joined = (
        scored(fct_matches).select(*keys)
        .join(of("home"), ["home_team_name", "match_date"], "left")
        .join(of("away"), ["away_team_name", "match_date"], "left")
        .join(met, ["home_team_name", "away_team_name", "match_date"], "left")
    )

    def difference(name: str, default: float) -> Column:
        return F.coalesce(f"_home_{name}", F.lit(default)) - F.coalesce(f"_away_{name}", F.lit(default))

    return joined.select(
        *keys,
        difference("win_rate", DEFAULT_WIN_RATE).alias("diff_recent_win_rate"),
        difference("goals_for", DEFAULT_GOALS).alias("diff_recent_goals_for"),
        difference("goals_against", DEFAULT_GOALS).alias("diff_recent_goals_against"),
        F.coalesce("meetings", F.lit(0)).cast("long").alias("h2h_matches_before"),
        F.coalesce(F.col("won") / F.col("meetings"), F.lit(0.0)).alias("h2h_balance"),
    )
