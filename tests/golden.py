"""A small invented tournament (three editions, four matches) with the expected
results worked out by hand.  All names and numbers are made up for the tests."""

from pyspark.sql import SparkSession

from matchlake.sources import schemas
from matchlake.sources.raw import RawTables

TOURNAMENTS = [
    (2001, "Avalon", 3, "Avalon", "Borduria", "Ana Lee - 2", 3000, 1500.0, 2),
    (2005, "Borduria, Zaire", 3, "Borduria", "Avalon", "Bo Ray - 2", 7000, 3500.0, 2),
    (2009, "Zaire", 2, "Avalon", "Zaire", "Eli Fox - 1", 500, 500.0, 1),
]

RANKINGS = [
    ("Avalon", "AVA", "UEFA", 1, 2, 1800.5, 1790.25),
    ("Borduria", "BOR", None, 2, 1, 1750.0, 1795.0),
    ("USA", "USA", "CONCACAF", 3, 3, 1600.0, 1600.0),
]

MATCHES = [
    {"Year": 2001, "Host": "Avalon", "Date": "2001-06-01", "Round": "Group stage",
     "Venue": "North Park, Alba", "Attendance": 1000,
     "home_team": "Avalon", "away_team": "Zaire", "home_score": 3, "away_score": 1,
     "home_goal_long": "['10&rsquor;|1:0|Ana Lee|Assist:|Cy Dunn', \"45+3&rsquor;|2:0|Di O'Hara\"]",
     "home_penalty_goal": "Ana Lee (P) · 80",
     "away_goal_long": "['46&rsquor;|2:1|Zed Kay']",
     "away_yellow_card_long": "['20&rsquor;|1:0|Zed Kay', '90+1&rsquor;|3:1|Yan Poe']",
     "away_yellow_red_card": "Zed Kay · 70"},
    {"Year": 2001, "Host": "Avalon", "Date": "2001-06-05", "Round": "Final",
     "Venue": "North Park, Alba", "Attendance": 2000,
     "home_team": "Borduria", "away_team": "Avalon", "home_score": 0, "away_score": 1,
     "home_own_goal": "Bo Ray (OG) · 30", "home_red_card": "Bo Ray · 88",
     "away_substitute_in_long": "['60&rsquor;|0:1|Eli Fox|for Cy Dunn']"},
    {"Year": 2005, "Host": "Borduria, Zaire", "Date": "2005-06-01", "Round": "Group stage",
     "Venue": "South Bowl", "Attendance": 3000,
     "home_team": "Zaire", "away_team": "Borduria", "home_score": 1, "away_score": 1,
     "home_goal_long": "['5&rsquor;|1:0|Zed Kay']", "away_goal_long": "['50&rsquor;|1:1|Bo Ray']"},
    {"Year": 2005, "Host": "Borduria, Zaire", "Date": "2005-06-05", "Round": "Final",
     "Venue": "South Bowl", "Attendance": 4000,
     "home_team": "Avalon", "away_team": "Borduria", "home_score": 1, "away_score": 1,
     "home_penalty": 1.0, "away_penalty": 2.0,
     "home_goal_long": "['15&rsquor;|1:0|Ana Lee']", "away_penalty_goal": "Bo Ray (P) · 90+2",
     "home_penalty_shootout_goal_long": "['1|1:0|Ana Lee']",
     "home_penalty_shootout_miss_long": "['3|1:1|Cy Dunn']",
     "away_penalty_shootout_goal_long": "['2|1:1|Bo Ray', '4|1:2|Gus Ide']"},
]


def match_rows(dicts):
    names = [f.name for f in schemas.MATCHES.fields]
    return [tuple(d.get(n) for n in names) for d in dicts]


def raw_tables(spark: SparkSession, matches=None, fixtures=None) -> RawTables:
    fx = spark.createDataFrame(fixtures or [(1, "Avalon", "Zaire", None)], schemas.FIXTURES)
    return RawTables(
        tournaments=spark.createDataFrame(TOURNAMENTS, schemas.TOURNAMENTS),
        rankings=spark.createDataFrame(RANKINGS, schemas.RANKINGS),
        matches=spark.createDataFrame(match_rows(matches if matches is not None else MATCHES), schemas.MATCHES),
        fixtures=fx,
    )
