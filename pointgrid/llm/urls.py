"""URL filter: host and path rules, and a logistic regression on character n-grams for what no rule decides."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.llm import ordinal, texts

#: (verdict, host, path): a rule fits its host and all subdomains if the path begins with the rule's; the longest wins.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: A small labelled table to train on. The addresses are made up, on domains reserved for examples.
BLOCKED_URLS = """
https://casino-royal.example/play https://www.best-casino.example/slots http://casino.example.org/win https://m.online-casino.example/en/1
https://free-bets.example/today https://sports-bets.example/odds http://bets-now.example/ https://www.big-win.example/jackpot
https://cheap-pills.example/buy https://pills-shop.example/order http://www.diet-pills.example/en/2 https://cheap-meds.example/pills
https://spam-farm.example/a https://link-farm.example/b http://spam.example.org/list https://www.spam-links.example/en/3
https://adult-chat.example/ https://adult-x.example/video http://www.adult-video.example/en/4 https://x-adult.example/pics
https://ads-server.example/banner https://track-ads.example/pixel http://ads.example.org/click https://www.ads-track.example/en/5
""".split()
ALLOWED_URLS = """
https://news.example/world https://www.daily-news.example/en/1 http://blog.gardens.example/roses https://library.example/books/12
https://university.example/physics https://m.weather.example/today http://recipes.example/bread https://www.museum.example/art
https://open-maps.example/city https://science.example/papers/7 http://forum.cyclists.example/t/99 https://docs.software.example/install
https://www.town-hall.example/en/2 https://blog.history.example/de/3 http://travel.example.org/fr/4 https://schools.example/es/5
https://music.example/albums https://www.hospital.example/visit http://trains.example/timetable https://m.farm-shop.example/apples
https://thesaurus.example/word https://stories.example/en/6 http://www.nature.example/birds https://observatory.example/stars
""".split()
NGRAMS = (3, 4, 5)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (after the first ://, A-Z in lower case) and path (up to ? or #); both empty for null or without ://."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    plain = F.coalesce(F.col(url), F.lit(""))
    lower = F.translate(F.regexp_extract(plain, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(plain, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of rule (host and path) and verdict; null if none fits."""
    out = None
    for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, found) if out is None else out.when(fits, found)
    return F.lit(None).cast("struct<rule: string, verdict: string>") if out is None else out


def ngram_features(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed character n-grams of each row, each once with value 1."""
    all_rows, all_ids = [], []
    ends = np.repeat(chunk.offsets[1:], np.diff(chunk.offsets))
    rows = np.repeat(np.arange(chunk.rows), np.diff(chunk.offsets))
    for size in NGRAMS:
        starts = np.flatnonzero(np.arange(len(chunk.data)) + size <= ends)
        all_rows.append(rows[starts])
        all_ids.append(ordinal.feature_ids(texts.span_hashes(chunk.data, starts, starts + size), size))
    rows, ids, _ = ordinal.summed(np.concatenate(all_rows), np.concatenate(all_ids))
    return rows, ids, np.ones(len(rows))


def fit_urls(blocked: list[str] = BLOCKED_URLS, allowed: list[str] = ALLOWED_URLS) -> ordinal.OrdinalModel:
    """Logistic regression (a single threshold) on the labelled table."""
    stripped = [u.split("://", 1)[-1].split("?")[0].split("#")[0] for u in [*blocked, *allowed]]
    chunk = next(texts.chunks(pa.array(stripped), 1 << 62))
    grades = np.array([1] * len(blocked) + [0] * len(allowed))
    return ordinal.fit(*ngram_features(chunk), grades, least_rows=2, least_z=1.5, ridge=2e-3)


def judge_urls(pages: DataFrame, model: ordinal.OrdinalModel, url: str = "url", rules: list[tuple[str, str, str]] = RULES, least: float = 0.5) -> DataFrame:
    """Adds host, path, rule (null if none fits), block_probability and verdict (the rule's, else the model's).

    An empty host and path are judged by the model like any other. Columns of the same names in the input are replaced.
    """
    new = ("host", "path", "rule", "block_probability", "verdict")
    columns = [f"`{c}`" for c in pages.columns if c.lower() not in new]
    host, path = host_and_path(url)
    rows = pages.select(*columns, host.alias("host"), path.alias("path"))
    chance = ordinal.scorer(model, ngram_features)(F.concat("host", "path"))[0]
    rows = rows.select(*columns, "host", "path", longest_rule(F.col("host"), F.col("path"), rules).alias("__found"), chance.alias("block_probability"))
    learned = F.when(F.col("block_probability") >= least, "block").otherwise("allow")
    return rows.select(*columns, "host", "path", F.col("__found.rule").alias("rule"), "block_probability", F.coalesce("__found.verdict", learned).alias("verdict"))
