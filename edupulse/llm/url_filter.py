"""URL filter: explicit host and path rules, then a logistic regression on n-grams.

Everything runs in the JVM: n-grams are column expressions, and fitting and scoring use
Spark's own feature hashing and logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Applies to a host and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Made-up URLs to learn from: what a corpus should not take in, and ordinary pages.
BLOCKED_URLS = """
http://casino-royal.example.com/en/12  http://www.online-casino.example.net/play  http://casino.example.org/es/77
http://win-big.example.net/en/5  http://win-money.example.com/fr/9  http://www.lucky-win.example.org/slots
http://cheap-meds.example.com/en/31  http://pills-online.example.net/de/8  http://www.cheap-pills-shop.example.org/buy
http://cheap-watches.example.net/en/4  http://diet-pills.example.com/es/16  http://blog.pills.example.com/en/2
http://free-spins.example.net/en/61  http://sports-bets.example.com/fr/3  http://free-bets-now.example.org/en/10
http://bets.example.net/es/44  http://m.free-money.example.com/en/7  http://best-bets.example.com/de/71
http://adult-videos.example.net/en/15  http://www.adult.example.com/fr/28  http://adult-chat.example.org/en/90
http://xxx-adult.example.net/de/6  http://m.adult-x-cams.example.com/es/19  http://adult-fun.example.com/en/33
http://spam-links.example.com/en/81  http://link-farm.example.net/fr/14  http://www.spam.example.org/en/20
http://content-farm.example.com/de/52  http://spam-blog.example.net/es/36  http://seo-farm.example.org/en/66
http://ads-server.example.net/en/73  http://click-track.example.com/fr/21  http://track-ads.example.org/pixel
http://ads.example.com/en/18  http://m.ads-network.example.net/de/59  http://user-track.example.com/es/88
""".split()
ORDINARY_URLS = """
http://news.example.com/en/12  https://www.library.example.net/fr/508  https://wetter.example.org/de/77
https://history.example.net/en/9132  http://blog.garden.example.com/en/41#top  https://recetas.example.com/es/616
https://m.travel.example.org/en/25?page=2  http://musee.example.net/fr/3301.html  https://schule.example.com/de/1840/
https://www.science.example.org/en/290  http://weather.example.net/en/7  https://cinema.example.com/fr/64001
https://mother.example.org/en/118  https://nation.example.net/en/5020  http://then.example.com/es/93
https://m.thirteen.example.net/fr/871  https://blog.station.example.org/de/266  https://theatre.example.com/en/35
http://www.northern.example.net/en/4477.html  https://another.example.com/en/19283  https://motion.example.org/fr/52
https://rathaus.example.net/de/381  https://escuela.example.org/es/7104  http://m.other.example.com/en/660#top
https://health.example.net/en/81/  https://brother.example.com/de/2395  https://edition.example.net/es/158
https://www.earth.example.org/en/37012  http://question.example.com/fr/940  https://thing.example.net/en/6
https://blog.weathering.example.com/de/73  https://tenth.example.org/en/11850  https://there.example.net/es/409
http://section.example.net/en/58?utm_source=feed  https://healthy.example.com/en/2207  https://teach.example.org/fr/16
""".split()


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(rest, r"\A([^/?#]*)([^?#]*)", 2)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest fitting rule as a struct of verdict and rule text, or null."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def _grams(text: Column, mark: str, size: int) -> Column:
    last = F.length(text) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                        lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(size))))) \
        .otherwise(F.array().cast("array<string>"))


def url_vectors(urls: DataFrame, features: int = 1 << 14) -> DataFrame:
    """Adds ``features``: hashed character 3- to 5-grams of host and path."""
    host, path = split_url(F.col("url"))
    host = F.concat(F.lit("."), host, F.lit("."))
    grams = F.concat(*[_grams(host, "h", n) for n in (3, 4, 5)], *[_grams(path, "p", n) for n in (3, 4)])
    return HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features") \
        .transform(urls.withColumn("grams", grams))


def train_url_filter(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on a small table of url and label (1: block, 0: allow).

    Allowed rows weigh four times as much, as most crawled URLs are ordinary: a host
    that resembles nothing in the table is allowed.
    """
    weighted = url_vectors(labelled).withColumn("weight", F.when(F.col("label") == 0, 4.0).otherwise(1.0))
    return LogisticRegression(regParam=0.01, maxIter=50, labelCol="label", weightCol="weight").fit(weighted)


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(u).alias("url"), F.lit(y).alias("label"))
            for y, urls in ((1.0, BLOCKED_URLS), (0.0, ORDINARY_URLS)) for u in urls]
    return spark.range(1).select(F.inline(F.array(*rows))).coalesce(1)


def filter_urls(pages: DataFrame, model: LogisticRegressionModel, rules: Iterable[Rule] = RULES,
                threshold: float = 0.5) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule, verdict and score.

    The longest rule that fits decides; without one the model does.  ``score`` is the
    model's probability that the URL should be blocked.  Null URLs and URLs without a
    scheme have an empty host and path and are judged by the model like any other.
    """
    urls = pages.select("page_id", "url")
    host, path = split_url(F.col("url"))
    scored = model.transform(url_vectors(urls)).select(
        "page_id", host.alias("host"), path.alias("path"),
        vector_to_array("probability")[1].alias("score"))
    by_rule = matching_rule(F.col("host"), F.col("path"), rules)
    return scored.withColumn("found", by_rule).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("score") >= threshold, "block").otherwise("allow")).alias("verdict"),
        "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), train_url_filter(labelled_urls(spark)))
