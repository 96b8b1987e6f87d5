"""Allow or block urls: rules for hosts and paths first, else a linear model on hashed character n-grams.

The model is fitted to a small table of labelled urls and scores host and path only.  Everything runs as Spark SQL
expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# (rule, verdict): a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# Made-up urls under names reserved for examples, each with the kind of words that real ones show.
BLOCKED_URLS = """
https://free-casino.example.com/play  https://casino-bonus.example.org/slots/42  http://best-bets.example.com/odds
https://free-bets.example.org/en/live  https://sports-betting.example.net/tips  http://poker-win.example.com/table/9
https://adult-cams.example.com/en/live  https://adult-video.example.org/watch/7  http://xxx-tube.example.net/v/12
https://hot-sex.example.com/free  https://porn-hub.example.org/en/88  http://adult-dating.example.com/join
https://cheap-pills.example.com/buy  http://viagra-shop.example.net/order  https://spam-mail.example.org/click
https://link-farm.example.com/out/3  https://spam-links.example.net/go?id=4  http://seo-farm.example.org/page/77
https://free-money.example.com/win  http://crypto-doubler.example.org/now  https://warez-crack.example.net/keygen
https://free-prizes.example.com/claim  https://malware-host.example.org/setup.exe  http://phish-login.example.net/bank
""".split()
ALLOWED_URLS = """
https://www.example.com/en/news/12  https://blog.example.org/fr/recipes  http://library.example.net/books/44
https://docs.example.com/guide/install  https://m.example.org/en/weather  http://city-museum.example.net/visit
https://www.garden-tips.example.com/roses  https://school.example.org/de/timetable  http://physics.example.net/papers/7
https://blog.travel.example.com/es/lisbon  https://www.history.example.org/rome  http://maps.example.net/en/825
https://forum.example.com/thread/190  https://wiki.example.org/en/river  http://health.example.net/advice/sleep
https://shop.example.com/shoes/42  https://www.music.example.org/fr/jazz  http://m.kitchen.example.net/soup
https://research.example.com/de/data  https://www.theatre.example.org/plays  http://blog.northern.example.net/hills/3
https://thenation.example.com/en/742  https://www.station.example.org/fr/51  http://blog.weather.example.net/es/9
""".split()
SIZES = (3, 4)
BUCKETS = 2048


def host_and_path(url: str) -> tuple:
    """Host in lower case and path of a url; both empty without ``://`` or for a null url."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    ascii_lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return ascii_lower, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def gram_shares():
    """How often each hashed n-gram of the columns host and path occurs, as a vector of unit length."""
    text = "concat('^', host, '$', path)"
    grams = F.concat(*[F.expr(f"transform(sequence(1, greatest(length({text}) - {n - 1}, 1)), i -> "
                              f"cast(pmod(xxhash64(substring({text}, i, {n})), {BUCKETS}) as int))") for n in SIZES])
    return F.array_sort(F.array_distinct(grams))


def fit_url_model(labelled: DataFrame) -> tuple[float, list[float]]:
    """Intercept and one weight per bucket from a table of ``url`` and ``label`` (1: block)."""
    host, path = host_and_path("url")
    dense = F.expr(f"transform(sequence(0, {BUCKETS - 1}), b -> if(array_contains(grams, cast(b as int)), "
                   "1 / sqrt(size(grams)), 0D))")
    rows = labelled.select(host.alias("host"), path.alias("path"), F.col("label").cast("double").alias("label")) \
        .withColumn("grams", gram_shares()).select("label", array_to_vector(dense).alias("features"))
    model = LogisticRegression(regParam=0.0001, standardization=False).fit(rows)
    return float(model.intercept), [float(w) for w in model.coefficients]


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=RULES, url_column: str = "url",
               block_from: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to every row of ``pages``.

    The longest fitting rule decides; without one the model does.  A url without a host is scored as empty text.
    """
    intercept, weights = fit_url_model(labelled)
    host, path = host_and_path(url_column)
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, _, rule_path = rule.partition("/")
        own = (F.col("host") == rule_host) | F.col("host").endswith("." + rule_host)
        fits.append(F.when(own & F.col("path").startswith("/" + rule_path), F.struct(F.lit(rule), F.lit(verdict))))
    table = F.array(*[F.lit(w) for w in weights])
    score = F.aggregate("grams", F.lit(0.0), lambda total, g: total + F.element_at("weights", g + 1))
    logit = score / F.sqrt(F.size("grams").cast("double")) + intercept
    found = F.coalesce(*fits) if fits else F.lit(None).cast("struct<col1: string, col2: string>")
    return pages.withColumns({"host": host, "path": path}) \
        .withColumns({"grams": gram_shares(), "weights": table, "_rule": found}) \
        .withColumns({"rule": F.col("_rule.col1"), "block_score": 1 / (1 + F.exp(-logit))}) \
        .withColumn("verdict", F.coalesce("_rule.col2", F.when(F.col("block_score") >= block_from, "block").otherwise("allow"))) \
        .drop("grams", "weights", "_rule")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table of example urls."""
    return spark.createDataFrame([(u, 1) for u in BLOCKED_URLS] + [(u, 0) for u in ALLOWED_URLS], "url string, label int")


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the url of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, labelled_urls(spark)).drop("url")
