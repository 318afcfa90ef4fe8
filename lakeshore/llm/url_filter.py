"""URL filter: host and path rules, and logistic regression on hashed character n-grams.

Everything runs as DataFrame expressions and Spark ML, without Python on the executors.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words that name unwanted and wanted sites, for the built-in table of labelled URLs.
BLOCKED = ("casino poker slots jackpot roulette bets betting lottery adult porn sex xxx nude escort cams pills viagra "
           "pharma steroids ads adserver banner popup track tracker clicks spam scam phishing malware warez cracks "
           "keygen torrent payday linkfarm farm cheap replica").split()
ALLOWED = ("news times daily journal library museum gallery school college university science nature garden kitchen "
           "recipes travel hotel railway weather climate history maps atlas books reader poetry music theatre cinema "
           "sports tennis football chess health clinic hospital doctor law court city town council forum wiki docs "
           "developer software research institute energy market bank farmersweb bridge mountain river ocean").split()
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; A-Z lowered."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule like ``example.com/en/`` fits its host and all subdomains where the path starts with
    its path.  The rules become one expression, so keep them to some hundreds.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table (url, blocked), made from the two word lists.

    Names made of plain syllables, which say nothing of a site, stand for the many good ones.
    """
    forms = ("https://www.{0}.com/{1}/12", "http://{0}-{1}.net/", "https://{1}{0}.org/en/7", "https://m.{0}-online.com/{0}.html")
    plain = ["".join(name) for name in product(("the", "an", "ti", "ro", "mel", "so"), ("on", "ra", "shen", "lis", "verty", "ble"))]
    rows = [(form.format(word, other), float(words is BLOCKED)) for words in (BLOCKED, ALLOWED, plain)
            for (word, other), form in product(zip(words, words[7:] + words[:7]), forms)]
    return spark.createDataFrame(rows, "url string, blocked double")


def with_grams(urls: DataFrame, width: int = 4) -> DataFrame:
    """Add ``grams``: the character n-grams of host and path, each marked with its part."""
    def grams(part: Column, mark: str) -> Column:
        marked = F.concat(F.lit("^"), part, F.lit("$"))
        places = F.sequence(F.lit(1), F.greatest(F.length(marked) - width + 1, F.lit(1)))
        return F.transform(places, lambda at: F.concat(F.lit(mark), F.substring(marked, at, F.lit(width))))
    return urls.withColumn("grams", F.concat(grams(host_of(F.col("url")), "h"), grams(path_of(F.col("url")), "p")))


def train_url_model(labelled: DataFrame, blocked_share: float = 0.42, buckets: int = 1 << 14) -> PipelineModel:
    """Fit the regression on a small table of labelled URLs (url, blocked as 0.0 or 1.0).

    Its rows are weighted as if ``blocked_share`` of them were blocked.
    """
    hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features")
    share = F.avg("blocked").over(Window.partitionBy())
    labelled = labelled.withColumn("weight", F.when(F.col("blocked") == 1, blocked_share / share).otherwise((1 - blocked_share) / (1 - share)))
    regression = LogisticRegression(weightCol="weight", labelCol="blocked", regParam=0.003, maxIter=50, probabilityCol="chance")
    return PipelineModel([hashing, regression.fit(hashing.transform(with_grams(labelled)))])


def filter_urls(pages: DataFrame, model: PipelineModel, allow: list[str], block: list[str]) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and score to every row of ``pages`` (url).

    The longest matching rule decides; without one, the model blocks at a chance of 0.5 or more.
    A null URL, or one without ``://``, has an empty host and path.  Columns of these names are
    replaced.
    """
    added = ["host", "path", "rule", "verdict", "score"]
    kept = pages.drop(*added, "grams", "features", "rawPrediction", "chance", "prediction")
    scored = (model.transform(with_grams(kept))
              .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), allow + block))
              .withColumn("score", vector_to_array("chance")[1]))
    verdict = (F.when(F.col("rule").isin(block) | F.col("rule").isNull() & (F.col("score") >= 0.5), "block").otherwise("allow"))
    return scored.withColumn("verdict", verdict).select(*kept.columns, *added)
