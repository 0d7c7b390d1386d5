"""URL filter: host and path rules first, a learned model for all other URLs.

The model is a logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled URLs. Everything runs as DataFrame expressions and MLlib stages.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
GRAM_SIZES = (3, 4, 5)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Rules as (verdict, host, path).
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

#: Names of sites to leave out of a corpus: gambling, pills, adult, piracy, link farms, adverts.
BLOCKED_SITES = """
best-casino casino-bonus royal-casino online-poker poker-room sports-bets bets-today free-bets
big-jackpot lucky-slots slots-spin roulette-win win-cash cheap-meds cheap-watches cheap-loans
buy-pills pills-online diet-pills viagra-shop replica-bags xxx-videos adult-cams free-porn
sex-dating hot-girls torrent-hub warez-crack serial-keygen free-download-crack spam-links
spam-mails link-farm farm-links seo-backlinks ads-server ads-click click-track ad-tracker
track-pixel popup-ads payday-loans fast-cash crypto-doubler free-prize prize-claim
"""

#: Names of sites worth keeping, of many kinds and languages.
ALLOWED_SITES = """
daily-herald city-library gardening university museum encyclopedia weather history-society
recipes woodworking science-journal travel-notes school parliament astronomy railway-club
music-theory mathematics birdwatching philosophy open-data language-course theatre hospital
the-anther northern-times thornton rhetoric other-stories hearth-and-home athens-guide
nationaltheater gesundheit geschichte wanderungen bibliothek universidad noticias cocina
cultura musique bibliotheque histoire sciences actualites tribune station fiction interior
"""

_PREFIXES = ["", "www.", "blog.", "m."]
_SUFFIXES = [".example.com", ".example.org", ".example.net"]
_PATHS = ["/en/12", "/fr/804.html", "/es/7/", "/de/55", "/en/4310", "/", "/fr/66/", "/es/982", "/de/3.html"]


def host(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(rules: list[tuple[str, str, str]], result: int | None) -> Column:
    """Of the longest rule that fits columns ``host`` and ``path``: its text, or one of its fields."""
    found = None
    for rule in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((F.col("host") == rule[1]) | F.endswith("host", F.lit("." + rule[1]))) & F.startswith(
            "path", F.lit(rule[2])
        )
        value = F.lit(rule[1] + rule[2] if result is None else rule[result])
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("string") if found is None else found


def _grams(text: str, mark: str) -> Column:
    """All n-grams of ``text`` between ``mark`` signs, each led by ``mark``."""

    def grams(letters: Column, n: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(letters) - n)
        return F.when(
            F.size(letters) >= n,
            F.transform(starts, lambda i: F.concat(F.lit(mark), *[F.get(letters, i + k) for k in range(n)])),
        ).otherwise(F.array().cast("array<string>"))

    # As a lambda's argument the letters are split once; named in the lambda above, once a gram.
    letters = F.array(F.split(F.concat(F.lit(mark), F.col(text), F.lit(mark)), ""))
    return F.transform(letters, lambda x: F.concat(*[grams(x, n) for n in GRAM_SIZES]))[0]


def _with_grams(urls: DataFrame) -> DataFrame:
    return (
        urls.withColumn("host", host("url")).withColumn("path", path("url"))
        .withColumn("grams", F.concat(_grams("host", "@"), _grams("path", "|")))
    )


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url, blocked`` to start with: three URLs for each site in the two lists above.

    Both kinds take turns with the same prefixes, domains and paths, so only names tell them
    apart.
    """
    rows = []
    for blocked, sites in ((1.0, BLOCKED_SITES), (0.0, ALLOWED_SITES)):
        for i, site in enumerate(sites.split()):
            for k in range(3):
                parts = _PREFIXES[(i + k) % 4], site, _SUFFIXES[k], _PATHS[(3 * i + k) % 9]
                rows.append(("https://" + "".join(parts), blocked))
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Learn from ``labelled`` (``url``, ``blocked``: 0 or 1) which URLs to block."""
    terms = HashingTF(inputCol="grams", outputCol="terms", numFeatures=BUCKETS, binary=True)
    ready = terms.transform(_with_grams(labelled.where("blocked in (0, 1)")))
    model = LogisticRegression(
        featuresCol="terms", labelCol="blocked", regParam=0.01, standardization=False, probabilityCol="chance"
    ).fit(ready)
    return PipelineModel([terms, model])


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]] | None = None
) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_score`` for each row of ``pages``.

    A rule fits its host and all subdomains if the path starts with the rule's; the longest
    one decides. URLs without a rule are blocked if the model finds that likelier than not. A
    URL that is null or has no ``://`` has an empty host and path and is judged all the same.
    Only ``page_id`` and ``url`` are read; repeated rows are judged alike.
    """
    rules = RULES if rules is None else rules
    judged = fit_url_model(labelled).transform(_with_grams(pages.select("page_id", "url")))
    score = vector_to_array("chance")[1]
    learned = F.when(score > 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", _by_rule(rules, None).alias("rule"),
        F.coalesce(_by_rule(rules, 0), learned).alias("verdict"), score.alias("blocked_score"),
    )
