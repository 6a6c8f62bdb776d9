"""Allow or block pages by their URL.

Rules for hosts and path prefixes come first; the longest that fits decides.
For all other URLs a logistic regression on hashed character n-grams of host and
path decides, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import table

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Hosts and paths made up as typical of pages that a text corpus doesn't want, or does.
UNWANTED = """
best-casino.example/slots casino-royal.example/win poker-bets.example/free free-bets.example/odds sports-betting.example/tips
cheap-pills.example/buy online-pharmacy.example/pills discount-meds.example/order adult-videos.example/watch xxx-adult.example/clips
adult-dating.example/chat spam-links.example/list link-farm.example/seo seo-spam.example/backlinks ads-server.example/click
track-ads.example/pixel ad-tracker.example/banner free-download.example/crack win-prizes.example/claim casino-bonus.example/spin
www.casino-games.example/en/3 blog.win-casino.example/de/41 m.adult-cams.example/en/7 www.ads-network.example/fr/18 click-track.example/en/5
blog.casino-slots.example/es/2 www.adult-stories.example/de/9 m.pills-shop.example/en/77 blog.bets-win.example/fr/6 www.spam-offers.example/es/31
""".split()
WANTED = """
news.example/world/2021 blog.example/travel/italy docs.example/guide/install www.library.example/books/history university.example/research
weather.example/forecast museum.example/visit recipes.example/pasta wiki.example/article/physics garden.example/roses m.news.example/local
www.school.example/lessons/math health.example/sleep forum.example/thread/12 journal.example/issue/7 music.example/review archive.example/letters
www.town.example/council science.example/stars/9.html blog.teacher.example/notes/3
www.bakery.example/en/3 blog.winter-hikes.example/de/41 m.adult-education.example/en/7 www.gardeners.example/fr/18 trackside.example/en/5
blog.cinema.example/es/2 www.stories.example/de/9 m.bookshop.example/en/77 blog.harbour.example/fr/6 www.opera.example/es/31
""".split()
FEATURES = 1 << 12


def grams(host: str, path: str) -> np.ndarray:
    """Hashed numbers of the character 3- to 5-grams of host and path; digits count alike."""
    found = set()
    for mark, text in ((1, f"^{host}$"), (2, f"^{path}$")):
        codes = np.array([48 if c.isdigit() else ord(c) for c in text], np.uint64)
        for n in (3, 4, 5):
            size = len(codes) - n + 1
            if size > 0:
                total = np.full(size, 10 * n + mark, np.uint64)
                for k in range(n):
                    total = (total ^ codes[k : k + size]) * np.uint64(0x100000001B3)
                found.update(((total ^ (total >> np.uint64(29))) % np.uint64(FEATURES)).tolist())
    return np.array(sorted(found), np.int64)


def fit(urls: list[tuple[str, str, int]], rounds: int = 300, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights from (host, path, 1 to block or 0 to allow). There is no bias: a URL
    without host and path counts neither way."""
    x = np.zeros((len(urls), FEATURES))
    for k, (host, path, _) in enumerate(urls):
        found = grams(host, path)
        x[k, found] = 1 / np.sqrt(max(len(found), 1))
    y, weights = np.array([u[2] for u in urls], float), np.zeros(FEATURES)
    for _ in range(rounds):
        weights += rate * (x.T @ (y - 1 / (1 + np.exp(-x @ weights))) / max(len(urls), 1) * 10 - decay * weights)
    return weights


def default_model() -> np.ndarray:
    """The model of the labelled URLs above."""
    return fit([(*_cut(u), label) for label, urls in ((1, UNWANTED), (0, WANTED)) for u in urls])


def _cut(url: str) -> tuple[str, str]:
    host, slash, path = url.partition("/")
    return host, slash + path


def judge_urls(pages: DataFrame, weights: np.ndarray, rules: dict[str, str] = RULES) -> DataFrame:
    """Host, path, fitting rule and verdict for each row of ``pages`` (page_id, url).

    A rule such as ``net/es/`` fits its host and all subdomains if the path
    starts with the rule's path. Without a rule, the model blocks where a block is
    likelier. A null URL, or one without ``://``, has an empty host and path
    and is allowed. Further columns are ignored.
    """
    where = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    cut = pages.select("page_id", F.translate(F.regexp_extract(url, where, 1), upper, lower).alias("host"), F.regexp_extract(url, where, 2).alias("path"))
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, path = _cut(rule)
        own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(own & F.col("path").startswith(path), F.lit(rule)))
    cut = cut.withColumn("rule", F.coalesce(*fits) if fits else F.lit(None).cast("string"))
    kind = pages.schema["page_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], str] = {}
            verdicts = []
            for host, path, rule in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "rule"))):
                if rule is None and (host, path) not in seen:
                    found = grams(host, path)
                    seen[host, path] = "block" if weights[found].sum() > 0 else "allow"
                verdicts.append(seen[host, path] if rule is None else rules[rule])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(verdicts, pa.string())], [*batch.schema.names, "verdict"])

    return cut.mapInArrow(apply, f"page_id {kind}, host string, path string, rule string, verdict string")


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(table(spark, data_dir, "pages"), default_model())
