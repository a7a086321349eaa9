"""URL filtering by written rules and, where none fits, by the reputation of the host.

Reputation comes from pages with a known outcome. A host's share of bad pages is shrunk
towards that of its registered domain, a domain's towards its suffix's and a suffix's towards
all pages'. How strongly is estimated from the data at each level, as the strength of a
beta-binomial prior. A host is blocked if even the lower bound of its share is too high.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.shared import read
from riskline.session import checkpointed

# Verdict, host and path: a rule fits its host and all subdomains, for paths that begin so.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

# Common endings of several labels under which anyone can register a name or host a site.
SUFFIXES = """ac.jp ac.uk appspot.com blogspot.com co.id co.il co.in co.jp co.ke co.kr co.nz co.th co.uk co.za com.ar com.au com.br com.cn com.co
    com.eg com.hk com.mx com.my com.ng com.pe com.ph com.pk com.pl com.sg com.tr com.tw com.ua com.ve com.vn edu.au github.io gitlab.io
    gob.mx gov.au gov.br gov.cn gov.in gov.uk herokuapp.com ne.jp net.au net.br net.cn netlify.app or.jp or.kr org.au org.br org.cn org.in
    org.nz org.uk pages.dev vercel.app web.app wordpress.com""".split()

BAD_SHARE = 0.5  # of its pages that a blocked host exceeds
DEVIATIONS = 1.645  # between the expected share and its lower bound (95 %)
LEVELS = ["suffix", "domain", "host"]


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels(host: Column, suffixes: list[str]) -> list[Column]:
    """Suffix, registered domain and host. The suffix is the longest listed one, else the last label;
    the domain has one label more. An address in numbers is all three."""
    def tail(labels: int) -> Column:
        return F.substring_index(host, ".", -labels)

    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes} - {1}, reverse=True)
    listed = [(n, tail(n).isin([s for s in suffixes if s.count(".") + 1 == n])) for n in lengths]

    def level(more: int) -> Column:
        found = [F.when(host.rlike(r"^[0-9.:]+$|^\["), host), *(F.when(known, tail(n + more)) for n, known in listed)]
        return F.coalesce(*found, tail(1 + more))

    return [level(0).alias("suffix"), level(1).alias("domain"), host.alias("host")]


def _fitting(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, null if none does."""
    table = F.array(*(F.struct(F.lit(len(host + path)).alias("length"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"),
                               F.lit(host).alias("host"), F.lit(path).alias("path")) for verdict, host, path in rules))
    fits = F.filter(table, lambda r: F.concat(F.lit("."), "host").endswith(F.concat(F.lit("."), r["host"])) & F.startswith("path", r["path"]))
    return F.array_max(fits)


def reputation(outcomes: DataFrame, hosts: DataFrame, suffixes: list[str] = SUFFIXES) -> DataFrame:
    """``host``, ``share`` of bad pages to expect and its lower ``bound``, for each row of ``hosts``.

    ``outcomes`` has ``url`` and ``bad`` (0 or 1) of labelled pages; rows with nulls or without
    a host are left out; those of hosts that aren't asked for count for their domain and suffix. A
    host without outcomes gets what its domain, suffix or all pages suggest. ``suffixes`` are the
    endings of several labels under which names are registered. Without any outcome, every share is a half and every bound low.
    """
    pages = outcomes.select(host_of(F.col("url")).alias("host"), F.col("bad").cast("int").alias("bad")).where("host != '' and bad in (0, 1)")
    seen = pages.groupBy("host").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
    asked = hosts.select("host", F.lit(True).alias("asked"))
    counts = checkpointed(asked.join(seen, "host", "full").select(
        "asked", *_levels(F.col("host"), suffixes), F.coalesce("pages", F.lit(0)).alias("pages"), F.coalesce("bad", F.lit(0)).alias("bad")))
    total = counts.agg(F.sum("pages"), F.sum("bad")).first()
    prior = counts.select("suffix").distinct().select("suffix", F.lit(((total[1] or 0) + 1) / ((total[0] or 0) + 2)).alias("prior"), F.lit(0.0).alias("doubt"))
    for above, level in zip(["suffix", *LEVELS], LEVELS):
        columns = LEVELS[:LEVELS.index(level) + 1]
        groups = counts.groupBy(*columns).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")).join(prior, above)
        # Shares vary more than chance explains if groups differ; moments give the prior's strength.
        chance = F.expr("prior * (1 - prior)")
        excess = groups.where("pages > 0").agg(F.sum(F.expr("pages * pow(bad / pages - prior, 2)") - chance), F.sum(chance * (F.col("pages") - 1))).first()
        likeness = min(max((excess[0] or 0) / excess[1] if excess[1] else 0, 1e-4), 0.5)
        strength = 1 / likeness - 1
        size = F.col("pages") + strength
        # What is unsure about the level above counts as far as a group's own pages leave the answer to it.
        groups = groups.withColumn("share", (F.col("prior") * strength + F.col("bad")) / size).withColumn(
            "doubt", F.expr("share * (1 - share)") / (size + 1) + F.pow(strength / size, 2) * F.col("doubt"))
        prior = groups.select(level, F.col("share").alias("prior"), "doubt")
    return groups.join(counts.where("asked").select("host"), "host", "left_semi").select("host", "share", (F.col("share") - DEVIATIONS * F.sqrt("doubt")).alias("bound"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = RULES, suffixes: list[str] = SUFFIXES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row of ``pages``.

    A null url, or one without ``://``, has an empty host and path and is allowed. Rows stay as
    they are, repeats included; other columns are ignored.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = reputation(outcomes, split.select("host").where("host != ''").distinct(), suffixes)
    bad = known.where(F.col("bound") > BAD_SHARE).select("host", F.lit("block").alias("reputation"))
    fitting = _fitting(rules) if rules else F.lit(None).cast("struct<rule: string, verdict: string>")
    return split.withColumn("fitting", fitting).join(bad, "host", "left").select(
        "page_id", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", "reputation", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url.

    A page's outcome is the label of the document that was made from it, whose number is in
    the url's path after the language. Toxic documents and those of low quality are bad.
    """
    pages, labels = read(spark, data_dir, "pages").select("page_id", "url"), read(spark, data_dir, "labels")
    number = F.regexp_extract(path_of(F.col("url")), "^/[a-z]{2}/([0-9]+)", 1).try_cast("long")
    bad = F.when(F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False)), 1).otherwise(0)
    outcomes = pages.select("url", number.alias("doc_id")).join(labels.select("doc_id", bad.alias("bad")), "doc_id")
    return judge(pages, outcomes)
