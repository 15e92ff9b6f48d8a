"""Credentials in text, told from copied examples by who else has them.

Known forms (assignments, access keys, hexadecimal keys) are always reported. Other
long mixed strings are candidates: their hashes are counted over the whole corpus by
owner, repository and distinct text. One looks live and is reported too when a single
owner has every text that holds it and hardly any repository of others mirrors those
texts; any other is a copied example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosakata.sources.store import materialize

#: Kinds in their order of listing, with the pattern, the group that holds the secret and its least length.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings of 20 characters or more with a lower-case letter, a capital and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}"
#: So many repositories of others may hold copies of an owner's texts; more make the string an example.
MIRRORS = 1
SPAN = "struct<start:int,rank:int,kind:string,stop:int,secret:string>"


def matched_spans(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost matches that do not overlap, as an array of spans in characters.

    Matches whose ``group`` is shorter than ``least`` are dropped. Positions are sums
    of the lengths of the matches and of the text between them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), secret.alias("secret"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + F.length(s["gap"])
        stop = start + F.coalesce(F.length(s["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop"),
            s["secret"].alias("secret"),
        )
        taken = F.length(s["secret"]) >= least
        return F.struct(
            stop.alias("at"),
            F.when(taken, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    found = F.aggregate(steps, empty, step)["spans"]
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def span_list(spans: Column) -> Column:
    """Sorted spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str | None = None) -> DataFrame:
    """``(id, known, owned, n_copied)`` for every document.

    ``known`` holds the spans of the known forms, ``owned`` those of other candidates
    that look live; ``n_copied`` counts the known secrets that several owners have.
    ``repository`` names the column that tells an owner's repositories apart; without it
    an owner has one. A null text is empty; a null owner or repository counts as one of
    its own. Rows that share an id are judged each by its own text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*(matched_spans(whole, k, i, p, g, n) for i, (k, (p, g, n)) in enumerate(FORMS.items())))
    other = matched_spans(whole, "owned", len(FORMS), CANDIDATE)
    found = docs.select(
        F.col(id_col), F.monotonically_increasing_id().alias("row"), F.xxhash64(owner).alias("owner"),
        F.xxhash64(owner, repository or F.lit(0)).alias("repository"), F.xxhash64(text).alias("content"),
        known.alias("known"), other.alias("other"),
    )
    apart = F.filter("other", lambda o: ~F.exists("known", lambda k: (k["start"] < o["stop"]) & (o["start"] < k["stop"])))
    found = materialize(found.withColumn("other", apart))
    every = found.where("size(known) + size(other) > 0").select(
        "row", "owner", "repository", "content", F.explode(F.concat("known", "other")).alias("span")
    ).withColumn("hash", F.sha2("span.secret", 256))
    held = every.select("hash", "owner", "repository", "content").distinct()
    by_owner = held.groupBy("hash", "owner").agg(
        F.count_distinct("content").alias("texts"), F.count_distinct("repository").alias("repositories")
    )
    main = F.max(F.struct("texts", "repositories"))
    by_hash = by_owner.groupBy("hash").agg(
        F.count("*").alias("owners"), main["texts"].alias("most"),
        (F.sum("repositories") - main["repositories"]).alias("foreign"),
    )
    spread = by_hash.join(held.select("hash", "content").distinct().groupBy("hash").agg(F.count("*").alias("texts")), "hash")
    is_known = F.col("span.rank") < len(FORMS)
    live = (F.col("most") == F.col("texts")) & (F.col("foreign") <= MIRRORS)
    judged = every.join(spread, "hash").groupBy("row").agg(
        F.collect_set(F.when(~is_known & live, F.col("span"))).alias("owned"),
        F.sum((is_known & (F.col("owners") > 1)).cast("bigint")).alias("n_copied"),
    )
    return found.select(id_col, "row", "known").join(judged, "row", "left").select(
        id_col, "known", F.coalesce("owned", F.array().cast(f"array<{SPAN}>")).alias("owned"),
        F.coalesce("n_copied", F.lit(0).cast("bigint")).alias("n_copied"),
    )
