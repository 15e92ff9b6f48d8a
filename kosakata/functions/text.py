"""Column expressions for the text rules shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation (or, inside array lambdas, in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the four
# ASCII separator controls 0x1C-0x1F.
_PY_SPACE = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)^{_PY_SPACE}+|{_PY_SPACE}+$"

ARCHIVE_RULE = "-" * 80
"""The line of 80 hyphens that ends each block of the article archive."""


def strip(c: Column | str) -> Column:
    """Remove surrounding white space the way Python's ``str.strip()`` does.

    Spark's ``trim`` only removes the space character.
    """
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def render_article(url: Column | str, title: Column | str, content: Column | str) -> Column:
    """The archive text of one article, without the closing rule line.

    ``URL: {url}\\nTitle: {title}\\n\\nContent:\\n{content}``, a NULL title as ''.
    """
    return F.concat(
        F.lit("URL: "), F.coalesce(_col(url), F.lit("")),
        F.lit("\nTitle: "), F.coalesce(_col(title), F.lit("")),
        F.lit("\n\nContent:\n"), F.coalesce(_col(content), F.lit("")),
    )


def clean_line(c: Column | str, marker_words: tuple[str, ...] = ("title", "content")) -> Column:
    """The seven ordered rewrites that turn an archive line into plain words.

    1. delete ``URL:`` + optional space + an http(s) address, and any ``www.`` run
    2. lowercase
    3. delete the whole marker words (``title``, ``content``)
    4. delete everything but ASCII letters, ASCII white space and ``-``
    5. delete each ``-`` not directly between two ASCII letters
    6. collapse white-space runs to one space
    7. trim

    Deletion never inserts a space: ``a.b`` becomes ``ab``.
    """
    x = _col(c)
    x = F.regexp_replace(x, r"URL:[ \t\n\x0B\f\r]*https?://[^ \t\n\x0B\f\r]*", "")
    x = F.regexp_replace(x, r"www\.[^ \t\n\x0B\f\r]*", "")
    x = F.lower(x)
    words = "|".join(marker_words)
    x = F.regexp_replace(x, rf"(?<![\p{{L}}\p{{N}}_])(?:{words})(?![\p{{L}}\p{{N}}_])", "")
    x = F.regexp_replace(x, r"[^a-zA-Z \t\n\x0B\f\r-]", "")
    x = F.regexp_replace(x, r"(?<![a-zA-Z])-|-(?![a-zA-Z])", "")
    x = F.regexp_replace(x, r"[ \t\n\x0B\f\r]+", " ")
    return F.trim(x)


def split_words(c: Column | str) -> Column:
    """Split on white space and drop empty pieces."""
    return F.filter(F.split(_col(c), r"(?U)\s+"), lambda t: t != "")


def normalize_search_term(c: Column | str, keep_hyphens: bool = False) -> Column:
    """The form a typed search term is looked up in.

    Strip, lowercase, then delete every character that is neither a Unicode word
    character (letter, digit, combining mark, connector) nor white space.
    ``keep_hyphens`` also keeps ``-`` so hyphenated lexicon words can be found.
    """
    keep = r"\w\s-" if keep_hyphens else r"\w\s"
    return F.regexp_replace(F.lower(strip(c)), rf"(?U)[^{keep}]", "")


def split_sentences(c: Column | str) -> Column:
    """Split raw text at each white-space run that follows ``.``, ``!`` or ``?``.

    The punctuation stays with the sentence before it; empty pieces are dropped.
    """
    return F.filter(F.split(_col(c), r"(?U)(?<=[.!?])\s+", -1), lambda t: t != "")


def content_word_runs(c: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits of the lowercased text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{N}]+"), 0)


def polarity_tokens(c: Column | str) -> Column:
    """Lowercased white-space pieces stripped of leading and trailing non-alphanumerics."""
    pieces = F.split(F.lower(_col(c)), r"(?U)\s+")
    stripped = F.transform(pieces, lambda t: F.regexp_replace(t, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return F.filter(stripped, lambda t: t != "")


def ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Consecutive n-grams joined by one space; empty when there are fewer than n tokens."""
    t = _col(tokens)
    grams = F.transform(
        F.sequence(F.lit(1), F.size(t) - F.lit(n - 1)),
        lambda i: F.array_join(F.slice(t, i, n), " "),
    )
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))


def word_sentiment_label(score: Column | str) -> Column:
    """Positive above 0, Negative below 0, Neutral at exactly 0; NULL for NULL or NaN."""
    s = _col(score)
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
        .when(s > 0, "Positive")
        .when(s < 0, "Negative")
        .otherwise("Neutral")
    )


def sentence_sentiment_label(compound: Column | str) -> Column:
    """Positive at compound >= 0.05, Negative at <= -0.05, otherwise Neutral."""
    s = _col(compound)
    return F.when(s >= 0.05, "Positive").when(s <= -0.05, "Negative").otherwise("Neutral")


def utc_clock(ts: Column | str) -> Column:
    """A timestamp's UTC wall clock, without a zone; no step goes through the session's time zone."""
    seconds = (F.unix_micros(_col(ts)) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def utc_text(ts: Column | str) -> Column:
    """Render a timestamp as UTC text, ``yyyy-MM-ddTHH:mm:ss``."""
    return F.replace(F.substring(utc_clock(ts).cast("string"), 1, 19), F.lit(" "), F.lit("T"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return utc_clock(ts).cast("date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
