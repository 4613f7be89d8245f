"""Credentials in texts: known forms, and strings that look random.

Three patterns give the known forms.  Other long tokens of mixed characters are
judged by what random data looks like in the encoding they seem to use: symbols
spread evenly over its alphabet (chi-squared), values that neither stick to one half
of the alphabet nor alternate (runs), and neighbours that don't follow each other
(serial correlation).  An ordinary word or number can pass by chance, the more
easily the shorter it is, so tokens of similar length are taken together and only as
many are reported as keep the expected share of false ones below a limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
#: Runs of encoded characters with a letter and a digit.
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABETS = {
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "^[A-Z0-9]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "^[a-z0-9]+$": "abcdefghijklmnopqrstuvwxyz0123456789",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Deviations from what random data shows that each test lets pass.
DEVIATIONS = 3.5
#: Expected share of ordinary tokens among those reported as random.
FALSE_SHARE = 0.01
#: How often the kind of character changes within ordinary tokens, and how often
#: one of their characters is a hexadecimal digit.
CHANGES, HEXADECIMAL = 0.15, 0.4
BINS, BIN = 400, 0.25


SPANS = "array<struct<start:int,kind:int,end:int,match:string>>"


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Start, kind, end and text of every match, from the lengths of what lies between."""
    step = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["match"].alias("match"))
        spans = F.when(x["match"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span)))
        return F.struct(F.coalesce(end, start).alias("at"), spans.cast(SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(step, start, add, lambda done: done["spans"])).otherwise(
        F.array().cast(SPANS)
    )


def _total(values: Column, f=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, x: s + f(x).cast("double"))


def _pairs(values: Column, f) -> Column:
    """Sum of f over neighbouring values."""
    rest = F.size(values) - 1
    return _total(F.zip_with(F.slice(values, F.lit(1), rest), F.slice(values, F.lit(2), rest), f))


def _evidence(token: Column) -> Column:
    """Minus the logarithm of the chance that an ordinary token looks like this one;
    0 where a test tells the token from random data."""
    alphabet = F.lit(ALPHABETS[""])
    for pattern, letters in list(ALPHABETS.items())[-2::-1]:
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    letters = F.filter(F.split(F.translate(token, "-_", "+/"), ""), lambda c: c != "")
    values = F.transform(letters, lambda c: F.position(c, alphabet) - 1)
    described = F.struct(values.alias("v"), F.size(values).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"))

    def judged(x: Column) -> Column:
        v, n, k = x["v"], x["n"], x["k"]
        counts = F.transform(F.array_distinct(v), lambda a: F.size(F.filter(v, lambda b: a == b)))
        uneven = (_total(counts, lambda c: c * c) * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1))
        high = _total(v, lambda a: F.when(a >= k / 2, 1).otherwise(0))
        mixed = 2 * high * (n - high)
        runs = 1 + _pairs(v, lambda a, b: F.when((a >= k / 2) != (b >= k / 2), 1).otherwise(0))
        spread = F.sqrt(F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(1e-9)))
        mean = _total(v) / n
        squares = F.greatest(_total(v, lambda a: (a - mean) * (a - mean)), F.lit(1e-9))
        serial = _pairs(v, lambda a, b: (a - mean) * (b - mean)) / squares * F.sqrt(n)
        random = (uneven <= DEVIATIONS) & (F.abs((runs - mixed / n - 1) / spread) <= DEVIATIONS) & (F.abs(serial) <= DEVIATIONS)
        # Upper case, lower case and the rest are kinds of characters.
        kind = lambda a: F.when(a < 26, 0).when((a < 52) & (k > 32), 1).otherwise(2)
        share = F.least(_pairs(v, lambda a, b: F.when(kind(a) != kind(b), 1).otherwise(0)) / (n - 1), F.lit(0.999))
        changing = F.when(
            share > CHANGES, (n - 1) * (share * F.log(share / CHANGES) + (1 - share) * F.log((1 - share) / (1 - CHANGES)))
        ).otherwise(0.0)
        return F.when(random, F.when(k == 16, -n * math.log(HEXADECIMAL)).otherwise(changing)).otherwise(0.0)

    return F.transform(F.array(described), judged)[0]


def _length_band(match: Column) -> Column:
    return F.least(F.floor(F.log2(F.length(match))), F.lit(12)).cast("int")


def random_limits(documents: DataFrame, text_column: str = "text") -> dict[int, float]:
    """The evidence that a token of each length band needs, from all tokens of the corpus.

    Within a band the limit is the lowest one at which ordinary tokens are expected to
    make up at most ``FALSE_SHARE`` of those above it.  The counts that reach the driver
    have one row for each band and bin of evidence, whatever the corpus.
    """
    tokens = documents.select(F.explode(_spans(F.col(text_column), MIXED, 3)["match"]).alias("match"))
    binned = tokens.select(
        _length_band(F.col("match")).alias("band"),
        F.least(F.floor(_evidence(F.col("match")) / BIN), F.lit(BINS)).cast("int").alias("bin"),
    )
    limits: dict[int, float] = {}
    tokens_in: dict[int, int] = {}
    rows = binned.groupBy("band", "bin").count().collect()
    for row in rows:
        tokens_in[row["band"]] = tokens_in.get(row["band"], 0) + row["count"]
    for band, total in tokens_in.items():
        above = 0
        for row in sorted((r for r in rows if r["band"] == band), key=lambda r: -r["bin"]):
            above += row["count"]
            if row["bin"] > 0 and math.exp(-row["bin"] * BIN) <= FALSE_SHARE * above / total:
                limits[band] = row["bin"] * BIN
    return limits


def with_secrets(documents: DataFrame, limits: dict[int, float], text_column: str = "text") -> DataFrame:
    """The documents with ``secrets``: start, kind number, end and text of every span.

    Positions count characters from 0, the end is exclusive, and spans are in order of
    start and kind.  Random tokens within a span of another kind are left out.  Null and
    empty texts have none.  A column named ``secrets`` in the input is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    assign = F.filter(
        _spans(text, ASSIGN, 0), lambda x: F.length(F.regexp_extract(x["match"], ASSIGN, 2)) >= 6
    )
    access = F.filter(_spans(text, ACCESS, 1), lambda x: F.length(x["match"]) >= 20)
    known = F.concat(assign, access, _spans(text, HEX, 2))
    found = documents.withColumn("secrets", known)
    if limits:
        def likely(x: Column) -> Column:
            enough = F.lit(None).cast("double")
            for band, limit in limits.items():
                enough = F.when(_length_band(x["match"]) == band, F.lit(limit)).otherwise(enough)
            return F.coalesce(_evidence(x["match"]) >= enough, F.lit(False)) & ~F.exists(
                F.col("secrets"), lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])
            )

        found = found.withColumn("secrets", F.concat("secrets", F.filter(_spans(text, MIXED, 3), likely)))
    return found.withColumn("secrets", F.array_sort("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of every span; spans that overlap get one."""

    def cut(done: Column, x: Column) -> Column:
        before = F.when(x["start"] >= done["at"], F.concat(F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(mark)))
        return F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.concat(done["text"], F.coalesce(before, F.lit(""))).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
