"""Secrets in texts: known forms, and other strings that look random.

Known forms are assignments to password-like names, cloud access keys and long hexadecimal
strings.  Other long strings are tested for randomness in the encoding that their characters
suggest.  Ordinary names and paths rarely change between lower case, upper case and digits;
a random string does so all the time.  Ordinary text also prefers some letters, and some
letters after others, where a random string uses all alike.  The chance that ordinary text
changes as often, times the likelihood of the letters in ordinary text over that in random
strings, gives each string a p-value.  Strings must also pass tests of uniform use of the
alphabet, of runs, and of serial correlation.  Within each range of lengths, a cutoff for the
p-values keeps the expected share of ordinary strings among those reported below a limit.

Digits alone are not told from ordinary numbers, which use all digits alike as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tablesync.llm.tables import let, quoted, replacing

# Kind: pattern, group whose length counts, least length.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = [*FORMS, "random"]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
ENCODINGS = [DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, UPPER + LOWER + DIGITS]
BASE64 = UPPER + LOWER + DIGITS + "+/-_"
CHANGE_RATE = 0.1  # of neighbours in ordinary names and paths, between kinds of characters
UNSEEN = 0.1  # share of letters that follow no habit
PRIOR = 200  # letters after each letter that are taken as seen in equal shares
MAX_Z = 3.3  # of each randomness test
FALSE_SHARE = 0.01
LEVELS = 400  # quarter powers of ten that p-values are rounded up to


def _starts(sizes: Column) -> Column:
    """Sum of all sizes before each one; in blocks, so that long arrays take linear time."""

    def sums(values: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("all"))
        return F.aggregate(values, start, lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.concat(a["all"], F.array(a["sum"])).alias("all")))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / 256).cast("int")), lambda b: sums(F.slice(sizes, b * 256 + 1, 256)))
    return let({"blocks": blocks}, lambda s: F.flatten(F.zip_with(s["blocks"], sums(F.transform(s["blocks"], lambda b: b["sum"]))["all"], lambda b, n: F.transform(b["all"], lambda x: x + n))))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches as structs of start, end, the match and the group; positions in code points."""
    found = {
        "match": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        "value": F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        "gap": F.split(text, pattern, -1),
    }

    def sized(s: Column) -> Column:
        gaps = F.transform(F.slice(s["gap"], 1, F.size(s["match"])), lambda g: F.length(g).cast("long"))
        return let({"match": s["match"], "value": s["value"], "gap": gaps, "start": _starts(F.zip_with(gaps, s["match"], lambda g, m: g + F.length(m)))}, placed)

    def placed(s: Column) -> Column:
        each = F.arrays_zip(s["match"], s["value"], F.zip_with(s["start"], s["gap"], lambda a, g: a + g))
        return F.transform(each, lambda m: F.struct(m["2"].alias("start"), (m["2"] + F.length(m["match"])).alias("end"), m["value"].alias("value")))

    return F.when(text.rlike(pattern), let(found, sized)).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,value:string>>"))


def _runs(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"(.)\1*", "x"))


def letter_habits(docs: DataFrame, text: str = "text") -> list[float]:
    """Log-likelihood of each letter in random strings over that in ordinary text.

    Value 27 a + b is for letter b after letter a, both counted from 1 without case; a = 0
    stands for anything else.  Counted in the words of all documents, without the long strings
    that are to be judged.
    """
    body = F.coalesce(F.col(quoted(text)), F.lit(""))
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.regexp_replace(body, CANDIDATE, " ")), F.lit("[a-z]+"), F.lit(0))).alias("word")).groupBy("word").count()
    pairs = words.select("count", F.explode(_pairs(F.col("word"))).alias("pair")).groupBy("pair").agg(F.sum("count").alias("n"))
    seen = {row["pair"]: row["n"] for row in pairs.collect()}
    habits = [0.0] * 27 * 27
    for a in range(27):
        total = sum(seen.get(27 * a + b, 0) for b in range(1, 27))
        for b in range(1, 27):
            share = (seen.get(27 * a + b, 0) + PRIOR / 26) / (total + PRIOR)
            habits[27 * a + b] = -math.log(26 * (1 - UNSEEN) * share + UNSEEN)
    return habits


def _pairs(value: Column) -> Column:
    """Each character with the one before it, as places in :func:`letter_habits`."""

    def paired(s: Column) -> Column:
        return F.zip_with(F.concat(F.array(F.lit(0)), F.slice(s["at"], 1, F.size(s["at"]) - 1)), s["at"], lambda a, b: 27 * a + b)

    return let({"at": F.transform(F.split(F.lower(value), ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(LOWER), c)))}, paired)


def _level(value: Column, habits: list[float]) -> Column:
    """Evidence against ordinary text in quarter powers of ten; 0 if the string isn't random."""
    body = F.regexp_replace(value, "=+$", "")
    alphabet = F.lit(BASE64)
    for encoding in reversed(ENCODINGS):
        alphabet = F.when(body.rlike(f"^[{encoding}]+$"), encoding).otherwise(alphabet)

    def tested(s: Column) -> Column:
        body, n, m = s["body"], F.length(s["body"]).cast("double"), F.length(s["alphabet"]).cast("double")
        squares = F.aggregate(F.split(s["alphabet"], ""), F.lit(0.0), lambda a, c: a + F.when(c == "", 0.0).otherwise(F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0))))
        free = m - 1
        uniform = (F.cbrt((m * squares / n - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        at = F.transform(F.split(body, ""), lambda c: F.instr(s["alphabet"], c) - (m + 1) / 2)
        half = F.transform(at, lambda v: F.when(v < 0, "0").otherwise("1"))
        runs = (_runs(F.concat_ws("", half)) - 1 - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        products = F.zip_with(F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at)), lambda x, y: x * y)
        serial = F.aggregate(products, F.lit(0.0), lambda a, x: a + x) / ((m * m - 1) / 12 * F.sqrt(n - 1))
        classes = F.translate(body, DIGITS + LOWER + UPPER, "0" * 10 + "a" * 26 + "A" * 26)
        changes = F.least((_runs(classes) - 1) / (n - 1), F.lit(1 - 1e-9))
        # Chernoff's bound for so many changes in n - 1 places.
        bound = (n - 1) * (changes * F.log(changes / CHANGE_RATE) + (1 - changes) * F.log((1 - changes) / (1 - CHANGE_RATE)))
        letters = F.aggregate(_pairs(body), F.lit(0.0), lambda a, k: a + F.get(F.lit(habits), k))
        evidence = F.when(changes > CHANGE_RATE, bound).otherwise(0.0) + letters
        random = (uniform <= MAX_Z) & (F.abs(runs) <= MAX_Z) & (F.abs(serial) <= MAX_Z) & (evidence > 0)
        return F.when(random, F.least(F.floor(4 * evidence / math.log(10)), F.lit(LEVELS))).otherwise(0).cast("int")

    return F.when(F.length(body) < 16, F.lit(0)).otherwise(let({"body": body, "alphabet": alphabet}, tested))


def _candidates(text: Column, habits: list[float]) -> Column:
    """Long strings as structs of start, end, size (of base-2 logarithm) and level."""
    return F.transform(_matches(text, CANDIDATE), lambda m: F.struct(m["start"], m["end"], F.floor(F.log2(m["end"] - m["start"])).cast("int").alias("size"), _level(m["value"], habits).alias("level")))


def choose_levels(docs: DataFrame, habits: list[float], text: str = "text") -> dict[int, int]:
    """For each range of lengths, the level from which strings are reported.

    Benjamini and Hochberg's rule over the candidates of all documents: p-values are counted
    by level, so one row for each range of lengths (at most 31) reaches the driver.
    """
    counted = docs.select(F.explode(_candidates(F.coalesce(F.col(quoted(text)), F.lit("")), habits)).alias("c")).groupBy("c.size", "c.level").count()
    by = W.partitionBy("size")
    ranked = counted.select("size", "level", F.sum("count").over(by).alias("all"), F.sum("count").over(by.orderBy(F.desc("level"))).alias("over"))
    passing = ranked.where((F.col("level") > 0) & (F.col("all") * F.pow(F.lit(10.0), -F.col("level") / 4) <= FALSE_SHARE * F.col("over")))
    return {row["size"]: row["level"] for row in passing.groupBy("size").agg(F.min("level").alias("level")).collect()}


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, order, kind, end) in the order of the text.

    ``order`` is the place of the kind in ``KINDS``.  Positions count code points, ``end`` is
    exclusive.  Matches of one kind don't overlap; a random string that overlaps a known form
    isn't listed again.  Null or empty text has none.  A column named secrets is replaced.
    """
    habits = letter_habits(docs, text)
    levels = choose_levels(docs, habits, text)
    body = F.coalesce(F.col(quoted(text)), F.lit(""))

    def spans(kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"), m["end"]))

    def form(kind: str) -> Column:
        pattern, group, least = FORMS[kind]
        return spans(kind, F.filter(_matches(body, pattern, group), lambda m: F.length(m["value"]) >= least))

    known = F.concat(*(form(kind) for kind in FORMS))
    reported = F.lit(False)
    random = F.filter(_candidates(body, habits), lambda c: F.coalesce(*(F.when(c["size"] == size, c["level"] >= level) for size, level in levels.items()), reported))

    def joined(s: Column) -> Column:
        new = F.filter(s["random"], lambda c: ~F.exists(s["known"], lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
        return F.array_sort(F.concat(s["known"], new))

    return replacing(docs, secrets=let({"known": known, "random": spans("random", random)}, joined))


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the text by ``mark``; overlapping secrets get one mark.

    Expects ``secrets`` from :func:`find_secrets` and drops it.  Other text, null included,
    stays as it is.
    """
    body = F.col(quoted(text))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(a: Column, s: Column) -> Column:
        before = F.substring(body, a["at"].cast("int") + 1, (s["start"] - a["at"]).cast("int"))
        new = F.struct(s["end"].alias("at"), F.concat(a["parts"], F.array(before, F.lit(mark))).alias("parts"))
        return F.when(s["start"] >= a["at"], new).otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["parts"].alias("parts")))

    kept = let({"cut": F.aggregate("secrets", start, cut)}, lambda s: F.concat(F.concat_ws("", s["cut"]["parts"]), F.substring(body, s["cut"]["at"].cast("int") + 1, F.length(body))))
    cleaned = F.when(F.size("secrets") > 0, kept).otherwise(body)
    return docs.select(*((cleaned.alias(c) if c == text else F.col(quoted(c))) for c in docs.columns if c != "secrets"))
