"""Secret scanning: known formats, and random-looking strings found by character statistics.

Known formats (assignments to a password-like name, access key ids, long hexadecimal
strings) are patterns. Any other long token is judged by two first-order Markov models
of characters, one of random strings and one of ordinary identifiers: it is reported when
the random model makes it much more likely. Both models come from labelled samples and
fit in one small array of log-likelihood ratios, so scanning is a projection of built-in
functions over each row.

Offsets count characters (code points), ends are exclusive. A null text counts as
empty and has no findings. Repeated rows are scanned alike, texts of any length whole.
An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm.tables import documents, with_row

#: kind: pattern, and the fewest characters of its last group (or of the whole match).
FORMATS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Tokens that the character models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
#: A token is reported when it is e^20 times likelier as a random string.
LEAST_RATIO = 20.0
#: Different texts whose words serve as samples of ordinary identifiers, at most.
SAMPLE_DOCUMENTS = 200
#: Random strings generated for each alphabet.
SAMPLE_STRINGS = 4000
KINDS = [*FORMATS, "random"]
_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Weight of what both models have in common, in pairs of characters.
_SHARED = 20.0
_BLOCK = 128
_ASCII = 128


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, kind: str, pattern: str, group: int, least: int, good=None) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, found), in order, without the failing ones."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def placed(whole: Column) -> Column:
        """Start of each match: what lies between matches, and the matches before it."""
        between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
        steps = F.zip_with(between, F.transform(whole, lambda x: F.length(x)), lambda b, m: F.struct(b.alias("gap"), F.coalesce(m, F.lit(0)).alias("size")))
        total = lambda steps, start, end: F.aggregate(
            F.when(end > start, F.sequence(start, end - 1)).otherwise(F.array().cast("array<int>")), F.lit(0),
            lambda a, i: a + F.get(steps, i)["gap"] + F.get(steps, i)["size"])

        def starts(steps: Column) -> Column:
            blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / _BLOCK).cast("int")),
                                 lambda b: total(steps, b * _BLOCK, F.least(F.size(steps), (b + 1) * _BLOCK)))
            before = F.aggregate(blocks, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))
            return _let(before, lambda before: F.transform(steps, lambda s, i: F.get(before, F.floor(i / _BLOCK).cast("int"))
                                                           + total(steps, i - i % _BLOCK, i) + s["gap"]))

        return _let(steps, starts)

    def matched(groups: Column) -> Column:
        whole = groups if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        made = _let(whole, lambda whole: _let(placed(whole), lambda starts: F.transform(groups, lambda g, i: F.struct(
            F.get(starts, i).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
            (F.get(starts, i) + F.length(F.get(whole, i))).alias("end"), g.alias("found")))))
        keep = lambda s: (F.length(s["found"]) >= least) if good is None else good(s["found"])
        return F.when(F.size(groups) > 0, F.filter(made, keep)).otherwise(F.array().cast(
            "array<struct<start:int,kind:int,end:int,found:string>>"))

    return _let(found, matched)


def samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled samples (value, is_random): generated random strings; names made of the corpus's words, dates and dividers.

    The words are those of at most ``SAMPLE_DOCUMENTS`` different texts, picked by their hash; copies count once.
    """
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash")).where("text IS NOT NULL")
    lowest = texts.select("hash").distinct().orderBy("hash").limit(SAMPLE_DOCUMENTS)
    words = (texts.join(F.broadcast(lowest), "hash").groupBy("hash").agg(F.min("text").alias("text"))
             .select(F.regexp_extract_all("text", F.lit(r"(?<![^\s])[A-Za-z]+(?=[\s.,;:!?]|$)"), F.lit(0)).alias("w"))
             .select(F.posexplode("w").alias("i", "a"), F.get("w", F.col("i") + 1).alias("b")).where("b IS NOT NULL"))
    names = words.select(F.explode(F.array(
        F.col("a"), F.upper("a"), F.concat_ws("_", F.lower("a"), F.lower("b")), F.concat_ws("-", F.lower("a"), F.lower("b")),
        F.concat_ws("/", "a", "b"), F.concat(F.lower("a"), F.initcap("b")), F.concat_ws("_", F.upper("a"), F.upper("b")),
        F.concat("a", F.col("i").cast("string")), F.lpad(F.col("i").cast("string"), 8, "0"))).alias("value"))
    made = docs.sparkSession.range(SAMPLE_STRINGS)
    day = lambda days, form: F.date_format(F.date_add(F.lit("1990-01-01"), days.cast("int")), form)
    days = [day(F.col("id") * 7, form) for form in ("yyyy-MM-dd", "dd-MM-yyyy", "yyyy/MM/dd", "yyyyMMdd", "yyyy-MM-dd'T'HH")]
    ranges = [F.concat_ws(mark, x, day(F.col("id") * 7 + 30, "yyyy-MM-dd")) for x in days[:1] for mark in ("/", "--", "_")]
    lines = [F.lit(_CHARACTERS), F.repeat(F.substring(F.lit(_CHARACTERS), (F.col("id") % len(_CHARACTERS) + 1).cast("int"), 1), 24)] + [
        F.repeat(F.concat(F.lit(edge), F.repeat(F.lit(c), (F.col("id") % 20 + 1).cast("int"))), 3) for edge in "+=-/_" for c in "-=_" if c != edge]
    names = names.unionByName(made.select(F.explode(F.array(*days, *ranges, *lines)).alias("value")))
    digest = F.sha2(F.col("id").cast("string"), 256)
    strings = made.select(F.explode(F.array(
        digest, F.upper(digest), F.base64(F.unhex(digest)), F.base64(F.unhex(F.reverse(digest))),
        F.regexp_replace(F.upper(F.base64(F.unhex(digest))), "[+/=]", ""))).alias("value"))
    return names.withColumn("is_random", F.lit(False)).unionByName(strings.withColumn("is_random", F.lit(True)))


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratios of every pair of successive characters, random against ordinary.

    Position ``128 * first + second`` holds the ratio. Only pair counts leave the cluster.
    """
    pairs = (labelled.select("is_random", F.split("value", "").alias("c"))
             .select("is_random", F.explode(F.arrays_zip(F.transform("c", lambda x: F.ascii(x)).alias("a"),
                     F.slice(F.transform("c", lambda x: F.ascii(x)), F.lit(2), F.greatest(F.size("c") - 1, F.lit(0))).alias("b"))).alias("p"))
             .where(f"p.b IS NOT NULL AND p.a < {_ASCII} AND p.b < {_ASCII}").groupBy("is_random", "p.a", "p.b").count())
    counts = {True: {}, False: {}}
    for r in pairs.collect():  # at most 2 * 128 * 128 rows
        counts[r["is_random"]][r["a"], r["b"]] = r["count"]
    rows = {label: Counter() for label in counts}
    for label, seen in counts.items():
        for (a, _), n in seen.items():
            rows[label][a] += n

    def ratio(a: int, b: int) -> float:
        """Both models lean towards their mean, so that what one of them has hardly met is weak evidence."""
        ordinary, random = (counts[label].get((a, b), 0) for label in (False, True))
        if not ordinary + random:
            return 0.0
        mean = (ordinary + random) / (rows[False][a] + rows[True][a])
        return round(math.log((random + _SHARED * mean) / (rows[True][a] + _SHARED)
                              / ((ordinary + _SHARED * mean) / (rows[False][a] + _SHARED))), 3)

    return [ratio(a, b) for a in range(_ASCII) for b in range(_ASCII)]


def log_ratio(token: Column, model: list[float]) -> Column:
    """How much likelier, as a logarithm, ``token`` is as a random string than as an ordinary name."""
    table = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")
    return F.aggregate(
        F.split(token, ""), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda a, c: F.struct(F.ascii(c).alias("last"), (a["sum"] + F.coalesce(F.get(table, a["last"] * _ASCII + F.ascii(c)), F.lit(0.0))).alias("sum")),
        lambda a: a["sum"])


def _told(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def scan(docs: DataFrame, model: list[float], text: str = "text") -> DataFrame:
    """One row per document: its columns in ``row``, the known formats in ``known`` and all findings in ``spans``.

    Findings are (start, kind, end, found), ordered by start and then by kind.
    """
    packed = with_row(docs, text=F.coalesce(docs[text], F.lit("")))
    content = F.col("text")
    known = F.array_sort(F.concat(*[_spans(content, kind, *how) for kind, how in FORMATS.items()]))
    likely = _spans(content, "random", TOKEN, 0, 0, lambda token: log_ratio(token, model) >= LEAST_RATIO)
    found = packed.select("row", "text", known.alias("known"), likely.alias("likely"))
    # A random string inside a known secret is that secret.
    new = F.filter("likely", lambda s: ~F.exists("known", lambda k: (k["start"] <= s["start"]) & (k["end"] >= s["end"])))
    return found.select("row", "text", "known", F.array_sort(F.concat("known", new)).alias("spans"))


def redact(docs: DataFrame, model: list[float], text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with every finding replaced by ``mark``; other columns stay as they are."""
    found = scan(docs, model, text)
    part = lambda content, start, end: F.substring(content, start + 1, F.greatest(end - start, F.lit(0)))
    cut = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] < a["at"], a["parts"]).otherwise(
            F.concat(a["parts"], F.array(part(F.col("text"), a["at"], s["start"])))).alias("parts")),
        lambda a: F.array_join(F.concat(a["parts"], F.array(part(F.col("text"), a["at"], F.length("text")))), mark))
    clean = F.when(F.size("spans") > 0, cut).otherwise(F.col("row")[text])
    return found.select(*[(clean if name == text else F.col("row")[name]).alias(name) for name in docs.columns])


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its numbers of findings by known format and all spans."""
    docs = documents(spark, tables_dir)
    def found(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return scan(docs.select("doc_id", "text"), train(samples(docs))).select(
        "row.doc_id", *map(found, FORMATS), F.sha2(_told(F.col("known")), 256).alias("base_sha256"), _told(F.col("spans")).alias("spans"))
