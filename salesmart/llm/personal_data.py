"""Personal data in texts: well-formed identifiers, and others found by their context.

Four patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers. These seeds then teach the words they tend to stand behind. Every
token with a digit or an @ and the two words before it are an edge of a graph
between contexts and instances. A context's score for a kind is the mean score
of its distinct instances, an instance's the best of its contexts, and seeds
stay at 1; after a few rounds, contexts that score high and have enough
distinct seeds mark what else stands behind them, such as an address that is
written in an unusual way.

Everything is built from Spark's own functions. The patterns are possessive
and start only where a match can, so long runs of letters or digits take
linear time and no deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.session import shared_dir

#: By kind, in the order of the results: what a text must contain, and the pattern.
KINDS = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
ROUNDS = 3
LEAST_SCORE = 0.75
LEAST_SEEDS = 5


def _matches(kind: str, needs: str, pattern: str) -> Column:
    """(kind, i, gap, value, before) of every match: gap is the length of the text since the last match, before its end."""
    text, regex = F.col("text"), F.lit(pattern)
    values = F.regexp_extract_all(text, regex, F.lit(0))
    between = F.split(text, pattern, -1)
    rows = F.transform(
        F.arrays_zip(values.alias("value"), F.slice(between, 1, F.size(values)).alias("gap")),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(m["gap"]).alias("gap"), m["value"].alias("value"), F.substring(m["gap"], -80, 80).alias("before")
        ),
    )
    wanted = text.rlike("[0-9@]") & (text.contains(needs) if needs else F.lit(True))
    return F.when(wanted & text.rlike(pattern), rows)


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the check sum of payment cards."""

    def part(c: Column, i: Column) -> Column:
        n = c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(n > 9, n - 9).otherwise(n)

    figures = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)))
    return F.aggregate(F.transform(figures, part), F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match of the pattern is an identifier of its kind; failing ones are dropped."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    octets = F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    return (
        F.when(kind == "ip", octets)
        .when(kind == "card", F.when(size.between(13, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", size.between(9, 15))
        .otherwise(True)
    )


def _located(documents: DataFrame) -> DataFrame:
    """Every match of a kind or of a token that could be one, with its start and end in code points."""
    found = F.flatten(F.filter(F.array(*[_matches(k, *v) for k, v in KINDS.items()], _matches("", "", _TOKEN)), lambda x: x.isNotNull()))
    rows = documents.select("doc_id", "version", F.explode(found).alias("m")).select("doc_id", "version", "m.*").distinct()
    so_far = Window.partitionBy("doc_id", "version", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far).cast("long")
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).drop("gap", "i")


def _learned(tokens: DataFrame) -> DataFrame:
    """(context, kind) of contexts that mark personal data, from tokens with their context, value and seed kind (or null)."""
    edges = tokens.select("context", "value", F.coalesce("kind", F.lit("")).alias("seed")).distinct().checkpoint(eager=True)
    sizes = edges.groupBy("context").agg(F.countDistinct("value").alias("size"))
    seeds = edges.filter("seed <> ''").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    support = edges.filter("seed <> ''").groupBy("context", F.col("seed").alias("kind")).agg(F.countDistinct("value").alias("seeds"))
    pairs, scores = edges.select("context", "value").distinct(), seeds
    for k in range(ROUNDS):
        contexts = pairs.join(scores, "value").groupBy("context", "kind").agg(F.sum("score").alias("total")).join(sizes, "context")
        contexts = contexts.select("context", "kind", (F.col("total") / F.col("size")).alias("score"))
        if k < ROUNDS - 1:
            carried = pairs.join(contexts.filter(F.col("score") >= 0.5), "context").select("value", "kind", "score")
            scores = carried.unionByName(seeds).groupBy("value", "kind").agg(F.max("score").alias("score"))
    return contexts.join(support, ["context", "kind"]).filter((F.col("score") >= LEAST_SCORE) & (F.col("seeds") >= LEAST_SEEDS)).select("context", "kind")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, base, learned) for every document (doc_id, text).

    Both are arrays of (kind, start, end), in code points with the end
    excluded, ordered by kind as in KINDS and start: base from the patterns,
    learned from contexts. A null text has none.
    """
    shared_dir(documents.sparkSession)
    source = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    located = _located(source).checkpoint(eager=True)
    base = located.filter((F.col("kind") != "") & _holds(F.col("kind"), F.col("value"))).select("doc_id", "version", "kind", "start", "end", "value")

    words = F.lower(F.regexp_extract("before", r"(\S+\s+\S+)\s+\z", 1))
    tokens = located.filter("kind = ''").select("doc_id", "version", "start", "end", F.lower("value").alias("value"), F.regexp_replace(words, r"\s+", " ").alias("context"))
    overlap = "t.doc_id = b.doc_id and t.version = b.version and t.start < b.end and b.start < t.end"
    # a token where a seed starts is that seed; one further inside it is no instance of its own
    marked = tokens.alias("t").join(base.alias("b"), F.expr(overlap), "left").filter("(b.start is null or b.start >= t.start) and t.context <> ''")
    marked = marked.select("t.doc_id", "t.version", "t.start", "t.end", "t.context", F.expr("coalesce(lower(b.value), t.value) value"), "b.kind")
    likely = F.col("value").contains("@") | (F.length(F.regexp_replace("value", "[^0-9]", "")) >= 4)
    learned = marked.filter(F.col("kind").isNull() & likely).drop("kind").join(_learned(marked), "context")

    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = base.drop("value").withColumn("known", F.lit(True)).unionByName(learned.select("doc_id", "version", "kind", "start", "end", F.lit(False).alias("known")))
    span = F.struct(order.alias("order"), F.col("start"), F.col("end"), F.col("kind"))
    by_text = spans.groupBy("doc_id", "version").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("known") == known, span))).alias(name) for name, known in (("base", True), ("learned", False))]
    )

    def plain(name: str) -> Column:
        kept = F.transform(name, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        return F.coalesce(kept, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias(name)

    return source.select("doc_id", "version").join(by_text, ["doc_id", "version"], "left").select("doc_id", plain("base"), plain("learned"))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas, in the order of kinds and starts."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def all_spans(base: Column, learned: Column) -> Column:
    """Both arrays as one, kind by kind in order of start."""
    both = F.concat(base, learned)
    return F.flatten(F.array(*[F.array_sort(of_kind(both, k)) for k in KINDS]))
