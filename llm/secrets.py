"""Secrets in text, and credentials whose parts only tell together.

Some strings are secrets by themselves: assignments to a secret's name, cloud access keys
and long hexadecimal runs. Others mean little alone: a user or client name, a random-looking
word, a service address. Those are reported when the parts that complete them stand within
reach. Parts are joined by interval, in one ordered pass over each text's finds, so a text
full of them costs no more than its finds times those within reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REACH = 200  # code points between the parts of one credential

#: kind: (pattern, least length of the part that counts, group of that part). The first three stand alone.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
    "identifier": (r"""(?i:\b(user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+))""", 3, 2),
    "random": (r"(?<![A-Za-z0-9+/=])(?=[a-z+/]*[A-Z0-9])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=])", 32, 0),
    "endpoint": (r"""(?i:\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+)""", 8, 0),
}
STRONG = ("assign", "access", "hex")
IDENTIFIERS, SECRETS = ("access", "identifier"), ("assign", "hex", "random")


def _finds(text: Column) -> Column:
    """Each kind's matches in order, with the length of the text before each since the last one."""
    def of(kind: str, pattern: str) -> Column:
        between, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        pairs = F.arrays_zip(F.transform(between, F.length).alias("gap"), hits.alias("hit"))
        return F.when(text.rlike(pattern), F.transform(pairs, lambda p, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), p["gap"].alias("gap"), p["hit"].alias("hit"))))
    empty = F.array().cast("array<struct<kind:string,i:int,gap:int,hit:string>>")
    return F.concat(*[F.coalesce(of(k, p), empty) for k, (p, _, _) in PATTERNS.items()])


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id and `spans`, an array of (start, end, kind).

    Positions are code points, the end exclusive; spans are ordered by start, then by kind
    as in PATTERNS. An identifier is reported if a secret is within `reach`, a
    random-looking word if an identifier is, and an endpoint if both are. Null and empty
    texts have no spans, and repeated rows are reported each.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = rows.select("row", "doc_id", F.explode_outer(_finds(F.col("text"))).alias("f"))
    rows = rows.select("row", "doc_id", "f.*")
    upto = Window.partitionBy("row", "kind").orderBy("i")
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("hit"), F.lit(0))).over(upto))
    start = F.col("end") - F.length("hit")
    part, order = F.length("hit"), F.lit(None).cast("int")
    for k, (name, (pattern, _, group)) in enumerate(PATTERNS.items()):
        part = F.when(F.col("kind") == name, F.length(F.regexp_extract("hit", pattern, group))).otherwise(part) if group else part
        order = F.when(F.col("kind") == name, k).otherwise(order)
    least = F.create_map(*[F.lit(x) for k, (_, n, _) in PATTERNS.items() for x in (k, n)])
    rows = rows.select("row", "doc_id", "kind", start.alias("start"), "end", order.alias("order"),
                       (F.col("hit").isNotNull() & (part >= least[F.col("kind")])).alias("found"))
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-reach, reach)
    has = lambda kinds: F.coalesce(F.max(F.col("found") & F.col("kind").isin(*kinds)).over(near), F.lit(False))
    rows = rows.withColumn("identified", has(IDENTIFIERS)).withColumn("secret", has(SECRETS))
    reported = F.col("found") & (
        F.col("kind").isin(*STRONG)
        | (F.col("kind") == "identifier") & F.col("secret")
        | (F.col("kind") == "random") & F.col("identified")
        | (F.col("kind") == "endpoint") & F.col("identified") & F.col("secret"))
    span = F.when(reported, F.struct("start", "order", "end", "kind"))
    spans = F.transform(F.array_sort(F.collect_list(span)), lambda s: F.struct(
        s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end"), s["kind"].alias("kind")))
    return rows.groupBy("row", "doc_id").agg(spans.alias("spans")).drop("row")


def mask_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """`docs` with every reported span overwritten by asterisks, so that positions stay.

    Finds are matched by doc_id and text, so rows that share only one of them keep apart.
    Rows without doc_id are masked too, and null texts stay null.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc_id")
    found = (find_secrets(docs.select(key, "text"), reach).where("size(spans) > 0").groupBy("doc_id")
             .agg(F.first("spans").alias("spans")).select(F.col("doc_id.doc_id").alias("id"), F.col("doc_id.text").alias("text_key"), "spans"))
    joined = docs.select(F.struct("*").alias("row")).join(
        found, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("text_key")), "left")
    masked = F.aggregate("spans", F.col("row.text"), lambda text, s: F.overlay(
        text, F.repeat(F.lit("*"), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"]))
    return joined.select(*[F.when(F.col("spans").isNotNull(), masked).otherwise(F.col("row.text")).alias("text") if c == "text"
                           else F.col(f"row.`{c}`") for c in docs.columns])
