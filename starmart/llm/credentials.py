"""Finding credentials in texts and linking their parts.

Some credentials are plain on their own: an assignment to a name like
``password``, a cloud access identifier, a long hexadecimal key, an address with
a login and its password. Others are weak: a login name, a short assigned value,
a random string or a service address mean little alone. Those are reported only when a complementary part stands within
``REACH`` characters of them in the same document, found by an interval join of
the parts of each document: a login or an address needs a secret, a random
string needs one of the two, and a short assigned value, which may be any word,
needs a login. An address needs more than a short value. Parts that overlap,
like an id inside an address, do not complete each other.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.llm.expressions import let, with_computed
from starmart.sources.tables import materialize

REACH = 200
MARK = "[removed]"

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LOGIN_IN_ADDRESS = r"""://[^\x20\x09-\x0D"'<>/:@]*:[^\x20\x09-\x0D"'<>/]+@"""
# Kind, pattern, the kind of part it is, and whether it is plain. Others count beside a part of another kind, complete
# ones also alone. Spans with the same start keep this order.
PATTERNS = (
    ("assign", ASSIGNMENT, "secret", True),
    ("access", r"AKIA[A-Z0-9]{14,}", "identifier", True),
    ("hex", r"[0-9a-f]{16,}", "secret", True),
    ("login", r"""(?i)\b(?:user|user_?name|login|account|account_?name|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", "identifier", False),
    ("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", False),
    ("endpoint", r"""(?:https?|ftp|postgres|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+""", "endpoint", False),
    ("short", ASSIGNMENT, "secret", False),
    ("address", rf"""\b[A-Za-z][A-Za-z0-9+.-]{{1,20}}{LOGIN_IN_ADDRESS}[^\x20\x09-\x0D"'<>]+""", "complete", False),
    ("random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])", "secret", False),
    ("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[^-]*+(?:-(?!----)[^-]*+){0,20}-----END [A-Z ]{0,30}PRIVATE KEY-----", "complete", False),
)
# These are reported, but stay in the text: they give nothing away without the secret.
HARMLESS = ("login", "endpoint")
# An assigned value of fewer characters is weak.
LEAST_VALUE = 12
# Random strings change between small letters, capitals and digits at least once in so many characters; names and paths do not.
CHARACTERS_PER_CHANGE = 5

_KEY = ["_id", "_hash"]


def _found(text: Column, number: int) -> Column:
    """The matches of one pattern, each with the length of the text between it and the match before."""
    kind, pattern, part, strong = PATTERNS[number]

    def counts(match: Column) -> Column:
        if kind == "assign":
            return F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= LEAST_VALUE
        if kind == "short":
            return F.length(F.regexp_extract(match, ASSIGNMENT, 2)) < LEAST_VALUE
        if kind == "endpoint":
            return ~match.rlike(LOGIN_IN_ADDRESS)
        mixed = match.rlike("[A-Z]") & match.rlike("[a-z]") & match.rlike("[0-9]")
        if kind == "key":  # random strings mix cases and digits; paths and words do not
            return mixed
        if kind == "random":
            changes = F.regexp_count(match, F.lit("[a-z][A-Z0-9]|[0-9][A-Za-z]"))
            return mixed & (changes * CHARACTERS_PER_CHANGE >= F.length(match)) & ~match.rlike("^[A-Za-z0-9+/]{40}$")
        return F.lit(True)

    def measured(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
        return F.when(F.size(matches) > 0, let(gaps, lambda g: F.transform(matches, lambda m, i: F.struct(
            F.lit(number).alias("number"), i.alias("i"), F.get(g, i).alias("gap"), F.length(m).alias("length"), counts(m).alias("counts"),
        ))))

    return F.coalesce(
        let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), measured),
        F.expr("cast(array() as array<struct<number:int,i:int,gap:int,length:int,counts:boolean>>)"),
    )


def _keyed(documents: DataFrame, text: str, id_column: str) -> DataFrame:
    # Repeated rows share a key and their spans; texts that differ never do.
    return documents.withColumns({"_id": F.col(id_column), "_hash": F.xxhash64(text)})


def _linked(weak: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows of ``weak`` that have a part to complete them within ``REACH``, by an interval join over stretches of text."""
    width = 2 * REACH
    near = F.explode(F.sequence(F.floor((F.col("start") - REACH) / width), F.floor((F.col("end") + REACH) / width)))
    other = parts.select(
        F.col("_id").alias("id2"), F.col("_hash").alias("hash2"), F.col("part").alias("part2"),
        F.col("start").alias("start2"), F.col("end").alias("end2"), F.col("kind").alias("kind2"),
        F.explode(F.sequence(F.floor(F.col("start") / width), F.floor(F.col("end") / width))).alias("stretch2"),
    )
    apart = (F.col("end2") <= F.col("start")) | (F.col("start2") >= F.col("end"))
    completes = (
        F.when(F.col("kind") == "short", F.col("part2") == "identifier")
        .when(F.col("part") == "secret", F.col("part2").isin("identifier", "endpoint"))
        .otherwise((F.col("part2") == "secret") & ((F.col("part") == "identifier") | (F.col("kind2") != "short")))
    )
    meets = (
        F.col("_id").eqNullSafe(F.col("id2")) & F.col("_hash").eqNullSafe(F.col("hash2")) & (F.col("stretch") == F.col("stretch2"))
        & apart & completes & (F.col("start2") < F.col("end") + REACH) & (F.col("end2") > F.col("start") - REACH)
    )
    return weak.withColumn("stretch", near).join(other, meets, "left_semi").drop("stretch").distinct()


def find_spans(documents: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Spans per distinct document that has any: ``_id``, ``_hash`` (of the text) and ``spans``.

    ``spans`` is an array of (start, number, end, kind, strong, covered), in
    order of start; ``covered`` is where the spans before it that are to be cut end.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    scanned = with_computed(
        _keyed(documents, text, id_column).select(*_KEY, text), _found=F.concat(*[_found(body, n) for n in range(len(PATTERNS))])
    )
    matches = materialize(scanned.where(F.size("_found") > 0).select(*_KEY, "_found"), "credential-parts").dropDuplicates(_KEY)
    through = Window.partitionBy(*_KEY, "number").orderBy("i")
    names = {k: F.array(*[F.lit(p[j]) for p in PATTERNS]) for j, k in ((0, "kind"), (2, "part"), (3, "strong"))}
    parts = (
        matches.select(*_KEY, F.inline("_found"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(through))
        .where("counts")
        .select(*_KEY, "number", (F.col("end") - F.col("length")).alias("start"), "end", *[v[F.col("number")].alias(k) for k, v in names.items()])
    )
    # A random string inside an address belongs to it: most are ids of pages.
    earlier = Window.partitionBy(*_KEY).orderBy("start", "number").rowsBetween(Window.unboundedPreceding, -1)
    address_end = F.coalesce(F.max(F.when(F.col("kind") == "endpoint", F.col("end"))).over(earlier), F.lit(0))
    parts = parts.withColumn("_address", address_end).where(~F.col("kind").isin("key", "random") | (F.col("_address") <= F.col("start"))).drop("_address")
    alone = F.col("strong") | (F.col("part") == "complete")
    reported = parts.where(alone).unionByName(_linked(parts.where(~alone), parts))
    return (
        reported.withColumn("covered", F.coalesce(F.max(F.when(~F.col("kind").isin(*HARMLESS), F.col("end"))).over(earlier), F.lit(0)))
        .groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("start", "number", "end", "kind", "strong", "covered"))).alias("spans"))
    )


def scan(documents: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``documents`` with ``spans``: the credentials in each text, empty where there are none.

    Null text has none. Repeated rows and null ids are kept as they are. An
    input column named ``spans`` is replaced.
    """
    found = find_spans(documents, text, id_column).select(F.col("_id").alias("id2"), F.col("_hash").alias("hash2"), F.col("spans").alias("_spans"))
    same = F.col("_id").eqNullSafe(F.col("id2")) & F.col("_hash").eqNullSafe(F.col("hash2"))
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "spans"]
    none = F.expr("cast(array() as array<struct<start:bigint,number:int,end:bigint,kind:string,strong:boolean,covered:bigint>>)")
    return _keyed(documents, text, id_column).join(found, same, "left").select(*kept, F.coalesce("_spans", none).alias("spans"))


def redact(scanned: DataFrame, text: str = "text") -> DataFrame:
    """The result of ``scan`` with every secret cut out of the text and ``MARK`` in its place; drops ``spans``.

    Logins and addresses stay, but for addresses that hold a password.
    """
    body, spans = F.col(text), F.filter("spans", lambda s: ~s["kind"].isin(*HARMLESS))
    pieces = F.transform(spans, lambda s: F.when(
        s["start"] >= s["covered"],
        F.concat(F.substring(body, (s["covered"] + 1).cast("int"), (s["start"] - s["covered"]).cast("int")), F.lit(MARK)),
    ).otherwise(""))
    rest = F.substring(body, (F.array_max(F.transform(spans, lambda s: s["end"])) + 1).cast("int"), F.length(body))
    return scanned.withColumn(text, F.when(F.size(spans) == 0, body).otherwise(F.concat(F.array_join(pieces, ""), rest))).drop("spans")
