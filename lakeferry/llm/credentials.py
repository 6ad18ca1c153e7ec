"""Scans of text histories for credentials, with a ledger of what was scanned already.

Every version of a text is known by the SHA-256 of its content. Only contents that the ledger doesn't list under
the current rules are scanned, once each; findings are then joined to every path that holds the content.
All of it is DataFrame operations.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeferry.llm.rows import ROW, field, packed, unpacked
from lakeferry.session import shared_dir
from lakeferry.sinks import fs

SPANS = "array<struct<start:int,rank:int,until:int,kind:string,secret:int>>"


@dataclass(frozen=True)
class Rule:
    """What one kind of secret looks like. The pattern has two groups, an introduction and the secret itself,
    which make up the whole match; matches whose secret is shorter than `least` characters don't count."""
    kind: str
    pattern: str
    least: int = 1


# Java's patterns recurse for each repetition of a group, so the number of words before the name has a limit.
KIND_OF_KEY = r"(?:[A-Z]+ ){0,4}PRIVATE KEY-----"
END = "-----END " + KIND_OF_KEY
EDGE = r"-----(?:BEGIN|END) "
BREAK = r"(?:\\[nrt]|[\s\p{Punct}]){1,40}+"  # line ends, also escaped ones, and marks around quoted lines
BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
# What follows the first line of a private key: everything up to its END line if long base64 comes soon; short base64
# up to that line; or, where the line is missing, headers and lines of base64 with a shorter last one.
KEY_BODY = (
    rf"(?:(?:(?!{EDGE}|{BASE64}{{32}})[\s\S]){{0,300}}+{BASE64}{{32}}(?:(?!{EDGE})[\s\S])*+{END}"
    rf"|(?:\\[nrt]|\s|{BASE64})*+{END}"
    rf"|(?:{BREAK}[A-Za-z-]++:\x20*+[\w,-]++)*+(?:{BREAK}{BASE64}{{16,}}+)++"
    rf"(?:{BREAK}{BASE64}++(?:(?<==)|(?=\s*+$|\x20*+[\r\n\\\"'])))?+)?+")

RULES = (
    Rule("assign", r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"()(AKIA[A-Z0-9]+)", 20),
    Rule("hex", r"()([0-9a-f]{24,})"),  # the same as all runs of these characters of which short ones are dropped
    Rule("hosting", r"()(gh[pousr]_[A-Za-z0-9]{36,})"),
    Rule("chat", r"()(xox[abprs]-[A-Za-z0-9-]{10,})"),
    Rule("web", r"()(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})"),
    Rule("key", "()(-----BEGIN " + KIND_OF_KEY + KEY_BODY + ")"),
)


def rules_version(rules: tuple[Rule, ...]) -> Column:
    """Name of a set of rules: any change of a rule gives another."""
    return F.sha2(F.lit(repr(rules)), 256)


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Places of a rule's leftmost matches that don't overlap, in characters.

    What lies between the matches and the matches' own groups are taken apart by the same pattern, so their
    lengths add up to every match's place."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(1)), F.length).alias("intro"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(2)), F.length).alias("secret"))

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        secret = start + part["intro"]
        until = secret + part["secret"]
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), until.alias("until"),
                                F.lit(rule.kind).alias("kind"), secret.alias("secret")))
        return F.when(part["secret"].isNull(), done).otherwise(F.struct(  # after the last match
            until.alias("at"),
            F.when(part["secret"] >= rule.least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans")))

    empty = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPANS).alias("spans"))
    empty = empty.withField("spans", F.from_json(F.lit("[]"), SPANS))
    found = F.aggregate(parts, empty, place, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.from_json(F.lit("[]"), SPANS))


def text_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets in a text, by place and then in the order of the rules."""
    return F.array_sort(F.concat(*[rule_spans(text, rule, i) for i, rule in enumerate(rules)]))


def content(text: Column) -> Column:
    """Address of a text: the SHA-256 of its UTF-8 bytes; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


class BlobLedger:
    """Contents that were scanned, under which rules, and what was found; a folder that only grows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> BlobLedger:
        """A new, empty ledger in the cluster's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/ledgers/{uuid.uuid4().hex}")

    def entries(self, version: Column) -> DataFrame:
        """`blob, spans` of each content scanned under one version of the rules."""
        schema = f"blob binary, version string, spans {SPANS}"
        runs = [f"{self.folder}/{x}" for x in fs.list_dirs(self.spark, self.folder)
                if fs.exists(self.spark, f"{self.folder}/{x}/_SUCCESS")]
        known = self.spark.read.schema(schema).parquet(*runs) if runs else self.spark.createDataFrame([], schema)
        return known.where(F.col("version") == version).select("blob", "spans")

    def scan(self, versions: DataFrame, path_col: str, text_col: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Scan the contents that are new under these rules, note them in the ledger and return its entries.

        `versions` has a row for each version of each path. A run that stops before it is complete leaves no
        entry, and the next one scans its contents again."""
        version = rules_version(rules)
        texts = versions.select(F.col(f"`{path_col}`").alias("path"), F.col(f"`{text_col}`").alias("text")).withColumn(
            "blob", content(F.col("text")))
        unseen = texts.groupBy("blob").agg(F.min("path").alias("at")).join(
            self.entries(version).select("blob"), "blob", "left_anti").withColumnRenamed("blob", "unseen")
        # One path per content is read; the join's key holds the path too, so copies don't meet in one task.
        new = texts.join(unseen, (F.col("blob") == F.col("unseen")) & F.col("path").eqNullSafe(F.col("at")))
        new.select("blob", version.alias("version"), text_spans(F.coalesce("text", F.lit("")), rules).alias("spans")) \
            .write.parquet(f"{self.folder}/{uuid.uuid4().hex}")
        return self.entries(version)


def find_secrets(versions: DataFrame, path_col: str, text_col: str, rules: tuple[Rule, ...] = RULES,
                 ledger: BlobLedger | None = None) -> DataFrame:
    """Contents with secrets, `blob, spans`: one row each, for joins on `content(text)`.

    Without a ledger every content is scanned once. Repeated rows and null paths and texts are fine."""
    ledger = ledger or BlobLedger.scratch(versions.sparkSession)
    return ledger.scan(versions, path_col, text_col, rules).where(F.size("spans") > 0).dropDuplicates(["blob"])


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: tuple[Rule, ...] = RULES, mark: str = "[secret]", ledger: BlobLedger | None = None) -> DataFrame:
    """All documents, with every secret in their text replaced by a mark; what introduces it stays."""
    found = find_secrets(docs, id_col, text_col, rules, ledger)
    rows = packed(docs).withColumn("blob", content(field(text_col))).join(found, "blob", "left")

    def replace(done: Column, span: Column) -> Column:
        start, until = F.greatest(span["secret"], done["at"]), F.greatest(span["until"], done["at"])
        gap = F.substring(field(text_col), done["at"] + 1, start - done["at"])
        return F.struct(F.when(until > done["at"], F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"])
                        .alias("text"), until.alias("at"))

    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["secret"].alias("secret"), s["until"].alias("until"))))
    clean = F.aggregate(by_place, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), replace,
                        lambda done: F.concat(done["text"], F.substring(field(text_col), done["at"] + 1, 2**31 - 1)))
    text = F.when(F.col("spans").isNull(), field(text_col)).otherwise(clean)
    return unpacked(rows.withColumn("redacted", text), {text_col: F.col("redacted")}).select(*[F.col(f"`{c}`") for c in docs.columns])


def _digest(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["until"])))


def secret_findings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every row of `documents`: counts of the three common kinds, their digest, and all places."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    kinds = ("assign", "access", "hex")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    common = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    found = find_secrets(docs, "doc_id", "text").select(
        "blob", *[number(k) for k in kinds], F.sha2(_digest(common), 256).alias("base_sha256"),
        _digest(F.col("spans")).alias("spans"))
    rows = docs.select("doc_id", content(F.col("text")).alias("blob")).join(found, "blob", "left")
    return rows.select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds],
                       F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"),
                       F.coalesce("spans", F.lit("")).alias("spans"))
