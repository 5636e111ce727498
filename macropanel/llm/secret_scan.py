"""Secrets in versioned text files, with a ledger of what was scanned before.

Every version of a file is addressed by the SHA-256 digest of its text.  The
ledger holds, per digest, the rules that it was scanned with and what they
found.  A run scans one copy of each text, and only with the rules (or changed
rules) that the ledger lacks for it; the findings then go to all paths that
hold the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.words import slices
from macropanel.session import scratch_folder
from macropanel.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long group ``group`` of a match must be.

    ``hint`` is a pattern that stands in every text with a match; texts without it are passed over.
    """

    kind: str
    pattern: str
    hint: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    @property
    def version(self) -> str:
        """The kind and a digest of the definition, so that a changed rule counts as a new one."""
        return f"{self.kind}:{sha256(repr(self).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Leftmost matches that don't overlap; one that is too short is dropped, with the text it covers."""
        for found in re.finditer(self.pattern, text, re.ASCII | (re.IGNORECASE if self.any_case else 0)):
            if len(found[self.group]) >= self.least:
                yield found.span()


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", least=12, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{14}", least=18),
    Rule("hex", r"[0-9a-f]{16,}", r"[0-9a-f]{16}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", r"PRIVATE KEY-----"),
    Rule("url_login", r"[a-z+]{2,12}://[^\s/:@]+:[^\s/@]+@", r"://[^\s/:@]+:[^\s/@]+@"),
)
LEDGER = "blob binary, rules array<string>, found array<struct<rule:string,start:int,end:int>>"
SECRETS = "array<struct<kind:string,start:int,end:int>>"


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _blob(column: str) -> Column:
    return F.unhex(F.sha2(_text(column).cast("binary"), 256))


def _scan(rules: Sequence[Rule]):
    """Arrow function from (blob, text, missing rule versions) to ledger rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in slices(batch):
                texts, missing = part.column("text"), part.column("rules").to_pylist()
                found: list[list] = [[] for _ in missing]
                for rule in rules:
                    for row in pc.indices_nonzero(pc.match_substring_regex(texts, rule.hint).fill_null(False)).to_pylist():
                        if rule.version in missing[row]:
                            found[row] += [{"rule": rule.version, "start": start, "end": end} for start, end in rule.spans(texts[row].as_py())]
                yield pa.RecordBatch.from_arrays([part.column("blob"), part.column("rules"), pa.array(found, kind)], ["blob", "rules", "found"])

    return scan


def scan_new_texts(files: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text_column: str = "text") -> None:
    """Scan the texts of ``files`` with the rules that the ledger lacks for them, and add the findings to it.

    The ledger is a folder of parquet files that only grows.  A run stopped
    halfway adds nothing, or rows that later runs count once.
    """
    spark = files.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    # One row of each text is picked by a number that rows mostly have for themselves, so that copies make no hot key.
    given = files.select(_blob(text_column).alias("blob"), F.xxhash64(*files.columns).alias("pick"), _text(text_column).alias("text"))
    known = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
    new = (given.groupBy("blob").agg(F.min("pick").alias("pick")).join(known, "blob", "left")
           .select("blob", "pick", F.array_except(F.array(*[F.lit(r.version) for r in rules]), F.coalesce("known", F.lit([]).cast("array<string>"))).alias("rules"))
           .filter(F.size("rules") > 0))
    given.join(new, ["blob", "pick"]).select("blob", "text", "rules").mapInArrow(_scan(rules), LEDGER).write.mode("append").parquet(ledger)


def find_secrets(files: DataFrame, ledger: str | None = None, rules: Sequence[Rule] = RULES,
                 path_column: str = "path", text_column: str = "text") -> DataFrame:
    """One row per row of ``files``: its path and ``secrets``, an array of (kind, start, end) by start, then order of rules.

    Places count code points, the end excluded.  ``ledger`` names the folder
    that earlier runs left; by default a run has its own.  Null and empty texts
    hold no secrets, repeated rows each get their findings, null paths are
    kept, other columns are ignored and an empty table gives no rows.
    """
    spark = files.sparkSession
    ledger = ledger or scratch_folder(spark, "secrets")
    scan_new_texts(files.select(path_column, text_column), ledger, rules, text_column)
    versions, kinds = F.array(*[F.lit(r.version) for r in rules]), F.array(*[F.lit(r.kind) for r in rules])
    found = (spark.read.schema(LEDGER).parquet(ledger).select("blob", F.inline("found"))
             .select("blob", "start", F.array_position(versions, F.col("rule")).alias("rule"), "end").filter("rule > 0"))
    secrets = found.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", "rule", "end"))).alias("found")).select(
        "blob", F.transform("found", lambda f: F.struct(F.element_at(kinds, f["rule"].cast("int")).alias("kind"), f["start"].alias("start"), f["end"].alias("end"))).alias("secrets"))
    return (files.select(F.col(path_column).alias("path"), _blob(text_column).alias("blob")).join(secrets, "blob", "left")
            .select(F.col("path").alias(path_column), F.coalesce("secrets", F.lit([]).cast(SECRETS)).alias("secrets")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of the three common kinds, and where all of them stand."""
    def written(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    common = ("assign", "access", "hex")
    found = find_secrets(read_table(spark, root, "documents"), path_column="doc_id")
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in common],
                        F.sha2(written(of(*common)).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
