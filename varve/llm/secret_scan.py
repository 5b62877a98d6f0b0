"""Incremental secret scanning across all file versions, backed by a ledger of previous scans.

Content is addressed by SHA-256, so content shared across paths and versions is deduplicated into one blob. The
ledger records which rule versions have been applied to each blob, along with their findings. A scan processes only
the (blob, rule version) pairs missing from the ledger, then joins all findings back to every path. The ledger
stores match positions, never the secrets themselves.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.corpus import text_or_empty
from varve.llm.spans import select_by_index, find_matches
from varve.session import materialize
from varve.sources import files

FINDINGS_SCHEMA = "array<struct<start:int,end:int,kind:string,rule:string>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports matches of `regex` whose capture `group` has at least `min_chars` characters.

    Texts that do not contain `keyword` are skipped. The group is extracted from the matched text alone, so a rule
    with a group must not use lookarounds that extend beyond the match.
    """

    kind: str
    regex: str
    keyword: str = ""
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """An identifier hashed from the rule's fields, so that changing the rule reapplies it to all blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def accepts(self, match: Column) -> Column:
        return (
            F.length(
                F.regexp_extract(match, self.regex, self.group) if self.group else match
            )
            >= self.min_chars
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}+", "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}+"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+",
        "PRIVATE KEY",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", ".eyJ"),
    Rule("github_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}+", "_"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}+", "xox"),
    Rule("google_key", r"\bAIza[\w-]{35}", "AIza"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}+", "k_live_"),
    Rule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", "://"),
    Rule("bearer", r"(?<=Bearer )[\w.~+/-]{20,}+=*+", "Bearer "),
)

RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """A directory-backed scan ledger. Each scan commits a subdirectory atomically, so entries are never partial."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the versions of the `rules` applied and their `findings`."""
        files.make_folder(self.spark, f"{self.folder}/scans")
        return (
            self.spark.read.schema(LEDGER_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(f"{self.folder}/scans")
        )

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[Rule] = RULES,
        content_col: str = "text",
    ) -> DataFrame:
        """Update the ledger and return the findings of `rules` for every row of `versions`.

        All columns except `content_col` identify the content's location, such as a path and a commit. They are
        returned in the `place` struct, alongside the hexadecimal `blob` hash and the `findings` sorted by position.
        Null content is treated as empty. Duplicate rows are scanned once, and each appears in the output.
        """
        if not rules:
            raise ValueError("a scan needs at least one rule")
        location = F.struct("*").dropFields(content_col)
        hashed = versions.select(
            location.alias("place"), text_or_empty(content_col).alias("text")
        ).withColumns(
            {
                "blob": F.unhex(F.sha2("text", 256)),
                "holder": F.xxhash64(F.col("place").cast("string")),
            }
        )
        blob_refs = materialize(hashed.drop("text"))
        pending = materialize(self._unseen(blob_refs, rules))
        if not pending.isEmpty():
            # Adding `holder` to the join key reads each blob from one location and spreads its duplicates across tasks.
            blobs = hashed.join(pending, ["blob", "holder"]).select(
                F.col("blob").alias("key"), "text", "rules"
            )
            self._record(
                pending.join(_scan_blobs(blobs, rules), "blob", "left").select(
                    "blob", "rules", "findings"
                )
            )

        current_findings = (
            self.entries()
            .select("blob", F.explode("findings").alias("finding"))
            .filter(F.col("finding.rule").isin([rule.version for rule in rules]))
            .groupBy("blob")
            .agg(F.sort_array(F.collect_set("finding")).alias("findings"))
        )
        # Materialize first: Spark's skew join optimization splits a hot blob only if both sides are plain shuffles.
        return blob_refs.join(materialize(current_findings), "blob", "left").select(
            "place",
            F.lower(F.hex("blob")).alias("blob"),
            F.coalesce("findings", F.array()).alias("findings"),
        )

    def _unseen(self, blob_refs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the blobs with `rules` still to apply, each with one `holder` (location hash) to read it from."""
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
        )
        blobs = (
            blob_refs.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(applied_rules, "blob", "left")
        )
        return blobs.select("blob", "holder", pending_rules.alias("rules")).filter(
            F.size("rules") > 0
        )

    def _record(self, entries: DataFrame) -> None:
        scan_id = uuid.uuid4().hex
        entries.write.parquet(f"{self.folder}/drafts/{scan_id}")
        files.move_into_place(
            self.spark,
            f"{self.folder}/drafts/{scan_id}",
            f"{self.folder}/scans/{scan_id}",
        )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with the rules listed in its `rules` column."""
    conditions = [
        F.array_contains("rules", rule.version) & F.col("text").contains(rule.keyword)
        for rule in rules
    ]
    matches = find_matches(
        blobs, [(rule.regex, condition) for rule, condition in zip(rules, conditions)]
    )
    finding = F.struct(
        "start",
        "end",
        select_by_index("pattern", [rule.kind for rule in rules]).alias("kind"),
        select_by_index("pattern", [rule.version for rule in rules]).alias("rule"),
    )
    valid_matches = matches.filter(
        select_by_index("pattern", [rule.accepts(F.col("value")) for rule in rules])
    )
    return valid_matches.groupBy(F.col("key").alias("blob")).agg(
        F.collect_list(finding).alias("findings")
    )
