"""Detect credentials and distinguish live secrets from examples by their number of owners.

A value shared by many owners across many repositories is assumed to come from documentation. A
random-looking value with few owners is probably live. Values are counted by hash, so no
intermediate table contains a secret.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.functions.binding import bind_once
from tillflow.llm.corpus import text_or_empty
from tillflow.operators.joins import broadcast_if_small, skew_join
from tillflow.workspace import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret using the leftmost, non-overlapping matches of ``pattern``.

    Capture group ``value_group`` holds the secret value and must be at the end of the match. A
    match is dropped unless the ``value_check`` regex is found in its value.
    """

    kind: str
    pattern: str
    value_group: int = 0
    value_check: str = ""


# Assignments to credential variables, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        value_check=".{6}",
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Long tokens of no known format that mix uppercase letters, lowercase letters and digits.
OPAQUE_TOKEN_RULE = Rule(
    "opaque", "[A-Za-z0-9_-]{24,}", value_check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
)

# Keywords that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|password|your|xxxx"
)
_MIN_DISTINCT_CHARS = 5


@dataclass(frozen=True)
class SecretScanner:
    """Scans documents for secrets. ``repository`` and ``owner`` are input column names.

    A value is an ``example`` if it occurs for at least ``example_owners`` owners and in at least
    ``example_repositories`` repositories. Otherwise it is a ``placeholder`` if it contains a
    placeholder keyword or has very few distinct characters. All other values are ``live``. Null
    owners and repositories are not counted, null text is treated as empty, and duplicate rows do
    not affect the counts.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 5
    example_repositories: int = 10
    rules: Sequence[Rule] = (*BASE_RULES, OPAQUE_TOKEN_RULE)

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and its ``findings``, sorted by start and then by rule.

        A finding has the ``kind``, ``start`` and ``end`` of the match, the ``value_start``, the
        value's ``owners`` and ``repositories`` counts, and a ``verdict``. Positions are zero-based
        code point offsets, and ``end`` is exclusive.
        """
        scanned = materialize(self._scanned(documents), "scanned")
        finding = struct(
            "start",
            "rule",
            "kind",
            "end",
            "value_start",
            "owners",
            "repositories",
            "verdict",
        )
        findings_by_doc = (
            self._findings(scanned)
            .groupBy("document")
            .agg(sort_array(collect_list(finding)).alias("findings"))
        )
        return scanned.join(findings_by_doc, "document", "left").select(
            "document.doc_id", coalesce("findings", array()).alias("findings")
        )

    def redact(self, documents: DataFrame, replacement: str = "<SECRET>") -> DataFrame:
        """Replace live secrets, preserving all rows and columns and updating any ``n_chars``.

        Overlapping values get a single replacement. Texts without a live secret are unchanged.
        """
        live_findings = self._findings(
            materialize(self._scanned(documents), "scanned")
        ).filter(col("verdict") == LIVE)
        redactions = broadcast_if_small(
            materialize(_get_non_secret_spans(live_findings), "redactions")
        )
        non_secret_spans = redactions["stretches"]

        def redact_text(text: Column) -> Column:
            segments = transform(
                non_secret_spans,
                lambda span: substring(text, span["from"] + 1, span["bytes"]),
            )
            return array_join(segments.cast("array<string>"), replacement)

        text = bind_once(documents["text"].cast("binary"), redact_text)
        updated_columns = {"text": text, "n_chars": length(text)}

        def build_output_column(name: str) -> Column:
            original = documents[f"`{name}`"]
            if name not in updated_columns:
                return original
            redacted = updated_columns[name].cast(documents.schema[name].dataType)
            return (
                when(non_secret_spans.isNull(), original)
                .otherwise(redacted)
                .alias(name)
            )

        joined = documents.join(
            redactions, _row_key(documents) == redactions["document"], "left"
        )
        return joined.select(*map(build_output_column, documents.columns))

    def _scanned(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            _row_key(documents).alias("document"),
            col(self.repository).alias("repository"),
            col(self.owner).alias("owner"),
            concat(
                *(
                    _find_rule_matches(*indexed_rule)
                    for indexed_rule in enumerate(self.rules)
                )
            ).alias("matches"),
        )

    def _findings(self, scanned: DataFrame) -> DataFrame:
        """Return one row per valid match in each distinct document, with offsets and a verdict."""
        matches = scanned.select("document", "repository", "owner", inline("matches"))
        ownership_counts = (
            matches.filter("valid")
            .groupBy("value_hash")
            .agg(
                count_distinct("owner").alias("owners"),
                count_distinct("repository").alias("repositories"),
            )
        )
        cumulative_window = Window.partitionBy("document", "rule").orderBy("ordinal")
        with_offsets = (
            matches.drop("repository", "owner")
            .distinct()
            .withColumn("end", F.sum("advance").over(cumulative_window))
            .withColumn("end_byte", F.sum("advance_bytes").over(cumulative_window))
            .filter("valid")
        )
        is_example = (col("owners") >= self.example_owners) & (
            col("repositories") >= self.example_repositories
        )
        verdict = (
            when(is_example, EXAMPLE).when(col("random"), LIVE).otherwise(PLACEHOLDER)
        )
        with_counts = skew_join(
            with_offsets,
            materialize(ownership_counts, "ownership"),
            ["value_hash"],
            ["document"],
        )
        return with_counts.withColumns(
            {
                "start": col("end") - col("chars"),
                "value_start": col("end") - col("value_chars"),
                "verdict": verdict,
            }
        )


def build_span_report(scanned: DataFrame) -> DataFrame:
    """Summarize a scan: match counts per base rule, a checksum of their spans, and all ``spans``.

    Spans are formatted as comma-separated ``kind:start:end`` entries. In addition to the base
    matches, they include every value classified as live, with the kind ``live``.
    """
    kinds = [rule.kind for rule in BASE_RULES]

    def build_span(start: Column, order: Column, kind: Column, end: Column) -> Column:
        formatted = concat_ws(":", kind, start, end).alias("written")
        return struct(
            start.alias("start"), order.alias("order"), end.alias("end"), formatted
        )

    def format_spans(spans: Column) -> Column:
        return array_join(array_distinct(sort_array(spans)["written"]), ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    base_spans = transform(
        F.filter("findings", lambda finding: finding["kind"].isin(kinds)),
        lambda finding: build_span(
            finding["start"], finding["rule"], finding["kind"], finding["end"]
        ),
    )
    live_spans = transform(
        F.filter("findings", lambda finding: finding["verdict"] == LIVE),
        lambda finding: build_span(
            finding["value_start"], lit(len(kinds)), lit(LIVE), finding["end"]
        ),
    )
    return scanned.select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(concat(base_spans, live_spans)).alias("spans"),
    )


def _row_key(documents: DataFrame) -> Column:
    """Build a join key that uses a text hash to distinguish rows with null or duplicate ids."""
    return struct(
        documents["doc_id"].alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    )


def _find_rule_matches(rule_index: int, rule: Rule) -> Column:
    """Return a rule's matches, each with its end offset relative to the previous match's end.

    Spark cannot return match positions, so they are derived from the lengths of the matches and
    of the gaps between them. Gaps are only computed for texts that have a match.
    """
    text = text_or_empty()

    def build_match_struct(match: Column, ordinal: Column, gap: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.value_group)
        has_min_distinct_chars = (
            size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS
        )
        return struct(
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            ordinal.alias("ordinal"),
            (length(gap) + length(match)).alias("advance"),
            (octet_length(gap) + octet_length(match)).alias("advance_bytes"),
            length(match).alias("chars"),
            length(value).alias("value_chars"),
            octet_length(value).alias("value_bytes"),
            unhex(sha2(value, 256)).alias("value_hash"),
            value.rlike(rule.value_check).alias("valid"),
            (has_min_distinct_chars & ~value.rlike(_PLACEHOLDER_PATTERN)).alias(
                "random"
            ),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps_expr = when(size(matches) > 0, split(text, rule.pattern))
        return bind_once(
            gaps_expr,
            lambda gaps: transform(
                matches, lambda match, i: build_match_struct(match, i, gaps[i])
            ),
        )

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), annotate_matches)


def _get_non_secret_spans(findings: DataFrame) -> DataFrame:
    """Return the byte spans before, between and after the secret values of each document."""
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start_byte", "end_byte")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = zeroifnull("covered")
    gap = struct(
        gap_start.alias("from"), (col("start_byte") - gap_start).alias("bytes")
    )
    has_gap_before = col("covered").isNull() | (col("start_byte") > gap_start)
    tail = struct(
        F.max("end_byte").alias("from"), (2**31 - 1 - F.max("end_byte")).alias("bytes")
    )
    gaps = sort_array(collect_list(when(has_gap_before, gap)))
    return (
        findings.withColumn("start_byte", col("end_byte") - col("value_bytes"))
        .withColumn("covered", F.max("end_byte").over(preceding_window))
        .groupBy("document")
        .agg(array_append(gaps, tail).alias("stretches"))
    )
