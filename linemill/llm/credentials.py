"""Credential detection and redaction, including components that look harmless in isolation.

A credential has up to three components: an *identifier* for the account, a *secret* that
authenticates it, and an *endpoint* where it is valid. Strong matches are unambiguous and always
reported. Weak candidates are reported only if a complementary match is nearby in the same scope.

Only built-in Spark functions are used. Linking matches shuffles only their offsets, not the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.arrays import let, prefix_scan
from linemill.llm.tables import document_key, key_by_document
from linemill.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

MAX_GAP = 200
MASK = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPattern:
    """The regex for one credential component: a ``lead`` prefix followed by an ASCII ``value``.

    A match is strong if ``strong_from`` is set and its value has at least that many characters.
    Otherwise it is a weak candidate.
    """

    name: str
    role: str
    value: str
    lead: str = ""
    strong_from: int | None = None

    @property
    def pattern(self) -> str:
        """The full regex, with the value as its only capture group."""
        return f"{self.lead}({self.value})"


# Patterns for assignments, keys, accounts and addresses. Their order breaks ties on span start.
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        lead=f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}",
        value="[A-Za-z0-9+/_.=-]+",
        strong_from=8,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", strong_from=16),
    CredentialPattern("hex", SECRET, "[0-9a-f]{32,}", strong_from=32),
    CredentialPattern(
        "opaque",
        SECRET,
        lead="(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40})(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])",
        value="[A-Za-z0-9+/]+={0,2}",
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        lead=f"(?i:user(?:_?name)?|login|account|client_?id|key_?id){_ASSIGNMENT_PATTERN}",
        value="[A-Za-z0-9_.@-]+",
    ),
    CredentialPattern(
        "url", ENDPOINT, r"[a-z][a-z0-9+]{1,15}://[A-Za-z0-9._~:/?#@%&=+-]+"
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        lead=f"(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}",
        value="[A-Za-z0-9.-]++(?::[0-9]+)?(?!://)",
    ),
)

# Scope delimiters: a blank line, a line of dashes, or an INI-style section header.
SCOPE_BREAK_REGEX = r"\n(?=[\x20\t\r]*\n|---+\r?\n|\[[A-Za-z0-9\x20_.-]+\]\r?\n)"

_SCOPE_BREAK_PATTERN = CredentialPattern("break", "break", SCOPE_BREAK_REGEX)


def find_credentials(documents: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return one row per document with its ``doc_id`` and detected credential ``spans``.

    Spans are sorted by start offset, then in ``CREDENTIAL_PATTERNS`` order. Each covers a full
    match and has a ``kind``, a ``role`` and a ``strong`` flag. ``start``, ``value_start`` and the
    exclusive ``end`` are zero-based code point offsets. ``partner`` is the start of the nearest
    complementary match within ``max_gap`` characters, or null; ties go to the earlier match. A
    secret complements an identifier or an endpoint, but those do not complement each other.

    Null or empty text has no spans, and long text is scanned in full. Each row gets the spans of
    its own text, including duplicate rows and rows with a null id. Other columns are ignored, and
    empty input returns no rows.
    """
    spans = _find_spans(documents.filter(_may_contain_credentials()), max_gap)
    joined = documents.select(document_key()).join(spans.hint("merge"), "key", "left")
    return joined.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_credentials(
    documents: DataFrame, max_gap: int = MAX_GAP, mask: str = MASK
) -> DataFrame:
    """Return all documents with each detected secret and identifier replaced by ``mask``.

    Overlapping values are merged into one mask. Endpoints, null text and other columns are
    unchanged. Only documents that may contain a credential are shuffled.
    """
    candidates = documents.filter(_may_contain_credentials())
    joined = key_by_document(candidates).join(
        _find_spans(candidates, max_gap).hint("merge"), "key", "left"
    )
    redacted_text = F.coalesce(
        _mask_spans(F.col("row.text"), F.col("spans"), mask), "row.text"
    )
    redacted = joined.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
    return documents.filter(~_may_contain_credentials()).union(redacted)


def _may_contain_credentials() -> Column:
    """Cheaply prefilter for secrets and strong matches. Rejected text has no reportable spans."""
    text = F.concat_ws(" ", F.lit(""), "text")
    has_assignment = (text.contains(":") | text.contains("=")) & text.rlike(
        CREDENTIAL_PATTERNS[0].lead
    )
    return (
        has_assignment
        | text.contains("AKIA")
        | text.rlike("[^A-Za-z0-9+/][a-zA-Z0-9+/]{32}")
    )


def _find_spans(documents: DataFrame, max_gap: int) -> DataFrame:
    """Return the sorted ``spans`` for each document ``key`` that has at least one."""
    matches = documents.select(document_key(), F.inline(_parts(F.col("text"))))
    distinct_matches = materialize(matches.distinct()).rows
    reportable = _link_parts(distinct_matches, max_gap).filter(
        F.col("strong") | F.isnotnull("partner")
    )
    fields = (
        "start",
        "order",
        "kind",
        "role",
        "strong",
        "value_start",
        "end",
        "byte_end",
    )
    span = F.struct(*fields, "partner")
    return reportable.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _link_parts(matches: DataFrame, max_gap: int) -> DataFrame:
    """Add each match's nearest complementary ``partner`` using a binned range join.

    Offsets are bucketed into bins of width ``max_gap``, and the bin is part of the join key. Each
    match is therefore compared only with those in a few nearby bins, however many its scope has.
    """

    def explode_bins(padding: int) -> DataFrame:
        bounds = (F.col("start") - padding, F.col("end") + padding)
        bins = F.sequence(*(F.floor(bound / max(max_gap, 1)) for bound in bounds))
        return matches.withColumn("bin", F.explode(bins))

    left = explode_bins(max_gap).alias("own")
    right = explode_bins(0).alias("other")
    gap = F.expr("greatest(other.start - own.end, own.start - other.end, 0)")
    join_conditions = [
        *(
            F.col(f"own.{name}") == F.col(f"other.{name}")
            for name in ("key", "scope", "bin")
        ),
        (F.col("own.role") == SECRET) != (F.col("other.role") == SECRET),
        gap <= max_gap,
    ]
    nearest_start = F.min(
        F.when(F.isnotnull("other.start"), F.struct(gap, "other.start"))
    )["start"]
    pairs = left.join(right.hint("merge"), join_conditions, "left")
    return pairs.groupBy(*(f"own.{name}" for name in matches.columns)).agg(
        nearest_start.alias("partner")
    )


def _parts(text: Column) -> Column:
    """Return all credential pattern matches in ``text``, each tagged with its ``scope`` id."""

    def is_component(match: Column) -> Column:
        return match["role"] != _SCOPE_BREAK_PATTERN.role

    def assign_scopes(matches: Column) -> Column:
        scope_ids = prefix_scan(
            F.transform(matches, lambda match: (~is_component(match)).cast("int")), add
        )
        return F.zip_with(
            matches,
            scope_ids,
            lambda match, scope_id: match.withField("scope", scope_id),
        )

    matches = (
        _find_matches(text, rule, order)
        for order, rule in enumerate((*CREDENTIAL_PATTERNS, _SCOPE_BREAK_PATTERN))
    )
    return F.filter(let(F.sort_array(F.concat(*matches)), assign_scopes), is_component)


def _find_matches(text: Column, rule: CredentialPattern, order: int) -> Column:
    """Return the leftmost non-overlapping matches of one pattern, with their offsets.

    Spark returns only the matched text, so each end offset is computed as the cumulative length
    of the matches and the gaps before them.
    """

    def compute_offsets(segments: Column) -> Column:
        def compute_end_offsets(length_fn) -> Column:
            gaps = segments["gap"]
            return prefix_scan(
                F.transform(
                    segments["whole"], lambda m, i: length_fn(gaps[i]) + length_fn(m)
                ),
                add,
            )

        return F.arrays_zip(
            F.transform(
                segments["whole"], lambda full_match: F.length(full_match)
            ).alias("length"),
            F.regexp_extract_all(text, F.lit(rule.pattern), 1).alias("value"),
            compute_end_offsets(F.length).alias("end"),
            compute_end_offsets(F.octet_length).alias("byte_end"),
        ).cast("array<struct<length int, value string, end int, byte_end int>>")

    def build_span(match: Column) -> Column:
        value_length = F.length(match["value"])
        is_strong = (
            value_length >= rule.strong_from if rule.strong_from else F.lit(False)
        )
        return F.struct(
            (match["end"] - match["length"]).alias("start"),
            F.lit(order).alias("order"),
            F.lit(rule.name).alias("kind"),
            F.lit(rule.role).alias("role"),
            is_strong.alias("strong"),
            (match["end"] - value_length).alias("value_start"),
            match["end"].alias("end"),
            match["byte_end"].alias("byte_end"),
        )

    segments = F.struct(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("whole"),
        F.split(text, rule.pattern).alias("gap"),
    )
    matches = F.transform(let(segments, compute_offsets), build_span)
    return F.when(text.rlike(rule.pattern), matches).otherwise(F.array())


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Mask the non-endpoint values of ``spans`` in ``text``. Return null if ``spans`` is null.

    The text is sliced as bytes, since each code point lookup would rescan it from the start.
    """

    def get_value_byte_range(span: Column) -> Column:
        start = span["byte_end"] - (span["end"] - span["value_start"])
        return F.struct(start.alias("start"), span["byte_end"].alias("end"))

    def build_mask_context(ranges: Column) -> Column:
        ends = F.array_prepend(ranges["end"], 0)
        running_max_end = prefix_scan(
            ends, lambda acc, end: F.greatest(acc, end)
        ).alias("reach")
        return F.struct(
            ranges["start"].alias("starts"),
            running_max_end,
            text.cast("binary").alias("bytes"),
        )

    def build_masked_text(context: Column) -> Column:
        def build_segment(start: Column, i: Column) -> Column:
            prev_end = context["reach"][i]
            prefix = F.substring(context["bytes"], prev_end + 1, start - prev_end).cast(
                "string"
            )
            return F.when(start >= prev_end, F.concat(prefix, F.lit(mask)))

        suffix = F.substr(
            context["bytes"], F.element_at(context["reach"], -1) + 1
        ).cast("string")
        return F.concat(
            F.array_join(F.transform(context["starts"], build_segment), ""), suffix
        )

    mask_ranges = F.transform(
        F.filter(spans, lambda span: span["role"] != ENDPOINT), get_value_byte_range
    )
    return let(let(F.sort_array(mask_ranges), build_mask_context), build_masked_text)
