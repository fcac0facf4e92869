"""Detect credentials in text, using ownership counts to distinguish leaks from example values.

A real credential belongs to one owner, while a tutorial value appears under many. Each candidate is
hashed, and distinct repositories and owners are counted per hash across the corpus. Only built-in
Spark functions are used, and intermediate tables never contain plaintext secrets.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcadence.llm.tables import TEXT_KEY, merge_spans, replace_spans, text_hash
from adcadence.operators.frames import skew_aware_join
from adcadence.sources.scratch import materialize, materialized


@dataclass(frozen=True)
class Detector:
    """A regex ending in a secret (group ``value_group``) of at least ``min_length`` characters.

    Matches from ``base`` detectors are always reported; others only when classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    base: bool = False


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns and thresholds for classifying a value as an example.

    A value is an example if it has more than ``max_owners`` owners, or has multiple owners and
    appears in more than ``max_repositories`` repositories. A single-owner value is not an example,
    regardless of its repository count.
    """

    repository: str = "doc_id"
    owner: str = "source"
    max_owners: int = 2
    max_repositories: int = 100


# Patterns for assignments, access key ids, hex keys, and common publicly documented token formats.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=6,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[oprsu]_|glpat-|xox[abps]-|[rs]k_live_|AIza)[\w-]{16,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Detector("bearer", r"Bearer\x20+([\w+/.=-]{16,})", value_group=1),
    Detector("url", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", value_group=1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,}+)(?=-----END)",
        value_group=1,
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

# Keywords and character sequences that indicate a placeholder value.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|0{8}|12345678"
_FINDING_FIELDS = {
    "kind": "string",
    "start": "long",
    "value_start": "long",
    "end": "long",
    "repositories": "long",
    "owners": "long",
    "verdict": "string",
}

LengthFunction = Callable[[Column], Column]


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return ``doc_id`` and an array of ``findings`` for each row.

    A finding has the match's ``kind``, ``start`` and exclusive ``end``, and the secret's
    ``value_start``. Offsets are in code points. Findings are sorted by start, then by ``DETECTORS``
    order, and findings of the same kind never overlap. Each also has the number of ``repositories``
    and ``owners`` with that value, and a ``verdict``: ``example`` if widely copied, otherwise
    ``live`` if it contains both letters and digits and is not a placeholder, otherwise ``weak``.

    Null text has no findings. Null owners and repositories are not counted. Duplicate rows and rows
    with a null id each get a result. Other columns are ignored, and empty input gives empty output.
    """
    entry = F.struct("start", "detector", F.struct(*_FINDING_FIELDS).alias("finding"))
    findings_by_doc = (
        _collect_findings(docs, ownership, F.length)
        .groupBy(*TEXT_KEY)
        .agg(F.sort_array(F.collect_list(entry))["finding"].alias("findings"))
    )
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _FINDING_FIELDS.items()
    )
    findings = F.coalesce("findings", F.array().cast(f"array<struct<{fields}>>"))
    scanned = skew_aware_join(
        docs.select("doc_id", text_hash()), findings_by_doc, TEXT_KEY, match_nulls=True
    )
    return scanned.select("doc_id", findings.alias("findings"))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    keep_examples: bool = False,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each detected secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping values share one mask. With ``keep_examples``, widely copied values are not
    redacted. Null text stays null, duplicate rows get identical results, and rows with a null id
    are still redacted.
    """
    findings = _collect_findings(docs, ownership, F.octet_length)
    if keep_examples:
        findings = findings.filter("verdict != 'example'")
    value_spans = merge_spans(
        findings.selectExpr(*TEXT_KEY, "value_start AS start", "end"), TEXT_KEY
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    spans_by_doc = value_spans.groupBy(*TEXT_KEY).agg(sorted_spans.alias("spans"))
    redacted = F.col("row").withField(
        "text", replace_spans(F.col("row.text"), F.col("spans"), mask)
    )
    keyed_docs = docs.select("doc_id", text_hash(), F.struct("*").alias("row"))
    return (
        skew_aware_join(keyed_docs, spans_by_doc, TEXT_KEY, match_nulls=True)
        .select(redacted.alias("row"))
        .select("row.*")
    )


def _collect_findings(
    docs: DataFrame, ownership: OwnershipConfig, length_fn: LengthFunction
) -> DataFrame:
    """Return one row per finding per distinct (id, text), with offsets in ``length_fn`` units."""
    match_arrays = F.array(
        *(_extract_matches(detector, length_fn) for detector in DETECTORS)
    )
    extracted = docs.select(
        "doc_id",
        text_hash(),
        F.col(ownership.repository).alias("repository"),
        F.col(ownership.owner).alias("owner"),
        "text",
    ).select(
        *TEXT_KEY,
        "repository",
        "owner",
        F.inline(F.flatten(F.array_compact(match_arrays))),
    )
    with materialized(extracted) as matches:
        ownership_counts = matches.groupBy("digest").agg(
            F.count_distinct("repository").alias("repositories"),
            F.count_distinct("owner").alias("owners"),
        )
        is_widespread = (F.col("owners") > 1) & (
            F.col("repositories") > ownership.max_repositories
        )
        is_example = (F.col("owners") > ownership.max_owners) | is_widespread
        verdict = (
            F.when(is_example, "example")
            .when(F.col("looks_live"), "live")
            .otherwise("weak")
        )
        classified = skew_aware_join(
            _resolve_offsets(matches), ownership_counts, ["digest"]
        ).withColumn("verdict", verdict)
        return materialize(
            classified.filter(F.col("kind").isin(*BASE_KINDS) | (verdict == "live"))
        )


def _extract_matches(detector: Detector, length_fn: LengthFunction) -> Column:
    """Extract a detector's matches from ``text``, with end offsets relative to the previous end."""

    def build_match_struct(parts: Column, index: Column) -> Column:
        value = parts["value"]
        looks_live = (
            value.rlike("[A-Za-z]")
            & value.rlike("[0-9]")
            & ~value.rlike(_PLACEHOLDER_PATTERN)
        )
        return F.struct(
            F.lit(DETECTORS.index(detector)).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            index.alias("place"),
            (length_fn(parts["gap"]) + length_fn(parts["match"])).alias("advance"),
            length_fn(parts["match"]).alias("length"),
            length_fn(value).alias("value_length"),
            F.when(F.length(value) >= detector.min_length, F.sha2(value, 256)).alias(
                "digest"
            ),
            looks_live.alias("looks_live"),
        )

    text = F.col("text")
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.value_group).alias("value"),
    )
    return F.when(text.rlike(detector.pattern), F.transform(parts, build_match_struct))


def _resolve_offsets(matches: DataFrame) -> DataFrame:
    """Compute absolute offsets with a running sum, then drop matches whose value is too short."""
    window = Window.partitionBy(*TEXT_KEY, "detector").orderBy("place")
    return (
        matches.drop("repository", "owner")
        .distinct()
        .withColumn("end", F.sum("advance").over(window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("value_start", F.col("end") - F.col("value_length"))
        .filter("digest IS NOT NULL")
    )
