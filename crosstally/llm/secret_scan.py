"""Detect credentials in text and distinguish real secrets from widely copied examples.

Regex patterns find candidates, then distinct repositories and owners are counted per value hash across
the corpus. A value with many owners is treated as a documentation example, while a random-looking value
with a single owner is likely to be live. The scan stores and shuffles only hashes, never raw values.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    decode,
    encode,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from crosstally.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    row_key,
    select_texts,
)
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """Regex rule whose capture ``group`` is the secret. It must end the match and have at least ``min_length`` characters.

    Matches from a ``base`` detector are always reported. Others are reported only if classified as live or shared.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", base=True),
    Detector("hex", r"[0-9a-f]{32,}", base=True),
    Detector("url", r"://[^\s:/@]{1,256}+:([^\s/@]++)(?=@)", group=1, min_length=6),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]+[A-Za-z0-9+/=])(?=\s*-----END)",
        1,
        40,
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*[0-9])(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]++",
    ),
)
# Common placeholders used instead of a real secret.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|redacted|xxxx|12345678|abcdefgh"
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository columns, and the minimum count of each needed to classify a value as an example.

    A null owner or repository is treated as unknown. All nulls count as a single distinct value.
    """

    owner: str | Column = "source"
    repository: str | Column = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per secret in each distinct ``row``, with its ``kind`` and code point offsets.

    Matches are leftmost and non-overlapping within each kind. Each spans ``start`` to ``end`` (exclusive);
    the secret value, excluding any preceding key name, begins at ``value_start``. Each row also has the value's
    ``n_owners`` and ``n_repositories`` and a ``verdict``, in order of precedence: ``example`` if it is widespread,
    ``placeholder`` if it does not look random, ``live`` if it has a single owner, otherwise ``shared``.
    """
    matches = materialize(_find_matches(docs, ownership))
    ownership_counts = materialize(
        matches.dropna(subset="value_hash")
        .groupBy("value_hash", "owner")
        .agg(count_distinct(struct("repository")).alias("n_repositories"))
        .groupBy("value_hash")
        .agg(
            count("*").alias("n_owners"),
            F.sum("n_repositories").alias("n_repositories"),
        )
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("row", "detector").orderBy("place")
    )
    match_spans = (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", end_offset)
        .dropna(subset="value_hash")
    )

    n_owners = col("n_owners")
    is_widespread = (n_owners >= ownership.example_owners) & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = when(is_widespread, "example").when(~col("looks_random"), "placeholder")
    verdict = verdict.when(n_owners == 1, "live").otherwise("shared")
    is_base = col("detector").isin(
        [index for index, detector in enumerate(DETECTORS) if detector.base]
    )
    return (
        lookup_join(
            match_spans, ownership_counts, "value_hash", "inner", keys_like=matches
        )
        .filter(is_base | verdict.isin("live", "shared"))
        .select(
            "row",
            (col("end") - col("length")).alias("start"),
            "detector",
            (col("end") - col("value_length")).alias("value_start"),
            "end",
            lit([detector.kind for detector in DETECTORS])[col("detector")].alias(
                "kind"
            ),
            verdict.alias("verdict"),
            "n_owners",
            "n_repositories",
        )
    )


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return an array of ``secrets`` (see ``find_secrets``) for each input row, regardless of ``doc_id``.

    The array is sorted by start offset, then by ``DETECTORS`` order. It is empty if the text is null or has no secrets.
    """
    findings = find_secrets(docs, ownership)
    sorted_findings = sort_array(collect_list(struct(*findings.columns[1:])))
    findings_by_row = materialize(
        findings.groupBy("row").agg(sorted_findings.alias("found"))
    )
    secrets = transform(
        coalesce("found", array()), lambda secret: secret.dropFields("detector")
    )
    row_keys = select_texts(docs).select("doc_id", row_key().alias("row"))
    return row_keys.join(findings_by_row, "row", "left").select(
        "doc_id", secrets.alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    keep_examples: bool = False,
) -> DataFrame:
    """Replace each secret or group of overlapping secrets in ``text`` with ``[REDACTED]``, keeping all rows and columns.

    A leaked key is still dangerous when widely copied, so examples and placeholders from base detectors are
    also redacted unless ``keep_examples`` is set. Null text and text without secrets are left unchanged.
    """
    secrets = find_secrets(docs, ownership).withColumn("start", col("value_start"))
    if keep_examples:
        secrets = secrets.filter(col("verdict").isin("live", "shared"))
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = when(
        col("start") >= col("reached"), struct(col("reached").alias("first"), "start")
    )
    temp_col_name = unique_column_name(docs, "_cuts")
    redactions = broadcast_if_small(
        secrets.withColumn(
            "reached", coalesce(F.max("end").over(preceding_window), lit(0))
        )
        .groupBy("row")
        .agg(sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("rest"))
        .select(struct("row", "gaps", "rest").alias(temp_col_name))
    )
    redaction = col(temp_col_name)
    redacted_text = when(
        redaction.isNotNull(),
        _build_redacted_text(redaction["gaps"], redaction["rest"]),
    ).otherwise(col("text"))
    return (
        docs.join(redactions, row_key() == redaction["row"], "left")
        .withColumn("text", redacted_text)
        .drop(temp_col_name)
    )


def _build_redacted_text(gaps: Column, tail_start: Column) -> Column:
    """Join the text around the secrets with ``[REDACTED]``. UTF-32 has constant-time indexing, which keeps this linear."""

    def join_segments(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            # Decoding strips one leading byte order mark, so prepend one to preserve any in the original text.
            return decode(concat(lit("\ufeff".encode("utf-32-be")), segment), "UTF-32")

        segments = transform(gaps, lambda gap: decode_slice(gap["first"], gap["start"]))
        return concat_ws(REDACTED, segments, decode_slice(tail_start, length("text")))

    return transform(array(encode("text", "UTF-32")), join_segments)[0]


def _find_matches(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return every match with its per-detector index (``place``) and end offset relative to the previous end (``advance``).

    Matches that are too short are kept for computing offsets, but have a null ``value_hash``.
    """
    owner, repository = (
        col(column) if isinstance(column, str) else column
        for column in (ownership.owner, ownership.repository)
    )
    texts = select_texts(
        docs,
        row_key().alias("row"),
        owner.alias("owner"),
        repository.alias("repository"),
    )
    matches = concat(
        *[
            _detector_matches(index, detector)
            for index, detector in enumerate(DETECTORS)
        ]
    )
    value = col("value")
    is_mixed_or_long = value.rlike("[0-9]") & value.rlike("[A-Za-z]") | (
        length(value) >= 16
    )
    return texts.select("row", "owner", "repository", inline(matches)).select(
        *("row", "owner", "repository", "detector", "place", "advance", "length"),
        length(value).alias("value_length"),
        unhex(sha2(value, 256)).alias("value_hash"),
        (
            is_mixed_or_long
            & ~value.rlike(PLACEHOLDER_PATTERN)
            & ~value.rlike(r"^(.{1,4})\1{3}")
        ).alias("looks_random"),
    )


def _detector_matches(detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches. Spark does not report their offsets, so these are derived from match and gap lengths."""
    text = col("text")
    pattern = lit(detector.pattern)

    def build_match_struct(part: Column, match_index: Column) -> Column:
        return struct(
            lit(detector_index).alias("detector"),
            match_index.alias("place"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            length(part["match"]).alias("length"),
            when(length(part["value"]) >= detector.min_length, part["value"]).alias(
                "value"
            ),
        )

    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, detector.group).alias("value"),
    )
    matches = F.filter(parts, lambda part: part["match"].isNotNull())
    return when(
        regexp_like(text, pattern), transform(matches, build_match_struct)
    ).otherwise(array())
