"""Resolving "not modified" revisit records in a web archive to their original responses.

On "304 Not Modified", a crawler stores a revisit record instead of the page. Its original is the
latest earlier full response for the same canonical URL, provided their validators match. The 304's
headers then update the stored headers, as they would in an HTTP cache (RFC 9111).

Captures are matched only on URL and timestamp, so payloads are shuffled once, in the final join.
The history of a frequently captured URL is split across tasks to avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.warc import canonical_url, evaluate_once, extract_header, headers
from holdfast.operators.as_of import forward_fill
from holdfast.operators.joins import salted_lookup
from holdfast.workspace import checkpoint

# Headers that a 304 must not update: hop-by-hop headers and those describing the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in ``records``, the output of ``parse_records``.

    Returns one row per revisit with its ``record_id``, ``url``, ``canonical_url`` and
    ``captured_at``; the ``original_id`` and ``original_at`` of the latest complete 200 response
    strictly before it; and an ``outcome``:

    - 'verified': the first validator present in both records matches. The order of precedence is
      payload digest, ETag (weak or strong), then Last-Modified.
    - 'unverified': the records have no validator in common.
    - 'mismatch': the validator differs, so this version of the page is missing from the archive.
    - 'no_original': there is no such response, or the revisit has no URL or no timestamp.

    Verified and unverified rows also get the merged ``headers`` and the original ``payload``,
    regardless of its size. Timestamp ties go to the response with the highest id. Responses are
    deduplicated by id, duplicate revisits are preserved, and input with no revisits produces empty
    output.
    """
    is_full = F.expr("warc_type = 'response' AND status = 200 AND is_whole")
    is_revisit = F.expr(
        "warc_type = 'revisit' AND (status = 304 OR profile LIKE '%not-modified')"
    )
    captures = records.select(
        "record_id",
        F.when(is_revisit, F.struct("url", "payload_digest", "http_head")).alias(
            "revisit"
        ),
        canonical_url("url").alias("canonical_url"),
        "captured_at",
        is_full.alias("is_full"),
    )
    content = F.struct("payload_digest", "http_head", "payload")
    originals = (
        records.filter(is_full)
        .select(F.col("record_id").alias("original_id"), content.alias("original"))
        .dropDuplicates(["original_id"])
    )
    matched = checkpoint(_with_original_id(captures))
    is_resolved = F.col("outcome").isin("verified", "unverified")
    return (
        salted_lookup(matched, originals, "original_id")
        .withColumn("outcome", _resolution_status())
        .select(
            "record_id",
            "revisit.url",
            "canonical_url",
            "captured_at",
            "original_id",
            "original_at",
            "outcome",
            F.when(is_resolved, _merge_headers()).alias("headers"),
            F.when(is_resolved, F.col("original.payload")).alias("payload"),
        )
    )


def _with_original_id(captures: DataFrame) -> DataFrame:
    """Return each revisit with the id and timestamp of the preceding full response for its URL."""
    # Revisits sort before responses with the same timestamp, so only earlier responses can match.
    sort_key = F.struct(
        F.unix_micros("captured_at").alias("at"),
        F.col("revisit").isNull().alias("is_response"),
        "record_id",
    )
    original_ref = F.expr(
        "struct(record_id AS original_id, captured_at AS original_at)"
    )
    response = F.when(F.col("is_full") & F.col("captured_at").isNotNull(), original_ref)
    return (
        forward_fill(captures, "canonical_url", sort_key, response, "latest")
        .filter("revisit IS NOT NULL")
        .select("record_id", "revisit", "canonical_url", "captured_at", "latest.*")
    )


def _resolution_status() -> Column:
    def get_validators(side: str) -> list[Column]:
        return [
            F.col(f"{side}.payload_digest"),
            F.regexp_replace(extract_header(f"{side}.http_head", "ETag"), "^W/", ""),
            extract_header(f"{side}.http_head", "Last-Modified"),
        ]

    pairs = zip(get_validators("revisit"), get_validators("original"))
    checks = (
        F.when(new == old, "verified").when(new != old, "mismatch")
        for new, old in pairs
    )
    no_original_status = F.when(F.col("original_id").isNull(), "no_original")
    return F.coalesce(no_original_status, *checks, F.lit("unverified"))


def _merge_headers() -> Column:
    """Return the stored headers that are not overridden, then the revisit's allowed headers."""
    connection = F.coalesce(
        extract_header("revisit.http_head", "Connection"), F.lit("")
    )
    excluded = F.concat(
        F.lit(list(PROTECTED_HEADERS)), F.split(F.lower(connection), r"\s*,\s*")
    )

    def drop_headers(fields: Column, names: Column) -> Column:
        return F.filter(fields, lambda field: ~F.array_contains(names, field["name"]))

    def get_updates(excluded_names: Column) -> Column:
        return drop_headers(headers("revisit.http_head"), excluded_names)

    def apply_updates(updates: Column) -> Column:
        return F.concat(
            drop_headers(headers("original.http_head"), updates["name"]), updates
        )

    return evaluate_once(evaluate_once(excluded, get_updates), apply_updates)
