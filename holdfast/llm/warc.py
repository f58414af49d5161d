"""Read web archives (WARC, ISO 28500) and parse the HTTP messages they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import load

HEADER_TERMINATOR = "\r\n\r\n"

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 1 << 23

_HOST_PATH_QUERY = r"^([^/?]*)([^?]*)\??(.*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)|^$"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
# Percent-encoded unreserved characters (letters, digits, -._~), which need no escaping (RFC 3986).
_UNRESERVED_ESCAPE = r"(?i)%(2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into rows of source ``file`` and raw ``record`` bytes.

    Each task holds one archive in memory as stored and decompresses it record by record. A
    truncated or non-WARC archive fails the read with an error that includes the file name.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    for records in _iter_record_batches(content.as_buffer()):
                        yield pa.record_batch(
                            {"file": [name] * len(records), "record": records}
                        )
                except (ValueError, OSError, EOFError, zlib.error) as error:
                    raise ValueError(
                        f"{name} is not a whole web archive: {error}"
                    ) from error

    files = load(spark.read.format("binaryFile"), path).select("path", "content")
    return files.mapInArrow(split_archives, "file string, record binary")


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the ``record`` bytes into WARC fields, ``http_head`` and ``payload``.

    Missing or unparseable fields are null, so a null or malformed record has a null type. A
    missing record id defaults to the hash of the record. ``is_whole`` is true if the block has its
    declared length and is not marked as truncated. Other columns are ignored.
    """

    def extract_head(message: Column) -> Column:
        return F.substring_index(message.cast("string"), HEADER_TERMINATOR, 1)

    def get_warc_field(name: str) -> Column:
        return extract_header("warc_head", name)

    def slice_block(start: Column, length: Column) -> Column:
        return F.substring("record", F.col("block_start") + start, length)

    content_length = get_warc_field("Content-Length").try_cast("int")
    http_head_bytes = F.octet_length("http_head") + len(HEADER_TERMINATOR)
    stored_bytes = F.octet_length("record") + 1 - F.col("block_start")
    is_complete = (stored_bytes >= F.col("declared")) & get_warc_field(
        "WARC-Truncated"
    ).isNull()
    status = F.regexp_extract("http_head", r"^HTTP/[\d.]+ +(\d{3})\b", 1)
    # WARC timestamps are in UTC regardless of the session time zone.
    timestamp = F.regexp_extract(get_warc_field("WARC-Date"), r"^\d{4}-.+T.+Z$", 0)
    return (
        raw_df.select(F.col("record").cast("binary"))
        .withColumn("warc_head", extract_head(F.col("record")))
        .withColumn(
            "block_start", F.octet_length("warc_head") + len(HEADER_TERMINATOR) + 1
        )
        .withColumn("declared", F.greatest(content_length, F.lit(0)))
        .withColumn("http_head", extract_head(slice_block(F.lit(0), F.col("declared"))))
        .select(
            F.coalesce(get_warc_field("WARC-Record-ID"), F.sha2("record", 256)).alias(
                "record_id"
            ),
            F.lower(get_warc_field("WARC-Type")).alias("warc_type"),
            F.btrim(get_warc_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
            timestamp.try_cast("timestamp").alias("captured_at"),
            get_warc_field("WARC-Profile").alias("profile"),
            get_warc_field("WARC-Payload-Digest").alias("payload_digest"),
            is_complete.alias("is_whole"),
            status.try_cast("int").alias("status"),
            F.make_valid_utf8("http_head").alias("http_head"),
            slice_block(http_head_bytes, F.col("declared") - http_head_bytes).alias(
                "payload"
            ),
        )
    )


def extract_header(head: Column | str, name: str) -> Column:
    """Return the first value of header ``name`` (case-insensitive), or null if absent or empty."""
    value = F.regexp_extract(head, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def headers(head: Column | str) -> Column:
    """Parse all headers, in order, into structs of lowercase ``name`` and unfolded ``value``."""
    unfolded = F.regexp_replace(head, r"\r?\n[ \t]+", " ")
    lines = F.regexp_extract_all(unfolded, F.lit(r"\n([^\s:]+:[^\r\n]*)"))

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(F.lower(name).alias("name"), value.alias("value"))

    return F.transform(lines, parse_header)


def canonical_url(url: Column | str) -> Column:
    """Canonicalise a URL as web archives do, so that variants of the same page compare equal.

    Removes the HTTP(S) scheme, user info, "www.", default port, trailing slash, fragment and
    tracking parameters. Resolves "." and ".." path segments and decodes unnecessary escapes.
    Lowercases the host, uppercases the remaining escapes and sorts the remaining parameters.
    """

    def normalise_components(stripped_url: Column) -> Column:
        host, path, query = (
            F.regexp_extract(stripped_url, _HOST_PATH_QUERY, n) for n in (1, 2, 3)
        )
        parameters = F.filter(
            F.split(query, "&"), lambda pair: ~pair.rlike(_TRACKING_PARAMETER)
        )
        return F.concat(
            F.regexp_replace(F.lower(host), r"^www\d*\.|:(80|443)$", ""),
            F.rtrim(evaluate_once(path, _remove_dot_segments), F.lit("/")),
            F.rtrim(
                F.concat(F.lit("?"), F.array_join(F.sort_array(parameters), "&")),
                F.lit("?"),
            ),
        )

    stripped_url = F.regexp_replace(
        F.substring_index(F.trim(url), "#", 1), r"(?i)^https?://([^/?]*@)?", ""
    )
    return evaluate_once(
        evaluate_once(stripped_url, _normalise_percent_encoding), normalise_components
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, wrapping ``value`` in an array to avoid re-evaluating it per use."""
    return F.transform(F.array(value), func)[0]


def _normalise_percent_encoding(url: Column) -> Column:
    def normalise_escape(part: Column) -> Column:
        escape = F.substring(part, 1, 3)
        character = F.unhex(F.substring(part, 2, 2)).cast("string")
        normalised = F.when(escape.rlike(_UNRESERVED_ESCAPE), character)
        normalised = normalised.when(
            escape.rlike(_PERCENT_ESCAPE), F.upper(escape)
        ).otherwise(escape)
        return F.concat(normalised, F.substr(part, F.lit(4)))

    parts = F.transform(F.split(url, f"(?={_PERCENT_ESCAPE})"), normalise_escape)
    return F.when(url.contains("%"), F.array_join(parts, "")).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        when_current_dir = F.when(segment == ".", acc)
        when_dot_segment = when_current_dir.when(
            segment == "..", F.regexp_replace(acc, r"/[^/]*\z", "")
        )
        return when_dot_segment.otherwise(F.concat(acc, F.lit("/"), segment))

    resolved_path = F.aggregate(
        F.split(F.substr(path, F.lit(2)), "/"), F.lit(""), resolve_segment
    )
    return F.when(path.contains("/."), resolved_path).otherwise(path)


def _iter_record_batches(content: pa.Buffer) -> Iterator[list[bytes]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.open(stream)
    records, size_bytes = [], 0
    for line in stream:
        if not line.strip():
            continue
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        head = b"".join(lines)
        if not head.startswith(b"WARC/") or not (
            length := _CONTENT_LENGTH.search(head)
        ):
            raise ValueError("a record does not begin with its version and length")
        block = stream.read(int(length[1]))
        if len(block) < int(length[1]):
            raise ValueError("it ends within a record")
        if size_bytes >= _BATCH_BYTES:
            yield records
            records, size_bytes = [], 0
        records.append(head + block)
        size_bytes += len(records[-1])
    if records:
        yield records
