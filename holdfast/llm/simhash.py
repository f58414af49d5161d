"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Two fingerprints within Hamming distance d differ by at most d/2 bits in one of their halves. Each
half is therefore used as an index key: a fingerprint probes every key within d/2 bits of its own,
and the candidate pairs are verified against the full distance.

Fingerprints are deduplicated before indexing. Buckets that are still oversized are split
recursively on the halves of their remaining bits, so no pair is missed and no probe is compared
with more than ``MAX_BUCKET_SIZE`` fingerprints.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.values import constant_array, quoted
from holdfast.llm.components import connected_components
from holdfast.llm.texts import make_text_udf, sanitised_text
from holdfast.operators.frames import unique_column_name, union_by_name
from holdfast.operators.joins import lookup_join, salted_lookup, estimate_size_bytes
from holdfast.workspace import checkpoint

HASH_SEED = 42
MAX_BUCKET_SIZE = 256

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits that are set in over half of the shingle hashes.

    Shingles are ASCII-lowercased word n-grams, and duplicates are counted. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, n, None)
            for n in range(min(shingle_words, len(words)))
        )
    )
    digests = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
    )
    hashes = np.fromiter(digests, ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is
    identified by its smallest ``doc_id``. Null text is treated as empty, and text is never
    truncated. Rows with the same id are all returned, in one component. Rows with a null id have
    no edges and a null component. Other columns are ignored, and empty input produces empty output.
    """
    fingerprint_udf = make_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprint_col = fingerprint_udf(sanitised_text().cast("binary")).alias(
        "fingerprint"
    )
    hashed = checkpoint(docs.select(F.col("doc_id").cast("long"), fingerprint_col))
    nodes = checkpoint(
        hashed.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    duplicates = salted_lookup(hashed.dropna(), nodes, "fingerprint").filter(
        "doc_id != node"
    )
    edges = find_similar_pairs(nodes, max_distance).union(
        duplicates.select("doc_id", "node")
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return salted_lookup(hashed, components, "doc_id").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with ties broken by ``text`` in code point order.
    Rows with a null id are always kept.
    """
    components = find_near_duplicates(docs, shingle_words, max_distance).dropna()
    canonical_col = unique_column_name("leads", docs)
    duplicate_ids = checkpoint(
        components.groupBy("doc_id", "component_id")
        .count()
        .filter("doc_id != component_id OR count > 1")
        .select("doc_id", F.expr("doc_id = component_id").alias(canonical_col))
    )
    flagged = lookup_join(
        docs, duplicate_ids, "doc_id", estimate_size_bytes(duplicate_ids)
    )
    deduplicated = flagged.filter(F.col(canonical_col).isNull())
    if not duplicate_ids.filter(canonical_col).isEmpty():
        row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        first_rows = (
            flagged.filter(canonical_col)
            .withColumn(canonical_col, row_number)
            .filter(F.col(canonical_col) == 1)
        )
        deduplicated = deduplicated.drop(canonical_col).union(
            first_rows.drop(canonical_col)
        )
    return deduplicated.select(*map(quoted, docs.columns))


def find_similar_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return (``node``, ``other``) pairs for distinct fingerprints within ``max_distance`` bits.

    The result may contain duplicate pairs. At each level of the search, the bucket is determined
    by the fixed bits of ``key``: those outside the bit range starting at offset ``free``.
    """
    entries = probes = nodes.withColumns(
        {"key": F.col("fingerprint"), "free": F.lit(0)}
    )
    pair_dfs = []
    for width in (32, 16, 8, 4, 2, 1):
        entries = _with_bucket(_split_free_bits(entries, width), width)
        probes = _with_bucket(
            _expand_probes(_split_free_bits(probes, width), width, max_distance), width
        )
        bucket_sizes = entries.groupBy("bucket").count()
        oversized = checkpoint(bucket_sizes.filter(F.col("count") > MAX_BUCKET_SIZE))
        if not (size_bytes := estimate_size_bytes(oversized)):
            break
        entries, probes = (
            lookup_join(df, oversized, "bucket", size_bytes) for df in (entries, probes)
        )
        within_limit = F.col("count").isNull()
        pair_dfs.append(
            _verify_candidate_pairs(
                probes.filter(within_limit), entries.filter(within_limit), max_distance
            )
        )
        entries, probes = (
            checkpoint(df.filter(~within_limit).drop("count"))
            for df in (entries, probes)
        )
    return union_by_name(
        [*pair_dfs, _verify_candidate_pairs(probes, entries, max_distance)]
    )


def _split_free_bits(df: DataFrame, width: int) -> DataFrame:
    """Emit each row twice, with each half of its free bits ``fixed`` and the other ``free``."""
    low, high = F.col("free"), F.col("free") + width
    halves = (
        F.struct(a.alias("fixed"), b.alias("free"))
        for a, b in ((low, high), (high, low))
    )
    return df.select("node", "fingerprint", "key", F.inline(F.array(*halves)))


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe to all variants of its fixed half within half the remaining distance."""
    flip_mask = F.explode(
        constant_array(list(_hamming_ball(width, max_distance // 2)), "long")
    )
    remaining_distance = max_distance - _hamming_distance("key", "fingerprint")
    expanded = (
        probes.withColumn("flips", flip_mask)
        .filter(2 * F.bit_count("flips") <= remaining_distance)
        .withColumn("key", F.expr("key ^ shiftleft(flips, fixed)"))
    )
    # The first level is a symmetric self-join, so only the greater fingerprint needs to probe.
    return expanded.filter("key <= fingerprint") if width == 32 else expanded


def _hamming_ball(width: int, radius: int) -> Iterator[int]:
    for count in range(radius + 1):
        for bits in itertools.combinations(range(width), count):
            yield sum(1 << bit for bit in bits)


def _with_bucket(df: DataFrame, width: int) -> DataFrame:
    """Add the ``bucket`` join key. Hash collisions only add a few candidate pairs to verify."""
    fixed_bits = F.expr(f"key & ~shiftleft({(1 << width) - 1}L, free)")
    bucket = F.xxhash64("free", fixed_bits).alias("bucket")
    return df.select("node", "fingerprint", "key", "free", bucket)


def _verify_candidate_pairs(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    lookup_df = entries.selectExpr(
        "bucket", "node AS other", "fingerprint AS other_fingerprint"
    )
    is_similar = _hamming_distance("fingerprint", "other_fingerprint").between(
        1, max_distance
    )
    # Salt the join: every fingerprint in an oversized bucket probes the neighbouring buckets, so
    # even a small bucket can be a hot key.
    return (
        salted_lookup(probes, lookup_df, "bucket")
        .filter(is_similar)
        .select("node", "other")
    )


def _hamming_distance(left: str, right: str) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))
